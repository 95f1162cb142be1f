"""Files that are not exactly one whole document, in every reader, load and job (all content is made up)."""

import json

import pytest
from pyspark.sql import functions as F
from evlake.schemas import EXPORT_FIELD_NAMES
from evlake.sources import audit, landing

RECORD = [str(k) for k in range(28)]
HEADER = {"view": {"id": "v", "columns": [{"fieldName": f, "name": f} for f in EXPORT_FIELD_NAMES]}}
GOOD = json.dumps({"meta": HEADER, "data": [RECORD, RECORD + ["more"], RECORD[:5], None]})
BAD = {
    "empty": "", "blank": " \n ", "doubled": GOOD + GOOD, "two_lines": GOOD + "\n" + GOOD, "tail": GOOD + "x",
    "closed_twice": GOOD + "}", "cut": GOOD[:-9], "array": "[1]", "text": '"a"', "listed": GOOD + "," + GOOD,
}


@pytest.fixture()
def folder(workdir):
    import os

    os.makedirs(f"{workdir}/raw/year=2024")
    for name, text in (BAD | {"good": GOOD, "spaced": "\n" + GOOD + "\n \n"}).items():
        with open(f"{workdir}/raw/year=2024/{name}.json", "w") as f:
            f.write(text)
    return workdir


def _names(frame):
    return sorted(r[0].rsplit("/", 1)[1].removesuffix(".json") for r in frame.select("path").distinct().collect())


def test_zone_without_a_good_file_is_empty(spark, workdir):
    import os

    os.makedirs(f"{workdir}/raw")
    with open(f"{workdir}/raw/cut.json", "w") as f:
        f.write(GOOD[:50])
    written, rejected = landing.land_raw_json(spark, f"{workdir}/raw", f"{workdir}/zone")
    assert written == 0 and rejected.count() == 1 and landing.landed_lines(spark, f"{workdir}/zone").count() == 0


def test_audit_of_files(spark, folder):
    rows = {r["path"].rsplit("/", 1)[1]: r for r in audit.audit_folder(spark, f"{folder}/raw").collect()}
    assert sorted(n.removesuffix(".json") for n, r in rows.items() if not r["readable"]) == sorted(BAD)
    assert tuple(rows["good.json"])[1:] == (True, 4, 2, 1, True, [], None)
    assert tuple(rows["tail.json"])[1:] == (False, None, None, None, None, None, None)
    other = json.dumps({"meta": {"view": {"columns": [{"fieldName": f} for f in [*EXPORT_FIELD_NAMES, "odometer", "x"]]}}})
    swapped = json.dumps({"meta": {"view": {"columns": [{"fieldName": f} for f in EXPORT_FIELD_NAMES[::-1]]}}, "data": []})
    files = [("c", 3, other), ("b", 2, other), ("a", 3, other), ("d", 1, swapped), ("e", 5, "{"), ("f", 4, "{"), ("g", 1, None)]
    frame = spark.createDataFrame(files, "path string, t int, body string")
    frame = frame.select("path", F.timestamp_seconds("t").alias("exported_at"), "body")
    found = {r["path"]: tuple(r)[1:] for r in audit.audit_exports(frame).collect()}
    assert found["b"] == (True, 0, 0, 0, True, ["odometer", "x"], None)
    assert found["a"][-1] == found["c"][-1] == "b"
    assert found["d"] == (True, 0, 0, 0, False, [], None)
    assert found["e"] == (False, None, None, None, None, None, "f") and found["f"][-1] is None and not found["g"][0]
