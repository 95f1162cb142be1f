"""Old files in streams, revisions by month, whole numbers, partition text and readers."""

import os
import time

from evlake.functions import text_to_int
from evlake.operators import revisions
from evlake.session import arrow_uri
from evlake.sources import landing, sinks

DOCUMENT = '{"meta": {"view": {"id": "v", "columns": []}}, "data": [%s]}'
RECORD = "[" + ", ".join(f'"{k}"' for k in range(28)) + "]"


def put(folder, name, text, days_old=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    when = time.time() - days_old * 86_400
    os.utime(path, (when, when))


def test_months_and_late_updates(spark):
    day = 86_400
    columns = "sid string, make string, created_at string, updated_at string"
    stored = [("a", "M", "0", "10"), ("a", "M", "0", "20"), ("b", "M", str(40 * day), "5"), ("c", "N", "x", "5")]
    batch = [
        ("a", "M", "0", str(181 * day)), ("a", "M", "0", str(181 * day)), ("b", "M", str(40 * day), str(220 * day)),
        ("new", "M", "0", str(900 * day)), ("c", "N", "x", "9"), ("a", "M", "0", "later"),
    ]
    stored, batch = spark.createDataFrame(stored, columns), spark.createDataFrame(batch, columns)
    months = [(str(r[0]), r[1]) for r in revisions.registrations_by_month(stored).collect()]
    assert months == [("1970-01-01", 2), ("1970-02-01", 1), ("None", 1)]
    late = [(r[0], str(r[1]), r[2], r[3]) for r in revisions.late_update_report(stored, batch).collect()]
    assert late == [("M", "1970-01-01", 1, 181)]


def test_numbers_are_cut_not_rounded(spark):
    texts = ["199.9999999999999999999", "-0.9", ".5", "+7.", "1e3", "007", "2147483648", "-12.7", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(text_to_int("t")).collect()] == [199, 0, 0, 7, None, 7, None, -12, None]


def test_empty_partition_text_and_null_stay_apart(spark, workdir):
    frame = spark.createDataFrame([("", 1), (None, 2), ("01", 3)], "p string, v int")
    for layout in ("rebalance", "hash"):
        sinks.write_parquet(frame, f"{workdir}/t", partition_by=["p"], layout=layout)
        assert sorted(map(tuple, sinks.read_parquet_as(spark, f"{workdir}/t", frame.schema, ["p"]).collect()), key=str) == [("", 1), ("01", 3), (None, 2)]


def test_landed_zone_follows_the_source(spark, workdir):
    put(f"{workdir}/one", "a.json", DOCUMENT % RECORD)
    put(f"{workdir}/two", "b.json", DOCUMENT % RECORD)
    landing.land_raw_json(spark, f"{workdir}/one", f"{workdir}/zone")
    landing.land_raw_json(spark, f"{workdir}/two", f"{workdir}/zone")
    assert [r["path"] for r in landing.landed_lines(spark, f"{workdir}/zone").collect()] == ["b.json"]


def test_uris_for_arrow():
    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert arrow_uri("file:/tmp/a") == arrow_uri("/tmp/a") == "file:///tmp/a"
