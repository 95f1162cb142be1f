"""Reader and writer round trips over small files built by the tests (all values invented)."""

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evlake.schemas import RAW_REGISTRATION_SCHEMA, RECORD_FIELDS
from evlake.sources import catalog, landing, sinks

HEADER = [{"name": f if i != 8 else "VIN (1-10)", "fieldName": f, "dataTypeName": "text", "position": i} for i, f in enumerate(RECORD_FIELDS)]


def _record(i, **cells):
    rec = [f"v{i}-{k}" for k in range(28)]
    rec[0] = f"row-{i}"
    rec[18] = " 12 "
    for k, v in cells.items():
        rec[int(k[1:])] = v
    return rec


def _doc(records):
    return {"meta": {"view": {"id": "test-view", "name": "made up", "columns": HEADER}}, "data": records}


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def raw_root(workdir):
    doc = _doc([_record(1), _record(2, c3=0), None, _record(3)[:27], _record(4) + ["extra"]])
    compact = json.dumps(doc)
    indented = json.dumps(doc, indent=2, ensure_ascii=False)
    unquoted = compact.replace('"meta": ', "meta: ").replace('"view": ', "view: ").replace('"data": ', "data: ")
    root = os.path.join(workdir, "raw")
    _write(root, "ev_raw_data/year=2023/a.json", compact)
    _write(root, "ev_raw_data/year=2024/b.json", indented)
    _write(root, "ev_raw_data/year=2024/c.json", unquoted)
    _write(root, "ev_raw_data/year=2024/cut.json", compact[: len(compact) // 2])
    _write(root, "ev_raw_data/year=2025/empty.json", json.dumps(_doc([])))
    _write(root, "ev_raw_data/year=2025/absent.json", json.dumps({"meta": {"view": {"id": "x"}}}))
    return root


def test_land_raw_json_twice_replaces(spark, raw_root, workdir):
    zone = os.path.join(workdir, "zone")
    landing.land_raw_json(spark, raw_root, zone)
    written, rejected = landing.land_raw_json(spark, raw_root, zone)
    assert written == 5 and rejected.count() == 1
    lines = landing.landed_lines(spark, zone).collect()
    assert len(lines) == 5
    for r in lines:
        assert "\n" not in r["line"]
        with open(os.path.join(raw_root, r["path"]), encoding="utf-8") as f:
            text = f.read()
        if r["path"].endswith("c.json"):
            text = text.replace("meta: ", '"meta": ').replace("view: ", '"view": ').replace("data: ", '"data": ')
        assert json.loads(r["line"]) == json.loads(text)


def test_parquet_append_overwrite_and_partition_text(spark, workdir):
    rows = [tuple(f"{f}-{i}" if f != "zip_code" else z for f in RECORD_FIELDS) for i, z in enumerate(["01234", "98001", None])]
    df = spark.createDataFrame(rows, RAW_REGISTRATION_SCHEMA)
    path = os.path.join(workdir, "p")
    sinks.write_parquet(df, path, "append", ["zip_code"])
    sinks.write_parquet(df, path, "append", ["zip_code"])
    back = sinks.read_parquet_as(spark, path, RAW_REGISTRATION_SCHEMA)
    assert back.columns == RECORD_FIELDS and back.count() == 6
    assert sorted(r[0] or "" for r in back.select("zip_code").distinct().collect()) == ["", "01234", "98001"]
    sinks.write_parquet(df, path, "overwrite", ["zip_code"], layout="hash")
    sinks.write_parquet(df, path, "overwrite", ["zip_code"], layout="rebalance")
    assert sinks.read_parquet_as(spark, path, RAW_REGISTRATION_SCHEMA).exceptAll(df).count() == 0


def test_files_are_written_from_arrow_memory(workdir):
    batch = pa.RecordBatch.from_pydict({"path": ["a/é.json", "b.json"], "content": ["{é}", ""]})
    assert [b.to_pylist() for b in sinks._file_writer(workdir)(iter([batch]))] == [[{"files": 2, "bytes": 4}]]
    with open(f"{workdir}/a/é.json", encoding="utf-8") as file:
        assert file.read() == "{é}" and os.path.getsize(f"{workdir}/b.json") == 0


def test_very_many_small_values_are_written_by_all_cores(spark):
    """Rows of few bytes are not merged into one task: each of their values costs a file."""
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(setting, "false")
    try:
        laid_out = sinks.partition_for_write(spark.range(1000), ["id"], "hash")
        assert laid_out.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset(setting)


def test_table_with_a_folder_for_each_value(spark, workdir):
    """Tasks put the files in place and list them, and Spark's own reader finds the same rows."""
    times = ["1700000000", "a/b=c%", None, "", "é [1]", "7"]
    rows = [(i, times[i % 6], None if i % 7 == 0 else f"v{i}") for i in range(3000)]
    df = spark.createDataFrame([*rows, *[(i, "7", "hot") for i in range(30_000)]], "n int, created string, value string")
    path = os.path.join(workdir, "folders")
    sinks.write_parquet(df.limit(10), path, "overwrite", ["created"], layout="hash")
    sinks.write_parquet(df, path, "overwrite", ["created"], layout="hash")
    assert spark.read.parquet(f"{path}/{sinks.FILE_LIST}").count() == 6
    assert os.path.isfile(f"{path}/_SUCCESS") and os.path.isdir(f"{path}/created=a%2Fb%3Dc%25")
    back = sinks.read_parquet_as(spark, path, df.schema, ["created"])
    assert back.columns == df.columns and back.count() == df.count()
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    plain = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    assert plain.exceptAll(df.replace("", sinks.EMPTY_TEXT, ["created"])).isEmpty() and plain.count() == df.count()
    sinks.write_parquet(df.limit(0), path, "overwrite", ["created"], layout="hash")
    assert sinks.read_parquet_as(spark, path, df.schema, ["created"]).isEmpty()


def test_external_table_prunes_partitions(spark, workdir):
    rows = [tuple(f"{f}-{i}" if f != "model_year" else y for f in RECORD_FIELDS) for i, y in enumerate(["2020", "2021", "2021"])]
    df = spark.createDataFrame(rows, RAW_REGISTRATION_SCHEMA)
    path = os.path.join(workdir, "ext")
    sinks.write_parquet(df, path, "overwrite", ["model_year"])
    catalog.register_external_table(spark, "external.test_regs", path, ["model_year"], layer_root=workdir)
    table = catalog.table_in_order(spark, "external.test_regs", RAW_REGISTRATION_SCHEMA)
    assert table.exceptAll(df).count() == 0 and table.count() == 3
    filtered = spark.table("external.test_regs").where("model_year = '2021'")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(model_year" in plan and filtered.count() == 2
