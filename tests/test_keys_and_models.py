from pyspark.sql import functions as F

from evlake.operators.dedup import latest_registrations
from evlake.operators.keys import assign_dense_ids, extend_dense_ids
from evlake.plans import jobs, normalized


def test_dense_ids_ordered_and_partition_independent(spark):
    words = [f"w{i:04d}" for i in range(500)] + ["Zelmont", "ZELMONT", "éclair"]
    members = spark.createDataFrame([(w,) for w in words], "name string").repartition(7)
    got = {r["name"]: r["id"] for r in assign_dense_ids(members, ["name"], "id", num_partitions=5).collect()}
    expected = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_extend_keeps_old_ids_and_numbers_new_after_max(spark):
    first = assign_dense_ids(spark.createDataFrame([("b",), ("d",)], "k string"), ["k"], "id")
    more = spark.createDataFrame([("a",), ("d",), ("c",), ("c",)], "k string")
    got = {r["k"]: r["id"] for r in extend_dense_ids(first, more, ["k"], "id").collect()}
    assert got == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_latest_registrations_laws(spark, sf01):
    regs = jobs.typed_registrations(spark, sf01)
    latest = latest_registrations(regs)
    assert latest.count() == latest.select("sid").distinct().count() == regs.select("sid").distinct().count()
    assert latest.exceptAll(regs).count() == 0
    newest = regs.groupBy("sid").agg(F.max(F.col("updated_at").cast("bigint")).alias("u"))
    joined = latest.join(newest, "sid")
    assert joined.where(F.col("updated_at").cast("bigint") != F.col("u")).count() == 0


def test_normalized_model_laws(spark, sf01, workdir):
    regs = jobs.typed_registrations(spark, sf01)
    names = jobs.load(spark, sf01, "state_names")
    stored = normalized.normalized_model_job(regs, names, workdir)
    fact, rejects = stored["ev_registration"], stored["ev_registration_rejects"]
    total = fact.agg(F.sum("sales_count")).first()[0]
    assert total + rejects.count() == regs.count()
    assert stored["key_findings"].where("violations > 0").count() == 0
    for d in normalized.DIMENSIONS:
        dim = stored[d.name]
        ids = [r[0] for r in dim.select(d.id_col).orderBy(d.id_col).collect()]
        assert ids == list(range(1, len(ids) + 1))
    states = {r["state_abbreviation"]: r["state_name"] for r in stored["dim_state"].collect()}
    assert states["WA"] == "Washington" and states.get("BC", "BC") == "BC"
    again = normalized.build_dimension("dim_model", regs, {})
    assert again.exceptAll(stored["dim_model"]).count() == 0


def test_incremental_load_keeps_ids(spark, sf01, workdir):
    b1 = jobs.typed_registrations(spark, sf01)
    b2 = jobs.typed_registrations(spark, sf01, "registration_deltas")
    first = normalized.build_dimension("dim_model", b1, {})
    final = jobs.incremental_dimension_load(spark, sf01)
    joined = first.join(final, normalized.MODEL_KEY)
    assert joined.where(first.model_id != final.model_id).count() == 0
    assert joined.count() == first.count()
    new = final.join(first.select(*normalized.MODEL_KEY), normalized.MODEL_KEY, "left_anti")
    max1 = first.agg(F.max("model_id")).first()[0]
    new_ids = sorted(r[0] for r in new.select("model_id").collect())
    assert new_ids == list(range(max1 + 1, max1 + 1 + len(new_ids)))
    assert b2.count() > 0


def test_appended_batch_extends_all_dimensions_once(spark, sf001, workdir):
    first = jobs.typed_registrations(spark, sf001)
    second = jobs.typed_registrations(spark, sf001, "registration_deltas")
    names = jobs.load(spark, sf001, "state_names")
    normalized.normalized_model_job(first, names, workdir)
    before = {d.name: spark.read.parquet(f"{workdir}/{d.name}").collect() for d in normalized.DIMENSIONS}
    for _ in range(2):  # The repeated batch changes nothing.
        stored = normalized.append_batch(second, names, workdir, "deltas")
        total = stored["ev_registration"].agg(F.sum("sales_count")).first()[0]
        assert total + stored["ev_registration_rejects"].count() == first.count() + second.count()
        for d in normalized.DIMENSIONS:
            rows = stored[d.name].select(d.id_col, *d.key).collect()
            assert {tuple(r[c] for c in (d.id_col, *d.key)) for r in before[d.name]} <= {tuple(r) for r in rows}
            assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
            assert len({tuple(r)[1:] for r in rows}) == len(rows)
    assert len(rows) > 0 and stored["dim_model"].count() > len(before["dim_model"])
    assert normalized.key_findings(stored["ev_registration"], stored).where("violations > 0").count() == 0


def test_model_sales_equal_accepted_registrations(spark, sf001):
    regs = jobs.typed_registrations(spark, sf001)
    sales = jobs.model_sales_normalized(spark, sf001)
    fact = jobs.norm_fact(spark, sf001)
    counts = [c for c, kind in sales.dtypes if kind in ("bigint", "int")]
    assert sales.agg(F.sum(counts[-1])).first()[0] == fact.agg(F.sum("sales_count")).first()[0] <= regs.count()
