import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from evlake.operators import profile, quality
from evlake.operators.casts import cast_numeric

from golden import golden_frame


def _findings(df):
    return {(r["check"], r["subject"]): r["violations"] for r in df.collect()}


def test_golden_checks(spark):
    typed = cast_numeric(golden_frame(spark))
    assert _findings(quality.check_nulls(typed, ["electric_range"])) == {("nulls", "electric_range"): 2}
    assert _findings(quality.check_duplicates(typed, ["sid"])) == {("duplicates", "sid"): 2}
    assert _findings(quality.check_range(typed, "electric_range", 0, 1000)) == {("range", "electric_range"): 1}


def test_warn_wrappers_pass_input_on(spark):
    typed = cast_numeric(golden_frame(spark))
    assert quality.warn_nulls(typed) is typed
    assert quality.warn_duplicates(typed) is typed
    assert quality.warn_range(typed) is typed


def test_empty_input_counts_zero(spark):
    empty = cast_numeric(golden_frame(spark).limit(0))
    f = _findings(quality.quality_report(empty))
    assert set(f.values()) == {0}
    assert profile.profile_shape(empty).first()["rows"] == 0
    assert profile.profile_missing_fraction(empty).count() == 0
    d = profile.profile_describe(empty, ["electric_range"]).first()
    assert d["count"] == 0 and d["mean"] is None and d["p50"] is None


def test_quality_report_is_one_scan(spark):
    typed = cast_numeric(golden_frame(spark))
    plan = quality.quality_report(typed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1


def test_primary_key_and_foreign_keys(spark):
    regs = golden_frame(spark)
    pk = {r["sid"]: r["occurrences"] for r in quality.check_primary_key(regs, ["sid"]).collect()}
    assert pk == {"r5": 2, None: 2}
    parent = spark.createDataFrame([("North",)], "name string")
    links = [quality.ForeignKey("golden.county", regs, "county", parent, "name")]
    orphans = [tuple(r) for r in quality.check_foreign_keys(links).collect()]
    assert orphans == [("golden.county", "South", 3)]


def test_column_contract(spark):
    rows = [("ABCDEFGHIJK", "WAS", "100000000", "20x4"), ("ABC", "WA", "5", "2020"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "vin_1_10 string, state string, base_msrp string, model_year string")
    df = df.withColumn("base_msrp", F.col("base_msrp").cast("int"))
    spec = quality.ColumnContract(
        rules=(
            quality.ColumnRule("vin_1_10", not_null=True, max_length=10),
            quality.ColumnRule("state", not_null=True, max_length=2),
            quality.ColumnRule("model_year", not_null=True, int_fit=True),
            quality.ColumnRule("base_msrp", not_null=True, decimal_fit=(10, 2)),
        )
    )
    f = _findings(quality.check_column_contract(df, spec))
    assert f[("max_length", "vin_1_10")] == 1 and f[("max_length", "state")] == 1
    assert f[("int_fit", "model_year")] == 1 and f[("decimal_fit", "base_msrp")] == 1
    assert f[("not_null", "vin_1_10")] == 1


def test_profiles_match_pandas(spark):
    typed = cast_numeric(golden_frame(spark))
    pdf = typed.toPandas()
    d = profile.profile_describe(typed, ["electric_range"]).first()
    s = pdf["electric_range"].dropna().astype(float)
    assert d["count"] == 6 and d["mean"] == pytest.approx(s.mean())
    assert d["std"] == pytest.approx(s.std())
    assert (d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == pytest.approx(
        (s.min(), s.quantile(0.25), s.quantile(0.5), s.quantile(0.75), s.max())
    )
    assert d["p25"] == 32.5 and d["p50"] == 120 and d["p75"] == 800
    distinct = {r["column"]: r["distinct_count"] for r in profile.profile_distinct(typed).collect()}
    assert distinct == {c: int(pdf[c].nunique(dropna=True)) for c in pdf.columns}
    missing = {r["column"]: r["missing"] for r in profile.profile_missing(typed).collect()}
    assert missing == {c: int(pdf[c].isna().sum()) for c in pdf.columns}
    vc = [tuple(r) for r in profile.value_counts(typed, "county").collect()]
    assert vc == [("North", 4), ("South", 3)]
    frac = profile.profile_missing_fraction(typed).collect()
    assert all(r["fraction"] < 1 for r in frac)
    ser = pdf.isna().sum() / len(pdf)
    assert {r["column"] for r in frac} == set(ser[ser < 1].index)


def test_missing_counts_nan_in_floating_columns(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    got = {r["column"]: r["missing"] for r in profile.profile_missing(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_approx_profiles_close_to_exact(spark, sf01):
    from evlake.plans import jobs

    exact = {r["column"]: r["distinct_count"] for r in jobs.profile_distinct(spark, sf01).collect()}
    approx = {r["column"]: r["approx_distinct"] for r in jobs.approx_distinct_profile(spark, sf01).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n
    q = jobs.approx_range_quartiles(spark, sf01).first()
    values = np.sort(
        np.array([r[0] for r in jobs.typed_registrations(spark, sf01).select("electric_range").dropna().collect()])
    )
    n = len(values)
    for key, frac in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        lo = np.searchsorted(values, q[key], "left")
        hi = np.searchsorted(values, q[key], "right")
        assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n


def test_preview_and_top_k(spark):
    typed = golden_frame(spark)
    first = [r["sid"] for r in profile.preview(typed, 3).collect()]
    assert first == ["r1", "r2", "r3"]
    top = [tuple(r) for r in profile.top_k(typed, "county", 1).collect()]
    assert top == [("North", 4)]
