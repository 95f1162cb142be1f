"""Values of published rankings, column information, checked ingests and star tables split by month."""

import json
import os

from evlake.operators import analytics, profile
from evlake.operators.casts import cast_numeric
from evlake.plans import jobs
from evlake.schemas import TYPED_REGISTRATION_SCHEMA
from golden import GOLDEN, golden_frame


def test_published_rankings_hold_their_values(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.publish_aggregates(spark, sf001).collect()}
    assert set(counts) == set(analytics.RANKINGS)
    typed = jobs.typed_registrations(spark, sf001)
    for name, ranking in analytics.RANKINGS.items():
        stored, fresh = spark.table(f"analytics.{name}"), ranking(typed)
        assert stored.columns == fresh.columns and counts[name] == fresh.count() > 0
        assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))


def test_column_information(spark):
    rows = [tuple(r) for r in profile.profile_info(cast_numeric(golden_frame(spark))).collect()]
    filled = dict(zip(("sid", "county", "city", "make", "model", "ev_type"), ([r[k] for r in GOLDEN] for k in range(6))))
    # Of the ranges, "n/a" and the null are no numbers.
    want = {c: sum(v is not None for v in values) for c, values in filled.items()} | {"electric_range": 6}
    assert sorted(rows) == [(i, f.name, f.dataType.simpleString(), want.get(f.name, 0)) for i, f in enumerate(TYPED_REGISTRATION_SCHEMA)]


def test_fact_never_shuffles_registrations_by_a_dimension(spark, sf001):
    """One state may hold nearly all registrations, so small dimensions are broadcast."""
    plan = jobs.model_sales_normalized(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 8 and "SortMergeJoin" not in plan
