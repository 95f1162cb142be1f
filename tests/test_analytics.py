import os

import duckdb
import pytest

from evlake.operators import analytics
from evlake.operators.casts import cast_numeric
from evlake.plans import jobs

from golden import golden_frame


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_rankings_values_and_order(spark):
    typed = cast_numeric(golden_frame(spark))
    assert _rows(analytics.range_by_make(typed)) == [("Bolt", 40.0), ("Acme", 30.0), ("Crux", None)]
    assert _rows(analytics.make_by_city(typed)) == [
        ("Alder", "Acme", 3), ("Cedar", "Bolt", 2), ("Birch", "Acme", 1), ("Cedar", "Crux", 1), (None, "Bolt", 1)
    ]
    assert _rows(analytics.preferred_phev(typed)) == [("Bolt", "Duo", 2), ("Acme", "Duo", 1), ("Crux", "One", 1)]
    assert _rows(analytics.recommended_models(typed)) == [
        ("Bolt", "Max", 1001.0, 1), ("Acme", "Dart", 400.0, 3), ("Bolt", "Duo", 40.0, 2),
        ("Acme", "Duo", 30.0, 1), ("Crux", "One", None, 1),
    ]
    assert _rows(analytics.popular_models(typed)) == [("Dart", 3), ("Duo", 3), ("Max", 1), ("One", 1)]


SQL = {
    "range_by_make": analytics.RANGE_BY_MAKE_SQL,
    "make_by_city": analytics.MAKE_BY_CITY_SQL,
    "preferred_phev": analytics.PREFERRED_PHEV_SQL,
    "recommended_models": analytics.RECOMMENDED_MODELS_SQL,
    "popular_models": analytics.POPULAR_MODELS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_rankings_match_reference_sql_in_order(spark, sf01, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW registrations AS SELECT * FROM read_parquet('{os.path.join(sf01, 'registrations.parquet')}')")
    expected = con.execute(SQL[name]).fetchall()
    got = _rows(getattr(jobs, name)(spark, sf01))

    def norm(rows):
        return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]

    assert norm(got) == norm(expected)


def test_ranking_plan_prunes_columns_and_pushes_filter(spark, sf01):
    plan = jobs.range_by_make(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ev_type), EqualTo(ev_type,Plug-in Hybrid Electric Vehicle (PHEV))]" in plan
    assert "ReadSchema: struct<make:string,ev_type:string,electric_range:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
