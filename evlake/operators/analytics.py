"""The analytic rankings over typed registrations.

Each is a filter, a grouped aggregate and a full sort with no limit: partial
aggregation on the map side, one hash exchange on the group keys, a range
exchange and a sort. Rankings sort by their measure descending with nulls last,
then by the group columns ascending (nulls last), so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlake.schemas import PHEV


def rank(df: DataFrame, measures: list[str], groups: list[str]) -> DataFrame:
    return df.orderBy(
        *[F.col(m).desc_nulls_last() for m in measures],
        *[F.col(g).asc_nulls_last() for g in groups],
    )


def range_by_make(df: DataFrame, ev_type: str = PHEV) -> DataFrame:
    """Mean electric range per make for one vehicle type, highest first."""
    agg = (
        df.where(F.col("ev_type") == ev_type)
        .groupBy("make")
        .agg(F.avg("electric_range").alias("average_range"))
    )
    return rank(agg, ["average_range"], ["make"])


def make_by_city(df: DataFrame) -> DataFrame:
    """Registrations per city and make, highest first."""
    agg = df.groupBy("city", "make").agg(F.count(F.lit(1)).alias("total"))
    return rank(agg, ["total"], ["city", "make"])


def preferred_phev(df: DataFrame, ev_type: str = PHEV) -> DataFrame:
    """Registrations of one vehicle type per make and model, highest first."""
    agg = (
        df.where(F.col("ev_type") == ev_type)
        .groupBy("make", "model")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return rank(agg, ["total_count"], ["make", "model"])


def recommended_models(df: DataFrame) -> DataFrame:
    """All make and model pairs by mean range, then by registration count."""
    agg = df.groupBy("make", "model").agg(
        F.avg("electric_range").alias("average_range"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return rank(agg, ["average_range", "total_count"], ["make", "model"])


def popular_models(df: DataFrame) -> DataFrame:
    """Registrations per model name across makes, highest first."""
    agg = df.groupBy("model").agg(F.count(F.lit(1)).alias("count"))
    return rank(agg, ["count"], ["model"])


def model_sales(fact: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Accepted registrations per make and model through the normalized model.

    The fact is summed per ``model_id`` first (map-side combined), so the join to
    the model dimension moves one row per model rather than one per fact row.
    """
    per_model = fact.groupBy("model_id").agg(F.sum("sales_count").alias("n"))
    joined = per_model.join(dim_model.select("model_id", "make", "model"), "model_id")
    agg = joined.groupBy("make", "model").agg(F.sum("n").cast("bigint").alias("total_count"))
    return rank(agg, ["total_count"], ["make", "model"])


RANKINGS = {
    "range_by_make": range_by_make,
    "make_by_city": make_by_city,
    "preferred_phev": preferred_phev,
    "recommended_models": recommended_models,
    "popular_models": popular_models,
}


# Reference SQL (DuckDB) of the rankings, over the view ``registrations``.
_TYPED = "WITH typed AS ({typed}) "


def _with_typed(body: str) -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL

    return _TYPED.format(typed=TYPED_REGISTRATIONS_SQL) + body


RANGE_BY_MAKE_SQL = _with_typed(
    "SELECT make, AVG(electric_range)::DOUBLE AS average_range FROM typed "
    "WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)' GROUP BY make "
    "ORDER BY average_range DESC NULLS LAST, make ASC NULLS LAST"
)
MAKE_BY_CITY_SQL = (
    "SELECT city, make, COUNT(*)::BIGINT AS total FROM registrations GROUP BY city, make "
    "ORDER BY total DESC, city ASC NULLS LAST, make ASC NULLS LAST"
)
PREFERRED_PHEV_SQL = (
    "SELECT make, model, COUNT(*)::BIGINT AS total_count FROM registrations "
    "WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)' GROUP BY make, model "
    "ORDER BY total_count DESC, make ASC NULLS LAST, model ASC NULLS LAST"
)
RECOMMENDED_MODELS_SQL = _with_typed(
    "SELECT make, model, AVG(electric_range)::DOUBLE AS average_range, COUNT(*)::BIGINT AS total_count "
    "FROM typed GROUP BY make, model "
    "ORDER BY average_range DESC NULLS LAST, total_count DESC, make ASC NULLS LAST, model ASC NULLS LAST"
)
POPULAR_MODELS_SQL = (
    "SELECT model, COUNT(*)::BIGINT AS count FROM registrations GROUP BY model "
    "ORDER BY count DESC, model ASC NULLS LAST"
)
