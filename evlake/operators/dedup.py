"""Keeping the current version of each registration record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlake.functions import quoted


def latest_registrations(
    df: DataFrame, key: str = "sid", version: str = "updated_at", then_by: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``version`` (epoch seconds as text) is greatest.

    A version that is no integer is older than any integer. Of equal versions, the one with the
    greatest ``then_by`` column wins, and otherwise an arbitrary but fixed one. ``columns`` names the
    columns to return, so that others are not shuffled; the same rows are chosen without it.

    ``max_by`` over a struct of the row is an aggregate, so it combines map-side:
    repeated rows and superseded versions of one key collapse inside each input
    partition before the shuffle, and a very hot key reaches its reducer as a few
    partial rows. Rows with a null key are kept with exact repeats removed.
    """
    cols = df.columns
    returned = [F.col(quoted(c)) for c in columns or cols]
    row = F.struct(*returned)
    k = F.col(quoted(key))
    age = F.struct(
        F.col(quoted(version)).try_cast("bigint"), F.col(quoted(then_by)) if then_by else F.lit(0), F.xxhash64(*map(quoted, cols))
    )
    keyed = (
        df.where(k.isNotNull())
        .groupBy(k.alias("_key"))
        .agg(F.max_by(row, age).alias("_row"))
        .select("_row.*")
    )
    unkeyed = df.where(k.isNull()).dropDuplicates().select(*returned)
    return keyed.unionByName(unkeyed)


def _latest_sql() -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL

    return (
        f"WITH typed AS ({TYPED_REGISTRATIONS_SQL}) "
        "SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER "
        "(PARTITION BY sid ORDER BY TRY_CAST(updated_at AS BIGINT) DESC) AS rn FROM typed WHERE sid IS NOT NULL) "
        "WHERE rn = 1 UNION ALL SELECT DISTINCT * FROM typed WHERE sid IS NULL"
    )


# Reference SQL (DuckDB) over the view ``registrations``.
LATEST_REGISTRATIONS_SQL = _latest_sql()
