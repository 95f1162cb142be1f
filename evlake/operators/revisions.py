"""Registrations over time: growth by month, and late revisions of old records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlake.functions import created_month, quoted
from evlake.schemas import BEV, PHEV


def registrations_by_month(df: DataFrame) -> DataFrame:
    """Number of rows per UTC month of creation, oldest first.

    These are the sizes of the star fact's partitions when it is split by month.
    Unreadable times form a group of their own, a null month, which comes last.
    """
    months = df.select(created_month("created_at").alias("created_month"))
    return months.groupBy("created_month").agg(F.count(F.lit(1)).alias("registrations")).orderBy(
        F.col("created_month").asc_nulls_last()
    )


def late_update_report(stored: DataFrame, batch: DataFrame, days: int = 180) -> DataFrame:
    """Stored records that ``batch`` revises more than ``days`` days after their creation.

    Shows which old months a new export batch still changes: one row per make and month of
    creation of the latest version, with the number of late records and the longest delay
    in whole days. Repeats of stored versions and new records don't count. Both sides are
    reduced to one row per record before they are joined.
    """
    updated, created = (F.col(c).try_cast("bigint") for c in ("updated_at", "created_at"))
    known = stored.where(updated.isNotNull()).groupBy("sid").agg(F.max(updated).alias("known"))
    latest = batch.where(updated.isNotNull()).groupBy("sid").agg(
        F.max(updated).alias("updated"),
        F.max_by(F.struct("make", "created_at"), F.struct(updated, created, "make")).alias("last"),
    )
    delay = F.col("updated") - F.col("last.created_at").try_cast("bigint")
    late = latest.join(known, "sid").where(F.col("updated") > F.col("known")).where(delay > days * 86_400)
    return late.groupBy(
        F.col("last.make").alias("make"), created_month(F.col("last.created_at")).alias("created_month")
    ).agg(
        F.count(F.lit(1)).alias("late_registrations"),
        F.floor(F.max(delay) / 86_400).cast("int").alias("longest_delay_days"),
    )


def version_history(
    stored: DataFrame, batch: DataFrame, key: str = "sid", version: str = "updated_at"
) -> DataFrame:
    """Every version of every record in two batches with the same columns: when it held, what it changed.

    One row per distinct (``key``, ``version``); where both batches hold it, the row of ``batch``
    counts. Added to the version's own columns are ``version`` (its number, from 1), ``valid_from``
    and ``valid_to`` (null for the last), ``is_current`` and ``changed_columns``: the columns, other
    than the two, whose value differs from the version before, nulls being equal. Versions follow
    the integer value of ``version``; text that is none comes first. Rows without a key are left out.

    Repeated rows merge before the shuffle, so one key holds at most one row per version.
    """
    columns = stored.columns
    rows = stored.withColumn("_later", F.lit(0)).union(batch.select(*map(quoted, columns)).withColumn("_later", F.lit(1)))
    whole = F.struct(*map(quoted, columns))
    age = F.struct("_later", F.xxhash64(*map(quoted, columns)))
    versions = rows.where(F.col(quoted(key)).isNotNull()).groupBy(
        F.col(quoted(key)).alias("_key"), F.col(quoted(version)).alias("_version")
    ).agg(F.max_by(whole, age).alias("_row")).withColumn("_time", F.col("_version").try_cast("bigint"))
    order = Window.partitionBy("_key").orderBy("_time", "_version")
    before, row = F.lag("_row").over(order), F.col("_row")
    numbered = versions.withColumns({
        "_number": F.row_number().over(order), "_before": before, "_next": F.lead("_time").over(order),
        "_last": F.lead("_key").over(order).isNull(),
    })
    compared = [c for c in columns if c not in (key, version)]
    changed = F.array_compact(F.array(*[
        F.when((F.col("_number") > 1) & ~row[c].eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in compared
    ]))
    return numbered.select(
        "_row.*", F.col("_number").alias("version"), F.timestamp_seconds("_time").alias("valid_from"),
        F.timestamp_seconds("_next").alias("valid_to"), F.col("_last").alias("is_current"),
        changed.alias("changed_columns"),
    )


def fleet_history(history: DataFrame) -> DataFrame:
    """Vehicles per postal code at every month's end, as their records stood then.

    ``history`` comes from :func:`version_history`. A record counts from the month of its oldest
    version's ``created_at``; at a month's end it stands as the newest version that was updated by
    then, or else as its oldest. Months run without gaps up to that of the last update; a postal
    code has a row for every month in which it has vehicles. ``change`` is the difference to the
    month before. Versions whose times are no integers are left out.

    Only arrivals and departures are counted per month and place; the months between follow from
    running sums over these few rows, so no record is repeated for every month it exists.
    """
    created, updated = (F.col(c).try_cast("bigint") for c in ("created_at", "updated_at"))
    versions = history.where(created.isNotNull() & updated.isNotNull()).select(
        "sid", "zip_code", "ev_type", "version", created_month("created_at").alias("created"),
        created_month("updated_at").alias("updated"),
    )
    order = Window.partitionBy("sid").orderBy("version")
    dated = versions.withColumns({
        "created": F.first("created").over(order), "oldest": F.row_number().over(order) == 1,
    })
    dated = dated.withColumn("since", F.when(F.col("oldest"), F.col("created")).otherwise(F.greatest("created", "updated")))
    dated = dated.withColumn("until", F.lead("since").over(order))
    end = versions.agg(F.max("updated")).scalar()
    standing = dated.where("until is null or until > since")

    def moves(month: str, sign: int) -> DataFrame:
        one = F.lit(sign)
        return standing.select(
            F.col(month).alias("month"), "zip_code", one.alias("vehicles"),
            F.when(F.col("ev_type") == BEV, one).otherwise(0).alias("battery_vehicles"),
            F.when(F.col("ev_type") == PHEV, one).otherwise(0).alias("hybrid_vehicles"),
        ).where("month is not null")

    kinds = ["vehicles", "battery_vehicles", "hybrid_vehicles"]
    places = moves("since", 1).union(moves("until", -1)).groupBy("month", "zip_code").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in kinds]
    )
    by_place = Window.partitionBy("zip_code").orderBy("month")
    spans = places.withColumn("end", end).where("month <= end").withColumns({
        "next": F.coalesce(F.lead("month").over(by_place), F.add_months("end", 1)), "moved": F.col("vehicles"),
        **{c: F.sum(c).over(by_place) for c in kinds},
    })
    months = spans.where("vehicles > 0").withColumn(
        "at", F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month")))
    )
    return months.select(
        F.col("at").alias("month"), "zip_code", *kinds,
        F.when(F.col("at") == F.col("month"), F.col("moved")).otherwise(0).cast("bigint").alias("change"),
    )


def _typed_batches_sql() -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL

    later = TYPED_REGISTRATIONS_SQL.replace("FROM registrations", "FROM registration_deltas")
    return (
        f"typed AS (SELECT *, 0 AS later FROM ({TYPED_REGISTRATIONS_SQL}) UNION ALL SELECT *, 1 FROM ({later})), "
        "versions AS (SELECT * EXCLUDE (n, later) FROM (SELECT *, ROW_NUMBER() OVER "
        "(PARTITION BY sid, updated_at ORDER BY later DESC) AS n FROM typed WHERE sid IS NOT NULL) WHERE n = 1)"
    )


def _version_history_sql() -> str:
    from evlake.schemas import RECORD_FIELDS

    changed = ", ".join(
        f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in RECORD_FIELDS if c not in ("sid", "updated_at")
    )
    return (
        f"WITH {_typed_batches_sql()} SELECT *, (ROW_NUMBER() OVER w)::INTEGER AS version, "
        "make_timestamp(updated_at::BIGINT * 1000000) AS valid_from, "
        "make_timestamp(lead(updated_at::BIGINT) OVER w * 1000000) AS valid_to, lead(sid) OVER w IS NULL AS is_current, "
        f"CASE WHEN ROW_NUMBER() OVER w = 1 THEN [] ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_columns "
        "FROM versions WINDOW w AS (PARTITION BY sid ORDER BY updated_at::BIGINT)"
    )


# Reference SQL (DuckDB) over the views ``registrations`` and ``registration_deltas``.
VERSION_HISTORY_SQL = _version_history_sql()
FLEET_HISTORY_SQL = (
    f"WITH {_typed_batches_sql()}, "
    "dated AS (SELECT sid, zip_code, ev_type, updated_at::BIGINT AS updated, "
    "first_value(created_at::BIGINT) OVER (PARTITION BY sid ORDER BY updated_at::BIGINT) AS created FROM versions), "
    "months AS (SELECT unnest(generate_series((SELECT date_trunc('month', make_timestamp(min(created) * 1000000)) FROM dated), "
    "(SELECT date_trunc('month', make_timestamp(max(updated) * 1000000)) FROM dated), INTERVAL 1 MONTH))::DATE AS month), "
    "standing AS (SELECT m.month, d.*, ROW_NUMBER() OVER (PARTITION BY m.month, sid ORDER BY "
    "CASE WHEN make_timestamp(updated * 1000000) < m.month + INTERVAL 1 MONTH THEN updated ELSE -updated END DESC) AS n "
    "FROM months m JOIN dated d ON make_timestamp(created * 1000000) < m.month + INTERVAL 1 MONTH), "
    "counted AS (SELECT month, zip_code, COUNT(*) AS vehicles, "
    f"COUNT(*) FILTER (ev_type = '{BEV}') AS battery_vehicles, COUNT(*) FILTER (ev_type = '{PHEV}') AS hybrid_vehicles "
    "FROM standing WHERE n = 1 GROUP BY month, zip_code) "
    "SELECT c.month, c.zip_code, c.vehicles, c.battery_vehicles, c.hybrid_vehicles, c.vehicles - COALESCE(p.vehicles, 0) AS change "
    "FROM counted c LEFT JOIN counted p ON p.month = c.month - INTERVAL 1 MONTH AND p.zip_code IS NOT DISTINCT FROM c.zip_code"
)
