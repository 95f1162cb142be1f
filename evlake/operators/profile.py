"""Table profiles: shape, distinct counts, column info, summary statistics, missing values.

Most profiles are one aggregation over the table whose single result row is turned
into one row per column with ``inline``; no data row reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlake.functions import quoted
from evlake.schemas import NUMERIC_FIELDS
from evlake.session import checkpoint_dir


def _per_column(aggregated: DataFrame, items: list[Column]) -> DataFrame:
    return aggregated.select(F.inline(F.array(*items)))


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (repeats included) and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def preview(df: DataFrame, n: int = 5, first: Sequence[str] = ("sid", "updated_at")) -> DataFrame:
    """The first ``n`` rows in a stable order: ``first`` columns, then all others, nulls last.

    ``orderBy`` followed by ``limit`` plans as a top-k (``TakeOrderedAndProject``):
    each partition keeps only its n best rows.
    """
    order = list(first) + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(quoted(c)).asc_nulls_last() for c in order]).limit(n)


def profile_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column, with the row count."""
    cols = list(columns) if columns is not None else df.columns
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(quoted(c)).cast("string").alias("value"))
        for i, c in enumerate(cols)
    ])))
    # One row per column and value leaves each task; null stands for the row itself.
    found = pairs.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = found.groupBy("position").agg(
        F.count("value").alias("distinct_count"), F.sum("n").alias("row_count")
    )
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "position int, column string")
    return names.join(counts, "position", "left").select(
        "column", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("distinct_count", "row_count")]
    )


def approx_distinct_profile(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-null values per column, with the exact row count.

    All columns are sketched in one aggregation, and only the sketches are shuffled. Their
    size follows ``rsd``, the relative standard error, not the data.
    """
    cols = list(columns) if columns is not None else df.columns
    precision = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(quoted(name))
        # Sketches skip empty text, so its hash is counted instead.
        hashed = F.when(c.isNotNull(), F.xxhash64(c.cast("string")))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision)).alias(f"d{i}"))
    return _per_column(
        df.agg(F.count(F.lit(1)).alias("n"), *aggs),
        [
            F.struct(
                F.lit(name).alias("column"),
                F.coalesce(f"d{i}", F.lit(0)).cast("bigint").alias("approx_distinct"),
                F.col("n").alias("row_count"),
            )
            for i, name in enumerate(cols)
        ],
    )


def profile_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type name and non-null count of every column."""
    cols = df.schema.fields
    aggregated = df.agg(*[F.count(F.col(quoted(f.name))).alias(f"c{i}") for i, f in enumerate(cols)])
    return _per_column(
        aggregated,
        [
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(cols)
        ],
    )


def _missing(field: T.StructField) -> Column:
    c = F.col(quoted(field.name))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN in floating columns. Empty text is not missing."""
    fields = df.schema.fields
    aggregated = df.agg(*[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    return _per_column(
        aggregated,
        [
            F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").cast("bigint").alias("missing"))
            for i, f in enumerate(fields)
        ],
    )


def profile_missing_fraction(df: DataFrame) -> DataFrame:
    """Share of missing values per column, highest first, then by table position.

    Wholly missing columns (share 1) are left out; complete columns stay. An empty
    table gives no rows.
    """
    fields = df.schema.fields
    aggregated = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    rows = _per_column(
        aggregated,
        [
            F.struct(
                F.lit(f.name).alias("column"),
                F.try_divide(F.col(f"m{i}"), F.col("n")).cast("double").alias("fraction"),
                F.lit(i).alias("position"),
            )
            for i, f in enumerate(fields)
        ],
    )
    return (
        rows.where(F.col("fraction").isNotNull() & (F.col("fraction") != 1.0))
        .orderBy(F.col("fraction").desc(), F.col("position").asc())
        .select("column", "fraction")
    )


def profile_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Quartiles interpolate linearly between closest ranks. Rows are first counted per distinct
    value; these are range-partitioned, and ranks follow from sums over the partitions before,
    so no task holds all values of a column. :func:`approx_quartiles` is cheaper.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    spark = df.sparkSession
    checkpoint_dir(spark)
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(quoted(c)).cast("double").alias("value"))
        for i, c in enumerate(columns)
    ]))).where("value IS NOT NULL")
    counted = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = counted.repartitionByRange(parts, "position", "value").withColumn(
        "part", F.spark_partition_id()
    ).checkpoint()

    column = Window.partitionBy("position")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition and column, whatever the number of values.
    sums = fixed.groupBy("position", "part").agg(
        F.sum("n").alias("rows"), F.sum(F.col("value") * F.col("n")).alias("total")
    ).select(
        "position", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(column).alias("count"),
        (F.sum("total").over(column) / F.sum("rows").over(column)).alias("mean"),
    )
    up_to = Window.partitionBy("position", "part").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = fixed.join(F.broadcast(sums), ["position", "part"]).withColumn(
        "ranks", F.col("before") + F.sum("n").over(up_to)
    )

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("ranks") > rank, F.col("value")))

    quartiles = []
    for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        rank = (F.col("count") - 1) * share
        quartiles += [at_rank(F.floor(rank)).alias(f"{name}_low"), at_rank(F.ceil(rank)).alias(f"{name}_high")]
    squares = F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2)
    summary = ranked.groupBy("position", "count", "mean").agg(
        squares.alias("squares"), F.min("value").alias("min"), F.max("value").alias("max"), *quartiles
    )

    def between(name: str, share: float) -> Column:
        rank = (F.col("count") - 1) * share
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        return (low + (high - low) * (rank - F.floor(rank))).alias(name)

    names = spark.createDataFrame(list(enumerate(columns)), "position int, column string")
    return names.join(summary, "position", "left").orderBy("position").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"),
        "min", between("p25", 0.25), between("p50", 0.5), between("p75", 0.75), "max",
    )


def approx_quartiles(
    df: DataFrame, column: str = "electric_range", accuracy: int = 10_000
) -> DataFrame:
    """Quartiles as actual column values with rank error at most ``1/accuracy`` of the count.

    ``percentile_approx`` keeps a fixed-size sketch per partition and merges them,
    so it scales to any number of rows and distinct values.
    """
    q = F.percentile_approx(F.col(quoted(column)), [0.25, 0.5, 0.75], accuracy)
    field_type = df.schema[column].dataType.simpleString()
    return df.agg(q.alias("q")).select(
        F.col("q")[0].cast(field_type).alias("p25"),
        F.col("q")[1].cast(field_type).alias("p50"),
        F.col("q")[2].cast(field_type).alias("p75"),
    )


def value_counts(df: DataFrame, column: str = "county", value_name: str = "value") -> DataFrame:
    """Frequency of each non-null value, highest first, then value ascending."""
    c = F.col(quoted(column))
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias(value_name))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(value_name).asc())
    )


def top_k(df: DataFrame, column: str = "county", k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values (ties at the boundary by value)."""
    return value_counts(df, column, value_name=column).limit(k)


DESCRIBE_DEFAULT_COLUMNS = tuple(NUMERIC_FIELDS)


# Reference SQL (DuckDB) over the view ``registrations``.
PROFILE_SHAPE_SQL = "SELECT COUNT(*)::BIGINT AS rows, 28::INTEGER AS columns FROM registrations"
VALUE_COUNTS_SQL = (
    "SELECT county AS value, COUNT(*)::BIGINT AS count FROM registrations WHERE county IS NOT NULL "
    "GROUP BY county ORDER BY count DESC, value ASC"
)
TOP_COUNTIES_SQL = (
    "SELECT county, COUNT(*)::BIGINT AS count FROM registrations WHERE county IS NOT NULL "
    "GROUP BY county ORDER BY count DESC, county ASC LIMIT 20"
)


def _per_column_sql(template: str) -> str:
    from evlake.schemas import RECORD_FIELDS

    return " UNION ALL ".join(template.format(c=c) for c in RECORD_FIELDS)


PROFILE_DISTINCT_SQL = _per_column_sql(
    "SELECT '{c}' AS column, COUNT(DISTINCT \"{c}\")::BIGINT AS distinct_count, "
    "COUNT(*)::BIGINT AS row_count FROM registrations"
)
PROFILE_MISSING_SQL = _per_column_sql(
    "SELECT '{c}' AS column, (COUNT(*) FILTER (WHERE \"{c}\" IS NULL))::BIGINT AS missing FROM registrations"
)


def _describe_sql() -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL

    parts = [
        f"SELECT '{c}' AS column, COUNT({c})::BIGINT AS count, AVG({c})::DOUBLE AS mean, "
        f"STDDEV_SAMP({c})::DOUBLE AS std, MIN({c})::DOUBLE AS min, "
        f"QUANTILE_CONT({c}, 0.25)::DOUBLE AS p25, QUANTILE_CONT({c}, 0.5)::DOUBLE AS p50, "
        f"QUANTILE_CONT({c}, 0.75)::DOUBLE AS p75, MAX({c})::DOUBLE AS max FROM typed"
        for c in NUMERIC_FIELDS
    ]
    return f"WITH typed AS ({TYPED_REGISTRATIONS_SQL}) " + " UNION ALL ".join(parts)


PROFILE_DESCRIBE_SQL = _describe_sql()


def _missing_fraction_sql() -> str:
    from evlake.schemas import RECORD_FIELDS

    parts = [
        f"SELECT '{c}' AS col, {i} AS position, "
        f"(COUNT(*) FILTER (WHERE \"{c}\" IS NULL))::DOUBLE / NULLIF(COUNT(*), 0) AS fraction FROM registrations"
        for i, c in enumerate(RECORD_FIELDS)
    ]
    return (
        "WITH m AS (" + " UNION ALL ".join(parts) + ") "
        'SELECT col AS "column", fraction FROM m WHERE fraction IS NOT NULL AND fraction <> 1.0 '
        "ORDER BY fraction DESC, position"
    )


PROFILE_MISSING_FRACTION_SQL = _missing_fraction_sql()
