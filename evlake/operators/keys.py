"""Dense, ordered integer surrogate keys that do not pass through one task.

Members are range-partitioned and sorted on their natural key, then written as a
reliable checkpoint so that the partitioning is fixed. The row's index inside its
partition comes from ``monotonically_increasing_id`` (partition id in the upper
bits, position in the lower 33 bits). Per-partition counts (one row per
partition) give each partition's offset by a running sum, and the offsets are
joined back as a small broadcast. The only global step moves one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlake.functions import quoted
from evlake.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_dense_ids(
    members: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: int | DataFrame = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number distinct ``members`` 1..n (plus ``start``) in ascending order of ``keys``.

    ``members`` must already be distinct on ``keys``. ``start`` is an offset: an
    int, or a one-row, one-column DataFrame (such as the current maximum ID of a
    dimension) that is cross-joined as a single value. The result has ``id_col``
    first, then the member's columns.
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    order = [F.col(quoted(k)).asc_nulls_last() for k in keys]
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {"_part": F.shiftright("_mid", 33), "_pos": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))}
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part")
    base = F.col("_offset") + F.col("_pos") + F.lit(1)
    if isinstance(start, DataFrame):
        start_df = start.select(F.col(start.columns[0]).cast("bigint").alias("_start"))
        numbered = numbered.crossJoin(F.broadcast(start_df.limit(1)))
        base = base + F.coalesce(F.col("_start"), F.lit(0))
    else:
        base = base + F.lit(int(start))
    member_cols = [F.col(quoted(c)) for c in members.columns]
    return numbered.select(base.cast("int").alias(id_col), *member_cols)


def extend_dense_ids(
    existing: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add new members to a numbered dimension without changing existing IDs.

    Candidates already present (matched on ``keys``, exact values) are dropped;
    the rest are numbered from the current maximum ID plus one, in ascending order
    of ``keys``. Returns the whole dimension: existing rows, then new ones.
    """
    key_cols = [quoted(k) for k in keys]
    new_members = candidates.select(*key_cols).distinct().join(
        existing.select(*key_cols), list(keys), "left_anti"
    )
    current_max = existing.agg(F.max(id_col).alias("_max"))
    numbered = assign_dense_ids(new_members, keys, id_col, start=current_max)
    cols = [id_col, *keys]
    return existing.select(*[quoted(c) for c in cols]).unionByName(
        numbered.select(*[quoted(c) for c in cols])
    )
