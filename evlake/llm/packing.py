"""Packing texts into training batches of similar length, with the least padding.

The lengths of all texts form one histogram. Dynamic programming over it picks the bucket
lengths that need the fewest padding tokens in total. Inside a bucket, every batch holds as
many texts as its token budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlake.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def best_bucket_lengths(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths with the least total padding.

    ``lengths`` are distinct and ascending; every text is padded to the smallest bucket
    length that holds it. Of equally good choices, the one with fewer buckets is returned.
    """
    if not len(lengths):
        return []
    size = np.asarray(lengths, dtype=np.float64)
    texts = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64))])
    n = len(size)
    best = np.concatenate([[0.0], size * texts[1:]])
    cuts = [np.zeros(n + 1, dtype=np.int64)]
    while len(cuts) < buckets:
        total, cut = best.copy(), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            padded = best[:j] + size[j - 1] * (texts[j] - texts[:j])
            cut[j] = int(np.argmin(padded))
            total[j] = padded[cut[j]]
        if total[n] >= best[n]:
            break
        best = total
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        chosen.append(int(lengths[j - 1]))
        j = int(cut[j])
    return chosen[::-1]


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def pack_batches(
    docs: DataFrame,
    tokens: Column,
    id_col: str = "doc_id",
    max_length: int = 2048,
    buckets: int = 12,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a place in a batch.

    ``tokens`` is the document's number of tokens. Documents longer than ``max_length`` are
    cut into pieces, so nothing is dropped. Returns one row per piece: ``id_col``, ``piece``
    (from 0), ``first_token``, ``n_tokens``, ``bucket_length`` (what the piece is padded to),
    ``batch`` (from 0 in each bucket) and ``slot`` in the batch. All batches of a bucket
    are full but its last.

    Documents without tokens, or with a null number of them, get one piece of 0 tokens in
    bucket length 0 with null ``batch`` and ``slot``. Repeated rows are packed as often as
    they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("bigint").alias("tokens"),
    )
    pieces = sized.withColumn(
        "piece",
        F.explode(F.sequence(
            F.lit(0), F.greatest(F.expr(f"(tokens - 1) div {max_length}"), F.lit(0)).cast("int")
        )),
    ).select(
        "id", "piece", (F.col("piece").cast("bigint") * max_length).alias("first_token"),
        F.least(F.lit(max_length), F.expr(f"tokens - piece * {max_length}L")).alias("n_tokens"),
    ).checkpoint()
    histogram = sorted(
        (r["n_tokens"], r["count"])
        for r in pieces.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    chosen = best_bucket_lengths([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    bucket = F.element_at(
        F.filter(F.array(*map(F.lit, chosen)), lambda b: b >= F.col("n_tokens")), 1
    ) if chosen else F.lit(0)
    placed = pieces.withColumn(
        "bucket_length", F.when(F.col("n_tokens") > 0, bucket).otherwise(0).cast("bigint")
    )

    # Number the pieces of each bucket: a fixed order, counts by partition, running sums.
    order = ["bucket_length", F.xxhash64("id", "piece")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = placed.repartitionByRange(parts, *order).sortWithinPartitions("bucket_length")
    fixed = fixed.checkpoint().withColumn("at", F.monotonically_increasing_id()).withColumns(
        {"part": F.shiftright("at", 33), "at": F.col("at").bitwiseAND(F.lit(_LOW_BITS))}
    )
    before = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = fixed.groupBy("bucket_length", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first_at")
    ).select(
        "bucket_length", "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_at")).alias("shift"),
    )
    # One row for each partition and bucket, whatever the number of documents.
    numbered = fixed.join(F.broadcast(starts), ["bucket_length", "part"])
    row, room = F.col("at") + F.col("shift"), F.lit(batch_tokens)
    capacity = F.greatest(F.floor(room / F.col("bucket_length")), F.lit(1)).cast("bigint")
    filled = F.col("n_tokens") > 0
    return numbered.select(
        F.col("id").alias(id_col), "piece", "first_token", "n_tokens", "bucket_length",
        F.when(filled, F.floor(row / capacity)).cast("bigint").alias("batch"),
        F.when(filled, row % capacity).cast("bigint").alias("slot"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 65,536 words over all documents, in up to 12 length buckets."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_batches(docs, count_words(F.col("text")))
