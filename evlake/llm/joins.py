"""Joins whose side is broadcast only after a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A side of at most so many (key, key) rows, 32 MB, is sent to all executors.
BROADCAST_ROWS = 2_000_000


def small_or_shuffled(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A checkpointed frame, marked for broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def without_rows(
    docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose hash of id and text is in ``dropped.node``."""
    name = "_dropped"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    nodes = dropped.select(F.col("node").alias(name)).distinct().checkpoint()
    node = F.xxhash64(f"`{id_col}`", f"`{text_col}`")
    kept = docs.join(small_or_shuffled(nodes), node == F.col(name), "left_anti")
    return kept.select(*[f"`{c}`" for c in docs.columns])
