"""Connected components of a link graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlake.session import checkpoint_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(node, neighbour) pairs -> the same pairs with each node's smallest neighbour or itself."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")
    )
    return pairs.join(smallest, "u")


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    downward = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    downward = downward.where("u != v").distinct()
    small = _to_smallest(downward)
    return (
        small.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(small.select("u", F.col("m").alias("v")))
        .where("u != v")
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether each edge (u, v) leads to a v that leads nowhere, and no u has a second edge."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("leads"), F.lit(0).alias("led")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("leads").alias("leads"), F.max("led").alias("led"))
    return nodes.where("leads > 1 or leads = 1 and led = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two ``bigint`` columns, the ends of each link; direction, repeats and
    self-links don't matter, and nulls link nothing. Returns ``node`` and ``component``
    for every node with a link to another; nodes without one are their own component.
    Each round is a few joins and aggregations over the links, checkpointed to the
    shared folder; the number of rounds grows with the logarithm of the longest chain.
    No link or component passes through Spark's driver.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    edges = edges.distinct().checkpoint()
    while not _are_stars(edges):
        edges = _round(edges).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def kept_in_memory_and_disk(frame: DataFrame) -> DataFrame:
    """Persist a frame read several times; lost parts are computed again."""
    return frame.persist(StorageLevel.MEMORY_AND_DISK)
