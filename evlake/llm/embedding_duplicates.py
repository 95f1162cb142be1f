"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside cells.

Every vector is compared with those of its own cell and of the next nearest ones, so the work grows
in proportion to the vectors. Links that cross more cells can be missed. On request, a vector is
compared in every cell whose border is so near that a link could cross it instead: for two unit vectors
with a cosine of at least s, the distance is at most sqrt(2 - 2s); if they lie in different cells, one
of them is within half of that of the plane between the two centres. That finds every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.components import connected_components
from evlake.session import checkpoint_dir

#: Vectors that the cell centres are fitted on; all vectors are then put into cells.
SAMPLE_ROWS = 20_000
#: Aimed-at vectors for each cell, and the most that one block of a cell holds on average.
CELL_ROWS, BLOCK_ROWS = 1024, 8192
#: Nearest cells that a vector is compared in.
CELLS_SEARCHED = 3


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_centres(units: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` cells, from a fixed start."""
    cells = max(1, min(cells, len(units)))
    centres = units[np.linspace(0, len(units) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


class _Cells:
    """Which cell a vector of one length belongs to, and which others it may have links in.

    The cells are numbered from ``first``, so that those of different lengths differ.
    """

    def __init__(self, centres: np.ndarray, cosine: float, first: int, searched: int | None) -> None:
        self.centres, self.first, self.searched = centres, first, searched
        self.reach = np.sqrt(max(0.0, 2 - 2 * cosine)) / 2 + 1e-9
        self.apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))

    def of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = units @ self.centres.T
        home = near.argmax(axis=1)
        if self.searched is not None:
            inside = np.zeros(near.shape, dtype=bool)
            some = np.argpartition(-near, min(self.searched, near.shape[1]) - 1, axis=1)[:, : self.searched]
            np.put_along_axis(inside, some, True, axis=1)
            inside[np.arange(len(units)), home] = True
            return home, inside
        gap = (near[np.arange(len(units)), home][:, None] - near) / self.apart[home]
        inside = gap <= self.reach
        inside[np.arange(len(units)), home] = True
        return home, inside


def _spread(cells: dict[int, _Cells]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(node, copies, vector) -> one row for each cell that the vector is compared in."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 2000):
                rows = batch.slice(lo, 2000)
                lengths = pc.list_value_length(rows.column("vector"))
                for length in lengths.unique().to_pylist():
                    part, of_length = rows.filter(pc.equal(lengths, length)), cells[length]
                    _, inside = of_length.of(_units(part.column("vector")))
                    row, cell = np.nonzero(inside)
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(row)).columns, pa.array(cell + of_length.first)],
                        names=["node", "copies", "vector", "cell"],
                    )

    return spread


def _compare(every: dict[int, _Cells], cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links between two blocks of a cell: their number by vector, and a spanning forest."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, first, second = (k.as_py() for k in key)
        node = table.column("node").to_numpy()
        order = np.argsort(node, kind="stable")
        table, node = table.take(pa.array(order)), node[order]
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        units = _units(table.column("vector").combine_chunks())
        cells = every[units.shape[1]]
        cell -= cells.first
        home, inside = cells.of(units)
        linked, found = np.zeros(len(node), dtype=np.int64), []
        # Every link that counts here has an end that is at home in this cell.
        at_home = np.flatnonzero(home == cell)
        for lo in range(0, len(at_home), 512):
            rows = at_home[lo : lo + 512]
            near = units[rows] @ units.T >= cosine
            if first != second:
                near &= block[rows, None] != block[None, :]
            near[np.arange(len(rows)), rows] = False
            i, j = np.nonzero(near)
            i = rows[i]
            # A pair that also meets in a lower cell is left to that cell.
            other = home[j]
            mine = (other == cell) | ~inside[i, other] | (cell < other)
            i, j = i[mine], j[mine]
            np.add.at(linked, i, copies[j])
            visiting = home[j] != cell
            np.add.at(linked, j[visiting], copies[i[visiting]])
            found += [np.stack([i, j]), np.stack([j[visiting], i[visiting]])]
        i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        part = np.arange(len(node))
        while len(i):
            before = part.copy()
            np.minimum.at(part, i, part[j])
            part = part[part]
            if (before == part).all():
                break
        some = np.flatnonzero(linked)
        return pa.table(
            {"node": node[some], "linked": linked[some], "smallest": node[part[some]]}
        )

    return compare


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
    searched: int | None = CELLS_SEARCHED,
) -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``, and their groups.

    Each vector is compared in its ``searched`` nearest cells. That finds nearly all links, and none
    that isn't one; with None, every link is found, at a cost that can grow with the square of the
    vectors.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the row that stands for its
    group). Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing. Only vectors of the same length can link. Equal vectors, repeated rows too,
    link with each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    given = vectors.schema[vector_col].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.select("id", "vector", F.when(usable, F.xxhash64("vector")).alias("node"))
    classes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
        F.first("vector").alias("vector"),
    ).checkpoint()
    totals = classes.groupBy(F.size("vector").alias("d")).count().orderBy("d").collect()
    sample = classes.orderBy("node").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = sample.column("vector").combine_chunks()
    cells, first = {}, 0
    for length, total in totals:
        # Links are found with any centres; a length that the sample lacks gets a single cell.
        units = sample.filter(pc.equal(pc.list_value_length(sample), length))
        units = _units(units) if len(units) else np.eye(1, length)
        cells[length] = _Cells(spherical_centres(units, -(-total // CELL_ROWS)), cosine, first, searched)
        first += len(cells[length].centres)

    placed = classes.select("node", "copies", "vector").mapInArrow(
        _spread(cells), f"node bigint, copies bigint, vector {kind}, cell bigint"
    ).checkpoint()
    # A row for each cell: their number is bounded by the sample.
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")
    )
    blocked = placed.join(F.broadcast(sizes), "cell").withColumn(
        "block", F.pmod(F.xxhash64("node", "cell"), F.col("blocks")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = blocked.select(
        "node", "copies", "vector", "cell", "block",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
    ).groupBy("cell", "one", "two").applyInArrow(
        _compare(cells, cosine), "node bigint, linked bigint, smallest bigint"
    ).checkpoint()
    joined = connected_components(found.select("node", "smallest"))
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    parts = classes.select("node", "copies", "first_id").join(counts, "node", "left").join(
        joined, "node", "left"
    ).withColumn("part", F.coalesce("component", "node"))
    smallest = parts.groupBy("part").agg(F.min("first_id").alias("smallest"))
    known = parts.join(smallest, "part").select(
        "node", "smallest", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    result = rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("links").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"),
    )
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more, with one kept of each."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
