"""Approximate nearest neighbours by inner product: few random projections, indexed by a kd-tree.

One more component gives all candidates the same length, which turns the largest inner product
into the smallest distance. Gaussian projections are stable: a squared projected distance over the
squared true distance follows a chi-square distribution. So candidates are taken in the order of
their projected distance, a leaf of the tree at a time, and compared on the full vectors, until the
chi-square test says that a nearer one would, with the wanted confidence, have come already.

The upper levels of the tree split the candidates into cells that fit a task. A query first
searches its own cell. What it finds there bounds which other cells can still hold nearer ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlake.session import checkpoint_dir, fresh_work_dir

#: Projected dimensions, and the confidence that a nearer vector is not left out.
PROJECTIONS, CONFIDENCE = 8, 0.97
#: Vectors that the cells' borders are fitted on; all vectors are then put into cells.
SAMPLE_ROWS = 20_000
#: Vectors aimed at in a cell and in a leaf, and most queries of a cell that one task takes.
CELL_ROWS, LEAF_ROWS, QUERY_ROWS = 65_536, 512, 16_384


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """Value that a chi-square variable stays below with ``confidence`` (Wilson and Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(confidence) * spread**0.5) ** 3


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Boxes:
    """A kd-tree as the boxes of its leaves, each with the rows that lie in it."""

    def __init__(self, points: np.ndarray, leaf_rows: int, everywhere: bool = False) -> None:
        """With ``everywhere`` the boxes fill all of space, so that later points fit one."""
        size = points.shape[1]
        pending = [(np.arange(len(points)), np.full(size, -np.inf), np.full(size, np.inf))]
        self.rows: list[np.ndarray] = []
        low, high = [], []
        while pending:
            rows, lo, hi = pending.pop()
            inside = points[rows]
            axis = int(np.argmax(inside.max(axis=0) - inside.min(axis=0))) if len(rows) else 0
            cut = np.median(inside[:, axis]) if len(rows) > leaf_rows else None
            left = inside[:, axis] < cut if cut is not None else np.zeros(0, dtype=bool)
            if not left.any():
                self.rows.append(rows)
                low.append(lo if everywhere else inside.min(axis=0))
                high.append(hi if everywhere else inside.max(axis=0))
                continue
            upto, since = hi.copy(), lo.copy()
            upto[axis] = since[axis] = cut
            pending += [(rows[left], lo, upto), (rows[~left], since, hi)]
        self.low, self.high = np.array(low), np.array(high)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each box, 0 inside."""
        total = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            at = points[:, axis, None]
            total += np.maximum(np.maximum(self.low[:, axis] - at, at - self.high[:, axis]), 0) ** 2
        return total


@dataclass
class _Space:
    """How vectors of one length are projected, and the cells of their projections."""

    directions: np.ndarray
    longest: float
    cells: Boxes | None = None
    first_cell: int = 0

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return scaled @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return _units(vectors) @ self.directions[:-1]


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Nearest:
    """The ``size`` largest inner products of each query so far, as scaled products and rows."""

    def __init__(self, queries: int, size: int, least: np.ndarray) -> None:
        self.size, self.least = size, least.copy()
        self.query, self.row = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.product = np.zeros(0)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, row, product = (np.concatenate(parts) for parts in zip((self.query, self.row, self.product), *found))
        order = np.lexsort((row, -product, query))
        query, row, product = query[order], row[order], product[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.size
        self.query, self.row, self.product = query[keep], row[keep], product[keep]
        full = rank == self.size - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], product[full])


def search_cell(
    candidates: np.ndarray, projected: np.ndarray, queries: np.ndarray, seen_from: np.ndarray,
    least: np.ndarray, size: int, limit: float,
) -> _Nearest:
    """Nearest ``candidates`` of unit ``queries``; both also projected (``projected``, ``seen_from``).

    Candidates are at most 1 long. A query visits the leaves by ascending distance of their boxes.
    It stops when the squared distance to the next leaf is over ``limit`` times the squared true
    distance of the last of its ``size`` nearest; ``least`` are inner products that earlier ones had.
    """
    tree = Boxes(projected, LEAF_ROWS)
    nearest = _Nearest(len(queries), size, least)
    away = tree.distances(seen_from)
    order = np.argsort(away, axis=1)
    visited, wave = 0, 1
    active = np.arange(len(queries))
    while visited < order.shape[1] and len(active):
        stop = min(visited + wave, order.shape[1])
        leaf = order[active, visited:stop]
        # For unit q and x made as long, |q - x|^2 = 2 - 2 q.x
        open_ = away[active[:, None], leaf] <= limit * (2 - 2 * nearest.least[active])[:, None]
        asks, column = np.nonzero(open_)
        leaf, asks = leaf[asks, column], active[asks]
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.searchsorted(leaf[by_leaf], np.arange(len(tree.rows) + 1))
        found = []
        for k in np.flatnonzero(np.diff(cuts)):
            who, rows = asks[by_leaf[cuts[k] : cuts[k + 1]]], tree.rows[k]
            products = queries[who] @ candidates[rows].T
            enough = nearest.least[who]
            if len(rows) > size and enough.min() <= -1:
                enough = np.maximum(enough, np.partition(products, -size, axis=1)[:, -size])
            i, j = np.nonzero(products >= enough[:, None])
            found.append((who[i], rows[j], products[i, j]))
        if found:
            nearest.add(found)
        active = active[open_[:, -1]]
        visited, wave = stop, wave * 2
    return nearest


def _place(
    spaces: dict[int, _Space], home_only: bool, limit: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(node, vector, query, least, home) -> a row for each cell that the vector belongs to or must search."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths):
                part, space = batch.take(pa.array(np.flatnonzero(lengths == length))), spaces[int(length)]
                asking = part.column("query").to_numpy(zero_copy_only=False).astype(bool)
                vectors = _matrix(part.column("vector"))
                points = np.where(asking[:, None], space.queries(vectors), space.candidates(vectors))
                away = space.cells.distances(points)
                home = np.zeros_like(away, dtype=bool)
                home[np.arange(len(away)), away.argmin(axis=1)] = True
                least = part.column("least").to_numpy(zero_copy_only=False)
                inside = home if home_only else ~home & (away <= limit * (2 - 2 * least)[:, None])
                row, cell = np.nonzero(inside)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array((cell + space.first_cell).astype(np.int32))],
                    names=[*part.schema.names, "cell"],
                )

    return place


def _search(spaces: dict[int, _Space], size: int, limit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task's candidates and queries of one cell -> the nearest nodes of each query."""

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            empty = pa.array([], pa.int64())
            return pa.table({"query": empty, "near": empty, "product": pa.array([], pa.float64())})
        rows, asks = (_matrix(t.column("vector").combine_chunks()) for t in (candidates, queries))
        space = spaces[rows.shape[1]]
        found = search_cell(
            rows / space.longest, space.candidates(rows), _units(asks), space.queries(asks),
            queries.column("least").to_numpy(), size, limit,
        )
        return pa.table({
            "query": queries.column("node").to_numpy()[found.query], "near": candidates.column("node").to_numpy()[found.row],
            "product": found.product,
        })

    return search


def _norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors -> for each number of components in a batch, the number of vectors and the largest norm."""
    for batch in batches:
        column = batch.column("vector")
        lengths = np.diff(column.offsets.to_numpy())
        for length in np.unique(lengths):
            vectors = _matrix(column.take(pa.array(np.flatnonzero(lengths == length))))
            largest = np.abs(vectors).max()
            norm = largest * np.linalg.norm(vectors / largest, axis=1).max()
            yield pa.RecordBatch.from_arrays(
                [pa.array([length], pa.int32()), pa.array([len(vectors)]), pa.array([norm])], names=["d", "n", "m"]
            )


def _spaces(nodes: DataFrame, projections: int) -> dict[int, _Space]:
    """Projections and cells for every length of vector that occurs, from a bounded sample."""
    norms = nodes.select("vector").mapInArrow(_norms, "d int, n bigint, m double")
    totals = norms.groupBy("d").agg(F.sum("n").alias("n"), F.max("m").alias("m")).collect()
    spaces, first = {}, 0
    for row in sorted(totals):
        directions = np.random.default_rng(row["d"]).normal(size=(row["d"] + 1, projections))
        space = _Space(directions, row["m"], first_cell=first)
        sample = nodes.where(F.size("vector") == row["d"]).orderBy("node").limit(SAMPLE_ROWS).select("vector").toArrow()
        points = space.candidates(_matrix(sample.column("vector").combine_chunks()))
        space.cells = Boxes(points, max(1, len(points) * CELL_ROWS // row["n"]), everywhere=True)
        spaces[row["d"]], first = space, first + len(space.cells.low)
    return spaces


def _dealt(placed: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Rows of a cell dealt over its blocks, each copied to meet all blocks of the other side."""
    # A row for each cell: their number is bounded by the sample.
    joined = placed.join(F.broadcast(sizes), "cell")
    return joined.withColumn(own, F.pmod(F.xxhash64("node"), F.col(f"{own}s")).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
    ).select("cell", "block", "part", "node", "vector", "least")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    projections: int = PROJECTIONS, confidence: float = CONFIDENCE,
) -> DataFrame:
    """For each row of ``queries``, about the ``top`` rows of ``vectors`` with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the inner product in double
    precision; equal scores by ascending id. Each of the true nearest is found with at least about
    the given ``confidence``. A query never finds rows with its own id. Vectors of another length
    than the query's are no candidates. Null, empty or zero vectors, those with null or non-finite
    components, and rows without an id take no part. Equal vectors are compared once, so large
    groups of copies cost no more, and each of their rows can be found. A row that repeats id and
    vector counts once; query rows that share an id ask together. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    folder = fresh_work_dir(spark, "nearest")
    limit = chi_square_quantile(confidence, projections)

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).withColumn(
            "node", F.xxhash64("vector")
        )

    # Of equal vectors, a query needs the smallest ids: one more than asked for, in case one is its own.
    order = Window.partitionBy("node").orderBy("id")
    ranked_copies = usable(vectors).withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= top + 1)
    again = F.lag("id").over(order).eqNullSafe(F.col("id"))
    ranked_copies.withColumn("again", again).where(~F.col("again")).drop("again").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    nodes = rows.where("place = 1").select("node", "vector")
    usable(queries).withColumnRenamed("id", "query_id").dropDuplicates(["query_id", "node"]).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    spaces = _spaces(nodes, projections)
    asking = asked.where(F.size("vector").isin(list(spaces))).dropDuplicates(["node"])

    placing = "node bigint, vector array<double>, query boolean, least double, cell int"

    def placed(frame: DataFrame, asks: bool, least: Column, home_only: bool) -> DataFrame:
        rows = frame.select("node", "vector", F.lit(asks).alias("query"), least.alias("least"))
        return rows.mapInArrow(_place(spaces, home_only, limit), placing).checkpoint()

    nothing = F.lit(-1.0)
    cells = placed(nodes, False, nothing, True)
    counts = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("blocks"))

    def search(asks: DataFrame) -> DataFrame:
        parts = asks.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("parts"))
        sizes = counts.join(parts, "cell")
        one, two = _dealt(cells, sizes, "block", "part"), _dealt(asks, sizes, "part", "block")
        keys = ["cell", "block", "part"]
        return one.groupBy(*keys).cogroup(two.groupBy(*keys)).applyInArrow(
            _search(spaces, top + 1, limit), "query bigint, near bigint, product double"
        )

    at_home = search(placed(asking, True, nothing, True)).checkpoint()
    best = Window.partitionBy("query").orderBy(F.desc("product"), "near")
    last = at_home.withColumn("r", F.row_number().over(best)).where(F.col("r") == top + 1).select(
        F.col("query").alias("node"), F.col("product").alias("least")
    )
    elsewhere = search(placed(asking.join(last, "node", "left"), True, F.coalesce("least", nothing), False))
    near = at_home.union(elsewhere).withColumn("r", F.row_number().over(best)).where(F.col("r") <= top + 1)

    matches = asked.join(near.withColumnRenamed("query", "node").select("node", "near"), "node").join(
        rows.select(F.col("node").alias("near"), F.col("id").alias("found"), F.col("vector").alias("other")), "near"
    ).where("found != query_id")
    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    scored = matches.groupBy("query_id", "found").agg(F.max(product).alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select(
        "query_id", "rank", F.col("found").alias(id_col), "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
