"""Ranked lexical search: the best documents of a collection for each of many item texts.

One pass over the texts notes which item terms every document has. The documents are then
searched block by block: those that have the same terms of an item share a presence mask, the
highest possible score of each mask follows from the block's best occurrence of each term, and
masks are evaluated from the highest down until none can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlake.llm.words import read_words
from evlake.session import checkpoint_dir, fresh_work_dir

#: Text of the items searched in one pass over the documents; more items take more passes.
ITEM_BYTES = 8_000_000
#: Most places (term of an item, document) looked at together, and documents evaluated first.
BLOCK_PLACES, FIRST_DOCUMENTS = 4_000_000, 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class _Items:
    """Item ids, the distinct hashes of all their terms, and each item's terms with repeats."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _read_items(rows: pa.Table) -> _Items:
    found: dict[int, list[np.ndarray]] = {}
    ids = rows.column("id").to_pylist()
    for words in read_words(rows.column("text"), separator=_SEPARATOR):
        for k in range(words.rows):
            found.setdefault(ids[words.row + k], []).append(words.hashes[words.first[k] : words.first[k + 1]])
    counted = [np.unique(np.concatenate(hashes), return_counts=True) for hashes in found.values()]
    vocabulary = np.unique(np.concatenate([hashes for hashes, _ in counted]))
    return _Items(
        list(found), vocabulary, [np.searchsorted(vocabulary, hashes) for hashes, _ in counted],
        [repeats for _, repeats in counted],
    )


def _item_terms(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> the number of terms, and which item terms occur how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text"), separator=_SEPARATOR):
                at = np.searchsorted(vocabulary, words.hashes)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes if len(vocabulary) else at < 0
                place = words.text_of()[known] * len(vocabulary) + at[known]
                place, times = np.unique(place, return_counts=True)
                text = place // max(1, len(vocabulary))
                cuts = pa.array(np.searchsorted(text, np.arange(words.rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(words.row, words.rows), pa.array(words.counts.astype(np.int64)),
                        pa.ListArray.from_arrays(cuts, pa.array((place - text * len(vocabulary)).astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                    ],
                    names=["id", "n", "terms", "times"],
                )

    return find


class _Best:
    """The highest-scoring documents of one item so far, equal scores by ascending id."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores = np.zeros(0, dtype=np.int64)
        self.docs = np.zeros(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """The lowest score that could still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        able = scores >= self.least
        scores, docs = np.concatenate([self.scores, scores[able]]), np.concatenate([self.docs, docs[able]])
        order = np.lexsort((docs, -scores))[: self.size]
        self.scores, self.docs = scores[order], docs[order]


def _presence_masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a (term, document) matrix as rows, and each document's number among them."""
    bits = np.packbits(present, axis=0).T
    packed = np.zeros((len(bits), -(-bits.shape[1] // 8) * 8), dtype=np.uint8)
    packed[:, : bits.shape[1]] = bits
    words = packed.view(np.uint64)
    if words.shape[1] == 1:
        _, first, group = np.unique(words[:, 0], return_index=True, return_inverse=True)
    else:
        _, first, group = np.unique(words, axis=0, return_index=True, return_inverse=True)
    return present[:, first].T, group.reshape(-1)


def evaluate_masks(values: np.ndarray, docs: np.ndarray, best: _Best) -> int:
    """Add the best columns of ``values`` (term, document) to ``best``; returns how many were summed.

    The sum of a mask's highest values bounds the scores of its documents, so evaluation ends with
    the first mask whose bound is below the lowest score that could still enter.
    """
    present = values > 0
    held = np.flatnonzero(present.any(axis=0))
    if not len(held):
        return 0
    masks, group = _presence_masks(present[:, held])
    bound = masks @ values.max(axis=1)
    order = np.argsort(-bound, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    by_rank = held[np.argsort(rank[group], kind="stable")]
    upto = np.cumsum(np.bincount(rank[group], minlength=len(order)))
    mask, done, goal = 0, 0, FIRST_DOCUMENTS
    while mask < len(order) and bound[order[mask]] >= best.least:
        mask = int(np.searchsorted(upto, done + goal)) + 1
        stop = int(upto[min(mask, len(upto)) - 1])
        some = by_rank[done:stop]
        best.add(values[:, some].sum(axis=0), docs[some])
        done, goal = stop, goal * 2
    return done


def _search(
    items: _Items, weights: np.ndarray, documents: int, all_terms: int, top: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, n, terms, times) -> the ``top`` documents of a task for each item."""
    widest = max((len(t) for t in items.terms), default=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in items.ids]
        for whole in batches:
            size = max(64, BLOCK_PLACES // max(1, widest))
            for lo in range(0, len(whole), size):
                batch = whole.slice(lo, size)
                docs, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
                length = 75 + (25 * n * documents) // all_terms
                doc = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * length[doc]))
                # The block's places in the order of their terms.
                order = np.argsort(term, kind="stable")
                doc, value, cuts = doc[order], value[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
                for terms, repeats, found in zip(items.terms, items.repeats, best, strict=True):
                    held = np.flatnonzero(cuts[terms + 1] > cuts[terms])
                    if not len(held):
                        continue
                    values = np.zeros((len(held), len(batch)), dtype=np.int64)
                    for row, k in enumerate(held):
                        part = slice(cuts[terms[k]], cuts[terms[k] + 1])
                        values[row, doc[part]] = value[part] * repeats[k]
                    evaluate_masks(values, docs, found)
        ids = np.repeat(np.array(items.ids, dtype=np.int64), [len(b.docs) for b in best])
        if len(ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("docs", "scores"))],
                names=["item", "doc", "score"],
            )

    return search


def _rank_group(spark: SparkSession, docs: DataFrame, rows: pa.Table, top: int) -> DataFrame:
    items = _read_items(rows)
    path = f"{fresh_work_dir(spark, 'search')}/terms"
    docs.mapInArrow(_item_terms(items.vocabulary), "id bigint, n bigint, terms array<int>, times array<int>").where(
        "n > 0"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    documents, all_terms = found.agg(F.count(F.lit(1)), F.sum("n")).first()
    # At most one row for each term of these items.
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    df = np.zeros(len(items.vocabulary), dtype=np.int64)
    df[[r["term"] for r in holding]] = [r["count"] for r in holding]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    search = _search(items, weights, documents, all_terms or 1, top)
    return found.where(F.size("terms") > 0).mapInArrow(search, "item bigint, doc bigint, score bigint")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` highest-scoring documents for each item, by the terms that they share.

    Terms are the longest runs of ASCII letters and digits and characters beyond ASCII; only A-Z
    is lower-cased. With N documents that have terms, L terms in all of them, n in one document and
    df documents holding a term, the term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and a
    document that holds it tf times scores w (10^9 tf div (1000 tf + 12 m)) with
    m = 75 + (25 n N div L). Scores are sums over the item's terms, repeats included.

    Returns ``item_id_col``, ``rank`` (from 1), ``id_col`` and ``score``; only scores above 0, and
    equal ones by ascending id. Null or empty texts have no terms: such documents don't count and
    such items find nothing. Rows without an id are left out. An item row that repeats id and text
    counts once; texts that share an id make up one item. Repeated documents are ranked each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text")
    )
    wanted = items.where(F.col(f"`{item_id_col}`").isNotNull() & F.col(f"`{item_text_col}`").isNotNull()).select(
        F.col(f"`{item_id_col}`").cast("bigint").alias("id"), F.col(f"`{item_text_col}`").alias("text")
    ).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // ITEM_BYTES))
    found = None
    for group in range(groups):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        if len(rows):
            ranked = _rank_group(spark, texts, rows, top)
            found = ranked if found is None else found.union(ranked)
    if found is None:
        found = spark.createDataFrame([], "item bigint, doc bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
