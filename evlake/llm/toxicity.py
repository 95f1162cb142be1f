"""Toxicity by the nearest labelled examples, with TF-IDF cosines over all their terms.

Each term also has a weight that grows with its surplus in toxic examples, so that telling
words count most, while rare words and copies of an example still match. An inverted index
finds the nearest examples exactly. Its long posting lists are stored by blocks of examples
with each term's highest weight in the block; a block whose highest weights can't lift any
example among the nearest is skipped.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.joins import without_rows
from evlake.llm.labelled import held_out, labelled_sample, logistic_fit
from evlake.llm.words import Words, hash_ranges, read_words
from evlake.session import arrow_uri, fresh_work_dir, qualified_uri

#: Terms whose postings are stored by blocks, and examples in a block; they only change the speed.
BLOCK_TERMS = 1024
BLOCK_EXAMPLES = 64
#: Weight of terms that toxic examples hold no more often than others.
LEAST_WEIGHT = 0.02
#: Texts that are compared with the examples at once.
QUERY_ROWS = 128
#: Bytes of a stored model in one row, and rows that are passed on at once.
PIECE_BYTES = 1 << 16
PIECES = 64
STEMS = (5, 7)
_EDGES = list(b".,;:!?\"'()[]*#$%&|")


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's terms, and where each text's terms start.

    A word gives three terms: the lower-cased word without outer punctuation, and its first
    5 and 7 bytes, which inflected and compound forms share. Shorter words give fewer.
    """
    edge = np.zeros(256, dtype=bool)
    edge[_EDGES] = True
    start, end = words.start.copy(), words.end.copy()
    if len(start):
        for _ in range(4):
            end -= edge[words.data[end - 1]] & (end - start > 1)
            start += edge[words.data[start]] & (end - start > 1)
    whole = hash_ranges(words.data, start, end, True)
    terms, texts = [whole], [words.text_of()]
    for size in STEMS:
        long = np.flatnonzero(end - start > size)
        stem = hash_ranges(words.data, start[long], start[long] + size, True)
        terms.append(stem + np.uint64(size))
        texts.append(texts[0][long])
    text = np.concatenate(texts)
    order = np.argsort(text, kind="stable")
    return np.concatenate(terms)[order], np.searchsorted(text[order], np.arange(words.rows + 1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts -> their distinct terms with counts."""
    for batch in batches:
        for words in read_words(batch.column("text")):
            (terms, first), found, counts = _terms(words), [], []
            for row in range(words.rows):
                t, c = np.unique(terms[first[row] : first[row + 1]], return_counts=True)
                found.append(t.view(np.int64))
                counts.append(c.astype(np.int32))
            part = batch.slice(words.row, words.rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), part.column("label"),
                    pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32())),
                ],
                names=["id", "label", "terms", "counts"],
            )


@dataclass
class ExampleIndex:
    """Inverted index of labelled examples: frequent terms by blocks of examples, others as lists."""

    terms: np.ndarray
    idf: np.ndarray
    ids: list
    labels: np.ndarray
    blocks: list[np.ndarray]  # of each block: frequent term x example
    highest: np.ndarray  # frequent term x block: its highest weight there
    row: np.ndarray  # of each term in the blocks, or -1
    start: np.ndarray  # postings of any other term t: start[t] .. start[t + 1]
    example: np.ndarray
    weight: np.ndarray
    skipped: int = 0  # blocks that searches did not have to look at

    @classmethod
    def build(cls, terms: np.ndarray, idf: np.ndarray, rows: list) -> ExampleIndex:
        """``rows``: (id, label, term positions, counts) of each example with a known term."""
        example = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[2]) for r in rows])
        term = np.concatenate([r[2] for r in rows]) if rows else np.zeros(0, dtype=np.int32)
        weight = np.zeros(len(term), dtype=np.float32)
        ends = np.cumsum([len(r[2]) for r in rows])
        for r, end in zip(rows, ends, strict=True):
            weight[end - len(r[2]) : end] = unit(idf, r[2], r[3])
        often = np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable")[:BLOCK_TERMS]
        row = np.full(len(terms), -1)
        row[often] = np.arange(len(often))
        frequent = np.zeros((len(often), len(rows)), dtype=np.float32)
        inside = row[term] >= 0
        frequent[row[term[inside]], example[inside]] = weight[inside]
        blocks = [
            np.ascontiguousarray(frequent[:, lo : lo + BLOCK_EXAMPLES])
            for lo in range(0, len(rows), BLOCK_EXAMPLES)
        ]
        highest = np.stack([b.max(axis=1) for b in blocks], axis=1) if len(often) else frequent
        del frequent
        term, example, weight = term[~inside], example[~inside], weight[~inside]
        start = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))])
        order = np.argsort(term, kind="stable")
        return cls(
            terms, idf, [r[0] for r in rows], np.array([r[1] for r in rows], dtype=np.float64),
            blocks, highest, row, start, example[order], weight[order],
        )

    def nearest(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest positive cosines; ties go to the earlier example."""
        return next(self.nearest_of([(term, count)], k))

    def nearest_of(
        self, queries: list, k: int, leave_out: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for many (terms, counts); query i leaves out example ``leave_out`` + i."""
        for lo in range(0, len(queries), QUERY_ROWS):
            left_out = None if leave_out is None else leave_out + lo
            for cosines in self._cosines(queries[lo : lo + QUERY_ROWS], k, left_out):
                least = np.partition(cosines, -k)[-k] - 1e-6 if len(cosines) > k else 0
                best = np.flatnonzero((cosines > 0) & (cosines >= least))
                best = best[np.lexsort((best, -np.round(cosines[best], 6)))[:k]]
                yield best, cosines[best]

    def _cosines(self, queries: list, k: int, leave_out: int | None) -> np.ndarray:
        """Query x example: the cosine, or 0 in blocks without any of the query's k nearest."""
        frequent = np.zeros((len(queries), len(self.highest)), dtype=np.float32)
        found = np.zeros((len(queries), len(self.ids)))
        for i, (term, count) in enumerate(queries):
            query, row = unit(self.idf, term, count), self.row[term]
            frequent[i, row[row >= 0]] = query[row >= 0]
            sizes = self.start[term + 1] - self.start[term]
            at = np.arange(sizes.sum()) + np.repeat(self.start[term] - np.cumsum(sizes) + sizes, sizes)
            found[i] = np.bincount(
                self.example[at], np.repeat(query, sizes) * self.weight[at], len(self.ids)
            )
        own = np.arange(len(queries))
        if leave_out is not None:
            found[own, leave_out + own] = -2  # below any sum of weights
        first = np.arange(0, len(self.ids), BLOCK_EXAMPLES)
        most = frequent @ self.highest + np.maximum.reduceat(found, first, axis=1)
        # The k-th best cosine in the most promising blocks is a lower limit for the nearest.
        seen = np.zeros(most.shape, dtype=bool)
        ahead = -(-(k + 1) // BLOCK_EXAMPLES)
        seen[own[:, None], np.argsort(-most, axis=1)[:, :ahead]] = True
        cosines = np.zeros(found.shape)
        self._look(seen, frequent, found, cosines)
        limit = np.partition(cosines, -k, axis=1)[:, -k] if len(self.ids) > k else np.zeros(len(own))
        near = ~seen & (most > 0) & (most >= limit[:, None] - 1e-5)
        self._look(near, frequent, found, cosines)
        self.skipped += int((~seen & ~near).sum())
        return cosines

    def _look(self, wanted: np.ndarray, frequent: np.ndarray, found: np.ndarray, cosines: np.ndarray) -> None:
        """Fill in the cosines of the wanted blocks (query x block)."""
        for b, block in enumerate(self.blocks):
            rows = np.flatnonzero(wanted[:, b])
            if len(rows):
                part = slice(b * BLOCK_EXAMPLES, b * BLOCK_EXAMPLES + block.shape[1])
                cosines[rows, part] = np.maximum(frequent[rows] @ block + found[rows, part], 0)


def unit(idf: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
    weight = (1 + np.log(count)) * idf[term]
    return weight / np.sqrt((weight**2).sum())


def surplus_weight(toxic: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Weight of terms that so many toxic and other examples hold, of ``size`` (other, toxic).

    It rises smoothly from LEAST_WEIGHT to 1 with the surplus in toxic examples, measured in
    standard deviations, and with the ratio of the rates; no term is without weight.
    """
    other_rate = (other + 0.5) / (size[0] + 1)
    ratio = (toxic + 0.5) / (size[1] + 1) / other_rate
    surplus = np.maximum(toxic - other * size[1] / max(size[0], 1), 0)
    deviations = surplus**2 / (toxic + other + 1)
    return LEAST_WEIGHT + (1 - LEAST_WEIGHT) * deviations / (deviations + 10) * ratio**2 / (ratio**2 + 9)


@dataclass
class ToxicityModel:
    """The index, the votes' weights and the calibration of the vote."""

    index: ExampleIndex
    share: float
    class_weight: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the toxic neighbours, by closeness; one part is the overall share."""
        labels = self.index.labels[best]
        weight = cosines**2 * self.class_weight[labels.astype(int)]
        return float((weight @ labels + 0.1 * self.share) / (weight.sum() + 0.1))

    def score(self, vote: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * vote + self.intercept)))


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows_per_class: int = 3000,
    neighbours: int = 16,
) -> str:
    """Index up to ``rows_per_class`` labelled documents of each class; returns the stored model's URI.

    Held-out documents are not used. One task holds the terms of these examples and stores the
    model in the shared work folder, from where :func:`stored_model` reads it; nothing of it passes
    through Spark's driver. Without any labelled document there are no terms, and every score is the
    same low value.
    """
    sample, share = labelled_sample(docs, labels, label_col, rows_per_class)
    id_type = sample.schema["id"].dataType.simpleString()
    counted = sample.mapInArrow(
        _counted, f"id {id_type}, label int, terms array<bigint>, counts array<int>"
    ).withColumn("place", F.xxhash64("id", "terms"))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield from _pieces(fit_examples(rows, share, neighbours))

    spark = docs.sparkSession
    path = fresh_work_dir(spark, "toxicity")
    counted.repartition(1).mapInArrow(fit_all, "piece int, model binary").write.parquet(path)
    return arrow_uri(qualified_uri(spark, path))


def _pieces(model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """The stored form of a model, in small pieces, so that no writer has to hold it as one value."""
    stored = pickle.dumps(model, protocol=5)
    starts = range(0, len(stored), PIECE_BYTES)
    for lo in range(0, len(starts), PIECES):
        part = [stored[at : at + PIECE_BYTES] for at in starts[lo : lo + PIECES]]
        number = pa.array(range(lo, lo + len(part)), pa.int32())
        yield pa.RecordBatch.from_arrays([number, pa.array(part, pa.binary())], names=["piece", "model"])


class _Stored(io.RawIOBase):
    """The bytes of a stored model, of which only the piece being read is held."""

    def __init__(self, files: list[str], filesystem: fs.FileSystem) -> None:
        self._pieces = self._read_files(files, filesystem)
        self._rest = memoryview(b"")

    @staticmethod
    def _read_files(files: list[str], filesystem: fs.FileSystem) -> Iterator[memoryview]:
        for file in files:
            with filesystem.open_input_file(file) as source:
                for batch in parquet.ParquetFile(source).iter_batches(PIECES, columns=["model"], use_threads=False):
                    yield from (memoryview(piece.as_buffer()).cast("B") for piece in batch.column(0))

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        self._rest = self._rest or next(self._pieces, memoryview(b""))
        size = min(len(target), len(self._rest))
        target[:size] = self._rest[:size]
        self._rest = self._rest[size:]
        return size


def stored_model(uri: str) -> ToxicityModel:
    """The model that :func:`fit` stored.

    Each task reads it and lets go of it at its end: Spark's workers live on, and what they
    kept would be missing for the work that follows.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    # One task wrote the pieces in order; files of one task have rising names.
    files = sorted(f.path for f in filesystem.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet"))
    stored = io.BufferedReader(_Stored(files, filesystem), PIECE_BYTES)
    if stored.peek(1):
        return pickle.load(stored)
    nothing = {"id": pa.int64(), "label": pa.int32(), "terms": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "place": pa.int64()}
    return fit_examples([pa.RecordBatch.from_pylist([], pa.schema(nothing.items()))], 0.0)


def fit_examples(batches: list[pa.RecordBatch], share: float, neighbours: int = 16) -> ToxicityModel:
    """Index examples with their ``terms`` and ``counts``, and calibrate the vote on them.

    ``batches`` is emptied, so that the examples are not held twice.
    """
    counted = pa.Table.from_batches(batches)
    batches.clear()
    counted = counted.take(np.argsort(counted.column("place").to_numpy(), kind="stable"))
    ids, label = counted.column("id").to_pylist(), counted.column("label").to_numpy()
    size = np.bincount(label, minlength=2).astype(np.float64)
    lengths = pc.list_value_length(counted.column("terms")).to_numpy()
    count = pc.list_flatten(counted.column("counts")).to_numpy()
    found = pc.list_flatten(counted.column("terms")).to_numpy()
    del counted
    terms, at = np.unique(found.view(np.uint64), return_inverse=True)
    del found
    at = at.astype(np.int32)
    in_other, in_toxic = (
        np.bincount(at[np.repeat(label == k, lengths)], minlength=len(terms)) for k in (0, 1)
    )
    rate = in_toxic * share / max(size[1], 1) + in_other * (1 - share) / max(size[0], 1)
    idf = (1 + np.log(1 / np.maximum(rate, 1e-9))) * surplus_weight(in_toxic, in_other, size)
    rows, background, ends = [], size.copy(), np.cumsum(lengths)
    for i, key in enumerate(ids):
        if lengths[i]:
            part = slice(ends[i] - lengths[i], ends[i])
            rows.append((key, label[i], at[part], count[part]))
            background[label[i]] -= 1
    # Examples with the same telling word share blocks, so that other blocks can be skipped.
    rows.sort(key=lambda r: int(r[2][np.argmax(unit(idf, r[2], r[3]))]))
    weight = np.array([1 - share, share]) / np.maximum(size, 1) * max(size.sum(), 1)
    model = ToxicityModel(ExampleIndex.build(terms, idf, rows), share, weight, neighbours)
    votes = [
        model.vote(*near)
        for near in model.index.nearest_of([(r[2], r[3]) for r in rows], neighbours, leave_out=0)
    ]
    nothing = model.vote(np.zeros(0, dtype=np.int64), np.zeros(0))
    x = np.array([*votes, nothing, nothing])
    y = np.array([*(float(r[1]) for r in rows), 0.0, 1.0])
    w = np.array([*(weight[r[1]] for r in rows), *(background * weight)])
    model.slope, model.intercept = logistic_fit(x, y, w)
    return model


def _score(uri: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    evidence = pa.list_(pa.struct(
        [("example", pa.string()), ("label", pa.int32()), ("cosine", pa.float64())]
    ))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = stored_model(uri)
        index = model.index
        nothing = model.vote(np.zeros(0, dtype=np.int64), np.zeros(0))
        for batch in batches:
            for words in read_words(batch.column("text")):
                votes, proof = np.full(words.rows, nothing), [[] for _ in range(words.rows)]
                if len(index.terms):
                    terms, first = _terms(words)
                    at = np.minimum(np.searchsorted(index.terms, terms), len(index.terms) - 1)
                    known = np.flatnonzero(index.terms[at] == terms)
                    text = np.searchsorted(first, known, side="right")
                    parts = [p for p in np.split(known, np.flatnonzero(np.diff(text)) + 1) if len(p)]
                    queries = [np.unique(at[p], return_counts=True) for p in parts]
                    nearest = index.nearest_of(queries, model.neighbours)
                    for part, (best, cosines) in zip(parts, nearest, strict=True):
                        row = int(np.searchsorted(first, part[0], side="right")) - 1
                        votes[row] = model.vote(best, cosines)
                        proof[row] = [
                            {"example": str(index.ids[b]), "label": int(index.labels[b]), "cosine": c}
                            for b, c in zip(best[:3], cosines.tolist(), strict=False)
                        ]
                part = batch.slice(words.row, words.rows).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.score(votes)), pa.array(proof, evidence)],
                    names=[*part.schema.names, "score", "evidence"],
                )

    return score


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every text from 0 to 1, with the nearest labelled examples as evidence.

    Returns one row per input row: ``id_col``, ``node`` (hash of id and text), ``held_out``,
    ``score``, ``predicted`` (1 from 0.5) and ``evidence``, up to three examples with label
    and cosine. Texts that share no term with any example, such as null and empty ones, all
    get the same low score. Only the text is looked at; other columns are ignored.
    """
    uri = fit(docs, labels)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("node"),
        F.col(f"`{text_col}`").alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        _score(uri),
        f"id {id_type}, node bigint, score double,"
        " evidence array<struct<example: string, label: int, cosine: double>>",
    )
    return scored.select(
        F.col("id").alias(id_col), "node", held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    return without_rows(docs, score_toxicity(docs, labels).where("predicted = 1"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with evidence."""
    return score_toxicity(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/labels.parquet"),
    ).drop("node")
