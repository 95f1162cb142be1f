"""Document quality from its lines, labelled by a linear-chain conditional random field.

Every line is good or bad. Features come from the line and its neighbours; the chain adds
how likely a line's label is after the one before. A document's quality follows from the
probability of each line to be bad (forward-backward marginals), weighted by line length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.labelled import held_out, labelled_sample, logistic_fit
from evlake.llm.words import read_words

_UPPER = np.zeros(256, dtype=np.float32)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, dtype=np.float32)
_DIGIT[48:58] = 1
_SYMBOL = np.zeros(256, dtype=np.float32)
_SYMBOL[[*b"!#$%&*+/<=>@\\^_`{|}~"]] = 1
#: Per line: five shares and a length, each also for the line before and after, and a constant.
FEATURES = 19


@dataclass
class Lines:
    """Features, length and document of each line; ``first`` cuts lines into documents."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def line_features(words) -> Lines:
    """Features of the lines that hold a word, in order, for the texts of one chunk."""
    data, n = words.data, len(words.hashes)
    if not n:
        return Lines(np.zeros((0, FEATURES)), np.zeros(0), np.zeros(words.rows + 1, dtype=np.int64))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    text = words.text_of()
    new = np.ones(n, dtype=bool)
    new[1:] = (breaks[words.start[1:]] != breaks[words.start[:-1]]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    start, end = words.start[at], words.end[np.append(at[1:], n) - 1]
    length = (end - start).astype(np.float64)
    again = np.zeros(n)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~new[1:]
    total = np.diff(np.append(at, n)).astype(np.float64)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.float64)])
        return (sums[end] - sums[start]) / length

    own = np.stack([
        share(_UPPER) * 4, share(_SYMBOL) * 8, share(_DIGIT) * 4, np.add.reduceat(again, at) / total * 4,
        length / total / 8, np.log1p(total) / 4,
    ], axis=1)
    first = np.searchsorted(text[at], np.arange(words.rows + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = np.ones(len(at), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    before[inner] = own[np.flatnonzero(inner) - 1]
    after[np.flatnonzero(inner) - 1] = own[inner]
    return Lines(np.hstack([own, before, after, np.ones((len(at), 1))]), length, first)


@dataclass
class QualityModel:
    """Weights of the field (state 1: bad) and the calibration of the document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    chain: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    intercept: float = 0.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """P(line is bad), and P(label, next label) summed over all neighbours.

        All documents move forward together, a line at a time.
        """
        n, count = len(lines.length), np.diff(lines.first)
        local = np.zeros((n, 2))
        local[:, 1] = np.clip(lines.features @ self.weights, -30, 30)
        local = np.exp(local - local.max(axis=1, keepdims=True))
        move = np.exp(self.chain)
        ahead, behind = local.copy(), np.ones((n, 2))
        order = np.argsort(-count, kind="stable")
        start, ranked = lines.first[:-1][order], -count[order]
        longest = int(count.max(initial=0))
        for k in range(longest):
            at = start[: np.searchsorted(ranked, -k, side="left")] + k
            if k:
                ahead[at] *= ahead[at - 1] @ move
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for k in range(longest - 2, -1, -1):
            at = start[: np.searchsorted(ranked, -k - 1, side="left")] + k
            later = local[at + 1] * behind[at + 1]
            joint = ahead[at][:, :, None] * move * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[at] = later @ move.T
            behind[at] /= behind[at].sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / np.maximum(both.sum(axis=1), 1e-300), pairs

    def badness(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of bad lines; 1 for texts without a word."""
        bad, _ = self.marginals(lines)
        sums = np.concatenate([[0], np.cumsum(bad * lines.length)])
        size = np.concatenate([[0], np.cumsum(lines.length)])
        length = size[lines.first[1:]] - size[lines.first[:-1]]
        part = (sums[lines.first[1:]] - sums[lines.first[:-1]]) / np.maximum(length, 1)
        return np.where(length > 0, part, 1.0)

    def score(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.badness(lines) + self.intercept)))


def fit_lines(lines: Lines, good: np.ndarray, share: float, rounds: int = 4) -> QualityModel:
    """Fit the field on documents whose lines have no labels of their own.

    At first all lines of a bad document count as bad. In later rounds those that look
    good to the fitted field are relabelled, except for the worst line of the document.
    """
    model = QualityModel()
    count = np.diff(lines.first)
    document = np.repeat(np.arange(len(count)), count)
    bad_document = ~good[document]
    labels = bad_document.astype(np.float64)
    same = document[1:] == document[:-1]
    scale = max(1, len(document))
    for turn in range(rounds):
        pairs = np.zeros((2, 2))
        states = labels.astype(int)
        np.add.at(pairs, (states[:-1][same], states[1:][same]), 1)
        speed = [np.zeros(FEATURES), np.zeros((2, 2))]
        for _ in range(60):
            bad, expected = model.marginals(lines)
            slope = lines.features.T @ (labels - bad) / scale - 1e-4 * model.weights
            speed = [0.9 * speed[0] + slope, 0.9 * speed[1] + (pairs - expected) / scale]
            model.weights = model.weights + 1.0 * speed[0]
            model.chain = np.clip(model.chain + 0.5 * speed[1], -4, 4)
        if turn < rounds - 1:
            bad, _ = model.marginals(lines)
            worst = np.zeros(len(count))
            np.maximum.at(worst, document, bad)
            labels = (bad_document & ((bad >= 0.5) | (bad >= worst[document]))).astype(np.float64)
    weight = np.where(good, share / max(good.sum(), 1), (1 - share) / max((~good).sum(), 1))
    model.slope, model.intercept = logistic_fit(
        model.badness(lines), good.astype(np.float64), weight * len(good)
    )
    return model


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column("text")):
            lines = line_features(words)
            part = batch.slice(words.row, words.rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), part.column("label"),
                    pa.array([lines.features[a:b].tobytes() for a, b in zip(lines.first, lines.first[1:])]),
                    pa.array([lines.length[a:b].tobytes() for a, b in zip(lines.first, lines.first[1:])]),
                ],
                names=["id", "label", "features", "length"],
            )


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows_per_class: int = 1500
) -> QualityModel:
    """Fit on up to ``rows_per_class`` labelled documents of each class, none of them held out."""
    sample, share = labelled_sample(docs, labels, label_col, rows_per_class)
    id_type = sample.schema["id"].dataType.simpleString()
    table = sample.mapInArrow(
        _sampled, f"id {id_type}, label int, features binary, length binary"
    ).orderBy(F.xxhash64("id"), "length").toArrow()
    if not len(table):
        return QualityModel()
    length = [np.frombuffer(x) for x in table.column("length").to_pylist()]
    lines = Lines(
        np.frombuffer(b"".join(table.column("features").to_pylist())).reshape(-1, FEATURES),
        np.concatenate(length), np.cumsum([0, *map(len, length)]),
    )
    return fit_lines(lines, table.column("label").to_numpy() == 1, share)


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(words.row, words.rows),
                        pa.array(model.score(line_features(words))),
                    ],
                    names=["id", "score"],
                )

    return score


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_score: float = 0.3,
) -> DataFrame:
    """Score every text from 0 to 1; higher is better.

    Returns one row per input row: ``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``least_score``). Texts without a word, such as null and empty ones, count as one bad
    line. Without labels every score is 0.5. Other columns are ignored.
    """
    model = fit(docs, labels)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_score(model), f"id {id_type}, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/labels.parquet"),
    )
