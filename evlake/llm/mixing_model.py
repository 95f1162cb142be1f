"""A language model of mixed bit predictors, and the score it gives every text.

A token is coded as a few yes-no decisions: first whether it repeats what followed the
previous word earlier in the same text, then the bits of its frequency class. The token's
share of its class completes the probability. Several predictors, each with a table indexed by
a hashed context, estimate every bit; gated weights mix them in the logistic domain, and a
last map corrects the result.

Word counts, predictor tables, mixing weights and the last map come from all tokens of all training
texts. In training, each text's own words are taken out of the counts, and its decisions are
predicted from the other half of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.words import CHUNK_BYTES, Words, mix, read_words
from evlake.session import checkpoint_dir

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x454E44)
#: Newton steps that fit the mixing weights; each reads all training texts.
WEIGHT_STEPS = 2
BLOCK_BYTES = 8_000_000
_END_CLASS, _MOST_COMMON, _REPEAT, _NODES = 31, 29, 32, 33
#: Sizes of the predictors' tables, which lie one after the other.
_SIZES = (32 * 8, 32 * 32, 4096, 32 * 8)
_SLOTS = sum(_SIZES)
_BINS = 24
#: Pairs of predictors whose products the curvature of the loss is summed from.
_PAIRS = np.triu_indices(len(_SIZES))
_CODE_BYTES = 3
#: Class that stands for tokens which repeat a follower.
_HIT = 32
_AGES = np.log2(np.arange(1, 129)).astype(np.int32)


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def token_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text starts."""
    first = words.first + np.arange(words.rows + 1)
    keys = np.full(first[-1], END, dtype=np.uint64)
    inner = np.ones(len(keys), dtype=bool)
    inner[first[1:] - 1] = False
    keys[inner] = words.hashes
    return keys, first


def frequency_class(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for unknown tokens, then by powers of two; the end token has its own class."""
    known = np.minimum(1 + np.log2(np.maximum(counts, 1)).astype(np.int64), _MOST_COMMON)
    return np.where(keys == END, _END_CLASS, np.where(counts > 0, known, 0))


def repeated_followers(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the previous word occurred earlier in the text, and whether the token followed it there."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.zeros(len(keys), dtype=bool)
    starts[first[:-1]] = True
    before = np.where(starts, np.uint64(0), np.roll(keys, 1))
    # The last earlier token whose predecessor was the same word.
    pair = mix(before + mix(text.astype(np.uint64)))
    order = np.argsort(pair, kind="stable")
    same = pair[order][1:] == pair[order][:-1]
    earlier = np.full(len(keys), -1)
    earlier[order[1:][same]] = order[:-1][same]
    guessed = (earlier >= 0) & ~starts
    return guessed, guessed & (keys[earlier] == keys)


def token_codes(keys: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All that the predictors use of each token, in 24 bits.

    From the lowest bit: frequency class (5), the class without the text's own words (5),
    whether a follower was guessed (1) and right (1), and a part of the word's hash (12).
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    _, at, times = np.unique(mix(keys + mix(text)), return_inverse=True, return_counts=True)
    others = frequency_class(keys, np.maximum(counts - times[at], 0))
    guessed, hit = repeated_followers(keys, first)
    part = (keys & np.uint64(4095)).astype(np.int64)
    return frequency_class(keys, counts) | others << 5 | guessed << 10 | hit << 11 | part << 12


@dataclass
class Decisions:
    """What the predictors may look at, for each token; all of it lies before the token.

    Tokens are sorted by class, and those that repeat a follower are last. So all decisions
    at a node lie side by side, and those for 0 come first.
    """

    order: np.ndarray  # places of the sorted tokens in the texts
    contexts: np.ndarray  # predictor x token: rows of the predictor tables
    guessed: np.ndarray
    starts: np.ndarray  # of each class among the tokens, then their number

    @classmethod
    def of(cls, codes: np.ndarray, first: np.ndarray, half: np.ndarray | None = None) -> Decisions:
        """In training, classes leave out the text's own words, and ``half`` (0 or 1) is that of each text.

        Contexts of the second half lie behind those of the first.
        """
        n, sizes, opening = len(codes), np.diff(first), first[:-1]
        classes = (codes if half is None else codes >> 5) & 31
        guessed, hit = codes & 1 << 10 != 0, codes & 1 << 11 != 0
        number = np.arange(n, dtype=np.int32)
        place = number - np.repeat(opening.astype(np.int32), sizes)

        def back(values: np.ndarray, steps: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[steps:] = values[: n - steps]
            for k in range(steps):
                moved[opening[sizes > k] + k] = 0
            return moved

        misses = np.maximum.accumulate(np.where(hit, 0, number))
        streak = np.minimum(back(number - misses, 1), 7)
        sums = np.concatenate([[0], np.cumsum(classes, dtype=np.int64)])
        mean = ((sums[:-1] - np.repeat(sums[opening], sizes)) / np.maximum(place, 1)).astype(np.int32)
        one, two = back(classes, 1), back(classes, 2)
        contexts = [one * 8 + streak, one * 32 + two, back(codes >> 12, 1), mean * 8 + _AGES[np.minimum(place, 127)]]
        sorted_by = np.where(hit, _HIT, classes).astype(np.uint8)
        order = np.argsort(sorted_by, kind="stable")
        behind = 0 if half is None else np.repeat(half.astype(np.int32) * _SLOTS, sizes)
        rows = np.empty((len(_SIZES), n), dtype=np.intp)
        for row, context, start in zip(rows, contexts, np.cumsum([0, *_SIZES[:-1]], dtype=np.int32), strict=True):
            row[:] = (context + (behind + start))[order]
        starts = np.concatenate([[0], np.cumsum(np.bincount(sorted_by, minlength=_HIT + 1))])
        return cls(order, rows, guessed[order], starts)

    def nodes(self) -> Iterator[tuple[int, slice | np.ndarray, int]]:
        """Each node with decisions, its tokens, and how many of them, the first ones, decide for 0."""
        missed = np.flatnonzero(self.guessed[: self.starts[_HIT]])
        yield _REPEAT, np.concatenate([missed, np.arange(self.starts[_HIT], len(self.order))]), len(missed)
        for depth in range(5):
            width = _HIT >> depth
            for low in range(0, _HIT, width):
                start, ones, end = self.starts[[low, low + width // 2, low + width]]
                if end > start:
                    yield 1 << depth | low // width, slice(start, end), ones - start


def predictor_table(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logits by slot and node, from the outcomes counted there; rare slots lean to the node's share."""
    # Every decision is counted once by each predictor, so one of them gives the totals.
    yes, no = ones[: _SIZES[0]].sum(axis=0), zeros[: _SIZES[0]].sum(axis=0)
    usual = (yes + 0.5) / (yes + no + 1)
    return _logit((ones + 2 * usual) / (zeros + ones + 2))


def by_node(table: np.ndarray) -> np.ndarray:
    """A predictor table turned round, so that the slots of one node lie side by side."""
    return np.ascontiguousarray(table.T)


def better_weights(weights: np.ndarray, slopes: np.ndarray, curves: np.ndarray) -> np.ndarray:
    """One Newton step for the weights of each node, from sums over all decisions.

    Nodes with few decisions stay close to where they were.
    """
    matrix = np.zeros((len(weights), len(_SIZES), len(_SIZES)))
    matrix[:, _PAIRS[0], _PAIRS[1]] = matrix[:, _PAIRS[1], _PAIRS[0]] = curves.T
    step = np.linalg.solve(matrix + np.eye(len(_SIZES)), slopes.T[:, :, None])[:, :, 0]
    return weights - np.clip(step, -0.5, 0.5)


@dataclass
class MixingModel:
    """Predictor tables (logits by node and slot), mixing weights by node, and the final correction."""

    table: np.ndarray
    weights: np.ndarray
    correction: np.ndarray

    def mixed(self, found: Decisions, at: slice | np.ndarray, node: int) -> np.ndarray:
        return self.weights[node] @ self.table[node][found.contexts[:, at]]

    def _corrected(self, mixed: np.ndarray, node: int) -> np.ndarray:
        place = np.clip((mixed + 8) * ((_BINS - 1) / 16), 0, _BINS - 1.001)
        low = place.astype(np.intp)
        known, steps = self.correction[node], np.diff(self.correction[node])
        fixed = known[low] + steps[low] * (place - low)
        return np.clip((_squash(mixed) + fixed) / 2, 1e-6, 1 - 1e-6)

    def log10_probability(self, found: Decisions) -> np.ndarray:
        """log10 probability of each token's decisions, given the tokens before it in its text."""
        # At most six factors of at least 1e-6.
        product = np.ones(len(found.order))
        for node, at, zeros in found.nodes():
            p = self._corrected(self.mixed(found, at, node), node)
            p[:zeros] = 1 - p[:zeros]
            product[at] *= p
        total = np.empty(len(product))
        total[found.order] = np.log10(product)
        return total


def held_out_text(id_col: str) -> Column:
    """Whether a text is kept out of training, by a checksum of its id."""
    text = F.col(f"`{id_col}`").cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % 7 == 2, F.lit(False))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column("text"), chunk_bytes=BLOCK_BYTES):
            keys, counts = np.unique(token_keys(words)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(counts)], names=["token", "n"]
            )


def _block_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of each block, a chunk at a time."""
    for batch in batches:
        for words in read_words(batch.column("text"), chunk_bytes=BLOCK_BYTES):
            keys, first = token_keys(words)
            block = batch.column("block").slice(words.row, words.rows).to_numpy()
            block = np.repeat(block, np.diff(first))
            for one in np.unique(block):
                found = np.unique(keys[block == one])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), one, dtype=np.int32))],
                    names=["token", "block"],
                )


def _code_block(
    class_tokens: np.ndarray, tokens: int, distinct: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Texts of a block and the counts of its tokens -> token codes and what needs no predictor."""

    def code(texts: pa.Table, known: pa.Table) -> pa.Table:
        token = known.column("token").to_numpy().view(np.uint64)
        order = np.argsort(token)
        token = np.append(token[order], np.uint64(2**64 - 1))
        count = np.append(known.column("n").to_numpy()[order], 0)
        columns, coded = [], []
        for words in read_words(texts.column("text")):
            keys, first = token_keys(words)
            at = np.searchsorted(token, keys)
            counts = np.where(token[at] == keys, count[at], 0)
            codes = token_codes(keys, first, counts)
            classes, hit = codes & 31, codes >> 11 & 1 == 1
            inside = ~hit & (classes > 0) & (classes < _END_CLASS)
            share = np.where(inside, np.minimum(np.maximum(counts, 1) / class_tokens[classes], 1), 1)
            base = np.log10((counts + 1) / (tokens + distinct + 1))
            columns.append([
                np.diff(first),
                *(np.add.reduceat(x, first[:-1]) for x in ((counts > 0).astype(int), base, np.log10(share))),
                np.diff(words.text_start),
            ])
            data = codes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :_CODE_BYTES].tobytes()
            ends = pa.py_buffer((first * _CODE_BYTES).astype(np.int64))
            coded.append(pa.Array.from_buffers(
                pa.large_binary(), words.rows, [None, ends, pa.py_buffer(data)]
            ).cast(pa.binary()))
        if not columns:
            return pa.table({c: pa.array([], t) for c, t in (
                ("id", texts.schema.field("id").type), ("node", pa.int64()), ("n_tokens", pa.int64()),
                ("n_known", pa.int64()), ("base_score", pa.float64()), ("shares", pa.float64()),
                ("n_bytes", pa.int64()), ("codes", pa.binary()),
            )})
        size, seen, base, shares, length = (np.concatenate(c) for c in zip(*columns, strict=True))
        return pa.table({
            "id": texts.column("id"), "node": texts.column("node"), "n_tokens": size, "n_known": seen,
            "base_score": base, "shares": shares, "n_bytes": length, "codes": pa.chunked_array(coded),
        })

    return code


def _read_codes(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, token codes and where each text starts, a bounded number of tokens at a time."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data, row = np.frombuffer(data, dtype=np.uint8), 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES // 2, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = data[offsets[row] : offsets[stop]].reshape(-1, _CODE_BYTES)
        codes = np.zeros((len(part), 4), dtype=np.uint8)
        codes[:, :_CODE_BYTES] = part
        yield slice(row, stop), codes.view("<i4")[:, 0], (offsets[row : stop + 1] - offsets[row]) // _CODE_BYTES
        row = stop


def _training_decisions(batches: Iterator[pa.RecordBatch]) -> Iterator[Decisions]:
    """Decisions of training texts, which fall into two halves."""
    for batch in batches:
        halves = mix(batch.column("node").to_numpy().view(np.uint64)) & np.uint64(1)
        for rows, codes, first in _read_codes(batch.column("codes")):
            yield Decisions.of(codes, first, halves[rows])


def _outcomes(counts: np.ndarray) -> pa.RecordBatch:
    """Zeros and ones (the two rows of ``counts``) of the slots that have any."""
    slot = np.flatnonzero(counts.any(axis=0))
    return pa.RecordBatch.from_arrays(
        [pa.array(slot), *(pa.array(c[slot]) for c in counts)], names=["slot", "zeros", "ones"]
    )


def _context_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes by context and node: one table of fixed size for each task."""
    shape = (2 * _SLOTS, _HIT + 1, 2)
    seen = np.zeros(np.prod(shape), dtype=np.int64)
    for found in _training_decisions(batches):
        token = 2 * np.repeat(np.arange(_HIT + 1), np.diff(found.starts)) + found.guessed
        seen += np.bincount((found.contexts * (2 * _HIT + 2) + token).ravel(), minlength=len(seen))
    # A token's class tells its outcome at every node.
    seen = seen.reshape(shape)
    counts = np.zeros((2, len(seen), _NODES), dtype=np.int64)
    counts[0, :, _REPEAT], counts[1, :, _REPEAT] = seen[:, :_HIT, 1].sum(axis=1), seen[:, _HIT, 1]
    classes = seen[:, :_HIT].sum(axis=2)
    for depth in range(5):
        halves = classes.reshape(len(seen), 1 << depth, 2, -1).sum(axis=3)
        counts[:, :, 1 << depth : 2 << depth] = halves.transpose(2, 0, 1)
    yield _outcomes(counts.reshape(2, -1))


def _mixed_outcomes(model: MixingModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Outcomes by node and mixed prediction: one table of fixed size for each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, _NODES, _BINS), dtype=np.int64)
        for found in _training_decisions(batches):
            for node, at, zeros in found.nodes():
                place = np.rint((model.mixed(found, at, node) + 8) * ((_BINS - 1) / 16))
                place = np.clip(place, 0, _BINS - 1).astype(np.intp)
                seen[0, node] += np.bincount(place[:zeros], minlength=_BINS)
                seen[1, node] += np.bincount(place[zeros:], minlength=_BINS)
        yield _outcomes(seen.reshape(2, -1))

    return count


def _weight_sums(table: np.ndarray, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Slope and curvature of the loss by node: one table of fixed size for each task."""
    table = by_node(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SIZES) + len(_PAIRS[0]), _NODES))
        for found in _training_decisions(batches):
            for node, at, zeros in found.nodes():
                x = table[node][found.contexts[:, at]]
                p = _squash(weights[node] @ x)
                bent = p * (1 - p)
                p[zeros:] -= 1
                sums[: len(_SIZES), node] += x @ p
                sums[len(_SIZES) :, node] += ((x * bent) @ x.T)[_PAIRS]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["slot", "total"])

    return add


def mixing_weights(coded: DataFrame, table: np.ndarray) -> np.ndarray:
    """Weights of the predictors by node, fitted to all decisions of the training texts."""
    weights = np.full((_NODES, len(_SIZES)), 1 / len(_SIZES))
    for _ in range(WEIGHT_STEPS):
        found = coded.mapInArrow(_weight_sums(table, weights), "slot bigint, total double")
        found = found.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((len(_SIZES) + len(_PAIRS[0])) * _NODES)
        sums[found.column("slot").to_numpy()] = found.column("total").to_numpy()
        slopes, curves = np.split(sums.reshape(-1, _NODES), [len(_SIZES)])
        weights = better_weights(weights, slopes, curves)
    # The order of additions changes the last digits.
    return np.round(weights, 6)


def _summed(outcomes: DataFrame, size: int) -> np.ndarray:
    """Zeros and ones of ``size`` slots over all tasks."""
    table = outcomes.groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    total = np.zeros((2, size))
    total[:, table.column("slot").to_numpy()] = [table.column(c).to_numpy() for c in ("zeros", "ones")]
    return total


def fit(coded: DataFrame) -> MixingModel:
    """Fit a model to the ``node`` and ``codes`` of all training texts."""
    # One table of outcomes for each task: their number follows the cluster, not the texts.
    coded = coded.coalesce(4 * coded.sparkSession.sparkContext.defaultParallelism)
    outcome = "slot bigint, zeros bigint, ones bigint"
    seen = _summed(coded.mapInArrow(_context_outcomes, outcome), 2 * _SLOTS * _NODES)
    zeros, ones = seen.reshape(2, 2, _SLOTS, _NODES)
    # Each half of the texts is predicted from the other.
    crossed = np.concatenate([predictor_table(zeros[k], ones[k]) for k in (1, 0)])
    weights = mixing_weights(coded, crossed)
    usual = np.tile(_squash(np.linspace(-8, 8, _BINS)), (_NODES, 1))
    mixed = _summed(
        coded.mapInArrow(_mixed_outcomes(MixingModel(by_node(crossed), weights, usual)), outcome), _NODES * _BINS
    ).reshape(2, _NODES, _BINS)
    correction = (mixed[1] + 20 * usual) / (mixed.sum(axis=0) + 20)
    return MixingModel(by_node(predictor_table(zeros.sum(axis=0), ones.sum(axis=0))), weights, correction)


def _scores(model: MixingModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the token codes of each text by the log10 probability of its decisions."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [
                np.add.reduceat(model.log10_probability(Decisions.of(codes, first)), first[:-1])
                for _, codes, first in _read_codes(batch.column("codes"))
            ]
            rest = batch.drop_columns(["codes"])
            yield rest.append_column("decisions", pa.array(np.concatenate([[], *logs])))

    return score


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text.

    Tokens are words, lower-cased in A-Z, and one end token for each text. Returns one row per
    input row: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (a smoothed word-count model), ``score`` and
    ``bits_per_byte``. Null and empty texts hold the end token only. Repeated rows count as
    often as they occur. Other columns are ignored. All unknown words are one token.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
        F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("node"),
    )
    training = rows.where(~held_out_text("id"))
    counts = training.select("text").mapInArrow(_token_counts, "token bigint, n bigint").groupBy(
        "token"
    ).agg(F.sum("n").alias("n")).checkpoint()
    level = F.least(F.floor(F.log2("n")) + 1, F.lit(_MOST_COMMON)).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(
        F.sum(F.when(F.col("token") != int(END), F.col("n")).otherwise(0)).alias("inside"),
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct"),
    ).collect()
    class_tokens = np.ones(_END_CLASS + 1)
    for r in levels:
        class_tokens[r["level"]] = max(1, r["inside"])
    tokens, distinct = sum(r["tokens"] for r in levels), sum(r["distinct"] for r in levels)

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    placed = rows.withColumn(
        "block", F.pmod("node", F.lit(blocks)).cast("int")
    ).repartition(blocks, "block")
    # Both uses take all columns, so that the texts are shuffled once.
    vocabulary = placed.mapInArrow(
        _block_tokens, "token bigint, block int"
    ).join(counts, "token")
    id_type = rows.schema["id"].dataType.simpleString()
    coded = placed.groupBy("block").cogroup(vocabulary.groupBy("block")).applyInArrow(
        _code_block(class_tokens, tokens, distinct),
        f"id {id_type}, node bigint, n_tokens bigint, n_known bigint, base_score double, shares double,"
        " n_bytes bigint, codes binary",
    ).checkpoint()
    model = fit(coded.where(~held_out_text("id")).select("node", "codes"))
    scored = coded.drop("node").mapInArrow(
        _scores(model),
        f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, shares double,"
        " n_bytes bigint, decisions double",
    ).withColumn("score", F.col("decisions") + F.col("shares"))
    return scored.select(
        F.col("id").alias(id_col), held_out_text("id").alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
