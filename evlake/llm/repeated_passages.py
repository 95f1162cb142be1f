"""Removing word sequences that occur more than once, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash of the
shorter runs inside it, so equal windows have equal minimisers. Consecutive windows with the
same minimiser travel as one packed string to the minimiser's bucket, where sorting the
windows counts them exactly. A minimiser that occurs once can't belong to a repeated window;
such strings are never sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.joins import small_or_shuffled
from evlake.llm.words import Words, full_runs, hash_spans, mix, read_words, rolling
from evlake.session import checkpoint_dir

#: Words in the runs whose smallest hash is the minimiser.
RUN_WORDS = 8
#: Packed strings aimed at in a bucket; a minimiser with more is counted window by window.
BUCKET_STRINGS = 40_000
HOT_STRINGS = 5_000
_LONGEST = 64


def _packed(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, minimiser and its places for each string of a chunk.

    Text that repeats itself can hold equal windows inside one string; its minimiser then
    stands at several places there.
    """
    windows = full_runs(words, size)
    if not len(windows):
        return windows, windows, np.zeros(0, dtype=np.uint64), windows
    least, width = rolling(words.hashes, RUN_WORDS), size - RUN_WORDS + 1
    place = np.arange(len(least))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        reach += step
    values, place = least[windows], place[windows]
    fresh = np.ones(len(windows), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (windows[1:] != windows[:-1] + 1)
    # Monotonous text has one minimiser throughout; its runs are cut to a bounded length.
    group = np.cumsum(fresh) - 1
    fresh |= (np.arange(len(windows)) - np.flatnonzero(fresh)[group]) % _LONGEST == 0
    at = np.flatnonzero(fresh)
    moved = fresh.copy()
    moved[1:] |= place[1:] != place[:-1]
    places = np.add.reduceat(moved.astype(np.int64), at)
    return windows[at], np.diff(np.append(at, len(windows))), values[at], places


def _minimisers(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(minimiser, node, times): at how many places each text has a minimiser, or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text"), lower=False):
                start, _, value, places = _packed(words, size)
                text = np.searchsorted(words.first, start, side="right") - 1
                order = np.lexsort((value, text))
                text, value = text[order], value[order]
                before = np.concatenate([[0], np.cumsum(places[order])])
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
                at = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(value[at].view(np.int64)),
                        batch.column("node").take(pa.array(text[at] + words.row)),
                        pa.array(np.diff(before[np.append(at, len(text))])),
                    ],
                    names=["minimiser", "node", "times"],
                )

    return find


def _strings(
    size: int, with_text: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Strings of the repeated minimisers: packed text to count, or node and place."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("minimisers")
            for words in read_words(batch.column("text"), lower=False):
                start, windows, value, _ = _packed(words, size)
                text = np.searchsorted(words.first, start, side="right") - 1
                part = lists.slice(words.row, words.rows)
                wanted = part.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(
                    np.arange(words.rows), part.value_lengths().fill_null(0).to_numpy()
                ).astype(np.uint64)
                known = np.isin(mix(value + text.astype(np.uint64)), mix(wanted + owner))
                start, windows, value, text = start[known], windows[known], value[known], text[known]
                last = start + windows + size - 1
                key = hash_spans(words.hashes, start, last)
                columns = {"minimiser": pa.array(value.view(np.int64)), "string": pa.array(key.view(np.int64))}
                if with_text:
                    columns["packed"] = pa.array(
                        [
                            words.data[a:b].tobytes()
                            for a, b in zip(words.start[start], words.end[last - 1], strict=True)
                        ],
                        pa.binary(),
                    ).cast(pa.string())
                else:
                    columns["node"] = batch.column("node").take(pa.array(text + words.row))
                    columns["first"] = pa.array(start - words.first[text])
                yield pa.RecordBatch.from_pydict(columns)

    return pack


def _windows(packed: pa.ChunkedArray, size: int) -> tuple[np.ndarray, ...]:
    """String, offset and 128-bit key of every window of the packed strings."""
    found = []
    for words in read_words(packed, lower=False):
        runs = full_runs(words, size)
        text = np.searchsorted(words.first, runs, side="right") - 1
        found.append((
            text + words.row, runs - words.first[text],
            rolling(words.hashes, size)[runs],
            rolling(mix(words.hashes + np.uint64(1)), size)[runs],
        ))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _offsets(strings: pa.Table, at: np.ndarray, offset: np.ndarray) -> pa.Table:
    """Rows (minimiser, string, offsets) from ascending row numbers and offsets."""
    rows, first = np.unique(at, return_index=True)
    cuts = pa.array(np.append(first, len(at)).astype(np.int32))
    kept = strings.select(["minimiser", "string"]).take(pa.array(rows))
    return kept.append_column("offsets", pa.ListArray.from_arrays(cuts, pa.array(offset.astype(np.int32))))


def _count_bucket(size: int) -> Callable[[pa.Table], pa.Table]:
    """Sort the windows of a bucket and report those that occur more than once."""

    def count(table: pa.Table) -> pa.Table:
        string, offset, one, two = _windows(table.column("packed"), size)
        order = np.lexsort((two, one))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        group = np.cumsum(new) - 1
        times = np.bincount(group, table.column("times").to_numpy()[string[order]])
        again = np.sort(order[times[group] > 1])
        return _offsets(table, string[again], offset[again])

    return count


def _single_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            string, offset, one, two = _windows(batch.column("packed"), size)
            rows = batch.select(["minimiser", "string", "times"]).take(pa.array(string))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(offset.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                names=["minimiser", "string", "times", "offset", "one", "two"],
            )

    return split


def _clean(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the words covered by marked windows out of each text."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            for words in read_words(batch.column("text"), lower=False):
                part = marks.slice(words.row, words.rows)
                count = part.value_lengths().fill_null(0).to_numpy()
                begin = part.flatten().to_numpy() + np.repeat(words.first[:-1], count)
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + size, -1)
                gone = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
                removed = gone[words.first[1:]] - gone[words.first[:-1]]
                # A removed word goes with the white space up to the next word.
                keep = np.ones(len(words.data), dtype=bool)
                cut = np.flatnonzero(np.diff(gone))
                if len(cut):
                    text = np.searchsorted(words.first, cut, side="right") - 1
                    stop = np.minimum(np.append(words.start, len(words.data))[cut + 1], words.text_start[text + 1])
                    edge = np.zeros(len(words.data) + 1, dtype=np.int64)
                    np.add.at(edge, words.start[cut], 1)
                    np.add.at(edge, stop, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[words.text_start]
                texts = pa.LargeStringArray.from_buffers(
                    words.rows, pa.py_buffer(left.astype(np.int64).tobytes()),
                    pa.py_buffer(words.data[keep].tobytes()),
                ).cast(pa.string())
                rows = batch.slice(words.row, words.rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), texts, pa.array(words.counts), pa.array(removed)],
                    names=["row", "text", "n_words", "n_removed"],
                )

    return clean


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 35
) -> DataFrame:
    """Every input row, without words covered by a window that occurs more than once.

    Windows are compared by their words as written; other white space between them makes no
    difference. All occurrences go, the first too, and all are judged on the input. Returns
    the input columns, with the remaining text in ``text_col``, plus ``n_words`` (before) and
    ``n_removed``, which replace columns of these names. Null texts come back as empty.
    Repeated rows are repeats of each other; texts shorter than a window stay whole.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    size = window_words
    node = F.xxhash64(f"`{id_col}`", f"`{text_col}`")
    texts = docs.select(node.alias("node"), F.col(f"`{text_col}`").alias("text"))
    sent = texts.mapInArrow(_minimisers(size), "minimiser bigint, node bigint, times bigint")
    repeated = sent.groupBy("minimiser").agg(F.sum("times").alias("n")).where("n > 1").checkpoint()
    wanted = sent.join(repeated, "minimiser", "left_semi").groupBy("node").agg(
        F.collect_set("minimiser").alias("minimisers")
    ).checkpoint()
    # A minimiser has at most as many strings as places; at most one is hot for every HOT_STRINGS places.
    hot = small_or_shuffled(repeated.where(F.col("n") > HOT_STRINGS).select("minimiser").checkpoint())
    total = repeated.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_STRINGS), int(spark.conf.get("spark.sql.shuffle.partitions")))

    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), "n_words", "n_removed")]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.select(node.alias("node"), F.col(f"`{text_col}`").alias("text"), row.alias("row"))
    # Strings and places are found in the whole rows that are cut afterwards, and nothing is stored in
    # between, so that the texts are shuffled once for all three.
    candidates = rows.join(wanted, "node")
    strings = candidates.mapInArrow(
        _strings(size, True), "minimiser bigint, string bigint, packed string"
    ).groupBy("minimiser", "string").agg(
        F.count(F.lit(1)).alias("times"), F.first("packed").alias("packed")
    )
    counter = _count_bucket(size)
    result = "minimiser bigint, string bigint, offsets array<int>"
    found = strings.join(hot, "minimiser", "left_anti").groupBy(
        F.pmod("minimiser", F.lit(buckets)).alias("bucket")
    ).applyInArrow(counter, result)
    single = strings.join(hot, "minimiser", "left_semi").mapInArrow(
        _single_windows(size),
        "minimiser bigint, string bigint, times bigint, offset int, one bigint, two bigint",
    )
    again = single.groupBy("one", "two").agg(F.sum("times").alias("n")).where("n > 1")
    found = found.union(
        single.join(again, ["one", "two"], "left_semi").groupBy("minimiser", "string").agg(
            F.collect_list("offset").alias("offsets")
        )
    )
    places = candidates.mapInArrow(
        _strings(size, False), "minimiser bigint, string bigint, node bigint, first bigint"
    )
    marks = places.join(found, ["minimiser", "string"]).select(
        "node", F.transform("offsets", lambda o: o + F.col("first")).alias("marks")
    ).groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("marks"))).alias("marks"))

    cleaned = rows.join(marks, "node", "left").select("row", "text", "marks")
    kind = cleaned.schema["row"].dataType.simpleString()
    done = cleaned.mapInArrow(
        _clean(size), f"row {kind}, text string, n_words bigint, n_removed bigint"
    )
    names = {c: F.col(f"row.c{i}") for i, c in enumerate(others)} | {text_col: F.col("text")}
    ordered = [names[c].alias(c) for c in docs.columns if c in names]
    return done.select(*ordered, "n_words", "n_removed")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated sequences of 35 words.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of
    the remaining words joined by single spaces.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
