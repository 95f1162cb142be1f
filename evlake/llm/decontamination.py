"""Finding benchmark questions in documents, also with other numbers, names and units.

Words become a template: numbers, names and units of measure turn into typed placeholders.
Windows of template words are hash-joined with those of the benchmark. A match counts only
if its slots are consistent: each value of the question stands for one value in the document.
Questions that are too short for a window, or hold little but values, are found word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.joins import small_or_shuffled, without_rows
from evlake.llm.words import Words, full_runs, hash_ranges, read_words, rolling

#: Units of measure, replaced by a placeholder after a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles meter meters metre metres kilometers inches feet "
    "mg g kg lb lbs oz grams kilograms pounds ounces ml l liter liters litres gallons "
    "s sec seconds min minutes h hours days weeks months years "
    "% percent degrees dollars euros cents usd eur km/h mph watts volts"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))
#: Shorter questions are not looked for, as their words also meet by chance.
LEAST_WORDS = 4
#: Window hashes are first looked up in a bitmap of this many bits, 2 MB.
FILTER_BITS = 1 << 24

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?\"'()[]")] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".:!?")] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[list(b"0123456789")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), dtype=np.uint8)
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return np.sort(hash_ranges(data, ends - [len(u) for u in UNITS], ends, True))


def template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: template hash, hash of the value, and whether it is a placeholder.

    Outer punctuation is no part of a word here. A number starts with a digit, with or
    without a sign or currency sign; a name is capitalised inside a sentence, but not
    written in capitals throughout; a unit follows a number.
    """
    data, start, end = words.data, words.start.copy(), words.end.copy()
    if not len(start):
        nothing = np.zeros(0, dtype=np.uint64)
        return nothing, nothing, np.zeros(0, dtype=bool)
    for _ in range(3):
        end -= _PUNCTUATION[data[end - 1]] & (end - start > 1)
    for _ in range(2):
        start += _PUNCTUATION[data[start]] & (end - start > 1)
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    values = hash_ranges(data + 32 * accented.astype(np.uint8), start, end, True)
    head = data[start]
    second = data[np.minimum(start + 1, end - 1)]
    number = _DIGIT[head] | (np.isin(head, list(b"+-$#")) & _DIGIT[second])
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = _ENDS_SENTENCE[data[words.end[:-1] - 1]]
    opens[words.first[:-1][words.counts > 0]] = True
    capital = np.zeros(len(data) + 1, dtype=bool)
    capital[:-1] = _UPPER[data]
    capital[:-2] |= accented[1:]
    following = np.minimum(start + 1 + (head >= 0xC0), end - 1)
    name = capital[start] & ~capital[following] & (end - start > 1) & ~opens & ~number
    after_number = np.zeros(len(start), dtype=bool)
    after_number[1:] = number[:-1]
    unit = after_number & ~number & np.isin(values, _unit_hashes())
    name &= ~unit
    shape = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], values)
    return shape, values, number | name | unit


def _windows(
    size: int, bitmap: np.ndarray | None, exact_sizes: list[int]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Template windows (id, node, pos, key, slots, total, exact) with mostly literal words.

    Without a bitmap, texts that have none give windows of their exact words instead, whose
    length is ``exact``. With one, all texts give exact windows of ``exact_sizes`` too.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text")):
                shape, values, slot = template(words)
                runs = full_runs(words, size)
                keys = rolling(shape, size)[runs]
                filled = np.concatenate([[0], np.cumsum(slot)])
                literal = 2 * (filled[runs + size] - filled[runs]) <= size
                runs, keys, text_of = runs[literal], keys[literal], words.text_of()
                total = np.bincount(text_of[runs], minlength=words.rows)
                exact, sizes = np.zeros(len(runs), dtype=np.int64), exact_sizes
                if bitmap is None:
                    wanted = np.where(total > 0, 0, np.minimum(words.counts, size))
                    sizes = np.unique(wanted[wanted >= LEAST_WORDS]).tolist()
                for length in sizes:
                    more = full_runs(words, length)
                    if bitmap is None:
                        more = more[wanted[text_of[more]] == length]
                        total += np.bincount(text_of[more], minlength=words.rows)
                    runs = np.concatenate([runs, more])
                    keys = np.concatenate([keys, rolling(values, length)[more] ^ np.uint64(length)])
                    exact = np.concatenate([exact, np.full(len(more), length)])
                if bitmap is not None:
                    bits = keys & np.uint64(FILTER_BITS - 1)
                    hit = bitmap[(bits >> np.uint64(3)).astype(np.int64)]
                    hit = (hit >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    runs, keys, exact = runs[hit], keys[hit], exact[hit]
                text = text_of[runs]
                slots = [
                    values[r : r + size][slot[r : r + size] & (e == 0)].view(np.int64)
                    for r, e in zip(runs, exact, strict=True)
                ]
                rows = pa.array(text + words.row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(rows), batch.column("node").take(rows),
                        pa.array(runs - words.first[text]), pa.array(keys.view(np.int64)),
                        pa.array(slots, pa.list_(pa.int64())), pa.array(total[text]), pa.array(exact),
                    ],
                    names=["id", "node", "pos", "key", "slots", "total", "exact"],
                )

    return find


def _window_rows(
    texts: DataFrame, size: int, bitmap: np.ndarray | None = None, exact_sizes: list[int] | None = None
) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _windows(size, bitmap, exact_sizes or []),
        f"id {kind}, node bigint, pos bigint, key bigint, slots array<bigint>, total bigint, exact bigint",
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 8,
    least_share: float = 0.5,
) -> DataFrame:
    """Documents that hold at least ``least_share`` of a benchmark item's template windows.

    Returns one row per document and item: ``id_col``, ``node`` (hash of id and text),
    ``item_col``, ``share`` of the item's windows found, ``first_word`` and ``last_word`` of
    the passage, and ``same_values`` (false: the question was re-parameterised). A stretch of
    windows counts only if each value of the item is always replaced by the same value.

    Items without a template window, as they have fewer than ``window_words`` words or hold
    mostly values, are found by windows of their exact words; a short item is one window.
    Null and empty texts match nothing, nor do items of fewer than LEAST_WORDS words.
    Repeated rows are reported once. Other columns are ignored.
    """
    def keyed(frame: DataFrame, key: str, text: str) -> DataFrame:
        return frame.select(
            F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"),
            F.xxhash64(f"`{key}`", f"`{text}`").alias("node"),
        )

    items = _window_rows(keyed(benchmark, item_col, item_text_col).distinct(), window_words)
    items = items.select(
        F.col("id").alias("item"), F.col("node").alias("item_node"), F.col("pos").alias("item_pos"),
        "key", F.col("slots").alias("item_slots"), F.col("total").alias("item_windows"),
        F.col("exact").alias("item_exact"),
    ).checkpoint()
    # At most one row for each length up to window_words.
    exact_sizes = [r[0] for r in items.where("item_exact > 0").select("item_exact").distinct().collect()]
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bits = items.select(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("b"))
    found = bits.distinct().toArrow().column("b").to_numpy()
    np.bitwise_or.at(bitmap, found >> 3, (1 << (found & 7)).astype(np.uint8))

    windows = _window_rows(keyed(docs, id_col, text_col), window_words, bitmap, exact_sizes)
    matches = windows.join(small_or_shuffled(items, 200_000), "key").withColumn(
        "shift", F.col("pos") - F.col("item_pos")
    )
    stretch = ["id", "node", "item", "item_node", "item_windows", "shift"]
    pairs = F.arrays_zip(F.col("item_slots").alias("i"), F.col("slots").alias("d"))
    aligned = matches.groupBy(*stretch).agg(
        F.collect_set("item_pos").alias("found"), F.min("pos").alias("first"),
        F.max(F.expr(f"pos + if(exact > 0, exact, {window_words}) - 1")).alias("last"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.i")))
    same = F.forall("pairs", lambda p: p["i"] == p["d"])
    leaks = aligned.where(consistent).groupBy("id", "node", "item", "item_node", "item_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("covered"),
        F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
        F.min(same).alias("same_values"),
    )
    return leaks.where(F.col("covered") >= F.col("item_windows") * least_share).select(
        F.col("id").alias(id_col), "node", F.col("item").alias(item_col),
        (F.col("covered") / F.col("item_windows")).alias("share"),
        "first_word", "last_word", "same_values",
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return without_rows(docs, find_leaks(docs, benchmark))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds half or more of a benchmark item, with the item."""
    return find_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    ).drop("node")
