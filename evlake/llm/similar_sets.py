"""Grouped prefix join: documents whose word-shingle sets have a high Jaccard similarity.

Each document's distinct shingles are put in one global order, from rare to frequent. All
shingles of the corpus are counted for it in a hashed table of fixed size; those that share a
slot share a count, which changes the order but not the result.
Two sets with Jaccard similarity of at least t share a shingle within their first
n - ceil(t * n) + 1 shingles, their prefixes. Documents with the same size and prefix form
one group, and groups that share a prefix shingle are compared by the number of prefix
shingles they share, which bounds the overlap of the whole sets. What passes is expanded and
verified on the whole texts, so every reported link is exact.

Each set also has a bitmap that holds, for each bit, whether an odd number of its shingles
fall on it. Two bitmaps differ in at most as many bits as the sets differ in shingles, so pairs
whose bitmaps differ too much are left out before their texts are compared.

Groups of near copies would meet in every shingle of their prefixes. A first round therefore
links each group to one leader and verifies that; the full round leaves out pairs that are in
one component already, as they can't change the result. The first leader is the set with the
fewest rare shingles, which is the one that the copies were made from or close to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.components import connected_components
from evlake.llm.joins import small_or_shuffled, without_rows
from evlake.llm.words import Words, full_runs, mix, read_words, rolling
from evlake.session import checkpoint_dir

#: Slots of the table that counts shingles, and parts that it is summed up in.
COUNT_SLOTS, _TABLE_PARTS = 1 << 20, 16
#: A slot is frequent from so many times the number of shingles of a middling slot.
_FREQUENT_TIMES = 4
_TOP = np.uint64(1 << 63)
_LEADER_SHINGLES = 6
_LEADER_ROUNDS = 2
_BITS = [f"bits{i}" for i in range(4)]
_MASKS = [f"mask{i}" for i in range(4)]


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes = rolling(words.hashes, size)
    for row in range(words.rows):
        lo, hi = int(words.first[row]), int(words.first[row + 1])
        if hi - lo >= size:
            yield np.unique(hashes[lo : hi - size + 1] >> np.uint64(1))
        elif hi > lo:
            yield rolling(words.hashes[lo:hi], hi - lo) >> np.uint64(1)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def _count_shingles(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's texts -> its number of shingles in every slot, cut into parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for words in read_words(batch.column(0)):
                shingles = rolling(words.hashes, size)[full_runs(words, size)] >> np.uint64(1)
                table += np.bincount(_slots(shingles), minlength=COUNT_SLOTS)
        if table.any():
            parts = np.minimum(table, 2**32 - 1).astype(np.uint32).reshape(_TABLE_PARTS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_TABLE_PARTS, dtype=np.int32)), pa.array([p.tobytes() for p in parts])],
                names=["part", "counts"],
            )

    return count


def _sum_tables(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part of all tasks' tables -> its sums, rounded to steps of a quarter power of two."""
    total = np.zeros(COUNT_SLOTS // _TABLE_PARTS, dtype=np.float64)
    for batch in batches:
        for counts in batch.column("counts").to_pylist():
            total += np.frombuffer(counts, dtype=np.uint32)
    levels = np.round(4 * np.log2(total + 1)).astype(np.uint8)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])], names=["part", "levels"])


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each slot are, over all texts: one byte for each slot."""
    counted = texts.select("text").mapInArrow(_count_shingles(size), "part int, counts binary")
    parts = sorted(map(tuple, counted.groupBy("part").applyInArrow(_sum_tables, "part int, levels binary").collect()))
    return np.frombuffer(b"".join(levels for _, levels in parts), dtype=np.uint8) if parts else np.zeros(COUNT_SLOTS, np.uint8)


def _prefixes(
    size: int, least: Fraction, levels: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: number of shingles, fingerprint and bitmap of the set, and the prefix.

    The top bit marks shingles of frequent slots.
    """
    often = np.median(levels) + 4 * np.log2(_FREQUENT_TIMES)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text")):
                sizes, prints, prefixes, rare = [], [], [], []
                bits = np.zeros((words.rows, 64 * len(_BITS)), dtype=np.uint8)
                for row, found in enumerate(_shingle_sets(words, size)):
                    n = len(found)
                    sizes.append(n)
                    scrambled = mix(found)
                    prints.append(
                        int(np.bitwise_xor.reduce(scrambled)).to_bytes(8, "big")
                        + int(scrambled.sum(dtype=np.uint64)).to_bytes(8, "big")
                    )
                    place = (scrambled % np.uint64(bits.shape[1])).astype(np.int64)
                    bits[row] = np.bincount(place, minlength=bits.shape[1]) & 1
                    level = levels[_slots(found)]
                    order = np.argsort(level, kind="stable")
                    frequent = level[order] > often
                    found = found[order] | np.where(frequent, _TOP, np.uint64(0))
                    rare.append(n - int(frequent.sum()))
                    kept = n - -(-least.numerator * n // least.denominator) + 1
                    prefixes.append(found[: kept if n else 0].view(np.int64))
                ends = np.cumsum([0, *map(len, prefixes)])
                bitmaps = np.packbits(bits, axis=1).view(np.int64)
                part = batch.slice(words.row, words.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), part.column("node"), pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))
                        ),
                        pa.array(rare, pa.int64()),
                        *(pa.array(np.ascontiguousarray(column)) for column in bitmaps.T),
                    ],
                    names=["id", "node", "n", "print", "prefix", "rare", *_BITS],
                )

    return index


def _verified(
    size: int, least: Fraction
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of whole texts -> the pairs whose similarity is high enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 64):
                part = batch.slice(lo, 64)
                sides = [
                    [s for words in read_words(part.column(c)) for s in _shingle_sets(words, size)]
                    for c in ("text_a", "text_b")
                ]
                good = []
                for a, b in zip(*sides, strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    union = len(a) + len(b) - both
                    good.append(both > 0 and both * least.denominator >= least.numerator * union)
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return verify


def _most_different(least: Fraction, total: str) -> str:
    """SQL: in how many shingles two linked sets of ``total`` shingles together can differ."""
    p, q = least.numerator, least.denominator
    return f"({total}) * {q - p}D / {q + p}D + 1e-6"


def _plausible(pairs: DataFrame, bitmaps: DataFrame, least: Fraction) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow a link."""
    sides = [
        bitmaps.select(F.col("node").alias(c), *[F.col(x).alias(f"{c}_{x}") for x in ("n", *_BITS)])
        for c in ("a", "b")
    ]
    differing = " + ".join(f"bit_count(a_{x} ^ b_{x})" for x in _BITS)
    return pairs.join(sides[0], "a").join(sides[1], "b").where(
        f"{differing} <= {_most_different(least, 'a_n + b_n')}"
    ).select("a", "b")


def _verify_pairs(texts: DataFrame, pairs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Join the texts of candidate pairs (a, b) and keep the true links, checkpointed."""
    pairs = pairs.checkpoint()
    firsts = small_or_shuffled(pairs.select("a").distinct().checkpoint())
    left = texts.join(firsts, texts["node"] == firsts["a"]).select("a", F.col("text").alias("text_a"))
    listed = small_or_shuffled(pairs)
    right = texts.join(listed, texts["node"] == listed["b"]).select(
        "a", "b", F.col("text").alias("text_b")
    )
    joined = left.hint("merge").join(right, "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_verified(size, least), "a bigint, b bigint").checkpoint()


def similar_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: str = "0.8",
) -> DataFrame:
    """Each document's group of near copies, through exact shingle-set similarity.

    Words are lower-cased in A-Z. A document's set holds its distinct runs of
    ``shingle_words`` words; with fewer words, the whole text is one shingle. Two
    documents link when intersection / union is at least ``similarity`` (given as text,
    so that it is exact).

    Returns one row per input row: ``id_col``, ``node`` (a hash of id and text),
    ``n_shingles``, ``component_id``, the smallest id reachable by links, and ``component``, a
    number that the members of a component share, also where they have no id. Null and
    empty texts have no shingles and link with nothing. Repeated rows give repeated results;
    a null id never becomes a component's id unless all its members lack one.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    least = Fraction(similarity)
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
        F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("node"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    index = texts.mapInArrow(
        _prefixes(shingle_words, least, _frequency_levels(texts, shingle_words)),
        f"id {id_type}, node bigint, n bigint, print binary, prefix array<bigint>, rare bigint, "
        + ", ".join(f"{x} bigint" for x in _BITS),
    ).checkpoint()

    # Equal sets are one class; classes with equal size and prefix are one group.
    classes = index.where("n > 0").groupBy("n", "print").agg(F.min("node").alias("node")).checkpoint()
    members = index.select("node", "n", "prefix", "rare", *_BITS).join(
        small_or_shuffled(classes.select("node").distinct()), "node", "left_semi"
    ).withColumn("group", F.xxhash64("n", "prefix"))
    bitmaps = members.select("node", "n", *_BITS).distinct().checkpoint()

    # First rounds: a leader for each group of classes and for each low shingle.
    # Frequent shingles, marked by the top bit, are what an edited copy still shares with others.
    shared_by_many = F.slice(F.filter("prefix", lambda x: x < 0), 1, _LEADER_SHINGLES - 2)
    low = members.select(
        "node", "rare", F.explode(F.concat(
            F.slice(F.array_distinct(F.concat(shared_by_many, "prefix")), 1, _LEADER_SHINGLES),
            F.array("group"),
        )).alias("key"),
    )
    links, joined = None, None
    for turn in range(_LEADER_ROUNDS):
        parts = low.withColumn("part", F.col("node")) if joined is None else low.join(
            joined, "node", "left"
        ).select("node", "rare", "key", F.coalesce("component", "node").alias("part"))
        rare = F.col("rare") if turn == 0 else F.lit(0)
        first = F.struct(rare, F.xxhash64("node", F.lit(turn)), "node", "part")
        leaders = parts.groupBy("key").agg(
            F.min(first).alias("first"), F.count(F.lit(1)).alias("f")
        ).where("f > 1").select("key", F.expr("first.node as a"), F.expr("first.part as part_a"))
        near = (
            parts.join(leaders, "key").where("part != part_a")
            .groupBy("node", "a").agg(F.count(F.lit(1)).alias("shared"))
            .groupBy("node").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
            .select("a", F.col("node").alias("b"))
        )
        found = _verify_pairs(texts, _plausible(near, bitmaps, least), shingle_words, least)
        links = found if links is None else links.union(found)
        joined = connected_components(links)

    # Full round: every pair of groups that shares a prefix shingle and isn't joined yet.
    known = small_or_shuffled(joined)
    placed = members.join(known, "node", "left").withColumn(
        "part", F.coalesce("component", "node")
    ).withColumn("entry", F.xxhash64("group", "part"))
    entries = placed.select("node", "entry").distinct().checkpoint()
    chosen = entries.groupBy("entry").agg(F.min("node").alias("node")).select("node").checkpoint()
    # A group's members can differ in some bits; these are masked when groups are compared.
    differing = entries.join(bitmaps, "node").groupBy("entry").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.expr(f"bit_and({b}) | ~bit_or({b})").alias(m) for b, m in zip(_BITS, _MASKS, strict=True)],
    ).where("members > 1").drop("members").checkpoint()
    tokens = placed.join(small_or_shuffled(chosen), "node", "left_semi").join(
        small_or_shuffled(differing, 400_000), "entry", "left"
    ).select(
        "entry", "n", "part", F.explode("prefix").alias("key"), *_BITS,
        *[F.coalesce(m, F.lit(-1).cast("bigint")).alias(m) for m in _MASKS],
    )
    t = f"{least.numerator}D / {least.denominator}"
    x, y = tokens.alias("x"), tokens.alias("y")
    apart = " + ".join(
        f"bit_count((x.{b} ^ y.{b}) & x.{m} & y.{m})" for b, m in zip(_BITS, _MASKS, strict=True)
    )
    shared = (
        x.join(y, F.expr(
            f"x.key = y.key and x.part != y.part and x.n + 1e-6 >= {t} * y.n"
            " and (x.n < y.n or x.n = y.n and x.entry < y.entry)"
            f" and {apart} <= {_most_different(least, 'x.n + y.n')}"
        ))
        .groupBy(
            F.col("x.entry").alias("a"), F.col("y.entry").alias("b"),
            F.expr("x.n + y.n").alias("total"),
            F.greatest("x.n", "y.n").alias("larger"),
        )
        .agg(F.count(F.lit(1)).alias("shared"))
        # All but ceil(t * n) - 1 shingles of a set are in its prefix.
        .where(f"shared + ceil(larger * {t} - 1e-6) - 1 + 1e-6 >= total * {t} / (1 + {t})")
        .select("a", "b")
    )
    first = entries.select(F.col("entry").alias("a"), F.col("node").alias("node_a"))
    second = entries.select(F.col("entry").alias("b"), F.col("node").alias("node_b"))
    expanded = shared.join(first, "a").join(second, "b").select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")
    )
    more = _verify_pairs(texts, _plausible(expanded, bitmaps, least), shingle_words, least)
    joined = connected_components(links.union(more))

    # Back to documents: the smallest id of each component.
    of_class = classes.select("n", "print", "node").join(joined, "node", "left").select(
        F.col("n").alias("cn"), F.col("print").alias("cp"),
        F.coalesce("component", "node").alias("part"),
    )
    located = index.join(
        of_class, (index["n"] == of_class["cn"]) & (index["print"] == of_class["cp"]), "left"
    ).select("id", "node", "n", F.coalesce("part", "node").alias("part"), (F.col("n") > 0).alias("linked"))
    smallest = located.where("linked").groupBy("part").agg(F.min("id").alias("smallest"))
    return located.join(smallest, "part", "left").select(
        F.col("id").alias(id_col), "node", F.col("n").alias("n_shingles"),
        F.when(F.col("linked"), F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
        F.col("part").alias("component"),
    )


def keep_one_per_component(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 5, similarity: str = "0.8",
) -> DataFrame:
    """The input rows without near copies: of each component, one row with the smallest id.

    This holds for repeated rows and for components without any id, too. Rows with equal id
    and text count as one; if their other columns differ, a hash of these decides. Texts
    without words are all kept, as they are copies of nothing. All input columns are returned.
    """
    found = similar_components(docs, id_col, text_col, shingle_words, similarity).where(
        "n_shingles > 0"
    ).select(F.col(id_col).alias("id"), "node", "component").checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "node"))
    groups = found.groupBy("component").agg(first.alias("first"), F.count(F.lit(1)).alias("rows"))
    kept = groups.where("rows > 1").select("component", F.col("first.node").alias("kept")).checkpoint()
    members = found.join(small_or_shuffled(kept), "component")
    copies = members.where("node != kept").select("node")
    repeated = members.where("node = kept").groupBy("node").count().where("count > 1").select(
        "node"
    ).checkpoint()
    if repeated.isEmpty():
        return without_rows(docs, copies, id_col, text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("node"), row.alias("row"))
    once = rows.join(small_or_shuffled(repeated), "node", "left_semi").groupBy("node").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    ).select("row.*")
    return without_rows(docs, copies.union(repeated), id_col, text_col).union(once)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets have a similarity of 0.9 or more.

    One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_components(docs, shingle_words=3, similarity="0.9").select(
        "doc_id", "n_shingles", "component_id"
    )
