"""Prefix tree of conversations: which turns they share from the start, and what sharing saves.

Every turn has a fixed-width id, so a conversation is a byte string and a shared start is a
shared prefix of whole ids. Equal conversations are merged first. The distinct ones are dealt
over tasks in byte order, and each task puts its range into an adaptive radix tree
(:mod:`evlake.llm.radix_tree`). Nodes that reach over the border of two ranges come out in
parts, which are added up: even a first turn that most conversations share is split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlake.llm.joins import small_or_shuffled
from evlake.llm.radix_tree import RadixTree, shared_length
from evlake.session import checkpoint_dir, fresh_work_dir

#: Bytes of a turn's id, the most ids in one piece of text, and the keys aimed at for a task.
ID_BYTES, PIECE_IDS, TASK_KEY_BYTES = 16, 100_000, 64_000_000
#: Rows of an Arrow batch that leaves a task.
BATCH_ROWS = 20_000

_PIECES = "digest binary, first_id bigint, n bigint, ids string, key binary, sizes array<bigint>"
_KEYS = "key binary, sizes array<bigint>, first_id bigint, n bigint, ends binary"
_NODES = (
    "prefix binary, parent_prefix binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary"
)
_NODE_NAMES = [field.split()[0] for field in _NODES.split(", ")]


def _turn(turn: Column) -> tuple[Column, Column]:
    return F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))


def _turn_id(turn: Column) -> Column:
    """Hexadecimal id of a turn: a digest of role and text, with the role's length in front."""
    role, text = _turn(turn)
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def _runs(digests: pa.Array) -> np.ndarray:
    """Start of each run of equal 16-byte digests, and the total."""
    values = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return np.concatenate([[0], changes, [len(values)]])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by digest and id -> pieces of comma-joined ids of equal conversations."""
    for batch in batches:
        for lo in range(0, len(batch), PIECE_IDS):
            rows = batch.slice(lo, PIECE_IDS)
            starts = _runs(rows.column("digest"))
            ids = rows.column("id").to_numpy()
            first = pa.array(starts[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("digest").take(first), pa.array(ids[starts[:-1]]), pa.array(np.diff(starts)),
                    pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, starts[1:])], pa.string()),
                    rows.column("key").take(first), rows.column("sizes").take(first),
                ],
                names=["digest", "first_id", "n", "ids", "key", "sizes"],
            )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by digest and first id -> one row for each distinct conversation."""
    digest, known, total, ends = None, None, 0, None

    def row() -> list[pa.Array]:
        key, sizes, first = known
        return [key, sizes, first, pa.array([total]), pa.array([ends.digest()], pa.binary())]

    names = ["key", "sizes", "first_id", "n", "ends"]
    for batch in batches:
        counts, texts = batch.column("n").to_pylist(), batch.column("ids").to_pylist()
        digests = batch.column("digest").to_pylist()
        done = []
        for i, (one, n, ids) in enumerate(zip(digests, counts, texts, strict=True)):
            if one == digest:
                ends.update(b",")
                total += n
            else:
                if digest is not None:
                    done.append(row())
                digest, total, ends = one, n, hashlib.sha256()
                known = [batch.column(c).slice(i, 1) for c in ("key", "sizes", "first_id")]
            ends.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*done)], names=names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays(row(), names=names)


def _distinct_conversations(conversations: DataFrame, id_col: str, turns_col: str, parts: int) -> DataFrame:
    """One row for each distinct sequence of turns, with its number, smallest id and hash of ids.

    The ids of equal conversations are joined to text in many tasks; only these texts meet in
    one, which hashes them as they pass.
    """
    turns = F.coalesce(F.col(f"`{turns_col}`"), F.array().cast(conversations.schema[turns_col].dataType))
    keyed = conversations.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.unhex(F.array_join(F.transform(turns, _turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.octet_length(_turn(t)[1]).cast("bigint")).alias("sizes"),
    ).withColumn("digest", F.unhex(F.md5("key")))
    pieces = keyed.repartitionByRange(parts, "digest", "id").sortWithinPartitions("digest", "id").mapInArrow(
        _join_ids, _PIECES
    )
    return pieces.repartition(parts, "digest").sortWithinPartitions("digest", "first_id").mapInArrow(_hash_ids, _KEYS)


def _shared_turns(keys: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, the turns that its first key shares with the part before, and its last with the next.

    -1 if there is none. Keys stay in Spark; a pair of numbers for each part comes back.
    """
    borders = keys.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    # One row for each part, however many conversations there are.
    order = Window.orderBy("part")
    pairs = borders.select("part", "first", F.lag("last").over(order).alias("before"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("before").to_pylist(), batch.column("first").to_pylist(), strict=True)
            turns = [-1 if a is None else shared_length(a, b) // ID_BYTES for a, b in both]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(turns, pa.int32())], names=["part", "turns"])

    found = sorted((r["part"], r["turns"]) for r in pairs.mapInArrow(compare, "part int, turns int").collect())
    after = ([turns for _, turns in found] + [-1])[1:]
    return {part: (turns, following) for (part, turns), following in zip(found, after, strict=True)}


def _tree_nodes(keys: pa.Table, before: int, after: int) -> Iterator[tuple]:
    """Rows of ``_NODES`` for one range of distinct keys.

    Nodes of the first key down to depth ``before``, and of the last down to ``after``, reach over
    the border. They carry a hash of their prefix, by which their parts are added up. A part
    counts a node, as somebody's child or as the one copy of its text that must stay, only if no
    earlier range has it.
    """
    names = ("key", "first_id", "n", "ends")
    key, first_id, copies, ends = (keys.column(name).to_pylist() for name in names)
    sizes = keys.column("sizes").combine_chunks()
    size_from, size = sizes.offsets.to_numpy(), sizes.values.to_numpy()
    tree = RadixTree()
    for row, text in enumerate(key):
        tree.insert(text, row)
    nodes = tree.top_down()
    total = len(nodes)
    end = [0] * total
    on_first, on_last, has_children = [True] + [False] * (total - 1), [True] + [False] * (total - 1), [False] * total
    for place, (node, parent) in enumerate(nodes):
        if parent >= 0:
            end[place] = end[parent] + len(node.path)
            # Children follow in byte order: the first one carries on the first key, unless that has ended.
            on_first[place] = on_first[parent] and not has_children[parent] and nodes[parent][0].row is None
            has_children[parent] = True
            on_last[place] = on_last[parent] and (place + 1 == total or nodes[place + 1][1] != parent)

    n, smallest = [0] * total, [None] * total
    leaves, saved, below = [0] * total, [0] * total, [0] * total
    saved_at: list[list[int]] = [[]] * total
    for place in range(total - 1, -1, -1):
        node, parent = nodes[place]
        row = node.row
        if row is not None:
            n[place] += copies[row]
            if smallest[place] is None or first_id[row] < smallest[place]:
                smallest[place] = first_id[row]
            continued = on_last[place] and after * ID_BYTES >= end[place]
            if not has_children[place] and not continued:
                leaves[place] = 1
        if parent < 0:
            continue
        # Whole turns that end on this path, from the deepest up.
        top, bottom = end[parent] // ID_BYTES, end[place] // ID_BYTES
        base, sums, running = int(size_from[node.below]), [], saved[place]
        for depth in range(bottom, top, -1):
            new = not (on_first[place] and depth <= before)
            running += (n[place] - new) * int(size[base + depth - 1])
            sums.append(running)
        saved_at[place] = sums[::-1]
        new_child = not (on_first[place] and top + 1 <= before)
        below[parent] += int(new_child) if bottom > top else below[place]
        n[parent] += n[place]
        leaves[parent] += leaves[place]
        saved[parent] += running
        if smallest[parent] is None or smallest[place] < smallest[parent]:
            smallest[parent] = smallest[place]

    def prefix_hashes(text: bytes, turns: int) -> list[bytes]:
        running, found = hashlib.sha256(), []
        for depth in range(turns + 1):
            found.append(running.digest())
            running.update(text[depth * ID_BYTES : (depth + 1) * ID_BYTES])
        return found

    first_hashes = prefix_hashes(min(key), before)
    last_hashes = prefix_hashes(max(key), after)

    def shared_hash(place: int, depth: int) -> bytes | None:
        if on_first[place] and depth <= before:
            return first_hashes[depth]
        if on_last[place] and depth <= after:
            return last_hashes[depth]
        return None

    # The last whole turn at or above each node: its hash if shared, and its smallest member.
    above: list[tuple[bytes | None, int | None]] = [(None, None)] * total
    root = tree.root
    above[0] = (shared_hash(0, 0), smallest[0])
    yield (
        above[0][0], None, smallest[0], 0, None, n[0], below[0], leaves[0], saved[0],
        ends[root.row] if root.row is not None else None,
    )
    for place in range(1, total):
        node, parent = nodes[place]
        top, bottom = end[parent] // ID_BYTES, end[place] // ID_BYTES
        parent_hash, parent_id = above[parent]
        for depth in range(top + 1, bottom + 1):
            own_hash = shared_hash(place, depth)
            if depth < bottom:
                children = int(not (on_first[place] and depth + 1 <= before))
            else:
                children = below[place]
            yield (
                own_hash, parent_hash, smallest[place], depth, None if parent_hash else parent_id, n[place],
                children, leaves[place], saved_at[place][depth - top - 1],
                ends[node.row] if depth == bottom and node.row is not None else None,
            )
            parent_hash, parent_id = own_hash, smallest[place]
        above[place] = (parent_hash, parent_id)


def _build_trees(shared: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        keys = pa.Table.from_batches(rows)
        before, after = shared[keys.column("part")[0].as_py()]
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.binary()]
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NODE_NAMES)

        for node in _tree_nodes(keys, before, after):
            held.append(node)
            if len(held) == BATCH_ROWS:
                yield batch()
                held.clear()
        if held:
            yield batch()

    return build


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations``, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``; each array must fit in a task,
    as texts do. The members of a node are the conversations that start with its sequence.
    Returns ``conv_id`` (smallest member), ``depth`` (number of turns), ``parent_conv_id`` (that of
    the sequence without its last turn; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (bytes of text that
    need no second copy at or below it: each node's last text times members less one) and
    ``ends_sha256`` (SHA-256 of the comma-joined ids of the conversations that end here, ascending).

    A null role or text is empty text, and a null array has no turns. Rows without an id are left
    out. Rows that repeat an id count each. Other columns are ignored. An empty table has no nodes.
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    folder = fresh_work_dir(spark, "conversations")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _distinct_conversations(conversations, id_col, turns_col, parts).write.parquet(f"{folder}/keys")
    distinct = spark.read.parquet(f"{folder}/keys")
    key_bytes = distinct.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    ranges = max(parts, -(-key_bytes // TASK_KEY_BYTES))
    # The checkpoint fixes which part each key is in.
    keys = distinct.repartitionByRange(ranges, "key").withColumn("part", F.spark_partition_id()).checkpoint()
    keys.mapInArrow(_build_trees(_shared_turns(keys)), _NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    values = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = nodes.where("prefix is not null").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums],
        F.max("ends").alias("ends"), F.max("parent_prefix").alias("parent_prefix"),
    ).checkpoint()
    parents = small_or_shuffled(
        merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    )
    whole = nodes.where("prefix is null")
    joined = merged.select("parent_prefix", *values).union(
        whole.where("parent_prefix is not null").select("parent_prefix", *values)
    ).join(parents, "parent_prefix", "left")
    inside = whole.where("parent_prefix is null").select("parent_conv_id", *values)
    nobody = F.lit(hashlib.sha256().hexdigest())
    return joined.select("parent_conv_id", *values).union(inside).select(
        "conv_id", "depth", "parent_conv_id", *sums,
        F.coalesce(F.lower(F.hex("ends")), nobody).alias("ends_sha256"),
    )
