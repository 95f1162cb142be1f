"""The radix tree against a dictionary, and the prefix tree of conversations against plain counting."""

import hashlib
import random

import pytest

from evlake.llm import conversation_trie
from evlake.llm.radix_tree import RadixTree, shared_length

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, depth string"


def _plain_nodes(rows):
    """Every node with its members found by comparing whole sequences."""
    known = [
        (c, tuple((t["role"] or "", t["text"] or "") if t else ("", "") for t in turns or []))
        for c, turns, _ in rows if c is not None
    ]
    members = {}
    for conv, turns in known:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns)))
    found = []
    for prefix, inside in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        ends = sorted(c for c, size in inside if size == len(prefix))
        found.append((
            min(inside)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(inside), len(children),
            len(leaves), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def _rows(seed):
    """Chats made up for the test: few different turns, so that starts recur."""
    rng = random.Random(seed)
    turns = [{"role": r, "text": t} for r in ("user", "assistant", None) for t in ("", "a", "été", "long " * 9, None)]
    rows = [(k, [rng.choice(turns[: rng.choice([2, 15])]) for _ in range(rng.choice([0, 1, 2, 3, 6]))], "x") for k in range(150)]
    hot = [turns[1], turns[3]]
    rows += [(200 + k, hot, None) for k in range(60)] + [(300 + k, hot + [turns[k % 15]], None) for k in range(40)]
    return rows + [(None, hot, "x"), (7, hot, "x"), (7, hot, "x"), (500, None, None), (501, [None, turns[0]], None)]


@pytest.mark.parametrize("key_bytes, piece", [(64_000_000, 100_000), (40, 7)])
def test_trie_equals_plain_counting(spark, monkeypatch, key_bytes, piece):
    monkeypatch.setattr(conversation_trie, "TASK_KEY_BYTES", key_bytes)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", piece)
    rows = _rows(3)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == _plain_nodes(rows)


def test_only_conversations_without_turns_and_none(spark):
    rows = [(3, [], None), (2, None, None)]
    (root,) = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width", [2, 20, 256])
def test_radix_tree_keeps_keys_in_order(width):
    rng = random.Random(width)
    keys = list({bytes(rng.randrange(width) for _ in range(rng.choice([0, 1, 2, 5, 9]))) for _ in range(3000)})
    tree = RadixTree()
    for row, key in enumerate(keys):
        tree.insert(key, row)
    nodes = tree.top_down()
    path = []
    for node, parent in nodes:
        path.append((path[parent] if parent >= 0 else b"") + node.path)
        siblings = [child.path[0] for child in node.children()]
        assert siblings == sorted(set(siblings))
        assert node.row is not None or len(siblings) > 1 or node is tree.root
    assert sorted(p for p, (node, _) in zip(path, nodes) if node.row is not None) == sorted(keys)
    assert all(keys[node.row] == p for p, (node, _) in zip(path, nodes) if node.row is not None)


def test_shared_length():
    assert [shared_length(a, b) for a, b in [(b"", b"a"), (b"ab", b"abc"), (b"a\x00", b"a\x01"), (b"\x01b", b"\x00b")]] == [0, 2, 1, 0]
