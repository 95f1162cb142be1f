"""Ranked search against the score formula worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from evlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(docs, items, top):
    counts = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs if d is not None]
    counts = [(d, c) for d, c in counts if c]
    every = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = {}
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * len(counts) // every
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(LOWER)) if t in c
            )
            if score:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:top], 1):
            found[item, rank] = (doc, -score)
    return found


def _texts(rng, number, most):
    words = ["The", "the", "cat", "été", "ÉTÉ", "x1", "under_score", "a-b", "\x7fdel", *(f"w{k}" for k in range(60))]
    return [" ".join(rng.choice(words[: rng.choice([4, len(words)])]) for _ in range(rng.randint(0, most))) for _ in range(number)]


@pytest.mark.parametrize("item_bytes, places", [(8_000_000, 4_000_000), (300, 1)])
def test_ranking_equals_all_scores(spark, monkeypatch, item_bytes, places):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_PLACES", places)
    rng = random.Random(5)
    texts = _texts(rng, 400, 40) + ["cat " * 3000, "", None, "... --"] + ["same cat text"] * 30
    docs = [(k * 3, t) for k, t in enumerate(texts)] + [(None, "cat"), (0, texts[0])]
    items = [*enumerate(_texts(rng, 25, 70)), (90, None), (91, ""), (92, "unheard"), (93, " ".join(f"w{k}" for k in range(60)) * 2)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, score string")
    wanted = spark.createDataFrame([(*i, "x") for i in [*items, items[3], (None, "cat")]], "item_id bigint, text string, rank string")
    found = ranked_search.rank_documents(frame, wanted, top=15)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == _plain(docs, items, 15)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "cat")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id bigint, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_low_masks_are_not_evaluated():
    rng = np.random.default_rng(1)
    values = np.where(rng.random((12, 5000)) < 0.15, rng.integers(1, 50, (12, 5000)), 0)
    values[:, :40] += 60
    best = ranked_search._Best(20)
    assert ranked_search.evaluate_masks(values, np.arange(5000), best) < 500
    order = np.lexsort((np.arange(5000), -values.sum(axis=0)))[:20]
    assert (best.docs == order).all() and (best.scores == values.sum(axis=0)[order]).all()
