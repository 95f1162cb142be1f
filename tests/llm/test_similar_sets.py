"""Near-copy components against a brute-force comparison of all pairs."""

import random
import re

import pytest

import corpus_pipeline
from evlake.llm.similar_sets import keep_one_per_component, similar_components

SCHEMA = "doc_id bigint, text string, node string, n bigint, component string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, percent):
    sets = [shingles(r[1], size) for r in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    ids = {}
    for p, r in zip(part, rows, strict=True):
        if r[0] is not None:
            ids[p] = min(ids.get(p, r[0]), r[0])
    return [(r[0], len(s), ids.get(p) if s else r[0]) for r, s, p in zip(rows, sets, part, strict=True)]


def made_rows():
    """Texts made up for the test: near copies in chains, shared passages and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["Ärger", "É", "the", "of"] * 20
    passage = [rng.choice(words) for _ in range(30)]
    texts = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        if rng.random() < 0.5:
            text[2:2] = passage
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 6)):
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" \n".join(text))
    texts += ["", None, "  ", "one", "One", "one two", "ONE two", "ÉA b", "éa b"]
    rows = [(k * 3 + 1, t, "x", 1, "y") for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[0], "x", 1, "y"), (None, "no id here at all", "x", 1, None)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rows = made_rows()
    found = similar_components(
        spark.createDataFrame(rows, SCHEMA), shingle_words=size, similarity=f"{percent / 100}"
    )
    got = sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in found.collect())
    want = sorted((r[0] or -1, r[1], r[2]) for r in brute_force(rows, size, percent))
    assert got == want


def test_one_row_per_component_stays(spark):
    rows = [(5, "a b c d e f", *"x1y"), (3, "A b c d e f", *"x1y"), (4, None, *"x1y"), (9, "", *"x1y")]
    rows = [(i, t, n, int(k), c) for i, t, n, k, c in rows]
    kept = keep_one_per_component(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 9]
    assert kept.columns == ["doc_id", "text", "node", "n", "component"]


def test_repeated_rows_leave_one_with_its_text(spark):
    """Made-up documents: one loaded twice, one twice without an id, and one id with two versions."""
    one, two, three = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, one, 5), (1, one, 5), (2, one, 5), (None, two, 6), (None, two, 6), (3, three, 7), (3, three + " end", 8)]
    docs = spark.createDataFrame([*rows, (4, "", 0), (4, "", 0)], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    left = corpus_pipeline.repeated_text(spark, kept, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][:2]) for r in left) == [(0, "b0"), (1, "a0"), (3, "c0"), (4, ""), (4, "")]


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], SCHEMA)).count() == 0
