"""Removal of repeated word sequences against a plain count of all windows."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from evlake.llm import repeated_passages
from evlake.llm.repeated_passages import remove_repeats


def brute_force(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def made_texts():
    """Texts made up for the test, with shared passages, monotonous parts and odd rows."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["Ärger", "É,", "x|"]
    passage = [rng.choice(words) for _ in range(60)]
    texts = []
    for k in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(0, 150))]
        at = rng.randint(0, len(text))
        text[at:at] = passage[rng.randint(0, 20) : rng.randint(40, 60)] if k % 3 else []
        text += ["be"] * rng.choice([0, 0, 30, 200])
        texts.append(rng.choice([" ", "\n", " \t"]).join(text) + rng.choice(["", " ", "\n"]))
    return [*texts, texts[4], "", None, " ", "one"]


def check(spark, texts):
    rows = [(k, t, "clash", k) for k, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, node string, marks bigint"))
    assert found.columns == ["doc_id", "text", "node", "marks", "n_words", "n_removed"]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"].split()) for r in found.collect()}
    assert got == dict(enumerate(brute_force(texts, 35)))


def test_equals_brute_force(spark):
    check(spark, made_texts())


def test_whole_texts_are_shuffled_once_for_places_and_cutting(spark, workdir):
    rows = [(k, t, "more") for k, t in enumerate(made_texts())]
    spark.createDataFrame(rows, "doc_id bigint, text string, note string").write.parquet(f"{workdir}/docs")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = remove_repeats(spark.read.parquet(f"{workdir}/docs"))
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(setting, before)
    assert plan.count("FileScan parquet") == 1


def test_repeats_inside_one_document(spark):
    """Texts made up for the test: no other document shares their words."""
    alone = [" ".join([f"only{n}"] * n) for n in (34, 35, 36, 60, 99, 150)]
    lines = [" ".join([f"l{p}x{i}" for i in range(p)] * 4) for p in (9, 12, 20, 36, 50)]
    check(spark, [*alone, *lines, " ".join([f"m{i}" for i in range(10)] * 4 + [f"n{i}" for i in range(90)])])


def test_hot_minimisers_are_counted_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_STRINGS", 3)
    check(spark, made_texts())


def test_empty_table_and_digest(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    text = spark.createDataFrame([(" a\tb\n ",)], "text string")
    joined = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    assert text.select(F.sha2(joined, 256)).first()[0] == hashlib.sha256(b"a b").hexdigest()
