"""Toxicity and quality on made-up documents: held-out accuracy, exact search, odd rows."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest

from evlake.llm import toxicity
from evlake.llm.quality import score_quality
from evlake.llm.toxicity import ExampleIndex, score_toxicity, unit, without_toxic

LABELS = "doc_id bigint, toxic int, quality int"


@pytest.fixture(scope="module")
def tables(spark):
    """Invented words; `vile` and `foul` stand in for toxic ones, `X!!` lines for junk."""
    rng = random.Random(7)
    docs, labels = [], []
    for k in range(600):
        lines = [" ".join(rng.choice("abcdefghij") * rng.randint(2, 5) for _ in range(12)) for _ in range(4)]
        toxic, junk = k % 5 == 0, k % 4 == 1
        if toxic:
            lines[1] += " vile foul."
        if junk:
            lines[1:] = [line.upper().replace(" ", "!! ") for line in lines[1:]]
        docs.append((k, "\n".join(lines), "clash", 0.5))
        labels.append((k, int(toxic), int(not junk)))
    docs += [(9001, None, "", 0.0), (9002, "", None, None), (None, "vile foul", "", 0.0), docs[3]]
    labels += [(9001, None, None), (None, 1, 1), labels[0]]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, label string, score double"),
        spark.createDataFrame(labels, LABELS),
    )


@pytest.mark.parametrize(("score", "column"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_held_out_accuracy(tables, score, column):
    docs, labels = tables
    found = score(docs, labels)
    assert found.count() == docs.count()
    rows = found.where("held_out").join(labels.distinct(), "doc_id").where(f"{column} is not null").collect()
    assert len(rows) > 80
    assert sum(r["predicted"] == r[column] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in found.collect())


def test_toxic_documents_go(tables):
    docs, labels = tables
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("text like '%vile%'").count() <= 3
    assert kept.where("text not like '%vile%' or text is null").count() >= 480


def test_few_toxic_examples_are_enough(spark):
    """Invented words; `vile` is in 8 labelled documents only."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") * rng.randint(2, 5) for _ in range(40)) for _ in range(80)]
    texts = [t + " vile" * (k % 10 == 0) for k, t in enumerate(texts)]
    asked = [(900, texts[20]), (901, "vile " + texts[1]), (902, texts[2])]
    docs = spark.createDataFrame([*enumerate(texts), *asked], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0), 1) for k in range(80)], LABELS)
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).where("doc_id >= 900").collect()}
    assert [found[k]["predicted"] for k in (900, 901, 902)] == [1, 1, 0]
    assert found[900]["evidence"][0]["cosine"] > 0.999


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_no_labels_and_no_documents(spark, tables, score):
    docs, labels = tables
    assert score(docs.limit(5), labels.limit(0)).count() == 5
    assert score(docs.limit(0), labels).count() == 0


def test_model_is_stored_in_small_pieces(spark, tables, monkeypatch):
    """No writer or reader has to hold the whole model as one value, and it is read back whole."""
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 1000)
    monkeypatch.setattr(toxicity, "PIECES", 3)
    uri = toxicity.fit(*tables)
    sizes = [len(r["model"]) for r in spark.read.parquet(uri).collect()]
    # The task that stores the model has the usual size of a piece.
    assert len(sizes) > 1 and max(sizes) <= 1 << 16
    pieces = list(toxicity._pieces(toxicity.stored_model(uri)))
    assert max(len(batch) for batch in pieces) == 3
    assert 0.7 * sum(sizes) < sum(len(v) for batch in pieces for v in batch.column("model").to_pylist()) < 1.3 * sum(sizes)


def test_workers_let_go_of_the_model(spark, tables):
    def held(batches):
        found = sum(type(x).__name__ == "ToxicityModel" for x in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": [found] * len(batch)})

    assert score_toxicity(*tables).where("score >= 0").count() > 0
    assert spark.range(64).repartition(16).mapInArrow(held, "held bigint").agg({"held": "sum"}).first()[0] == 0


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 5, 40)
    rows = []
    for k in range(900):
        term = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        rows.append((k, k % 2, term, rng.integers(1, 4, len(term))))
    index = ExampleIndex.build(np.arange(40, dtype=np.uint64), idf, rows)
    dense = np.zeros((900, 40))
    for k, _, term, count in rows:
        dense[k, term] = unit(idf, term, count)
    for _, _, term, count in rows[:50]:
        query = np.zeros(40)
        query[term] = unit(idf, term, count)
        _, cosines = index.nearest(term, count, 10)
        assert np.allclose(cosines, np.sort(dense @ query)[::-1][:10])


def test_blocks_without_near_examples_are_skipped(monkeypatch):
    monkeypatch.setattr("evlake.llm.toxicity.BLOCK_TERMS", 60)
    rng = np.random.default_rng(2)
    idf = rng.uniform(1, 5, 400)
    topics = [rng.choice(400, 12, replace=False) for _ in range(20)]
    rows = []
    for k in range(2000):  # 100 examples of each topic, one after the other
        term = np.unique(np.append(rng.choice(topics[k // 100], 6), rng.choice(400, 1)))
        rows.append((k, 0, term, rng.integers(1, 4, len(term))))
    index = ExampleIndex.build(np.arange(400, dtype=np.uint64), idf, rows)
    dense = np.zeros((2000, 400))
    for k, _, term, count in rows:
        dense[k, term] = unit(idf, term, count)
    cosines = dense @ dense.T
    np.fill_diagonal(cosines, 0)
    for k, (best, near) in enumerate(index.nearest_of([r[2:] for r in rows], 10, leave_out=0)):
        assert k not in best
        assert np.allclose(near, np.sort(cosines[k])[::-1][:10], atol=1e-6)
    assert index.skipped > 0.5 * len(rows) * len(index.blocks)
