"""The whole way from documents to batches, on made-up documents with odd rows and column names."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, _dropped int, n_words string, node int"


def test_each_stage_takes_its_part(spark, workdir):
    """Invented words; `vile` and `foul` stand in for toxic ones."""
    rng = random.Random(5)

    def prose(words):
        return " ".join(rng.choice("abcdefghij") * rng.randint(2, 5) for _ in range(words))

    texts = {k: prose(50) + " vile foul vile" * (k % 5 == 0) for k in range(200)}
    passage, question = prose(40), "Why does a green kettle sing louder than seven sleepy owls near the old mill pond?"
    texts |= {
        500: texts[1], 501: f"{prose(60)} {passage}", 502: f"{passage} {prose(70)}",
        503: f"{prose(30)} {question}", 504: None, 505: "",
    }
    rows = [(k, t, 1, "kept", k) for k, t in texts.items()]
    rows += [(None, prose(45), None, None, None), (2, texts[2], 1, "kept", 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    labels = [(k, 1, int(k % 5 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")

    found = [(r["doc_id"], r["n_tokens"]) for r in corpus_pipeline.run(spark, workdir).collect()]
    want = {k: 50 for k in range(200) if k % 5} | {501: 60, 502: 70, 504: 0, 505: 0, None: 45}
    assert len(found) == len(want)
    assert dict(found) == want


def test_cutting_repeats_keeps_all_other_columns(spark):
    passage = " ".join(f"w{i}" for i in range(36))
    rows = [(1, f"one {passage}", 7, "x", 1), (2, f"{passage} two", None, None, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.repeated_text(spark, docs, "")
    assert left.columns == docs.columns
    found = [(r["doc_id"], r["text"].strip(), *r[2:]) for r in left.collect()]
    assert sorted(found) == [(1, "one", 7, "x", 1), (2, "two", None, None, 2)]
