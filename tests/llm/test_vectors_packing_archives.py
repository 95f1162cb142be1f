"""Vector links, packing, leaks, archives, page texts and language-model scores."""

import gzip
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evlake.llm import mixing_model, web_archive
from evlake.llm.decontamination import find_leaks, without_leaks
from evlake.llm.embedding_duplicates import linked_vectors
from evlake.llm.mixing_model import score_texts
from evlake.llm.packing import best_bucket_lengths, pack_batches
from evlake.llm.page_text import extract_texts, page_text
from evlake.llm.web_archive import read_archives, warc_record, write_archives
from evlake.llm.words import read_words


@pytest.mark.parametrize("block", [8192, 40])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("evlake.llm.embedding_duplicates.CELL_ROWS", 20)
    monkeypatch.setattr("evlake.llm.embedding_duplicates.BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    vectors = np.vstack([base + rng.normal(scale=s, size=base.shape) for s in (0, 0.05, 0.2, 0.3)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    part = np.arange(len(unit))
    for _ in unit:
        part = np.minimum(part, np.where(linked, part, len(unit)).min(axis=1))
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [math.nan] * 8), (905, [math.inf] * 8)]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)] + [(*o, None) for o in odd]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string"), searched=None)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    want = {k: (int(linked[k].sum()), int(part[k]), bool(part[k] == k)) for k in range(len(unit))}
    assert got == want | {k: (0, k, True) for k, _ in odd}


def test_near_cells_hold_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr("evlake.llm.embedding_duplicates.CELL_ROWS", 100)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1500, 32))
    vectors = np.vstack([base, base + rng.normal(scale=0.3, size=base.shape)]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in linked_vectors(frame).collect()}
    assert all(got[k] <= n for k, n in enumerate(linked)) and sum(got.values()) >= 0.95 * linked.sum() > 1000
    assert linked_vectors(frame.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [3.0]), (7, [3.0])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}


def test_bucket_lengths_are_optimal():
    rng = random.Random(1)
    lengths = sorted(rng.sample(range(1, 60), 9))
    counts = [rng.randint(1, 9) for _ in lengths]

    def padding(chosen):
        return sum(c * (min(b for b in chosen if b >= n) - n) for n, c in zip(lengths, counts, strict=True))

    best = min(padding((*x, lengths[-1])) for x in itertools.combinations(lengths[:-1], 3))
    assert padding(best_bucket_lengths(lengths, counts, 4)) == best
    assert best_bucket_lengths([], [], 4) == []


def test_packing_places_every_token_once(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([0, 3, 50, 700, 5000]), "clash") for k in range(300)] + [(None, None, None), (1, 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, tokens bigint, piece string")
    found = pack_batches(docs, docs["tokens"], max_length=1000, buckets=3, batch_tokens=4000).collect()
    assert sum(r["n_tokens"] for r in found) == sum(r[1] or 0 for r in rows)
    filled = [r for r in found if r["n_tokens"]]
    places = Counter((r["bucket_length"], r["batch"], r["slot"]) for r in filled)
    assert max(places.values()) == 1
    for length in {r["bucket_length"] for r in filled}:
        sizes = Counter(r["batch"] for r in filled if r["bucket_length"] == length)
        assert sorted(sizes) == list(range(len(sizes)))
        assert sum(n < 4000 // length for n in sizes.values()) <= 1


def test_leaks_with_other_values(spark):
    item = "The farmer said that Anna bought 12 apples and 7 kg of flour, then Anna gave 12 apples away."
    other = item.replace("Anna", "Boris").replace("12", "30").replace("kg", "lb")
    mixed = item.replace("12 apples and", "30 apples and")
    filler = "nothing to see in this text at all, " * 5
    rows = [(1, filler + item), (2, filler + other + filler), (3, filler + mixed), (4, filler), (5, None), (6, ""), (7, item.upper())]
    docs = spark.createDataFrame([(*r, "c") for r in rows], "doc_id bigint, text string, node string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    found = {r["doc_id"]: r["same_values"] for r in find_leaks(docs, items).collect()}
    assert found.get(1) is True and found.get(2) is False and not {3, 4, 5, 6} & set(found)
    assert {r["doc_id"] for r in without_leaks(docs, items).collect()} >= {3, 4, 5, 6}
    assert find_leaks(docs.limit(0), items).count() == 0


def test_short_and_arithmetic_items_leak_word_for_word(spark):
    short, sums = "What is 12 times 7?", "12 + 7 19 + 5 24 + 6 30 + 9 39 + 1"
    rows = [(1, f"Then they asked: {short} Nobody knew."), (2, f"so {sums} is long"), (3, short.replace("7", "8")), (4, sums.replace("1", "2"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, short), (2, sums), (3, "they asked")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["first_word"], r["last_word"]) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1): (1.0, 3, 7), (2, 2): (1.0, 1, len(sums.split()))}


def test_archives_round_trip(spark, workdir):
    rows = [(3, "http://a/1", "<p>é"), (1, "http://a/2", "<p>é"), (2, None, None), (4, "http://b/\nx", ""), (None, "u", "<p>é"), (5, "http://c", "x\r\n\r\ny")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id bigint, url string, html string, digest string")
    index = write_archives(pages, workdir)
    found = {r["page_id"]: r for r in read_archives(index, workdir).collect()}
    assert len(found) == len(rows)
    assert (found[3]["record_type"], found[3]["refers_to"], found[3]["payload_bytes"]) == ("revisit", 1, 5)
    assert (found[4]["record_type"], found[4]["refers_to"]) == ("revisit", 2)
    assert found[1]["html"] == "<p>é" and found[5]["html"] == "x\r\n\r\ny" and found[None]["html"] == "<p>é"
    assert read_archives(index.where("url = 'http://c'"), workdir).count() == 1
    assert write_archives(pages.limit(0), workdir).count() == 0


def test_damaged_records_are_noticed_and_tasks_share_the_reading(spark, workdir, monkeypatch):
    rng = random.Random(4)
    rows = [(k, f"http://a/{k}", "%x" % rng.getrandbits(4000)) for k in range(200)]
    index = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), workdir)
    entries = {r["url"]: r for r in index.collect()}
    spoilt, swapped = entries["http://a/7"], entries["http://a/8"]
    with open(spoilt["archive"], "r+b") as archive:  # Deliberately corrupted for the test.
        archive.seek(spoilt["offset"] + spoilt["length"] // 2)
        archive.write(b"????")
        other = warc_record("8", "http://a/8", b"x" * 9, swapped["digest"], None)
        packed = gzip.compress(other)
        archive.seek(swapped["offset"])
        archive.write(packed + b"\0" * (swapped["length"] - len(packed)))
    monkeypatch.setattr(web_archive, "LEAST_TASK_BYTES", 20_000)
    found = read_archives(index, workdir).withColumn("task", F.spark_partition_id()).collect()
    assert {r["url"] for r in found if not r["intact"]} == {"http://a/7", "http://a/8"}
    assert {(r["page_id"], r["html"]) for r in found if r["intact"]} == {(k, h) for k, _, h in rows if k not in (7, 8)}
    assert len({r["task"] for r in found}) > 3


def test_site_templates_and_boilerplate_go(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div>Sign up today!</div><article><h1>Title {0}</h1>"
        "<p>One &amp;\n two<br>three {0}<p>Shared line<div>Read our other posts</div></article>"
        "<div class='comments'><article>me too</article></div><script>var a='</p>';</script><footer>end"
    )
    plain = "<body><div>Sign up today!</div><div>Own words {0}</div>"
    rows = [(k, f"http://host/{k}", (page if k % 2 else plain).format(k)) for k in range(40)] + [(90, None, None), (91, "u", "")]
    found = extract_texts(spark.createDataFrame([(*r, "c") for r in rows], "page_id bigint, url string, html string, text string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[3] == "Title 3\nOne & two three 3\nShared line"
    assert texts[4] == "Own words 4" and texts[90] == texts[91] == ""


def test_text_beside_an_article_stays():
    cases = {
        "<main><h1>Title</h1><article><p>Body</article></main><div>Other</div>": "Title\nBody",
        "<div>Long text</div><article>Teaser</article><nav>menu</nav>": "Long text\nTeaser",
        "<main><p>Long text</p><article>Teaser</article></main>": "Long text\nTeaser",
        "<main> </main><div>Long text</div>": "Long text",
    }
    assert {source: page_text(source, set()) for source in cases} == cases


def test_names_and_forms_around_an_article_hide_nothing():
    article = "<article><h1>Title</h1><p>Body</article>"
    cases = {
        f'<div class="site has-sidebar">{article}<div class="sidebar">Other</div></div>': "Title\nBody",
        f'<form id="page" method=post>{article}<form class=search>Find</form></form>': "Title\nBody",
        f'<div class="social-page">{article}<section class=comments><article>Me too</article></section></div>': "Title\nBody",
        '<article><section class="social-history">Lives</section><div class="share-buttons">Like</div>'
        '<div id="related-work">Papers</div><ul class="related-posts"><li>More</ul></article>': "Lives\nPapers",
        '<div class="menu-theme"><h1>Title</h1><p>A long body text</p><nav>x</nav></div><p>end': "Title\nA long body text\nend",
        '<div class="cookie-notice">We use cookies</div><p>Text': "Text",
        '<p class="x"">One</p><p title="a > b">Two</p><a href="y">three</a>': "One\nTwo\nthree",
        '<p class="cut>One</p><p>Two</p>': "One\nTwo",
    }
    assert {source: page_text(source, set()) for source in cases} == cases


def test_language_model_beats_word_counts(spark):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        words = [rng.choice("the of and".split()) if rng.random() < 0.5 else f"w{rng.randint(0, 3000)}" for _ in range(60)]
        rows.append((k, " ".join(words), "c"))
    rows += [(900, None, ""), (901, "", ""), (None, "the The", "")]
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, block string")).collect()
    assert len(found) == len(rows)
    counts, texts = Counter(), {}
    for key, text, _ in rows:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""]
        texts[key] = tokens
        if key is None or zlib.crc32(str(key).encode()) % 7 != 2:
            counts.update(tokens)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        tokens = texts[r["doc_id"]]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), total)
        assert abs(r["base_score"] - base) < 1e-6
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_mixing_weights_come_from_all_tokens(spark):
    """They equal those from sums over every token in one place, however many tokens and tasks there are."""
    rng, coded = random.Random(4), []
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 999}" for _ in range(400)) for _ in range(400)]
    for words in read_words(pa.array(texts)):
        keys, first = mixing_model.token_keys(words)
        counts = np.unique(keys, return_inverse=True, return_counts=True)
        data = mixing_model.token_codes(keys, first, counts[2][counts[1]]).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        coded += [(len(coded) + k, bytearray(data[a:b].tobytes())) for k, (a, b) in enumerate(zip(first[:-1], first[1:]))]
    table = np.random.default_rng(4).normal(size=(2 * mixing_model._SLOTS, mixing_model._NODES))
    got = mixing_model.mixing_weights(spark.createDataFrame(coded, "node bigint, codes binary").repartition(5), table)

    batch = pa.RecordBatch.from_pydict({"node": [k for k, _ in coded], "codes": pa.array([bytes(c) for _, c in coded], pa.binary())})
    want = np.full(got.shape, 1 / got.shape[1])
    for _ in range(mixing_model.WEIGHT_STEPS):
        sums = next(mixing_model._weight_sums(table, want)([batch])).column("total").to_numpy().reshape(-1, len(got))
        want = mixing_model.better_weights(want, sums[: got.shape[1]], sums[got.shape[1] :])
    assert len(coded) == 400 and np.abs(got - want).max() < 1e-5 and np.abs(got - 0.25).max() > 0.1


def test_decisions_at_each_node_are_those_of_every_token():
    """One pass over sorted tokens gives what a walk from token to token gives, in the same order of bits."""
    rng, first = np.random.default_rng(6), np.array([0, 1, 3, 400])
    guessed = rng.random(400) < 0.5
    guessed[first[:-1]] = False
    hit = guessed & (rng.random(400) < 0.5)
    classes, part = rng.integers(0, 32, 400), rng.integers(0, 4096, 400)
    found = mixing_model.Decisions.of((classes | guessed << 10 | hit << 11 | part << 12).astype("<i4"), first)
    got = Counter()
    for node, at, zeros in found.nodes():
        places = found.order[at].tolist()
        got.update((node, place, int(k >= zeros)) for k, place in enumerate(places))
    want = Counter((32, int(t), int(hit[t])) for t in np.flatnonzero(guessed))
    for t in np.flatnonzero(~hit):
        bits = f"{classes[t]:05b}"
        want.update((int("1" + bits[:depth], 2), int(t), int(bits[depth])) for depth in range(5))
    assert got == want
    contexts = np.empty_like(found.contexts)
    contexts[:, found.order] = found.contexts
    before = [0 if t in first else part[t - 1] for t in range(400)]
    assert (contexts[2] - contexts[2, 0] == before).all()


def test_word_order_of_every_training_text_counts(spark):
    rng = random.Random(8)
    common, rare = "the of and".split(), [f"w{k}" for k in range(400)]
    keys = [r[0] for r in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    texts = {k: [rng.choice(common if i % 2 else rare) for i in range(10)] for k in keys}
    wanted = next(k for k in keys if zlib.crc32(str(k).encode()) % 7 == 2)
    scores = []
    for mixed_up in (keys[2500:], []):
        rows = [
            (k, " ".join(sorted(w, key=len) if k in mixed_up and k != wanted else w)) for k, w in texts.items()
        ]
        found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
        scores.append(found.where(F.col("doc_id") == wanted).first())
    assert abs(scores[0]["base_score"] - scores[1]["base_score"]) < 1e-9
    assert scores[1]["score"] > scores[0]["score"] + 1e-6
