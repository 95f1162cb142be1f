"""Nearest vectors against all inner products."""

import math

import numpy as np
import pytest

from evlake.llm import nearest_vectors as search

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def _plain(rows, top, step):
    """The nearest of every ``step``-th row by id, from all products of usable vectors."""
    usable = {
        (i, tuple(map(float, v))) for i, v, _ in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    found = {}
    for i, v in usable:
        if i % step == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v)]
            found[i] = [j for _, j in sorted(scores)[:top]]
    return found


def _found(frame, top, **parameters):
    result = search.nearest_vectors(frame, frame.where("vec_id % 10 = 0"), top, **parameters)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    rows = sorted(result.collect())
    vectors = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in frame.collect() if r["embedding"]}
    found = {}
    for query, rank, near, score in rows:
        found.setdefault(query, []).append(near)
        assert len(found[query]) == rank
        assert score == pytest.approx(vectors[query] @ vectors[near], rel=1e-12)
    return found


@pytest.mark.parametrize("cell_rows, leaf_rows, query_rows", [(65_536, 512, 16_384), (150, 16, 20)])
def test_near_vectors_are_found(spark, monkeypatch, cell_rows, leaf_rows, query_rows):
    for name, value in (("CELL_ROWS", cell_rows), ("LEAF_ROWS", leaf_rows), ("QUERY_ROWS", query_rows)):
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = np.repeat(centres, 40, axis=0) + rng.normal(scale=0.3, size=(1200, 16))
    vectors *= rng.uniform(0.5, 2, size=(1200, 1))
    rows = [(k, v, None) for k, v in enumerate(vectors.astype(np.float32).tolist())]
    want, got = _plain(rows, 10, 10), _found(spark.createDataFrame(rows, SCHEMA), 10)
    assert set(got) == set(want) and all(len(near) == 10 for near in got.values())
    assert np.mean([len(set(want[q]) & set(got[q])) / 10 for q in want]) >= 0.95


def test_copies_ties_and_odd_rows(spark):
    hot, other = [1.0, 2.0, 0.0], [0.5, -1.0, 1.0]
    rows = [(k, hot, "x") for k in range(60)] + [(100 + k, other, None) for k in range(3)] + [(200, [3.0, 4.0], None), (210, [1.0, 1.0], None)]
    rows += [(300, None, None), (310, [], None), (320, [0.0] * 3, None), (330, [1.0, None, 1.0], None), (340, [math.nan] * 3, None)]
    rows += [(350, [math.inf, 1.0, 1.0], None), (None, hot, None), (20, hot, "x"), (20, hot, "x"), (360, [5.0], None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = {query: near for query, near in _plain(rows, 8, 10).items() if near}
    assert _found(frame, 8, confidence=1 - 1e-9) == want
    assert want[0] == [1, 2, 3, 4, 5, 6, 7, 8] and want[200] == [210]
    nobody = frame.limit(0)
    assert search.nearest_vectors(nobody, nobody).count() == search.nearest_vectors(frame, nobody).count() == 0
    assert search.nearest_vectors(nobody, frame).count() == 0


def test_far_leaves_are_not_compared(monkeypatch):
    monkeypatch.setattr(search, "LEAF_ROWS", 32)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(100, 24)), 50, axis=0) + rng.normal(scale=0.02, size=(5000, 24))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = rng.normal(size=(24, 6))
    compared = []
    class Counted(np.ndarray):
        def __getitem__(self, rows):
            compared.append(len(rows))
            return np.asarray(super().__getitem__(rows))
    found = search.search_cell(
        units.view(Counted), units @ directions, units[:1], units[:1] @ directions, np.array([-1.0]), 10,
        search.chi_square_quantile(0.97, 6),
    )
    assert set(found.row) == set(np.argsort(-(units @ units[0]))[:10]) and sum(compared) < 1000


def test_chi_square_quantiles():
    # Tabulated values.
    for degrees, confidence, value in ((8, 0.95, 15.507), (8, 0.5, 7.344), (16, 0.99, 32.0)):
        assert search.chi_square_quantile(confidence, degrees) == pytest.approx(value, rel=0.01)
