"""Market questions and places on small tables made for the test."""

import math
import random

import pytest

from evlake.operators import market, places
from evlake.schemas import BEV, PHEV


def test_trend_over_a_gap_and_an_absent_make(spark):
    at = {2019: "1546300800", 2020: "1600000000", 2022: "1650000000", None: "soon"}
    rows = [(2019, "A"), (2019, "A"), (2019, "B"), (2020, "A"), (2020, "C"), (2022, "A"), (None, "A")]
    frame = spark.createDataFrame([(at[y], m) for y, m in rows], "created_at string, make string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in market.market_trend(frame).collect()}
    third = pytest.approx(1 / 3)
    assert got == {
        (2019, "A"): (2, pytest.approx(2 / 3), None), (2019, "B"): (1, third, None), (2020, "A"): (1, 0.5, pytest.approx(0.5 - 2 / 3)),
        (2020, "C"): (1, 0.5, 0.5), (2022, "A"): (1, 1.0, None), (None, "A"): (1, 1.0, None),
    }


def test_association_equals_the_dense_table(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "z", None]), rng.choice("abc")) for _ in range(200)] + [("x", "d")] * 9
    cities, makes = {c for c, _ in rows}, {m for _, m in rows}
    chi = 0
    for c in cities:
        for m in makes:
            expected = sum(r[0] == c for r in rows) * sum(r[1] == m for r in rows) / len(rows)
            chi += (sum(r == (c, m) for r in rows) - expected) ** 2 / expected
    frame = spark.createDataFrame(rows, "city string, make string")
    (got,) = market.association(frame).collect()
    assert tuple(got) == (209, 4, 4, pytest.approx(chi), 9, pytest.approx(math.sqrt(chi / (209 * 3))))
    one = spark.createDataFrame([("x", "a"), ("y", "a")], "city string, make string")
    assert tuple(market.association(one).first()) == (2, 2, 1, 0.0, 0, None)
    assert tuple(market.association(one.limit(0)).first()) == (0, 0, 0, 0.0, 0, None)


def test_utilities_of_joint_areas(spark):
    texts = ["B||A", "A || B", "A", "A||A|| ", " a ", "||", "", None, "C|D"]
    frame = spark.createDataFrame([(t, (BEV, PHEV, "?")[k % 3]) for k, t in enumerate(texts)], "electric_utility string, ev_type string")
    got = {tuple(r) for r in market.vehicles_by_utility(frame).collect()}
    assert got == {("A", 4, 2, 1, 2), ("B", 2, 1, 1, 2), ("a", 1, 0, 1, 0), ("C|D", 1, 0, 0, 0)}


def test_ranges_from_the_nearest_year(spark):
    rows = [  # sid, model, year, range -> filled, source
        ("a", "M", "2018", 100, 100, 2018), ("b", "M", "2018", 90, 90, 2018), ("c", "M", "2018", 0, 90, 2018),
        ("d", "M", "2020", None, 90, 2018), ("e", "M", "2022", 300, 300, 2022), ("f", "M", "2021", 1001, 300, 2022),
        ("g", None, "2018", 0, None, None), ("h", "M", "soon", 0, None, None), ("i", "N", "2018", 0, None, None), ("j", None, "x", 7, 7, None),
    ]
    frame = spark.createDataFrame([(s, "K", m, y, BEV, r) for s, m, y, r, _, _ in rows], "sid string, make string, model string, model_year string, ev_type string, electric_range int")
    got = {r["sid"]: (r["filled_range"], r["source_year"]) for r in market.fill_ranges(frame).collect()}
    assert got == {r[0]: r[4:] for r in rows}


@pytest.mark.parametrize("cell", [2_000, 3])
def test_near_places_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(places, "CELL_LOCATIONS", cell)
    rng = random.Random(9)
    centres = [(-122.3, 47.6), (179.99, 10.0), (-179.99, 10.0), (0.0, 89.97), (120.0, 89.95), (10.0, -90.0)]
    points = [(c[0] + rng.uniform(-0.15, 0.15), c[1] + rng.uniform(-0.1, 0.1)) for c in centres for _ in range(25)]
    points = [(round(a, 5), round(b, 5)) for a, b in points if abs(a) <= 180 and abs(b) <= 90]
    texts = [f"POINT ({a} {b})" for a, b in points for _ in range(rng.choice([1, 3]))]
    odd = [None, "", "POINT EMPTY", "POINT (200 10)", "POINT (10 91)", "POINT(1 2)", "point (1 2)", "POINT (1 2 3)"]
    got = {r[0]: (r["vehicles"], r["nearby_vehicles"]) for r in places.vehicles_nearby(spark.createDataFrame([(t,) for t in texts + odd], "geocoded_column string")).collect()}

    def km(a, b):
        (x, y), (u, v) = ([math.radians(k) for k in p] for p in (a, b))
        h = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    where = dict(zip((f"POINT ({a} {b})" for a, b in points), points))
    assert got == {t: (texts.count(t), sum(texts.count(u) for u in where if km(where[t], where[u]) <= 10)) for t in where}
