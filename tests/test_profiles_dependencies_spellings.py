"""Stored profiles, column dependencies and spellings against plain counting on rows made for the test."""

import random
from collections import Counter
from itertools import combinations

from evlake.operators import dependencies, spellings
from evlake.plans import jobs


def test_dependencies_equal_every_set(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        a, b = rng.choice(["x", "y", None]), rng.randrange(4)
        rows.append((a, b, f"{a}{b}" if rng.random() > 0.005 else "odd", "same" if rng.random() > 0.004 else None, rng.randrange(3)))
    names = ["a", "b", "ab", "constant", "free"]
    want = {}
    for size in range(3):
        for det in combinations(range(5), size):
            for dep in set(range(5)) - set(det):
                if any((part, dep) in want for k in range(size) for part in combinations(det, k)):
                    continue
                groups = {}
                for r in rows:
                    groups.setdefault(tuple(r[c] for c in det), Counter())[r[dep]] += 1
                exceptions = sum(c.total() - max(c.values()) for c in groups.values())
                if exceptions <= 6:
                    want[det, dep] = exceptions
    frame = spark.createDataFrame(rows, "a string, b int, ab string, constant string, free int")
    found = dependencies.column_dependencies(frame, names, 2).collect()
    got = {(tuple(names.index(c) for c in r["determinant"]), names.index(r["dependent"])): r["exceptions"] for r in found}
    assert got == want and ((), 3) in got and ((0, 1), 2) in got and ((2,), 0) in got
    assert dependencies.column_dependencies(frame.limit(0), names).count() == 0


def test_pairs_ruled_out_by_a_part_are_not_counted_over_all_rows(spark, monkeypatch):
    """`twice` follows from `n`; nothing else is near to a dependency."""
    rng = random.Random(5)
    rows = [(n, 2 * n, rng.randrange(11), rng.randrange(13)) for n in (rng.randrange(40) for _ in range(4000))]
    frame = spark.createDataFrame(rows, "n int, twice int, free int, other int")
    count, counted = dependencies._exceptions, []

    def look(hashed, wanted):
        counted.append((hashed.count(), len(wanted)))
        return count(hashed, wanted)

    monkeypatch.setattr(dependencies, "_exceptions", look)
    found = dependencies.column_dependencies(frame, ["n", "twice", "free", "other"], 2).collect()
    assert sorted((r["determinant"], r["dependent"], r["exceptions"]) for r in found) == [(["n"], "twice", 0), (["twice"], "n", 0)]
    whole = [pairs for rows, pairs in counted if rows == 4000]
    assert whole == [2] and len(counted) > 3


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spellings_equal_all_pairs(spark):
    rng = random.Random(6)
    counts = {"Lumière": 300, "lumière ": 4, "Lumiere": 2, "LUMIÈRE": 4, "Lumièr": 3, "umière": 3, "Lummière": 1, "Lumxxre": 1, "": 150, "a": 1,
              "  ": 2, "New  York": 1, "new york": 200, "New York": 200, "Nwe York": 1, "New Yorks": 2}
    counts |= {"".join(rng.choice("ab") for _ in range(rng.randint(1, 4))): rng.choice([1, 2, 150, 400]) for _ in range(25)}
    norm = {v: " ".join(p for p in v.lower().split(" ") if p) for v in counts}
    want = {}
    for v, n in counts.items():
        candidates = []
        for w, m in counts.items():
            edits = _edits(norm[v], norm[w])
            if (m > n or (m == n and w < v)) and (edits == 0 or (edits == 1 and m >= 100 * n)):
                candidates.append((edits, -m, w))
        if candidates:
            edits, m, w = min(candidates)
            want[v] = (w, edits, n, -m)
    rows = [(v, None) for v, n in counts.items() for _ in range(n)] + [(None, "Lumière")]
    found = spellings.spelling_variants(spark.createDataFrame(rows, "city string, make string"), ["city", "make"]).collect()
    assert {r["spelling"]: tuple(r)[2:] for r in found} == want and {r["column"] for r in found} == {"city"}


def test_batch_added_to_the_model_counts_once(spark, sf001):
    fact = jobs.model_append_job(spark, sf001)
    keys = [c for c in fact.columns if c != "sales_count"]
    assert fact.count() == fact.select(*keys).distinct().count()
    from evlake.plans import normalized

    first, second = jobs._both_batches(spark, sf001)
    whole, _ = normalized.build_fact(first.union(second), normalized.build_dimensions(first.union(second), jobs.load(spark, sf001, "state_names")))
    by_vin = lambda f: sorted(map(tuple, f.groupBy("vin").sum("sales_count").collect()), key=str)
    assert by_vin(fact) == by_vin(whole)
