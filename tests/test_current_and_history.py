"""Merging export batches into the stored table, and the history of versions (all rows are made up)."""

import glob
import os

from pyspark.sql import functions as F

from evlake.operators import revisions
from evlake.plans import current, jobs
from evlake.schemas import BEV, PHEV, RECORD_FIELDS, TYPED_REGISTRATION_SCHEMA
from evlake.streaming.current import keep_current

DAY = 86_400


def frame(spark, rows):
    """Typed registrations from (sid, updated_at, created_at, other fields)."""
    full = [dict.fromkeys(RECORD_FIELDS) | {"sid": s, "updated_at": u, "created_at": c} | other for s, u, c, other in rows]
    return spark.createDataFrame([tuple(r[f] for f in RECORD_FIELDS) for r in full], TYPED_REGISTRATION_SCHEMA)


def stored(spark, root):
    rows = current.read_current(spark, root).collect()
    assert len({r["sid"] for r in rows}) == len(rows)
    fact = current.read_current(spark, root, current.FACT).collect()
    key = ["sid", "created_at", "updated_at", "created_month"]
    assert sorted(str([r[c] for c in key]) for r in fact) == sorted(str([r[c] for c in key]) for r in rows)
    return {r["sid"]: (r["updated_at"], str(r["created_month"]), r["city"]) for r in rows}


def files(root):
    return set(glob.glob(f"{root}/**/*.parquet", recursive=True))


def test_merge_rewrites_only_changed_months(spark, workdir):
    root = f"{workdir}/current"
    assert current.read_current(spark, root).count() == 0
    first = [("a", "10", "0", {"city": "A"}), ("a", "9", "0", {}), ("b", "10", str(40 * DAY), {}), ("c", "10", str(70 * DAY), {}),
             ("d", "x", "y", {"city": "D"}), (None, "1", "1", {}), ("e", "5", str(100 * DAY), {}), ("b", "10", str(40 * DAY), {})]
    assert current.merge_batch(spark, root, frame(spark, first), keep_changes=True) == 5
    before, months = files(root), current.valid_months(spark, root)[1]
    batch = [
        ("a", "11", str(40 * DAY), {"city": None}),  # moves to February, and its city becomes null
        ("b", "9", "0", {"city": "old"}), ("c", "10", str(70 * DAY), {}),  # an older version and a repeat
        ("n", "1", str(41 * DAY), {"city": "N"}), ("d", "z", "y", {"city": "D"}),
    ]
    assert current.merge_batch(spark, root, frame(spark, batch), keep_changes=True) == 3
    after = current.valid_months(spark, root)[1]
    assert stored(spark, root) == {
        "a": ("11", "1970-02-01", None), "b": ("10", "1970-02-01", None), "c": ("10", "1970-03-01", None),
        "d": ("z", "None", "D"), "e": ("5", "1970-04-01", None), "n": ("1", "1970-02-01", "N"),
    }
    # January is empty now; March and April keep their files, and nothing was removed.
    assert {str(m) for m in after} == {"None", "1970-02-01", "1970-03-01", "1970-04-01"}
    assert {str(m) for m in after if after[m] == months.get(m)} == {"1970-03-01", "1970-04-01"}
    assert before < files(root)
    again = files(root)
    assert current.merge_batch(spark, root, frame(spark, batch)) == 0 and files(root) == again
    changes = sorted((r["merge"], r["sid"]) for r in current.read_changes(spark, root).collect())
    assert changes == [(1, s) for s in "abcde"] + [(2, s) for s in "adn"]


def rows_in(spark, root, table):
    return spark.read.parquet(f"{root}/{table}").count()


def test_merge_writes_only_changed_records(spark, workdir):
    root = f"{workdir}/current"
    current.merge_batch(spark, root, frame(spark, [(f"r{k}", "1", "0", {"city": "A"}) for k in range(50)]))
    assert current.merge_batch(spark, root, frame(spark, [("r7", "2", "0", {"city": "B"}), ("new", "1", "0", {})])) == 2
    assert [rows_in(spark, root, t) for t in (current.REGISTRATIONS, current.FACT)] == [52, 52]
    found = stored(spark, root)
    assert len(found) == 51 and found["r7"] == ("2", "1970-01-01", "B") and found["r8"] == ("1", "1970-01-01", "A")


def test_stream_stores_each_change_once(spark, workdir):
    source, root = f"{workdir}/arrivals", f"{workdir}/current"
    for n in (1, 2, 3):
        rows = frame(spark, [(f"new{n}", "1", "0", {}), ("changes", str(n), "0", {"city": str(n)}), ("stays", "1", "0", {})])
        rows.select([F.col(c).cast("string") for c in rows.columns]).coalesce(1).write.mode("append").parquet(source)
        keep_current(spark, source, root, f"{workdir}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert {s: r[0] for s, r in stored(spark, root).items()} == {"new1": "1", "new2": "1", "new3": "1", "changes": "3", "stays": "1"}
    assert rows_in(spark, root, current.REGISTRATIONS) == current.read_changes(spark, root).count() == 7


def test_months_with_many_folders_are_written_anew(spark, workdir, monkeypatch):
    monkeypatch.setattr(current, "MOST_FOLDERS", 2)
    monkeypatch.setattr(current, "TASK_RECORDS", 2)
    root, want = f"{workdir}/current", {}
    for n in range(1, 6):
        # A record that stays, one that changes each time, one that changes its month, and a new one.
        batch = {"stays": ("1", 0), "changes": (str(n), 0), "moves": (str(n), 40 * (n % 2)), f"new{n}": ("1", 0)}
        current.merge_batch(spark, root, frame(spark, [(s, u, str(d * DAY), {"city": u}) for s, (u, d) in batch.items()]), keep_changes=True)
        want |= {s: (u, "1970-02-01" if d else "1970-01-01", u) for s, (u, d) in batch.items()}
        assert stored(spark, root) == want
    months = current.valid_months(spark, root)[1]
    assert max(len(m.folders) for m in months.values()) <= 2 and sum(m.records for m in months.values()) == len(want)
    changes = sorted((r["merge"], r["sid"]) for r in current.read_changes(spark, root).collect())
    assert changes == sorted([(1, "stays")] + [(n, s) for n in range(1, 6) for s in ("changes", "moves", f"new{n}")])


def test_values_that_move_between_columns_are_a_change(spark, workdir):
    root = f"{workdir}/current"
    current.merge_batch(spark, root, frame(spark, [("a", "1", "0", {"city": None, "county": "X"})]))
    assert current.merge_batch(spark, root, frame(spark, [("a", "1", "0", {"city": "X", "county": None})])) == 1
    assert stored(spark, root)["a"][2] == "X"


def test_interrupted_merge_leaves_no_trace(spark, workdir, monkeypatch):
    root = f"{workdir}/current"
    current.merge_batch(spark, root, frame(spark, [("a", "1", "0", {"city": "A"})]))
    known = stored(spark, root)
    monkeypatch.setattr(current, "star_table", lambda *_: 1 / 0)
    try:
        current.merge_batch(spark, root, frame(spark, [("a", "2", "0", {"city": "B"})]))
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    assert stored(spark, root) == known
    current.merge_batch(spark, root, frame(spark, [("a", "2", "0", {"city": "B"})]))
    assert stored(spark, root)["a"] == ("2", "1970-01-01", "B")


def test_history_of_versions(spark):
    first = frame(spark, [("a", "10", "0", {"city": "A", "electric_range": 5}), ("a", "10", "0", {"city": "A", "electric_range": 5}),
                          ("a", "9", "0", {"city": "A"}), ("b", "100", "0", {}), (None, "1", "0", {})])
    later = frame(spark, [("a", "100", "0", {"city": None, "electric_range": 5}), ("b", "100", "0", {"make": "M"}), ("a", "9", "0", {"city": "A"})])
    rows = revisions.version_history(first, later).orderBy("sid", "version").collect()
    seconds = lambda t: None if t is None else int(t.timestamp())
    assert [(r["sid"], r["updated_at"], r["version"], seconds(r["valid_from"]), seconds(r["valid_to"]), r["is_current"], r["changed_columns"]) for r in rows] == [
        ("a", "9", 1, 9, 10, False, []), ("a", "10", 2, 10, 100, False, ["electric_range"]),
        ("a", "100", 3, 100, None, True, ["city"]), ("b", "100", 1, 100, None, True, []),
    ]
    assert rows[3]["make"] == "M" and rows[0].asDict().keys() >= set(RECORD_FIELDS)


def test_fleet_by_month(spark):
    month = lambda n: str(n * 31 * DAY)  # falls in the n-th month after January 1970, for small n
    rows = frame(spark, [
        ("a", month(1), month(0), {"zip_code": "1", "ev_type": BEV}), ("a", month(3), month(0), {"zip_code": "2", "ev_type": BEV}),
        ("b", month(3), month(3), {"zip_code": "1", "ev_type": PHEV}), ("c", month(0), month(0), {"zip_code": None}),
        ("x", "never", month(0), {"zip_code": "1"}), ("d", month(2), month(4), {"zip_code": "9"}),
    ])
    found = revisions.fleet_history(revisions.version_history(rows, rows.limit(0))).collect()
    assert sorted((r["month"].month, r["zip_code"] or "", *tuple(r)[2:]) for r in found) == [
        (1, "", 1, 0, 0, 1), (1, "1", 1, 1, 0, 1), (2, "", 1, 0, 0, 0), (2, "1", 1, 1, 0, 0), (3, "", 1, 0, 0, 0), (3, "1", 1, 1, 0, 0),
        (4, "", 1, 0, 0, 0), (4, "1", 1, 0, 1, 0), (4, "2", 1, 1, 0, 1),
    ]


def test_current_versions_are_those_of_the_merged_table(spark, sf001):
    merged = jobs.curated_merge_job(spark, sf001).select(*RECORD_FIELDS)
    history = jobs.registration_history_job(spark, sf001)
    last = history.where(F.col("is_current")).select(*RECORD_FIELDS)
    assert merged.count() == last.count() > 0 and merged.exceptAll(last).count() == 0
