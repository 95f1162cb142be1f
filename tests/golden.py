"""Hand-checkable registration rows (invented) and their expected results."""

from __future__ import annotations

from evlake.schemas import RECORD_FIELDS

P = "Plug-in Hybrid Electric Vehicle (PHEV)"
B = "Battery Electric Vehicle (BEV)"

# (sid, county, city, make, model, ev_type, electric_range); other fields are null.
GOLDEN = [
    ("r1", "North", "Alder", "Acme", "Dart", B, "200"),
    ("r2", "North", "Alder", "Acme", "Dart", B, "0"),
    ("r3", "North", "Birch", "Acme", "Duo", P, "30"),
    ("r4", "South", "Cedar", "Bolt", "Duo", P, "40.9"),
    ("r5", "South", "Cedar", "Bolt", "Duo", P, "n/a"),
    ("r5", None, None, "Bolt", "Max", B, "1001"),
    (None, "North", "Alder", "Acme", "Dart", B, "1000"),
    (None, "South", "Cedar", "Crux", "One", P, None),
]


def golden_frame(spark):
    """The golden rows as an all-text registrations frame."""
    rows = []
    for sid, county, city, make, model, ev_type, rng in GOLDEN:
        rec = dict.fromkeys(RECORD_FIELDS)
        rec.update(sid=sid, county=county, city=city, make=make, model=model, ev_type=ev_type, electric_range=rng)
        rows.append(tuple(rec[f] for f in RECORD_FIELDS))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in RECORD_FIELDS))
