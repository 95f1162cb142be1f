"""Which columns determine others, and with how many exceptions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlake.functions import quoted

#: The registration columns that the normalized model builds its dimensions from.
MODEL_COLUMNS = (
    "vin_1_10", "make", "model", "model_year", "ev_type", "base_msrp", "county", "city", "state", "zip_code",
    "electric_utility", "legislative_district", "census_tract_2020",
)

#: Each level first counts one row in so many, to rule out most pairs; they only change the speed.
PARTS = (16, 4)

Pair = tuple[tuple[int, ...], int]


def _exceptions(hashed: DataFrame, wanted: list[Pair]) -> dict[Pair, int]:
    """Fewest rows to leave out so that each wanted determinant determines its column.

    Columns are counted together once for every set of them, and each set answers for all its ways
    to split into determinant and column. Counts combine before they are shuffled.
    """
    sets = sorted({tuple(sorted((*determinant, column))) for determinant, column in wanted})
    size = len(sets[0])
    rows = hashed.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("set"), *[F.col(f"h{c}").alias(f"v{i}") for i, c in enumerate(columns)])
        for k, columns in enumerate(sets)
    ])).alias("row")).select("row.*")
    values = [f"v{i}" for i in range(size)]
    counts = rows.groupBy("set", *values).count()
    number = {columns: k for k, columns in enumerate(sets)}
    asked = {(number[tuple(sorted((*determinant, column)))], column): (determinant, column) for determinant, column in wanted}
    # For each set, the places of the columns that are asked for.
    places = [[i for i, c in enumerate(columns) if (k, c) in asked] for k, columns in enumerate(sets)]
    place = F.explode(F.get(F.array(*[F.array(*map(F.lit, p)) for p in places]), F.col("set"))).alias("place")
    # The determinant is what remains of the set without the column in that place.
    rest = [F.when(F.col("place") != i, F.col(v)).alias(f"d{i}") for i, v in enumerate(values)]
    groups = counts.select("set", "count", *values, place).groupBy("set", "place", *rest).agg(
        (F.sum("count") - F.max("count")).alias("exceptions")
    )
    found = groups.groupBy("set", "place").agg(F.sum("exceptions").alias("exceptions")).collect()
    return {asked[r["set"], sets[r["set"]][r["place"]]]: r["exceptions"] for r in found}


def _within(hashed: DataFrame, wanted: list[Pair], most: float) -> dict[Pair, int]:
    """The wanted pairs with at most ``most`` exceptions, and how many they have.

    Some of the rows never have more exceptions than all rows. So a pair with too many in a part of
    the rows is out, and only the others are counted over all rows.
    """
    row = F.xxhash64(*hashed.columns)
    for part in PARTS:
        if wanted:
            least = _exceptions(hashed.where(F.pmod(row, F.lit(part)) == 0), wanted)
            wanted = [pair for pair in wanted if least.get(pair, 0) <= most]
    counted = _exceptions(hashed, wanted) if wanted else {}
    return {pair: n for pair, n in counted.items() if n <= most}


def column_dependencies(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, largest: int = 2, tolerance: float = 0.01
) -> DataFrame:
    """Determinants of up to ``largest`` columns for every other column, smallest first.

    ``exceptions`` are the fewest rows to leave out so that rows equal in the ``determinant`` are always
    equal in the ``dependent`` column. A pair is returned if these are at most ``tolerance`` of all
    rows, unless a smaller set within the determinant already is one for that column; such supersets
    are never counted. The empty determinant means a nearly constant column. Nulls are equal. An
    empty table has no dependencies.

    Each level is a pass over 64-bit hashes of the columns, after passes over parts of them; only one
    number for each pair reaches Spark's driver.
    """
    spark = df.sparkSession
    hashed = df.select(*[F.xxhash64(quoted(c)).alias(f"h{i}") for i, c in enumerate(columns)]).persist()
    try:
        total = hashed.count()
        found: dict[Pair, int] = {}
        for size in range(largest + 1) if total else ():
            wanted = [
                (determinant, column)
                for determinant in combinations(range(len(columns)), size)
                for column in range(len(columns))
                if column not in determinant
                and not any((part, column) in found for k in range(size) for part in combinations(determinant, k))
            ]
            found |= _within(hashed, wanted, tolerance * total)
    finally:
        hashed.unpersist()
    rows = [([columns[c] for c in determinant], columns[column], n, n / total) for (determinant, column), n in found.items()]
    return spark.createDataFrame(rows, "determinant array<string>, dependent string, exceptions bigint, share double")
