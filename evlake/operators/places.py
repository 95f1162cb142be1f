"""Counting what lies near a place, by a grid on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlake.operators.dedup import LATEST_REGISTRATIONS_SQL

EARTH_KM = 6371.0
#: Most locations of one grid cell that are compared in one group; fuller cells are split.
CELL_LOCATIONS = 2_000

_NUMBER = r"([+-]?[0-9]+(?:[.][0-9]*)?|[+-]?[.][0-9]+)"
POINT_PATTERN = rf"^POINT \({_NUMBER} {_NUMBER}\)$"


def _shifted(column: str) -> Column:
    return F.explode(F.array(*[F.col(column) + k for k in (-1, 0, 1)]))


def vehicles_nearby(latest: DataFrame, radius_km: float = 10.0, point_col: str = "geocoded_column") -> DataFrame:
    """Vehicles at every location, and at all locations within ``radius_km`` of it along the great circle.

    Locations are the distinct texts ``POINT (longitude latitude)`` with both numbers in range; other
    records count nowhere. Vehicles are counted per location first, so the cost depends on the number
    of places. These lie in a grid of cubes as wide as the radius (as a chord), which has no seam at the
    180th meridian or the poles: everything near enough is in one of the 27 cubes around. Places of a
    crowded cube are dealt over several groups.
    """
    lon, lat = (F.regexp_extract(point_col, POINT_PATTERN, k).try_cast("double") for k in (1, 2))
    places = latest.groupBy(point_col).agg(F.count(F.lit(1)).alias("vehicles")).select(
        point_col, lon.alias("longitude"), lat.alias("latitude"), "vehicles"
    ).where("longitude between -180 and 180 and latitude between -90 and 90")
    chord = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    phi, theta = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    # A hair wider than the chord, so that rounding never puts a near place two cubes away.
    width = max(chord, 1e-9) * (1 + 1e-9)
    placed = places.withColumns(axes).withColumns({f"c{a}": F.floor(F.col(a) / width) for a in "xyz"})
    cube = ["cx", "cy", "cz"]
    groups = placed.groupBy(*cube).agg(F.ceil(F.count(F.lit(1)) / CELL_LOCATIONS).cast("int").alias("groups"))
    dealt = placed.join(groups, cube).select(
        *cube, F.pmod(F.xxhash64(point_col), F.col("groups")).cast("int").alias("group"), "vehicles",
        *[F.col(a).alias(f"other_{a}") for a in "xyz"],
    )
    around = placed.select(point_col, *"xyz", _shifted("cx").alias("cx"), "cy", "cz").select(
        point_col, *"xyz", "cx", _shifted("cy").alias("cy"), "cz"
    ).select(point_col, *"xyz", "cx", "cy", _shifted("cz").alias("cz")).join(groups, cube)
    around = around.withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    apart = sum(((F.col(a) - F.col(f"other_{a}")) ** 2 for a in "xyz"), F.lit(0.0))
    near = around.join(dealt, [*cube, "group"]).where(apart <= chord * chord * (1 + 1e-12)).groupBy(point_col).agg(
        F.sum("vehicles").alias("nearby_vehicles")
    )
    return places.join(near, point_col).select(point_col, "longitude", "latitude", "vehicles", "nearby_vehicles")


# Reference SQL (DuckDB) over the view ``registrations``: every pair of locations.
VEHICLES_NEARBY_SQL = (
    f"WITH latest AS ({LATEST_REGISTRATIONS_SQL}), "
    "places AS (SELECT geocoded_column, split_part(geocoded_column[8:-2], ' ', 1)::DOUBLE AS longitude, "
    "split_part(geocoded_column[8:-2], ' ', 2)::DOUBLE AS latitude, COUNT(*) AS vehicles "
    "FROM latest WHERE geocoded_column IS NOT NULL GROUP BY geocoded_column) "
    "SELECT a.*, SUM(b.vehicles)::BIGINT AS nearby_vehicles FROM places a JOIN places b ON "
    f"2 * {EARTH_KM} * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2 + cos(radians(a.latitude)) "
    "* cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) <= 10 GROUP BY ALL"
)
