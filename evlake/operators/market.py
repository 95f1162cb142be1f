"""Questions about the market: trends by year, cities and makes, utilities, and missing ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlake.functions import created_month, text_to_int
from evlake.operators.dedup import LATEST_REGISTRATIONS_SQL
from evlake.schemas import BEV, PHEV


def market_trend(latest: DataFrame) -> DataFrame:
    """Each make's share of the records created per UTC year, and its change from the year before.

    ``latest`` has one row per record. ``share_change`` compares calendar years: a make without
    records in the year before had a share of 0, and if that whole year has no records, or the
    year is null, the change is null. Joins meet only one row per year and make.
    """
    counts = latest.groupBy(F.year(created_month("created_at")).alias("created_year"), "make").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    everything = F.sum("registrations").over(Window.partitionBy("created_year"))
    shares = counts.withColumn("share", F.col("registrations") / everything)
    next_year = (F.col("created_year") + 1).alias("created_year")
    years = shares.select(next_year, F.lit(True).alias("_known")).where("created_year is not null").distinct()
    before = shares.select(next_year, F.col("make").alias("_make"), F.col("share").alias("_before"))
    joined = shares.join(years, "created_year", "left").join(
        before.withColumnRenamed("created_year", "_year"),
        (F.col("created_year") == F.col("_year")) & F.col("make").eqNullSafe(F.col("_make")), "left",
    )
    change = F.when(F.col("_known"), F.col("share") - F.coalesce("_before", F.lit(0.0)))
    return joined.select("created_year", "make", "registrations", "share", change.alias("share_change"))


def association(df: DataFrame, one: str = "city", other: str = "make") -> DataFrame:
    """Chi-square test of independence between two columns, and Cramer's V, as one row.

    A null is a value of its own. Pairs that never occur belong to the table too, but need no rows:
    the sum of (count - expected)^2 / expected over all cells equals that of count^2 / expected over
    the filled ones, less the number of rows. ``cramers_v`` runs from 0 (unrelated) to 1 (fully
    determined), and is null if a column has a single value.
    """
    pairs = df.groupBy(F.col(one).alias("_one"), F.col(other).alias("_other")).agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.withColumns({
        "ones": F.sum("n").over(Window.partitionBy("_one")), "others": F.sum("n").over(Window.partitionBy("_other")),
    })
    found = totals.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        # Inside a struct, a null counts as a value.
        F.count_distinct(F.struct("_one")).alias("a"),
        F.count_distinct(F.struct("_other")).alias("b"),
        F.sum(F.col("n") / F.col("ones") * F.col("n") / F.col("others")).alias("squares"),
    )
    chi = F.greatest(F.coalesce(F.col("n") * (F.col("squares") - 1), F.lit(0.0)), F.lit(0.0))
    free = [F.greatest(F.col(c) - 1, F.lit(0)) for c in ("a", "b")]
    return found.select(
        F.col("n").alias("registrations"), F.col("a").alias("cities"), F.col("b").alias("makes"),
        chi.alias("chi_square"), (free[0] * free[1]).alias("degrees_of_freedom"),
        F.when(F.least(*free) > 0, F.sqrt(chi / (F.col("n") * F.least(*free)))).alias("cramers_v"),
    )


def utility_names(utilities: Column) -> Column:
    """The distinct names that ``||`` joins, without outer white space and empty ones."""
    trimmed = F.transform(F.split(utilities, r"\|\|"), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda name: name != ""))


def vehicles_by_utility(latest: DataFrame) -> DataFrame:
    """Vehicles per single electric utility, joint supply areas counting in full for each of theirs.

    ``shared_vehicles`` are those whose record names at least one other utility. Records are grouped
    by their whole text first, so the names are taken apart once for each distinct text.
    """
    vehicles = F.count(F.lit(1))
    texts = latest.groupBy("electric_utility").agg(
        vehicles.alias("vehicles"), F.count_if(F.col("ev_type") == BEV).alias("battery_vehicles"),
        F.count_if(F.col("ev_type") == PHEV).alias("hybrid_vehicles"),
    ).withColumn("names", utility_names(F.col("electric_utility")))
    single = texts.select(
        F.explode("names").alias("electric_utility"), "vehicles", "battery_vehicles", "hybrid_vehicles",
        F.when(F.size("names") > 1, F.col("vehicles")).otherwise(0).alias("shared_vehicles"),
    )
    sums = ["vehicles", "battery_vehicles", "hybrid_vehicles", "shared_vehicles"]
    return single.groupBy("electric_utility").agg(*[F.sum(c).alias(c) for c in sums])


def fill_ranges(latest: DataFrame, least: int = 1, most: int = 1000) -> DataFrame:
    """Electric ranges that were never researched, taken from the nearest model year that has any.

    A range from ``least`` to ``most`` is known and stays. Others take the most frequent known range
    (of equally frequent ones, the smallest) of the same make, model and vehicle type in the nearest
    model year; of two equally near years, the earlier. ``source_year`` names that year. Records
    without a model or with a model year that is no integer neither lend nor borrow.

    The borrowed ranges are worked out on one row per kind of vehicle and year, a table that does
    not grow with the records, and then joined to them.
    """
    kind = ["make", "model", "ev_type"]
    known = F.coalesce(F.col("electric_range").between(least, most), F.lit(False))
    dated = latest.withColumns({"_year": text_to_int("model_year"), "_known": known})
    usable = dated.where("model is not null and _year is not null")
    counted = usable.groupBy(*kind, "_year", F.when(F.col("_known"), F.col("electric_range")).alias("_range")).count()
    years = counted.groupBy(*kind, "_year").agg(
        F.max_by("_range", F.when(F.col("_range").isNotNull(), F.struct("count", -F.col("_range")))).alias("_range")
    )
    lent = years.where("_range is not null").groupBy(*kind).agg(F.collect_list(F.struct("_year", "_range")).alias("_lent"))
    # The list has one element per model year.
    nearest = F.array_min(F.transform("_lent", lambda s: F.struct(
        F.abs(s["_year"] - F.col("_year")).alias("apart"), s["_year"].alias("year"), s["_range"].alias("range")
    )))

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    renamed = lent.select(*[F.col(c).alias(f"_{c}") for c in kind], "_lent")
    sources = years.join(renamed, [same(c, f"_{c}") for c in kind]).select(
        *[F.col(c).alias(f"_{c}") for c in kind], F.col("_year").alias("_wanted"), nearest.alias("_source")
    )
    filled = dated.join(sources, [*[same(c, f"_{c}") for c in kind], F.col("_year") == F.col("_wanted")], "left")
    return filled.select(
        "sid", *kind[:2], "model_year", "ev_type", "electric_range",
        F.when(F.col("_known"), F.col("electric_range")).otherwise(F.col("_source.range")).alias("filled_range"),
        F.when(F.col("_known"), F.col("_year")).otherwise(F.col("_source.year")).alias("source_year"),
    )


# Reference SQL (DuckDB) over the view ``registrations``.
MARKET_TREND_SQL = (
    f"WITH latest AS ({LATEST_REGISTRATIONS_SQL}), "
    "counts AS (SELECT year(make_timestamp(TRY_CAST(created_at AS BIGINT) * 1000000))::INTEGER AS created_year, make, "
    "COUNT(*) AS registrations FROM latest GROUP BY ALL), "
    "shares AS (SELECT *, registrations / SUM(registrations) OVER (PARTITION BY created_year) AS share FROM counts) "
    "SELECT s.*, CASE WHEN s.created_year - 1 IN (SELECT created_year FROM shares WHERE created_year IS NOT NULL) "
    "THEN s.share - COALESCE(b.share, 0) END AS share_change "
    "FROM shares s LEFT JOIN shares b ON b.created_year = s.created_year - 1 AND b.make = s.make"
)
CITY_MAKE_ASSOCIATION_SQL = (
    "WITH r AS (SELECT COALESCE('c' || city, '') AS city, COALESCE('m' || make, '') AS make FROM registrations), "
    "c AS (SELECT city, COUNT(*) AS n FROM r GROUP BY city), m AS (SELECT make, COUNT(*) AS n FROM r GROUP BY make), "
    "p AS (SELECT city, make, COUNT(*) AS n FROM r GROUP BY city, make), t AS (SELECT COUNT(*)::DOUBLE AS n FROM r), "
    "cells AS (SELECT COALESCE(p.n, 0) AS n, c.n * m.n / t.n AS expected FROM c CROSS JOIN m CROSS JOIN t "
    "LEFT JOIN p ON p.city = c.city AND p.make = m.make), "
    "s AS (SELECT SUM((n - expected) ** 2 / expected) AS chi_square FROM cells) "
    "SELECT t.n::BIGINT AS registrations, cities, makes, chi_square, (cities - 1) * (makes - 1) AS degrees_of_freedom, "
    "sqrt(chi_square / (t.n * (least(cities, makes) - 1))) AS cramers_v "
    "FROM s, t, (SELECT COUNT(*) AS cities FROM c), (SELECT COUNT(*) AS makes FROM m)"
)
VEHICLES_BY_UTILITY_SQL = (
    f"WITH latest AS ({LATEST_REGISTRATIONS_SQL}), "
    "named AS (SELECT ev_type, list_distinct(list_filter(list_transform(string_split(electric_utility, '||'), "
    "lambda u: trim(u)), lambda u: u <> '')) AS names FROM latest WHERE electric_utility IS NOT NULL), "
    "single AS (SELECT unnest(names) AS electric_utility, ev_type, len(names) AS n FROM named) "
    f"SELECT electric_utility, COUNT(*) AS vehicles, COUNT(*) FILTER (ev_type = '{BEV}') AS battery_vehicles, "
    f"COUNT(*) FILTER (ev_type = '{PHEV}') AS hybrid_vehicles, COUNT(*) FILTER (n > 1) AS shared_vehicles "
    "FROM single GROUP BY electric_utility"
)
FILL_RANGES_SQL = (
    f"WITH latest AS ({LATEST_REGISTRATIONS_SQL}), dated AS (SELECT *, TRY_CAST(model_year AS INTEGER) AS y, "
    "COALESCE(electric_range BETWEEN 1 AND 1000, FALSE) AS known FROM latest), "
    "lent AS (SELECT make, model, ev_type, y, electric_range AS r, ROW_NUMBER() OVER "
    "(PARTITION BY make, model, ev_type, y ORDER BY COUNT(*) DESC, electric_range) AS n "
    "FROM dated WHERE known AND model IS NOT NULL AND y IS NOT NULL GROUP BY make, model, ev_type, y, electric_range), "
    "wanted AS (SELECT DISTINCT make, model, ev_type, y FROM dated), "
    "best AS (SELECT w.*, l.r, l.y AS source, ROW_NUMBER() OVER "
    "(PARTITION BY w.make, w.model, w.ev_type, w.y ORDER BY abs(l.y - w.y), l.y) AS n "
    "FROM wanted w JOIN lent l ON l.n = 1 AND (w.make, w.model, w.ev_type) = (l.make, l.model, l.ev_type)) "
    "SELECT d.sid, d.make, d.model, d.model_year, d.ev_type, d.electric_range, "
    "CASE WHEN known THEN electric_range ELSE b.r END AS filled_range, CASE WHEN known THEN d.y ELSE b.source END AS source_year "
    "FROM dated d LEFT JOIN best b ON b.n = 1 AND (d.make, d.model, d.ev_type, d.y) = (b.make, b.model, b.ev_type, b.y)"
)
