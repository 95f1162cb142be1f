"""The normalized dimensional model: eight dimensions with integer surrogate keys and a fact.

A dimension's natural key is all of its columns except its own ID. Members are
the distinct non-null attribute combinations of the registrations; IDs are dense
(1..n) in ascending order of the natural key (text by code point, numbers by
value), assigned without funnelling members through one task
(:mod:`evlake.operators.keys`). Parents are built before children, because a
child's natural key holds its parents' IDs.

The fact replaces each registration's attributes with dimension IDs and counts
registrations per VIN prefix and ID combination. Rows lacking a required key are
returned as rejects with a reason rather than lost in an inner join.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.functions import text_to_int
from evlake.operators.keys import assign_dense_ids
from evlake.operators.quality import (
    ForeignKey,
    check_foreign_keys,
    check_primary_key,
    log_findings,
)
from evlake.sources.sinks import write_parquet

log = logging.getLogger("evlake.normalized")

Dims = Mapping[str, DataFrame]


def _nonnull(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def state_members(regs: DataFrame, dims: Dims, names: DataFrame | None = None) -> DataFrame:
    """Distinct states with their names; the abbreviation stands in for a missing name."""
    members = regs.where(_nonnull("state")).select(F.col("state").alias("state_abbreviation")).distinct()
    if names is None:
        return members.withColumn("state_name", F.col("state_abbreviation"))
    lookup = names.groupBy("state_abbreviation").agg(F.min("state_name").alias("_name"))
    return members.join(lookup, "state_abbreviation", "left").select(
        "state_abbreviation", F.coalesce("_name", "state_abbreviation").alias("state_name")
    )


def _state_ids(dims: Dims) -> DataFrame:
    return dims["dim_state"].select(F.col("state_abbreviation").alias("state"), "state_id")


def _county_ids(dims: Dims) -> DataFrame:
    return dims["dim_county"].select(F.col("county_name").alias("county"), "state_id", "county_id")


def county_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct (county, state), keyed by the state's ID."""
    members = regs.where(_nonnull("county", "state")).select("county", "state").distinct()
    return members.join(_state_ids(dims), "state").select(
        F.col("county").alias("county_name"), "state_id"
    )


def city_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct (city, county, state); same-named cities of different counties stay apart."""
    members = regs.where(_nonnull("city", "county", "state")).select("city", "county", "state").distinct()
    return (
        members.join(_state_ids(dims), "state")
        .join(_county_ids(dims), ["county", "state_id"])
        .select(F.col("city").alias("city_name"), "county_id", "state_id")
    )


def model_attribute_columns() -> list[Column]:
    """The model dimension's attributes of a registration, typed as the dimension stores them."""
    return [
        F.col("make"),
        F.col("model"),
        text_to_int("model_year").alias("model_year"),
        F.col("ev_type").alias("electric_vehicle_type"),
        F.col("base_msrp").try_cast("decimal(10,2)").alias("base_msrp"),
    ]


def model_attributes(regs: DataFrame) -> DataFrame:
    """The model dimension's attributes of each registration."""
    return regs.select(*model_attribute_columns())


MODEL_KEY = ["make", "model", "model_year", "electric_vehicle_type", "base_msrp"]


def model_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct (make, model, integer year, vehicle type, decimal price), all non-null."""
    return model_attributes(regs).where(_nonnull(*MODEL_KEY)).distinct()


def utility_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct utility texts; a joined value such as ``A||B`` is one member."""
    return (
        regs.where(_nonnull("electric_utility"))
        .select(F.col("electric_utility").alias("electric_utility_name"))
        .distinct()
    )


def district_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct (district text, state), keyed by the state's ID."""
    members = regs.where(_nonnull("legislative_district", "state")).select(
        "legislative_district", "state"
    ).distinct()
    return members.join(_state_ids(dims), "state").select(
        F.col("legislative_district").alias("district_number"), "state_id"
    )


def census_tract_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct (tract, county, state), keyed by the county's and state's IDs."""
    members = regs.where(_nonnull("census_tract_2020", "county", "state")).select(
        "census_tract_2020", "county", "state"
    ).distinct()
    return (
        members.join(_state_ids(dims), "state")
        .join(_county_ids(dims), ["county", "state_id"])
        .select(F.col("census_tract_2020").alias("census_tract"), "county_id", "state_id")
    )


def postal_code_members(regs: DataFrame, dims: Dims) -> DataFrame:
    """Distinct postal code texts, leading zeros kept."""
    return regs.where(_nonnull("zip_code")).select(F.col("zip_code").alias("postal_code")).distinct()


@dataclass(frozen=True)
class Dimension:
    """How one dimension is keyed and where its members come from."""

    name: str
    id_col: str
    key: list[str]
    members: Callable[..., DataFrame]


# In dependency order: parents before the dimensions that refer to them.
DIMENSIONS: list[Dimension] = [
    Dimension("dim_state", "state_id", ["state_abbreviation"], state_members),
    Dimension("dim_county", "county_id", ["county_name", "state_id"], county_members),
    Dimension("dim_city", "city_id", ["city_name", "county_id", "state_id"], city_members),
    Dimension("dim_model", "model_id", MODEL_KEY, model_members),
    Dimension("dim_electric_utility", "electric_utility_id", ["electric_utility_name"], utility_members),
    Dimension("dim_legislative_district", "legislative_district_id", ["district_number", "state_id"], district_members),
    Dimension("dim_2020_census_tract", "census_tract_id", ["census_tract", "county_id", "state_id"], census_tract_members),
    Dimension("dim_postal_code", "postal_code_id", ["postal_code"], postal_code_members),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}


def dimension_members(name: str, regs: DataFrame, dims: Dims, names: DataFrame | None = None) -> DataFrame:
    """The distinct members of one dimension in ``regs``, without IDs of their own."""
    d = DIMENSION_BY_NAME[name]
    return d.members(regs, dims, names) if name == "dim_state" else d.members(regs, dims)


def build_dimension(name: str, regs: DataFrame, dims: Dims, names: DataFrame | None = None) -> DataFrame:
    """One dimension from ``regs``, numbered from 1."""
    d = DIMENSION_BY_NAME[name]
    return assign_dense_ids(dimension_members(name, regs, dims, names), d.key, d.id_col)


def build_dimensions(
    regs: DataFrame,
    names: DataFrame | None = None,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """All eight dimensions in dependency order.

    ``materialize(name, frame)`` may write each dimension and return it read back,
    so that children and the fact join against stored tables of known size.
    """
    dims: dict[str, DataFrame] = {}
    for d in DIMENSIONS:
        frame = build_dimension(d.name, regs, dims, names)
        dims[d.name] = materialize(d.name, frame) if materialize else frame
    return dims


REQUIRED_KEYS = ["vin", "model_id", "county_id", "city_id", "state_id", "postal_code_id"]
OPTIONAL_KEYS = ["electric_utility_id", "legislative_district_id", "census_tract_id"]
FACT_KEYS = REQUIRED_KEYS + OPTIONAL_KEYS


def _attributes() -> list[Column]:
    """What decides a registration's keys: its VIN prefix and natural attributes."""
    plain = [
        "state", "county", "city", "zip_code", "electric_utility", "legislative_district",
        "census_tract_2020",
    ]
    return [F.col("vin_1_10").alias("vin"), *map(F.col, plain), *model_attribute_columns()]


def key_registrations(regs: DataFrame, dims: Dims) -> DataFrame:
    """Each distinct combination of attributes with its dimension IDs and number of rows.

    Registrations are grouped before the joins, so only combinations are shuffled, and
    their number follows the vehicles on offer, not the registrations. Left joins on the
    natural keys: an attribute that is null, or has no member, gives a null ID.
    ``attributes`` holds the combination itself.
    """
    d = dims
    r = regs.select(F.struct(*_attributes()).alias("attributes")).groupBy("attributes").agg(
        F.count(F.lit(1)).alias("registrations")
    ).select("attributes", "registrations", "attributes.*")
    r = r.join(_state_ids(d), "state", "left")
    r = r.join(_county_ids(d), ["county", "state_id"], "left")
    r = r.join(
        d["dim_city"].select(F.col("city_name").alias("city"), "county_id", "state_id", "city_id"),
        ["city", "county_id", "state_id"],
        "left",
    )
    r = r.join(d["dim_model"].select("model_id", *MODEL_KEY), MODEL_KEY, "left")
    r = r.join(
        d["dim_postal_code"].select(F.col("postal_code").alias("zip_code"), "postal_code_id"),
        "zip_code",
        "left",
    )
    r = r.join(
        d["dim_electric_utility"].select(
            F.col("electric_utility_name").alias("electric_utility"), "electric_utility_id"
        ),
        "electric_utility",
        "left",
    )
    r = r.join(
        d["dim_legislative_district"].select(
            F.col("district_number").alias("legislative_district"), "state_id", "legislative_district_id"
        ),
        ["legislative_district", "state_id"],
        "left",
    )
    r = r.join(
        d["dim_2020_census_tract"].select(
            F.col("census_tract").alias("census_tract_2020"), "county_id", "state_id", "census_tract_id"
        ),
        ["census_tract_2020", "county_id", "state_id"],
        "left",
    )
    reason = None
    for k in REQUIRED_KEYS:
        cond = F.col(k).isNull()
        reason = F.when(cond, F.lit(f"missing {k}")) if reason is None else reason.when(cond, F.lit(f"missing {k}"))
    return r.withColumn("reason", reason)


def build_fact(regs: DataFrame, dims: Dims) -> tuple[DataFrame, DataFrame]:
    """The registration fact and the rejected registrations.

    The fact has one row per distinct (vin, eight IDs), nulls equal, with
    ``sales_count`` the number of accepted registrations of that combination; the
    joined combinations are kept for both outputs. Rejects keep ``sid``, ``id``,
    ``vin`` and the reason. ``sum(sales_count) + count(rejects)`` equals the input
    row count.
    """
    keyed = key_registrations(regs, dims).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = keyed.where(F.col("reason").isNull())
    fact = accepted.groupBy(*FACT_KEYS).agg(F.sum("registrations").cast("int").alias("sales_count"))
    refused = keyed.where(F.col("reason").isNotNull()).select("attributes", "reason")
    rejects = regs.select("sid", "id", F.struct(*_attributes()).alias("attributes")).join(
        refused, "attributes"
    ).select("sid", "id", "attributes.vin", "reason")
    return fact, rejects


def foreign_keys(fact: DataFrame, dims: Dims) -> list[ForeignKey]:
    """The model's 14 declared links from child ID columns to their parents."""
    d = dims
    links = [
        ("ev_registration.model_id", fact, "model_id", "dim_model", "model_id"),
        ("ev_registration.county_id", fact, "county_id", "dim_county", "county_id"),
        ("ev_registration.city_id", fact, "city_id", "dim_city", "city_id"),
        ("ev_registration.state_id", fact, "state_id", "dim_state", "state_id"),
        ("ev_registration.postal_code_id", fact, "postal_code_id", "dim_postal_code", "postal_code_id"),
        ("ev_registration.electric_utility_id", fact, "electric_utility_id", "dim_electric_utility", "electric_utility_id"),
        ("ev_registration.legislative_district_id", fact, "legislative_district_id", "dim_legislative_district", "legislative_district_id"),
        ("ev_registration.census_tract_id", fact, "census_tract_id", "dim_2020_census_tract", "census_tract_id"),
        ("dim_county.state_id", d["dim_county"], "state_id", "dim_state", "state_id"),
        ("dim_city.county_id", d["dim_city"], "county_id", "dim_county", "county_id"),
        ("dim_city.state_id", d["dim_city"], "state_id", "dim_state", "state_id"),
        ("dim_legislative_district.state_id", d["dim_legislative_district"], "state_id", "dim_state", "state_id"),
        ("dim_2020_census_tract.county_id", d["dim_2020_census_tract"], "county_id", "dim_county", "county_id"),
        ("dim_2020_census_tract.state_id", d["dim_2020_census_tract"], "state_id", "dim_state", "state_id"),
    ]
    return [ForeignKey(n, child, cc, d[p], pc) for n, child, cc, p, pc in links]


def key_findings(fact: DataFrame, dims: Dims) -> DataFrame:
    """Primary-key breaches of every dimension and orphan foreign keys, as findings rows."""
    checks = []
    for d in DIMENSIONS:
        bad = check_primary_key(dims[d.name], [d.id_col]).agg(F.count(F.lit(1)).alias("violations"))
        checks.append(bad.select(F.lit("primary_key").alias("check"), F.lit(f"{d.name}.{d.id_col}").alias("subject"), "violations"))
    orphans = check_foreign_keys(foreign_keys(fact, dims))
    fk = orphans.groupBy(F.col("link").alias("subject")).agg(F.sum("occurrences").alias("violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.unionByName(fk.select(F.lit("foreign_key").alias("check"), "subject", "violations"))


def stored_under(root: str, spark: SparkSession) -> Callable[[str, DataFrame], DataFrame]:
    """Writes a table under ``root`` and returns it read back, so that the planner knows its size."""

    def materialize(name: str, frame: DataFrame) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        write_parquet(frame, path, mode="overwrite")
        return spark.read.parquet(path)

    return materialize


def normalized_model_job(
    regs: DataFrame, names: DataFrame | None, out_root: str
) -> dict[str, DataFrame]:
    """Build and write the normalized model under ``out_root``.

    Dimensions are written in dependency order and read back, so every later
    join sees stored tables whose size the planner knows. Then the fact and the
    rejects are written, and primary and foreign keys of the result are checked
    (findings are logged, never raised). Returns the stored tables, including
    ``ev_registration``, ``ev_registration_rejects`` and ``key_findings``.
    """
    spark = regs.sparkSession
    materialize = stored_under(out_root, spark)
    dims = build_dimensions(regs, names, materialize=materialize)
    fact, rejects = build_fact(regs, dims)
    stored = dict(dims)
    stored["ev_registration"] = materialize("ev_registration", fact)
    stored["ev_registration_rejects"] = materialize("ev_registration_rejects", rejects)
    findings = key_findings(stored["ev_registration"], dims)
    log_findings(findings, "normalized model keys")
    stored["key_findings"] = findings
    write_parquet(_loaded(spark, "first", ""), f"{out_root.rstrip('/')}/loaded_batches")
    return stored


def _loaded(spark: SparkSession, batch: str, folder: str) -> DataFrame:
    return spark.createDataFrame([(batch, folder)], "batch string, folder string")


def stored_model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored dimensions, and the fact and rejects of all batches loaded so far.

    The fact has one row per distinct key; the counts of the batches are added up.
    """
    root = root.rstrip("/")
    folders = [r["folder"] for r in spark.read.parquet(f"{root}/loaded_batches").collect()]
    tables = {d.name: spark.read.parquet(f"{root}/{d.name}") for d in DIMENSIONS}
    for name in ("ev_registration", "ev_registration_rejects"):
        tables[name] = spark.read.parquet(*[f"{root}/{folder}{name}" for folder in folders])
    if len(folders) > 1:
        sales = F.sum("sales_count").cast("int").alias("sales_count")
        tables["ev_registration"] = tables["ev_registration"].groupBy(*FACT_KEYS).agg(sales)
    return tables


def append_batch(
    regs: DataFrame, names: DataFrame | None, root: str, batch: str
) -> dict[str, DataFrame]:
    """Add the registrations of one more batch to the model stored under ``root``.

    Existing members keep their IDs; new ones are appended to their dimension, numbered from
    its maximum plus one in natural-key order. The batch's fact rows and rejects are stored in
    a folder of their own, which counts once ``loaded_batches`` lists it. A batch of a known
    name is not loaded again, and one that was interrupted can be repeated. Only one batch may
    be loaded at a time. Returns the whole model as :func:`stored_model` does.
    """
    spark, root = regs.sparkSession, root.rstrip("/")
    known = spark.read.parquet(f"{root}/loaded_batches").where(F.col("batch") == batch)
    if not known.isEmpty():
        log.info("batch %s is loaded already", batch)
        return stored_model(spark, root)
    dims: dict[str, DataFrame] = {}
    for d in DIMENSIONS:
        path = f"{root}/{d.name}"
        existing = spark.read.parquet(path)
        new = dimension_members(d.name, regs, dims, names).join(existing.select(*d.key), d.key, "left_anti")
        numbered = assign_dense_ids(new, d.key, d.id_col, start=existing.agg(F.max(d.id_col)))
        write_parquet(numbered, path, mode="append")
        dims[d.name] = spark.read.parquet(path)
    folder = f"added/{uuid.uuid4().hex}/"
    fact, rejects = build_fact(regs, dims)
    write_parquet(fact, f"{root}/{folder}ev_registration")
    write_parquet(rejects, f"{root}/{folder}ev_registration_rejects")
    write_parquet(_loaded(spark, batch, folder), f"{root}/loaded_batches", mode="append")
    return stored_model(spark, root)


def incremental_load(
    batch1: DataFrame,
    batch2: DataFrame,
    names: DataFrame | None,
    out_root: str,
) -> dict[str, DataFrame]:
    """Build the model from batch 1, then add batch 2 to it (see :func:`append_batch`)."""
    normalized_model_job(batch1, names, out_root)
    return append_batch(batch2, names, out_root, "second")


# Reference SQL (DuckDB) of the standalone dimensions, over ``registrations`` and ``state_names``.
NORM_STATE_SQL = (
    "SELECT (ROW_NUMBER() OVER (ORDER BY m.state))::INTEGER AS state_id, m.state AS state_abbreviation, "
    "COALESCE(n.state_name, m.state) AS state_name "
    "FROM (SELECT DISTINCT state FROM registrations WHERE state IS NOT NULL) m "
    "LEFT JOIN state_names n ON n.state_abbreviation = m.state"
)
NORM_UTILITY_SQL = (
    "SELECT (ROW_NUMBER() OVER (ORDER BY electric_utility))::INTEGER AS electric_utility_id, "
    "electric_utility AS electric_utility_name "
    "FROM (SELECT DISTINCT electric_utility FROM registrations WHERE electric_utility IS NOT NULL)"
)
NORM_POSTAL_CODE_SQL = (
    "SELECT (ROW_NUMBER() OVER (ORDER BY zip_code))::INTEGER AS postal_code_id, zip_code AS postal_code "
    "FROM (SELECT DISTINCT zip_code FROM registrations WHERE zip_code IS NOT NULL)"
)
NORM_COUNTY_SQL = (
    "WITH s AS (" + NORM_STATE_SQL + "), "
    "m AS (SELECT DISTINCT r.county AS county_name, s.state_id FROM registrations r "
    "JOIN s ON s.state_abbreviation = r.state WHERE r.county IS NOT NULL) "
    "SELECT (ROW_NUMBER() OVER (ORDER BY county_name, state_id))::INTEGER AS county_id, county_name, state_id FROM m"
)


def _model_sql() -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL, duckdb_text_to_int

    return (
        f"WITH typed AS ({TYPED_REGISTRATIONS_SQL}), "
        f"m AS (SELECT DISTINCT make, model, {duckdb_text_to_int('model_year')} AS model_year, "
        "ev_type AS electric_vehicle_type, TRY_CAST(base_msrp AS DECIMAL(10,2)) AS base_msrp FROM typed) "
        "SELECT (ROW_NUMBER() OVER (ORDER BY make, model, model_year, electric_vehicle_type, base_msrp))::INTEGER "
        "AS model_id, make, model, model_year, electric_vehicle_type, base_msrp FROM m "
        "WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL "
        "AND electric_vehicle_type IS NOT NULL AND base_msrp IS NOT NULL"
    )


NORM_MODEL_SQL = _model_sql()
_STATE_COUNTY = (
    "WITH s AS (" + NORM_STATE_SQL + "), c AS (" + NORM_COUNTY_SQL + ") "
)
NORM_CITY_SQL = _STATE_COUNTY + (
    ", m AS (SELECT DISTINCT r.city AS city_name, c.county_id, s.state_id FROM registrations r "
    "JOIN s ON s.state_abbreviation = r.state JOIN c ON c.county_name = r.county AND c.state_id = s.state_id "
    "WHERE r.city IS NOT NULL) "
    "SELECT (ROW_NUMBER() OVER (ORDER BY city_name, county_id, state_id))::INTEGER AS city_id, "
    "city_name, county_id, state_id FROM m"
)
NORM_DISTRICT_SQL = (
    "WITH s AS (" + NORM_STATE_SQL + "), "
    "m AS (SELECT DISTINCT r.legislative_district AS district_number, s.state_id FROM registrations r "
    "JOIN s ON s.state_abbreviation = r.state WHERE r.legislative_district IS NOT NULL) "
    "SELECT (ROW_NUMBER() OVER (ORDER BY district_number, state_id))::INTEGER AS legislative_district_id, "
    "district_number, state_id FROM m"
)
NORM_CENSUS_TRACT_SQL = _STATE_COUNTY + (
    ", m AS (SELECT DISTINCT r.census_tract_2020 AS census_tract, c.county_id, s.state_id FROM registrations r "
    "JOIN s ON s.state_abbreviation = r.state JOIN c ON c.county_name = r.county AND c.state_id = s.state_id "
    "WHERE r.census_tract_2020 IS NOT NULL) "
    "SELECT (ROW_NUMBER() OVER (ORDER BY census_tract, county_id, state_id))::INTEGER AS census_tract_id, "
    "census_tract, county_id, state_id FROM m"
)
SURROGATE_KEYS_SQL = (
    "WITH b1 AS (" + NORM_UTILITY_SQL + "), "
    "n AS (SELECT DISTINCT electric_utility AS electric_utility_name FROM registration_deltas "
    "WHERE electric_utility IS NOT NULL AND electric_utility NOT IN (SELECT electric_utility_name FROM b1)) "
    "SELECT electric_utility_id, electric_utility_name FROM b1 UNION ALL "
    "SELECT ((SELECT COALESCE(MAX(electric_utility_id), 0) FROM b1) "
    "+ ROW_NUMBER() OVER (ORDER BY electric_utility_name))::INTEGER, electric_utility_name FROM n"
)
