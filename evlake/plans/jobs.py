"""Runnable jobs over a folder of registration tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``registrations``, ``registration_deltas``, ``envelopes`` and
``state_names`` (as ``<name>.parquet``), and returns a DataFrame. Jobs that
write tables write them to a fresh folder under the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.operators import (
    analytics,
    dedup,
    dependencies,
    keys,
    market,
    places,
    profile,
    quality,
    reshape,
    revisions,
    spellings,
)
from evlake.operators.casts import cast_numeric
from evlake.plans import current, normalized, profiles, star
from evlake.schemas import TYPED_REGISTRATION_SCHEMA
from evlake.session import fresh_work_dir
from evlake.sources.audit import audit_exports
from evlake.sources.catalog import ensure_layers, save_as_table
from evlake.sources.sinks import write_parquet, write_with_rejects


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registrations as exported: every column text."""
    return load(spark, tables_dir, "registrations")


def typed_registrations(spark: SparkSession, tables_dir: str, table: str = "registrations") -> DataFrame:
    """Registrations with range, price and regions cast to int."""
    return cast_numeric(load(spark, tables_dir, table))


# Analytic rankings.


def range_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean plug-in hybrid range per make, highest first."""
    return analytics.range_by_make(typed_registrations(spark, tables_dir))


def make_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per city and make, highest first."""
    return analytics.make_by_city(registrations(spark, tables_dir))


def preferred_phev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plug-in hybrid registrations per make and model, highest first."""
    return analytics.preferred_phev(registrations(spark, tables_dir))


def recommended_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make and model pairs by mean range, then registration count."""
    return analytics.recommended_models(typed_registrations(spark, tables_dir))


def popular_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per model name, highest first."""
    return analytics.popular_models(registrations(spark, tables_dir))


def publish_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five rankings as ``analytics.<name>`` tables; one row per stored table."""
    root = fresh_work_dir(spark, "layers")
    ensure_layers(spark, root=root)
    typed = typed_registrations(spark, tables_dir)
    counts = []
    for name, ranking in analytics.RANKINGS.items():
        stored = save_as_table(ranking(typed), f"analytics.{name}", root)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Normalized model.


def _dimensions(spark: SparkSession, tables_dir: str, wanted: list[str]) -> tuple[DataFrame, dict]:
    regs = typed_registrations(spark, tables_dir)
    names = load(spark, tables_dir, "state_names")
    needs = {
        "dim_county": ["dim_state"],
        "dim_city": ["dim_state", "dim_county"],
        "dim_legislative_district": ["dim_state"],
        "dim_2020_census_tract": ["dim_state", "dim_county"],
    }
    todo: list[str] = []
    for w in wanted:
        for dep in needs.get(w, []) + [w]:
            if dep not in todo:
                todo.append(dep)
    dims: dict[str, DataFrame] = {}
    for d in normalized.DIMENSIONS:
        if d.name in todo:
            dims[d.name] = normalized.build_dimension(d.name, regs, dims, names)
    return regs, dims


def _stored_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The registrations and all dimensions, stored in a fresh folder.

    The planner knows the size of stored dimensions and broadcasts the small ones. It would
    otherwise shuffle the registrations by columns such as the state, where one value may hold
    nearly all rows.
    """
    regs = typed_registrations(spark, tables_dir)
    store = normalized.stored_under(fresh_work_dir(spark, "dimensions"), spark)
    return regs, normalized.build_dimensions(regs, load(spark, tables_dir, "state_names"), store)


def norm_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State dimension."""
    return _dimensions(spark, tables_dir, ["dim_state"])[1]["dim_state"]


def norm_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County dimension."""
    return _dimensions(spark, tables_dir, ["dim_county"])[1]["dim_county"]


def norm_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension."""
    return _dimensions(spark, tables_dir, ["dim_city"])[1]["dim_city"]


def norm_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model dimension."""
    return _dimensions(spark, tables_dir, ["dim_model"])[1]["dim_model"]


def norm_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electric utility dimension."""
    return _dimensions(spark, tables_dir, ["dim_electric_utility"])[1]["dim_electric_utility"]


def norm_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislative district dimension."""
    return _dimensions(spark, tables_dir, ["dim_legislative_district"])[1]["dim_legislative_district"]


def norm_census_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census tract dimension."""
    return _dimensions(spark, tables_dir, ["dim_2020_census_tract"])[1]["dim_2020_census_tract"]


def norm_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code dimension."""
    return _dimensions(spark, tables_dir, ["dim_postal_code"])[1]["dim_postal_code"]


def norm_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration fact keyed by all eight dimensions."""
    regs, dims = _stored_dimensions(spark, tables_dir)
    return write_with_rejects(*normalized.build_fact(regs, dims), fresh_work_dir(spark, "fact"))


def model_sales_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted registrations per make and model through the fact and the model dimension."""
    regs, dims = _stored_dimensions(spark, tables_dir)
    fact = normalized.build_fact(regs, dims)[0]
    return analytics.model_sales(fact, dims["dim_model"])


def normalized_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the normalized model to a fresh folder; returns the stored fact."""
    out = fresh_work_dir(spark, "normalized")
    stored = normalized.normalized_model_job(
        typed_registrations(spark, tables_dir), load(spark, tables_dir, "state_names"), out
    )
    return stored["ev_registration"]


def incremental_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load registrations, then the delta batch; returns the model dimension after both."""
    out = fresh_work_dir(spark, "incremental")
    stored = normalized.incremental_load(
        typed_registrations(spark, tables_dir),
        typed_registrations(spark, tables_dir, "registration_deltas"),
        load(spark, tables_dir, "state_names"),
        out,
    )
    return stored["dim_model"]


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utility IDs over two batches: existing members keep IDs, new ones follow the maximum."""
    first = registrations(spark, tables_dir)
    second = load(spark, tables_dir, "registration_deltas")
    key = ["electric_utility_name"]

    def members(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("electric_utility").isNotNull())
            .select(F.col("electric_utility").alias("electric_utility_name"))
            .distinct()
        )

    batch1 = keys.assign_dense_ids(members(first), key, "electric_utility_id")
    return keys.extend_dense_ids(batch1, members(second), key, "electric_utility_id")


# Profiles.


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_shape(registrations(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview(registrations(spark, tables_dir), 5)


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct(registrations(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(registrations(spark, tables_dir))


def profile_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_info(registrations(spark, tables_dir))


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_describe(typed_registrations(spark, tables_dir), profile.DESCRIBE_DEFAULT_COLUMNS)


def approx_range_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quartiles(typed_registrations(spark, tables_dir), "electric_range")


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_missing(registrations(spark, tables_dir))


def profile_missing_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_missing_fraction(registrations(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(registrations(spark, tables_dir), "county")


def top_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_k(registrations(spark, tables_dir), "county", 20)


# Checks.


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.materialize_findings(quality.check_nulls(typed_registrations(spark, tables_dir)), "check_nulls")


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.materialize_findings(
        quality.check_duplicates(typed_registrations(spark, tables_dir), ["sid"]), "check_duplicates"
    )


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.materialize_findings(
        quality.check_range(typed_registrations(spark, tables_dir), "electric_range", 0, 1000), "check_range"
    )


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(registrations(spark, tables_dir), ["sid"])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = load(spark, tables_dir, "state_names")
    links = [
        quality.ForeignKey("registrations.state", registrations(spark, tables_dir), "state", names, "state_abbreviation"),
        quality.ForeignKey(
            "registration_deltas.state", load(spark, tables_dir, "registration_deltas"), "state", names, "state_abbreviation"
        ),
    ]
    return quality.check_foreign_keys(links)


def check_column_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_contract(typed_registrations(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = quality.quality_report(typed_registrations(spark, tables_dir))
    return quality.materialize_findings(report, "quality_report")


# Reshaping.


def latest_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.latest_registrations(typed_registrations(spark, tables_dir))


def cast_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_registrations(spark, tables_dir)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.project_rename(
        registrations(spark, tables_dir),
        ["sid", "make", "model", "model_year", "ev_type"],
        {"sid": "model_id", "ev_type": "electric_vehicle_type"},
    )


def explode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.explode_rows(load(spark, tables_dir, "envelopes"))


def bind_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by fixed field; short and null ones are stored beside the result."""
    records = reshape.explode_rows(load(spark, tables_dir, "envelopes"))
    return write_with_rejects(*reshape.bind_positional(records), fresh_work_dir(spark, "bound"))


def bind_from_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by the header's display names; short and null ones are stored beside the result."""
    bound = reshape.bind_from_header(load(spark, tables_dir, "envelopes"))
    return write_with_rejects(*bound, fresh_work_dir(spark, "header"))


def flatten_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export envelopes with every nested header field as a top-level column."""
    return reshape.flatten_json(load(spark, tables_dir, "envelopes"))


def registrations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per UTC month of creation."""
    return revisions.registrations_by_month(registrations(spark, tables_dir))


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old months that the latest export batch still changes, by make."""
    return revisions.late_update_report(
        registrations(spark, tables_dir), load(spark, tables_dir, "registration_deltas")
    )


def _both_batches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return typed_registrations(spark, tables_dir), typed_registrations(spark, tables_dir, "registration_deltas")


def registration_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every registration record: when it held and what it changed."""
    return revisions.version_history(*_both_batches(spark, tables_dir))


def fleet_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per postal code at every month's end, with growth and moves."""
    return revisions.fleet_history(revisions.version_history(*_both_batches(spark, tables_dir)))


def curated_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of current registrations after a later export batch was merged into it."""
    root = fresh_work_dir(spark, "current")
    for batch in _both_batches(spark, tables_dir):
        current.merge_batch(spark, root, batch)
    return current.read_current(spark, root)


def market_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each make's share of the vehicles registered per year, and its change."""
    return market.market_trend(latest_registrations(spark, tables_dir))


def city_make_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether, and how strongly, the choice of make is related to the city."""
    return market.association(registrations(spark, tables_dir), "city", "make")


def vehicles_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electric vehicles per single utility: the charging load it has to plan for."""
    return market.vehicles_by_utility(latest_registrations(spark, tables_dir))


def vehicles_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles within 10 km of every location: where chargers would serve the most drivers."""
    return places.vehicles_nearby(latest_registrations(spark, tables_dir))


def range_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their missing ranges filled, stored beside the two rankings that use them."""
    root = fresh_work_dir(spark, "ranges")
    write_parquet(market.fill_ranges(latest_registrations(spark, tables_dir)), f"{root}/registrations")
    filled = spark.read.parquet(f"{root}/registrations")
    ranked = filled.withColumn("electric_range", F.col("filled_range"))
    for name, ranking in (("range_by_make", analytics.range_by_make), ("recommended_models", analytics.recommended_models)):
        write_parquet(ranking(ranked), f"{root}/{name}")
    return filled


def stored_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of each year, from stored profiles of months to which a later batch was added."""
    root = fresh_work_dir(spark, "profiles")
    for name, batch in zip(("first", "second"), _both_batches(spark, tables_dir), strict=True):
        stored = profiles.add_to_profiles(spark, root, batch, name)
    return profiles.yearly_profile(stored)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the normalized model determine others: evidence for its natural keys."""
    # Prices are cast after the choice of rows, which is twice as fast as casting all versions first.
    rows = dedup.latest_registrations(registrations(spark, tables_dir), columns=dependencies.MODEL_COLUMNS)
    return dependencies.column_dependencies(cast_numeric(rows, ["base_msrp"]))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different spellings of one make, model, city or county, with the likely right one."""
    return spellings.spelling_variants(registrations(spark, tables_dir))


def model_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of a stored normalized model after one more export batch, which is offered twice."""
    first, second = _both_batches(spark, tables_dir)
    names, root = load(spark, tables_dir, "state_names"), fresh_work_dir(spark, "model")
    normalized.normalized_model_job(first, names, root)
    for _ in range(2):
        model = normalized.append_batch(second, names, root, "second")
    return model["ev_registration"]


def header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.header_columns(load(spark, tables_dir, "envelopes"))


def export_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an ingest of each landed export file would accept, reject and repeat."""
    return audit_exports(load(spark, tables_dir, "export_docs"))


# Star tables: each written to a fresh folder and read back.


def _star(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = fresh_work_dir(spark, "star")
    path = star.write_star_table(typed_registrations(spark, tables_dir), name, root)
    return star.read_star_table(spark, path, TYPED_REGISTRATION_SCHEMA, name)


def star_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_model")


def star_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_county")


def star_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_city")


def star_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_electric_utility")


def star_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_legislative_district")


def star_census_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "dim_census_tract_geo")


def star_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir, "ev_registration")
