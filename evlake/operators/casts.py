"""Typing of the registration table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evlake.functions import quoted, text_to_int
from evlake.schemas import NUMERIC_FIELDS


def cast_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Cast range, price and the three computed regions from text to int, in place.

    One projection: column order and all other columns are unchanged. See
    :func:`evlake.functions.text_to_int` for the rule.
    """
    return df.withColumns({c: text_to_int(quoted(c)) for c in columns})


def duckdb_text_to_int(column: str) -> str:
    number = f"regexp_extract({column}, '^\\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\\s*$', 1)"
    return f"TRY_CAST(trunc(TRY_CAST(NULLIF({number}, '') AS DECIMAL(38,18))) AS INTEGER)"


# Reference SQL (DuckDB) for the typed registrations: the same text-to-integer rule.
TYPED_REGISTRATIONS_SQL = (
    "SELECT sid, id, position, created_at, created_meta, updated_at, updated_meta, meta, vin_1_10, "
    "county, city, state, zip_code, model_year, make, model, ev_type, cafv_type, "
    f"{duckdb_text_to_int('electric_range')} AS electric_range, "
    f"{duckdb_text_to_int('base_msrp')} AS base_msrp, "
    "legislative_district, dol_vehicle_id, geocoded_column, electric_utility, census_tract_2020, "
    f"{duckdb_text_to_int('computed_region_x4ys_rtnd')} AS computed_region_x4ys_rtnd, "
    f"{duckdb_text_to_int('computed_region_fny7_vc3j')} AS computed_region_fny7_vc3j, "
    f"{duckdb_text_to_int('computed_region_8ddd_yn5v')} AS computed_region_8ddd_yn5v "
    "FROM registrations"
)
