"""Schemas and column lists of the registration data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 fields of one exported registration record, in record (cell) order.
RECORD_FIELDS: list[str] = [
    "sid",
    "id",
    "position",
    "created_at",
    "created_meta",
    "updated_at",
    "updated_meta",
    "meta",
    "vin_1_10",
    "county",
    "city",
    "state",
    "zip_code",
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_type",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "dol_vehicle_id",
    "geocoded_column",
    "electric_utility",
    "census_tract_2020",
    "computed_region_x4ys_rtnd",
    "computed_region_fny7_vc3j",
    "computed_region_8ddd_yn5v",
]

# The same fields as the header of an export file spells them.
EXPORT_FIELD_NAMES: list[str] = [
    "_2020_census_tract" if f == "census_tract_2020" else f":@{f}" if f.startswith("computed_region_") else f
    for f in RECORD_FIELDS
]

# Fields that become 32-bit integers in the typed (curated) table.
NUMERIC_FIELDS: list[str] = [
    "electric_range",
    "base_msrp",
    "computed_region_x4ys_rtnd",
    "computed_region_fny7_vc3j",
    "computed_region_8ddd_yn5v",
]

# Vehicle type labels used by the analytic queries.
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
BEV = "Battery Electric Vehicle (BEV)"

RAW_REGISTRATION_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

TYPED_REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in NUMERIC_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
)

HEADER_COLUMN = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("fieldName", T.StringType()),
        T.StructField("dataTypeName", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# One export envelope: a header under meta.view and positional records under data.
# Cells are read as text: JSON strings as they are, other JSON values as their JSON text.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField(
                        "view",
                        T.StructType(
                            [
                                T.StructField("id", T.StringType()),
                                T.StructField("name", T.StringType()),
                                T.StructField("columns", T.ArrayType(HEADER_COLUMN)),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
