"""Sales schemas and the keys that identify lots and sales."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The 21 columns of a published sheet, in sheet order, with their target data types.
FIELD_TYPES = {
    "borough": "tinyint",
    "neighborhood": "string",
    "building_class_category": "string",
    "tax_class_as_of_final_roll": "string",
    "block": "smallint",
    "lot": "smallint",
    "easement": "string",
    "building_class_as_of_final_roll": "string",
    "address": "string",
    "apartment_number": "string",
    "zip_code": "smallint",
    "residential_units": "smallint",
    "commercial_units": "smallint",
    "total_units": "smallint",
    "land_square_feet": "bigint",
    "gross_square_feet": "bigint",
    "year_built": "smallint",
    "tax_class_at_time_of_sale": "tinyint",
    "building_class_at_time_of_sale": "string",
    "sale_price": "double",
    "sale_date": "timestamp_ntz",
}

FIELDS = tuple(FIELD_TYPES)
TYPED_FIELDS = {
    name: data_type for name, data_type in FIELD_TYPES.items() if data_type != "string"
}
RAW_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# Output columns for cleaned sales. The full profile keeps ZIP codes as strings, and the market profile adds the year.
FULL_COLUMNS = tuple(name for name in FIELDS if name != "easement")
FULL_SCHEMA = ", ".join(
    f"{name} {'string' if name == 'zip_code' else FIELD_TYPES[name]}"
    for name in FULL_COLUMNS
)
MARKET_COLUMNS = (*FULL_COLUMNS, "year")
MARKET_SCHEMA = ", ".join(
    f"{name} {FIELD_TYPES.get(name, 'string')}" for name in MARKET_COLUMNS
)

BLOCK = ("borough", "block")
LOT = (*BLOCK, "lot")
SALE_KEY = (*LOT, "unit", "sale_day")
NEIGHBORHOOD_KEY = ("borough", "neighborhood")


def require_columns(
    df: DataFrame, required_columns: Iterable[str] = FIELDS
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing the missing columns."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"input lacks the columns: {', '.join(missing_columns)}")
    return df
