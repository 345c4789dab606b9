"""Schemas and readers for the input tables.

Each table is stored in the data folder as a Parquet file or folder named ``<table>.parquet``. A manually maintained
table may use ``<table>.csv`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.schema import RAW_FIELDS_SCHEMA, require_columns
from lotledger.sources.folders import build_file_stream_reader
from lotledger.workspace import glob

_RESPONSES_SCHEMA = "response_id bigint, url string, fetched_at timestamp_ntz, status int, error string, content binary"

SCHEMAS = {
    "sales_raw": f"row_id bigint, source_file string, {RAW_FIELDS_SCHEMA}",
    "received_sales": f"row_id bigint, source_file string, {RAW_FIELDS_SCHEMA}",
    "rolling_sales": f"row_id bigint, snapshot_date date, {RAW_FIELDS_SCHEMA}",
    "sale_updates": (
        "update_id bigint, row_id bigint, updated_at timestamp_ntz, "
        "address string, apartment_number string, sale_price string, sale_date string"
    ),
    "listing_pages": "page_id bigint, url string, page_kind string, html string",
    "http_responses": _RESPONSES_SCHEMA,
    "site_responses": _RESPONSES_SCHEMA,
    "workbook_files": "path string, modified_at timestamp_ntz, content binary",
    "sheet_rows": "file_name string, row_idx int, cells array<string>",
    "layout_manifest": "file_name string, skip_rows int",
    "staged_files": "file_name string, content string",
    "tax_lots": (
        "lot_id bigint, borough int, block int, lot int, "
        "zoning string, lot_area bigint, floors int, x_feet int, y_feet int"
    ),
    "address_patches": "address string, year_built int, zip_code int",
    "zip_demographics": "zip_code int, survey_year int, population int, median_income int, median_rent int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if a declared column is missing."""
    if not data_dir:
        raise ValueError(f"this job needs a data folder with the table {name}")
    if glob(spark, f"{data_dir}/{name}.csv"):
        options = {
            "header": True,
            "enforceSchema": False,
            "multiLine": True,
            "escape": '"',
            "mode": "FAILFAST",
        }
        return (
            spark.read.schema(SCHEMAS[name])
            .options(**options)
            .csv(f"{data_dir}/{name}.csv")
        )
    columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return require_columns(spark.read.parquet(f"{data_dir}/{name}.parquet"), columns)


def read_patches(spark: SparkSession, data_dir: str | None) -> DataFrame | None:
    """Read ``address_patches``, or return None if there is no data folder, which is optional for loads from URLs."""
    return read_table(spark, data_dir, "address_patches") if data_dir else None


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema, processing each file once."""
    # The file stream source requires a directory unless the path is a glob pattern. The braces make it a glob.
    return build_file_stream_reader(spark, SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
