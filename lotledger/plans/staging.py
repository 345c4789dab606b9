"""Staging jobs that convert workbooks, decoded sheets and CSV files to rows with the 21 standard string fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.paths import base_name
from lotledger.operators.profiling import infer_types
from lotledger.operators.sheets import (
    LINEAGE_COLUMNS,
    align_by_header,
    apply_positional_schema,
    audit_manifest,
    header_drift,
    locate_headers,
    skip_rows_by_layout,
    strip_preamble,
)
from lotledger.operators.sizing import estimate_scan_bytes
from lotledger.reports import Run, observe_metrics
from lotledger.schema import FIELDS
from lotledger.sources.csv_files import (
    parse_csv_records,
    read_folder_records,
    read_csv,
    records_to_sales,
    write_csv,
)
from lotledger.sources.tables import read_table
from lotledger.sources.workbooks import (
    XLS_SIGNATURE,
    decode_workbooks,
    has_format,
    classify_file_for_load,
    read_raw_files,
)
from lotledger.workspace import materialize, store, write_partitioned_copy

# Workbooks below this size have at most a few hundred rows. Writing those twice is cheaper than opening another file.
_SMALL_WORKBOOK_BYTES = 32 * 1024


def stage_records(files: DataFrame) -> DataFrame:
    """Decode ``files`` into data rows with named fields and one status record per file, without a shuffle.

    Materialize the result before splitting it with ``select_staged_rows`` and ``get_file_outcomes`` to avoid decoding
    the files twice.
    """
    is_status_record = F.isnull("row_idx")
    records = (
        decode_workbooks(files)
        .filter(is_status_record | (F.col("row_idx") > F.col("header_idx")))
        .withColumns(
            {
                "file_name": base_name(F.col("path")),
                "kind": F.when(is_status_record, "receipt").otherwise("row"),
            }
        )
    )
    return apply_positional_schema(
        records, keep=[*LINEAGE_COLUMNS, "kind", "header_idx", "problem"]
    )


def select_staged_rows(records: DataFrame) -> DataFrame:
    """Select the sales rows from ``stage_records`` output, with their lineage columns and the 21 string fields."""
    return records.filter(F.col("kind") == "row").select(*LINEAGE_COLUMNS, *FIELDS)


def get_file_outcomes(records: DataFrame) -> DataFrame:
    """Return each file's ``outcome`` from ``stage_records`` output: ``loaded``, ``no_header`` or ``unreadable``."""
    outcome = (
        F.when(F.isnotnull("problem"), "unreadable")
        .when(F.isnull("header_idx"), "no_header")
        .otherwise("loaded")
    )
    status_records = records.filter(F.col("kind") == "receipt")
    return status_records.select(
        "file_name", outcome.alias("outcome"), "header_idx", "problem"
    )


def stage_with_headers(run: Run, files: DataFrame) -> DataFrame:
    """Overwrite the staging table with the rows of each workbook directly under ``raw/`` and return the stored rows.

    The report lists each file's header row index, or the reason it was skipped or produced no rows.

    The staging table has one file per workbook. For small workbooks, listing and opening those files costs more than
    reading their rows, so they are decoded into a scratch table that feeds the staging table, report and result.
    """
    records = stage_records(
        files.filter(classify_file_for_load() == "accepted")
    ).withColumn("workbook", _workbook_folder())
    path = run.path("stage/workbooks")
    if _estimate_mean_file_bytes(files) < _SMALL_WORKBOOK_BYTES:
        stored_df = materialize(records, "kind")
        write_partitioned_copy(stored_df, path, "kind", "workbook")
    else:
        stored_df = store(records, path, "kind", "workbook")
    report_files(run, get_file_outcomes(stored_df), files)
    return select_staged_rows(stored_df)


def report_files(run: Run, outcomes: DataFrame, files: DataFrame) -> None:
    """Report the ``outcomes`` of the decoded workbooks and any ``files`` skipped for an unsupported extension."""
    skipped_df = files.filter(classify_file_for_load() == "unsupported").select(
        base_name(F.col("path")).alias("file_name"), F.lit("skipped").alias("outcome")
    )
    report_df = run.report_rows(
        "files", outcomes.unionByName(skipped_df, allowMissingColumns=True)
    )
    run.report(files_by_outcome=dict(report_df.groupBy("outcome").count().collect()))


def stage_with_manifest(run: Run, sheets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Skip each sheet's preamble according to the manifest, overwrite the combined staging CSV and read it back."""
    run.report_rows(
        "unlisted_files",
        sheets.select("file_name").distinct().join(manifest, "file_name", "left_anti"),
    )
    staged_df, observation = observe_metrics(
        apply_positional_schema(skip_rows_by_layout(sheets, manifest))
    )
    path = run.path("stage/combined")
    write_csv(staged_df, path)
    run.report(combined_rows=observation.get["rows"], combined_columns=len(FIELDS))
    return read_csv(run.spark, path, staged_df.schema)


def decode_sheets(run: Run, files: DataFrame) -> DataFrame:
    """Decode each file's first sheet into materialized ``(path, row_idx, cells)`` rows and report unreadable files."""
    decoded_df = materialize(decode_workbooks(files))
    run.report_rows(
        "unreadable_files",
        decoded_df.filter(F.isnotnull("problem")).select("path", "problem"),
    )
    return decoded_df.filter(F.isnotnull("row_idx")).select("path", "row_idx", "cells")


def read_sheet_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the cells of XLSX workbooks as strings.

    The format is detected from file content, not the file name. Returns one row per non-empty row of each first sheet.
    Dates are formatted as ``yyyy-MM-dd HH:mm:ss``, and other number formats are ignored.
    """
    files = read_table(spark, data_dir, "workbook_files")
    return decode_sheets(
        Run(spark, "read_sheet_rows", root), files.filter(~has_format(XLS_SIGNATURE))
    )


def read_legacy_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the cells of legacy XLS workbooks as strings.

    The output matches what ``read_sheet_rows`` would return for the same sheet.
    """
    files = read_table(spark, data_dir, "workbook_files")
    return decode_sheets(
        Run(spark, "read_legacy_workbooks", root),
        files.filter(has_format(XLS_SIGNATURE)),
    )


def stage_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    folder: str | None = None,
    harvest: str | None = None,
) -> DataFrame:
    """Extract sales rows from the raw zone's workbooks using header detection.

    Pass a ``folder`` of workbooks or a ``harvest`` under the root, such as ``annual``, to stage those instead.
    Returns one row per sheet row below the header, with its file name, row index and the 21 string fields.
    """
    run = Run(spark, "stage_workbooks", root)
    return stage_with_headers(run, read_raw_files(run, data_dir, folder, harvest))


def stage_by_layout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract sales rows from decoded sheets using the manifest's preamble lengths, without validating them.

    Overwrites ``stage/combined`` and returns its rows. An incorrect length drops a sale or stages a header as data;
    use ``audit_layout_manifest`` to detect these cases.
    """
    sheets = read_table(spark, data_dir, "sheet_rows")
    manifest = read_table(spark, data_dir, "layout_manifest")
    return stage_with_manifest(Run(spark, "stage_by_layout", root), sheets, manifest)


def locate_header_row(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Locate the header row of each sheet.

    Returns one row per file with the header index and the number of rows below it, both null if there is no header.
    """
    sheets = read_table(spark, data_dir, "sheet_rows")
    headers = materialize(locate_headers(sheets, exact=exact).drop("header"))
    row_counts = strip_preamble(sheets, headers).groupBy("file_name").count()
    rows_below = F.when(F.isnotnull("header_idx"), F.zeroifnull("count")).alias(
        "rows_below"
    )
    return headers.join(row_counts, "file_name", "left").select(
        "file_name", "header_idx", rows_below
    )


def audit_layout_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sheets that ``stage_by_layout`` would skip, duplicate or start reading at the wrong row.

    Returns one row per file with its manifest entry, actual header position and audit result.
    """
    return audit_manifest(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "layout_manifest"),
    )


def detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sheets whose columns don't match the positional schema used for staging.

    Returns one row per mismatched header cell, labeled ``renamed``, ``moved``, ``lost`` or ``added``.
    """
    return header_drift(read_table(spark, data_dir, "sheet_rows"))


def union_sheets_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets by column name to handle reordered columns.

    Returns one row per sheet row below a header, with the 21 string fields.
    """
    return align_by_header(read_table(spark, data_dir, "sheet_rows"))


def read_staged_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the CSV files in ``staged_files``, or in ``folder``, into sales rows.

    Drops each file's header and returns one row per record, with its file name and the 21 string fields.
    """
    return records_to_sales(_read_staged_records(spark, data_dir, folder))


def infer_staged_types(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer the column types of each staged CSV to help find numeric columns that contain non-numeric values.

    Returns 21 rows per file, each with the type ``empty``, ``bigint``, ``double`` or ``string``.
    """
    return infer_types(_read_staged_records(spark, data_dir, folder))


def _read_staged_records(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        read_folder_records(spark, folder)
        if folder
        else parse_csv_records(read_table(spark, data_dir, "staged_files"))
    )


def _estimate_mean_file_bytes(files: DataFrame) -> float:
    """Estimate the mean file size in bytes without reading file content."""
    if "size_bytes" in files.columns:
        return files.agg(F.zeroifnull(F.avg("size_bytes"))).first()[0]
    return estimate_scan_bytes(files) / max(files.count(), 1)


def _workbook_folder() -> Column:
    """Build a filesystem-safe partition name. The hash distinguishes file names that sanitize to the same string."""
    sanitized_name = F.regexp_replace(
        F.left("file_name", F.lit(100)), "[^A-Za-z0-9_.-]", "-"
    )
    return F.when(
        F.col("kind") == "row",
        F.concat_ws("-", sanitized_name, F.hex(F.crc32("file_name"))),
    ).otherwise("all")
