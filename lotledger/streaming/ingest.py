"""Stateless streaming jobs that clean workbooks and staged sales as they arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators.cleaning import filter_years
from lotledger.operators.profiles import clean_market
from lotledger.plans.staging import get_file_outcomes, stage_records, select_staged_rows
from lotledger.reports import Run
from lotledger.schema import MARKET_COLUMNS, MARKET_SCHEMA
from lotledger.sources.folders import list_folder, with_content
from lotledger.sources.stores import AppendTable
from lotledger.sources.tables import read_patches, read_table, stream_table
from lotledger.sources.workbooks import (
    ROLLING_FOLDER,
    require_finished_harvest,
    with_zone_path,
    classify_file_for_load,
)
from lotledger.streaming.sinks import start_parquet_sink, start_foreach_batch_sink
from lotledger.workspace import materialize

STREAMED_BY_YEAR_PATH = "prod/streamed_by_year"


def workbook_sales_table(run: Run) -> AppendTable:
    """Return the table of market sales from the rolling workbooks, with each sale's source file and row."""
    return AppendTable(
        run.spark,
        run.path("prod/rolling_workbooks"),
        f"file_name string, row_idx int, {MARKET_SCHEMA}",
    )


def workbook_quarantine_table(run: Run) -> AppendTable:
    """Return the quarantine table for rolling workbooks that are unreadable or have no header."""
    schema = "file_name string, outcome string, problem string"
    return AppendTable(run.spark, run.path("quarantine/rolling_workbooks"), schema)


def start_workbook_ingest(
    run: Run,
    files_df: DataFrame,
    patches_df: DataFrame | None,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode, stage and clean each ``.xlsx`` file that arrives in the rolling folder."""
    sales_table = workbook_sales_table(run)
    quarantine_table = workbook_quarantine_table(run)

    def load_batch(step: str, batch_df: DataFrame) -> None:
        records_df = materialize(stage_records(batch_df), "kind")
        quarantine_table.append(
            step, get_file_outcomes(records_df).filter(F.col("outcome") != "loaded")
        )
        sales_table.append(
            step, clean_market(select_staged_rows(records_df), patches_df)
        )

    return start_foreach_batch_sink(
        run, files_df.filter(_is_rolling_workbook()), load_batch, interval
    )


def start_yearly_export(
    run: Run, raw_df: DataFrame, patches_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each market sale to its year's Parquet partition, no matter how late it arrives."""
    sales_df = filter_years(clean_market(raw_df, patches_df)).select(
        "row_id", *MARKET_COLUMNS, F.col("year").alias("sale_year")
    )
    return start_parquet_sink(
        run, sales_df, STREAMED_BY_YEAR_PATH, ["sale_year"], interval
    )


def stream_rolling_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    folder: str | None = None,
    harvest: str | None = None,
) -> DataFrame:
    """Load market sales from each new rolling workbook in the raw zone.

    Processes files added since the last run and returns all sales so far, with their source file and row. Unreadable
    and headerless workbooks are quarantined. Pass ``folder`` to read its files, detecting new ones by name, or set
    ``harvest`` to ``rolling_sales`` to read that harvest under the root, detecting new files by name or content hash.
    """
    run = Run(spark, "stream_rolling_workbooks", root)
    if folder:
        # An empty file may be a copy in progress. Version it separately so it is ingested again once it has content.
        version = F.when(F.col("size_bytes") > 0, "filled").otherwise("empty")
        files_df = _stream_new_file_versions(
            run,
            with_zone_path(list_folder(spark, folder), ROLLING_FOLDER),
            version,
            with_content,
        )
    elif harvest:
        zone = require_finished_harvest(run, harvest)
        files_df = _stream_new_file_versions(
            run, zone.index(), F.col("sha256"), zone.read
        )
    else:
        files_df = stream_table(spark, data_dir, "workbook_files")
    start_workbook_ingest(
        run, files_df, read_patches(spark, data_dir)
    ).awaitTermination()
    return workbook_sales_table(run).read()


def stream_export_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the sales staged since the last run, append them to their year partitions and return the full export."""
    run = Run(spark, "stream_export_by_year", root)
    raw_df = stream_table(spark, data_dir, "sales_raw")
    patches_df = read_table(spark, data_dir, "address_patches")
    start_yearly_export(run, raw_df, patches_df).awaitTermination()
    return (
        spark.read.schema(f"row_id bigint, {MARKET_SCHEMA}")
        .parquet(run.path(STREAMED_BY_YEAR_PATH))
        .drop("sale_year")
    )


def _is_rolling_workbook() -> Column:
    return classify_file_for_load(ROLLING_FOLDER, [".xlsx"]) == "accepted"


def _stream_new_file_versions(
    run: Run,
    files_df: DataFrame,
    version: Column,
    read_content: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append unseen versions of the rolling workbooks in ``files_df`` to the arrivals table, and stream that table."""
    arrivals_table = AppendTable(
        run.spark,
        run.path("raw/arrivals"),
        "path string, edition string, content binary",
    )
    files_df = files_df.filter(_is_rolling_workbook()).withColumn("edition", version)
    new_files_df = read_content(
        materialize(
            files_df.join(arrivals_table.read(), ["path", "edition"], "left_anti")
        )
    )
    arrivals_table.append(
        str(arrivals_table.step_count()),
        new_files_df.select("path", version.alias("edition"), "content"),
    )
    return arrivals_table.stream()
