"""End-to-end load pipelines, from listing pages or the raw zone to cleaned sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.paths import base_name
from lotledger.operators.profiles import clean_full, clean_market
from lotledger.operators.sheets import LINEAGE_COLUMNS
from lotledger.operators.sizing import broadcast_if_small
from lotledger.plans.cleaning import publish_full_sales, report_market_cleaning
from lotledger.plans.harvest import harvest_annual, harvest_market, open_site
from lotledger.plans.publishing import write_by_year
from lotledger.plans.staging import (
    decode_sheets,
    get_file_outcomes,
    stage_records,
    stage_with_headers,
    stage_with_manifest,
    select_staged_rows,
)
from lotledger.reports import Run
from lotledger.rules import PRICE_FLOOR
from lotledger.schema import FULL_COLUMNS, FULL_SCHEMA
from lotledger.sources.stores import AppendTable
from lotledger.sources.tables import read_patches, read_table
from lotledger.sources.transport import Transport
from lotledger.sources.workbooks import classify_file_for_load, read_raw_files
from lotledger.workspace import materialize, read_folders, store


class ResumableLoad:
    """Incremental load of cleaned sales from the raw zone, with each workbook loaded exactly once.

    Each run writes its sales and quarantined files to per-run folders, then commits by appending its files to the
    ledger. Only committed runs are visible. An interrupted run leaves no ledger entry, so the next run reuses its
    number and overwrites its partial output.
    """

    def __init__(self, run: Run):
        self._run = run
        self._ledger = AppendTable(
            run.spark,
            run.path("prod/loaded_files"),
            "file_name string, run_number int, outcome string",
        )

    def runs(self) -> list[int]:
        """Return the committed run numbers."""
        return list(range(1, self._ledger.step_count() + 1))

    def load(self, files_df: DataFrame, patches_df: DataFrame | None) -> None:
        """Load the workbooks not yet in the ledger. After the first run, this is a no-op if there are none."""
        run_number = len(self.runs()) + 1
        pending_df = files_df.filter(classify_file_for_load() == "accepted").withColumn(
            "file_name", base_name(F.col("path"))
        )
        if run_number > 1:
            # The ledger grows, but new file names are few. Joining on those avoids shuffling the file contents.
            new_names_df = materialize(
                pending_df.select("file_name").join(
                    self._ledger.read(), "file_name", "left_anti"
                )
            )
            if new_names_df.isEmpty():
                return
            pending_df = pending_df.join(
                broadcast_if_small(new_names_df), "file_name", "left_semi"
            )

        records_df = materialize(stage_records(pending_df), "kind")
        sales_df = clean_full(select_staged_rows(records_df), patches_df).select(
            *LINEAGE_COLUMNS, *FULL_COLUMNS
        )
        store(sales_df, self._sales_folder(run_number))
        outcomes_df = get_file_outcomes(records_df).withColumn(
            "run_number", F.lit(run_number)
        )
        store(
            outcomes_df.filter(F.col("outcome") != "loaded"),
            self._run.path(f"quarantine/workbooks/run-{run_number}"),
        )
        self._ledger.append(str(run_number), outcomes_df)

    def sales(self) -> DataFrame:
        """Return the cleaned sales of all committed runs, with their source file and row index."""
        folders = [self._sales_folder(run_number) for run_number in self.runs()]
        return read_folders(
            self._run.spark, folders, f"file_name string, row_idx int, {FULL_SCHEMA}"
        )

    def account(self) -> DataFrame:
        """Return one row per processed file, with its run number, outcome, sale count and total price."""
        aggregates = F.count("*").alias("sale_count"), F.sum("sale_price").alias(
            "total_price"
        )
        file_totals_df = self.sales().groupBy("file_name").agg(*aggregates)
        return (
            self._ledger.read()
            .join(file_totals_df, "file_name", "left")
            .fillna({"sale_count": 0})
        )

    def _sales_folder(self, run_number: int) -> str:
        return self._run.path(f"prod/loaded_sales/run-{run_number}")


def run_annual_load(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    live: bool = False,
    pages: Sequence[str] = (),
    transport: Transport | None = None,
) -> DataFrame:
    """Rebuild the full sales dataset from the publisher's annual pages.

    Downloads and stages the workbooks, cleans them with the full profile, overwrites ``prod/sales`` and returns its
    records. Broken links and invalid workbooks are reported and skipped. ``live`` uses the network instead of the
    recorded responses. Passing URLs in ``pages`` does the same, and does not require ``data_dir``.
    """
    run = Run(spark, "run_annual_load", root)
    workbooks_df = harvest_annual(
        run, open_site(run, data_dir, live, transport, pages)
    ).read()
    return publish_full_sales(
        run, stage_with_headers(run, workbooks_df), read_patches(spark, data_dir)
    )


def run_market_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    live: bool = False,
    price_floor: float = PRICE_FLOOR,
) -> DataFrame:
    """Rebuild the yearly market sales partitions from the annual and rolling pages.

    Preamble rows are skipped according to ``layout_manifest``, so files missing from it are reported and excluded.
    Overwrites ``prod/sales_by_year`` and returns the records of those CSVs.
    """
    run = Run(spark, "run_market_load", root)
    workbooks_df = harvest_market(run, open_site(run, data_dir, live)).read()

    sheets_df = decode_sheets(run, workbooks_df).withColumn(
        "file_name", base_name(F.col("path"))
    )
    staged_df = materialize(
        stage_with_manifest(
            run, sheets_df, read_table(spark, data_dir, "layout_manifest")
        )
    )

    report_market_cleaning(run, staged_df, price_floor)
    return write_by_year(
        run,
        clean_market(
            staged_df, read_table(spark, data_dir, "address_patches"), price_floor
        ),
    )


def run_raw_zone_load(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    folder: str | None = None,
    harvest: str | None = None,
) -> DataFrame:
    """Stage, clean and publish previously downloaded workbooks, so the cleaning rules can be rerun offline.

    Reads from the ``workbook_files`` table, a ``folder`` of individual files, or a ``harvest`` zone under the root,
    such as ``annual``.
    """
    run = Run(spark, "run_raw_zone_load", root)
    staged_df = stage_with_headers(run, read_raw_files(run, data_dir, folder, harvest))
    return publish_full_sales(run, staged_df, read_patches(spark, data_dir))


def resume_raw_zone_load(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    first_run_before: str = "2023-04-01",
    harvest: str | None = None,
) -> DataFrame:
    """Load the raw zone in two incremental runs that share only persisted state, loading each workbook exactly once.

    The first run sees only files modified before ``first_run_before``. Returns one row per workbook with its run
    number, outcome, sale count and total price. Set ``harvest`` to load the files of that zone under the root.
    """
    run = Run(spark, "resume_raw_zone_load", root)
    files_df = read_raw_files(run, data_dir, harvest=harvest)
    patches_df = read_patches(spark, data_dir)
    first_batch_df = files_df.filter(
        F.col("modified_at") < F.lit(first_run_before).cast("timestamp_ntz")
    )
    ResumableLoad(run).load(first_batch_df, patches_df)

    resumed_load = ResumableLoad(run)
    resumed_load.load(files_df, patches_df)
    return resumed_load.account()
