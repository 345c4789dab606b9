"""Incremental sync of cleaned sales with the publisher's site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.paths import base_name
from lotledger.operators.profiles import build_address_rules, clean_full
from lotledger.operators.profiling import multiset_digest
from lotledger.operators.sheets import LINEAGE_COLUMNS
from lotledger.plans.harvest import harvest_annual, build_listing_pages, crawl_site
from lotledger.plans.staging import (
    get_file_outcomes,
    report_files,
    stage_records,
    select_staged_rows,
)
from lotledger.reports import Run
from lotledger.schema import FULL_COLUMNS, FULL_SCHEMA
from lotledger.sources.stores import IndexedTable
from lotledger.sources.tables import read_patches, read_table
from lotledger.sources.transport import Transport, live_transport, recorded_transport
from lotledger.sources.workbooks import get_harvest_zone, classify_file_for_load
from lotledger.workspace import materialize

_FILE_VERSION_KEYS = ["file_name", "sha256", "patches_digest"]


def synced_sales(run: Run) -> IndexedTable:
    """Return the table of cleaned sales from harvested workbooks. Its index tracks the loaded version of each file."""
    index_schema = "file_name string, sha256 string, patches_digest string, outcome string, header_idx int, problem string"
    row_schema = f"file_name string, row_idx int, {FULL_SCHEMA}"
    return IndexedTable(
        run.spark,
        run.path("prod/synced_sales"),
        row_schema,
        index_schema,
        ["file_name"],
    )


def load_harvested(run: Run, patches: DataFrame | None = None) -> DataFrame:
    """Sync the stored sales with the annual workbooks already harvested under the root, and return the sales.

    Nothing is downloaded, and only new or modified workbooks are decoded. Their previous rows are removed even if the
    new version is unreadable. Changing ``patches`` forces a full reload. If nothing changed, no sales are written.
    """
    zone = get_harvest_zone(run, "annual")
    sales = synced_sales(run)
    rules = build_address_rules(run.spark, patches)
    [patches_digest] = rules.agg(multiset_digest(*map(F.col, rules.columns))).first()
    version_columns = {
        "file_name": base_name(F.col("path")),
        "patches_digest": F.lit(patches_digest),
    }
    source_files = (
        zone.index()
        .filter(classify_file_for_load() == "accepted")
        .withColumns(version_columns)
    )
    loaded_files = sales.index()

    pending_files = materialize(
        source_files.join(loaded_files, _FILE_VERSION_KEYS, "left_anti")
    )
    reload_count = pending_files.count()
    if (
        reload_count
        or not sales.step_count()
        or not loaded_files.join(source_files, "file_name", "left_anti").isEmpty()
    ):
        records = materialize(stage_records(zone.read(pending_files)), "kind")
        sales.add(
            clean_full(select_staged_rows(records), patches).select(
                *LINEAGE_COLUMNS, *FULL_COLUMNS
            )
        )
        new_entries = pending_files.select(
            *_FILE_VERSION_KEYS, F.lit(sales.step_count() + 1).alias("run_number")
        )
        unchanged_entries = loaded_files.join(
            source_files, _FILE_VERSION_KEYS, "left_semi"
        )
        sales.switch(
            new_entries.join(get_file_outcomes(records), "file_name").unionByName(
                unchanged_entries
            )
        )

    run.report(reloaded_files=reload_count)
    report_files(run, sales.index().drop("sha256", "patches_digest"), zone.index())
    return sales.read().select(*LINEAGE_COLUMNS, "run_number", *FULL_COLUMNS)


def sync_sales(
    spark: SparkSession,
    pages: Sequence[str] | DataFrame,
    root: str,
    patches: DataFrame | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Crawl the annual ``pages``, download the linked files under ``root`` and update the cleaned sales there.

    ``pages`` holds URLs or ``(page_id, url, page_kind)`` rows. Safe to rerun: a file that fails to download keeps its
    previous version, and an interrupted run is completed by the next one.
    """
    run = Run(spark, "sync_sales_with_site", root)
    pages_df = (
        pages
        if isinstance(pages, DataFrame)
        else build_listing_pages(spark, pages, "annual")
    )
    harvest_annual(
        run,
        crawl_site(
            run,
            pages_df.filter(F.col("page_kind") == "annual"),
            transport or live_transport(),
        ),
    )
    return load_harvested(run, patches)


def sync_sales_with_site(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    pages: Sequence[str] = (),
    first_visit_before: str = "2023-04-01",
) -> DataFrame:
    """Sync the cleaned sales with the publisher's site, loading only new and modified workbooks.

    If annual ``pages`` URLs are given, crawls the live site once. Otherwise replays all ``site_responses``; a new root
    is first initialized from those fetched before ``first_visit_before``. Returns every sale with its file name, row
    index and the number of the run that loaded it.
    """
    run = Run(spark, "sync_sales_with_site", root)
    patches = read_patches(spark, data_dir)
    if pages:
        return sync_sales(spark, pages, run.root, patches)
    pages_df = read_table(spark, data_dir, "listing_pages")
    responses = read_table(spark, data_dir, "site_responses")
    if not get_harvest_zone(run, "annual").step_count():
        initial_responses = responses.filter(
            F.col("fetched_at") < F.lit(first_visit_before).cast("timestamp_ntz")
        )
        sync_sales(
            spark, pages_df, run.root, patches, recorded_transport(initial_responses)
        )
    elif not synced_sales(run).step_count():
        load_harvested(run, patches)
    return sync_sales(spark, pages_df, run.root, patches, recorded_transport(responses))
