"""Jobs that crawl listing pages and download the linked workbooks into the raw zone.

The raw zone stores file contents in Parquet, alongside an index of the current versions. This avoids creating
millions of small files, and tolerates URL base names that are not valid file names.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.paths import base_name, url_host
from lotledger.operators.cleaning import filter_contains
from lotledger.reports import Run
from lotledger.sources.pages import parse_table_links
from lotledger.sources.stores import IndexedTable
from lotledger.sources.tables import read_table
from lotledger.sources.transport import (
    Transport,
    fetch_urls,
    live_transport,
    recorded_transport,
)
from lotledger.sources.workbooks import RAW_FOLDER, ROLLING_FOLDER, get_harvest_zone
from lotledger.workspace import materialize

_FILE_METADATA_COLUMNS = ("path", "url", "size_bytes", "sha256")


class Site(NamedTuple):
    """The workbook links on a publisher's listing pages, and the transport used to download them."""

    links: DataFrame
    transport: Transport
    live: bool = False


def crawl_site(run: Run, pages: DataFrame, transport: Transport) -> Site:
    """Fetch the listing pages ``(page_id, url, page_kind)``, resolving relative links against each page's host."""
    responses_df = materialize(
        fetch_urls(pages.select("page_id", "url", "page_kind"), transport)
    )
    run.report_rows("failed_pages", _select_failed_downloads(responses_df))
    html = F.make_valid_utf8(F.col("content").cast("string"))
    html_df = responses_df.filter(F.col("outcome") == "ok").withColumn("html", html)
    return Site(
        materialize(parse_table_links(html_df, host=url_host(F.col("url")))),
        transport,
        live=True,
    )


def build_listing_pages(
    spark: SparkSession, urls: Sequence[str] | str, page_kind: str
) -> DataFrame:
    """Build a DataFrame of listing pages of one kind (``annual`` or ``rolling``), numbered in ``urls`` order."""
    url_array = F.lit([urls] if isinstance(urls, str) else list(urls)).cast(
        "array<string>"
    )
    pages = spark.range(1, numPartitions=1).select(
        F.posexplode(url_array).alias("page_id", "url")
    )
    return pages.select(
        F.col("page_id").cast("bigint"), "url", F.lit(page_kind).alias("page_kind")
    )


def open_site(
    run: Run,
    data_dir: str | None,
    live: bool = False,
    transport: Transport | None = None,
    urls: Sequence[str] = (),
    page_kind: str = "annual",
) -> Site:
    """Build a ``Site`` from the pages recorded in ``data_dir``, or by crawling them if ``live`` is set.

    If ``urls`` are given, they are crawled live as ``page_kind`` pages and ``data_dir`` is not required.
    """
    pages = (
        build_listing_pages(run.spark, urls, page_kind)
        if urls
        else read_table(run.spark, data_dir, "listing_pages")
    )
    if live or urls:
        return crawl_site(run, pages, transport or live_transport())
    return Site(
        parse_table_links(pages),
        transport
        or recorded_transport(read_table(run.spark, data_dir, "http_responses")),
    )


def select_annual_links(links_df: DataFrame, skip_tables: int = 1) -> DataFrame:
    """Select the links on annual pages, skipping the leading tables, which hold summaries rather than sales."""
    return links_df.filter(_is_annual(skip_tables))


def select_rolling_links(links_df: DataFrame) -> DataFrame:
    """Select the ``.xlsx`` links in the first table of each rolling page, which are the 12-month extracts."""
    return filter_contains(
        links_df.filter((F.col("page_kind") == "rolling") & (F.col("table_idx") == 0)),
        "href",
        ".xlsx",
    )


def select_market_links(links_df: DataFrame, skip_tables: int = 1) -> DataFrame:
    """Select the annual links and all links on rolling pages."""
    return links_df.filter(_is_annual(skip_tables) | (F.col("page_kind") == "rolling"))


def land_files(
    run: Run, site: Site, links_df: DataFrame, name: str, folder: str = RAW_FOLDER
) -> IndexedTable:
    """Fetch each distinct URL in ``links_df`` once, and store the successful downloads in the zone ``raw/<name>``.

    A file's path is ``folder`` plus its URL's base name. On a name collision, the last successful link wins, so a
    failed download never overwrites a file. Failed URLs are reported with their status or error. A live site may be
    temporarily unavailable, so in live mode files from previous runs are retained unless a new download replaces them.

    Content is written once, and skipped if the zone already has the same content from the same URL. The index is
    committed last, so a failed run leaves the zone unchanged.
    """
    zone = get_harvest_zone(run, name)
    old_index_df = zone.index()
    link_order = F.struct(
        (F.col("page_kind") == "rolling").alias("rolling"),
        "page_id",
        "table_idx",
        "link_idx",
    )
    urls_df = links_df.groupBy("url").agg(F.max(link_order).alias("link_order"))
    urls_df = urls_df.join(
        old_index_df.select("url", F.struct("*").alias("stored")), "url", "left"
    )

    is_success = F.col("outcome") == "ok"
    is_new = is_success & ~F.col("sha256").eqNullSafe(F.col("stored.sha256"))
    path = F.concat(F.lit(f"{folder}/"), base_name(F.col("url")))
    downloads_df = zone.add(
        fetch_urls(urls_df, site.transport)
        .withColumns(
            {"sha256": F.sha2("content", 256), "modified_at": F.localtimestamp()}
        )
        .withColumns(
            {"path": F.when(is_new, path), "content": F.when(is_new, F.col("content"))}
        )
    )
    run.report_rows(f"failed_{name}_urls", _select_failed_downloads(downloads_df))

    entry = F.when(is_new, F.struct(*old_index_df.columns)).otherwise(F.col("stored"))
    index_df = (
        downloads_df.filter(is_success)
        .groupBy(path)
        .agg(F.max_by(entry, "link_order").alias("entry"))
        .select("entry.*")
    )
    zone.switch(
        index_df.unionByName(old_index_df.join(index_df, "path", "left_anti"))
        if site.live
        else index_df
    )
    return zone


def harvest_annual(run: Run, site: Site, skip_tables: int = 1) -> IndexedTable:
    """Download the annual workbooks into the zone ``raw/annual``."""
    return land_files(run, site, select_annual_links(site.links, skip_tables), "annual")


def harvest_rolling(run: Run, site: Site) -> IndexedTable:
    """Land the 12-month workbooks in the zone ``raw/rolling_sales``."""
    return land_files(
        run, site, select_rolling_links(site.links), "rolling_sales", ROLLING_FOLDER
    )


def harvest_market(run: Run, site: Site) -> IndexedTable:
    """Download the annual workbooks and all rolling workbooks into the zone ``raw/market``."""
    return land_files(run, site, select_market_links(site.links), "market")


def extract_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all spreadsheet links from the HTML tables of the listing pages.

    Returns one row per link and enclosing table, with its position and absolute URL. Links in comments and scripts
    are ignored.
    """
    return parse_table_links(read_table(spark, data_dir, "listing_pages")).drop(
        "page_kind"
    )


def fetch_linked_urls(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Check the health of the publisher's links by downloading each one.

    Returns one row per distinct URL, with its link count and an ``outcome`` of ``ok``, ``http_error``,
    ``transport_error`` or ``unanswered``.
    """
    site = open_site(Run(spark, "fetch_linked_urls"), data_dir, transport=transport)
    responses_df = fetch_urls(
        site.links.groupBy("url").agg(F.count("*").alias("link_count")), site.transport
    )
    return materialize(
        responses_df.select(
            "url", "link_count", "status", "error", "size_bytes", "outcome"
        )
    )


def harvest_annual_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    live: bool = False,
    skip_tables: int = 1,
    pages: Sequence[str] = (),
    transport: Transport | None = None,
) -> DataFrame:
    """Download the annual workbooks into the raw zone.

    The first ``skip_tables`` tables of each page are skipped. If ``pages`` is given, those URLs are crawled and
    ``data_dir`` is not required. Returns the path, source URL, size and SHA-256 of each stored file.
    """
    run = Run(spark, "harvest_annual_workbooks", root)
    site = open_site(run, data_dir, live, transport, pages, "annual")
    return (
        harvest_annual(run, site, skip_tables).index().select(*_FILE_METADATA_COLUMNS)
    )


def harvest_rolling_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    live: bool = False,
    pages: Sequence[str] = (),
    transport: Transport | None = None,
) -> DataFrame:
    """Fill ``raw/rolling_sales`` with the current 12-month extracts.

    Given the URLs of ``pages``, it visits those and needs no data folder. Returns the path, source URL, size and
    SHA-256 of each stored file.
    """
    run = Run(spark, "harvest_rolling_workbooks", root)
    site = open_site(run, data_dir, live, transport, pages, "rolling")
    return harvest_rolling(run, site).index().select(*_FILE_METADATA_COLUMNS)


def harvest_live_site(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Crawl the publisher's live pages and store all linked annual and rolling workbooks.

    Only the URLs of ``listing_pages`` are used. Returns the path, source URL, size and SHA-256 of each stored file.
    """
    run = Run(spark, "harvest_live_site", root)
    site = open_site(run, data_dir, live=True, transport=transport)
    return (
        harvest_annual(run, site)
        .index()
        .union(harvest_rolling(run, site).index())
        .select(*_FILE_METADATA_COLUMNS)
    )


def _select_failed_downloads(downloads_df: DataFrame) -> DataFrame:
    return downloads_df.filter(F.col("outcome") != "ok").select(
        "url", "outcome", "status", "error"
    )


def _is_annual(skip_tables: int) -> Column:
    return (F.col("page_kind") == "annual") & (F.col("table_idx") >= skip_tables)
