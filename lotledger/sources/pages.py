"""Extract workbook links from the HTML tables on listing pages."""

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.paths import to_absolute_url
from lotledger.operators.sizing import ensure_min_parallelism

# Base URL for resolving the publisher's relative links.
PUBLISHER_HOST = "https://deeds.example"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TableLinkParser(HTMLParser):
    """Collects anchor ``href`` values per table. Links in nested tables are added to every enclosing table."""

    def __init__(self):
        super().__init__()
        self.tables: list[list[str]] = []
        self._open_tables: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self._open_tables.append(self.tables[-1])
        elif tag == "a" and (
            href := next((value for name, value in attrs if name == "href"), None)
        ):
            for table_links in self._open_tables:
                table_links.append(href)

    def handle_endtag(self, tag):
        if tag == "table" and self._open_tables:
            self._open_tables.pop()


def _parse_links_by_table(pages: pa.Array) -> pa.Array:
    tables_per_page = []
    for html in pages:
        parser = _TableLinkParser()
        parser.feed(html.as_py() or "")
        parser.close()
        tables_per_page.append(parser.tables)
    return pa.array(tables_per_page, pa.list_(pa.list_(pa.string())))


def parse_table_links(
    pages: DataFrame, host: Column | str = PUBLISHER_HOST, href_substring: str = ".xls"
) -> DataFrame:
    """Return one row per table in ``html`` and descendant anchor whose ``href`` contains ``href_substring``.

    ``table_idx`` indexes a page's tables and ``link_idx`` a table's matching anchors, both zero-based in document
    order. ``url`` is the link resolved against ``host``. The ``page_id`` and ``page_kind`` columns are preserved.
    """
    links_by_table = F.arrow_udf(_parse_links_by_table, "array<array<string>>")("html")
    hrefs = F.filter("anchors", lambda href: href.contains(href_substring))
    return (
        ensure_min_parallelism(pages, for_python=True)
        .select("*", F.posexplode(links_by_table).alias("table_idx", "anchors"))
        .select("*", F.posexplode(hrefs).alias("link_idx", "href"))
        .select(
            "page_id",
            "page_kind",
            "table_idx",
            "link_idx",
            "href",
            to_absolute_url(F.col("href"), host).alias("url"),
        )
    )
