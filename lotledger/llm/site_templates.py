"""Extract the main text of web pages by removing site template boilerplate."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.arrays import text_slices
from lotledger.llm.inputs import sanitize_text, repartition_small_scan
from lotledger.llm.page_outline import outline_page
from lotledger.operators.joins import skew_aware_join
from lotledger.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

_OUTLINE_SCHEMA = """
    page_id long, url string, host string, blocks array<string>, in_article array<boolean>, story long,
    subtrees array<struct<hash: long, first: int, end: int, in_story: boolean>>
"""


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree to classify it as template."""

    pages: int
    share: float


# Main content can legitimately repeat, so a subtree inside it counts as template only if it is on nearly every page.
AROUND_CONTENT_THRESHOLD = TemplateThreshold(pages=3, share=0.01)
WITHIN_CONTENT_THRESHOLD = TemplateThreshold(pages=5, share=0.8)


def extract_main_text(
    pages: DataFrame,
    around_threshold: TemplateThreshold = AROUND_CONTENT_THRESHOLD,
    within_threshold: TemplateThreshold = WITHIN_CONTENT_THRESHOLD,
    trust_markup: bool = True,
) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_chars``.

    DOM subtrees are hashed and counted per host, with pages deduplicated by main content. A subtree is removed if it
    meets ``around_threshold`` (outside the main content) or ``within_threshold`` (inside it), and ``template_chars``
    counts the characters removed this way. Frequency alone can't detect rotating ads, user comments or the menus of a
    single-page host, so ``trust_markup`` also removes blocks that tags, roles and class names mark as non-article.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Null or empty HTML yields empty text. Pages without a host have no template. Duplicate rows are preserved, other
    columns are ignored, and empty input yields an empty result.
    """
    outlines_df = materialize(outline_pages(pages), compression="zstd")
    templates_df = materialize(
        detect_site_templates(outlines_df, around_threshold, within_threshold)
    )
    page_templates = {
        name: F.array_intersect(name, "subtrees.hash") for name in ("around", "within")
    }
    joined_df = skew_aware_join(
        outlines_df, templates_df, ["host"], "left", ["page_id", "url"]
    ).withColumns(page_templates)

    def is_template(subtree):
        return F.array_contains(
            F.when(subtree.in_story, F.col("within")).otherwise(F.col("around")),
            subtree["hash"],
        )

    def get_block_indices(subtree):
        return F.sequence(subtree["first"], subtree.end - 1)

    template_indices = F.array_distinct(
        F.flatten(F.transform(F.filter("subtrees", is_template), get_block_indices))
    )
    remaining_indices = F.array_except(F.transform("blocks", lambda _, i: i), "deleted")
    content_indices = (
        F.filter(remaining_indices, lambda i: F.col("in_article")[i])
        if trust_markup
        else remaining_indices
    )
    text = F.array_join(
        F.transform(content_indices, lambda i: F.col("blocks")[i]), "\n\n"
    )
    template_chars = F.aggregate(
        "deleted", F.lit(0), lambda acc, i: acc + F.length(F.col("blocks")[i])
    )
    text_df = joined_df.withColumn("deleted", template_indices).withColumns(
        {"text": text, "template_chars": template_chars}
    )
    return text_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "bigint(template_chars)",
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and return its ``page_id``, ``url`` and ``host`` along with the ``outline_page`` columns."""
    schema = to_arrow_schema(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["html"]):
                rows = [
                    page | outline_page(page["html"])
                    for page in batch[row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    url = F.make_valid_utf8("url")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    typed_df = pages.select(
        F.col("page_id").cast("long"), url, host, sanitize_text("html")
    )
    return repartition_small_scan(
        typed_df.toDF("page_id", "url", "host", "html")
    ).mapInArrow(parse_batches, _OUTLINE_SCHEMA)


def detect_site_templates(
    outlines_df: DataFrame,
    around_threshold: TemplateThreshold,
    within_threshold: TemplateThreshold,
) -> DataFrame:
    """Return the hashes of the template subtrees ``around`` and ``within`` the main content for each ``host``.

    Each list is bounded by the average subtrees per page divided by the threshold's ``share``, regardless of host size.
    Counts are keyed by host and hash with map-side aggregation, so neither a large host nor its menu is a hot key.
    """
    # Append a null sentinel hash to every page. Its count is the host's number of distinct pages.
    hashes = F.explode(F.array_append("subtrees.hash", F.lit(None).cast("long"))).alias(
        "hash"
    )
    occurrences_df = (
        outlines_df.where(F.col("host").isNotNull())
        .select("host", "story", hashes)
        .distinct()
    )
    counts_df = (
        occurrences_df.groupBy("host", "hash")
        .count()
        .where(F.col("count") >= min(around_threshold.pages, within_threshold.pages))
    )
    counts_df = materialize(counts_df)
    hosts_df = materialize(
        counts_df.where(F.col("hash").isNull()).select(
            "host", F.col("count").alias("pages")
        )
    )

    meets_around, meets_within = (
        F.col("count") >= F.greatest(F.lit(rule.pages), rule.share * F.col("pages"))
        for rule in (around_threshold, within_threshold)
    )
    templates_df = skew_aware_join(
        counts_df.where(F.col("hash").isNotNull()), hosts_df, ["host"]
    ).where(meets_around | meets_within)
    return templates_df.groupBy("host").agg(
        F.collect_list(F.when(meets_around, F.col("hash"))).alias("around"),
        F.collect_list(F.when(meets_within, F.col("hash"))).alias("within"),
    )
