"""Operators on decoded sheets, represented as unordered ``(file_name, row_idx, cells)`` rows.

Per-file metadata, such as the header row, is aggregated and then joined back. A file's rows are never collected into
a single task, regardless of file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import strip_whitespace
from lotledger.operators.cleaning import normalize_null_tokens
from lotledger.operators.joins import skew_aware_join
from lotledger.rules import HEADER_MARKER
from lotledger.schema import FIELDS
from lotledger.workspace import materialize

LINEAGE_COLUMNS = ("file_name", "row_idx")


def locate_headers(
    sheets: DataFrame, marker: str = HEADER_MARKER, exact: bool = False
) -> DataFrame:
    """Return one row per file with its header row index in ``header_idx`` and normalized column names in ``header``.

    The header is the first row whose first cell contains ``marker``, so a title row can be a false match. With
    ``exact``, the cell must equal the marker after trimming whitespace. Both columns are null if no row matches.
    """
    first_cell = F.get("cells", 0)
    matches_marker = (
        strip_whitespace(first_cell) == marker if exact else first_cell.contains(marker)
    )
    header_idx = F.when(matches_marker, F.col("row_idx"))
    return sheets.groupBy("file_name").agg(
        F.min(header_idx).alias("header_idx"),
        F.transform(
            F.min_by(F.when(matches_marker, F.col("cells")), header_idx),
            _normalize_column_name,
        ).alias("header"),
    )


def strip_preamble(sheets: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the rows after each file's ``header_idx``, joined with ``headers``. Files without a header are dropped."""
    return skew_aware_join(
        sheets, headers, ["file_name"], spread_by=["row_idx"]
    ).filter(F.col("row_idx") > F.col("header_idx"))


def skip_rows_by_layout(sheets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Drop each file's first ``skip_rows`` rows, as listed in the manifest, and the header row that follows.

    Files missing from the manifest produce no rows. A file that is listed twice produces duplicate rows.
    """
    return strip_preamble(
        sheets, manifest.select("file_name", F.col("skip_rows").alias("header_idx"))
    )


def apply_positional_schema(
    df: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Map the first 21 ``cells`` to named columns by position. Short rows are padded, and missing cells become null."""
    fields = [
        F.get("cells", position).alias(name) for position, name in enumerate(FIELDS)
    ]
    return normalize_null_tokens(df.select(*keep, *fields))


def align_by_header(sheets: DataFrame) -> DataFrame:
    """Return the rows after each header, reading every field from the leftmost column with a matching name.

    A field missing from the header falls back to its default position, unless another field's column occupies it.
    """

    def resolve_source_index(field: Column, position: Column) -> Column:
        header_position = F.array_position("header", field)
        is_occupied = F.coalesce(F.get("header", position).isin(*FIELDS), F.lit(False))
        return F.when(header_position > 0, header_position.cast("int") - 1).when(
            ~is_occupied, position
        )

    source_indices = F.transform(F.lit(list(FIELDS)), resolve_source_index).alias(
        "sources"
    )
    layouts = materialize(
        locate_headers(sheets).select("file_name", "header_idx", source_indices)
    )
    reordered_cells = F.transform("sources", lambda index: F.get("cells", index))
    return apply_positional_schema(
        strip_preamble(sheets, layouts).withColumn("cells", reordered_cells)
    )


def header_drift(sheets: DataFrame) -> DataFrame:
    """Return one row per file and position where the header differs from the expected field name."""
    pairs = F.arrays_zip(
        F.lit(list(FIELDS)).alias("expected"), F.col("header").alias("found")
    )
    expected = F.col("expected")
    found = F.col("found")
    drift = (
        F.when(found.isNull(), "lost")
        .when(expected.isNull(), "added")
        .when(found.isin(*FIELDS), "moved")
        .otherwise("renamed")
    )
    return (
        locate_headers(sheets)
        .select("file_name", F.posexplode(pairs).alias("position", "pair"))
        .select("file_name", "position", "pair.*")
        .filter(~expected.eqNullSafe(found))
        .withColumn("drift", drift)
    )


def audit_manifest(sheets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row per file with a ``verdict`` on whether the manifest's ``skip_rows`` matches the detected header."""
    manifest_summary = manifest.groupBy("file_name").agg(
        F.count("*").alias("listings"), F.min("skip_rows").alias("skip_rows")
    )
    entry_count = F.zeroifnull("listings")
    skip_rows = F.col("skip_rows")
    header_idx = F.col("header_idx")
    verdict = (
        F.when(entry_count == 0, "unlisted")
        .when(entry_count > 1, "repeated")
        .when(header_idx.isNull(), "no_header")
        .when(skip_rows < header_idx, "skips_too_few")
        .when(skip_rows > header_idx, "skips_too_many")
        .otherwise("ok")
    )
    return (
        locate_headers(sheets)
        .join(manifest_summary, "file_name", "left")
        .select(
            "file_name",
            entry_count.alias("listings"),
            skip_rows,
            header_idx,
            verdict.alias("verdict"),
        )
    )


def _normalize_column_name(cell: Column) -> Column:
    return F.translate(F.lower(strip_whitespace(cell)), " ", "_")
