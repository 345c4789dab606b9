"""Jobs that infer corrections from the data, as an alternative to manual patches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import (
    missing_to_null,
    remove_commas,
    collapse_whitespace,
    upper_ascii,
)
from lotledger.functions.values import NUMBER_PATTERN, parse_as
from lotledger.operators.cleaning import cast_columns, drop_incomplete_rows, keep_rows
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.ranking import most_frequent_per_group
from lotledger.operators.snapshots import get_keyed_sales
from lotledger.operators.spelling import find_preferred_spellings
from lotledger.schema import BLOCK, SALE_KEY, TYPED_FIELDS
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize

# Group 1 captures the number. The amount pattern applies to every numeric field, and two fields also have their own.
_AMOUNT_PATTERN = r"\$? *((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?)"
_RECOVERY_PATTERNS = {
    "zip_code": r"([0-9]{5})-[0-9]{4}",
    "year_built": r"(?i)c(?:a|irca)?\.? ?([0-9]{4})",
}

_NUMERIC_FIELDS = [name for name in TYPED_FIELDS if name != "sale_date"]


def impute_zip_codes(raw: DataFrame) -> DataFrame:
    """Impute null or non-positive ZIP codes with the block's most frequent ``zip_code``. ``votes`` is its count."""
    sales = materialize(
        _select_sales_with_block(raw).select(
            "row_id", *BLOCK, F.col("zip_code").alias("own_code")
        )
    )
    zip_counts = sales.filter(F.col("own_code") > 0).groupBy(*BLOCK, "own_code").count()
    block_modes = most_frequent_per_group(zip_counts, BLOCK, "own_code").toDF(
        *BLOCK, "zip_code", "votes"
    )
    sales_without_zip = sales.filter(F.zeroifnull("own_code") <= 0)
    imputed = skew_aware_join(
        sales_without_zip, materialize(block_modes), BLOCK, "left", spread_by=["row_id"]
    )
    return imputed.select("row_id", "zip_code", F.zeroifnull("votes").alias("votes"))


def find_address_variants(raw: DataFrame, max_distance: int = 4) -> DataFrame:
    """Find street addresses that have a more frequent spelling with the same block and house number."""
    street = F.rtrim(
        F.substring_index(missing_to_null(F.col("address")), ",", 1)
    ).alias("street")
    street_counts = _select_sales_with_block(raw).groupBy(*BLOCK, street).count()
    normalized = street_counts.withColumn(
        "spelling", upper_ascii(collapse_whitespace(F.col("street")))
    )
    spelling_counts = (
        keep_rows(normalized, F.col("spelling") != "")
        .groupBy(*BLOCK, "spelling")
        .agg(F.sum("count").alias("sale_count"))
        .withColumn("house_number", F.substring_index("spelling", " ", 1))
    )
    variants = find_preferred_spellings(
        spelling_counts, [*BLOCK, "house_number"], max_distance
    )
    return variants.select(*BLOCK, "spelling", "preferred", "distance", "sale_count")


def find_recoverable_cells(raw: DataFrame) -> DataFrame:
    """Return unparseable cells such as ``$450,000`` or ``c.1920``, each with a parseable ``proposed_value``."""
    field = F.col("field")
    raw_value = F.col("raw_value")
    proposed = F.col("proposed_value")

    def extract_number(pattern: str) -> Column:
        return F.nullif(
            F.regexp_extract(raw_value, rf"^\s*{pattern}\s*\z", 1), F.lit("")
        )

    field_matches = [
        F.when(field == name, extract_number(pattern))
        for name, pattern in _RECOVERY_PATTERNS.items()
    ]
    type_checks = [
        F.when(field == name, F.isnotnull(parse_as(proposed, TYPED_FIELDS[name])))
        for name in _NUMERIC_FIELDS
    ]
    return (
        raw.unpivot("row_id", _NUMERIC_FIELDS, "field", "raw_value")
        .transform(keep_rows, ~raw_value.rlike(NUMBER_PATTERN))
        .withColumn(
            "proposed_value",
            remove_commas(F.coalesce(*field_matches, extract_number(_AMOUNT_PATTERN))),
        )
        .transform(keep_rows, F.coalesce(*type_checks))
    )


def find_duplicate_sales(raw: DataFrame) -> DataFrame:
    """Find duplicate sales by sale key and price, ignoring formatting differences."""
    return (
        get_keyed_sales(raw)
        .groupBy(*SALE_KEY, "sale_price")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            (F.min("source_file") < F.max("source_file")).alias("spans_files"),
        )
        .filter(F.col("copies") > 1)
    )


def fill_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ZIP codes with the most frequent code among sales on the same block.

    Returns one row per sale that has a block but no code. The imputed code is null if the block has no known codes.
    """
    return impute_zip_codes(read_table(spark, data_dir, "sales_raw"))


def match_address_variants(
    spark: SparkSession, data_dir: str, max_distance: int = 4
) -> DataFrame:
    """Fuzzy-match misspelled and abbreviated street addresses to their preferred spelling.

    Returns one row per block and spelling within ``max_distance`` edits of a more frequent one with the same house
    number.
    """
    return find_address_variants(read_table(spark, data_dir, "sales_raw"), max_distance)


def recover_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for cells that fail to cast only because of formatting, such as a currency sign or commas."""
    return find_recoverable_cells(read_table(spark, data_dir, "sales_raw"))


def find_refiled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were filed more than once, including those whose rows differ in padding or number format."""
    return find_duplicate_sales(read_table(spark, data_dir, "sales_raw"))


def _select_sales_with_block(raw: DataFrame) -> DataFrame:
    return drop_incomplete_rows(cast_columns(raw), BLOCK)
