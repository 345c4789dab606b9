"""Jobs that clean raw sales, using either a complete cleaning profile or a single rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import (
    canonicalize_category,
    missing_to_null,
    strip_trailing_whitespace,
)
from lotledger.functions.values import is_parse_failure, parse_sale_field
from lotledger.operators.cleaning import (
    cast_columns,
    deduplicate_with_counts,
    drop_incomplete_rows,
    move_apartments,
    normalize_null_tokens,
    patch_by_key,
)
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.profiles import build_address_rules, clean_full, clean_market
from lotledger.operators.sizing import ensure_min_parallelism
from lotledger.operators.updates import merge_updates_by_key, apply_updates
from lotledger.reports import Run, observe_metrics
from lotledger.rules import MARKET_DEFAULTS, PRICE_FLOOR
from lotledger.schema import FULL_COLUMNS, MARKET_COLUMNS, TYPED_FIELDS
from lotledger.sources.csv_files import read_csv, write_csv
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize, store


def publish_full_sales(run: Run, raw_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Clean ``raw_df`` with the full profile, overwrite the ``prod/sales`` CSV dataset, and read it back."""
    return _publish(
        run,
        clean_full(
            ensure_min_parallelism(raw_df), patches_df, count_bad_as="bad_cells"
        ),
        raw_df,
    )


def compute_cleaning_metrics(
    raw_df: DataFrame, price_floor: float = PRICE_FLOOR
) -> DataFrame:
    """Return one row of before/after metrics: row counts for the price floor, distinct counts for the text rules.

    Sales are pre-aggregated by category and neighborhood, so the text rules run only on the distinct pairs.
    """
    price = parse_sale_field("sale_price")
    grouped_df = (
        raw_df.withColumn("price", price)
        .groupBy(
            "building_class_category",
            "neighborhood",
            (F.col("price") >= price_floor).alias("kept"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_parse_failure(F.ltrim("sale_price"), F.col("price"))).alias(
                "bad"
            ),
        )
    )
    meets_floor = F.col("kept")
    full_category = missing_to_null(F.col("building_class_category"))
    default_category = F.lit(MARKET_DEFAULTS["building_class_category"])
    category = F.when(
        meets_floor,
        F.coalesce(
            missing_to_null(F.ltrim("building_class_category")), default_category
        ),
    )
    neighborhood = F.when(meets_floor, missing_to_null(F.ltrim("neighborhood")))
    metrics = {
        "rows_before_floor": F.zeroifnull(F.sum("rows")),
        "rows_after_floor": F.zeroifnull(F.sum(F.when(meets_floor, F.col("rows")))),
        "rows_with_malformed_price": F.zeroifnull(F.sum("bad")),
        "full_categories_before": F.count_distinct(full_category),
        "full_categories_after": F.count_distinct(canonicalize_category(full_category)),
        "categories_before": F.count_distinct(category),
        "categories_after": F.count_distinct(canonicalize_category(category)),
        "neighborhoods_before": F.count_distinct(neighborhood),
        "neighborhoods_after": F.count_distinct(
            strip_trailing_whitespace(neighborhood)
        ),
    }
    return grouped_df.agg(*[expr.alias(name) for name, expr in metrics.items()])


def report_market_cleaning(
    run: Run, raw_df: DataFrame, price_floor: float = PRICE_FLOOR
) -> None:
    """Add the market profile's cleaning metrics for ``raw_df`` to the run report."""
    metrics = (
        compute_cleaning_metrics(raw_df, price_floor)
        .drop("full_categories_before", "full_categories_after")
        .first()
    )
    column_counts = dict.fromkeys(
        ["columns_before_floor", "columns_after_floor"], len(FULL_COLUMNS)
    )
    run.report(**metrics.asDict(), **column_counts, columns=len(MARKET_COLUMNS))


def load_market_sales(
    spark: SparkSession, data_dir: str, price_floor: float = PRICE_FLOOR
) -> DataFrame:
    """Clean the raw sales with the market profile, without writing or reporting anything."""
    raw_df = read_table(spark, data_dir, "sales_raw")
    patches_df = read_table(spark, data_dir, "address_patches")
    return clean_market(raw_df.drop("source_file"), patches_df, price_floor)


def clean_sales_full(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean ``sales_raw`` with the full profile and publish it to ``prod/sales``.

    Returns the cleaned sales with their ``row_id``, which the CSV omits. The cleaned data is materialized once and
    reused for the CSV, the report and the result.
    """
    raw_df = read_table(spark, data_dir, "sales_raw")
    patches_df = read_table(spark, data_dir, "address_patches")
    input_df = raw_df.drop("source_file").withColumn(
        "written_category", F.col("building_class_category")
    )
    cleaned_df = materialize(
        clean_full(
            ensure_min_parallelism(input_df), patches_df, count_bad_as="bad_cells"
        )
    )
    raw_categories_df = cleaned_df.select(
        F.col("written_category").alias("building_class_category")
    )
    _publish(Run(spark, "clean_sales_full", root), cleaned_df, raw_categories_df)
    return cleaned_df.select("row_id", *FULL_COLUMNS)


def clean_sales_market(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    price_floor: float = PRICE_FLOOR,
) -> DataFrame:
    """Clean ``sales_raw`` with the market profile, and report metrics for the price floor and the text rules.

    Returns every sale at or above the floor, regardless of date.
    """
    sales_df = load_market_sales(spark, data_dir, price_floor)
    run = Run(spark, "clean_sales_market", root)
    report_market_cleaning(run, read_table(spark, data_dir, "sales_raw"), price_floor)
    return sales_df.select("row_id", *MARKET_COLUMNS)


def cast_sale_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the numeric and date columns of the raw sales to their target types.

    Malformed, infinite or overflowing values become null. With ``strict``, they fail the job with a descriptive error
    instead.
    """
    return cast_columns(read_table(spark, data_dir, "sales_raw"), strict=strict).select(
        "row_id", *TYPED_FIELDS
    )


def canonicalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw building category to its canonical label.

    Returns one row per distinct raw value, with its label and row count.
    """
    raw_category = missing_to_null(F.col("building_class_category")).alias(
        "raw_category"
    )
    counts_df = (
        read_table(spark, data_dir, "sales_raw")
        .groupBy(raw_category)
        .agg(F.count("*").alias("sale_count"))
    )
    category = canonicalize_category(F.col("raw_category")).alias("category")
    return drop_incomplete_rows(counts_df, ["raw_category"]).select(
        "raw_category", category, "sale_count"
    )


def patch_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual patches to ``year_built`` and ``zip_code``.

    Returns one row per raw row. Patches require an exact match on the full address, and ``patched`` flags the matches.
    """
    rules_df = build_address_rules(
        spark, read_table(spark, data_dir, "address_patches")
    )
    return (
        read_table(spark, data_dir, "sales_raw")
        .select("row_id", "address", "year_built", "zip_code")
        .transform(normalize_null_tokens, ["address"])
        .transform(
            cast_columns,
            {name: TYPED_FIELDS[name] for name in ("year_built", "zip_code")},
        )
        .transform(patch_by_key, rules_df, "address", flag="patched")
        .drop("address")
    )


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the apartment number from the street address where ``address`` contains both.

    Returns one row per raw row. ``was_split`` flags addresses that contained a comma.
    """
    return (
        read_table(spark, data_dir, "sales_raw")
        .select("row_id", "address", "apartment_number")
        .transform(normalize_null_tokens, ["address", "apartment_number"])
        .withColumn(
            "was_split", F.coalesce(F.col("address").contains(","), F.lit(False))
        )
        .transform(move_apartments)
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows on all 21 fields, regardless of source file.

    Keeps the first-loaded row of each group, with the group size in ``copies``.
    """
    return deduplicate_with_counts(
        normalize_null_tokens(read_table(spark, data_dir, "sales_raw"))
    )


def apply_sale_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply field-level updates from ``sale_updates`` to the raw sales, with last-write-wins semantics.

    Writes all columns to ``stage/corrected_sales`` and reports unmatched updates. Returns the four updatable fields
    and the update count per row.
    """
    run = Run(spark, "apply_sale_updates", root)
    raw_df = read_table(spark, data_dir, "sales_raw")
    updates_df = read_table(spark, data_dir, "sale_updates")
    corrected_df = apply_updates(
        raw_df.withColumn("update_count", F.lit(0)), merge_updates_by_key(updates_df)
    )
    merged_df = store(corrected_df, run.path("stage/corrected_sales"))

    matched_df = materialize(
        merged_df.filter(F.col("update_count") > 0).select("row_id")
    )
    run.report_rows(
        "unmatched_updates",
        skew_aware_join(
            updates_df, matched_df, ["row_id"], "left_anti", spread_by=["update_id"]
        ),
    )
    return merged_df.select(
        "row_id",
        "address",
        "apartment_number",
        "sale_price",
        "sale_date",
        "update_count",
    )


def _publish(run: Run, cleaned_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    observed_df, observation = observe_metrics(
        cleaned_df, {"malformed_cells": F.zeroifnull(F.sum("bad_cells"))}
    )
    sales_df = observed_df.select(*FULL_COLUMNS)
    path = run.path("prod/sales")
    write_csv(sales_df, path)

    category = missing_to_null(F.col("building_class_category"))
    categories_df = raw_df.select("building_class_category").distinct()
    before, after = categories_df.agg(
        F.count(category), F.count_distinct(canonicalize_category(category))
    ).first()
    run.report(
        **observation.get,
        columns=len(FULL_COLUMNS),
        categories_before=before,
        categories_after=after
    )
    return read_csv(run.spark, path, sales_df.schema)
