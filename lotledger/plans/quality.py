"""Jobs that measure data quality in raw sales and the effects of cleaning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.values import parse_sale_field
from lotledger.operators.cleaning import (
    cast_columns,
    drop_incomplete_rows,
    keep_rows,
    normalize_null_tokens,
    strip_leading_spaces,
    union_all,
)
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.profiles import clean_full, clean_market
from lotledger.operators.profiling import bad_cells, column_profile
from lotledger.operators.ranking import add_global_row_number
from lotledger.operators.sizing import fits_broadcast, ensure_min_parallelism
from lotledger.plans.cleaning import compute_cleaning_metrics, load_market_sales
from lotledger.reports import Run
from lotledger.rules import BOROUGHS, PRICE_FLOOR, PUBLISHED_YEARS
from lotledger.schema import FIELDS, FULL_COLUMNS, MARKET_COLUMNS
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize, store


def quarantine_invalid_rows(run: Run, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rows unchanged as accepted, or as quarantined if any cell is invalid, and return both DataFrames.

    They are the two partitions of ``stage/validated``, so one scan writes both.
    """
    validated = cast_columns(
        raw.withColumn("original", F.struct("*")), count_bad_as="bad_cells"
    )
    status = (
        F.when(F.col("bad_cells") > 0, "quarantined")
        .otherwise("accepted")
        .alias("verdict")
    )
    stored = store(
        validated.select("original.*", status), run.path("stage/validated"), "verdict"
    )
    return tuple(
        stored.filter(F.col("verdict") == name).drop("verdict")
        for name in ("accepted", "quarantined")
    )


def compute_file_quality_metrics(raw: DataFrame) -> DataFrame:
    """Count blank, duplicate, malformed, inconsistent and off-year rows per ``source_file``.

    Only duplicate candidates are grouped by their raw values. Grouping all rows would hold a task's whole input in
    memory.
    """
    expected_units = F.col("residential_units").cast("int") + F.col("commercial_units")
    flags = {
        "blank_rows": F.col("blank"),
        "malformed_rows": F.col("bad_cells") > 0,
        "unit_mismatches": F.col("total_units") != expected_units,
        "built_after_sale": F.col("year_built") > F.year("sale_date"),
    }
    duplicate_key = F.when(F.col("may_repeat"), F.struct(*FIELDS))
    groups = (
        _flag_duplicate_candidates(normalize_null_tokens(raw))
        .withColumns({"text": duplicate_key, "blank": F.isnull(F.coalesce(*FIELDS))})
        .transform(cast_columns, count_bad_as="bad_cells")
        .withColumns({"year": F.year("sale_date"), **flags})
        .groupBy("source_file", "text", "year", *flags)
        .count()
    )
    group_size = F.col("count")
    flag_counts = {name: F.when(F.col(name), group_size).otherwise(0) for name in flags}
    metrics = {
        "row_count": group_size,
        "blank_rows": flag_counts.pop("blank_rows"),
        "repeated_rows": F.when(F.col("blank_rows") | F.isnull("text"), 0).otherwise(
            group_size - 1
        ),
        **flag_counts,
    }
    sums = [F.sum(expr).alias(name) for name, expr in metrics.items()]
    by_year = groups.groupBy("source_file", "year").agg(*sums)

    dated_rows = F.when(F.isnotnull("year"), F.col("row_count")).otherwise(0)
    return by_year.groupBy("source_file").agg(
        *[F.sum(name).alias(name) for name in metrics],
        F.max_by("year", F.struct(dated_rows, -F.col("year"))).alias("main_year"),
        (F.sum(dated_rows) - F.max(dated_rows)).alias("off_year_rows"),
    )


def profile_differences(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """Count matches and mismatches per column between the full and market profiles, over the sales both retain.

    Each raw row is carried through one profile as a struct and then cleaned by the other, which avoids a join.
    """
    market = clean_market(
        raw.select(*FIELDS, F.struct(*FIELDS).alias("original")), patches
    )
    paired = clean_full(
        market.select("original.*", F.struct(*FULL_COLUMNS).alias("market")), patches
    )
    outcome_columns = [
        "equal_count",
        "null_in_full",
        "null_in_market",
        "different_count",
    ]

    def compare_column(name: str) -> Column:
        full_col = F.col(name)
        market_col = F.col(f"market.{name}")
        return (
            F.when(full_col.eqNullSafe(market_col), 0)
            .when(full_col.isNull(), 1)
            .when(market_col.isNull(), 2)
            .otherwise(3)
        )

    pattern = F.array(*map(compare_column, FULL_COLUMNS)).alias("pattern")
    pattern_counts = (
        cast_columns(paired, {"zip_code": "smallint"}).groupBy(pattern).count()
    )

    def count_outcomes(name: str) -> Column:
        outcome = F.col("pattern")[FULL_COLUMNS.index(name)]
        sums = [
            F.sum(F.when(outcome == code, F.col("count")))
            for code in range(len(outcome_columns))
        ]
        return F.struct(F.lit(name), *map(F.zeroifnull, sums))

    return pattern_counts.agg(
        F.inline(F.array(*map(count_outcomes, FULL_COLUMNS)))
    ).toDF("field", *outcome_columns)


def compute_monthly_coverage(
    raw: DataFrame, min_coverage: float, window_years: int = 3
) -> DataFrame:
    """Compare sale counts per borough and published month with that month's median over ``window_years`` each side."""
    borough = F.col("borough")
    month = F.col("sale_month")
    sales = raw.select(
        parse_sale_field("borough").alias("borough"),
        F.trunc(parse_sale_field("sale_date"), "month").alias("sale_month"),
    )
    valid_sales = keep_rows(
        sales, borough.isin(*BOROUGHS) & F.year(month).isin(*PUBLISHED_YEARS)
    )
    first_month = F.lit(date(PUBLISHED_YEARS[0], 1, 1))
    date_spine = raw.sparkSession.range(
        12 * len(PUBLISHED_YEARS), numPartitions=1
    ).select(
        F.explode(F.lit(list(BOROUGHS)).cast("array<tinyint>")),
        F.add_months(first_month, "id"),
        F.lit(0),
    )
    grouped = (
        valid_sales.withColumn("sales", F.lit(1))
        .union(date_spine)
        .groupBy(borough, month)
    )

    year = F.year(month)
    current_row = F.struct(month, "sale_count")
    window = (
        Window.partitionBy(borough, F.month(month))
        .orderBy(year)
        .rangeBetween(-window_years, window_years)
    )
    baseline_counts = F.array_sort(
        F.array_remove(F.collect_list(current_row).over(window), current_row)[
            "sale_count"
        ]
    )
    median_low, median_high = (
        F.get("others", F.shiftright(F.size("others") - offset, 1)) for offset in (1, 0)
    )
    return (
        grouped.agg(F.sum("sales").alias("sale_count"))
        .withColumn("others", baseline_counts)
        .select(
            borough,
            month,
            "sale_count",
            ((median_low + median_high) / 2).alias("expected_count"),
        )
        .withColumn("coverage", F.try_divide("sale_count", "expected_count"))
        .withColumn(
            "is_gap", F.coalesce(F.col("coverage") < min_coverage, F.lit(False))
        )
    )


def quarantine_bad_cells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the raw sales into accepted and quarantined rows, by whether all their numbers and dates can be cast.

    Returns one row per invalid cell, with the reason ``malformed``, ``infinite`` or ``out_of_range``.
    """
    raw = ensure_min_parallelism(read_table(spark, data_dir, "sales_raw"))
    _, quarantined = quarantine_invalid_rows(
        Run(spark, "quarantine_bad_cells", root), raw
    )
    return bad_cells(quarantined, "row_id", "source_file").select(
        "row_id", "field", "source_file", "raw_value", "reason"
    )


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category and neighborhood cardinality before and after text normalization.

    Returns three rows of exact distinct counts: categories in both profiles, and neighborhoods in the market profile.
    """
    row_specs = [
        (
            "full",
            "building_class_category",
            F.col("full_categories_before"),
            F.col("full_categories_after"),
        ),
        (
            "market",
            "neighborhood",
            F.col("neighborhoods_before"),
            F.col("neighborhoods_after"),
        ),
        (
            "market",
            "building_class_category",
            F.col("categories_before"),
            F.col("categories_after"),
        ),
    ]
    metrics = compute_cleaning_metrics(read_table(spark, data_dir, "sales_raw"))
    return _unpivot_metrics(metrics, row_specs).toDF(
        "profile", "field", "distinct_before", "distinct_after"
    )


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for a category filter.

    Returns one row per category of the market sales, with its position in code-point order and its sale count.
    """
    category = F.col("building_class_category").alias("category")
    counts = (
        load_market_sales(spark, data_dir)
        .groupBy(category)
        .agg(F.count("*").alias("sale_count"))
    )
    numbered = add_global_row_number(counts, ["category"], "position")
    return numbered.select("category", "position", "sale_count").orderBy("position")


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts after each step of both cleaning profiles.

    Returns one row per profile and step.
    """
    is_market = parse_sale_field("sale_price") >= PRICE_FLOOR
    counts = normalize_null_tokens(read_table(spark, data_dir, "sales_raw")).agg(
        F.count("*").alias("read"),
        F.count(F.coalesce(*FIELDS)).alias("filled"),
        F.count_if(is_market).alias("market"),
        F.count_if(
            is_market & F.year(parse_sale_field("sale_date")).isin(*PUBLISHED_YEARS)
        ).alias("exported"),
    )
    row_specs = [
        ("full", "read", F.col("read"), len(FIELDS)),
        ("full", "drop_blank", F.col("filled"), len(FIELDS)),
        ("full", "drop_easement", F.col("filled"), len(FULL_COLUMNS)),
        ("market", "read", F.col("read"), len(FIELDS)),
        ("market", "drop_easement", F.col("read"), len(FULL_COLUMNS)),
        ("market", "price_floor", F.col("market"), len(FULL_COLUMNS)),
        ("market", "export", F.col("exported"), len(MARKET_COLUMNS)),
    ]
    return _unpivot_metrics(counts, row_specs).toDF(
        "profile", "step", "row_count", "column_count"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column completeness between the raw and market sales.

    Returns one row per stage and column, with its position, data type, and non-null and null counts.
    """
    raw = read_table(spark, data_dir, "sales_raw").select(*FIELDS)
    stages = {
        "raw": normalize_null_tokens(strip_leading_spaces(raw)),
        "market": clean_market(raw, read_table(spark, data_dir, "address_patches")),
    }
    return union_all(
        column_profile(df).select(F.lit(name).alias("stage"), "*")
        for name, df in stages.items()
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` market sales in load order.

    Only those rows are read in full and cleaned.
    """
    raw = read_table(spark, data_dir, "sales_raw")
    patches = read_table(spark, data_dir, "address_patches")
    first_ids = (
        raw.filter(parse_sale_field("sale_price") >= PRICE_FLOOR)
        .select("row_id")
        .orderBy("row_id")
        .take(count)
    )
    first_rows = raw.filter(F.col("row_id").isin([row.row_id for row in first_ids]))
    return (
        clean_market(first_rows, patches)
        .select("row_id", *MARKET_COLUMNS)
        .orderBy("row_id")
        .limit(count)
    )


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the choice of cleaning profile affects each column.

    Returns one row per column, counting the sales retained by both profiles as equal, null in one, or different.
    """
    raw = ensure_min_parallelism(read_table(spark, data_dir, "sales_raw"))
    return profile_differences(raw, read_table(spark, data_dir, "address_patches"))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics per source file, so that bad files can be excluded.

    Returns one row per file, counting blank, duplicate, malformed and inconsistent rows, and sales outside its most
    frequent year.
    """
    return compute_file_quality_metrics(read_table(spark, data_dir, "sales_raw"))


def find_coverage_gaps(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.6
) -> DataFrame:
    """Flag months in which a borough has far fewer sales than usual, which suggests a missing or truncated workbook.

    Counts ``received_sales`` at any price. Returns one row per borough and month of the published years, where
    ``expected_count`` is the median of the same month in the three years before and after. A month is a gap if its
    ratio of actual to expected sales is below ``min_coverage``.
    """
    return compute_monthly_coverage(
        read_table(spark, data_dir, "received_sales"), min_coverage
    )


def price_floor_impact(
    spark: SparkSession, data_dir: str, price_floor: float = PRICE_FLOOR
) -> DataFrame:
    """Measure the impact of the price floor, to reveal any bias by year or borough.

    Returns one row per year and borough, counting null-price, zero-price, below-floor and retained sales.
    """
    sales = cast_columns(read_table(spark, data_dir, "sales_raw")).withColumn(
        "sale_year", F.year("sale_date")
    )
    price = F.col("sale_price")
    retained_count = F.count_if(price >= price_floor)
    return (
        drop_incomplete_rows(sales, ["sale_year", "borough"])
        .groupBy("sale_year", "borough")
        .agg(
            F.count_if(price.isNull()).alias("no_price"),
            F.count_if(price <= 0).alias("zero_price"),
            F.count_if((price > 0) & (price < price_floor)).alias("below_floor"),
            retained_count.alias("kept"),
            (retained_count / F.count("*")).alias("kept_share"),
        )
    )


def _flag_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Add ``may_repeat``: true if another row has the same hash of file and fields (as duplicates do), else null."""
    hashed = df.withColumn("_hash", F.xxhash64("source_file", *FIELDS))
    hash_flags = hashed.groupBy("_hash").agg((F.count("*") > 1).alias("may_repeat"))
    dup_hashes = materialize(hash_flags.filter("may_repeat"))
    # A hash join streams the wide rows, whereas a sort-merge join would buffer them for sorting.
    return skew_aware_join(
        hashed,
        dup_hashes if fits_broadcast(dup_hashes) else dup_hashes.hint("shuffle_hash"),
        ["_hash"],
        "left",
    )


def _unpivot_metrics(metrics: DataFrame, row_specs: list[tuple]) -> DataFrame:
    """Unpivot a single row of metrics into one row per tuple of literals and columns in ``row_specs``."""
    structs = [
        F.struct(*[F.lit(value).alias(f"_{i}") for i, value in enumerate(spec)])
        for spec in row_specs
    ]
    return metrics.select(F.inline(F.array(*structs)))
