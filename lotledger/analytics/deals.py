"""Metrics that compare each sale with related sales: resales, bulk deals, comparables and outliers.

Sales are aggregated to one row per key and day before any window function runs. Window partition size is therefore
bounded by the number of days, even for a heavily skewed lot that accounts for a third of all sales.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.functions.addresses import normalize_unit
from lotledger.operators.cleaning import drop_incomplete_rows
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.quantiles import exact_quantiles
from lotledger.schema import LOT, NEIGHBORHOOD_KEY
from lotledger.workspace import materialize

QUICK_RESALE_DAYS = 365


def build_resale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same lot and unit, keeping only the last-loaded row per day."""
    unit = normalize_unit(F.col("apartment_number")).alias("unit")
    sale_day = F.to_date("sale_date").alias("sale_day")
    daily_sales = sales.groupBy(*LOT, unit, sale_day).agg(
        F.max("row_id").alias("row_id"),
        F.max_by("sale_price", "row_id").alias("sale_price"),
    )
    unit_window = Window.partitionBy(*LOT, "unit").orderBy("sale_day")
    days_held = F.datediff("sale_day", "previous.sale_day")
    return (
        daily_sales.withColumn(
            "previous",
            F.lag(F.struct("row_id", "sale_day", "sale_price")).over(unit_window),
        )
        .filter(F.isnotnull("previous"))
        .select(
            "row_id",
            F.col("previous.row_id").alias("previous_row_id"),
            "borough",
            F.col("previous.sale_day").alias("previous_day"),
            "sale_day",
            days_held.alias("days_held"),
            (F.col("sale_price") / F.col("previous.sale_price")).alias("price_ratio"),
            (days_held <= QUICK_RESALE_DAYS).alias("quick_resale"),
        )
    )


def find_bulk_deals(sales: DataFrame) -> DataFrame:
    """Find groups of sales with the same block, day and price that cover at least two distinct lots."""
    deal_keys = ["borough", "block", "sale_day", "sale_price"]
    price = F.col("sale_price")
    return (
        sales.withColumn("sale_day", F.to_date("sale_date"))
        .groupBy(*deal_keys)
        .agg(
            F.count_distinct("lot").alias("lot_count"), F.count("*").alias("row_count")
        )
        .filter(F.col("lot_count") > 1)
        .withColumns(
            {
                "price_per_lot": price / F.col("lot_count"),
                "overstated_by": price * (F.col("row_count") - 1),
            }
        )
    )


def compute_comparable_stats(sales: DataFrame, lookback_days: int = 365) -> DataFrame:
    """For each sale, count and average same-block, same-category sale prices over the preceding ``lookback_days``."""
    keys = ["borough", "block", "building_class_category"]
    prices = materialize(
        sales.select(
            "row_id",
            *keys,
            F.unix_date(F.to_date("sale_date")).alias("day"),
            "sale_price"
        )
    )
    daily_totals = prices.groupBy(*keys, "day").agg(
        F.count("*").alias("sales"), F.sum("sale_price").alias("total")
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy("day").rangeBetween(-lookback_days, -1)
    )
    count = F.sum("sales").over(lookback_window)
    total = F.sum("total").over(lookback_window)
    comparable_stats = daily_totals.select(
        *keys,
        "day",
        F.coalesce(count, F.lit(0)).alias("comparable_count"),
        (total / count).alias("comparable_mean")
    )
    price_ratio = (F.col("sale_price") / F.col("comparable_mean")).alias("price_ratio")
    joined = skew_aware_join(
        prices, materialize(comparable_stats), [*keys, "day"], spread_by=["row_id"]
    )
    return joined.select("row_id", "comparable_count", "comparable_mean", price_ratio)


def find_price_outliers(
    sales: DataFrame, mad_threshold: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find sales more than ``mad_threshold`` median absolute deviations (MADs) from their peer group's median price.

    Peers share a neighborhood, category and year. Groups with fewer than ``min_peers`` sales or zero MAD are skipped.
    """
    peer_keys = [*NEIGHBORHOOD_KEY, "building_class_category", "sale_year"]
    prices = materialize(sales.select("row_id", *peer_keys, "sale_price"))
    medians = exact_quantiles(
        prices, peer_keys, "sale_price", {"peer_median": 0.5}, count_as="peer_count"
    )
    eligible_medians = materialize(medians.filter(F.col("peer_count") >= min_peers))
    with_medians = skew_aware_join(
        prices, eligible_medians, peer_keys, spread_by=["row_id"]
    )

    deviation = F.col("sale_price") - F.col("peer_median")
    mads = exact_quantiles(
        with_medians,
        [*peer_keys, "peer_median"],
        F.abs(deviation),
        {"peer_deviation": 0.5},
    )
    direction = F.when(deviation > 0, "high").otherwise("low").alias("direction")
    return (
        skew_aware_join(
            prices,
            materialize(mads.filter(F.col("peer_deviation") > 0)),
            peer_keys,
            spread_by=["row_id"],
        )
        .filter(F.abs(deviation) > mad_threshold * F.col("peer_deviation"))
        .select("row_id", "sale_price", "peer_median", "peer_deviation", direction)
    )


def count_class_changes(sales: DataFrame) -> DataFrame:
    """Count sales and distinct lots by borough, building class letter at sale and class letter on the final roll."""
    class_cols = {
        "class_at_sale": F.substring("building_class_at_time_of_sale", 1, 1),
        "class_on_roll": F.substring("building_class_as_of_final_roll", 1, 1),
    }
    sale_class_window = Window.partitionBy("borough", "class_at_sale")
    return (
        drop_incomplete_rows(sales.withColumns(class_cols), class_cols)
        .groupBy("borough", *class_cols)
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("block", "lot").alias("lot_count"),
        )
        .withColumn(
            "share", F.col("sale_count") / F.sum("sale_count").over(sale_class_window)
        )
    )


def repeat_sale_pairs(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute the holding period and price change for each resale.

    Returns one row per resale, with the previous sale, the days between the two and their price ratio.
    """
    return build_resale_pairs(published_sales(spark, data_dir, *LOT, stored=published))


def multi_lot_deals(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Find multi-lot deals, which overstate market volume by repeating the full price on every lot.

    Returns one row per deal, with its price per lot and the overstated amount.
    """
    return find_bulk_deals(published_sales(spark, data_dir, *LOT, stored=published))


def comparable_sales(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compare each sale's price with same-category sales on its block over the preceding 365 days.

    Returns one row per sale. The mean and ratio are null when there are no comparables.
    """
    return compute_comparable_stats(
        published_sales(spark, data_dir, "borough", "block", stored=published)
    )


def flag_price_outliers(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Flag sales with outlier prices.

    Returns one row per sale more than five median absolute deviations above or below its peer group's median.
    """
    return find_price_outliers(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def building_class_changes(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Measure how often buildings changed class after a sale.

    Returns one row per borough and pair of class letters, with its share of the sales in the original class.
    """
    return count_class_changes(published_sales(spark, data_dir, *LOT, stored=published))
