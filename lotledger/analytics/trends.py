"""Time series metrics for the dashboard. Sales are not deduplicated, and all medians are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.quantiles import exact_quantiles, median_prices
from lotledger.operators.ranking import top_n_per_group
from lotledger.reports import Run
from lotledger.rules import PUBLISHED_YEARS
from lotledger.workspace import materialize, store

# Inclusive lower bound of each price band.
PRICE_BANDS = (125_000, 250_000, 500_000, 750_000, 1_000_000, 2_000_000, 5_000_000)

# Borough codes are stored in a single byte.
_MAX_BOROUGHS = 256


def summarize_cube(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the sale count, total price and median price for every subset of ``dimensions``.

    ``level`` is a bitmask of the rolled-up dimensions, with the first dimension as the most significant bit. Sales are
    pre-aggregated by price, so only those counts are replicated for each grouping set.
    """
    counts = materialize(sales.groupBy(*dimensions, "sale_price").count())
    exploded = counts.withColumn(
        "level", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    bits = enumerate(reversed(dimensions))
    grouping_sets = exploded.withColumns(
        {
            name: F.when(F.getbit("level", F.lit(bit)) == 0, F.col(name))
            for bit, name in bits
        }
    )
    max_groups = 2 ** len(dimensions) * counts.select(*dimensions).distinct().count()
    return median_prices(
        grouping_sets,
        ["level", *dimensions],
        weight="count",
        sum_as="total_price",
        max_groups=max_groups,
    )


def compute_trailing_medians(
    sales: DataFrame, months: int = 12, years: range = PUBLISHED_YEARS
) -> DataFrame:
    """Count sales per borough and month of ``years``, adding the count and median over the trailing ``months``."""
    month_index = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    counts = materialize(sales.groupBy("borough", month_index, "sale_price").count())
    exploded = counts.withColumn(
        "month",
        F.explode(F.array(*[F.col("month") + offset for offset in range(months)])),
    )
    max_groups = _MAX_BOROUGHS * (12 * len(years) + months)
    trailing_stats = median_prices(
        exploded, ["borough", "month"], weight="count", max_groups=max_groups
    )
    monthly_counts = counts.groupBy("borough", "month").agg(
        F.sum("count").alias("own_count")
    )
    month_spine = F.explode(
        F.sequence(F.lit(years[0] * 12), F.lit(years[-1] * 12 + 11))
    )
    return (
        counts.select("borough")
        .distinct()
        .withColumn("month", month_spine)
        .join(monthly_counts, ["borough", "month"], "left")
        .join(trailing_stats, ["borough", "month"], "left")
        .select(
            "borough",
            F.make_date(
                F.floor(F.col("month") / 12), F.col("month") % 12 + 1, F.lit(1)
            ).alias("sale_month"),
            F.zeroifnull("own_count").alias("sale_count"),
            F.zeroifnull("sale_count").alias("trailing_count"),
            F.col("median_price").alias("trailing_median"),
        )
    )


def compute_price_band_shares(
    sales: DataFrame, bands: Sequence[int] = PRICE_BANDS
) -> DataFrame:
    """Compute the count, share and cumulative share of sales in each price band, per year and borough."""
    band = F.coalesce(
        *[
            F.when(F.col("sale_price") >= low, low)
            for low in sorted(bands, reverse=True)
        ]
    )
    counts = sales.groupBy(
        "sale_year", "borough", band.cast("bigint").alias("band_low")
    ).agg(F.count("*").alias("sale_count"))
    window = Window.partitionBy("sale_year", "borough")
    total = F.sum("sale_count").over(window)
    running_total = F.sum("sale_count").over(window.orderBy("band_low"))
    return counts.withColumns(
        {
            "share": F.col("sale_count") / total,
            "cumulative_share": running_total / total,
        }
    )


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Compute the share of sales and median price relative to the yearly median, per borough and calendar month."""
    keys = ["borough", "sale_year"]
    counts = materialize(
        sales.groupBy(
            *keys, F.month("sale_date").alias("month_of_year"), "sale_price"
        ).count()
    )
    yearly_medians = median_prices(
        counts, keys, weight="count", max_groups=_MAX_BOROUGHS * len(PUBLISHED_YEARS)
    )
    monthly_stats = exact_quantiles(
        skew_aware_join(counts, materialize(yearly_medians), keys),
        ["borough", "month_of_year"],
        F.col("sale_price") / F.col("median_price"),
        {"price_index": 0.5},
        weight="count",
        count_as="sale_count",
        max_groups=_MAX_BOROUGHS * 12,
    )
    share = F.col("sale_count") / F.sum("sale_count").over(
        Window.partitionBy("borough")
    )
    return monthly_stats.select(
        "borough",
        "month_of_year",
        "sale_count",
        share.alias("volume_share"),
        "price_index",
    )


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("sale_year", "borough"),
    where: Column | str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Summarize the market by sale count, total price and median price.

    Filters published sales by ``where`` and returns one row per group of the ``by`` columns, including null keys.
    """
    return median_prices(
        published_sales(spark, data_dir, where=where, stored=published),
        by,
        sum_as="total_price",
    )


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Precompute aggregates for every combination of the year, borough and category filters.

    Writes ``prod/dashboard_cube``. Rolled-up dimensions are null, and ``level`` distinguishes them from nulls in the
    data.
    """
    sales = published_sales(spark, data_dir, stored=published).withColumnRenamed(
        "building_class_category", "category"
    )
    cube = summarize_cube(sales, ["sale_year", "borough", "category"])
    return store(cube, Run(spark, "dashboard_cube", root).path("prod/dashboard_cube"))


def trailing_year_trend(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute each borough's rolling twelve-month median price.

    Returns one row per borough and published month, including months with no sales. The median is computed over the
    individual sales in the window.
    """
    return compute_trailing_medians(
        published_sales(spark, data_dir, "borough", stored=published)
    )


def price_bands(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute the distribution of sales across price bands.

    Returns one row per year, borough and price band, with its share of sales and the inclusive cumulative share.
    """
    return compute_price_band_shares(
        published_sales(spark, data_dir, "borough", stored=published)
    )


def top_sales(
    spark: SparkSession, data_dir: str, count: int = 10, published: str | None = None
) -> DataFrame:
    """Rank the ``count`` highest-priced sales per borough and year.

    Ties go to the sale loaded first.
    """
    sales = published_sales(spark, data_dir, "borough", stored=published)
    ranked_sales = top_n_per_group(
        sales, ["sale_year", "borough"], [F.desc("sale_price"), "row_id"], count
    )
    return ranked_sales.select(
        "sale_year",
        "borough",
        "place",
        "row_id",
        "neighborhood",
        "address",
        "sale_price",
    )


def seasonal_pattern(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Measure seasonality in sales volume and price.

    Returns one row per borough and calendar month. A ``price_index`` of 1 equals the median price for the year of sale.
    """
    return compute_seasonality(
        published_sales(spark, data_dir, "borough", stored=published)
    )
