"""Lightweight summaries for interactive charts: sketches, the most frequent buildings and a stratified sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.functions.text import strip_trailing_whitespace
from lotledger.operators.ranking import top_n_per_group
from lotledger.reports import observe_metrics
from lotledger.schema import LOT
from lotledger.workspace import materialize

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_price_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate price percentiles per borough in one scan, both by year and overall (``period`` is ``all``)."""
    estimates = F.percentile_approx(
        "sale_price", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        sales.groupingSets(
            [["borough", "sale_year"], ["borough"]], "borough", "sale_year"
        )
        .agg(
            F.count("*").alias("sale_count"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
        .withColumn(
            "sale_year", F.coalesce(F.col("sale_year").cast("string"), F.lit("all"))
        )
        .withColumnRenamed("sale_year", "period")
    )


def estimate_distinct_lots(sales: DataFrame) -> DataFrame:
    """Estimate distinct lots sold per borough and year, merging the yearly HLL sketches for a cumulative count."""
    lot_key = F.col("block").cast("bigint") * 65_536 + F.col("lot")
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("borough").orderBy("sale_year")
    )
    return (
        sales.groupBy("borough", "sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg(lot_key, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumns(
            {
                "lots_sold": _estimate_cardinality(F.col("sketch")),
                "lots_sold_so_far": _estimate_cardinality(cumulative_sketch),
            }
        )
        .drop("sketch")
    )


def find_frequent_buildings(sales: DataFrame, min_share: float) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of all sales.

    Counts are exact. They are partially aggregated before the shuffle, whereas frequency sketches merge in one task.
    """
    address = strip_trailing_whitespace(F.col("address")).alias("address")
    counts = sales.groupBy("borough", address).agg(
        F.count("*").alias("estimated_sales")
    )
    observed, observation = observe_metrics(
        counts, {"sales": F.zeroifnull(F.sum("estimated_sales"))}
    )
    buildings = materialize(observed)
    return buildings.filter(
        F.col("estimated_sales") >= min_share * observation.get["sales"]
    )


def stratified_sample(sales: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` sales per borough and year, hashing ``row_id`` so that storage order has no effect."""
    sort_keys = [F.xxhash64(F.lit(seed), "row_id"), "row_id"]
    return top_n_per_group(sales, ["borough", "sale_year"], sort_keys, size).drop(
        "place"
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentiles in a single scan.

    Returns one row per borough and year, plus one per borough for the period ``all``.
    """
    return estimate_price_percentiles(
        published_sales(spark, data_dir, "borough", stored=published)
    )


def approx_distinct_lots(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Estimate the number of distinct lots sold.

    Returns one row per borough and year, with yearly and cumulative estimates.
    """
    return estimate_distinct_lots(
        published_sales(spark, data_dir, *LOT, stored=published)
    )


def frequent_addresses(
    spark: SparkSession,
    data_dir: str,
    least_share: float = 0.0004,
    published: str | None = None,
) -> DataFrame:
    """Find addresses that occur often enough to skew a metric.

    Returns one row per borough and address with at least ``least_share`` of all published sales.
    """
    return find_frequent_buildings(
        published_sales(spark, data_dir, "borough", "address", stored=published),
        least_share,
    )


def sample_for_charts(
    spark: SparkSession,
    data_dir: str,
    size: int = 50,
    seed: int = 1,
    published: str | None = None,
) -> DataFrame:
    """Downsample sales for plotting to at most ``size`` per borough and year.

    Sampling is uniform within each group and deterministic for a given ``seed``.
    """
    sample = stratified_sample(
        published_sales(spark, data_dir, "borough", stored=published), size, seed
    )
    return sample.select(
        "row_id", "borough", "sale_year", "sale_price", "gross_square_feet"
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged HLL sketch's estimate depends on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
