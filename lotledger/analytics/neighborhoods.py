"""Metrics that help buyers compare neighborhoods. Neighborhoods are keyed by both borough and name.

Window functions here run over yearly aggregates, so partition size is bounded by the number of published years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.analytics.published import classify_home_type, published_sales
from lotledger.operators.cleaning import keep_rows
from lotledger.operators.quantiles import exact_quantiles, median_prices
from lotledger.operators.ranking import add_global_row_number
from lotledger.rules import PUBLISHED_YEARS
from lotledger.schema import NEIGHBORHOOD_KEY
from lotledger.sources.tables import read_table


def compute_price_growth(
    sales: DataFrame, year_lags: Sequence[int] = (1, 5)
) -> DataFrame:
    """Compute each neighborhood's yearly median price and its ratios to the medians exactly ``year_lags`` years ago."""
    year_window = Window.partitionBy(*NEIGHBORHOOD_KEY).orderBy("sale_year")
    ratios = {
        f"ratio_{lag}y": F.col("median_price")
        / F.max("median_price").over(year_window.rangeBetween(-lag, -lag))
        for lag in year_lags
    }
    return median_prices(sales, [*NEIGHBORHOOD_KEY, "sale_year"]).withColumns(ratios)


def compute_price_per_sqft_quartiles(sales: DataFrame) -> DataFrame:
    """Compute quartiles of price per gross square foot by neighborhood and year. An area of 0 is treated as missing."""
    return exact_quantiles(
        keep_rows(sales, F.col("gross_square_feet") > 0),
        [*NEIGHBORHOOD_KEY, "sale_year"],
        F.col("sale_price") / F.col("gross_square_feet"),
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        count_as="sale_count",
    )


def summarize_home_types(sales: DataFrame) -> DataFrame:
    """Pivot sale count and median price by home type (house, flat or other) into one row per neighborhood."""
    home_types = ("house", "flat", "other")
    stats_by_type = median_prices(
        sales.withColumn("kind", classify_home_type()), [*NEIGHBORHOOD_KEY, "kind"]
    )
    counts = [
        F.sum(F.when(F.col("kind") == home_type, F.col("sale_count")).otherwise(0))
        for home_type in home_types
    ]
    medians = [
        F.max(F.when(F.col("kind") == home_type, F.col("median_price")))
        for home_type in home_types
    ]
    col_names = [
        f"{home_type}_{metric}"
        for metric in ("count", "median")
        for home_type in home_types
    ]
    return (
        stats_by_type.groupBy(*NEIGHBORHOOD_KEY)
        .agg(*counts, *medians)
        .toDF(*NEIGHBORHOOD_KEY, *col_names)
    )


def rank_affordable_neighborhoods(
    sales: DataFrame, budget: float, min_area: int
) -> DataFrame:
    """Rank neighborhoods by their count of house sales meeting ``budget`` and ``min_area``, omitting any with none."""
    is_match = F.coalesce(
        (F.col("sale_price") <= budget) & (F.col("gross_square_feet") >= min_area),
        F.lit(False),
    )
    houses = keep_rows(sales, classify_home_type() == "house").withColumn(
        "is_match", is_match
    )
    match_stats = (
        median_prices(houses, [*NEIGHBORHOOD_KEY, "is_match"])
        .groupBy(*NEIGHBORHOOD_KEY)
        .agg(
            F.sum("sale_count").alias("house_sales"),
            F.sum(F.when(F.col("is_match"), F.col("sale_count"))).alias("matches"),
            F.max(F.when(F.col("is_match"), F.col("median_price"))).alias(
                "median_match_price"
            ),
        )
        .filter(F.isnotnull("matches"))
        .withColumn("match_share", F.col("matches") / F.col("house_sales"))
        .select(
            *NEIGHBORHOOD_KEY,
            "house_sales",
            "matches",
            "match_share",
            "median_match_price",
        )
    )
    return add_global_row_number(
        match_stats,
        [F.desc("matches"), "median_match_price", *NEIGHBORHOOD_KEY],
        "place",
    )


def compute_max_drawdowns(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Compute each neighborhood's maximum drawdown in median price, over years with at least ``min_sales`` sales."""
    neighborhood_window = Window.partitionBy(*NEIGHBORHOOD_KEY)
    year = F.col("sale_year")
    median = F.col("median_price")
    running_peak = F.max_by(F.struct(year, median), F.struct(median, -year)).over(
        neighborhood_window.orderBy(year)
    )
    drawdown = F.struct(
        (median / F.col("peak.median_price")).alias("ratio"), year, "peak"
    )
    has_recovered = (year > F.col("trough.sale_year")) & (
        median >= F.col("trough.peak.median_price")
    )
    return (
        median_prices(sales, [*NEIGHBORHOOD_KEY, "sale_year"])
        .filter(F.col("sale_count") >= min_sales)
        .withColumn("peak", running_peak)
        .withColumn("trough", F.min(drawdown).over(neighborhood_window))
        .filter(F.col("trough.ratio") < 1)
        .groupBy(*NEIGHBORHOOD_KEY)
        .agg(
            F.min("trough.peak.sale_year").alias("peak_year"),
            F.min("trough.sale_year").alias("trough_year"),
            F.min("trough.ratio").alias("trough_ratio"),
            F.min(F.when(has_recovered, year)).alias("recovery_year"),
        )
    )


def compute_affordability(
    sales: DataFrame, demographics: DataFrame, years: range = PUBLISHED_YEARS
) -> DataFrame:
    """Compare each ZIP code's yearly median home price with the latest income and rent data as of that year.

    Each ``demographics`` row is exploded over the ``years`` it is effective, turning the as-of join into an equi-join.
    """
    next_survey_year = F.lead("survey_year").over(
        Window.partitionBy("zip_code").orderBy("survey_year")
    )
    year = F.col("sale_year")
    effective_demographics = (
        demographics.withColumn("superseded", next_survey_year)
        .withColumn("sale_year", F.explode(F.lit(list(years))))
        .filter(
            (year >= F.col("survey_year"))
            & (F.isnull("superseded") | (year < F.col("superseded")))
        )
    )
    price = F.col("median_price")
    income = F.col("median_income")
    rent = F.col("median_rent")
    medians = _median_home_prices_by_zip(sales)
    return medians.join(
        effective_demographics, ["zip_code", "sale_year"], "left"
    ).select(
        *medians.columns,
        "survey_year",
        "population",
        F.when(income > 0, price / income).alias("price_to_income"),
        F.when(rent > 0, price / (rent * 12.0)).alias("price_to_rent"),
    )


def compute_price_correlations(
    sales: DataFrame, demographics: DataFrame, year_lag: int = 5
) -> DataFrame:
    """Correlate each measure with home prices across ZIP codes per year, in levels and in ``year_lag``-year growth.

    A ZIP code is included if it has a median price and a positive measure for that exact year. All have equal weight.
    """
    join_keys = ["zip_code", "sale_year"]
    surveys = demographics.distinct().withColumnRenamed("survey_year", "sale_year")
    measures = surveys.unpivot(
        join_keys, ["population", "median_income", "median_rent"], "measure", "amount"
    )
    lag_window = (
        Window.partitionBy("zip_code", "measure")
        .orderBy("sale_year")
        .rangeBetween(-year_lag, -year_lag)
    )
    ratios = {
        f"{name}_ratio": F.col(name) / F.max(name).over(lag_window)
        for name in ("median_price", "amount")
    }
    joined = (
        _median_home_prices_by_zip(sales)
        .join(measures.filter(F.col("amount") > 0), join_keys)
        .withColumns(ratios)
    )
    return joined.groupBy("sale_year", "measure").agg(
        F.count("*").alias("zip_count"),
        _safe_corr("median_price", "amount").alias("level_correlation"),
        F.count("amount_ratio").alias("growth_count"),
        _safe_corr(*ratios).alias("growth_correlation"),
    )


def neighborhood_price_growth(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute median price growth by neighborhood.

    Returns one row per neighborhood and year, with the median price and its ratios to one and five years earlier. A
    ratio is null if the earlier year had no sales.
    """
    return compute_price_growth(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def price_per_square_foot(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute price per square foot so that homes of different sizes can be compared.

    Returns one row per neighborhood and year, with the three quartiles for sales with a known floor area.
    """
    return compute_price_per_sqft_quartiles(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def home_type_mix(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Summarize each neighborhood's sale count and median price by home type.

    Returns one row per neighborhood, aggregated over all published years.
    """
    return summarize_home_types(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def shortlist_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    budget: float = 900_000,
    least_area: int = 1_500,
    years: Sequence[int] = (2020, 2021, 2022),
    published: str | None = None,
) -> DataFrame:
    """Rank neighborhoods by house sales that meet a given budget and minimum floor area.

    Returns one row per neighborhood with a matching sale in ``years``. ``place`` 1 has the most matches, and ties go to
    the lower median price of those matches.
    """
    sales = published_sales(
        spark, data_dir, *NEIGHBORHOOD_KEY, years=years, stored=published
    )
    return rank_affordable_neighborhoods(sales, budget, least_area)


def price_drawdowns(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute each neighborhood's largest peak-to-trough decline in median price.

    Returns one row per neighborhood whose median ever fell, with its peak year, trough year and recovery year, if any.
    """
    return compute_max_drawdowns(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def affordability_by_zip(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute the ratios of home prices to local annual income and annual rent.

    Returns one row per ZIP code and year, using the latest ``zip_demographics`` record as of that year.
    """
    sales = published_sales(spark, data_dir, stored=published)
    return compute_affordability(sales, read_table(spark, data_dir, "zip_demographics"))


def correlate_prices_with_demographics(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Correlate home prices with population, income and rent across ZIP codes, in levels and five-year growth.

    Returns one row per year and measure. A correlation is null with fewer than three ZIP codes or a constant variable.
    """
    sales = published_sales(spark, data_dir, stored=published)
    return compute_price_correlations(
        sales, read_table(spark, data_dir, "zip_demographics")
    )


def _median_home_prices_by_zip(sales: DataFrame) -> DataFrame:
    homes = keep_rows(
        sales, (F.col("zip_code") > 0) & (classify_home_type() != "other")
    )
    return median_prices(homes, ["zip_code", "sale_year"])


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if undefined. Spark's built-in ``corr`` raises on zero variance."""
    is_defined = (
        (F.count(x_col) >= 3)
        & (F.min(x_col) < F.max(x_col))
        & (F.min(y_col) < F.max(y_col))
    )
    return F.when(
        is_defined,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )
