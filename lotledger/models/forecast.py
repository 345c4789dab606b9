"""Monthly sales forecast: an exponentially smoothed annual level, allocated by each borough's long-run seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.reports import Run, observe_metrics
from lotledger.rules import PUBLISHED_YEARS
from lotledger.workspace import store

# Exponential decay factor for the annual level: each year's weight relative to the following year's.
_DECAY = 0.3

# Pseudo-count added to each calendar month to smooth seasonality in low-volume markets.
_SEASON_PRIOR = 5

# Cap each monthly count at this multiple of the median for its year or calendar month, whichever is larger. Otherwise
# a file that was ingested many times would dominate the forecast.
_BURST_LIMIT = 3

# Blend weight of the seasonal naive forecast (the same month of the previous year).
_LAST_YEAR_WEIGHT = 0.2


def forecast_year(sales: DataFrame, year: int) -> DataFrame:
    """Return ``forecast_sales`` for each month of ``year``, with twelve rows per borough that has earlier sales.

    The forecast uses only earlier years. ``actual_sales`` and ``last_year_sales`` are included for comparison.
    Sales are aggregated by month first, so every window partition is small.
    """
    years_ago = year - F.col("sale_year")
    count = F.col("count")
    median_count = F.median(F.when(years_ago > 0, count))
    period_medians = [
        median_count.over(Window.partitionBy("borough", period))
        for period in ("sale_year", "sold_in")
    ]
    in_month = F.col("month") == F.col("sold_in")
    historical_count = F.when(in_month & (years_ago > 0), F.col("capped")).otherwise(0)
    by_month = (
        sales.groupBy("borough", "sale_year", F.month("sale_date").alias("sold_in"))
        .count()
        .withColumn(
            "capped", F.least(count, _BURST_LIMIT * F.greatest(*period_medians))
        )
        .withColumn("month", F.explode(F.lit(list(range(1, 13)))))
        .groupBy("borough", "month")
        .agg(
            F.zeroifnull(F.sum(F.when(in_month & (years_ago == 0), count))).alias(
                "actual_sales"
            ),
            F.zeroifnull(F.sum(F.when(in_month & (years_ago == 1), count))).alias(
                "last_year_sales"
            ),
            (F.sum(historical_count) + _SEASON_PRIOR).alias("season"),
            F.sum(historical_count * F.pow(F.lit(_DECAY), years_ago - 1)).alias(
                "recent"
            ),
            F.max(years_ago).alias("years"),
        )
        .filter(F.col("years") > 0)
    )
    borough_window = Window.partitionBy("borough")
    annual_level = (
        F.sum("recent").over(borough_window)
        * (1 - _DECAY)
        / (1 - F.pow(F.lit(_DECAY), "years"))
    )
    seasonal_forecast = (
        annual_level * F.col("season") / F.sum("season").over(borough_window)
    )
    forecast = (1 - _LAST_YEAR_WEIGHT) * seasonal_forecast + _LAST_YEAR_WEIGHT * F.col(
        "last_year_sales"
    )
    return by_month.select(
        "borough",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("sale_month"),
        "actual_sales",
        F.round(forecast, 4).alias("forecast_sales"),
        "last_year_sales",
    )


def forecast_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = PUBLISHED_YEARS[-1],
    published: str | None = None,
) -> DataFrame:
    """Forecast monthly sales volume for ``year``, using only earlier years.

    Returns twelve rows per borough with actual and forecast counts. The report compares the total absolute error with
    that of a seasonal naive baseline, which repeats the previous year.
    """
    run = Run(spark, "forecast_monthly_sales", root)
    forecast_cols = {
        "absolute_error": "forecast_sales",
        "baseline_absolute_error": "last_year_sales",
    }
    errors = {
        name: F.sum(F.abs(F.col(column) - F.col("actual_sales")))
        for name, column in forecast_cols.items()
    }
    sales = published_sales(spark, data_dir, "borough", stored=published)
    scored, observation = observe_metrics(forecast_year(sales, year), errors)
    forecasts = store(scored.drop("last_year_sales"), run.path("prod/monthly_forecast"))
    run.report(**observation.get)
    return forecasts
