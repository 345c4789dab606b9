"""A property valuation model trained on historical sales.

Log price is modeled as a long-run trend plus a sequence of group-level corrections, ranging from borough market
conditions to individual lots. Each correction is the mean residual of the preceding stages, clipped to limit the impact
of mistyped prices and shrunk toward zero for small groups. Fitting takes one aggregation per correction, and the model is
stored as Parquet tables, so it scales to any number of neighborhoods and lots. Training is deterministic.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.functions.text import category_code
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.quantiles import exact_quantiles, median_prices
from lotledger.reports import Run
from lotledger.rules import PRICE_FLOOR
from lotledger.schema import LOT, NEIGHBORHOOD_KEY
from lotledger.workspace import materialize, store


class Correction(NamedTuple):
    """A group-level effect, defined by its grouping keys and the clipping bound on each sale's log-price residual."""

    name: str
    keys: tuple[str, ...]
    clip: float


CORRECTIONS = (
    Correction("building", ("code", "size_band"), 5.0),
    Correction("neighborhood", NEIGHBORHOOD_KEY, 1.5),
    Correction("local_building", (*NEIGHBORHOOD_KEY, "code"), 0.8),
    Correction("market", ("borough", "market_year"), 0.5),
    Correction("lot", LOT, 0.4),
)

# Shrinkage prior: each group is treated as having this many extra sales with zero residual.
_PRIOR_SALES = 2

_SIZE_BANDS_PER_DOUBLING = 3

# Predicted prices are clamped to [1, exp(_MAX_LOG_PRICE)].
_MAX_LOG_PRICE = 700.0


def fit_valuation(sales: DataFrame, model_dir: str) -> None:
    """Fit the model and save it to ``model_dir``. ``sales`` is scanned several times, so it should be materialized."""
    log_price = F.log("sale_price")
    trend = sales.agg(
        F.coalesce(F.avg(log_price), F.lit(math.log(PRICE_FLOOR))).alias("level"),
        F.zeroifnull(F.regr_slope(log_price, "sale_year")).alias("slope"),
        F.zeroifnull(F.avg("sale_year")).alias("mean_year"),
        F.zeroifnull(F.max("sale_year")).alias("last_year"),
    )
    estimates = _add_trend_estimate(sales, store(trend, f"{model_dir}/trend"))
    for correction in CORRECTIONS:
        clipped_residual = F.greatest(
            F.least(log_price - F.col("estimate"), F.lit(correction.clip)),
            F.lit(-correction.clip),
        )
        effects = estimates.groupBy(*correction.keys).agg(
            (F.sum(clipped_residual) / (F.count("*") + _PRIOR_SALES)).alias("effect")
        )
        stored_effects = store(effects, f"{model_dir}/{correction.name}")
        if correction is not CORRECTIONS[-1]:
            estimates = _apply_correction(estimates, stored_effects, correction)


def predict_prices(sales: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``predicted_price`` column using the saved model. Unseen or null group keys get no correction."""
    spark = sales.sparkSession
    estimates = _add_trend_estimate(sales, spark.read.parquet(f"{model_dir}/trend"))
    for correction in CORRECTIONS:
        estimates = _apply_correction(
            estimates, spark.read.parquet(f"{model_dir}/{correction.name}"), correction
        )
    price = F.rint(
        F.exp(F.greatest(F.least("estimate", F.lit(_MAX_LOG_PRICE)), F.lit(0.0)))
    )
    return estimates.select(*sales.columns, price.alias("predicted_price"))


def compute_median_errors(
    predictions: DataFrame, baseline_price: float | None
) -> dict[str, float]:
    """Compute the median absolute log error of the predictions and of a constant ``baseline_price``."""
    predictions_by_method = predictions.select(
        "sale_price",
        F.col("predicted_price").alias("median_error"),
        F.lit(baseline_price).cast("double").alias("baseline_median_error"),
    ).unpivot("sale_price", None, "method", "guess")
    error = F.abs(F.log(F.col("guess") / F.col("sale_price")))
    return dict(
        exact_quantiles(
            predictions_by_method, ["method"], error, {"median": 0.5}
        ).collect()
    )


def predict_sale_prices(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    last_training_year: int = 2020,
    published: str | None = None,
) -> DataFrame:
    """Train and save a valuation model, then predict prices for sales after ``last_training_year``.

    Returns one row per holdout sale. The report compares the model's median error with that of a baseline that always
    predicts the last training year's median price.
    """
    run = Run(spark, "predict_sale_prices", root)
    input_cols = [
        "row_id",
        *LOT,
        "neighborhood",
        "building_class_category",
        "gross_square_feet",
        "sale_year",
        "sale_price",
    ]
    sales = materialize(
        published_sales(spark, data_dir, stored=published).select(*input_cols)
    )
    year = F.col("sale_year")

    model_dir = run.path("models/valuation")
    fit_valuation(sales.filter(year <= last_training_year), model_dir)
    scored = predict_prices(sales.filter(year > last_training_year), model_dir)
    predictions = store(
        scored.select("row_id", "sale_price", "predicted_price"),
        run.path("prod/predicted_prices"),
    )

    baseline = median_prices(
        sales.filter(year == last_training_year), ["sale_year"]
    ).first()
    run.report(
        **compute_median_errors(
            predictions, baseline.median_price if baseline else None
        )
    )
    return predictions


def _add_trend_estimate(sales: DataFrame, trend: DataFrame) -> DataFrame:
    """Add the model features and a trend-based ``estimate``. Later years reuse the last training year's market effect."""
    level, slope, mean_year, last_year = trend.first()
    return sales.withColumns(
        {
            "code": category_code(),
            "size_band": F.coalesce(
                F.floor(F.log2("gross_square_feet") * _SIZE_BANDS_PER_DOUBLING),
                F.lit(-1),
            ),
            "market_year": F.least("sale_year", F.lit(last_year)),
            "estimate": level + slope * (F.col("sale_year") - mean_year),
        }
    )


def _apply_correction(
    estimates: DataFrame, effects: DataFrame, correction: Correction
) -> DataFrame:
    joined = skew_aware_join(estimates, effects, correction.keys, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")
