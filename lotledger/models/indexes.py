"""Price indexes that control for the mix of properties sold: median polish, repeat sales and hedonic regression."""

from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.deals import build_resale_pairs
from lotledger.analytics.published import classify_home_type, published_sales
from lotledger.models import equations
from lotledger.operators.cleaning import keep_rows, union_all
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.quantiles import exact_quantiles
from lotledger.rules import PUBLISHED_YEARS
from lotledger.schema import LOT, NEIGHBORHOOD_KEY
from lotledger.workspace import materialize


def fit_median_polish(sales: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Decompose log prices into neighborhood, category and year effects, returning a ``multiplier`` per factor level.

    Each iteration updates the factors in turn, setting their effects to the median residuals after subtracting the other
    two. Effects are kept in DataFrames, so factors can have any cardinality.
    """
    factors = {
        "neighborhood": F.concat_ws(
            "/", F.col("borough").cast("string"), "neighborhood"
        ),
        "category": F.col("building_class_category"),
        "year": F.col("sale_year").cast("string"),
    }
    price_counts = materialize(
        sales.withColumns(factors)
        .groupBy(*factors, F.log("sale_price").alias("log_price"))
        .count()
    )
    cardinalities = price_counts.agg(
        *[F.count_distinct(factor).alias(factor) for factor in factors]
    ).first()

    effects: dict[str, DataFrame] = {}
    for factor in list(factors) * num_iterations:
        joined = price_counts
        residual = F.col("log_price")
        for other, other_effects in effects.items():
            if other != factor:
                joined = skew_aware_join(
                    joined,
                    other_effects.select(
                        other, F.col("effect").alias(f"{other}_effect")
                    ),
                    [other],
                )
                residual -= F.col(f"{other}_effect")
        medians = exact_quantiles(
            joined,
            [factor],
            residual,
            {"effect": 0.5},
            weight="count",
            count_as="sale_count",
            max_groups=cardinalities[factor],
        )
        effects[factor] = materialize(medians)

    multiplier = F.exp("effect").alias("multiplier")
    return union_all(
        table.select(
            F.lit(factor).alias("factor"),
            F.col(factor).alias("level"),
            "sale_count",
            multiplier,
        )
        for factor, table in effects.items()
    )


def fit_repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Fit an annual repeat-sales price index per borough from resale ``pairs`` (Bailey, Muth and Nourse, 1963).

    The earliest year is the base year, at 100. Years not connected to it through resale pairs are omitted.
    """
    year_pair_stats = (
        pairs.select(
            "borough",
            F.year("previous_day").alias("bought"),
            F.year("sale_day").alias("sold"),
            "price_ratio",
        )
        .where(F.col("bought") != F.col("sold"))
        .groupBy("borough", "bought", "sold")
        .agg(F.count("*").alias("pairs"), F.sum(F.log("price_ratio")).alias("gain"))
    )
    schema = "borough tinyint, sale_year int, pair_count bigint, price_index double"
    return year_pair_stats.groupBy("borough").applyInPandas(
        equations.solve_year_levels, schema
    )


def fit_hedonic_regression(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least-squares regression per borough of log house price on log gross area, log land area, age and sale year.

    Boroughs with fewer than ``min_sales`` house sales of known size and age, or with no unique solution, are omitted.
    """
    terms = {
        "log_gross": F.log("gross_square_feet"),
        "log_land": F.log("land_square_feet"),
        "age": F.col("sale_year") - F.col("year_built"),
        f"years_since_{PUBLISHED_YEARS[0]}": F.col("sale_year") - PUBLISHED_YEARS[0],
    }
    names = [*terms, "log_price"]
    has_size_and_age = (
        F.least(
            *map(F.zeroifnull, ["gross_square_feet", "land_square_feet", "year_built"])
        )
        > 0
    )
    moments = (
        keep_rows(sales, (classify_home_type() == "house") & has_size_and_age)
        .withColumns({**terms, "log_price": F.log("sale_price")})
        .groupBy("borough")
        .agg(
            F.count("*").alias("sale_count"),
            F.array(*map(F.avg, names)).alias("means"),
            F.array(*[F.min(name) < F.max(name) for name in names]).alias("varies"),
            F.array(
                *[
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(names, 2)
                ]
            ).alias("covariances"),
        )
        .where(F.col("sale_count") >= min_sales)
    )
    schema = "borough tinyint, term string, coefficient double, sale_count bigint, r_squared double"
    return moments.mapInPandas(
        partial(equations.solve_regressions, list(terms)), schema
    )


def mix_adjusted_price_levels(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Estimate price multipliers for neighborhood, building category and year, each controlling for the other two.

    Returns one row per factor level. A sale's typical price is the product of its three multipliers.
    """
    return fit_median_polish(
        published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    )


def repeat_sales_index(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute a like-for-like price index from repeat sales of the same homes.

    Returns one row per borough and year, with the earliest year indexed to 100.
    """
    return fit_repeat_sales_index(
        build_resale_pairs(published_sales(spark, data_dir, *LOT, stored=published))
    )


def fit_price_drivers(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Estimate the effects of floor area, land area, age and sale year on house prices.

    Returns one row per borough and term of a log-price regression.
    """
    return fit_hedonic_regression(
        published_sales(spark, data_dir, "borough", stored=published)
    )
