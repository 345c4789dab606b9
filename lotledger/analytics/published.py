"""The published sales dataset, which is the input to all market metrics and models.

Every analytics and model job accepts ``published``, the path to a table written by ``store_published_sales``. If it is
set, the job reads that table instead of cleaning the raw sales again.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import category_code
from lotledger.operators.cleaning import filter_years, keep_rows
from lotledger.plans.cleaning import load_market_sales
from lotledger.reports import Run
from lotledger.rules import FLAT_CODES, HOUSE_CODES, PUBLISHED_YEARS
from lotledger.schema import MARKET_COLUMNS, MARKET_SCHEMA
from lotledger.workspace import store


def published_sales(
    spark: SparkSession,
    data_dir: str | None,
    *required_cols: str,
    years: Iterable[int] = PUBLISHED_YEARS,
    where: Column | str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Load market sales for the published ``years`` that match ``where`` and have no nulls in ``required_cols``.

    Sales are cleaned on the fly, and column pruning limits the work to the columns a query uses. If ``stored`` is set,
    the table at that path is read instead, with the filters pushed down to the scan.
    """
    years = [year for year in years if year in PUBLISHED_YEARS]
    conditions = [F.isnotnull(name) for name in required_cols]
    if where is not None:
        conditions.append(F.expr(where) if isinstance(where, str) else where)
    if stored:
        sales = spark.read.schema(
            f"row_id bigint, {MARKET_SCHEMA}, sale_year int"
        ).parquet(stored)
        return sales.filter(reduce(and_, conditions, F.col("sale_year").isin(years)))
    sales = filter_years(load_market_sales(spark, data_dir), years).withColumn(
        "sale_year", F.year("sale_date")
    )
    return keep_rows(sales, reduce(and_, conditions)) if conditions else sales


def store_published_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the sales once into ``prod/published_sales``, a typed table partitioned by year, for many figures to read.

    It is used only where it is named, and must be stored again when the raw sales change.
    """
    sales = published_sales(spark, data_dir).select(
        "row_id", *MARKET_COLUMNS, "sale_year"
    )
    return store(
        sales,
        Run(spark, "store_published_sales", root).path("prod/published_sales"),
        "sale_year",
    )


def classify_home_type() -> Column:
    """Classify a sale as ``house``, ``flat`` or ``other`` by its building category."""
    code = category_code()
    return (
        F.when(code.isin(*HOUSE_CODES), "house")
        .when(code.isin(*FLAT_CODES), "flat")
        .otherwise("other")
    )
