"""Streaming jobs for new sales, monthly totals, the latest sale per lot and low-price alerts.

A sale can be corrected at any time, so there are no watermarks and late data is never dropped. All state is updated
through aggregations, which Spark partially aggregates before the shuffle, reducing a hot key to one row per task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators.cleaning import (
    cast_columns,
    drop_incomplete_rows,
    filter_min_price,
    filter_years,
)
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.profiles import clean_market
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.snapshots import (
    SALE_KEY_SCHEMA,
    get_keyed_sales,
    get_latest_listings,
)
from lotledger.reports import Run
from lotledger.rules import PRICE_FLOOR
from lotledger.schema import LOT, NEIGHBORHOOD_KEY, SALE_KEY
from lotledger.sources.stores import AppendTable, MonthlyTable, UpsertTable
from lotledger.sources.tables import read_table, stream_table
from lotledger.streaming.sinks import append_once, start_foreach_batch_sink
from lotledger.workspace import materialize

HISTORY_YEARS = range(2019, 2022)
_PEER_GROUP_KEYS = (*NEIGHBORHOOD_KEY, "category")


def sales_feed(run: Run) -> AppendTable:
    """Return the table of all emitted (sale, price) pairs."""
    return AppendTable(
        run.spark, run.path("prod/sales_feed"), f"{SALE_KEY_SCHEMA}, sale_price double"
    )


def monthly_metrics_table(run: Run) -> UpsertTable:
    """Return the table of market sale metrics per borough and month. A month with no sales left has a count of 0."""
    schema = "borough tinyint, sale_month date, sale_count bigint, total_price double, mean_price double"
    return UpsertTable(
        run.spark, run.path("prod/monthly_sales"), schema, ["borough", "sale_month"]
    )


def latest_sales_table(run: Run) -> UpsertTable:
    """Return the table of each lot's latest market sale and sale count."""
    sale_schema = (
        "row_id bigint, sale_date timestamp_ntz, sale_price double, sale_count bigint"
    )
    schema = f"borough tinyint, block smallint, lot smallint, {sale_schema}"
    return UpsertTable(run.spark, run.path("prod/latest_sale_per_lot"), schema, LOT)


def price_alerts(run: Run) -> AppendTable:
    """Return the table of listed sales priced well below their peer group's median."""
    peer_group_schema = "borough tinyint, neighborhood string, category string"
    schema = f"row_id bigint, snapshot_date date, {peer_group_schema}, sale_price double, usual_price double"
    return AppendTable(run.spark, run.path("prod/price_alerts"), schema)


def start_sales_feed(
    run: Run, rolling_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Emit each market sale once per distinct price.

    A (sale, price) pair is new if its first and last batch timestamps are equal. ``dropDuplicates`` would also work,
    but it shuffles every duplicate of a sale to a single task.
    """
    deduplicated_df = (
        filter_min_price(get_keyed_sales(rolling_df))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SALE_KEY, "sale_price")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return start_foreach_batch_sink(
        run,
        deduplicated_df.filter("is_new").drop("is_new"),
        partial(append_once, sales_feed(run)),
        interval,
    )


def start_monthly_metrics(
    run: Run, rolling_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each sale's current price and recompute the metrics for the months affected by each batch.

    Recomputing instead of applying deltas ensures that a mistyped price has no residual effect once corrected. The
    prices are the stream's only state. They are partitioned by month, and a batch reads and writes only its own months.
    """
    schema = f"{SALE_KEY_SCHEMA}, snapshot_date date, row_id bigint, sale_price double"
    prices_table = MonthlyTable(run.spark, run.path("stage/current_prices"), schema)
    metrics_table = monthly_metrics_table(run)

    def update_metrics(step: str, batch_df: DataFrame) -> None:
        listings_df = materialize(get_latest_listings(get_keyed_sales(batch_df)))
        # Safe to collect: there is at most one row per calendar month.
        months = [
            month
            for (month,) in listings_df.select(prices_table.month())
            .distinct()
            .collect()
        ]
        if not prices_table.ends_with(step):
            prices_table.replace(
                step,
                get_latest_listings(prices_table.read(months).unionByName(listings_df)),
            )
        price = F.when(F.col("sale_price") >= PRICE_FLOOR, F.col("sale_price"))
        agg_exprs = (
            F.count(price).alias("sale_count"),
            F.sum(price).alias("total_price"),
            F.avg(price).alias("mean_price"),
        )
        by_month = prices_table.read(months).groupBy(
            "borough", F.trunc("sale_day", "month").alias("sale_month")
        )
        metrics_table.append(step, by_month.agg(*agg_exprs))

    return start_foreach_batch_sink(run, rolling_df, update_metrics, interval)


def start_latest_sales(
    run: Run, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each lot's latest market sale and running sale count."""
    sales_df = (
        cast_columns(raw_df)
        .transform(filter_min_price)
        .transform(filter_years)
        .transform(drop_incomplete_rows, LOT)
    )
    latest_sale = F.max(F.struct("sale_date", "row_id", "sale_price")).alias("latest")
    lots_df = (
        sales_df.groupBy(*LOT)
        .agg(latest_sale, F.count("*").alias("sale_count"))
        .select(*LOT, "latest.*", "sale_count")
    )
    return start_foreach_batch_sink(
        run, lots_df, partial(append_once, latest_sales_table(run)), interval
    )


def start_price_alerts(
    run: Run,
    incoming_df: DataFrame,
    history_df: DataFrame,
    threshold_ratio: float = 0.75,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on market sales below ``threshold_ratio`` of their peer group's median in the static ``history_df``."""
    column_renames = {"building_class_category": "category"}
    medians_df = materialize(
        exact_quantiles(
            history_df.withColumnsRenamed(column_renames),
            _PEER_GROUP_KEYS,
            "sale_price",
            {"usual_price": 0.5},
        )
    )
    alerts_table = price_alerts(run)

    def write_alerts(step: str, batch_df: DataFrame) -> None:
        joined_df = skew_aware_join(
            batch_df, medians_df, _PEER_GROUP_KEYS, spread_by=["row_id"]
        )
        alerts_table.append(
            step,
            joined_df.filter(
                F.col("sale_price") < threshold_ratio * F.col("usual_price")
            ),
        )

    sales_df = incoming_df.withColumnsRenamed(column_renames).select(
        "row_id", "snapshot_date", *_PEER_GROUP_KEYS, "sale_price"
    )
    return start_foreach_batch_sink(run, sales_df, write_alerts, interval)


def stream_new_rolling_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit each market sale in the rolling extracts the first time it appears with a given price.

    Processes data added since the last run and returns the full feed.
    """
    run = Run(spark, "stream_new_rolling_sales", root)
    start_sales_feed(
        run, stream_table(spark, data_dir, "rolling_sales")
    ).awaitTermination()
    return sales_feed(run).read()


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the sale count, total price and mean price per borough and month from the rolling extracts.

    Each sale is counted once, at its price in the latest snapshot. Processes data added since the last run and returns
    the current metrics.
    """
    run = Run(spark, "stream_monthly_sales", root)
    start_monthly_metrics(
        run, stream_table(spark, data_dir, "rolling_sales")
    ).awaitTermination()
    return monthly_metrics_table(run).read().filter(F.col("sale_count") > 0)


def stream_latest_sale_per_lot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each lot's latest sale price and sale count.

    A late-arriving older sale only increments the count. Processes data added since the last run and returns one
    row per lot.
    """
    run = Run(spark, "stream_latest_sale_per_lot", root)
    start_latest_sales(
        run, stream_table(spark, data_dir, "sales_raw")
    ).awaitTermination()
    return latest_sales_table(run).read()


def stream_low_price_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag newly listed sales priced below 75% of their peer group's recent median.

    Peer groups are defined by neighborhood and category. Processes data added since the last run and returns all
    alerts so far.
    """
    run = Run(spark, "stream_low_price_alerts", root)
    patches_df = read_table(spark, data_dir, "address_patches")
    history_df = filter_years(
        clean_market(read_table(spark, data_dir, "sales_raw"), patches_df),
        HISTORY_YEARS,
    )
    incoming_df = clean_market(
        stream_table(spark, data_dir, "rolling_sales"), patches_df
    )
    start_price_alerts(run, incoming_df, history_df).awaitTermination()
    return price_alerts(run).read()
