"""Jobs that process the monthly rolling extracts, whose 12-month windows overlap each other and the annual files."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.profiling import multiset_digest
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.snapshots import (
    SALE_KEY_SCHEMA,
    get_keyed_sales,
    deduplicate_by_load_order,
    merge_snapshot,
    reconcile,
    diff_snapshots,
    collect_snapshot_dates,
    get_unkeyed_rows,
    version_prices,
)
from lotledger.reports import Run
from lotledger.schema import SALE_KEY
from lotledger.sources.stores import MonthlyTable
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize, store

LATE_AFTER_DAYS = 60


def merged_sales_table(run: Run) -> MonthlyTable:
    """Return the table of all sales listed in any snapshot. Each merged snapshot is committed as one step."""
    columns = "row_id bigint, sale_price double, first_listed date, last_listed date, withdrawn boolean"
    return MonthlyTable(
        run.spark, run.path("prod/rolling_sales"), f"{SALE_KEY_SCHEMA}, {columns}"
    )


def price_history(run: Run) -> MonthlyTable:
    """Return the SCD Type 2 table of each sale's published prices and their validity periods."""
    schema = f"{SALE_KEY_SCHEMA}, valid_from date, valid_to date, sale_price double, version int"
    return MonthlyTable(run.spark, run.path("prod/price_history"), schema)


class SnapshotLoad:
    """Incrementally loads the ``rolling`` extracts into a table, one snapshot at a time, oldest first.

    A snapshot can only affect sales listed in it or the previous one, so only their month partitions are read and
    written.

    The table's log records each snapshot's row count and digest to detect late-arriving files and reissued snapshots.
    In either case, the table is rolled back to before that snapshot and reloaded from there.
    """

    def __init__(self, table: MonthlyTable, rolling: DataFrame):
        self._table = table
        snapshot_date = F.col("snapshot_date").cast("string")
        checksum = F.concat_ws(
            ":", F.count("*"), multiset_digest(*map(F.col, rolling.columns))
        )
        # Collects only one row per snapshot to the driver.
        self._editions = dict(rolling.groupBy(snapshot_date).agg(checksum).collect())

        loaded = self._loaded()
        changed = [
            day
            for day, checksum in self._editions.items()
            if checksum != loaded.get(day, {}).get("edition")
        ]
        start_date = min(changed, default=str(date.max))
        self.reloaded = sorted(day for day in loaded if day >= start_date)
        if missing := [day for day in self.reloaded if day not in self._editions]:
            raise ValueError(
                f"snapshot {missing[0]} must be loaded again, but the input no longer has it"
            )
        self._pending = sorted(day for day in self._editions if day >= start_date)
        self.pending_rows = rolling.filter(
            F.col("snapshot_date") >= date.fromisoformat(start_date)
        )

    def apply(
        self, merge_fn: Callable[[DataFrame, DataFrame, date], DataFrame]
    ) -> DataFrame:
        """Merge each pending snapshot into the affected month partitions with ``merge_fn``, and return the table."""
        if self.reloaded:
            self._table.rewind(self._loaded()[self.reloaded[0]]["steps_before"])
        if self._pending:
            listings = materialize(
                deduplicate_by_load_order(
                    get_keyed_sales(self.pending_rows), "snapshot_date"
                ),
                "snapshot_date",
            )
            by_snapshot = listings.groupBy(F.col("snapshot_date").cast("string"))
            months_by_snapshot = dict(
                by_snapshot.agg(F.collect_set(self._table.month())).collect()
            )
            for day in self._pending:
                snapshot_date = date.fromisoformat(day)
                listed_months = months_by_snapshot.get(day, [])
                existing = self._table.read(
                    listed_months + self._table.last_record().get("listed_months", [])
                )
                merged = merge_fn(
                    existing,
                    listings.filter(F.col("snapshot_date") == snapshot_date),
                    snapshot_date,
                )
                log_entry = {
                    "edition": self._editions[day],
                    "steps_before": self._table.step_count(),
                }
                self._table.replace(
                    day,
                    merged,
                    listed_months=listed_months,
                    loaded=self._loaded() | {day: log_entry},
                )
        return self._table.read()

    def _loaded(self) -> dict[str, dict]:
        return self._table.last_record().get("loaded", {})


def compute_listing_delays(rolling: DataFrame) -> DataFrame:
    """Summarize the delay in days from sale to first listing, per borough and snapshot.

    Sales in the earliest snapshot are excluded, since they may have been listed before.
    """
    earliest_snapshot = rolling.agg(F.min("snapshot_date")).first()[0]
    group_keys = ["borough", "first_listed"]
    delays = materialize(
        get_keyed_sales(rolling)
        .groupBy(*SALE_KEY)
        .agg(F.min("snapshot_date").alias("first_listed"))
        .filter(F.col("first_listed") > F.lit(earliest_snapshot))
        .groupBy(*group_keys, F.datediff("first_listed", "sale_day").alias("days"))
        .count()
    )
    medians = exact_quantiles(
        delays,
        group_keys,
        "days",
        {"median_days": 0.5},
        weight="count",
        count_as="new_sales",
    )
    late_count = F.when(F.col("days") > LATE_AFTER_DAYS, F.col("count")).otherwise(0)
    tail_stats = delays.groupBy(*group_keys).agg(
        F.max("days").alias("max_days"), F.sum(late_count).alias("late_sales")
    )
    return medians.join(tail_stats, group_keys)


def merge_rolling_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the monthly extracts into a table with one row per sale.

    Each sale has its latest price, the first and last snapshot that listed it, and whether it was withdrawn. Rows
    without a lot or a date are quarantined. Subsequent runs are incremental.
    """
    run = Run(spark, "merge_rolling_snapshots", root)
    load = SnapshotLoad(
        merged_sales_table(run), read_table(spark, data_dir, "rolling_sales")
    )
    unkeyed = get_unkeyed_rows(load.pending_rows)
    quarantine_path = run.path("quarantine/rolling_sales")
    for snapshot_date in load.reloaded:
        store(
            unkeyed.drop("snapshot_date").limit(0),
            f"{quarantine_path}/snapshot_date={snapshot_date}",
        )
    unkeyed.write.option("partitionOverwriteMode", "dynamic").parquet(
        quarantine_path, "overwrite", "snapshot_date"
    )
    return load.apply(merge_snapshot)


def diff_rolling_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change log between consecutive monthly extracts.

    Returns one row per snapshot and sale that was ``added``, ``repriced``, ``withdrawn`` or ``aged_out``, with the old
    and new prices.
    """
    rolling = read_table(spark, data_dir, "rolling_sales")
    return diff_snapshots(
        deduplicate_by_load_order(get_keyed_sales(rolling), "snapshot_date"),
        collect_snapshot_dates(rolling),
    )


def rolling_price_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 price history for each sale, so that metrics can be rebuilt as of any earlier month.

    Stores one row per sequence of consecutive snapshots at the same price. ``valid_to`` is null for current versions.
    """
    history = price_history(Run(spark, "rolling_price_history", root))
    return SnapshotLoad(history, read_table(spark, data_dir, "rolling_sales")).apply(
        version_prices
    )


def reconcile_rolling_with_annual(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the rolling and annual sales, and store a single deduplicated history.

    The annual price takes precedence. ``verdict`` says whether the sources agree, differ, or only one has the sale.
    """
    reconciled = reconcile(
        read_table(spark, data_dir, "sales_raw"),
        read_table(spark, data_dir, "rolling_sales"),
    )
    return store(
        reconciled,
        Run(spark, "reconcile_rolling_with_annual", root).path("prod/sales_history"),
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the publication lag of sales, which indicates how complete the latest months are.

    Returns one row per borough and snapshot, with the median and maximum delay of its new sales and the number delayed
    by over 60 days.
    """
    return compute_listing_delays(read_table(spark, data_dir, "rolling_sales"))
