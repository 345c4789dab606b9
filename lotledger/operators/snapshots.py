"""Operators on the rolling extracts, where each monthly snapshot contains the preceding 12 months of sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import normalize_unit
from lotledger.operators.cleaning import (
    cast_columns,
    drop_incomplete_rows,
    keep_rows,
    move_apartments,
    normalize_null_tokens,
)
from lotledger.schema import FIELDS, LOT, SALE_KEY, TYPED_FIELDS

WINDOW_MONTHS = 12

SALE_KEY_SCHEMA = (
    "borough tinyint, block smallint, lot smallint, unit string, sale_day date"
)


def with_sale_key(raw: DataFrame) -> DataFrame:
    """Project raw sales to their key and typed ``sale_price``, passing through columns other than the 21 fields.

    The sale key consists of the lot, unit and sale day. It is unaffected by padding, number and date formatting, or
    whether the apartment number is embedded in the address. Key columns that fail to parse are null.
    """
    extra_columns = [name for name in raw.columns if name not in FIELDS]
    key_columns = [
        *LOT,
        normalize_unit(F.col("apartment_number")).alias("unit"),
        F.to_date("sale_date").alias("sale_day"),
    ]
    return (
        raw.transform(normalize_null_tokens, ["address", "apartment_number"])
        .transform(move_apartments)
        .transform(
            cast_columns,
            {name: TYPED_FIELDS[name] for name in (*LOT, "sale_price", "sale_date")},
        )
        .select(*key_columns, "sale_price", *extra_columns)
    )


def get_keyed_sales(raw: DataFrame) -> DataFrame:
    """Apply ``with_sale_key`` and drop rows with a missing lot or date."""
    return drop_incomplete_rows(with_sale_key(raw), SALE_KEY)


def get_unkeyed_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that ``get_keyed_sales`` drops."""
    sales = with_sale_key(raw.withColumn("original", F.struct("*")))
    return keep_rows(sales, F.greatest(*map(F.isnull, SALE_KEY))).select("original.*")


def deduplicate_by_load_order(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``row_id`` and ``sale_price`` of the last loaded row per sale key and ``extra_keys``."""
    latest_values = F.max("row_id").alias("row_id"), F.max_by(
        "sale_price", "row_id"
    ).alias("sale_price")
    return sales.groupBy(*SALE_KEY, *extra_keys).agg(*latest_values)


def get_latest_listings(sales: DataFrame) -> DataFrame:
    """Return the ``snapshot_date``, ``row_id`` and ``sale_price`` of the latest listing for each sale key."""
    latest = F.max(F.struct("snapshot_date", "row_id", "sale_price")).alias("latest")
    return sales.groupBy(*SALE_KEY).agg(latest).select(*SALE_KEY, "latest.*")


def collect_snapshot_dates(rolling: DataFrame) -> list[date]:
    """Return the distinct snapshot dates, oldest first. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        row.snapshot_date
        for row in rolling.select("snapshot_date").distinct().collect()
    )


def is_in_window(snapshot: Column) -> Column:
    """Check whether the sale is recent enough to be in the rolling window of ``snapshot``."""
    return F.col("sale_day") >= F.add_months(snapshot, -WINDOW_MONTHS)


def diff_snapshots(listings: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Return the sales that were added, repriced, withdrawn or aged out between consecutive ``snapshots``.

    ``listings`` has one row per sale key and snapshot, so each window partition is bounded by the number of snapshots.
    Each row is compared with the previous snapshot for additions and price changes, and with the next for removals.
    """
    snapshot_dates = F.lit(list(snapshots)).cast("array<date>")
    position = F.array_position(snapshot_dates, F.col("snapshot_date")).cast("int") - 1
    prev_snapshot = F.get(snapshot_dates, position - 1)
    next_snapshot = F.get(snapshot_dates, position + 1)
    sale_window = Window.partitionBy(*SALE_KEY).orderBy("snapshot_date")
    windowed = listings.withColumns(
        {
            "was_listed": F.lag("snapshot_date")
            .over(sale_window)
            .eqNullSafe(prev_snapshot),
            "stays_listed": F.lead("snapshot_date")
            .over(sale_window)
            .eqNullSafe(next_snapshot),
            "earlier_price": F.lag("sale_price").over(sale_window),
        }
    )

    def build_change(
        snapshot: Column,
        change_type: Column | str,
        old_price: Column | None,
        new_price: Column | None,
    ) -> Column:
        values = {
            "snapshot_date": snapshot,
            "change": change_type,
            "old_price": old_price,
            "new_price": new_price,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])

    snapshot_date = F.col("snapshot_date")
    price = F.col("sale_price")
    prev_price = F.col("earlier_price")
    upsert_event = F.when(
        ~F.col("was_listed"), build_change(snapshot_date, "added", None, price)
    ).when(
        prev_snapshot.isNotNull() & ~price.eqNullSafe(prev_price),
        build_change(snapshot_date, "repriced", prev_price, price),
    )
    removal_reason = F.when(is_in_window(next_snapshot), "withdrawn").otherwise(
        "aged_out"
    )
    removal_event = F.when(
        ~F.col("stays_listed"), build_change(next_snapshot, removal_reason, price, None)
    )
    return (
        windowed.select(*SALE_KEY, F.inline(F.array(upsert_event, removal_event)))
        .filter(F.isnotnull("change"))
        .select("snapshot_date", *SALE_KEY, "change", "old_price", "new_price")
    )


def merge_snapshot(merged: DataFrame, listed: DataFrame, snapshot: date) -> DataFrame:
    """Upsert the ``listed`` sales of the next ``snapshot`` into ``merged``.

    A sale that is missing from the snapshot while still in the rolling window is marked withdrawn. A sale that has aged
    out of an earlier window is also outside all later ones, so it stays valid.
    """
    incoming = listed.select(*SALE_KEY, F.struct("row_id", "sale_price").alias("new"))
    is_listed = F.isnotnull("new")
    snapshot_date = F.lit(snapshot)
    return merged.join(incoming, list(SALE_KEY), "full").select(
        *SALE_KEY,
        F.coalesce("new.row_id", "row_id").alias("row_id"),
        F.when(is_listed, F.col("new.sale_price"))
        .otherwise(F.col("sale_price"))
        .alias("sale_price"),
        F.coalesce("first_listed", snapshot_date).alias("first_listed"),
        F.when(is_listed, snapshot_date)
        .otherwise(F.col("last_listed"))
        .alias("last_listed"),
        (~is_listed & (F.col("withdrawn") | is_in_window(snapshot_date))).alias(
            "withdrawn"
        ),
    )


def version_prices(history: DataFrame, listed: DataFrame, snapshot: date) -> DataFrame:
    """Apply the next ``snapshot`` to an SCD Type 2 price ``history``, closing and opening validity periods."""
    version_columns = ["valid_from", "valid_to", "sale_price", "version"]
    latest = history.groupBy(*SALE_KEY).agg(
        *[F.max_by(name, "version").alias(name) for name in version_columns]
    )
    incoming = listed.select(*SALE_KEY, F.struct("sale_price").alias("new"))

    is_listed = F.isnotnull("new")
    is_open = F.isnotnull("version") & F.isnull("valid_to")
    is_unchanged = (
        is_listed & is_open & F.col("sale_price").eqNullSafe(F.col("new.sale_price"))
    )
    current_version = F.struct(
        "valid_from",
        F.when(~is_unchanged, F.lit(snapshot)).alias("valid_to"),
        "sale_price",
        "version",
    )
    new_version = F.struct(
        F.lit(snapshot).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.col("new.sale_price").alias("sale_price"),
        (F.zeroifnull("version") + 1).alias("version"),
    )
    return (
        latest.join(incoming, list(SALE_KEY), "full")
        .select(
            *SALE_KEY,
            F.inline(
                F.array(
                    F.when(is_open, current_version),
                    F.when(is_listed & ~is_unchanged, new_version),
                )
            ),
        )
        .filter(F.isnotnull("version"))
        .unionByName(history.filter(F.isnotnull("valid_to")))
    )


def reconcile(annual: DataFrame, rolling: DataFrame) -> DataFrame:
    """Return one row per sale key in the raw ``annual`` or ``rolling`` sales, with both prices and whether they match."""
    annual_sales = deduplicate_by_load_order(get_keyed_sales(annual)).select(
        *SALE_KEY, F.struct("sale_price").alias("annual")
    )
    rolling_sales = get_latest_listings(get_keyed_sales(rolling)).select(
        *SALE_KEY, F.struct("sale_price").alias("rolling")
    )
    annual_price = F.col("annual.sale_price")
    rolling_price = F.col("rolling.sale_price")
    verdict = (
        F.when(F.isnull("rolling"), "annual_only")
        .when(F.isnull("annual"), "rolling_only")
        .when(annual_price.eqNullSafe(rolling_price), "agree")
        .otherwise("differ")
    )
    return annual_sales.join(rolling_sales, list(SALE_KEY), "full").select(
        *SALE_KEY,
        annual_price.alias("annual_price"),
        rolling_price.alias("rolling_price"),
        F.coalesce(annual_price, rolling_price).alias("sale_price"),
        verdict.alias("verdict"),
    )
