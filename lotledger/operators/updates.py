"""Partial updates that overwrite individual fields of stored rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.sizing import broadcast_if_small, fits_broadcast
from lotledger.workspace import materialize

# Approximate number of buckets that the range of changed keys is divided into.
_NUM_KEY_BUCKETS = 1024

# Maximum number of individual range predicates. They enable file skipping, but more would cost too much per row.
_MAX_KEY_RANGES = 32


def merge_updates_by_key(
    updates: DataFrame,
    key: str = "row_id",
    order_by: Sequence[str] = ("updated_at", "update_id"),
) -> DataFrame:
    """Return one row per ``key`` with each field's last non-null value by ``order_by``, and its ``update_count``.

    This is a plain aggregation, so multiple updates to one row are partially aggregated before the shuffle.
    """
    fields = [name for name in updates.columns if name != key and name not in order_by]
    last_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_by))).alias(name)
        for name in fields
    ]
    return updates.groupBy(key).agg(*last_values, F.count("*").alias("update_count"))


def apply_updates(
    df: DataFrame,
    changes: DataFrame,
    key: str = "row_id",
    touched: Column | None = None,
) -> DataFrame:
    """Overwrite the shared columns of ``df`` with the non-null values of ``changes``.

    The integer ``key`` identifies a row in both. Empty strings do overwrite values, and no rows or columns are added.

    ``changes`` is broadcast if it is known to be small. Otherwise only the affected key ranges are shuffled.
    Corrections tend to affect a few files, so most rows usually bypass the join. A caller that has already materialized
    the changes and computed the key range predicate can pass it as ``touched`` to skip both steps.
    """
    shared_columns = [
        name for name in changes.columns if name != key and name in df.columns
    ]
    change_structs = changes.select(key, F.struct(*shared_columns).alias("_change"))
    if touched is None:
        change_structs = materialize(change_structs)

    def apply_changes(target_df: DataFrame) -> DataFrame:
        joined = target_df.join(broadcast_if_small(change_structs), key, "left")
        return joined.withColumns(
            {name: F.coalesce(f"_change.{name}", name) for name in shared_columns}
        ).select(*df.columns)

    if fits_broadcast(change_structs):
        return apply_changes(df)
    if touched is None:
        touched = in_changed_key_ranges(change_structs, key)
    return apply_changes(df.filter(touched)).unionByName(df.filter(~touched))


def select_rows_to_update(
    df: DataFrame,
    changes: DataFrame,
    key: str = "row_id",
    touched: Column | None = None,
) -> DataFrame:
    """Return the rows of ``df`` with a key in the materialized ``changes``, pushing ``touched`` down to the scan."""
    candidates = df.filter(
        in_changed_key_ranges(changes, key) if touched is None else touched
    )
    return candidates.join(broadcast_if_small(changes.select(key)), key, "left_semi")


def in_changed_key_ranges(changes: DataFrame, key: str = "row_id") -> Column:
    """Build a predicate for whether ``key`` is in a range that contains a changed key. It never evaluates to null.

    When expressed as ranges, both the predicate and its negation can be checked against Parquet statistics. The scans
    for affected and unaffected rows can then each skip files, instead of both reading every file.
    """
    min_key, max_key = changes.agg(
        F.zeroifnull(F.min(key)), F.zeroifnull(F.max(key))
    ).first()
    bucket = F.floor(F.col(key) / ((max_key - min_key) // _NUM_KEY_BUCKETS + 1))
    bucket_stats = changes.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    bucket_bounds = {
        bucket_id: (lower, upper)
        for bucket_id, lower, upper in bucket_stats
        if bucket_id is not None
    }

    starts = sorted(
        lower
        for bucket_id, (lower, _) in bucket_bounds.items()
        if bucket_id - 1 not in bucket_bounds
    )
    ends = sorted(
        upper
        for bucket_id, (_, upper) in bucket_bounds.items()
        if bucket_id + 1 not in bucket_bounds
    )
    if len(starts) > _MAX_KEY_RANGES:
        return (
            F.isnotnull(key)
            & F.col(key).between(min_key, max_key)
            & bucket.isin(*bucket_bounds)
        )
    return F.isnotnull(key) & reduce(
        or_, map(F.col(key).between, starts, ends), F.lit(False)
    )
