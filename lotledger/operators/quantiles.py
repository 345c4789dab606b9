"""Exact per-group quantiles that never load an entire group into one task.

Spark's ``median`` and ``percentile`` keep all distinct values of a group in one in-memory buffer. This module instead
partitions values into narrow buckets distributed across the cluster. A group's bucket counts identify the bucket that
contains each target rank, and only the distinct values in those buckets are sorted.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.sizing import estimate_scan_bytes

# Minimum and maximum resolution: the number of buckets between a value and e times that value.
_COARSEST, _FINEST = 8, 32_768

# Keeps shifted logs positive: the natural log of the smallest positive double is greater than -746.
_LOG_OFFSET = 746

# Broadcast limit on groups * quantiles. Each quantile needs at most two buckets per group.
_MAX_BROADCAST_QUANTILES = 100_000

_BUCKET_KEYS = ["_group", "_bucket"]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    count_as: str | None = None,
    sum_as: str | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Return one row per group of ``keys``, with a column for each entry in ``quantiles``.

    Quantile p is the value at position p * (n - 1) of the sorted values, with linear interpolation. A null key forms
    its own group, and rows with a null value are ignored. ``weight`` names a column of frequency weights.
    ``count_as`` and ``sum_as`` name optional output columns for each group's count and sum.

    By default ``df`` is scanned once and its distinct values are shuffled. If ``max_groups`` is small enough for a
    broadcast, it is scanned twice with almost no shuffle, which is much cheaper when ``df`` reads a stored table.
    """
    numeric_value = (F.col(value) if isinstance(value, str) else value).cast("double")
    values = df.select(
        *keys,
        numeric_value.alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_rows"),
    )
    bucket_columns = [
        F.struct(*keys).alias("_group"),
        _bucket(df).alias("_bucket"),
        "_value",
        "_rows",
    ]

    if (
        max_groups is not None
        and max_groups * len(quantiles) <= _MAX_BROADCAST_QUANTILES
    ):
        values = values.select(*bucket_columns)
        target_buckets = F.broadcast(_find_quantile_buckets(values, quantiles.values()))
        candidates = (
            values.join(target_buckets, _BUCKET_KEYS)
            .groupBy(*target_buckets.columns, "_value")
            .agg(F.sum("_rows").alias("_rows"))
        )
    else:
        # Both sides of the join reuse this shuffle, so Spark computes it only once.
        value_counts = values.groupBy(*keys, "_value").agg(
            F.sum("_rows").alias("_rows")
        )
        values = value_counts.select(*bucket_columns).repartition(*_BUCKET_KEYS)
        candidates = values.join(
            _find_quantile_buckets(values, quantiles.values()).hint("shuffle_hash"),
            _BUCKET_KEYS,
        )

    cumulative_count = F.expr(
        "_offset + sum(_rows) OVER (PARTITION BY _group, _bucket ORDER BY _value NULLS LAST)"
    )
    totals = [
        F.max(column).alias(name)
        for column, name in (("_count", count_as), ("_sum", sum_as))
        if name
    ]
    quantile_columns = [
        _interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    group_stats = (
        candidates.withColumn("_end", cumulative_count)
        .groupBy("_group")
        .agg(*totals, *quantile_columns)
    )
    return group_stats.select("_group.*", *group_stats.columns[1:])


def median_prices(sales: DataFrame, keys: Sequence[str], **options) -> DataFrame:
    """Return each group's ``sale_count`` and exact ``median_price``. ``options`` are passed to ``exact_quantiles``."""
    return exact_quantiles(
        sales,
        keys,
        "sale_price",
        {"median_price": 0.5},
        count_as="sale_count",
        **options,
    )


def _bucket(df: DataFrame) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``_value``. Zero and null share bucket 0.

    Resolution scales with the square root of the input size, so bucket count and bucket size both grow at that rate.
    """
    resolution = min(max(math.isqrt(estimate_scan_bytes(df)) // 64, _COARSEST), _FINEST)
    magnitude = (F.log(F.abs("_value")) + _LOG_OFFSET) * resolution
    return F.coalesce(F.floor(F.signum("_value") * magnitude), F.lit(0))


def _find_quantile_buckets(
    values: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Return the buckets that contain the quantiles, each with its group's totals and the count of preceding rows."""
    running_window = "PARTITION BY _group ORDER BY _bucket"
    group_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        values.groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("sum(_rows) FILTER (WHERE _value IS NOT NULL) AS _rows"),
            F.expr("sum(_value * _rows) AS _total"),
        )
        .selectExpr(
            "*",
            f"sum(_rows) OVER ({running_window}) AS _end",
            f"sum(_rows) OVER ({group_window}) AS _count",
            f"sum(_total) OVER ({group_window}) AS _sum",
        )
        .filter(
            " OR ".join(
                condition
                for probability in probabilities
                for condition in _bounding_value_predicates(probability)
            )
        )
        .selectExpr(*_BUCKET_KEYS, "_count", "_sum", "_end - _rows AS _offset")
    )


def _quantile_position_sql(probability: float) -> str:
    """Return SQL for a quantile's zero-based position among the ``_count`` sorted values of its group."""
    return f"(_count - 1) * double({float(probability)})"


def _bounding_value_predicates(probability: float) -> list[str]:
    """Return SQL predicates for whether ``[_end - _rows, _end)`` contains the quantile position's floor and ceiling."""
    return [
        f"{round_fn}({_quantile_position_sql(probability)}) BETWEEN _end - _rows AND _end - 1"
        for round_fn in ("floor", "ceil")
    ]


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = (
        F.expr(f"max(_value) FILTER (WHERE {condition})")
        for condition in _bounding_value_predicates(probability)
    )
    fraction = F.expr(f"max({_quantile_position_sql(probability)} % 1)")
    return lower + (upper - lower) * fraction
