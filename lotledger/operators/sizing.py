"""DataFrame size estimates, and the join and partitioning strategies that depend on them."""

from pyspark.sql import DataFrame

_KIB, _MIB = 1024, 1024 * 1024

# Tables up to this size, such as manually maintained rules, are broadcast even if auto-broadcast is disabled.
TINY_BYTES = 128 * _KIB


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job: the file size for a stored table, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the estimated total size of the sources that ``df`` reads, or a very large value if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= max(
        df.sparkSession._jconf.autoBroadcastJoinThreshold(), TINY_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a join on unique keys: broadcast ``df`` if it fits, otherwise sort-merge so neither side is broadcast."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def ensure_min_parallelism(df: DataFrame, for_python: bool = False) -> DataFrame:
    """Repartition a scan that has far fewer input splits than cores, ahead of expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle. Decoding in Python costs far
    more than a shuffle, so ``for_python`` conservatively assumes one split per full row group.
    """
    size_bytes = estimate_size_bytes(df)
    bytes_per_task, bytes_per_split = (
        (64 * _KIB, 128 * _MIB) if for_python else (256 * _KIB, 4 * _MIB)
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // bytes_per_split + 1)
        else df
    )


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition small, compute-heavy data to a fixed partition count, as Spark would choose too few based on size."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions)
