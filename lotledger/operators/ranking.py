"""Ranking operators that avoid sorting an entire group or DataFrame in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.workspace import materialize

_NUM_SALTS = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``n`` rows before the shuffle, but only up to ``windowGroupLimitThreshold``. Above that
    threshold, a salted first pass serves the same purpose.
    """

    def rank_and_limit(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *keys, F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS)))
    return rank_and_limit(df, *keys)


def most_frequent_per_group(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the row with the highest ``count`` in each group, breaking ties by the smallest ``value``."""
    return top_n_per_group(counts, keys, [F.desc("count"), value], 1).drop("place")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_column``. ``order_by`` must not produce ties.

    Each range partition is numbered by its own task, then offset by the row counts of the preceding partitions. One
    row per partition is collected to the driver.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )

    offsets, preceding_rows = {}, 0
    for partition_id, row_count, min_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - min_id
        preceding_rows += row_count
    offset = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )[F.col("_range")]
    return sorted_df.withColumn(
        output_column, (F.col("_serial") + offset).cast("int")
    ).drop(*position_columns)
