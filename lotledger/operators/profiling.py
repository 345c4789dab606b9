"""Data profiling operators that summarize a DataFrame's schema and contents, each in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import is_missing, missing_to_null, recode_values
from lotledger.functions.values import (
    INFINITY_PATTERN,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    parse_as,
)
from lotledger.operators.cleaning import keep_rows
from lotledger.schema import FIELDS, TYPED_FIELDS

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
_INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type, and non-null and null counts."""
    column_stats = [
        F.struct(
            F.lit(name).alias("field"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return (
        df.agg(F.array(*column_stats).alias("columns"), F.count("*").alias("rows"))
        .select(F.inline("columns"), "rows")
        .withColumn("null_count", F.col("rows") - F.col("non_null_count"))
        .drop("rows")
    )


def bad_cells(
    raw: DataFrame, *lineage_columns: str, types: Mapping[str, str] = TYPED_FIELDS
) -> DataFrame:
    """Return one row per non-missing cell that fails to parse, with its ``field``, ``raw_value`` and ``reason``."""
    raw_value = F.col("raw_value")
    data_type = recode_values(F.col("field"), types)
    parse_failures = [
        F.when(data_type == name, F.isnull(parse_as(raw_value, name)))
        for name in sorted(set(types.values()))
    ]
    reason = (
        F.when(raw_value.rlike(INFINITY_PATTERN), "infinite")
        .when(
            raw_value.rlike(NUMBER_PATTERN) & (data_type != "timestamp_ntz"),
            "out_of_range",
        )
        .otherwise("malformed")
    )
    cells = raw.unpivot(list(lineage_columns), list(types), "field", "raw_value")
    return keep_rows(
        cells, ~is_missing(raw_value) & F.coalesce(*parse_failures)
    ).withColumn("reason", reason)


def infer_types(records: DataFrame) -> DataFrame:
    """Return the per-file ``value_count`` and ``inferred_type`` of the 21 fields in ``(file_name, cells)`` records.

    All values are checked, so a single non-numeric cell makes the column a string. Leading spaces are ignored.
    """
    text = F.col("text")
    type_index = (
        F.when(text.isNull(), _INFERRED_TYPES.index("empty"))
        .when(
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            _INFERRED_TYPES.index("bigint"),
        )
        .when(
            text.rlike(NUMBER_PATTERN) | text.isin("inf", "-inf"),
            _INFERRED_TYPES.index("double"),
        )
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    return (
        records.select(
            "file_name",
            "cells",
            F.posexplode(F.lit(list(FIELDS))).alias("position", "field"),
        )
        .withColumn("text", missing_to_null(F.ltrim(F.get("cells", "position"))))
        .groupBy("file_name", "field")
        .agg(
            F.count(text).alias("value_count"),
            F.lit(_INFERRED_TYPES)[F.max(type_index)].alias("inferred_type"),
        )
    )


def multiset_digest(*values: Column, weight: Column | int = 1) -> Column:
    """Return an order-independent checksum of a multiset of rows: the sum of their 64-bit hashes, as a string.

    Spark's hash skips nulls, so every value is followed by its position. A row with ``weight`` -1 cancels an identical
    row with ``weight`` 1.
    """
    hash_inputs = [
        column
        for position, value in enumerate(values)
        for column in (value, F.lit(position))
    ]
    return F.zeroifnull(
        F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)") * weight)
    ).cast("string")
