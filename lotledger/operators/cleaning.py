"""Composable cleaning steps. Each takes a DataFrame first, so they chain with ``DataFrame.transform``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.addresses import split_address
from lotledger.functions.text import missing_to_null
from lotledger.functions.values import infinite_to_null, is_parse_failure, parse_as
from lotledger.operators.joins import skew_aware_join
from lotledger.rules import PRICE_FLOOR, PUBLISHED_YEARS
from lotledger.schema import FIELDS, TYPED_FIELDS
from lotledger.workspace import materialize

# Number of leading hash bits used as a row's bucket ID. This caps the bucket table at 13 MB of values for any input.
_SLOT_BITS = 19


@lru_cache(maxsize=256)
def _get_cached_expression(
    session: SparkSession, function: Callable[..., Column], name: str, *arguments: str
) -> Column:
    """Apply ``function`` to the named column. Cached per session, as building the expression takes hundreds of JVM calls."""
    return function(F.col(name), *arguments)


def normalize_column_names(table: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with ``_``, e.g. ``SALE PRICE`` becomes ``sale_price``."""
    names = [name.strip().lower().replace(" ", "_") for name in table.columns]
    return table if names == table.columns else table.toDF(*names)


def strip_leading_spaces(table: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Trim leading spaces from ``fields``. Values containing only spaces become empty strings."""
    return table.withColumns({name: F.ltrim(name) for name in fields})


def normalize_null_tokens(
    table: DataFrame, fields: Iterable[str] = FIELDS
) -> DataFrame:
    """Replace empty strings and missing-value tokens such as ``N/A`` with null."""
    return table.withColumns(
        {
            name: _get_cached_expression(table.sparkSession, missing_to_null, name)
            for name in fields
        }
    )


def keep_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Filter rows on computed columns like ``where``, but without predicate pushdown.

    Spark pushes a ``where`` below the projections it depends on, which parses the same values twice. Constraint
    propagation also repeats the predicate for every subset of the downstream derived columns, which exhausts memory at
    21 columns. Exploding an array of zero or one elements selects the same rows and avoids both optimizer rules. It
    also starts a new codegen method, which keeps the methods of wide plans small enough for the JVM to compile.
    """
    return table.select(
        "*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")
    ).drop("_kept")


def drop_blank_rows(table: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Drop rows whose ``fields`` are all null. Other columns, such as lineage, are ignored."""
    return keep_rows(table, F.isnotnull(F.coalesce(*fields)))


def drop_incomplete_rows(table: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``fields``."""
    return keep_rows(table, reduce(and_, map(F.isnotnull, fields)))


def deduplicate_with_counts(
    table: DataFrame, row_id: str = "row_id", fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Deduplicate on ``fields``, keeping the row with the lowest ``row_id`` and adding the group size as ``copies``.

    Comparison is null-safe. Rows are first counted by hash, and those whose hash is known to be unique skip the shuffle.
    The rest are grouped by their field values, so hash collisions never merge distinct rows. Duplicates are combined
    map-side before both shuffles, so a heavily duplicated row causes no skew.
    """
    other_cols = [
        name for name in table.columns if name != row_id and name not in fields
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        first_row = F.min(F.struct(row_id, *other_cols)).alias("_first")
        # Spark shuffles these groups in sorted order, which keeps similar rows adjacent and improves compression.
        return (
            df.groupBy(*fields)
            .agg(first_row, F.count("*").alias("copies"))
            .select("_first.*", *fields, "copies")
        )

    if table.isStreaming:
        return deduplicate(table)
    hashed = table.withColumn("_hash", F.xxhash64(*fields))
    bucket = F.shiftrightunsigned("_hash", 64 - _SLOT_BITS)
    # The number of duplicate hashes grows with the input, so broadcast only the min and max of each bucket.
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bounds = F.min("_hash").alias("_least"), F.max("_hash").alias("_greatest")
    hash_ranges = F.broadcast(
        materialize(duplicate_hashes.groupBy(bucket.alias("_slot")).agg(*bounds))
    )

    maybe_duplicate = (bucket == F.col("_slot")) & F.col("_hash").between(
        F.col("_least"), F.col("_greatest")
    )
    unique_df = (
        hashed.join(hash_ranges, maybe_duplicate, "left_anti")
        .drop("_hash")
        .withColumn("copies", F.lit(1).cast("bigint"))
    )
    return deduplicate(
        hashed.join(hash_ranges, maybe_duplicate, "left_semi")
    ).unionByName(unique_df)


def filter_min_price(table: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Keep rows whose parsed ``sale_price`` is finite and at least ``floor``."""
    return keep_rows(table, infinite_to_null(F.col("sale_price")) >= floor)


def filter_contains(table: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``text``. Matching is case-sensitive, and nulls never match."""
    return table.filter(F.col(column).contains(text))


def filter_years(table: DataFrame, years: Iterable[int] = PUBLISHED_YEARS) -> DataFrame:
    """Keep rows whose parsed ``sale_date`` falls in one of ``years``."""
    return keep_rows(table, F.year("sale_date").isin(*years))


def patch_by_key(
    table: DataFrame, patches: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Update matching rows from ``patches``, which must be unique on ``key``. Patches never add or drop rows or columns.

    Each non-null patch value overwrites the column of the same name and is cast to that column's type. If ``flag`` is
    given, a boolean column with that name indicates whether a patch matched.
    """
    types = dict(table.dtypes)
    update_cols = [name for name in patches.columns if name != key and name in types]
    patch_structs = patches.select(key, F.struct(*update_cols).alias("_patch"))

    def apply_patch(name: str) -> Column:
        new_value = F.col(f"_patch.{name}")
        return (
            F.when(F.isnotnull(new_value), new_value.try_cast(types[name]))
            .otherwise(F.col(name))
            .alias(name)
        )

    columns = [apply_patch(name) if name in update_cols else name for name in types]
    flag_cols = [F.isnotnull("_patch").alias(flag)] if flag else []
    return skew_aware_join(table, patch_structs, [key], "left").select(
        *columns, *flag_cols
    )


def fill_nulls(table: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with the per-column values in ``defaults``."""
    return table.fillna(dict(defaults))


def cast_columns(
    table: DataFrame,
    types: Mapping[str, str] = TYPED_FIELDS,
    strict: bool = False,
    count_bad_as: str | None = None,
) -> DataFrame:
    """Cast string columns to ``types``.

    Values that are present but can't be parsed become null. With ``strict``, they fail the job instead, with an error
    giving the column name, the raw value and the row's lineage. If ``count_bad_as`` is given, a column with that name
    holds each row's number of parse failures.
    """
    parsed_cols = {
        name: _get_cached_expression(
            table.sparkSession, _build_parse_expression, name, data_type
        )
        for name, data_type in types.items()
    }
    columns = {
        name: (
            _raise_on_parse_failure(table, name, types[name], parsed)
            if strict
            else parsed
        )
        for name, parsed in parsed_cols.items()
    }
    if count_bad_as:
        failure_flags = [
            is_parse_failure(F.col(name), parsed).cast("int")
            for name, parsed in parsed_cols.items()
        ]
        columns[count_bad_as] = reduce(add, failure_flags)
    return table.withColumns(columns)


def _build_parse_expression(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, repeating the expression so subexpression elimination gives it its own method.

    Inlining all thirteen parse expressions in one generated method would make it too large to compile.
    """
    parsed = parse_as(text, data_type)
    return F.greatest(parsed, parsed)


def _raise_on_parse_failure(
    table: DataFrame, name: str, data_type: str, parsed: Column
) -> Column:
    lineage_cols = [column for column in table.columns if column not in FIELDS]
    row_context = (
        [F.lit(" in row "), F.to_json(F.struct(*lineage_cols))] if lineage_cols else []
    )
    message = F.concat(
        F.lit(f"{name} is no {data_type}: '"), F.col(name), F.lit("'"), *row_context
    )
    return F.when(
        is_parse_failure(F.col(name), parsed), F.raise_error(message)
    ).otherwise(parsed)


def move_apartments(table: DataFrame) -> DataFrame:
    """Move the text after the first comma in ``address`` to ``apartment_number``."""
    street, apartment = split_address(F.col("address"), F.col("apartment_number"))
    return table.withColumns({"address": street, "apartment_number": apartment})


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
