"""Cleaning profiles for raw sales.

``full`` keeps every recorded transfer with minimal changes. ``market`` keeps sales at or above a price floor, and trims
whitespace and fills nulls for charting. Both run row by row in the JVM, support batch and streaming DataFrames, and
pass through extra columns such as lineage.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import (
    canonicalize_category,
    recode_values,
    strip_trailing_whitespace,
)
from lotledger.functions.values import year_text
from lotledger.operators.cleaning import (
    cast_columns,
    drop_blank_rows,
    fill_nulls,
    filter_min_price,
    move_apartments,
    normalize_column_names,
    normalize_null_tokens,
    patch_by_key,
    strip_leading_spaces,
)
from lotledger.operators.sizing import fits_broadcast
from lotledger.rules import (
    FULL_NEIGHBORHOOD_NAMES,
    MARKET_DEFAULTS,
    MARKET_NEIGHBORHOOD_NAMES,
    PRICE_FLOOR,
    STANDING_PATCHES,
)
from lotledger.schema import TYPED_FIELDS, require_columns


def build_address_rules(
    spark: SparkSession, patches: DataFrame | None = None
) -> DataFrame:
    """Build one correction rule per address, with ``patches`` taking precedence over ``STANDING_PATCHES``.

    Grouping by address tells the optimizer that the join key is unique, so it eliminates the join from any query that
    uses neither ``year_built`` nor ``zip_code``.
    """
    rules = spark.createDataFrame(
        pa.Table.from_pylist([{**rule, "priority": 0} for rule in STANDING_PATCHES])
    )
    if patches is not None:
        rules = rules.unionByName(
            patches.select(
                "address", "year_built", "zip_code", F.lit(1).alias("priority")
            )
        )
    if fits_broadcast(rules):
        rules = rules.coalesce(1)
    top_priority_rule = F.max(F.struct("priority", "year_built", "zip_code")).alias(
        "rule"
    )
    return (
        rules.groupBy("address")
        .agg(top_priority_rule)
        .select("address", "rule.year_built", "rule.zip_code")
    )


def clean_full(
    raw: DataFrame,
    patches: DataFrame | None = None,
    strict: bool = False,
    count_bad_as: str | None = None,
) -> DataFrame:
    """Patch and cast all non-blank rows, preserving whitespace and nulls and keeping ZIP codes as strings.

    ``strict`` and ``count_bad_as`` control how malformed cells are handled, as in ``cast_columns``.
    """
    return (
        require_columns(normalize_column_names(raw))
        .transform(normalize_null_tokens)
        .transform(drop_blank_rows)
        .drop("easement")
        .transform(
            patch_by_key, build_address_rules(raw.sparkSession, patches), "address"
        )
        .transform(move_apartments)
        .transform(cast_columns, _types_except("zip_code"), strict, count_bad_as)
        .withColumns(
            {
                "neighborhood": recode_values(
                    F.col("neighborhood"), FULL_NEIGHBORHOOD_NAMES
                ),
                "building_class_category": canonicalize_category(
                    F.col("building_class_category")
                ),
            }
        )
    )


def clean_market(
    raw: DataFrame,
    patches: DataFrame | None = None,
    price_floor: float = PRICE_FLOOR,
    strict: bool = False,
) -> DataFrame:
    """Trim, patch, fill and cast the sales priced at or above ``price_floor``, and add a ``year`` column.

    Patches are applied before the address split because their keys include the apartment number. Defaults are filled
    before casting so that a malformed cell becomes null rather than 0.
    """
    neighborhood = strip_trailing_whitespace(F.col("neighborhood"))
    return (
        require_columns(normalize_column_names(raw))
        .transform(strip_leading_spaces)
        .transform(normalize_null_tokens)
        .drop("easement")
        .transform(cast_columns, {"sale_price": "double"}, strict)
        .transform(filter_min_price, price_floor)
        .transform(
            patch_by_key, build_address_rules(raw.sparkSession, patches), "address"
        )
        .transform(move_apartments)
        .transform(fill_nulls, MARKET_DEFAULTS)
        .transform(cast_columns, _types_except("sale_price"), strict)
        .withColumns(
            {
                "neighborhood": recode_values(neighborhood, MARKET_NEIGHBORHOOD_NAMES),
                "building_class_category": canonicalize_category(
                    F.col("building_class_category")
                ),
                "year": year_text("sale_date"),
            }
        )
    )


def _types_except(field: str) -> dict[str, str]:
    return {
        name: data_type for name, data_type in TYPED_FIELDS.items() if name != field
    }
