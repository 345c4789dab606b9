"""Split similarity search groups into tiles so that each task processes at most two tiles of rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lotledger.operators.joins import skew_aware_join
from lotledger.workspace import materialize


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    row_weight: Column,
    is_passive: Column,
) -> DataFrame:
    """Assign each row a ``tile`` within its group and a ``meet`` array of the tiles to compare it against.

    ``row_weight`` is the fraction of a tile that a row occupies, and the hash of ``salt_col`` determines its tile. Rows
    matching ``is_passive`` are compared only with the group's active rows. A group that fits in one tile is not split.
    """
    tile_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(is_passive, 0.0).otherwise(row_weight))).alias(
            "active_tiles"
        ),
        F.ceil(F.sum(F.when(is_passive, row_weight).otherwise(0.0))).alias(
            "passive_tiles"
        ),
    )
    split_groups_df = materialize(
        tile_counts_df.filter("active_tiles != 1 OR passive_tiles > 0")
    )
    active_tiles = F.coalesce("active_tiles", F.lit(1))
    passive_tiles = F.coalesce("passive_tiles", F.lit(0))
    salt = F.xxhash64(salt_col)
    tile = F.when(is_passive, active_tiles + F.pmod(salt, passive_tiles)).otherwise(
        F.pmod(salt, active_tiles)
    )
    tiles_to_compare = F.sequence(
        F.lit(0), active_tiles + F.when(is_passive, 0).otherwise(passive_tiles) - 1
    )
    joined_df = skew_aware_join(df, split_groups_df, keys, "left", [salt_col]).filter(
        active_tiles > 0
    )
    return joined_df.select(
        *df.columns, tile.alias("tile"), tiles_to_compare.alias("meet")
    )


def group_by_tile_pair(tiled_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Replicate rows to each of their (``low``, ``high``) tile pairs, including self-pairs, and group by pair."""
    exploded_df = tiled_df.withColumn("meet", F.explode("meet"))
    paired_df = exploded_df.withColumns(
        {"low": F.least("tile", "meet"), "high": F.greatest("tile", "meet")}
    )
    return paired_df.drop("meet").groupBy(*keys, "low", "high")


def split_tile_pair(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the low tile and the high tile of a tile pair."""
    tile = table["tile"].to_numpy()
    return np.flatnonzero(tile == table["low"][0].as_py()), np.flatnonzero(
        tile == table["high"][0].as_py()
    )
