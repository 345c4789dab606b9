"""Mix sources by target weight into shuffled shards, each a representative sample of the whole mixture."""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.arrays import expand_ranges
from lotledger.llm.inputs import repartition_small_scan, word_count
from lotledger.llm.quota_tree import (
    MAX_BLOCKS,
    generate_permutation_keys,
    allocate_shard_quotas,
)
from lotledger.operators.sizing import broadcast_if_small
from lotledger.workspace import materialize

# Each source has a weight and a row in a broadcast table. A higher source count is rejected as a likely mistake.
MAX_SOURCES = 100_000

_MIN_SHARDS = 8

# Blocks are pre-aggregated in spans of this many, which bounds the number of rows per window partition.
_SPAN_BLOCKS = 1 << 15

Weights = Mapping[str | None, float] | Sequence[float]


class MixResult(NamedTuple):
    """``rows`` has ``shard``, ``epoch`` and the input row as the struct ``document``, one shard per partition.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``target``.
    """

    rows: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    block_size: int = 1 << 14,
    shard_size: int = 1 << 23,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents so that each ``source`` is within half a document of its target size.

    A budget of ``total_share`` times the total size is split by ``weights``, with each source capped at
    ``max_repeats`` times its own size. ``weights`` is either a mapping from source to weight (0 if absent) or a list
    that is cycled over the sources in code point order, nulls last. ``size`` defaults to the document's word count.

    Each source is hash-partitioned into blocks of about ``block_size``. Its target becomes an exact block quota: all
    blocks for each full epoch, then enough to cover the remainder, the last one partially. A tree of hypergeometric
    splits allocates the quotas to shards of about ``shard_size``, which select disjoint blocks through a permutation
    and shuffle their documents locally. A large source simply has more blocks, so it does not become a hot key.

    Null is treated as its own source, and a null text has size 0. A source of size 0 contributes no rows. Rows with
    equal ``identity`` columns are sampled together. All columns pass through unchanged, and output is deterministic.
    """
    spark = docs.sparkSession
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    key_cols = F.col("source").cast("string"), F.xxhash64(F.lit(seed), *identity).alias(
        "draw"
    )
    sizes_df = materialize(repartition_small_scan(docs).select(*key_cols, size))

    source_plan = _plan_sources(sizes_df, weights, total_share, max_repeats, block_size)
    sources_df = spark.createDataFrame(source_plan)
    boundary_blocks_df = materialize(
        _select_boundary_blocks(_assign_blocks(sizes_df, sources_df))
    )

    quotas = source_plan["epochs"].to_numpy() * source_plan["blocks"].to_numpy()
    for source_id, block in boundary_blocks_df.select("number", "block").collect():
        quotas[source_id] += block + 1
    num_shards = max(
        _MIN_SHARDS, int(source_plan["target"].to_numpy().sum()) // shard_size + 1
    )
    assignments_df = _assign_blocks_to_shards(
        spark, quotas, source_plan["blocks"].to_numpy(), num_shards, seed
    )
    assignments_df = materialize(
        assignments_df.join(
            broadcast_if_small(boundary_blocks_df), ["number", "block", "epoch"], "left"
        )
    )

    mixed_df = (
        _assign_blocks(
            docs.select(*key_cols, F.struct("*").alias("document")), sources_df
        )
        .join(broadcast_if_small(assignments_df), ["number", "block"])
        .filter(F.col("only").isNull() | F.array_contains("only", F.col("draw")))
        .repartitionById(num_shards, F.col("shard"))
        .sortWithinPartitions(F.xxhash64("draw", "epoch"))
        .select("shard", "epoch", "document")
    )
    return MixResult(mixed_df, sources_df.select("source", "source_size", "target"))


def allocate_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_repeats: float,
) -> list[Fraction]:
    """Allocate targets by weight, capping each at ``max_repeats`` times its size and redistributing the excess."""
    weights, limits = [Fraction(weight) for weight in weights], [
        Fraction(max_repeats) * size for size in sizes
    ]
    if any(weight < 0 for weight in weights):
        raise ValueError("weights can't be negative")
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(weights)
    for _, i in sorted(
        (limits[i] / weight, i) for i, weight in enumerate(weights) if weight
    ):
        targets[i] = min(limits[i], remaining_budget * weights[i] / remaining_weight)
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def _plan_sources(
    sizes_df: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    block_size: int,
) -> pa.Table:
    """Return one row per source, with its target split into full ``epochs`` and a remainder (``rest``)."""
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .head(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[i] for row in totals] for i in range(3))
    if not isinstance(weights, Mapping):
        weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = allocate_capped_targets(
        sizes, [weights.get(name, 0) for name in names], total_share, max_repeats
    )

    sizes = np.array(sizes, np.int64)
    loads = sizes + np.array(counts, np.int64)
    epochs, remainders = np.divmod(
        np.array([round(target) for target in targets], np.int64), np.maximum(sizes, 1)
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "number": np.arange(len(names)),
            "source_size": sizes,
            "target": np.array(targets, np.float64),
            "blocks": 1
            + loads
            // max(block_size, int(max_repeats * loads.sum()) // MAX_BLOCKS + 1),
            "epochs": epochs,
            "rest": remainders,
        }
    )


def _assign_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(sources.withColumnRenamed("source", "name"))
    return rows.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "block", F.pmod("draw", "blocks")
    )


def _select_boundary_blocks(rows: DataFrame) -> DataFrame:
    """Return the block that exhausts each source's remainder, with its selected ``draw`` hashes in ``only``."""
    rows = rows.filter(F.col("rest") > 0)
    for span_width in (_SPAN_BLOCKS, 1):
        rows = rows.withColumn("span", F.expr(f"block div {span_width}"))
        spans_df = rows.groupBy("number", "span", "rest").agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("number").orderBy("span")
        ) - F.col("size")
        boundary_df = (
            spans_df.withColumn("rest", F.col("rest") - preceding_size)
            .filter("rest >= 0 AND rest < size")
            .drop("size")
        )
        rows = rows.drop("rest").join(F.broadcast(boundary_df), ["number", "span"])

    block_keys = ["number", "block", "epochs", "rest"]
    draws_df = rows.groupBy(*block_keys, "draw").agg(F.sum("size").alias("size"))
    sorted_draws = F.sort_array(
        F.collect_list(F.struct("size", "draw")), asc=False
    ).alias("draws")
    return (draws_df.groupBy(*block_keys).agg(sorted_draws)).select(
        "number",
        "block",
        F.col("epochs").alias("epoch"),
        _select_draws_greedily(F.col("draws"), F.col("rest")).alias("only"),
    )


def _select_draws_greedily(draws: Column, budget: Column) -> Column:
    """Greedily select ``draws`` that fit ``budget``, then add the smallest skipped one if that reduces the error."""

    def merge(acc: Column, item: Column) -> Column:
        with_item = acc.withField("taken", F.array_append(acc.taken, item.draw))
        when_fits = F.when(
            item["size"] <= acc.room,
            with_item.withField("room", acc.room - item["size"]),
        )
        return when_fits.otherwise(acc.withField("spare", item))

    def finish(acc: Column) -> Column:
        when_closer = F.when(
            acc.spare["size"] < 2 * acc.room, F.array_append(acc.taken, acc.spare.draw)
        )
        return when_closer.otherwise(acc.taken)

    initial_state = F.struct(budget, F.array(), F.lit(None))
    state_type = (
        "struct<room: long, taken: array<long>, spare: struct<size: long, draw: long>>"
    )
    return F.aggregate(draws, initial_state.cast(state_type), merge, finish)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, blocks: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each sampled combination of source ``number``, ``block`` and ``epoch``."""
    strides, shifts = generate_permutation_keys(quotas, seed)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, quota_offsets, shard_quotas in allocate_shard_quotas(
                quotas, shards, batch["id"].to_numpy(), seed
            ):
                source_ids, positions = expand_ranges(
                    quota_offsets, quota_offsets + shard_quotas
                )
                epoch, block = np.divmod(
                    (strides[source_ids] * positions + shifts[source_ids])
                    % quotas[source_ids],
                    blocks[source_ids],
                )
                shard_column = np.full(len(source_ids), shard, np.int32)
                yield pa.record_batch(
                    {
                        "shard": shard_column,
                        "number": source_ids,
                        "block": block,
                        "epoch": epoch,
                    }
                )

    return spark.range(shards).mapInArrow(
        generate_assignments, "shard int, number long, block long, epoch long"
    )
