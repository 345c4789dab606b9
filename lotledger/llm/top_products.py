"""Exact top-k maximum inner product search over vectors partitioned by norm."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lotledger.llm.arrays import as_matrix
from lotledger.llm.inputs import is_finite_vector
from lotledger.llm.norm_buckets import (
    BUCKET_RATIO,
    FLOAT_TOLERANCE,
    find_top_k_products,
    bucket_by_norm,
    min_score_for_dtype,
    compute_inner_products,
)
from lotledger.operators.ranking import top_n_per_group
from lotledger.workspace import empty_table, materialize

# Each task processes one vector shard and one query block, each with about this many scalar elements.
TASK_NUMBERS = 1 << 20

# Number of highest-norm vectors to broadcast, used to compute each query's score lower bound before routing.
SEED_VECTORS = 2048

# Squared norm at which an inner product may overflow its score type.
_SQUARED_NORM_LIMITS = {"long": 2.0**63 * (1 - FLOAT_TOLERANCE), "double": math.inf}
_NUMPY_TYPES = {"long": np.int64, "double": np.float64}


class _NormBand(NamedTuple):
    """A norm range, from ``longest`` down to the next band, whose vectors are hash-partitioned into shards."""

    longest: float
    first_shard: int
    shards: int


def top_inner_products(
    queries_df: DataFrame, vectors_df: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` and may be of any size. A query never matches a vector with its own
    id. Ties go to the lowest ``vec_id``. Scores are exact longs if both inputs hold integers, and doubles otherwise.

    Vectors are sharded by norm, and each query is routed only to shards that can reach its score lower bound. Within a
    shard, each bucket is skipped, pruned by norm or pruned by coordinates, and the remaining vectors are scored. Only
    the ``k + 1`` lowest ids among identical vectors can be returned, so further duplicates add no search cost.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the squared norm would overflow.
    Vectors with fewer dimensions are zero-padded. Rows are deduplicated, and if queries share an id, the embedding that
    sorts first is used. Other columns are ignored. The result is empty if there are no candidates.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries_df, vectors_df)
    ]
    kind = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    candidates_df = top_n_per_group(
        _filter_valid_vectors(vectors_df, kind).distinct(),
        ["embedding"],
        ["vec_id"],
        k + 1,
    )
    candidates_df = materialize(candidates_df.drop("place"))
    valid_queries_df = materialize(
        top_n_per_group(
            _filter_valid_vectors(queries_df, kind), ["vec_id"], ["embedding"], 1
        ).drop("place")
    )

    query_count, query_dim = valid_queries_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    grouped_by_norm = candidates_df.groupBy(F.floor(F.log(1 / BUCKET_RATIO, "length")))
    norm_bins = grouped_by_norm.agg(
        F.max("length"), F.count("*"), F.max(F.size("embedding"))
    ).collect()
    if not query_count or not norm_bins:
        return empty_table(
            vectors_df.sparkSession,
            f"query_id long, rank int, vec_id long, score {kind}",
        )
    dim = max(1, query_dim, *(dim for *_, dim in norm_bins))
    rows_per_task = max(TASK_NUMBERS // dim, 1)
    bands = _plan_norm_bands(
        [(max_norm, count) for _, max_norm, count, _ in norm_bins], rows_per_task
    )
    blocks = math.ceil(query_count / rows_per_task)

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, dim, _NUMPY_TYPES[kind], k)

    routed_df = _route_queries(
        valid_queries_df.withColumn(
            "floor", _kth_score_lower_bound(candidates_df, dim, kind, k)
        ),
        bands,
        blocks,
    )
    sharded_df = _shard_vectors(candidates_df, bands, blocks)
    cogrouped = routed_df.groupBy("shard", "block").cogroup(
        sharded_df.groupBy("shard", "block")
    )
    scores_df = cogrouped.applyInArrow(
        search_cogroup, f"query_id long, vec_id long, score {kind}"
    )
    top_k_df = top_n_per_group(scores_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector isn't finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))),
    )


def _filter_valid_vectors(df: DataFrame, kind: str) -> DataFrame:
    finite_df = df.filter(F.col("vec_id").isNotNull() & is_finite_vector("embedding"))
    typed_df = finite_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>")
    )
    sq_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.withColumn("length", F.sqrt(sq_norm)).filter(
        F.col("length") < math.sqrt(_SQUARED_NORM_LIMITS[kind])
    )


def _plan_norm_bands(
    norm_bins: list[tuple[float, int]], rows_per_shard: int
) -> list[_NormBand]:
    """Merge small adjacent norm bins until they fill at least half a shard, and split large bands across shards."""
    merged_bins: list[list] = []
    for max_norm, count in sorted(norm_bins, reverse=True):
        if merged_bins and merged_bins[-1][1] < rows_per_shard / 2:
            merged_bins[-1][1] += count
        else:
            merged_bins.append([max_norm, count])
    shard_counts = [math.ceil(count / rows_per_shard) for _, count in merged_bins]
    return [
        _NormBand(max_norm, sum(shard_counts[:i]), shard_counts[i])
        for i, (max_norm, _) in enumerate(merged_bins)
    ]


def _shard_vectors(
    candidates_df: DataFrame, bands: list[_NormBand], blocks: int
) -> DataFrame:
    max_norms, shard_offsets, shard_counts = (
        F.lit(list(values)) for values in zip(*bands)
    )
    band_idx = F.size(F.filter(max_norms, lambda bound: bound >= F.col("length"))) - 1
    shard = F.get(shard_offsets, band_idx) + F.pmod(
        F.hash("vec_id"), F.get(shard_counts, band_idx)
    )
    sharded_df = candidates_df.select("vec_id", "embedding", shard.alias("shard"))
    return sharded_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )


def _route_queries(
    queries_df: DataFrame, bands: list[_NormBand], blocks: int
) -> DataFrame:
    max_norms = F.lit([band.longest * (1 + FLOAT_TOLERANCE) for band in bands])
    last_band = (
        F.size(
            F.filter(max_norms, lambda bound: bound * F.col("length") >= F.col("floor"))
        )
        - 1
    )
    last_shard = F.get(
        F.lit([band.first_shard + band.shards - 1 for band in bands]),
        F.greatest(last_band, F.lit(0)),
    )
    shard = F.explode(F.sequence(F.lit(0), last_shard)).alias("shard")
    return queries_df.select(
        "vec_id",
        "embedding",
        "floor",
        shard,
        F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"),
    )


def _kth_score_lower_bound(
    candidates_df: DataFrame, dim: int, kind: str, k: int
) -> Column:
    """Return a lower bound on each query's ``k``-th best score by scoring only the highest-norm vectors."""
    dtype = _NUMPY_TYPES[kind]
    seed_table = (
        candidates_df.orderBy(F.desc("length"), "vec_id")
        .limit(max(SEED_VECTORS, k + 1))
        .toArrow()
    )
    seeds = (
        seed_table["vec_id"].to_numpy(),
        as_matrix(seed_table["embedding"], dim, dtype),
    )
    seeds = candidates_df.sparkSession.sparkContext.broadcast(seeds)

    @F.arrow_udf(kind)
    def compute_lower_bounds(query_ids: pa.Array, queries: pa.Array) -> pa.Array:
        seed_ids, seed_vectors = seeds.value
        lower_bounds = np.full(len(query_ids), min_score_for_dtype(dtype))
        for start in range(0, len(query_ids) if len(seed_ids) >= k else 0, 512):
            row_slice = slice(start, start + 512)
            scores = compute_inner_products(
                as_matrix(queries[row_slice], dim, dtype), seed_vectors
            )
            scores[query_ids[row_slice].to_numpy()[:, None] == seed_ids] = (
                min_score_for_dtype(dtype)
            )
            lower_bounds[row_slice] = np.partition(scores, -k, axis=1)[:, -k]
        return pa.array(lower_bounds)

    # Allow for floating-point error, since another task may round the same inner product differently.
    margin = (
        0
        if kind == "long"
        else FLOAT_TOLERANCE * seed_table["length"][0].as_py() * F.col("length")
    )
    return compute_lower_bounds("vec_id", "embedding") - margin


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, dtype: type, k: int
) -> pa.Table:
    buckets = bucket_by_norm(
        shard["vec_id"].to_numpy(), as_matrix(shard["embedding"], dim, dtype)
    )
    queries = as_matrix(block["embedding"], dim, dtype)
    results = find_top_k_products(
        block["vec_id"].to_numpy(), queries, block["floor"].to_numpy(), buckets, k
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.from_numpy_dtype(dtype),
        }
    )
    return pa.Table.from_batches(
        [pa.record_batch(list(columns), schema=schema) for columns in results], schema
    )
