"""Test top-k search and the embedding similarity join against brute-force all-pairs comparisons."""

import math

import numpy as np
import pytest

from lotledger.llm import embedding_links, jobs, norm_buckets, statements, top_products
from lotledger.llm.embedding_links import link_embeddings
from lotledger.llm.top_products import quantize_vector, top_inner_products
from tests.helpers import make_df
from tests.llm.corpus import (
    run_statement,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def embeddings(spark, vectors, ids=None, element="double"):
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return make_df(
        spark,
        list(zip(ids or range(len(vectors)), vectors)),
        f"vec_id long, embedding array<{element}>",
    )


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def brute_force_similarity_components(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= threshold, np.arange(
        len(vectors)
    )
    while (
        (min_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (i, adjacency[i].sum() - 1, labels[i], labels[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize(
    "width, spread, by_coordinates",
    [(3, 0.01, True), (3, 1.0, False), (200, 0.01, False)],
)
def test_both_bucket_pruning_strategies_are_exact(width, spread, by_coordinates):
    """Coordinate pruning helps only in low dimensions, and only when norms are too similar to prune later buckets."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, width))
    norms = 500 * rng.lognormal(0, spread, (6000, 1)).clip(max=2)
    vectors = (norms * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    buckets = norm_buckets.bucket_by_norm(np.arange(6000), vectors)
    query_ids = np.arange(0, 6000, 20)
    min_scores = np.full(len(query_ids), norm_buckets.min_score_for_dtype(np.int64))
    batches = norm_buckets.find_top_k_products(
        query_ids, vectors[query_ids], min_scores, buckets, 3
    )
    actual = [row for batch in batches for row in zip(*batch)]
    assert actual == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 3)
    ]
    assert any("_sorted_lists" in vars(bucket) for bucket in buckets) == by_coordinates


@pytest.mark.parametrize("element", ["long", "double"])
def test_sharded_search_handles_duplicates_ties_and_zero_vectors(
    spark, monkeypatch, element
):
    monkeypatch.setattr(top_products, "TASK_NUMBERS", 400)
    monkeypatch.setattr(top_products, "SEED_VECTORS", 30)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(900, 4)) * rng.lognormal(1, 1.5, (900, 1))).astype(
        np.int64
    )
    vectors[::3], vectors[5:40:5] = [90, -70, 3, 0], 0
    df = embeddings(spark, vectors, element=element)
    result_df = top_inner_products(df.filter("vec_id % 5 = 0"), df, 7)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors, range(0, 900, 5), 7
    )


def test_search_handles_edge_case_rows(spark):
    vectors = [
        [1.0, 0.5],
        [1.0, 0.5],
        [-0.01],
        [],
        [2.0**24 + 1 / 64, 0.0],
        [1e30, 0.0],
        [1.0, 1.0],
        *INVALID_VECTORS,
    ]
    df = embeddings(spark, vectors, [0, 0, 1, 2, 3, 4, None, 5, 6, 7, 8])
    df = with_conflicting_columns(
        df.withColumn("embedding", quantize_vector("embedding", 64))
    )
    result_df = top_inner_products(df.filter("vec_id = 0 OR vec_id > 3"), df, 20)
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 2**36 + 64),
        (0, 2, 2, 0),
        (0, 3, 1, -64),
    ]


def test_scores_beyond_double_precision_are_exact(spark):
    df = embeddings(spark, [[2**30 + 1, 1], [2**30, 0], [2**30, 1]], element="long")
    result_df = top_inner_products(df.filter("vec_id = 0"), df, 1)
    assert collect_sorted_tuples(result_df) == [(0, 1, 2, 2**60 + 2**30 + 1)]


@pytest.mark.parametrize("width, threshold, block_width", [(64, 0.9, 16), (10, 0.8, 4)])
def test_join_matches_brute_force_across_cells_and_tiles(
    spark, monkeypatch, as_if_large, width, threshold, block_width
):
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", 100)
    monkeypatch.setattr(embedding_links, "TILE_NUMBERS", 200 * width)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(150, width))[
        np.where(rng.random(1200) < 1 / 3, 0, rng.integers(150, size=1200))
    ]
    vectors = (
        centers
        + rng.normal(size=centers.shape) * rng.choice([0, 0.2, 0.33, 0.45], (1200, 1))
    ) + 0.3
    expected = brute_force_similarity_components(vectors, threshold)
    assert (
        collect_sorted_tuples(
            link_embeddings(embeddings(spark, vectors), threshold, block_width)
        )
        == expected
    )
    assert 0 < sum(is_representative for *_, is_representative in expected) < 600


def test_join_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    vectors = [
        [3.0, 1.0],
        [3.0, 0.0, 1.0],
        [0.0, -1e200],
        [0.0, -1e-200],
        [0.0, -1e-200],
        [3.0, 1.0],
        [0.0],
        [0.0],
        [],
    ]
    df = embeddings(
        spark, [*vectors, *INVALID_VECTORS], [0, 1, 2, 3, 3, None, *range(4, 11)]
    )
    matched = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (3, 2, 2, False),
    ]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id in [*range(4, 11), None]]
    assert (
        collect_sorted_tuples(link_embeddings(with_conflicting_columns(df)))
        == matched + unmatched
    )


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    assert (
        link_embeddings(empty_df).collect()
        == top_inner_products(empty_df, empty_df, 3).collect()
        == []
    )


def test_jobs_match_reference_sql(spark, data_dir):
    for job, statement in [
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
        (jobs.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS),
    ]:
        assert collect_sorted_tuples(job(spark, data_dir)) == run_statement(
            statement, data_dir, "embeddings"
        )
