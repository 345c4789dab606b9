"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotledger.llm import jaccard, jobs, shingle_blocks, statements
from lotledger.llm.count_tree import CountTree
from lotledger.llm.shingles import ShingleSimilarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_statement,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def shingle_set(text, shingle_size=5):
    tokens = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    }


def all_pairs_join(texts, shingle_size=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted((components[a], components[b]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return [
        (i, len(shingle_sets[i]), components[i], degrees[i]) for i in range(len(texts))
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(tokens)


def make_near_duplicate_corpus():
    """Generate near-duplicates on both sides of the threshold, a revision chain, a shared passage, and unrelated texts."""
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in texts
        if len(text.split()) > 4
    ]
    base_text, shared_passage, revision = (
        generate_text(rng, 120),
        generate_text(rng, 60),
        generate_text(rng, 90),
    )
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(160)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(0, 25))}" for _ in range(70)
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.text("aAbÉé \n\t\x0b\x1c ", max_size=60)
        | st.text("ab", min_size=30, max_size=40),
        max_size=6,
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(shingles.tolist())
        for shingles in ShingleSimilarity(3, Fraction(1)).sets(
            pa.array(texts, pa.string())
        )
    ]
    exact_sets = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_count_tree_finds_all_similar_pairs_with_few_false_positives():
    similarity = ShingleSimilarity(5, Fraction(3, 4))
    shingle_sets = similarity.sets(pa.array(make_near_duplicate_corpus()))
    indices = np.arange(len(shingle_sets))
    results = CountTree(shingle_sets, indices, similarity).search(
        indices, lambda queries, points: queries < points.max()
    )
    candidate_pairs = {
        (query, point) for point, queries in results for query in queries.tolist()
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if similarity.links(shingle_sets[a], shingle_sets[b])
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.3 * len(
        similar_pairs
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_skewed_blocks_are_split_without_losing_matches(
    spark, monkeypatch, as_if_large, count_links
):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 25_000)
    monkeypatch.setattr(shingle_blocks, "FREQUENT_SHINGLES", 150)
    texts = make_near_duplicate_corpus()
    result_df = jaccard.jaccard_join(
        documents(spark, texts).repartition(3), count_links=count_links
    )
    assert collect_sorted_tuples(result_df) == [
        row[: 3 + count_links] for row in all_pairs_join(texts)
    ]


def test_custom_shingle_size_and_threshold(spark):
    texts = make_near_duplicate_corpus()
    result_df = jaccard.jaccard_join(
        documents(spark, texts), words=2, threshold=0.9, count_links=True
    )
    assert collect_sorted_tuples(result_df) == all_pairs_join(texts, 2, Fraction(9, 10))


def test_edge_case_rows_and_pair_at_exact_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A b\tc d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
    ]
    docs_df = documents(spark, [*texts, "x", "x"], ids=[*range(len(texts)), None, 12])
    expected = [row[:3] for row in all_pairs_join(texts)]
    assert [row[2] for row in expected[-6:]] == [16, 16, 18, 19, 20, 21]
    actual = collect_sorted_tuples(
        jaccard.jaccard_join(with_conflicting_columns(docs_df))
    )
    assert actual == [*sorted([*expected, (12, 1, 4)]), (None, 1, None)]


def test_empty_input(spark):
    assert jaccard.jaccard_join(documents(spark, []), count_links=True).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_statement(statements.NEAR_DUPLICATE_DOCUMENTS, data_dir, "documents")
    assert (
        collect_sorted_tuples(jobs.near_duplicate_documents(spark, data_dir))
        == expected
    )
    assert sum(doc_id != component for doc_id, _, component in expected) > 50
