"""Tests for source mixing: target sizes, shard quotas and shard contents."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.llm import jobs, mixing
from lotledger.llm.mixing import allocate_capped_targets, mix_sources
from lotledger.llm.quota_tree import generate_permutation_keys, allocate_shard_quotas
from tests.helpers import make_arrow_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def compute_capped_targets(sizes, weights, total_share, max_epochs):
    capped = set()
    while True:
        remaining_budget = total_share * sum(sizes) - sum(
            max_epochs * sizes[i] for i in capped
        )
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            (
                max_epochs * size
                if i in capped
                else remaining_budget * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                i for i, size in enumerate(sizes) if targets[i] > max_epochs * size
            }
        ):
            return targets
        capped |= over_cap


def assert_source_shares(rows, docs):
    sizes = defaultdict(list)
    for doc in docs:
        sizes[doc["source"]].append(len(split_words(doc["text"])))
    assert Counter((row.doc_id, row["size"]) for row in rows) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    for source, target in zip(
        sources,
        compute_capped_targets(
            [sum(sizes[name]) for name in sources], weights, Fraction(3, 2), 2
        ),
    ):
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(sizes[source]), float(target))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(sizes[source]) + 1) / 2
        )
        assert all(
            row.taken in (0, row["size"], 2 * row["size"]) for row in source_rows
        )


@given(st.lists(st.tuples(st.integers(0, 100), st.integers(1, 5)), max_size=7))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert allocate_capped_targets(sizes, weights, 1.5, 2) == compute_capped_targets(
        sizes, weights, Fraction(3, 2), 2
    )


@given(st.lists(st.integers(0, 60), max_size=5), st.integers(1, 13), st.integers(0, 5))
def test_independently_allocated_shards_cover_each_block_once(quotas, num_shards, seed):
    quotas, assigned_blocks, shard_sizes = np.array(quotas, np.int64), [], []
    strides, shifts = generate_permutation_keys(quotas, seed)
    for shard in range(num_shards):
        [(_, offsets, counts)] = allocate_shard_quotas(
            quotas, num_shards, np.array([shard]), seed
        )
        shard_sizes.append(counts.sum())
        for i, quota in enumerate(quotas):
            assigned_blocks += [
                (i, (strides[i] * position + shifts[i]) % quota)
                for position in offsets[i] + np.arange(counts[i])
            ]
    assert sorted(assigned_blocks) == [
        (i, block) for i, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_quota_variance_matches_full_shuffle():
    first_source_counts = [
        counts[0]
        for *_, counts in allocate_shard_quotas(
            np.array([30_000, 70_000]), 1000, np.arange(1000), 0
        )
    ]
    assert np.var(first_source_counts) == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_multi_block_mix_meets_targets_and_is_deterministic(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "_SPAN_BLOCKS", 8)
    rng = random.Random(3)
    sources = rng.choices(["big", "small", None, "unwanted"], [6, 1, 3, 1], k=3000)
    docs_df = with_conflicting_columns(
        documents(spark, ["w " * rng.randint(1, 20) for _ in sources], sources=sources)
    )
    options = {
        "weights": {"big": 1, "small": 4, None: 2},
        "total_share": 0.7,
        "block_size": 100,
        "shard_size": 2000,
    }
    mix = mix_sources(docs_df, **options)
    rows = mix.rows.withColumn("partition", F.spark_partition_id()).collect()

    targets = {source: (size, target) for source, size, target in mix.sources.collect()}
    assert (
        targets["unwanted"][1] == 0 and targets["small"][1] == 2 * targets["small"][0]
    )
    for source, (_, target) in targets.items():
        sampled_word_count = sum(
            len(split_words(row.document.text))
            for row in rows
            if row.document.source == source
        )
        assert sampled_word_count == pytest.approx(target, abs=10)
    assert max(Counter((row.document.doc_id, row.epoch) for row in rows).values()) == 1
    assert all(
        row.shard == row.partition and row.document.shard == "extra" for row in rows
    )
    assert (
        len({(row.shard, row.document.source) for row in rows})
        == 3 * len({row.shard for row in rows})
        > 30
    )
    assert mix_sources(docs_df.repartition(5), **options).rows.collect() == [
        row[:3] for row in rows
    ]
    assert mix_sources(docs_df, **options, seed=1).rows.collect() != [
        row[:3] for row in rows
    ]


def test_job_accounts_for_every_document(spark, data_dir):
    assert_source_shares(
        jobs.mixed_document_shares(spark, data_dir).collect(),
        read_table_rows(data_dir, "documents"),
    )


def test_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for source in ("a", "\U0001f600", None)
    ]
    rows += [
        (None, "one two", None, "￿", 0),
        *[(50, "same row", None, "B", 8)] * 3,
        (51, None, None, "", None),
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert_source_shares(
        jobs.mixed_document_shares(spark, str(tmp_path)).collect(),
        read_table_rows(tmp_path, "documents"),
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    assert mix_sources(documents(spark, texts), [1]).rows.collect() == []
