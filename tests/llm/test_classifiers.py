"""Held-out accuracy and edge-case tests for the language and quality classifiers."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import ftrl, jobs, language
from lotledger.llm.language import (
    find_best_temperature,
    char_ngrams,
    identify_language,
    train_language_model,
)
from lotledger.llm.quality import quality_score, train_quality_model, word_ngrams
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def vectors(texts, featurize):
    return [
        dict(zip(features.tolist(), values.tolist()))
        for features, values in ftrl.iter_features(texts, featurize)
    ]


@pytest.mark.parametrize("featurize", [char_ngrams, word_ngrams])
def test_features_are_independent_of_batching(featurize):
    texts = pa.array(["a a", "a b", "", " ", "Ünï 日本", "x", "x"])
    assert vectors(texts, featurize) == [
        vectors(texts[i : i + 1], featurize)[0] for i in range(len(texts))
    ]


def test_character_ngrams_are_counted_across_windows(monkeypatch):
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    normalized = "  abab cé  ab ba abc  "
    counts = Counter(
        (normalized + "  ")[i : i + n]
        for i in range(len(normalized))
        for n in (1, 2, 3)
    )
    assert sorted(char_ngrams(pa.array(["ABab CÉ, ab ba1abc"])).values) == sorted(
        counts.values()
    )


def test_single_update_matches_ftrl_formula():
    config = ftrl.FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((3, 2, 2))
    config.update(state, np.array([0, 2]), np.array([2.0, 0.2]), 1)
    # The gradients are 1 and 0.1. The first weight is (1 - 0.2) / ((1 + 1) / 0.5 + 1); the second is 0 since 0.1 < l1.
    assert config.weights(state) == pytest.approx(
        np.array([[-0.16, 0.16], [0, 0], [0, 0]])
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert find_best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_language_model_held_out_accuracy(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = jobs.document_languages(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(labels)
    ]
    accuracy = np.mean(
        [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    )
    assert accuracy >= 0.97
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_quality_model_held_out_accuracy(spark, data_dir):
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(data_dir, "labels")
    }
    rows = jobs.document_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for quality in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) > 0.9


def test_language_model_handles_edge_cases_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(ftrl, "SHARD_EXAMPLES", 20)
    rng = random.Random(1)
    # Two synthetic languages with a heavy class imbalance.
    texts = [generate_text(rng, 30, "aeiklm") for _ in range(300)] + [
        generate_text(rng, 30, "ouprst") for _ in range(20)
    ]
    langs = ["ka"] * 300 + ["pu"] * 20 + ["no letters"] * 4 + [None] * 4
    train_df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS], langs=langs)
    )
    model, repartitioned_model = (
        train_language_model(train_df.repartition(num_partitions), 30)
        for num_partitions in (1, 4)
    )
    assert model.languages == ("ka", "pu") and np.allclose(
        model.weights, repartitioned_model.weights, atol=1e-5
    )

    test_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "Milka LEMA",
            "sport tour",
            f"{'lime ' * 50}{generate_text(rng, 9000, 'ouprst')}",
        ],
    )
    predictions = [
        tuple(row[0]) for row in test_df.select(identify_language(model)).collect()
    ]
    assert predictions[:4] == [("und", 0.0)] * 4 and [
        lang for lang, _ in predictions[-3:]
    ] == ["ka", "pu", "pu"]
    assert all(
        lang in model.languages and 0.5 <= score <= 1 for lang, score in predictions[4:]
    )


def test_quality_model_handles_edge_cases(spark):
    rng = random.Random(2)
    # Generate low-quality texts by repeating each word.
    good_texts = [generate_text(rng, 40) for _ in range(81)]
    bad_texts = [
        " ".join(f"{word} " * 10 for word in generate_text(rng, 4).split())
        for _ in range(41)
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*good_texts[1:], *bad_texts[1:], *EDGE_CASE_TEXTS])
    )
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(123)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        train_df.union(train_df), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.examples == 120

    scores = [
        row[0]
        for row in documents(spark, [*EDGE_CASE_TEXTS, good_texts[0], bad_texts[0]])
        .select(quality_score(model))
        .collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-2] > 0.9 and scores[-1] < 0.1
    assert (
        47
        <= train_quality_model(
            train_df, make_df(spark, labels[:123], LABELS_SCHEMA), max_examples=50
        ).examples
        <= 50
    )


def test_models_handle_empty_training_set(spark):
    empty_df = documents(spark, [])
    columns = quality_score(
        train_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    )
    columns = [columns, identify_language(train_language_model(empty_df))]
    assert documents(spark, ["some text"]).select(columns).collect() == [
        (0.5, ("und", 0.0))
    ]
    assert empty_df.select(columns).collect() == []
