"""Test each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from lotledger.llm.inputs import TABLE_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import all_pairs_join
from tests.llm.test_packing import validate_and_count_sequences


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    layout = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == TABLE_COLUMNS["documents"] for df in stage_dfs)
    high_quality, filtered, deduplicated, mixed = (
        sorted(df.collect()) for df in stage_dfs
    )

    retained_ids = {doc.doc_id for doc in high_quality}
    outcomes = Counter(
        (label["quality"], label["doc_id"] in retained_ids)
        for label in read_table_rows(data_dir, "labels")
    )
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, True] <= 0.05 * outcomes[0, False]
    )
    assert set(filtered) <= set(high_quality) and len(filtered) >= 0.99 * len(
        high_quality
    )
    groups = all_pairs_join([doc.text for doc in filtered])
    assert (
        deduplicated
        == [filtered[i] for i, _, component_id, _ in groups if i == component_id]
        != filtered
    )
    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(doc.text)) for doc in docs)
        for docs in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005)
    validate_and_count_sequences(
        layout, [(doc.doc_id, doc.text) for doc in mixed], 1024
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:3])
def test_filters_handle_edge_case_rows(spark, data_root, name, stage):
    input_dir = str(data_root / "sf0.001")
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(input_dir, "labels")
        if label["quality"] == 1
    }
    clean_text = max(
        (
            doc["text"]
            for doc in read_table_rows(input_dir, "documents")
            if doc["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, *[clean_text] * 4], [*range(8), 10, 10, 11, None]
        )
    )
    filtered_df = stage(spark, docs_df, input_dir)
    assert filtered_df.dtypes == docs_df.dtypes

    rows = filtered_df.collect()
    id_counts = Counter(doc.doc_id for doc in rows)
    expected = (
        [1, 1, 1, 1, 0, 1] if name == "ngram_jaccard_join" else [0, 0, 0, 2, 1, 1]
    )
    assert [id_counts[doc_id] for doc_id in (0, 1, 2, 10, 11, None)] == expected
    assert set(rows) <= set(docs_df.collect())


def test_stages_handle_empty_input(spark, data_root):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, []), str(data_root / "sf0.001")).collect()
            == []
        )
