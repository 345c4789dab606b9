"""Test tokenization and packing against the reference tokenizer and a naive best-fit packer."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm import jobs
from lotledger.llm.complements import best_fit, plan_patterns
from lotledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    compute_packing_layout,
    pack_pieces,
)
from lotledger.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'aZ1é日\x00\x1c\x85 ᠎ 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(
    scope="module",
    params=[
        (DEFAULT_TOKENIZER_FILE, False),
        (DEFAULT_TOKENIZER_FILE, True),
        ("word_bpe_49k.json", False),
    ],
)
def encoder(request):
    return Encoder(
        read_tokenizer_definition(request.param[0]),
        special_tokens_as_text=request.param[1],
    )


def expected_chunks(docs, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    chunks = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end])),
            ] += 1
    return chunks


def validate_and_count_sequences(rows, docs, capacity):
    """Assert that the sequences contain exactly the expected chunks, without gaps, and return the sequence count."""
    assert Counter(tuple(row[:5]) for row in rows) == expected_chunks(docs, capacity)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if remaining is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(remaining)] -= length
    return len(remaining_capacities)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
def test_chunked_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
        == expected
    )


def test_encoding_matches_tokenizer_across_unicode_code_points():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 100)
    ]
    encoder = Encoder(read_tokenizer_definition())
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_patterns_use_each_chunk_exactly_once(counts):
    for packer in (plan_patterns, best_fit):
        patterns = packer(counts, 40)
        assert (
            Counter(length for pattern in patterns.elements() for length in pattern)
            == counts
        )
        assert all(0 < sum(pattern) <= 40 for pattern in patterns)
    assert best_fit(counts, 40).total() == count_best_fit_bins(
        Counter(counts).elements(), 40
    )


def test_exact_complements_outperform_best_fit_on_its_worst_case():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert plan_patterns(counts, 100) == {
        (51, 26, 23): 6 * 10**9,
        (27, 27, 23, 23): 3 * 10**9,
    }
    assert best_fit(counts, 100).total() == 11 * 10**9


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_patterns({9: 1}, 8)


def test_job_packs_all_documents_in_no_more_sequences_than_best_fit(spark, data_dir):
    rows = jobs.packed_documents(spark, data_dir).collect()
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    assert validate_and_count_sequences(rows, docs, 1024) <= count_best_fit_bins(
        [row.length for row in rows], 1024
    )


def test_handles_edge_case_rows_and_skewed_lengths(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *["one and the same"] * 400,
    ]
    ids = [None, *range(len(texts) - 201), *[7] * 200]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    rows = compute_packing_layout(docs_df, 64).collect()
    validate_and_count_sequences(rows, zip(ids, texts), 64)
    assert Counter(
        compute_packing_layout(docs_df.repartition(5), 64).collect()
    ) == Counter(rows)


def test_sequences_decode_to_original_documents(spark):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    texts = [" word" * rng.randint(0, 30) for _ in range(50)]
    decoded = {}
    for sequence in assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, texts), 32), 32)
    ).collect():
        ids = iter(struct.unpack(f"<{sum(sequence.lengths)}I", sequence.ids))
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            decoded[doc_id] = tokenizer.decode([next(ids) for _ in range(length)][:-1])
    assert decoded == dict(enumerate(texts))


def test_handles_empty_input(spark):
    assert compute_packing_layout(documents(spark, [])).collect() == []
