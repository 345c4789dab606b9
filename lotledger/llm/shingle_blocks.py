"""Assign documents to overlapping candidate blocks so that every similar pair shares at least one block.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Shingles are globally ordered, with long ones first and
frequent ones last. Two similar sets must then overlap in their signatures, roughly the first quarter of each set.
Documents that share a signature shingle use their minimum doc_id as the block id, so a cluster of duplicates produces
a few blocks rather than one per shingle. Blocks only control partitioning and do not imply similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_list_array,
    count_runs,
    lengths_to_offsets,
    text_slices,
)
from lotledger.llm.shingles import ShingleSimilarity
from lotledger.llm.words import ngram_hashes

# Maximum number of frequent shingles to broadcast. Any ordering finds the same pairs, so the cap doesn't affect recall.
FREQUENT_SHINGLES = 1 << 18

# A task reports shingles that occur in at least _LEAST_REPEATS distinct texts within a slice of _SLICE_BYTES bytes.
_LEAST_REPEATS, _SLICE_BYTES = 3, 10 << 20

# Target workload per signature-matching task, measured in shingles of the full sets.
_SHINGLES_PER_BUCKET = 1 << 21

_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, repeated array<long>, repeats array<long>"

# There are too many entries to shuffle one per row, so entries for the same bucket are packed into one row of arrays.
# An entry's key is a shingle, or its resolved block id if `named` is true.
_ENTRY_COLUMNS = ("keys", "doc_ids", "sizes", "shared")
_SHUFFLE_BATCH_SCHEMA = "bucket long, named boolean, keys array<long>, doc_ids array<long>, sizes array<int>, shared array<int>"


class _FrequentShingles(NamedTuple):
    """Sorted frequent shingles, with the reported count and block id (minimum reported doc_id) of each."""

    shingles: np.ndarray
    repeats: np.ndarray
    blocks: np.ndarray


def profile_documents(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of the shingle set for each row.

    ``repeated`` and ``repeats`` hold the shingles that are frequent within a slice and their counts. Each is reported
    once per slice, on the lowest ``doc_id`` that contains it.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets, digests, distinct_indices in _iter_shingled_slices(
            batches, similarity
        ):
            repeated_shingles, repeat_counts = _find_repeated_shingles(
                shingle_sets, distinct_indices
            )
            offsets = lengths_to_offsets(
                [len(shingles) for shingles in repeated_shingles]
            )
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": digests,
                    "repeated": to_list_array(
                        offsets, np.concatenate(repeated_shingles).view(np.int64)
                    ),
                    "repeats": to_list_array(offsets, np.concatenate(repeat_counts)),
                }
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def assign_candidate_blocks(
    texts: DataFrame, profiles_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``doc_id`` and its candidate ``blocks`` for each document that may have a near-duplicate.

    Among documents with identical shingle sets, only the lowest ``doc_id`` is guaranteed to appear.
    """
    sc = texts.sparkSession.sparkContext
    frequent_bc = sc.broadcast(tuple(_collect_frequent_shingles(profiles_df)))
    shingle_count = profiles_df.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = shingle_count // _SHINGLES_PER_BUCKET + sc.defaultParallelism

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets, _, distinct_indices in _iter_shingled_slices(
            batches, similarity
        ):
            if distinct_indices:
                ids, shingle_sets = ids.take(distinct_indices).to_numpy(), [
                    shingle_sets[i] for i in distinct_indices
                ]
                yield from _postings(
                    ids,
                    shingle_sets,
                    _FrequentShingles(*frequent_bc.value),
                    similarity,
                    num_buckets,
                )

    def match_postings(packed_entries: pa.Table) -> pa.Table:
        if packed_entries["named"][0].as_py():
            return packed_entries
        return pa.table(
            _aggregate_by_document(
                *_match_shingles(*_unpack_entries(packed_entries), similarity),
                num_buckets
            )
        )

    def select_blocks(packed_entries: pa.Table) -> pa.Table:
        return _select_document_blocks(*_unpack_entries(packed_entries), similarity)

    postings_df = texts.mapInArrow(emit_postings, _SHUFFLE_BATCH_SCHEMA)
    matches_df = postings_df.groupBy("bucket", "named").applyInArrow(
        match_postings, _SHUFFLE_BATCH_SCHEMA
    )
    return matches_df.groupBy("bucket").applyInArrow(
        select_blocks, "doc_id long, blocks array<long>"
    )


def _signature_margin(size, similarity: ShingleSimilarity):
    """Return how far a signature extends beyond the maximum number of shingles that a similar set can be missing.

    Similar sets share at least this many signature shingles, which rules out matches on just a common phrase or two.
    """
    return 1 + (similarity.least_overlap(size) - 1) // 16


def _iter_shingled_slices(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[tuple]:
    """Yield each slice's ids, shingle sets, digests and first row index per distinct non-empty set (in id order)."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            ids, shingle_sets = batch["doc_id"][row_slice], similarity.sets(
                batch["text"][row_slice]
            )
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            index_by_digest: dict[bytes, int] = {}
            for _, i in sorted(
                (doc_id, i)
                for i, doc_id in enumerate(ids.to_pylist())
                if doc_id is not None
            ):
                index_by_digest.setdefault(digests[i], i)
            yield ids, shingle_sets, digests, [
                i for i in index_by_digest.values() if len(shingle_sets[i])
            ]


def _lookup_sorted(
    table: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``shingles`` in the sorted ``table``, returning a membership mask and the table indices of matches."""
    indices = np.searchsorted(table, shingles)
    is_match = (
        table.take(indices, mode="clip") == shingles
        if len(table)
        else np.zeros(len(shingles), bool)
    )
    return is_match, indices[is_match]


def _find_repeated_shingles(
    shingle_sets: list[np.ndarray], distinct_indices: list[int]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    all_shingles = np.concatenate(
        [np.empty(0, np.uint64), *(shingle_sets[i] for i in distinct_indices)]
    )
    all_shingles.sort()
    lag = _LEAST_REPEATS - 1
    shingles, counts = count_runs(
        all_shingles[lag:][all_shingles[lag:] == all_shingles[:-lag]]
    )
    is_unreported = np.ones(len(shingles), bool)
    indices_by_row = [np.empty(0, np.intp)] * len(shingle_sets)
    for i in distinct_indices:
        _, indices = _lookup_sorted(shingles, shingle_sets[i])
        indices_by_row[i] = indices[is_unreported[indices]]
        is_unreported[indices] = False
    return [shingles[indices] for indices in indices_by_row], [
        counts[indices] + lag for indices in indices_by_row
    ]


def _collect_frequent_shingles(profiles_df: DataFrame) -> _FrequentShingles:
    slice_counts_df = profiles_df.select(
        "doc_id", F.inline(F.arrays_zip("repeated", "repeats"))
    )
    totals_df = slice_counts_df.groupBy("repeated").agg(
        F.sum("repeats").alias("repeats"), F.min("doc_id")
    )
    top_shingles = (
        totals_df.orderBy(F.desc("repeats"), "repeated")
        .limit(FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles, counts, blocks = (column.to_numpy() for column in top_shingles.columns)
    order = np.argsort(shingles.view(np.uint64))
    return _FrequentShingles(
        shingles.view(np.uint64)[order], counts[order], blocks[order]
    )


def _postings(
    ids: np.ndarray,
    shingle_sets: list[np.ndarray],
    frequent: _FrequentShingles,
    similarity: ShingleSimilarity,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield signature postings, bucketing rare shingles by hash to find the documents that share them.

    Frequent shingles would be hot keys. Their block ids are already resolved, so they are bucketed by document instead.
    """
    rare_shingles, blocks, shared = [], [], []
    for shingles in shingle_sets:
        prefix_len = (
            len(shingles)
            - similarity.least_overlap(len(shingles))
            + _signature_margin(len(shingles), similarity)
        )
        is_frequent, indices = _lookup_sorted(frequent.shingles, shingles)
        rare_shingles.append(shingles[~is_frequent][:prefix_len])
        indices = indices[
            np.argsort(frequent.repeats[indices], kind="stable")[
                : prefix_len - len(rare_shingles[-1])
            ]
        ]
        block_ids, counts = count_runs(np.sort(frequent.blocks[indices]))
        blocks.append(block_ids)
        shared.append(counts)

    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
    doc_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(block_ids) for block_ids in blocks]
    )
    yield _aggregate_by_document(
        np.concatenate(blocks),
        ids[doc_idx],
        sizes[doc_idx],
        np.concatenate(shared),
        num_buckets,
    )
    # 32-bit keys are enough within a bucket: a hash collision only assigns a document to an extra block.
    keys, bucket = np.divmod(np.concatenate(rare_shingles), np.uint64(num_buckets))
    doc_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in rare_shingles]
    )
    entries = (
        (keys & 0xFFFFFFFF).view(np.int64),
        ids[doc_idx],
        sizes[doc_idx],
        np.ones(len(keys), np.int32),
    )
    yield _pack_entries(bucket, False, entries)


def _pack_entries(
    bucket: np.ndarray, named: bool, entries: tuple[np.ndarray, ...]
) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_ids, lengths = count_runs(bucket[order])
    columns = {
        name: to_list_array(lengths_to_offsets(lengths), values[order])
        for name, values in zip(_ENTRY_COLUMNS, entries)
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int64),
            "named": np.full(len(bucket_ids), named),
            **columns,
        }
    )


def _aggregate_by_document(
    blocks: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    shared: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Sum the ``shared`` shingle counts per document and block, then bucket the totals by document id."""
    matches = pa.table([blocks, ids, sizes, shared], names=_ENTRY_COLUMNS)
    totals = matches.group_by(_ENTRY_COLUMNS[:-1], use_threads=False).aggregate(
        [("shared", "sum")]
    )
    blocks, ids, sizes, shared = (
        totals[name].to_numpy() for name in (*_ENTRY_COLUMNS[:-1], "shared_sum")
    )
    bucket = ngram_hashes(ids.astype(np.uint64), 1) % np.uint64(num_buckets)
    return _pack_entries(bucket, True, (blocks, ids, sizes, shared.astype(np.int32)))


def _unpack_entries(packed_entries: pa.Table) -> list[np.ndarray]:
    return [
        packed_entries[name].combine_chunks().flatten().to_numpy()
        for name in _ENTRY_COLUMNS
    ]


def _match_shingles(
    keys: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    shared: np.ndarray,
    similarity: ShingleSimilarity,
) -> tuple[np.ndarray, ...]:
    """Return entries whose shingle occurs in another document, rekeyed by block id (the group's minimum doc_id)."""
    order = np.argsort(keys << 31 | sizes)
    keys = keys[order]
    ids = ids[order]
    sizes = sizes[order]
    shared = shared[order]
    # Split a shingle's posting list wherever the gap in set sizes is too large for any pair across it to be similar.
    is_boundary = (keys[1:] != keys[:-1]) | (
        sizes[:-1] < similarity.least_overlap(sizes[1:].astype(np.int64))
    )
    starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
    counts = np.diff(starts, append=len(keys))
    is_match = np.repeat(counts > 1, counts)
    return (
        np.repeat(np.minimum.reduceat(ids, starts), counts)[is_match],
        ids[is_match],
        sizes[is_match],
        shared[is_match],
    )


def _select_document_blocks(
    blocks: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    shared: np.ndarray,
    similarity: ShingleSimilarity,
) -> pa.Table:
    """Return the ``blocks`` of each document that has the signature overlap required by its smallest possible match.

    A document's lowest-overlap blocks are pruned while their total stays below half of the required overlap. The same
    bound holds for any matching document, so a similar pair still has at least one block in common.
    """
    matches = pa.table(
        {
            "doc_id": ids,
            "block": blocks,
            "size": sizes.astype(np.int64),
            "shared": shared,
        }
    )
    totals = matches.group_by(["doc_id", "block"], use_threads=False).aggregate(
        [("size", "min"), ("shared", "sum")]
    )
    totals = totals.sort_by(
        [("doc_id", "ascending"), ("shared_sum", "ascending"), ("block", "descending")]
    )
    ids, blocks, sizes, shared = (
        totals[name].to_numpy()
        for name in ("doc_id", "block", "size_min", "shared_sum")
    )
    doc_ids, block_counts = count_runs(ids)
    starts = lengths_to_offsets(block_counts)
    shared_offsets = lengths_to_offsets(shared)
    min_overlap = _signature_margin(
        similarity.least_overlap(np.minimum.reduceat(sizes, starts[:-1])), similarity
    )

    cumulative_overlap = shared_offsets[1:] - np.repeat(
        shared_offsets[starts[:-1]], block_counts
    )
    keep_mask = 2 * cumulative_overlap >= np.repeat(min_overlap, block_counts)
    doc_blocks = pa.table(
        {
            "doc_id": doc_ids,
            "blocks": to_list_array(
                lengths_to_offsets(keep_mask)[starts], blocks[keep_mask]
            ),
        }
    )
    return doc_blocks.filter(np.diff(shared_offsets[starts]) >= min_overlap)
