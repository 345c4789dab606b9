"""Pack tokenized documents into as few fixed-length sequences as possible, splitting only oversized documents."""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.arrays import to_binary_array, expand_ranges, text_slices
from lotledger.llm.complements import Pattern, plan_patterns
from lotledger.llm.inputs import sanitize_text, repartition_small_scan
from lotledger.llm.tokens import Encoder, broadcast_tokenizer
from lotledger.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Pieces are ranked in evenly sized salt groups: at most this many, plus one per distinct length.
_SALT_GROUPS = 1 << 16
_MIN_SALT_GROUP_SIZE = 64

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``eod_token_id`` and split into ``capacity``-token pieces; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` as
    little-endian 32-bit integers. Every row is a document, including duplicates and rows with a null id. A null or
    empty text produces one piece containing only ``eod_token_id``. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for chunk in text_slices(batch["text"], 4 << 20):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    encoder.encode(batch["text"][chunk]),
                    capacity,
                    eod_token_id,
                )

    texts_df = repartition_small_scan(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and contiguous ``offset``. ``length`` must be from 1 to ``capacity``.

    Only the length histogram is collected to the driver. It is bin-packed by exact complements and then by best fit,
    and the n-th piece of each length is assigned the n-th slot planned for that length. Packing is therefore global
    and deterministic at any table size. Empty input produces empty output.
    """
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    length_counts = dict(materialized_df.groupBy("length").count().head(capacity + 1))
    slots_df = _build_slot_table(
        pieces_df.sparkSession, plan_patterns(length_counts, capacity)
    )

    rank = F.col("rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    joined_df = _rank_within_length(materialized_df, length_counts).join(
        F.broadcast(slots_df), "length"
    )
    return joined_df.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    ).select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def compute_packing_layout(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed pieces of ``docs``, replacing ``ids`` with an ``ids_crc32`` checksum to avoid shuffling tokens."""
    pieces_df = tokenize_and_split(docs, capacity, tokenizer_file=tokenizer_file)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eod_token_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eod_token_id).astype(
        "<u4"
    )
    offsets += np.arange(len(offsets))
    doc_lengths = np.diff(offsets)
    doc_idx, piece_idx = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    starts = np.maximum(piece_idx * capacity - (-doc_lengths % capacity)[doc_idx], 0)
    piece_offsets = np.append(offsets[doc_idx] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(piece_offsets, token_ids),
        }
    )


def _build_slot_table(
    spark: SparkSession, patterns: Mapping[Pattern, int]
) -> DataFrame:
    """Map each length's rank ranges to each pattern's sequences. The table size depends only on the capacity."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _rank_within_length(
    pieces_df: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank pieces from 0 within each length. Frequent lengths are salted into groups, each ranked by one task."""
    group_size = max(
        _MIN_SALT_GROUP_SIZE, -(-sum(length_counts.values()) // _SALT_GROUPS)
    )
    salt_counts = [
        1 + length_counts.get(length, 0) // group_size
        for length in range(max(length_counts, default=0) + 1)
    ]
    salt_counts_col = F.from_json(F.lit(str(salt_counts)), "array<int>")
    salted_df = pieces_df.select(
        F.struct("*").alias("piece"),
        "length",
        F.pmod(
            F.xxhash64(F.struct("*")),
            F.get(salt_counts_col, F.col("length").cast("int")),
        ).alias("salt"),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    numbered_df = salted_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("piece")),
    )
    return numbered_df.join(
        F.broadcast(group_offsets_df), ["length", "salt"]
    ).withColumn("rank", F.expr("before + place - 1"))
