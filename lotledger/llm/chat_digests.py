"""Digests of the conversations in prefix trees, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.llm.chat_trees import read_chats

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"transcript": "turns_sha256", "loss_text": "loss_sha256"}


def digest_chats(trees: DataFrame) -> DataFrame:
    """Decode the materialized ``trees`` from ``format_chats`` and return one row per ``conv_id``, including null.

    Each row has ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a newline), ``loss_chars``
    and ``loss_sha256`` (over all text covered by the loss mask), and ``formatted_chars``.

    The parts of an oversized conversation are decoded in parallel. SHA-256 is sequential, so their texts are then
    hashed incrementally, one batch at a time.
    """
    unsplit_digests = _build_transcripts(trees, in_parts=False).withColumns(
        {name: F.sha2(name, 256) for name in _DIGEST_COLUMNS}
    )
    parts = (
        _build_transcripts(trees, in_parts=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    multipart_digests = parts.mapInArrow(
        partial(_digest_sorted_parts, schema=to_arrow_schema(parts.schema)),
        parts.schema,
    )
    return (
        unsplit_digests.union(multipart_digests)
        .drop("part")
        .withColumnsRenamed(_DIGEST_COLUMNS)
    )


def _build_transcripts(trees: DataFrame, in_parts: bool) -> DataFrame:
    chats = read_chats(
        trees.where(
            F.exists("conversations", lambda chat: chat.part.isNotNull() == in_parts)
        )
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chats.where(F.col("part").isNotNull() == in_parts).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        "loss_text",
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_sorted_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate each conversation's sorted parts into one row, summing the counts and hashing the text columns."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            text_column: hashlib.sha256() for text_column in _DIGEST_COLUMNS
        }
        for part in group:
            for count_column in counts:
                counts[count_column] += part[count_column]
            for text_column, hasher in hashers.items():
                hasher.update(part[text_column].encode())
        digests = {
            text_column: hasher.hexdigest() for text_column, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
