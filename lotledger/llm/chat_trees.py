"""Format chats as prefix trees, so that leading turns shared by several conversations are trained on once."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lotledger.llm.arrays import slices_by_weight
from lotledger.llm.chat_template import ChatTemplate
from lotledger.llm.inputs import sanitize_text
from lotledger.llm.tokens import Encoder, broadcast_tokenizer
from lotledger.operators.joins import skew_aware_join
from lotledger.workspace import materialize

MAX_TREE_TOKENS = 8192

# Duplicate conversations add no tokens to a tree, so the conversation count needs a separate limit.
TREE_CONVERSATIONS = 1024

# Conversations larger than this many bytes (about a million tokens) are split into parts.
PART_BYTES = 4 << 20

# Per-turn overhead in bytes, and the number of turns per window partition when computing part boundaries.
_TURN_BYTES, _SPAN_TURNS = 64, 1 << 13

TREE_SCHEMA = """
    tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, uses: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, part: long, last_turn: int>>
"""

_SLICE_BYTES, _ROWS_PER_BATCH = 2 << 20, 128


class _Turn(NamedTuple):
    ids: np.ndarray
    loss: np.ndarray


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tree_tokens: int = MAX_TREE_TOKENS,
    tokenizer_file: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text``, and merge conversations that share a prefix.

    Each output row is a tree, identified by the id of its first conversation. ``input_ids`` contains each turn once,
    in depth-first order. ``position_ids`` count from the root along each branch, and ``loss_mask`` marks the tokens to
    train on. A token attends to the preceding tokens of its entry in ``turns`` and to that entry's ``ancestors``
    intervals, which gives it the same context as in its own conversation. Weight its loss by ``uses`` to match
    training on each conversation separately.

    Conversations are range-partitioned and sorted by their turns, which gives depth-first order, and then streamed
    into trees of at most ``tree_tokens``. A very common prefix is therefore spread across many tasks and repeated once
    per tree. A conversation longer than ``tree_tokens`` gets its own tree. One larger than ``part_bytes`` is never
    collected into a single row: it is split at turn boundaries, and each part is an independent context with positions
    starting at 0. ``part`` increases in turn order and is null for unsplit conversations. No turns are dropped. Tree
    and part boundaries may differ between runs.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls first), then by role and text, and
    duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    Empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _build_prefix_trees(
            _tokenize_chats(batches, tokenizer_broadcast.value, template), tree_tokens
        )
        for rows in batched(trees, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    chats = _collect_turns(turns, part_bytes)
    chats_with_paths = chats.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
    )
    sorted_chats = chats_with_paths.orderBy("path", "conv_id", "part").select(
        "conv_id",
        "part",
        "size",
        F.transform("turns.role", template.escape).alias("roles"),
        F.transform("turns.text", template.escape).alias("texts"),
    )
    return sorted_chats.mapInArrow(build_trees, TREE_SCHEMA)


def read_chats(
    trees: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Reconstruct each conversation or part from its last token's attention context. The tokenizer must be lossless.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``turns``, and ``loss_text`` (the unescaped text covered
    by the loss mask). Fails if a conversation's position ids are not consecutive from 0.
    """
    tokenizer_broadcast = broadcast_tokenizer(trees.sparkSession, tokenizer_file)
    markers = template.markers
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "part": pa.int64(),
            "formatted": pa.string(),
            "loss_text": pa.string(),
        }
    )

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        _resolve_marker_ids(tokenizer, markers)
        chats = (
            chat
            for batch in batches
            for tree in batch.to_struct_array()
            for chat in _decode_conversations(tree, tokenizer)
        )
        for rows in batched(chats, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    decoded = trees.mapInArrow(
        decode_trees, "conv_id long, part long, formatted string, loss_text string"
    )
    return decoded.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss_text": template.unescape(F.col("loss_text")),
        }
    )


def _collect_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Aggregate the sorted ``turns`` and total ``size`` per conversation, or per ``part`` for oversized ones."""
    text_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sized_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *text_columns
    ).withColumns(
        {
            "key": sanitize_text(F.col("conv_id").cast("string")),
            "size": F.octet_length("role").cast("long")
            + F.octet_length("text")
            + _TURN_BYTES,
        }
    )
    total_size = F.sum("size").alias("size")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    oversized_keys = materialize(
        sized_turns.groupBy("key")
        .agg(total_size)
        .where(F.col("size") > part_bytes)
        .select("key")
    )
    unsplit_chats = skew_aware_join(
        sized_turns, oversized_keys, ["key"], "left_anti"
    ).groupBy("conv_id")
    unsplit_chats = unsplit_chats.agg(
        F.lit(None).cast("long").alias("part"), total_size, sorted_turns
    )
    if oversized_keys.isEmpty():
        return unsplit_chats

    turns_to_split = skew_aware_join(
        sized_turns, oversized_keys, ["key"], "left_semi"
    ).orderBy("conv_id", "turn", "role", "text")
    numbered_turns = materialize(
        turns_to_split.withColumn("serial", F.monotonically_increasing_id())
    )
    spans = numbered_turns.withColumn("span", F.expr(f"serial div {_SPAN_TURNS}"))
    byte_offset = F.sum("size").over(
        Window.partitionBy("conv_id", "span").orderBy("serial")
    ) - F.col("size")
    parts = spans.withColumn("stretch", F.floor(byte_offset / part_bytes)).groupBy(
        "conv_id", "span", "stretch"
    )
    return unsplit_chats.union(
        parts.agg(F.min("serial").alias("part"), total_size, sorted_turns).select(
            *unsplit_chats.columns
        )
    )


def _resolve_marker_ids(tokenizer: Tokenizer, markers: Sequence[str]) -> np.ndarray:
    """Register the markers as special tokens and return their ids. Unknown markers are appended to the vocabulary."""
    tokenizer.add_special_tokens(list(markers))
    return np.array([[tokenizer.token_to_id(marker)] for marker in markers], np.int32)


def _tokenize_chats(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, template: ChatTemplate
) -> Iterator[tuple[dict, list[_Turn]]]:
    encoder = Encoder(tokenizer_json, special_tokens_as_text=True)
    turn_start, role_end, turn_end = _resolve_marker_ids(
        encoder.tokenizer, template.markers
    )

    def build_turn(
        role: str, role_ids: pa.ListScalar, text_ids: pa.ListScalar
    ) -> _Turn:
        ids = np.concatenate(
            [
                turn_start,
                role_ids.values.to_numpy(),
                role_end,
                text_ids.values.to_numpy(),
                turn_end,
            ]
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(role_ids) + 2 : None if template.train_turn_end else -1] = (
            role in template.trained_roles
        )
        return _Turn(ids, loss_mask)

    for batch in batches:
        for row_slice in slices_by_weight(batch["size"].to_numpy(), _SLICE_BYTES):
            chats = batch[row_slice]
            roles = chats["roles"].flatten()
            texts = chats["texts"].flatten()
            turns = map(
                build_turn,
                roles.to_pylist(),
                encoder.encode(roles),
                encoder.encode(texts),
            )
            chat_keys = chats.select(["conv_id", "part"]).to_pylist()
            for chat_key, n_turns in zip(
                chat_keys, chats["roles"].value_lengths().to_pylist()
            ):
                yield chat_key, list(islice(turns, n_turns))


def _build_prefix_trees(
    chats: Iterable[tuple[dict, list[_Turn]]], tree_tokens: int
) -> Iterator[dict]:
    tree = _PrefixTree()
    for chat_key, turns in chats:
        n_shared = tree.shared_turns(turns)
        new_tokens = sum(len(turn.ids) for turn in turns[n_shared:])
        is_full = (
            len(tree.conversations) == TREE_CONVERSATIONS
            or new_tokens
            and tree.size + new_tokens > tree_tokens
        )
        if tree.conversations and (is_full or not n_shared):
            yield tree.row()
            tree, n_shared = _PrefixTree(), 0
        tree.add(chat_key, turns, n_shared)
    if tree.conversations:
        yield tree.row()


class _PrefixTree:
    """A prefix tree built in depth-first order, so a new conversation can only branch off the previous one."""

    def __init__(self):
        self.size = 0
        self.conversations: list[dict] = []
        self._turns: list[_Turn] = []
        self._spans: list[dict] = []
        self._positions: list[np.ndarray] = []
        self._branch: list[int] = []

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        mismatches = (
            not np.array_equal(self._turns[node].ids, turn.ids)
            for node, turn in zip(self._branch, turns)
        )
        return next(
            (depth for depth, differs in enumerate(mismatches) if differs),
            min(len(self._branch), len(turns)),
        )

    def add(self, name: dict, turns: list[_Turn], shared: int) -> None:
        """Add a conversation that branches off after ``shared`` turns. ``name`` holds its ``conv_id`` and ``part``."""
        del self._branch[shared:]
        for turn in turns[shared:]:
            ancestors = (
                _get_attention_intervals(self._spans[self._branch[-1]])
                if self._branch
                else []
            )
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            start, self.size = self.size, self.size + len(turn.ids)
            self._branch.append(len(self._turns))
            self._turns.append(turn)
            self._spans.append(
                {"start": start, "end": self.size, "uses": 0, "ancestors": ancestors}
            )
            self._positions.append(
                np.arange(position, position + len(turn.ids), dtype=np.int32)
            )
        for node in self._branch:
            self._spans[node]["uses"] += 1
        self.conversations.append({**name, "last_turn": self._branch[-1]})

    def row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        return {
            "tree_id": self.conversations[0]["conv_id"],
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate([turn.loss for turn in self._turns]),
            "turns": self._spans,
            "conversations": self.conversations,
        }


def _get_attention_intervals(span: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    ancestors = span["ancestors"]
    if ancestors and ancestors[-1]["end"] == span["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": span["end"]}]
    return [*ancestors, {"start": span["start"], "end": span["end"]}]


def _decode_conversations(
    tree: pa.StructScalar, tokenizer: Tokenizer
) -> Iterator[dict]:
    columns = (tree[name].values for name in ("input_ids", "position_ids", "loss_mask"))
    ids, positions, loss_mask = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    for chat in tree["conversations"].as_py():
        intervals = _get_attention_intervals(tree["turns"][chat["last_turn"]].as_py())
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        if not np.array_equal(positions[token_indices], np.arange(len(token_indices))):
            raise ValueError(
                f"the positions of conversation {chat['conv_id']} don't follow its attention"
            )
        yield {
            "conv_id": chat["conv_id"],
            "part": chat["part"],
            "formatted": tokenizer.decode(
                ids[token_indices].tolist(), skip_special_tokens=False
            ),
            "loss_text": tokenizer.decode(
                ids[token_indices[loss_mask[token_indices]]].tolist(),
                skip_special_tokens=False,
            ),
        }
