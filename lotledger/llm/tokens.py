"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lotledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    utf8_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

_CHUNKS_PER_CALL = 128

# Maximum characters per tiktoken call. Longer inputs contain a huge word or whitespace run, which it merges slowly.
_MAX_FAST_CALL_LENGTH = 8192


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast the contents of a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster for byte-level BPE.

    Byte-level BPE never merges across the start of a word, so texts are split there and each distinct chunk is encoded
    once. If token ids follow merge order, ``tiktoken`` can use them directly as merge ranks. All other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool = False):
        self._definition = tokenizer_json
        self._special_tokens_as_text = special_tokens_as_text
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = self._by_ranks = None
        if ranks := _load_merge_ranks(config):
            self._by_ranks = tiktoken.Encoding(
                "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            vocab = ranks | {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, initialized lazily."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._special_tokens_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self._by_ranks is None:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        data, offsets = utf8_bytes(texts)
        is_boundary = _find_safe_split_points(data, offsets)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(chunk_offsets, data).dictionary_encode()
        # Arrow copies bytes much faster than lists, so each chunk's token ids are looked up as one binary value.
        _, token_offsets, token_ids = (
            self._encode_chunks(chunks.dictionary).take(chunks.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(token_offsets, np.int32)[
                np.searchsorted(chunk_offsets, offsets)
            ]
            // 4
        )
        return to_list_array(
            token_offsets, np.frombuffer(token_ids or b"", np.int32, token_offsets[-1])
        )

    def _ids(self, text: str) -> list[int]:
        if (
            self._by_ranks
            and len(text) <= _MAX_FAST_CALL_LENGTH
            and not any(token in text for token in self._added)
        ):
            return self._by_ranks.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.BinaryArray:
        """Encode chunks in batches where concatenation is safe, then split the token ids per chunk by byte length."""
        data, offsets = utf8_bytes(chunks)
        is_batch_start = ~_find_safe_split_points(data, offsets)[offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        encoded_batches = map(
            self._ids,
            to_binary_array(offsets[is_batch_start], data)
            .view(pa.string())
            .to_pylist(),
        )
        token_ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        return to_binary_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context.

    These are a space or line feed followed by a visible character, and a period or comma after an ASCII letter.
    """
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_visible = (data > 32) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & is_visible[
        1:
    ]
    is_split_point[offsets - 1] = False
    is_split_point[1:-1] |= (
        is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    return is_split_point


def _load_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable_bytes, 256)
    )
    if token_ids != sorted(set(token_ids)) or not all(
        chr(codepoint) in model["vocab"] for codepoint in byte_decoder
    ):
        return None
    tokens = (*map(chr, byte_decoder), *merged_tokens)
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
