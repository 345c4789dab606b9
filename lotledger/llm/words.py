"""Vectorized 64-bit hashing of words and word n-grams for a batch of texts."""

from typing import NamedTuple

import numpy as np
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Words longer than this many bytes are rare, so they are hashed individually.
_SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """The tokenized words of a batch of texts, in order. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def text_of_each(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Tokenize UTF-8 texts on ASCII whitespace. Each text must end with whitespace."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes. The caller must drop n-grams that cross a text boundary."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(1, n):
        ngrams *= _GOLDEN
        ngrams += hashes[shift : shift + num_ngrams]
    return _mix_hash_bits(ngrams)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in vectorized eight-byte chunks, falling back to xxHash for long spans."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix_hash_bits(first_chunk ^ (lengths.astype(np.uint64) * _GOLDEN))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = _mix_hash_bits(hashes[pending] ^ next_chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values
