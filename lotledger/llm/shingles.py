"""Build sets of hashed word shingles and compare them against a Jaccard similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.arrays import count_runs, lengths_to_offsets, text_slices, utf8_bytes
from lotledger.llm.words import ngram_hashes, split_words

# The high bits of a shingle's code store _MAX_LENGTH minus its capped byte length. The remaining bits store a hash.
_LENGTH_BITS = 6
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over shingles of ``words`` words. Texts are similar if they score at least ``threshold``."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle codes. A text with too few words forms a single shingle.

        Long shingles sort first: frequent words are short, so long shingles are the least likely to be common phrases.
        """
        shingle_sets = []
        for row_slice in text_slices(texts):
            words = split_words(*utf8_bytes(pc.ascii_lower(texts[row_slice]), b" "))
            hashes = ngram_hashes(words.hashes, self.words)
            byte_offsets = lengths_to_offsets(words.byte_ends - words.byte_starts)
            lengths = np.minimum(
                byte_offsets[self.words :] - byte_offsets[: len(hashes)], _MAX_LENGTH
            )
            shingles = (_MAX_LENGTH - lengths).astype(np.uint64) << (
                64 - _LENGTH_BITS
            ) | hashes >> _LENGTH_BITS
            for start, stop in pairwise(words.offsets.tolist()):
                if stop - start >= self.words:
                    shingle_sets.append(
                        count_runs(np.sort(shingles[start : stop - self.words + 1]))[0]
                    )
                else:
                    shingle_sets.append(
                        ngram_hashes(words.hashes[start:stop], max(stop - start, 1))
                    )
        return shingle_sets

    def reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and ``overlap`` meet the threshold. Accepts scalars or arrays."""
        return overlap * self.threshold.denominator >= self.threshold.numerator * (
            size + other_size - overlap
        )

    def least_overlap(self, size):
        """Return the minimum overlap between a set of ``size`` and a similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted, non-empty sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return self.reached(overlap, len(left), len(right))
