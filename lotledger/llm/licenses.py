"""Detect license notices and license texts in documents using the Dice coefficient over word bigrams."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import count_runs, expand_ranges, text_slices, utf8_bytes
from lotledger.llm.inputs import sanitize_text, repartition_small_scan
from lotledger.llm.license_templates import build_standard_templates
from lotledger.llm.words import Words, ngram_hashes, split_words

MATCH_THRESHOLD = 0.85

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "v": "version",
    "https": "http",
}

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    string.ascii_lowercase.encode() + b" " * len(string.punctuation),
)
_FILTER_BITS = 18
_ROUNDING_TOLERANCE = 1e-9


class _Match(NamedTuple):
    template: int
    overlap: int
    dice: float
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add or replace the ``license_matches`` column, plus ``license`` and ``license_score`` for the best match.

    Text is normalized to lowercase words, without punctuation, comment markers or line breaks. A passage matches a
    template if the Dice coefficient of their word bigram multisets is at least ``threshold``. The search covers every
    passage of ``text``, but size bounds prune nearly all templates and passages before scoring.

    Each match has a ``license``, a ``score``, and ``start`` and ``end`` offsets in code points. Matches are ranked by
    shared bigram count times score, and any that overlaps a better match is dropped. Ties go to the earlier template.
    ``templates`` are (name, text) pairs with at least two words of text, and default to the standard templates.

    Null, empty and unmatched texts get no matches, a null ``license`` and a score of 0. Rows are scanned
    independently, so matching needs no shuffle.
    """
    index = _TemplateIndex(
        build_standard_templates() if templates is None else templates, threshold
    )

    @F.arrow_udf("array<struct<license: string, score: double, start: int, end: int>>")
    def find_matches(texts: pa.Array) -> pa.Array:
        fields = {
            "license": pa.string(),
            "score": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
        matches_by_row = [
            matches
            for chunk in text_slices(texts)
            for matches in index.scan(texts[chunk])
        ]
        return pa.array(matches_by_row, pa.list_(pa.struct(fields)))

    best_match = F.get("license_matches", 0)
    scanned_df = repartition_small_scan(docs).withColumn(
        "license_matches", find_matches(sanitize_text("text"))
    )
    return scanned_df.withColumns(
        {
            "license": best_match["license"],
            "license_score": F.coalesce(best_match["score"], F.lit(0.0)),
        }
    )


def extract_normalized_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split space-terminated UTF-8 texts into normalized words, preserving byte offsets so spans can be reported."""
    normalized = np.frombuffer(
        bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8
    )
    # U+0080 to U+00BF and U+2000 to U+2FFF contain the typographic spaces, quotes, dashes, bullets and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        normalized[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            ord(" ")
        )
    words = split_words(normalized, offsets)
    spelling_hashes = split_words(
        *utf8_bytes(pa.array([*_SPELLING_VARIANTS, *_SPELLING_VARIANTS.values()]), b" ")
    ).hashes
    for variant, canonical in spelling_hashes.reshape(2, -1).T:
        words.hashes[words.hashes == variant] = canonical
    return words


class _TemplateIndex:
    """An inverted index from each bigram to the templates that contain it and its frequency in each."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        if not templates or not 0 < threshold <= 1:
            raise ValueError(
                "a scan needs a template, and a threshold above 0 and at most 1"
            )
        self._names = [name for name, _ in templates]
        self._threshold = threshold
        words = extract_normalized_words(
            *utf8_bytes(pa.array([text for _, text in templates]), b" ")
        )
        self._sizes = np.diff(words.offsets) - 1
        if self._sizes.min() < 1:
            raise ValueError("a template needs two words or more")
        # Dice >= t requires a passage size and overlap of at least t / (2 - t) times the template size, and vice versa.
        self._least_sizes = np.ceil(
            self._sizes * threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        ).astype(int)
        self._greatest_sizes = np.floor(
            self._sizes * (2 - threshold) / threshold + _ROUNDING_TOLERANCE
        ).astype(int)

        template_ids = words.text_of_each()
        same_template = template_ids[1:] == template_ids[:-1]
        self._bigrams, bigram_ids = np.unique(
            ngram_hashes(words.hashes, 2)[same_template], return_inverse=True
        )
        self._postings, self._times = count_runs(
            np.sort(bigram_ids * len(templates) + template_ids[1:][same_template])
        )
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._bigrams >> (64 - _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Return the matches for each text, best first."""
        data, offsets = utf8_bytes(texts, b" ")
        words = extract_normalized_words(data, offsets)
        rows, positions, bigram_ids = self._hits(words)
        hit_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        matches_by_row: list[list[_Match]] = [[] for _ in range(len(texts))]
        for row, template_id in self._candidates(rows, bigram_ids):
            row_hits = slice(hit_offsets[row], hit_offsets[row + 1])
            matches_by_row[row] += self._passages(
                template_id, positions[row_hits], bigram_ids[row_hits]
            )

        def to_result(row: int, match: _Match) -> tuple[str, float, int, int]:
            byte_bounds = (
                words.byte_starts[match.first_word],
                words.byte_ends[match.last_word],
            )
            start, end = (
                np.count_nonzero(data[offsets[row] : bound] & 0xC0 != 0x80)
                for bound in byte_bounds
            )
            return self._names[match.template], match.dice, start, end

        return [
            [to_result(row, match) for match in _drop_overlapping_matches(matches)]
            for row, matches in enumerate(matches_by_row)
        ]

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, word position and bigram id of each bigram that occurs in any template."""
        bigrams = ngram_hashes(words.hashes, 2)
        rows = words.text_of_each()
        positions = np.flatnonzero(
            self._may_hold[bigrams >> (64 - _FILTER_BITS)] & (rows[1:] == rows[:-1])
        )
        bigram_ids = np.searchsorted(self._bigrams, bigrams[positions])
        in_index = self._bigrams.take(bigram_ids, mode="clip") == bigrams[positions]
        return (
            rows[positions[in_index]].astype(np.int64),
            positions[in_index],
            bigram_ids[in_index],
        )

    def _candidates(self, rows: np.ndarray, bigram_ids: np.ndarray) -> list[list[int]]:
        """Return the (row, template id) pairs whose overlap across the whole text meets the lower size bound."""
        num_templates = len(self._names)
        cell_keys, counts = count_runs(np.sort(rows * len(self._bigrams) + bigram_ids))
        rows, bigram_ids = np.divmod(cell_keys, len(self._bigrams))
        hit, posting = expand_ranges(
            *np.searchsorted(
                self._postings,
                [bigram_ids * num_templates, (bigram_ids + 1) * num_templates],
            )
        )
        overlaps = np.zeros((rows.max(initial=0) + 1, num_templates), np.int64)
        shared_counts = np.minimum(counts[hit], self._times[posting])
        np.add.at(
            overlaps.reshape(-1),
            rows[hit] * num_templates + self._postings[posting] % num_templates,
            shared_counts,
        )
        return np.argwhere(overlaps >= self._least_sizes).tolist()

    def _passages(
        self, template_id: int, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best size-bounded passage starting at each template bigram in a text, if it meets the threshold."""
        posting_keys = bigram_ids * len(self._names) + template_id
        postings = np.searchsorted(self._postings, posting_keys)
        in_template = self._postings.take(postings, mode="clip") == posting_keys
        positions = positions[in_template]
        postings = postings[in_template]
        # A hit adds no overlap to passages starting at or before its saturation index: the template's count is used up.
        order = np.argsort(postings, kind="stable")
        lookback = np.arange(len(order)) - self._times[postings[order]]
        saturation_idx = np.empty_like(order)
        same_bigram = (lookback >= 0) & (
            postings[order[lookback.clip(0)]] == postings[order]
        )
        saturation_idx[order] = np.where(same_bigram, order[lookback.clip(0)], -1)

        ends = np.searchsorted(positions, positions + self._greatest_sizes[template_id])
        for start in np.flatnonzero(
            ends - np.arange(len(ends)) >= self._least_sizes[template_id]
        ).tolist():
            overlap = np.cumsum(saturation_idx[start : ends[start]] < start)
            dice = (
                2
                * overlap
                / (
                    positions[start : ends[start]]
                    - positions[start]
                    + 1
                    + self._sizes[template_id]
                )
            )
            if dice[best := dice.argmax()] >= self._threshold - _ROUNDING_TOLERANCE:
                yield _Match(
                    template_id,
                    overlap[best],
                    dice[best],
                    positions[start],
                    positions[start + best] + 1,
                )


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    covered_positions: set[int] = set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.overlap * match.dice,
            match.template,
            match.first_word,
        ),
    ):
        if covered_positions.isdisjoint(
            span := range(match.first_word, match.last_word + 1)
        ):
            covered_positions.update(span)
            yield match
