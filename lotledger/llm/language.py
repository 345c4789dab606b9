"""Language identification: multinomial logistic regression on TF-IDF character n-grams, with calibrated scores."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.arrays import to_list_array, as_matrix, count_runs, text_slices
from lotledger.llm.ftrl import (
    NUM_FEATURES,
    FtrlConfig,
    SparseRows,
    encode_cell_keys,
    fit_weights,
    compute_logits,
    softmax,
    build_sparse_rows,
)
from lotledger.llm.inputs import sanitize_text, repartition_small_scan
from lotledger.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
EXAMPLES_PER_LANGUAGE = 4000

# The model needs 1 MB per language, so more distinct labels than this are rejected as an input error.
MAX_LANGUAGES = 256

# One in this many examples is held out of training for temperature scaling.
_CALIBRATION_DIVISOR = 8
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)

_WINDOW_CHARS = 1 << 19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per hashed n-gram, a final intercept row and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring ``docs`` with a null language or no letters.

    Document frequencies use all remaining documents. The weights and temperature are fitted on a bounded, hash-based
    sample of about ``examples_per_language`` distinct texts per language, or all of them if there are fewer. This
    keeps duplicates and majority languages from dominating training. If there are no examples, the model has no
    languages and always predicts ``und``.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter("text"))
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    lang_counts = dict(
        sorted(
            hashed.groupBy("lang").agg(F.count_distinct("draw")).head(MAX_LANGUAGES + 1)
        )
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((NUM_FEATURES + 1, 0), np.float32),
        )

    indexed = hashed.withColumn(
        "label",
        F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1,
    )
    sample_fraction = F.get(
        F.lit([examples_per_language / count for count in lang_counts.values()]),
        "label",
    )
    examples = materialize(
        indexed.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction).distinct()
    )
    is_calibration = _is_calibration_example(examples)

    idf = _compute_idf(labelled)
    weights = fit_weights(
        examples.filter(~is_calibration),
        len(lang_counts),
        partial(tf_idf, idf=idf),
        ftrl,
    )
    model = LanguageModel(tuple(lang_counts), idf, weights)
    return LanguageModel(
        model.languages,
        idf,
        weights,
        _fit_temperature(model, examples.filter(is_calibration)),
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct with the predicted ``lang`` of the full ``text`` and its probability as ``score``.

    Ties go to the first language in code point order. Null text or text without letters gets ``und`` with score 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    broadcast_params = SparkSession.active().sparkContext.broadcast(
        (model.idf, model.weights)
    )
    languages = model.languages
    temperature = model.temperature

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = softmax(
            _compute_tf_idf_logits(texts, *broadcast_params.value) / temperature
        )
        predictions = [
            pa.array(languages).take(probabilities.argmax(axis=1)),
            pa.array(probabilities.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    return F.when(_has_letter(text), predict_language(sanitize_text(text))).otherwise(
        unknown
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute the TF-IDF weights of each text's n-grams as ``(1 + log(count)) * idf``."""
    offsets, features, counts = char_ngrams(texts)
    return SparseRows(
        offsets, features, (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    )


def char_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams per text, after lowercasing and replacing all but letters and marks with spaces."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [f"{padding}{text}{padding}" for text in texts.to_pylist()]
    joined = "".join(padded) + padding
    offsets = np.cumsum([0, *map(len, padded)])

    cell_keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            np.diff(offsets.clip(start, start + _WINDOW_CHARS)),
        )
        code_points = _normalize_code_points(
            joined[start : start + _WINDOW_CHARS + len(padding)]
        )
        hashes, keys = np.zeros(len(rows), np.uint32), []
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[shift : shift + len(rows)]
            ) * _HASH_MULTIPLIER
            keys.append(encode_cell_keys(rows, hashes))
        new_cell_keys, new_counts = count_runs(np.sort(np.concatenate(keys)))
        if start:
            new_cell_keys, inverse = np.unique(
                np.concatenate([cell_keys, new_cell_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        cell_keys, counts = new_cell_keys, new_counts
    return build_sparse_rows(cell_keys, counts, len(texts))


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy. Return 1 with no examples or fewer than two classes.

    Targets are smoothed as in Platt (1999). Otherwise a perfectly classified set would push probabilities to 0 and 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _has_letter(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def _normalize_code_points(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = ord(" ")
    for code_point in np.flatnonzero(lookup).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def _compute_tf_idf_logits(
    texts: pa.Array, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return compute_logits(texts, partial(tf_idf, idf=idf), weights)


def _is_calibration_example(examples: DataFrame) -> Column:
    """Return a predicate for the calibration split. Languages with too few examples use all of them for training."""
    counts = examples.groupBy("label").count().collect()
    eligible_labels = [
        label for label, count in counts if count >= _CALIBRATION_DIVISOR
    ]
    return F.col("label").isin(eligible_labels) & (
        F.col("draw") % _CALIBRATION_DIVISOR == 0
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates into a model-sized array whose last entry is the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in text_slices(batch["text"], 1 << 18):
                np.add.at(counts, char_ngrams(batch["text"][chunk]).features, 1)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"feature": indices, "docs": counts[indices]})

    partial_counts = repartition_small_scan(docs.select("text")).mapInArrow(
        count_doc_frequencies, "feature long, docs long"
    )
    features, totals = partial_counts.groupBy("feature").sum("docs").toArrow().columns
    frequencies = np.zeros(NUM_FEATURES + 1)
    frequencies[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    idf = model.idf
    weights = model.weights
    num_classes = len(model.languages)

    @F.arrow_udf("array<double>")
    def predict_logits(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * num_classes,
            _compute_tf_idf_logits(texts, idf, weights).ravel(),
        )

    logits, labels = examples.select(predict_logits("text"), "label").toArrow().columns
    return find_best_temperature(
        as_matrix(logits, num_classes, np.float64), labels.to_numpy()
    )
