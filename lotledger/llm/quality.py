"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.arrays import count_runs, lengths_to_offsets, utf8_bytes
from lotledger.llm.ftrl import (
    FtrlConfig,
    SparseRows,
    encode_cell_keys,
    fit_weights,
    compute_logits,
    build_sparse_rows,
)
from lotledger.llm.inputs import WORD_PATTERN, sanitize_text
from lotledger.llm.words import ngram_hashes, split_words
from lotledger.workspace import materialize

MAX_EXAMPLES = 20_000

# Word shapes preserve punctuation and map uppercase letters to "A", digits to "9" and everything else to "a".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """Model weights (one per hashed n-gram, followed by the intercept) and the number of training examples."""

    weights: np.ndarray
    examples: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl_config: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by id hash and broadcast to avoid shuffling the corpus. Other label
    values, null ids and texts without words are ignored, and rows are deduplicated. A document with both labels is an
    example of each class. With no training examples, every text that contains words scores 0.5.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).distinct()
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labeled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.col("text").rlike(WORD_PATTERN))
    )
    train_df = materialize(
        labeled_df.withColumn("text", sanitize_text("text")).distinct()
    )
    weights_by_class = fit_weights(train_df, 2, word_ngrams, ftrl_config)
    return QualityModel(np.diff(weights_by_class, axis=1), train_df.count())


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full ``text`` is high quality, or 0 if it is null or has no words."""
    weights_broadcast = SparkSession.active().sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def predict_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_logits(texts, word_ngrams, weights_broadcast.value)[:, 0]
        )

    return F.when(
        F.rlike(text, F.lit(WORD_PATTERN)),
        1 / (1 + F.exp(-predict_logits(sanitize_text(text)))),
    ).otherwise(0.0)


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Return square-root-scaled unigram and bigram counts for each text's words and word shapes.

    Shape features let the model detect all-caps text, menus and symbol noise in out-of-vocabulary words. For the same
    reason, all words that repeat the preceding word share a single shape.
    """
    data, offsets = utf8_bytes(texts, b"\n")
    words = split_words(data, offsets)
    rows = words.text_of_each()
    same_text = rows[1:] == rows[:-1]
    shape_hashes = _hash_word_shapes(data)
    shape_hashes[1:][same_text & (words.hashes[1:] == words.hashes[:-1])] = 1

    keys = []
    for hashes in (words.hashes, ~shape_hashes):
        keys += [
            encode_cell_keys(rows, hashes),
            encode_cell_keys(rows[1:], ngram_hashes(hashes, 2))[same_text],
        ]
    cell_keys, counts = count_runs(np.sort(np.concatenate(keys)))
    return build_sparse_rows(cell_keys, np.sqrt(counts, dtype=np.float32), len(texts))


def _hash_word_shapes(data: np.ndarray) -> np.ndarray:
    """Hash each word's shape after collapsing runs of the same shape character."""
    shape_chars = np.frombuffer(data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8)
    is_run_start = np.ones(len(shape_chars), bool)
    np.not_equal(shape_chars[1:], shape_chars[:-1], out=is_run_start[1:])
    shapes = shape_chars[np.flatnonzero(is_run_start)]
    return split_words(shapes, lengths_to_offsets([len(shapes)])).hashes
