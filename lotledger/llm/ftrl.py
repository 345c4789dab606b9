"""Sparse logistic regression on hashed features, trained with follow-the-regularized-leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., 2013). Shards of the training set are trained in parallel from a shared
state, and Spark averages their updates (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import text_slices

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Target shard size per training task, in examples or bytes of text, whichever limit is reached first.
SHARD_EXAMPLES = 2500
SHARD_BYTES = 16 << 20


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. The entries of row ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature indices and L2-normalized values of each row."""
        for start, stop in pairwise(self.offsets.tolist()):
            values = self.values[start:stop]
            yield self.features[start:stop], values / (
                math.sqrt(values @ values) or 1.0
            )


Featurizer = Callable[[pa.Array], SparseRows]


def encode_cell_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Encode each feature occurrence as a sortable 32-bit key: the row index followed by the top bits of the hash."""
    return rows << FEATURE_BITS | (
        hashes >> (8 * hashes.itemsize - FEATURE_BITS)
    ).astype(np.uint32, copy=False)


def build_sparse_rows(
    keys: np.ndarray, values: np.ndarray, row_count: int
) -> SparseRows:
    """Build a sparse matrix from cell ``keys`` and their ``values``. The keys must be sorted and distinct."""
    offsets = np.searchsorted(
        keys, np.arange(row_count + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return SparseRows(offsets, keys & (NUM_FEATURES - 1), values)


def iter_features(
    texts: pa.Array, featurize: Featurizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and L2-normalized values of each text."""
    for chunk in text_slices(texts, 1 << 18):
        yield from featurize(texts[chunk]).rows()


def compute_logits(
    texts: pa.Array, featurize: Featurizer, weights: np.ndarray
) -> np.ndarray:
    """Compute logits per text and class as sparse dot products. The last row of ``weights`` holds the intercepts."""
    products = [
        values @ weights.take(features, axis=0)
        for features, values in iter_features(texts, featurize)
    ]
    return (
        np.array(products, np.float64).reshape(len(texts), weights.shape[1])
        + weights[-1]
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters and update rule.

    Each weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` and ``l2`` are the
    elastic-net penalties. Training runs ``merges`` rounds of averaging, each after ``passes`` epochs on every shard.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.05
    passes: int = 2
    merges: int = 2

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the cumulative regularized loss. ``state`` has axes feature, (z, n), class."""
        z, n = state[:, 0], state[:, 1]
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one example, modifying only its active features."""
        active_state = state.take(features, axis=0)
        weights = self.weights(active_state)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        grad_sq_sum = active_state[:, 1] + gradient * gradient
        active_state[:, 0] += (
            gradient
            - (np.sqrt(grad_sq_sum) - np.sqrt(active_state[:, 1]))
            / self.alpha
            * weights
        )
        active_state[:, 1] = grad_sq_sum
        state[features] = active_state


def fit_weights(
    examples: DataFrame, num_classes: int, featurize: Featurizer, ftrl: FtrlConfig
) -> np.ndarray:
    """Fit feature-by-class weights on materialized ``examples`` with ``text`` and a ``label`` below ``num_classes``.

    Shard assignment and training order are hash-based, so the result doesn't depend on partitioning or retries.
    Only model-sized data is broadcast and collected. If there are no examples, all weights are 0.
    """
    state = np.zeros((NUM_FEATURES + 1, 2, num_classes), np.float32)
    num_examples, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    if num_examples:
        num_shards = math.ceil(
            max(num_examples / SHARD_EXAMPLES, total_bytes / SHARD_BYTES)
        )
        hashed = examples.select(
            "text", "label", F.xxhash64("label", "text").alias("draw")
        )
        sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        for _ in range(ftrl.merges):
            indices, deltas = (
                _aggregate_shard_updates(sharded, state, featurize, ftrl)
                .toArrow()
                .columns
            )
            state.reshape(-1)[indices.to_numpy()] += deltas.to_numpy() / num_shards
    return ftrl.weights(state)


def _aggregate_shard_updates(
    examples: DataFrame, state: np.ndarray, featurize: Featurizer, ftrl: FtrlConfig
) -> DataFrame:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        rows = iter_features(shard["text"].combine_chunks(), featurize)
        rows = [
            (np.append(features, NUM_FEATURES), np.append(values, np.float32(1)))
            for features, values in rows
        ]
        for _ in range(ftrl.passes):
            for (features, values), label in zip(rows, shard["label"].to_pylist()):
                ftrl.update(local_state, features, values, label)
        deltas = (local_state - broadcast_state.value).reshape(-1)
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    return (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .sum("change")
    )
