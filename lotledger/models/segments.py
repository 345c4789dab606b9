"""Market segmentation: k-means on each neighborhood's price level and building mix.

k-means is sensitive to initialization, and each distributed restart costs a series of Spark jobs. Restarts therefore run
on the driver against a coarse histogram of bounded size, and Spark refines the best result on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.published import classify_home_type, published_sales
from lotledger.operators.quantiles import median_prices
from lotledger.schema import NEIGHBORHOOD_KEY
from lotledger.workspace import materialize

FEATURES = ("log_median", "house_share", "flat_share")

# Maximum total number of histogram cells. The bins span three standard deviations on each side of the mean.
_HISTOGRAM_CELLS = 32_768
_NUM_RESTARTS = 64
_MAX_ITERATIONS = 300


def build_neighborhood_profiles(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Compute the log median price and house and flat shares for each neighborhood with at least ``min_sales`` sales."""
    counts = materialize(
        sales.groupBy(
            *NEIGHBORHOOD_KEY, classify_home_type().alias("kind"), "sale_price"
        ).count()
    )
    shares = [
        (
            F.sum(F.when(F.col("kind") == home_type, F.col("count")).otherwise(0))
            / F.sum("count")
        ).alias(f"{home_type}_share")
        for home_type in ("house", "flat")
    ]
    return (
        median_prices(counts, NEIGHBORHOOD_KEY, weight="count")
        .filter(F.col("sale_count") >= min_sales)
        .select(*NEIGHBORHOOD_KEY, F.log("median_price").alias("log_median"))
        .join(counts.groupBy(*NEIGHBORHOOD_KEY).agg(*shares), list(NEIGHBORHOOD_KEY))
    )


def k_means(
    table: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Run k-means to convergence on the standardized ``features`` and add each row's cluster ID as ``segment``."""
    table = materialize(table)
    scaled_cols = _standardize_features(table, features)
    num_bins = int(_HISTOGRAM_CELLS ** (1 / len(scaled_cols))) - 2
    bin_cols = [
        F.width_bucket(col, F.lit(-3.0), F.lit(3.0), num_bins) for col in scaled_cols
    ]
    histogram = np.array(
        sorted(
            table.groupBy(*bin_cols)
            .agg(F.count("*"), *map(F.avg, scaled_cols))
            .collect()
        )
    )
    if not len(histogram):
        return table.withColumn("segment", F.lit(0))

    centroids = _initialize_centroids(
        histogram[:, len(scaled_cols) + 1 :],
        histogram[:, len(scaled_cols)],
        k,
        np.random.default_rng(seed),
    )
    for _ in range(_MAX_ITERATIONS):
        assignments = table.withColumn(
            "nearest", _find_nearest_centroid(scaled_cols, centroids)
        )
        new_centroids = _update_centroids(assignments, scaled_cols, k)
        if new_centroids.shape == centroids.shape and np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-12
        ):
            return assignments.select(*table.columns, "nearest.segment")
        centroids = new_centroids
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")


def cluster_neighborhoods(
    spark: SparkSession, data_dir: str, segments: int = 4, published: str | None = None
) -> DataFrame:
    """Cluster neighborhoods into market segments, so that similar ones can be recommended to buyers.

    Returns one row per neighborhood with at least ten sales, with its three clustering features and its ``segment``.
    """
    sales = published_sales(spark, data_dir, *NEIGHBORHOOD_KEY, stored=published)
    return k_means(build_neighborhood_profiles(sales), FEATURES, segments)


def _standardize_features(table: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = table.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in features
        ]
    )
    return [
        (F.col(name) - mean) / stddev if has_variance else F.col(name) * 0.0
        for name, (mean, stddev, has_variance) in zip(features, stats.first())
    ]


def _find_nearest_centroid(
    scaled_cols: Sequence[Column], centroids: np.ndarray
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment`` ID."""
    distances = [
        sum((col - float(coord)) ** 2 for col, coord in zip(scaled_cols, centroid))
        for centroid in centroids
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(i).alias("segment"))
        for i, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))


def _update_centroids(
    assignments: DataFrame, scaled_cols: Sequence[Column], k: int
) -> np.ndarray:
    """Recompute the centroids of non-empty clusters. If fewer than ``k`` remain, seed another from the farthest point."""
    farthest = F.max(
        F.struct("nearest.distance", F.array(*scaled_cols).alias("point"))
    ).alias("worst")
    rows = sorted(
        assignments.groupBy("nearest.segment")
        .agg(F.array(*map(F.avg, scaled_cols)).alias("mean"), farthest)
        .collect()
    )
    centroids = [row.mean for row in rows]
    distance, point = max(row.worst for row in rows)
    return np.array(
        [*centroids, point] if len(centroids) < k and distance > 1e-20 else centroids
    )


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ restarts on the weighted histogram and return the lowest-cost centroids, sorted by first feature."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids, prev_centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    best = min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best[np.lexsort(best.T[::-1])]
