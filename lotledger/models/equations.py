"""NumPy solvers for the small linear systems built from per-borough Spark aggregates."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Terms are treated as collinear if the smallest eigenvalue of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-11

# Pickle the solvers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_year_levels(links: pd.DataFrame) -> pd.DataFrame:
    """Solve for one borough's price index from the ``pairs`` count and total log ``gain`` per ``(bought, sold)`` year pair."""
    purchase_years, sale_years, pair_counts, log_gains = (
        links[name].to_numpy() for name in ("bought", "sold", "pairs", "gain")
    )
    years = np.union1d(purchase_years, sale_years)
    design_matrix = (sale_years[:, None] == years).astype(int) - (
        purchase_years[:, None] == years
    )
    normal_matrix = design_matrix.T @ (design_matrix * pair_counts[:, None])

    connected = years == years[0]
    for _ in years:
        connected = normal_matrix[connected].any(axis=0)
    free_indices = np.flatnonzero(connected)[1:]
    log_levels = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)],
        (design_matrix.T @ log_gains)[free_indices],
    )
    return pd.DataFrame(
        {
            "borough": links["borough"].iloc[0],
            "sale_year": years[connected],
            "pair_count": normal_matrix.diagonal()[connected],
            "price_index": 100 * np.exp([0, *log_levels]),
        }
    )


def solve_regressions(
    terms: Sequence[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each borough's least-squares fit from its moments, skipping boroughs with no unique solution.

    Each input row describes the ``terms`` followed by the price: their ``means``, a ``varies`` flag for each, and the
    upper triangle of their covariance matrix in ``covariances``.
    """
    for moments in (row for batch in batches for row in batch.itertuples()):
        cov = np.zeros((len(terms) + 1, len(terms) + 1))
        cov[np.triu_indices_from(cov)] = moments.covariances
        cov += np.triu(cov, 1).T
        cov_xx = cov[:-1, :-1]
        cov_xy = cov[:-1, -1]
        stddevs = np.sqrt(cov.diagonal()[:-1])
        if (
            not moments.varies[:-1].all()
            or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
            < _COLLINEARITY_TOLERANCE
        ):
            continue
        slopes = np.linalg.solve(cov_xx, cov_xy)
        yield pd.DataFrame(
            {
                "borough": moments.borough,
                "term": ["intercept", *terms],
                "coefficient": [
                    moments.means[-1] - slopes @ moments.means[:-1],
                    *slopes,
                ],
                "sale_count": moments.sale_count,
                "r_squared": (
                    slopes @ cov_xy / cov[-1, -1] if moments.varies[-1] else None
                ),
            }
        )
