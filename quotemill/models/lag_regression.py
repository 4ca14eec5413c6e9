"""Linear autoregression of each price on its lagged values."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.series import with_fit

# Minimum number of training rows per lag weight.
ROWS_PER_LAG = 5

# An RMSE below this fraction of the series' largest price is reported as zero.
_PERFECT_FIT_TOLERANCE = 1e-6

# SVD components that vary by less than this fraction of the largest price are rounding noise.
_RANK_TOLERANCE = 1e-13


def fit(series: DataFrame, lags: int) -> DataFrame:
    """Fit each series that has enough training rows by least squares.

    The result includes the `intercept`, the `weights` (starting at lag 1) and the `rmse`.
    """
    with_counts = series.select(
        "series_id",
        (F.size("prices") - lags).cast("bigint").alias("row_count"),
        "prices",
    )
    return with_fit(
        with_counts.filter(F.col("row_count") >= ROWS_PER_LAG * lags),
        "prices",
        partial(_fit, lags=lags),
        "intercept double, weights array<double>, rmse double",
    ).drop("prices")


def _fit(prices: np.ndarray, lags: int) -> list[np.ndarray]:
    fits = [_least_squares(row[~np.isnan(row)], lags) for row in prices]
    return [np.array(field) for field in zip(*fits)]


def _least_squares(prices: np.ndarray, lags: int) -> tuple[float, np.ndarray, float]:
    """Solve by SVD, since lags are nearly collinear (exactly so for a constant price)."""
    scale = np.abs(prices).max() or 1.0
    windows = sliding_window_view(prices / scale, lags + 1)[:, ::-1]
    means = windows.mean(axis=0)
    targets = windows[:, 0] - means[0]
    inputs = windows[:, 1:] - means[1:]
    u, singular_values, vt = np.linalg.svd(inputs, full_matrices=False)
    rank_mask = singular_values > _RANK_TOLERANCE * np.sqrt(len(targets))
    weights = (targets @ u[:, rank_mask] / singular_values[rank_mask]) @ vt[rank_mask]
    rmse = np.sqrt(np.mean((targets - inputs @ weights) ** 2))
    intercept = (means[0] - means[1:] @ weights) * scale
    return intercept, weights, 0.0 if rmse < _PERFECT_FIT_TOLERANCE else rmse * scale
