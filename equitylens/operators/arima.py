"""ARIMA(2,1,1): an autoregression of price changes with a moving-average term, for every symbol at once.

For a given moving-average coefficient b the errors are linear in the other coefficients, once every
regressor has gone through the same recursion as the errors.  The best fit for b is then a small
least-squares problem, and only b has to be searched: on a grid first, then around its best minima.  One
recursion over time serves many symbols and all values of b that are tried.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.operators.order_selection import series_arrays

ship_by_value(sys.modules[__name__])

#: Largest moving-average coefficient either way, and the grid over its inverse hyperbolic tangent.
LARGEST = 0.99
GRID = np.linspace(-np.arctanh(LARGEST), np.arctanh(LARGEST), 64)
#: Minima of the grid that are refined, points around each, and how often.
MINIMA, POINTS, REFINEMENTS = 3, 17, 2
#: Series searched together.
TOGETHER = 64


def design(changes: list[np.ndarray]) -> np.ndarray:
    """Target, constant and two lags by time and series; short series begin with rows of zeros."""
    rows = np.zeros((max(map(len, changes)) - 2, len(changes), 4))
    for k, z in enumerate(changes):
        rows[len(rows) - len(z) + 2:, k] = np.column_stack((z[2:], np.ones(len(z) - 2), z[1:-1], z[:-2]))
    return rows


def best_fits(rows: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of squared errors and the other coefficients for each series and each of its values of b."""
    passed, moments = np.zeros((*b.shape, 4)), np.zeros((*b.shape, 4, 4))
    for now in rows:
        passed = now[:, None, :] - b[:, :, None] * passed
        moments += passed[..., :, None] * passed[..., None, :]
    scale = np.sqrt(np.einsum("...ii->...i", moments[..., 1:, 1:]))
    scale[scale == 0] = 1
    cross = moments[..., 0, 1:] / scale
    inverse = np.linalg.pinv(moments[..., 1:, 1:] / scale[..., :, None] / scale[..., None, :], rcond=1e-12, hermitian=True)
    slopes = np.einsum("...ij,...j->...i", inverse, cross)
    return moments[..., 0, 0] - np.sum(slopes * cross, axis=-1), slopes / scale


def search(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best b of each series, with its other coefficients."""
    each = np.arange(rows.shape[1])
    places, step = np.tile(GRID, (len(each), 1)), GRID[1] - GRID[0]
    sse, slopes = best_fits(rows, np.tanh(places))
    beside = np.pad(sse, ((0, 0), (1, 1)), constant_values=np.inf)
    minima = np.where((sse <= beside[:, :-2]) & (sse <= beside[:, 2:]), sse, np.inf)
    centres = np.take_along_axis(places, np.argsort(minima, axis=1)[:, :MINIMA], axis=1)
    for _ in range(REFINEMENTS):
        around = centres[:, :, None] + np.linspace(-step, step, POINTS)
        places = np.clip(around, GRID[0], GRID[-1]).reshape(len(each), -1)
        sse, slopes = best_fits(rows, np.tanh(places))
        lowest = np.argmin(sse.reshape(len(each), MINIMA, POINTS), axis=2)
        centres = np.take_along_axis(places.reshape(len(each), MINIMA, POINTS), lowest[..., None], axis=2)[..., 0]
        step = 2 * step / (POINTS - 1)
    best = np.argmin(sse, axis=1)
    return np.tanh(places[each, best]), slopes[each, best]


def fit(prices: list[np.ndarray], steps: int) -> list[tuple[list[float], float, list[float]]]:
    """Coefficients, sum of squared errors and forecast of each series of prices."""
    changes = [np.diff(p) for p in prices]
    unit = np.array([np.sqrt(np.mean(z ** 2)) or 1.0 for z in changes])
    rows = design([z / u for z, u in zip(changes, unit)])
    b, (constant, one, two) = (lambda b, slopes: (b, slopes.T))(*search(rows))
    error, sse = np.zeros(len(b)), np.zeros(len(b))
    for target, ones, last, before in rows.transpose(0, 2, 1):
        error = target - constant * ones - one * last - two * before - b * error
        sse += error ** 2
    before, last, ahead = (np.array([z[-2] for z in changes]) / unit, np.array([z[-1] for z in changes]) / unit, [])
    for _ in range(steps):
        before, last = last, constant + one * last + two * before + b * error
        error = np.zeros(len(b))
        ahead.append(last)
    levels = np.array([p[-1] for p in prices]) + np.cumsum(ahead, axis=0) * unit
    return list(zip(np.column_stack((constant * unit, one, two, b)).tolist(), (sse * unit ** 2).tolist(), levels.T.tolist()))


def fitted_models(steps: int):
    @F.pandas_udf("coefficients array<double>, sse double, forecast array<double>")
    def models(values: pd.Series) -> pd.DataFrame:
        made: list = [(None, None, None)] * len(values)
        long_enough = [k for k, prices in enumerate(values) if len(prices) > 8]
        for k in range(0, len(long_enough), TOGETHER):
            some = long_enough[k:k + TOGETHER]
            for at, model in zip(some, fit([values.iloc[i] for i in some], steps)):
                made[at] = model
        return pd.DataFrame(made, columns=["coefficients", "sse", "forecast"]).astype({"sse": "float64"})

    return models


def arima_fit(prices: DataFrame, steps: int = 10, value: str = "adjusted_close") -> DataFrame:
    """Fit ARIMA(2,1,1) to each symbol by least squares of its errors, and forecast ``steps`` prices.

    ``coefficients`` are the constant, both lags and the moving-average term, which stays within 0.99 of
    zero; the error before the first one counts as zero.  ``n_obs`` counts the errors and ``sse`` is the sum
    of their squares.  Symbols with fewer than eight price changes are not fitted.
    """
    changes = F.size("values") - 1
    rows = series_arrays(prices, value).select("symbol", F.greatest(changes - 2, F.lit(0)).cast("bigint").alias("n_obs"), (changes > 7).alias("is_fitted"),
                                               fitted_models(steps)("values").alias("_m"))
    return rows.select("symbol", "n_obs", "is_fitted", "_m.coefficients", "_m.sse", "_m.forecast")
