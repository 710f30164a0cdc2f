"""Choosing how many lags a regression needs, for every symbol at once.

Spark gathers each symbol's series into one array, which its trading days bound.  An Arrow-batched
function then takes one lag after the other out of the target, so that a single pass over the design
gives the fit of every candidate; the criteria and the choice are column expressions again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

#: A column of which no more than this share is left adds nothing to the columns before it.
DEPENDENT = 1e-10
#: Criteria that differ by less are equal; the smaller model wins.
SAME_CRITERION = 1e-6


def series_arrays(rows: DataFrame, value: str) -> DataFrame:
    """One row per symbol with its non-null values by date: symbol and values."""
    held = F.sort_array(F.collect_list(F.struct("date", F.col(value).cast("double").alias("value"))))
    return rows.filter(F.col(value).isNotNull()).groupBy("symbol").agg(held["value"].alias("values"))


def lagged(series: np.ndarray, lags: int) -> np.ndarray:
    """The columns series[t-1] to series[t-lags] for each t that has them all."""
    return np.column_stack([series[lags - k:len(series) - k] for k in range(1, lags + 1)]) if lags else np.empty((len(series), 0))


def taken_out(regressors: np.ndarray, rest: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """What a constant leaves of the columns ``rest``, then what the first regressor leaves too, and so on.

    The flag says whether the regressors taken out so far are independent; a dependent one changes nothing.
    """
    columns, unique = np.column_stack((regressors, rest)), True
    size = np.linalg.norm(columns, axis=0)
    columns = columns - columns.mean(axis=0)
    n = regressors.shape[1]
    yield columns[:, n:], unique
    for k in range(n):
        one, length = columns[:, k], np.linalg.norm(columns[:, k])
        if length > DEPENDENT * size[k]:
            one = one / length
            columns[:, k + 1:] -= np.outer(one, one @ columns[:, k + 1:])
        else:
            unique = False
        yield columns[:, n:], unique


def residual_variances(max_p: int):
    @F.pandas_udf("array<double>")
    def variances(prices: pd.Series) -> pd.Series:
        def one(series: np.ndarray) -> np.ndarray:
            z = np.diff(series)
            target = z[max_p:]
            fits = np.array([np.mean(rest[:, 0] ** 2) for rest, _ in taken_out(lagged(z, max_p), target[:, None])])
            return np.where(fits > 1e-12 * np.mean(target ** 2), fits, 0.0)

        return prices.map(one)

    return variances


def ar_order_selection(prices: DataFrame, max_p: int = 5, value: str = "adjusted_close") -> DataFrame:
    """Compare autoregressions of order 0 to ``max_p`` on each symbol's first differences, by AIC and BIC.

    All orders explain the same rows, those with ``max_p`` earlier differences, so their criteria can be
    compared.  ``best_aic`` and ``best_bic`` mark one order each, the smallest of equals; neither marks any
    where every order fits exactly.  Symbols with ``max_p + 5`` differences or fewer are left out.
    """
    series = series_arrays(prices, value).filter(F.size("values") > max_p + 6)
    fits = series.select("symbol", (F.size("values") - 1 - max_p).cast("bigint").alias("n_obs"), residual_variances(max_p)("values").alias("_s2"))
    n = F.col("n_obs").cast("double")
    score = lambda cost: F.transform("_s2", lambda s2, p: F.when(s2 > 0, n * (F.log(2 * np.pi * s2) + 1) + cost * (p + 1)))
    fits = fits.withColumn("_aic", score(F.lit(2.0))).withColumn("_bic", score(F.log(n)))
    best = lambda scores: F.array_position(F.transform(scores, lambda s: F.coalesce(s <= F.array_min(scores) + SAME_CRITERION, F.lit(False))), True) - 1
    rows = fits.withColumn("_a", best("_aic")).withColumn("_b", best("_bic")).select("*", F.posexplode(F.arrays_zip("_s2", "_aic", "_bic")).alias("p", "_fit"))
    return rows.select("symbol", "p", "n_obs", F.col("_fit._s2").alias("sigma2"), F.col("_fit._aic").alias("aic"), F.col("_fit._bic").alias("bic"),
                       (F.col("p") == F.col("_a")).alias("best_aic"), (F.col("p") == F.col("_b")).alias("best_bic"))


def unit_root_statistics(max_lag: int):
    @F.pandas_udf("lags int, test_stat double")
    def statistics(values: pd.Series) -> pd.DataFrame:
        def one(y: np.ndarray) -> tuple[int | None, float | None]:
            d = np.diff(y)
            n, target = len(d) - max_lag, d[max_lag:]
            if n <= max_lag + 2:
                return None, None
            fits = []
            for k, (rest, unique) in enumerate(taken_out(lagged(d, max_lag), np.column_stack((y[max_lag:-1], target)))):
                level, change = rest.T
                spread = level @ level
                if not unique or spread <= (DEPENDENT * np.linalg.norm(y)) ** 2:
                    return None, None
                slope = level @ change / spread
                sse = np.sum((change - slope * level) ** 2)
                if sse <= 1e-12 * (target @ target):
                    return None, None
                fits.append((n * np.log(sse) + 2 * k, slope / np.sqrt(sse / (n - k - 2) / spread)))
            lowest = min(score for score, _ in fits)
            return next((k, t) for k, (score, t) in enumerate(fits) if score <= lowest + SAME_CRITERION)

        found = pd.DataFrame([one(y) for y in values], columns=["lags", "test_stat"])
        return found.astype({"lags": "Int32", "test_stat": "float64"})

    return statistics


def augmented_unit_root_test(series: DataFrame, value: str, label: str, max_lag: int = 10) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant on each symbol's non-null values.

    The number of lagged differences, up to ``max_lag``, has the lowest AIC over rows common to all
    candidates.  ``critical_value`` is the 5% value of the Dickey-Fuller distribution for as many rows, so
    about one random walk in twenty is called stationary.  Series too short, constant or explained
    exactly have no statistic and count as not stationary.
    """
    n = F.greatest(F.size("values") - 1 - max_lag, F.lit(0)).cast("bigint")
    tested = series_arrays(series, value).select("symbol", n.alias("n_obs"), unit_root_statistics(max_lag)("values").alias("_t"))
    n, stat = F.col("n_obs").cast("double"), F.col("_t.test_stat")
    critical = F.when(stat.isNotNull(), -2.86154 - 2.8903 / n - 4.234 / (n * n) - 40.04 / (n * n * n))
    return tested.select("symbol", F.lit(label).alias("series"), "n_obs", "_t.lags", stat.alias("test_stat"), critical.alias("critical_value"),
                         F.coalesce(stat < critical, F.lit(False)).alias("is_stationary"))


def augmented_unit_root_tests(prices: DataFrame, returns: DataFrame, max_lag: int = 10) -> DataFrame:
    """The augmented test on each symbol's adjusted prices and on its non-null returns."""
    return augmented_unit_root_test(prices, "adjusted_close", "price", max_lag).unionByName(
        augmented_unit_root_test(returns, "log_return", "return", max_lag))
