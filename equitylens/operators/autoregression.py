"""Least-squares autoregression on differenced prices, one model per symbol.

The fit is split where it belongs: Spark computes each symbol's design
moments (the uncentred Gram matrix ``X'X`` and ``X'y`` of the lagged
design, a few dozen numbers) with one window pass and one grouped
aggregation; a vectorised pandas UDF then solves each small system.
Only one row per model ever reaches Python.  Forecasts are built with
Spark higher-order functions on the model row.

The solve is the minimum-norm least-squares solution, so rank-deficient
designs (flat or straight-line prices) still get a model: eigenvalues of
the lags' correlation matrix below ``RANK_TOL`` count as zero.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitylens.operators.returns import by_symbol, difference_expr
from equitylens.functions.shipping import ship_by_value

RANK_TOL = 1e-10


def _gram_pairs(k: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(k) for b in range(a, k)]


def solve_min_norm(gram: np.ndarray, xty: np.ndarray, tol: float = RANK_TOL) -> np.ndarray:
    """Minimum-norm solution of the normal equations ``gram @ beta = xty``; the first regressor is 1.

    Rank is judged on the correlations of the lags, so it does not depend on the unit of the prices.
    """
    n, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
    if len(xty) == 1:
        return xty / n
    centred = gram[1:, 1:] - n * np.outer(mean, mean)
    varies = np.diag(centred) > 1e-12 * np.diag(gram)[1:]
    scale = np.sqrt(np.where(varies, np.diag(centred), 1.0))
    w, v = np.linalg.eigh(np.where(np.outer(varies, varies), centred / np.outer(scale, scale), 0.0))
    keep = w > tol
    cross = np.where(varies, (xty[1:] - mean * xty[0]) / scale, 0.0)
    slopes = v[:, keep] @ ((v[:, keep].T @ cross) / w[keep]) / scale
    beta = np.concatenate(([xty[0] / n - mean @ slopes], slopes))
    if not keep.all():
        # Directions that change no fitted value: the shortest solution has no part in them.
        free = v[:, ~keep] / scale[:, None]
        free = np.vstack((-mean @ free, free))
        beta = beta - free @ np.linalg.lstsq(free, beta, rcond=None)[0]
    return beta


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve_udf(gram_upper: pd.Series, xty: pd.Series) -> pd.Series:
    out = []
    for g, b in zip(gram_upper, xty):
        if g is None or b is None:
            out.append(None)
            continue
        g = np.asarray(g, dtype=float)
        b = np.asarray(b, dtype=float)
        if not (np.isfinite(g).all() and np.isfinite(b).all()):
            # No complete design row: the moment sums are null, there is nothing to solve.
            out.append(None)
            continue
        k = len(b)
        m = np.zeros((k, k))
        for (i, j), val in zip(_gram_pairs(k), g):
            m[i, j] = m[j, i] = val
        out.append(solve_min_norm(m, b).tolist())
    return pd.Series(out)


def model_columns(p: int, d: int, value: str = "close_price") -> dict[str, Column]:
    """Per-row design pieces for AR(p) on the d-th difference of ``value``.

    ``is_design`` marks rows with a target and all ``p`` lags; ``feats`` are
    the regressors ``[1, z[t-1], ..., z[t-p]]``; ``target`` is ``z[t]``;
    ``hist`` holds the ``p`` latest differences (newest first) and
    ``levels`` the latest value of each difference order below ``d``, the
    state a forecast starts from.
    """
    w = by_symbol()
    z = [difference_expr(value, d, w) if j == 0 else F.lag(difference_expr(value, d, w), j).over(w)
         for j in range(p + 1)]
    levels = [F.col(value) if k == 0 else difference_expr(value, k, w) for k in range(d)]
    return {
        "is_design": F.lag(value, d + p).over(w).isNotNull(),
        "target": z[0],
        "feats": [F.lit(1.0)] + z[1:],
        "hist": F.array(*z[:p]).cast("array<double>"),
        "levels": F.array(*levels).cast("array<double>"),
    }


def moment_aggs(feats: list[Column], target: Column, is_design: Column, frame=None) -> dict[str, Column]:
    """Gram and cross-moment sums over design rows, as aggregates or over a window frame."""
    k = len(feats)

    def total(e: Column) -> Column:
        s = F.sum(F.when(is_design, e))
        return s.over(frame) if frame is not None else s

    return {
        "gram": F.array(*[total(feats[a] * feats[b]) for a, b in _gram_pairs(k)]),
        "xty": F.array(*[total(feats[a] * target) for a in range(k)]),
        "n_design": (F.count(F.when(is_design, 1)).over(frame) if frame is not None
                     else F.count(F.when(is_design, 1))),
    }


def forecast_expr(coefs: Column, hist: Column, levels: Column, steps: int, p: int, d: int) -> Column:
    """Recursive ``steps``-ahead forecast, integrated ``d`` times back to levels.

    Each predicted difference feeds the later lags; each lower difference
    order continues from its last observed value plus the running sum of
    the order above.
    """
    if p > 0:
        def step(acc, _):
            pred = coefs[0] + F.aggregate(F.zip_with(F.slice(coefs, 2, p), acc["h"], lambda c, h: c * h),
                                          F.lit(0.0), lambda s, x: s + x)
            return F.struct(F.concat(F.array(pred), F.slice(acc["h"], 1, p - 1)).alias("h"),
                            F.array_append(acc["out"], pred).alias("out"))

        init = F.struct(hist.alias("h"), F.array().cast("array<double>").alias("out"))
        preds = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["out"]
    else:
        preds = F.array_repeat(coefs[0], steps)
    for k in reversed(range(d)):
        start = levels[k]
        init = F.struct(start.alias("cur"), F.array().cast("array<double>").alias("out"))
        preds = F.aggregate(
            preds, init,
            lambda acc, x: F.struct((acc["cur"] + x).alias("cur"), F.array_append(acc["out"], acc["cur"] + x).alias("out")),
        )["out"]
    return preds


def fit_models(prices: DataFrame, p: int = 2, d: int = 1) -> DataFrame:
    """One model row per symbol with clean prices, with the forecast state attached."""
    cols = model_columns(p, d)
    k = p + 1
    rows = prices.select("symbol", "date", cols["is_design"].alias("is_design"), cols["target"].alias("target"),
                         *[f.alias(f"f{i}") for i, f in enumerate(cols["feats"])],
                         cols["hist"].alias("hist"), cols["levels"].alias("levels"))
    feats = [F.col(f"f{i}") for i in range(k)]
    m = moment_aggs(feats, F.col("target"), F.col("is_design"))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_prices"),
        m["n_design"].cast("bigint").alias("n_obs"),
        m["gram"].alias("gram"), m["xty"].alias("xty"),
        F.max_by(F.struct("hist", "levels"), "date").alias("state"),
    )
    fitted = (F.col("n_prices") - d) > (p + 5)
    return agg.select(
        "symbol", F.lit(p).cast("int").alias("p"), F.lit(d).cast("int").alias("d"), "n_obs",
        fitted.alias("is_fitted"),
        _solve_udf(F.when(fitted, F.col("gram")), F.when(fitted, F.col("xty"))).alias("coefficients"),
        F.col("state.hist").alias("hist"), F.col("state.levels").alias("levels"),
    )


def ar_fit(prices: DataFrame, p: int = 2, d: int = 1) -> DataFrame:
    """Coefficients ``[intercept, lag 1, ..., lag p]`` per symbol; unfitted when ``len(z) <= p + 5``."""
    return fit_models(prices, p, d).select("symbol", "p", "d", "n_obs", "is_fitted", "coefficients")


def ar_forecast(prices: DataFrame, steps: int = 10, p: int = 2, d: int = 1,
                models: DataFrame | None = None) -> DataFrame:
    """``steps`` price forecasts per symbol; null forecasts for unfitted symbols."""
    models = fit_models(prices, p, d) if models is None else models
    fc = F.when(F.col("is_fitted"),
                forecast_expr(F.col("coefficients"), F.col("hist"), F.col("levels"), steps, p, d))
    return models.select("symbol", fc.alias("_fc")).select(
        "symbol", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "_fc").select(
        "symbol", F.col("step").cast("bigint").alias("step"), F.element_at("_fc", F.col("step")).alias("forecast"))


def design_rows(prices: DataFrame, p: int = 2, d: int = 1) -> DataFrame:
    """``date, symbol, target, lags`` for every complete design row."""
    cols = model_columns(p, d)
    return prices.select("date", "symbol", cols["is_design"].alias("_ok"), cols["target"].alias("target"),
                         F.array(*cols["feats"][1:]).cast("array<double>").alias("lags")).filter("_ok").drop("_ok")


def ar_residuals(prices: DataFrame, p: int = 2, d: int = 1, models: DataFrame | None = None) -> DataFrame:
    """In-sample fitted values and residuals of fitted models, on the differenced scale."""
    models = fit_models(prices, p, d) if models is None else models
    coefs = F.col("coefficients")
    fitted = coefs[0] + F.aggregate(F.zip_with(F.slice(coefs, 2, p), F.col("lags"), lambda c, x: c * x),
                                    F.lit(0.0), lambda s, x: s + x) if p > 0 else coefs[0]
    rows = design_rows(prices, p, d).join(models.filter("is_fitted").select("symbol", "coefficients"), "symbol")
    return rows.select("date", "symbol", "target", fitted.alias("fitted")).withColumn(
        "residual", F.col("target") - F.col("fitted"))


def ar_information_criteria(residuals: DataFrame, p: int = 2) -> DataFrame:
    """Gaussian log-likelihood, AIC and BIC per fitted model; null unless the residual variance is positive."""
    k = p + 1
    agg = residuals.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n_residuals"),
                                          F.var_pop("residual").alias("sigma2"))
    n = F.col("n_residuals")
    s2 = F.col("sigma2")
    ll = F.when(s2 > 0, -n / 2.0 * (F.log(2 * np.pi * s2) + 1))
    return agg.select("symbol", "n_residuals", "sigma2", ll.alias("log_likelihood")).select(
        "*", (-2 * F.col("log_likelihood") + 2 * k).alias("aic"),
        (-2 * F.col("log_likelihood") + k * F.log(n.cast("double"))).alias("bic"))


def walk_forward_frame(prices: DataFrame, p: int, d: int, horizon: int) -> DataFrame:
    """Per price row: expanding design moments, forecast state and the next ``horizon`` actuals.

    The model for origin ``i`` (train on rows ``0..i-1``) is read off the row
    at one-based position ``i``; the running sums make every refit one
    window pass instead of one fit per origin.
    """
    cols = model_columns(p, d)
    w = by_symbol()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    k = p + 1
    base = prices.select(
        "symbol", "date", "close_price", cols["is_design"].alias("is_design"), cols["target"].alias("target"),
        *[f.alias(f"f{i}") for i, f in enumerate(cols["feats"])],
        cols["hist"].alias("hist"), cols["levels"].alias("levels"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"),
        F.array(*[F.lead("close_price", s).over(w) for s in range(1, horizon + 1)]).alias("actuals"),
        F.array(*[F.lead("date", s).over(w) for s in range(1, horizon + 1)]).alias("dates"),
    )
    m = moment_aggs([F.col(f"f{i}") for i in range(k)], F.col("target"), F.col("is_design"), frame=run)
    return base.select("*", m["gram"].alias("gram"), m["xty"].alias("xty"), m["n_design"].alias("n_design"))


ship_by_value(sys.modules[__name__])
