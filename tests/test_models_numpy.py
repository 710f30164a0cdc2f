"""The model operators against independent NumPy and pandas computations on the small tables."""

import os

import numpy as np
import pandas as pd
import pytest

from equitylens.operators import autoregression as ar
from equitylens.operators import backtest
from equitylens.sources.ingest import clean_prices, clean_returns


@pytest.fixture(scope="module")
def small(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    prices = clean_prices(spark, base)
    series = {s: g.sort_values("date") for s, g in prices.toPandas().groupby("symbol")}
    return base, prices, series


def lstsq_ar(x: np.ndarray, p: int = 2, d: int = 1):
    z = np.diff(x, n=d)
    if len(z) <= p + 5:
        return None
    y = z[p:]
    cols = [np.ones(len(y))] + [z[p - j: len(z) - j] for j in range(1, p + 1)]
    return np.linalg.lstsq(np.column_stack(cols), y, rcond=None)[0]


def forecast_ar(x: np.ndarray, coef, steps: int, p: int = 2):
    hist = list(np.diff(x))
    preds = []
    for _ in range(steps):
        pred = coef[0] + sum(coef[j] * hist[-j] for j in range(1, p + 1))
        preds.append(pred)
        hist.append(pred)
    return x[-1] + np.cumsum(preds)


def test_ar_fit_matches_lstsq(spark, small):
    _, prices, series = small
    models = {r.symbol: r for r in ar.ar_fit(prices).collect()}
    assert set(models) == set(series)
    for sym, g in series.items():
        want = lstsq_ar(g["close_price"].to_numpy())
        got = models[sym]
        if want is None:
            assert not got.is_fitted
        else:
            assert np.allclose(got.coefficients, want, rtol=1e-7, atol=1e-9)


def test_forecast_matches_loop(spark, small):
    _, prices, series = small
    fc = ar.ar_forecast(prices, steps=10).toPandas()
    for sym, g in series.items():
        x = g["close_price"].to_numpy()
        coef = lstsq_ar(x)
        got = fc[fc.symbol == sym].sort_values("step")["forecast"].to_numpy()
        if coef is None:
            assert pd.isna(got).all()
        else:
            assert np.allclose(got, forecast_ar(x, coef, 10), rtol=1e-9, atol=1e-7)


def test_walk_forward_matches_refits(spark, small):
    _, prices, series = small
    wf = backtest.walk_forward_forecasts(prices).toPandas()
    for sym, g in list(series.items())[:4]:
        x = g["close_price"].to_numpy()
        n, h = len(x), 5
        expect = []
        i = int(0.8 * n)
        while i < n - h:
            coef = lstsq_ar(x[:i])
            if coef is not None:
                expect += [(i, s + 1, x[i + s], f) for s, f in enumerate(forecast_ar(x[:i], coef, h))]
            i += h
        got = wf[wf.symbol == sym].sort_values(["origin", "step"])
        assert list(zip(got.origin, got.step)) == [(o, s) for o, s, _, _ in expect]
        assert np.allclose(got.actual, [a for _, _, a, _ in expect])
        assert np.allclose(got.forecast, [f for _, _, _, f in expect], rtol=1e-8, atol=1e-6)


def test_solver_minimum_norm_on_singular_design():
    gram = np.array([[3.0, 6.0], [6.0, 12.0]])
    beta = ar.solve_min_norm(gram, np.array([3.0, 6.0]))
    assert np.allclose(beta, [0.2, 0.4])
