"""Order selection, the augmented unit-root test, ARIMA and the model comparison against separate NumPy fits."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equitylens.operators import arima, order_selection
from equitylens.plans import jobs


def by_symbol(prices: pd.DataFrame, value: str) -> dict[str, np.ndarray]:
    return {s: g.sort_values("date")[value].to_numpy() for s, g in prices.dropna(subset=[value]).groupby("symbol")}


def table(spark, series: dict[str, np.ndarray], value: str = "adjusted_close"):
    days = pd.bdate_range("2019-01-01", periods=max(map(len, series.values()))).date
    rows = [(s, d, float(x)) for s, xs in series.items() for d, x in zip(days, xs)]
    return spark.createDataFrame(rows, f"symbol string, date date, {value} double")


def errors_of(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    return beta, y - x @ beta


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def prices(spark, base):
    return by_symbol(jobs.split_adjusted_prices(spark, base).toPandas(), "adjusted_close")


def test_orders_equal_separate_fits(spark, base, prices):
    got = {(r.symbol, r.p): r for r in jobs.ar_order_selection(spark, base).collect()}
    assert {s for s, _ in got} == {s for s, x in prices.items() if len(x) - 1 > 10}
    for s in {s for s, _ in got}:
        z = np.diff(prices[s])
        y, scores = z[5:], []
        for p in range(6):
            x = np.column_stack([np.ones(len(y)), *[z[5 - k:len(z) - k] for k in range(1, p + 1)]])
            s2 = np.mean(errors_of(x, y)[1] ** 2)
            aic = len(y) * (np.log(2 * np.pi * s2) + 1) + 2 * (p + 1)
            scores.append((aic, aic + (np.log(len(y)) - 2) * (p + 1)))
            r = got[s, p]
            assert r.n_obs == len(y) and np.allclose((r.sigma2, r.aic, r.bic), (s2, *scores[-1]), rtol=1e-9)
        assert [r.p for p in range(6) if (r := got[s, p]).best_aic] == [int(np.argmin([a for a, _ in scores]))]
        assert [r.p for p in range(6) if (r := got[s, p]).best_bic] == [int(np.argmin([b for _, b in scores]))]


def test_orders_of_exact_and_short_series(spark):
    series = {"flat": np.full(40, 7.0), "line": 5 + 0.25 * np.arange(40), "short": np.arange(11.0) ** 2, "enough": np.random.default_rng(1).normal(9, 1, 12)}
    rows = order_selection.ar_order_selection(table(spark, series)).collect()
    assert {r.symbol for r in rows} == {"flat", "line", "enough"}
    assert all(r.sigma2 == 0 and r.aic is None and not r.best_aic and not r.best_bic for r in rows if r.symbol != "enough")
    assert order_selection.ar_order_selection(table(spark, series).limit(0)).count() == 0


def augmented(y: np.ndarray, max_lag: int = 10):
    d = np.diff(y)
    target, fits = d[max_lag:], []
    for k in range(max_lag + 1):
        x = np.column_stack([np.ones(len(target)), y[max_lag:-1], *[d[max_lag - j:len(d) - j] for j in range(1, k + 1)]])
        beta, e = errors_of(x, target)
        t = beta[1] / np.sqrt(e @ e / (len(target) - k - 2) * np.linalg.inv(x.T @ x)[1, 1])
        fits.append((len(target) * np.log(e @ e) + 2 * k, t))
    k = int(np.argmin([a for a, _ in fits]))
    return k, fits[k][1]


def test_augmented_test_equals_separate_fits(spark, base, prices):
    returns = by_symbol(jobs.ingest_returns(spark, base).toPandas(), "log_return")
    rows = jobs.augmented_unit_root_test(spark, base).collect()
    assert len(rows) == len(prices) + len(returns)
    for r in rows:
        y = (prices if r.series == "price" else returns)[r.symbol]
        assert r.n_obs == max(len(y) - 11, 0)
        if r.n_obs <= 12:
            assert (r.lags, r.test_stat, r.critical_value, r.is_stationary) == (None, None, None, False)
        else:
            k, t = augmented(y)
            assert r.lags == k and np.isclose(r.test_stat, t, rtol=1e-6) and r.is_stationary == (t < r.critical_value)


def test_one_random_walk_in_twenty_is_rejected(spark):
    rng = np.random.default_rng(4)
    walks = {f"w{k}": 100 + np.cumsum(rng.normal(size=400)) for k in range(1500)}
    odd = {"flat": np.full(60, 3.0), "line": np.arange(60.0), "noise": rng.normal(size=400)}
    found = {r.symbol: r for r in order_selection.augmented_unit_root_test(table(spark, walks | odd), "adjusted_close", "price").collect()}
    share = np.mean([found[w].is_stationary for w in walks])
    assert 0.03 < share < 0.075, share
    assert found["noise"].is_stationary and found["flat"].test_stat is None and found["line"].test_stat is None


def lowest_error(z: np.ndarray) -> float:
    """A plain search: for each of many values of b, least squares on columns passed through the recursion."""
    x = np.column_stack((z[2:], np.ones(len(z) - 2), z[1:-1], z[:-2]))

    def sse(b):
        f, out = np.zeros(4), []
        for row in x:
            f = row - b * f
            out.append(f)
        out = np.array(out)
        return np.sum(errors_of(out[:, 1:], out[:, 0])[1] ** 2)

    grid = np.tanh(np.linspace(-np.arctanh(0.99), np.arctanh(0.99), 201))
    for _ in range(3):
        values = [sse(b) for b in grid]
        at = int(np.argmin(values))
        grid = np.linspace(grid[max(at - 1, 0)], grid[min(at + 1, len(grid) - 1)], 21)
    return min(values)


def test_arima_finds_the_lowest_error(spark, base, prices):
    rng = np.random.default_rng(8)
    series = dict(list(prices.items())[:12])
    for k, b in enumerate((-0.97, -0.5, 0.6, 0.95)):  # made-up prices whose changes have a moving-average term
        e = rng.normal(size=500)
        series[f"ma{k}"] = 1e4 * (k + 1) + 30 * np.cumsum(e[1:] + b * e[:-1])
    series |= {"flat": np.full(30, 4.0), "nine": rng.normal(9, 1, 9), "eight": rng.normal(9, 1, 8)}
    got = {r.symbol: r for r in arima.arima_fit(table(spark, series)).collect()}
    assert set(got) == set(series)
    for s, x in series.items():
        r, z = got[s], np.diff(x)
        assert r.n_obs == max(len(z) - 2, 0) and r.is_fitted == (len(z) > 7)
        if not r.is_fitted:
            assert r.coefficients is None and r.sse is None and r.forecast is None
            continue
        c, one, two, b = r.coefficients
        e, total = 0.0, 0.0
        for t in range(2, len(z)):
            e = z[t] - c - one * z[t - 1] - two * z[t - 2] - b * e
            total += e * e
        assert abs(b) <= 0.99 and np.isclose(r.sse, total, rtol=1e-9, atol=1e-12)
        assert total <= lowest_error(z) * (1 + 1e-5) + 1e-9 * (z @ z), s
        ahead, level, want = [*z[-2:]], x[-1], []
        for k in range(10):
            ahead.append(c + one * ahead[-1] + two * ahead[-2] + (b * e if k == 0 else 0))
            level += ahead[-1]
            want.append(level)
        assert np.allclose(r.forecast, want, rtol=1e-9)


def test_models_share_their_origins(spark, base, prices):
    got = {(r.symbol, r.model): r for r in jobs.forecast_model_comparison(spark, base).collect()}
    assert len(got) == 3 * len(prices)
    for s, x in prices.items():
        errors = {"ar": [], "exp_smoothing": [], "last_value": []}
        for i in range(int(0.8 * len(x)), len(x) - 5, 5):
            z, smooth = np.diff(x[:i]), x[0]
            if len(z) <= 7:
                continue
            for value in x[1:i]:
                smooth = 0.3 * value + 0.7 * smooth
            beta = errors_of(np.column_stack((np.ones(len(z) - 2), z[1:-1], z[:-2])), z[2:])[0]
            ahead = list(z[-2:])
            for k in range(5):
                ahead.append(beta @ (1, ahead[-1], ahead[-2]))
            for model, forecast in (("ar", x[i - 1] + np.cumsum(ahead[2:])), ("exp_smoothing", smooth), ("last_value", x[i - 1])):
                errors[model] += list(zip(np.abs(x[i:i + 5] - forecast), x[i:i + 5]))
        base_rmse = None
        for model in ("last_value", "ar", "exp_smoothing"):
            r = got[s, model]
            assert r.n_forecasts == len(errors[model])
            if errors[model]:
                e, actual = np.array(errors[model]).T
                rmse = np.sqrt(np.mean(e ** 2))
                base_rmse = base_rmse or rmse
                assert np.allclose((r.rmse, r.mae, r.mape, r.rmse_ratio), (rmse, e.mean(), 100 * np.mean(e / actual), rmse / base_rmse), rtol=1e-7)
            else:
                assert (r.rmse, r.mae, r.mape, r.rmse_ratio) == (None, None, None, None)
