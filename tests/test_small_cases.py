"""Small hand-checked cases for the exact rules of each operator."""

import datetime as dt
import math

import pytest

from equitylens.operators import autoregression as ar
from equitylens.operators import backtest, correlation, diagnostics, monthly, returns, risk, sectors
from equitylens.sources.ingest import ingest_prices

D0 = dt.date(2024, 1, 1)
A = [0.01, -0.01, 0.0, 0.06]
B = [0.03, 0.01, -0.02, 0.0]
A_DATES = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]


def price_frame(spark, values, symbol="SYMA", start=D0):
    rows = [(start + dt.timedelta(days=i), symbol, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, symbol string, close_price double")


def return_frame(spark, series: dict[str, list], dates=None):
    rows = []
    for sym, vals in series.items():
        ds = dates or [D0 + dt.timedelta(days=i) for i in range(len(vals))]
        rows += [(d, sym, None if v is None else float(v)) for d, v in zip(ds, vals)]
    return spark.createDataFrame(rows, "date date, symbol string, log_return double")


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(values, digits=6):
    return [None if v is None else round(v, digits) for v in values]


def test_log_returns_and_drawdown(spark):
    prices = price_frame(spark, [100, 110, 99, 99, 121])
    assert col(returns.log_returns(prices), "log_return") == [0.09531, -0.105361, 0.0, 0.200671]
    dd = risk.drawdown(prices)
    assert col(dd, "running_max") == [100, 110, 110, 110, 121]
    assert approx(col(dd, "drawdown_pct")) == [0, 0, -0.1, -0.1, 0]


def test_rolling_volatility_partial_windows(spark):
    out = risk.rolling_volatility(return_frame(spark, {"A": A}))
    assert col(out, "window_size") == [1, 2, 3, 4]
    assert approx(col(out, "rolling_vol_ann"), 4) == [15.8745, 15.8745, 12.9615, 48.9285]


def test_extreme_day_ranks_and_ties(spark):
    ranks = risk.extreme_day_ranks(return_frame(spark, {"A": A}))
    assert [(r.day_type, r.rank_num) for r in ranks.orderBy("date").collect()] == [
        ("BEST", 2), ("WORST", 1), ("WORST", 2), ("BEST", 1)]
    six = risk.extreme_days(return_frame(spark, {"A": [0.02] * 6}))
    assert six.count() == 6 and {r.rank_num for r in six.collect()} == {1}


def test_extreme_days_nulls_rank_last(spark):
    ranks = risk.extreme_day_ranks(return_frame(spark, {"A": [None, -0.02, None, 0.0]}))
    by_date = {r.date: r.rank_num for r in ranks.collect()}
    assert sorted(by_date.values()) == [1, 2, 3, 3]


def test_vol_regime_strict_thresholds(spark):
    out = risk.vol_regime(return_frame(spark, {"A": [0.0, 0.25, 0.5]}))
    assert col(out, "vol_regime") == ["NORMAL", "NORMAL", "ELEVATED"]
    out = risk.vol_regime(return_frame(spark, {"A": A}))
    assert col(out, "vol_regime") == ["NORMAL", "NORMAL", "NORMAL", "HIGH_VOL"]
    nulls = risk.vol_regime(return_frame(spark, {"A": [None, None]}))
    assert col(nulls, "vol_regime") == ["NORMAL", "NORMAL"]


def test_regime_counts_sum_to_total(spark):
    summary = risk.regime_summary(risk.vol_regime(return_frame(spark, {"A": A, "B": B})))
    for r in summary.collect():
        assert r.normal_days + r.elevated_days + r.high_vol_days == r.total_days


def test_monthly_and_sector_cases(spark):
    rets = return_frame(spark, {"A": A, "B": B}, dates=A_DATES)
    m = monthly.monthly_performance(rets.filter("symbol = 'A'"))
    pct = {r.year_month: r.monthly_return_pct for r in m.collect()}
    assert round(pct["2024-01"], 4) == 0.0 and round(pct["2024-02"], 4) == 6.1837
    meta = spark.createDataFrame([("A", "S1", 1.0), ("B", "S1", 1.0)], "symbol string, sector string, start_price double")
    daily = sectors.sector_daily_returns(sectors.attach_sector(rets, meta))
    assert approx(col(daily, "avg_sector_return")) == [0.02, 0.0, -0.01, 0.03]
    cum = sectors.sector_cumulative_returns(daily)
    assert approx(col(cum, "cumulative_return")) == [0.020201, 0.020201, 0.01005, 0.040811]
    perf = sectors.sector_performance(daily).collect()[0]
    assert round(perf.annual_return_pct, 2) == 252.0
    assert round(perf.annual_vol_pct, 2) == 28.98
    assert round(perf.sharpe, 3) == 8.471
    assert round(perf.total_return_pct, 2) == 4.08


def test_best_worst_month_ties_to_smallest_symbol(spark):
    rets = return_frame(spark, {"B": [0.05], "A": [0.05], "C": [-0.01]}, dates=[A_DATES[0]])
    out = {r.kind: r.symbol for r in monthly.best_worst_month(monthly.monthly_performance(rets)).collect()}
    assert out == {"BEST": "A", "WORST": "C"}


def test_cross_asset_correlation_and_constant_series(spark):
    rets = return_frame(spark, {"A": A, "B": B, "K": [0.01] * 4}, dates=A_DATES)
    members = spark.createDataFrame([(1, "A"), (1, "B"), (1, "K"), (1, "NOPE")], "list_id long, symbol string")
    out = {(r.symbol_a, r.symbol_b): r for r in correlation.cross_asset_correlation(members, rets, block_size=1).collect()}
    assert len(out) == 9
    assert round(out[("A", "B")].correlation, 6) == -0.051503
    assert out[("A", "B")].correlation == out[("B", "A")].correlation
    assert out[("A", "A")].correlation == 1.0
    assert out[("A", "K")].correlation is None and out[("K", "K")].correlation is None
    assert out[("A", "K")].n_dates == 4


def test_macro_correlation_constant_factor_is_null(spark):
    joined = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), "A", r, 5.0, float(i), 70.0 + i, 50.0, 20.0) for i, r in enumerate(A)],
        "date date, symbol string, log_return double, repo_rate double, cpi double, usd_inr double, "
        "crude_oil double, nifty_vix double")
    out = {r.factor: r for r in correlation.macro_correlation(joined).collect()}
    assert out["repo_rate"].correlation is None and out["repo_rate"].n_pairs == 4
    assert out["cpi"].correlation == pytest.approx(out["usd_inr"].correlation)


def test_unit_root_cases(spark):
    def stat(values):
        return diagnostics.unit_root_test(price_frame(spark, values), "close_price").collect()[0]

    r = stat([1, 3, 2, 5, 4, 6])
    assert round(r.test_stat, 4) == -1.6408 and round(r.p_value, 4) == 0.1008
    assert r.conclusion == "Non-Stationary"
    r = stat([1, 2, 4, 9, 17, 35])
    assert round(r.test_stat, 4) == 18.7059 and r.conclusion == "Stationary"
    r = stat([5, 5, 5, 5])
    assert r.test_stat == 0 and round(r.p_value, 4) == 1.0 and r.conclusion == "Non-Stationary"


def test_acf_cases(spark):
    out = diagnostics.acf(return_frame(spark, {"A": [1, 2, 3, 4, 5]}), max_lags=20)
    assert approx(col(out, "acf", "lag")) == [1.0, 0.5, -0.166667, -1.0, -2.0]
    flat = diagnostics.acf(return_frame(spark, {"A": [3, 3, 3]}), max_lags=5)
    assert col(flat, "acf", "lag") == [0.0, 0.0, 0.0]


SERIES = [100, 102, 101, 105, 104, 108, 111, 109, 114, 113, 118, 121]


def test_ar_fit_residuals_and_forecast(spark):
    prices = price_frame(spark, SERIES)
    model = ar.ar_fit(prices).collect()[0]
    assert model.is_fitted and approx(model.coefficients) == [4.756494, -1.028448, -0.488714]
    crit = ar.ar_information_criteria(ar.ar_residuals(prices)).collect()[0]
    assert crit.n_residuals == 9 and round(crit.sigma2, 6) == 2.828781
    assert round(crit.aic, 6) == 40.899507 and round(crit.bic, 6) == 41.49118
    fc = ar.ar_forecast(prices, steps=3)
    assert approx(col(fc, "forecast", "step")) == [120.227582, 124.312326, 125.245365]


def test_ar_rank_deficient_and_short(spark):
    ramp = price_frame(spark, [2 * i for i in range(1, 13)])
    model = ar.ar_fit(ramp).collect()[0]
    assert approx(model.coefficients) == approx([2 / 9, 4 / 9, 4 / 9])
    assert approx(col(ar.ar_forecast(ramp, steps=3), "forecast", "step")) == [26.0, 28.0, 30.0]
    short = ar.ar_fit(price_frame(spark, SERIES[:8])).collect()[0]
    assert not short.is_fitted and short.coefficients is None
    assert col(ar.ar_forecast(price_frame(spark, SERIES[:8]), steps=2), "forecast", "step") == [None, None]


def test_ar_series_without_design_rows_beside_fitted_ones(spark):
    # Two and three prices give no complete design row; they sit in the same batch as a fitted series.
    frames = [price_frame(spark, SERIES, "LONG"), price_frame(spark, [10, 11], "TWO"),
              price_frame(spark, [10, 11, 12], "THREE"), price_frame(spark, [5.0], "ONE")]
    prices = frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
    models = {r.symbol: r for r in ar.ar_fit(prices).collect()}
    assert models["LONG"].is_fitted and len(models["LONG"].coefficients) == 3
    for short in ("TWO", "THREE", "ONE"):
        assert not models[short].is_fitted and models[short].coefficients is None and models[short].n_obs == 0
    fc = ar.ar_forecast(prices, steps=2).filter("symbol = 'TWO'")
    assert col(fc, "forecast", "step") == [None, None]


def test_second_order_integration(spark):
    squares = price_frame(spark, [i * i for i in range(1, 11)])
    fc = ar.ar_forecast(squares, steps=2, p=0, d=2)
    assert approx(col(fc, "forecast", "step")) == [121.0, 144.0]


def test_walk_forward_origins(spark):
    fifty = price_frame(spark, [100 + (i % 7) + 0.5 * i for i in range(50)])
    out = backtest.walk_forward_forecasts(fifty)
    assert {r.origin for r in out.collect()} == {40} and out.count() == 5
    assert backtest.walk_forward_forecasts(price_frame(spark, list(range(1, 26)))).count() == 0


def test_forecast_metrics_case(spark):
    rows = [("A", 1, s, float(a), float(f)) for s, (a, f) in enumerate(zip([10, 12, 11, 13], [11, 11, 10, 15]), start=1)]
    fc = spark.createDataFrame(rows, "symbol string, origin long, step long, actual double, forecast double")
    syms = spark.createDataFrame([("A",), ("EMPTY",)], "symbol string")
    out = {r.symbol: r for r in backtest.forecast_metrics(fc, syms).collect()}
    a = out["A"]
    assert round(a.rmse, 4) == 1.3229 and round(a.mae, 4) == 1.25
    assert round(a.mape, 2) == 10.70 and round(a.direction_pct, 1) == 66.7 and a.n_forecasts == 4
    assert out["EMPTY"].rmse is None and out["EMPTY"].n_forecasts == 0
    single = backtest.forecast_metrics(fc.filter("step = 1"), syms.filter("symbol = 'A'")).collect()[0]
    assert single.direction_pct == 50.0


def test_difference_and_lag_features(spark):
    prices = price_frame(spark, [1, 4, 9, 16, 25])
    assert col(returns.difference(prices, d=2), "diff_value") == [2.0, 2.0, 2.0]
    lf = returns.lag_features(returns.difference(prices), p=2).orderBy("date").collect()
    assert [(r.target, list(r.lags)) for r in lf] == [(7.0, [5.0, 3.0]), (9.0, [7.0, 5.0])]


def test_ingest_prices_rules(spark):
    ts = dt.datetime
    rows = [
        (D0, "AAA", 10.0, "Tech", ts(2024, 1, 1, 18)),
        (D0, "AAA", 10.0, "Tech", ts(2024, 1, 1, 18)),      # a repeated delivery
        (D0, "AAA", 11.0, "Tech", ts(2024, 1, 3, 9)),       # a correction, loaded later
        (D0, "AAA", float("nan"), "Tech", ts(2024, 1, 5)),  # a later but invalid version
        (D0, "BBB", None, "Tech", ts(2024, 1, 1, 18)),
        (D0, "CCC", -1.0, " tech ", ts(2024, 1, 1, 18)),
        (D0, "ccc", 5.0, None, ts(2024, 1, 1, 18)),
    ]
    raw = spark.createDataFrame(rows, "date date, symbol string, close_price double, sector string, loaded_at timestamp")
    clean, bad = ingest_prices(raw)
    got = {r.symbol: r for r in clean.collect()}
    assert set(got) == {"AAA", "ccc"}
    assert got["AAA"].close_price == 11.0 and got["AAA"].versions == 3
    assert got["ccc"].sector is None
    assert sorted(r.reason for r in bad.collect()) == ["nan_price", "non_positive_price", "null_price"]
