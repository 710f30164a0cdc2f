"""Adjusted prices, falls, coverage, liquidity and partial autocorrelation against plain loops over the odd copy."""

import math
from collections import defaultdict

import numpy as np
import pytest

from equitylens.plans import jobs
from equitylens.sources import ingest


def series(df, *values):
    out = defaultdict(list)
    for r in df.collect():
        out[r.symbol].append((r.date, *[r[v] for v in values]))
    return {s: sorted(rows) for s, rows in out.items()}


@pytest.fixture(params=["odd", "sf0.001"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_adjusted_prices_and_falls(spark, base):
    factors = {(r.symbol, r.ex_date): r.share_factor for r in ingest.read_raw(spark, base, "stock_splits").collect()
               if r.share_factor is not None and 0 < r.share_factor < math.inf}
    prices, want = series(ingest.clean_prices(spark, base), "close_price"), {}
    for s, rows in prices.items():
        for d, p in rows:
            want[s, d] = p / math.prod(f for (t, x), f in factors.items() if t == s and x > d)
    got = {(r.symbol, r.date): r.adjusted_close for r in jobs.split_adjusted_prices(spark, base).collect()}
    assert got == pytest.approx(want, rel=1e-12)
    falls = {}
    for s, rows in prices.items():
        peak, start, before = 0.0, None, None
        for d, _ in rows:
            p = want[s, d]
            if p < peak * (1 - 1e-9):
                if start is None:
                    start = before
                    falls[s, start] = [None, peak, p, d, 0]
                fall = falls[s, start]
                fall[4] += 1
                if p < fall[2] * (1 - 1e-9):
                    fall[2:4] = p, d
            elif start is not None:
                falls[s, start][0], start = d, None
            peak, before = max(peak, p), d
    found = jobs.drawdown_episodes(spark, base).collect()
    assert len(found) == len(falls)
    for r in found:
        recovery, peak, trough, day, n = falls[r.symbol, r.peak_date]
        assert (r.recovery_date, r.trough_date, r.n_rows) == (recovery, day, n)
        assert (r.peak_price, r.trough_price, r.drawdown_pct) == pytest.approx((peak, trough, trough / peak - 1), rel=1e-8)


def test_coverage(spark, base):
    opened = sorted(r.date for r in ingest.read_raw(spark, base, "trading_calendar").collect() if r.is_open)
    got = {r.symbol: r for r in jobs.trading_day_coverage(spark, base).collect()}
    prices = series(ingest.clean_prices(spark, base), "close_price")
    assert got.keys() == prices.keys()
    for s, rows in prices.items():
        held = {d for d, _ in rows}
        span = [d for d in opened if min(held) <= d <= max(held)]
        runs = "".join("x" if d in held else "-" for d in span).split("x")
        assert tuple(got[s])[1:] == (min(held), max(held), len(span), len(set(span) - held), max(map(len, runs)), len(held - set(span)))


def test_liquidity(spark, base):
    price = {(r.symbol, r.date): r.close_price for r in ingest.clean_prices(spark, base).collect()}
    back = {(r.symbol, r.date): r.log_return for r in ingest.clean_returns(spark, base).collect()}
    months = defaultdict(list)
    for r in ingest.clean_volume(spark, base).collect():
        p = price.get((r.symbol, r.date))
        value = None if p is None or r.volume is None else p * r.volume
        months[r.symbol, r.date.strftime("%Y-%m")].append((r.volume, value, back.get((r.symbol, r.date))))
    got = jobs.monthly_liquidity(spark, base).collect()
    assert len(got) == len(months)
    for r in got:
        rows = months[r.symbol, r.year_month]
        values = [v for _, v, _ in rows if v is not None]
        impact = [abs(x) / v for _, v, x in rows if v and x is not None]
        assert (r.volume_days, r.zero_volume_days) == (len(rows), sum(v == 0 for v, _, _ in rows))
        assert r.traded_value == (pytest.approx(sum(values)) if values else None)
        assert r.illiquidity == (pytest.approx(np.mean(impact)) if impact else None)


def test_partial_autocorrelation(spark, base):
    got = {(r.symbol, r.lag): (r.pacf, r.n_obs) for r in jobs.pacf(spark, base).collect()}
    n_rows = 0
    for s, rows in series(ingest.clean_returns(spark, base).filter("log_return is not null"), "log_return").items():
        x = np.array([v for _, v in rows])
        c, n = x - x.mean(), len(x)
        for k in range(1, min(21, n)):
            r = [(c[j:] * c[:n - j]).sum() / (c * c).sum() if x.min() < x.max() else float(j == 0) for j in range(k + 1)]
            want = np.linalg.solve([[r[abs(i - j)] for j in range(k)] for i in range(k)], r[1:])[-1]
            assert got[s, k] == (pytest.approx(want, abs=1e-9), n)
            n_rows += 1
    assert len(got) == n_rows
