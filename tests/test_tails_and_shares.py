"""The chart tail of EWMA volatility and the regime shares by sector, against the queries they come from."""

from collections import Counter, defaultdict

import pytest

from equitylens.plans import jobs


def test_ewma_tail(spark, data_root):
    series = defaultdict(list)
    for r in jobs.ewma_volatility(spark, f"{data_root}/odd").collect():
        series[r.symbol].append((r.date, r.ewma_vol))
    want = {(s, d): (v, k + 1) for s, rows in series.items() for k, (d, v) in enumerate(sorted(rows, reverse=True)[:500])}
    got = jobs.ewma_volatility_tail(spark, f"{data_root}/odd").collect()
    assert {(r.symbol, r.date): (pytest.approx(r.ewma_vol), r.position_from_end) for r in got} == want and len(got) == len(want)


def test_sector_regimes(spark, data_root):
    base = f"{data_root}/odd"
    sector = {(r.symbol, r.date): r.sector for r in jobs.attach_sector(spark, base).collect()}
    days = Counter((sector[r.symbol, r.date], r.date.strftime("%Y-%m"), r.vol_regime)
                   for r in jobs.vol_regime(spark, base).collect() if (r.symbol, r.date) in sector)
    total = Counter()
    for (s, month, _), n in days.items():
        total[s, month] += n
    got = jobs.sector_regime_distribution(spark, base).collect()
    assert {(r.sector, r.year_month, r.vol_regime): r.days for r in got} == days and len(got) == len(days)
    assert all(r.pct == pytest.approx(100 * r.days / total[r.sector, r.year_month]) for r in got)
