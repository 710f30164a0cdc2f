"""The dashboard's points hold every row of their sources, and price jobs read and sort no more than they need."""

import re

import pytest

from equitylens.plans import jobs


def test_dashboard_panels_hold_their_sources(spark, data_root):
    base = f"{data_root}/odd"
    rows = jobs.dashboard_panels(spark, base).collect()
    points = {(r.panel, r.list_id, r.series, r.x): r.value for r in rows}
    assert len(points) == len(rows)

    want = {("sector_cumulative", None, r.sector, str(r.date)): 100 * r.cumulative_return
            for r in jobs.sector_cumulative_returns(spark, base).collect() if r.sector is not None}
    want |= {("price_forecast", None, r.symbol, str(r.step)): r.value
             for r in jobs.history_with_forecast(spark, base).collect()}
    want |= {("ewma_volatility", None, r.symbol, str(r.date)): r.ewma_vol
             for r in jobs.ewma_volatility_tail(spark, base).collect()}
    want |= {("macro_correlation", None, r.symbol, r.factor): r.correlation
             for r in jobs.macro_correlation(spark, base).collect()}
    want |= {("asset_correlation", r.list_id, r.symbol_a, r.symbol_b): r.correlation
             for r in jobs.cross_asset_correlation(spark, base).collect()}
    want |= {("regime_share", None, r.vol_regime, "all"): r.pct for r in jobs.regime_distribution(spark, base).collect()}
    assert points == {k: v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for k, v in want.items()}


@pytest.mark.parametrize("job", [jobs.drawdown, jobs.last_price])
def test_price_jobs_hash_aggregate_and_skip_the_sector(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan
    assert re.search(r"ReadSchema: struct<[^>]*close_price", plan) and "sector" not in plan
