"""Value at risk against exact ranks, the factor model against a plain regression, and edge cases of joins by time."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equitylens.operators import events, factor_model, panel, sectors, tail_risk
from equitylens.plans import jobs
from equitylens.sources.ingest import FACTORS, ingest_returns, price_history, read_raw

DAY = datetime.date


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_value_at_risk_is_within_one_percent_of_the_rank(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {(r.symbol, r.period): r for r in jobs.value_at_risk(spark, base).collect()}
    returns = ingest_returns(read_raw(spark, base, "stock_returns")).dropna().toPandas()
    days = pd.to_datetime(returns["date"])
    both = pd.concat([returns.assign(period=days.dt.strftime(f)) for f in ("%Y-%m", "%Y")])
    groups = {k: g["log_return"].to_numpy() for k, g in both.groupby(["symbol", "period"])}
    assert set(groups) == set(got)
    for key, values in groups.items():
        r = got[key]
        assert r.n_returns == len(values) and r.var_99 >= r.var_95
        for share, loss in ((0.05, r.var_95), (0.01, r.var_99)):
            assert -loss in values and np.mean(values < -loss) <= share + 0.01 and np.mean(values <= -loss) >= share - 0.01


def test_sketches_merge_over_long_periods(spark):
    """Far more returns than a sketch holds, in twelve months."""
    rows = spark.range(600000).select(F.lit("A").alias("symbol"), F.make_date(F.lit(2021), (F.col("id") % 12 + 1).cast("int"), F.lit(5)).alias("date"), F.randn(3).alias("log_return"))
    values = np.array(rows.select("log_return").toPandas()["log_return"])
    year = tail_risk.value_at_risk(tail_risk.month_sketches(rows)).filter("period = '2021'").first()
    assert year.n_returns == 600000
    assert abs(np.mean(values < -year.var_95) - 0.05) < 0.01 and abs(np.mean(values < -year.var_99) - 0.01) < 0.01


def test_factor_model_equals_regression(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {(r.symbol, r.factor): r for r in jobs.macro_factor_model(spark, base).collect()}
    joined = jobs.macro_join_as_of(spark, base).toPandas()
    assert len(got) == 5 * joined["symbol"].nunique()
    fitted = 0
    for symbol, g in joined.groupby("symbol"):
        g = g.sort_values("date")
        changes = g[list(FACTORS)].diff()
        used = (changes.notna().all(axis=1) & g["log_return"].notna()).to_numpy()
        y, x = g["log_return"].to_numpy()[used], np.column_stack((np.ones(used.sum()), changes.to_numpy()[used]))
        assert got[symbol, "cpi"].n_obs == used.sum()
        if used.sum() <= 10 or np.linalg.matrix_rank(x) < 6:
            assert got[symbol, "cpi"].beta is None and got[symbol, "cpi"].r_squared is None
            continue
        fitted += 1
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        sse = np.sum((y - x @ beta) ** 2)
        t = beta / np.sqrt(sse / (len(y) - 6) * np.diag(np.linalg.inv(x.T @ x)))
        for k, f in enumerate(FACTORS):
            r = got[symbol, f]
            assert np.allclose((r.beta, r.t_stat, r.r_squared), (beta[k + 1], t[k + 1], 1 - sse / np.sum((y - y.mean()) ** 2)), rtol=1e-6)
    assert fitted > 3


def test_factor_model_without_a_unique_answer(spark):
    days = pd.bdate_range("2022-01-03", periods=30)
    rng = np.random.default_rng(2)
    levels = rng.normal(5, 1, (30, 5))
    rows = []
    for symbol, levels_, returns in (("same", np.repeat(levels[:, :1], 5, axis=1), rng.normal(size=30)), ("flat", levels, np.zeros(30)), ("good", levels, rng.normal(size=30)), ("short", levels[:9], rng.normal(size=9))):
        rows += [(d.date(), symbol, float(r), *map(float, x)) for d, r, x in zip(days, returns, levels_)]
    joined = spark.createDataFrame(rows, "date date, symbol string, log_return double, " + ", ".join(f"{f} double" for f in FACTORS))
    found = {r.symbol: r for r in factor_model.macro_factor_model(joined).filter("factor = 'cpi'").collect()}
    assert [found[s].beta is None for s in ("same", "flat", "short", "good")] == [True, True, True, False]


def test_levels_older_than_the_limit_are_missing(spark):
    factors = spark.createDataFrame([(DAY(2022, 3, 1), 1.0, 7.0), (DAY(2022, 3, 4), None, 8.0)], "date date, repo_rate double, cpi double")
    for f in FACTORS[2:]:
        factors = factors.withColumn(f, F.lit(None).cast("double"))
    returns = spark.createDataFrame([(DAY(2022, 2, 28), "A", 0.1), (DAY(2022, 3, 5), "A", None), (DAY(2022, 3, 8), "A", 0.2), (DAY(2022, 3, 9), "A", 0.3), (DAY(2022, 3, 12), "A", 0.3)],
                                    "date date, symbol string, log_return double")
    got = {r.date.isoformat()[5:]: (r.repo_rate, r.cpi) for r in panel.macro_join_as_of(returns, factors).collect()}
    assert got == {"02-28": (None, None), "03-05": (1.0, 8.0), "03-08": (1.0, 8.0), "03-09": (None, 8.0), "03-12": (None, None)}


def test_events_outside_the_calendar(spark):
    """An event before the first calendar day moves to the first open day; one after the last is dropped."""
    calendar = spark.createDataFrame([(DAY(2022, 1, d), d not in (1, 2, 8, 9)) for d in range(1, 15)], "date date, is_open boolean")
    returns = spark.createDataFrame([(DAY(2022, 1, d), s, 0.01 * d + (s == "A")) for d in range(3, 15) for s in "AB"], "date date, symbol string, log_return double")
    splits = spark.createDataFrame([("A", DAY(2021, 5, 1), 2.0), ("A", DAY(2022, 2, 1), 2.0), ("B", DAY(2022, 1, 5), 1.0)], "symbol string, ex_date date, share_factor double")
    got = events.split_event_study(returns, splits, calendar, window=2).orderBy("offset").collect()
    assert [(r.offset, r.n_returns) for r in got] == [(0, 1), (1, 1), (2, 1)]
    assert np.allclose([r.cumulative_abnormal for r in got], [0.5, 1.0, 1.5])
    plan = events.split_event_study(returns, splits, calendar)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rollup_tells_missing_sectors_from_totals(spark):
    rows = spark.createDataFrame([(DAY(2022, 1, 3), "A", 0.1, None), (DAY(2022, 1, 4), "A", None, None), (DAY(2022, 2, 3), "B", -0.1, "X")], "date date, symbol string, log_return double, sector string")
    got = {(r.level, r.sector, r.year_month): (r.n_symbols, r.n_returns) for r in sectors.return_rollup(rows).collect()}
    assert got == {("sector_month", None, "2022-01"): (1, 1), ("sector_month", "X", "2022-02"): (1, 1), ("sector", None, None): (1, 1), ("sector", "X", None): (1, 1),
                   ("month", None, "2022-01"): (1, 1), ("month", None, "2022-02"): (1, 1), ("total", None, None): (2, 2)}
    assert sectors.return_rollup(rows.limit(0)).count() == 0


def test_history_gives_what_was_known(spark, data_root):
    """The history at an instant equals the ingest of the rows loaded by then."""
    raw = read_raw(spark, os.path.join(data_root, "odd"), "stock_prices")
    history, at = price_history(raw), raw.select(F.percentile_approx("loaded_at", 0.6)).first()[0]
    known = history.filter((F.col("known_from") <= F.lit(at)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(at))))
    then = jobs.ingest.closing_prices(raw.filter(F.col("loaded_at") <= F.lit(at)))
    rows = lambda df: sorted(map(tuple, df.select("symbol", "date", "close_price").collect()))
    assert rows(known) == rows(then)
