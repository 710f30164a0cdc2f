"""Properties that must hold for any input: order and partitioning invariance, bounds, round trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equitylens.operators import backtest, correlation, panel, risk
from equitylens.sources.ingest import ingest_prices

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
D0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 18)

price = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 500, allow_nan=False))
raw_row = st.tuples(st.integers(0, 6), st.sampled_from(["AAA", "BBB", "aaa"]), price,
                    st.sampled_from(["Tech", " Tech", None]), st.integers(0, 4))


def raw_frame(spark, rows, partitions=1):
    data = [(D0 + dt.timedelta(days=d), s, p, sec, T0 + dt.timedelta(hours=h)) for d, s, p, sec, h in rows]
    # Repeat the first rows as copies of a delivery.
    data = data + data[: len(data) // 3]
    df = spark.createDataFrame(data, "date date, symbol string, close_price double, sector string, loaded_at timestamp")
    return df.repartition(partitions)


def rows_of(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def _copies_consistent(rows):
    # Rows equal in (date, symbol, loaded_at) must be copies, as the feed promises.
    seen = {}
    for d, s, p, sec, h in rows:
        if seen.setdefault((d, s, h), (p, sec)) != (p, sec):
            return False
    return True


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=30).filter(_copies_consistent), st.randoms())
def test_ingest_ignores_order_and_partitioning(spark, rows, rnd):
    a = ingest_prices(raw_frame(spark, rows, 1))[0]
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    b = ingest_prices(raw_frame(spark, shuffled, 5))[0]
    assert rows_of(a, ["symbol", "date"]) == rows_of(b, ["symbol", "date"])


prices_list = st.lists(st.floats(1, 1000, allow_nan=False), min_size=1, max_size=40)


def price_frame(spark, values, symbol="S"):
    return spark.createDataFrame([(D0 + dt.timedelta(days=i), symbol, float(v)) for i, v in enumerate(values)],
                                 "date date, symbol string, close_price double")


@SETTINGS
@given(prices_list)
def test_drawdown_never_positive_and_zero_on_peaks(spark, values):
    out = risk.drawdown(price_frame(spark, values)).orderBy("date").collect()
    peak = float("-inf")
    for r, v in zip(out, values):
        assert r.drawdown_pct <= 0
        peak = max(peak, v)
        assert (r.drawdown_pct == 0) == (v == peak)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["A", "B", "C"]), st.floats(1, 100)),
                min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1])))
def test_pivot_unpivot_round_trip(spark, cells):
    long = spark.createDataFrame([(D0 + dt.timedelta(days=d), s, float(v)) for d, s, v in cells],
                                 "date date, symbol string, close_price double")
    symbols = sorted({s for _, s, _ in cells})
    back = panel.unpivot_panel(panel.pivot_panel(long, "close_price", symbols), "close_price")
    assert rows_of(back, ["symbol", "date"]) == rows_of(long, ["symbol", "date"])


@SETTINGS
@given(st.lists(st.floats(50, 150, allow_nan=False), min_size=60, max_size=60), st.integers(0, 9))
def test_forecast_at_origin_ignores_later_prices(spark, values, bump_at):
    base = backtest.walk_forward_forecasts(price_frame(spark, values))
    origin = base.agg(F.min("origin")).first()[0]
    changed = list(values)
    changed[origin + bump_at % (len(values) - origin)] += 25.0
    after = backtest.walk_forward_forecasts(price_frame(spark, changed))
    pick = lambda df: sorted((r.step, r.forecast) for r in df.filter(F.col("origin") == origin).collect())
    assert pick(base) == pick(after)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 15), st.sampled_from(["A", "B", "C", "D"]),
                          st.one_of(st.none(), st.floats(-0.1, 0.1, allow_nan=False))),
                min_size=2, max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_cross_asset_correlation_symmetric_and_bounded(spark, cells):
    rets = spark.createDataFrame([(D0 + dt.timedelta(days=d), s, v) for d, s, v in cells],
                                 "date date, symbol string, log_return double")
    members = spark.createDataFrame([(1, s) for s in "ABCD"], "list_id long, symbol string")
    out = {(r.symbol_a, r.symbol_b): r for r in
           correlation.cross_asset_correlation(members, rets, block_size=2).collect()}
    for (a, b), r in out.items():
        other = out[(b, a)]
        assert r.n_dates == other.n_dates
        if r.correlation is None:
            assert other.correlation is None
        else:
            assert abs(r.correlation - other.correlation) < 1e-9 and -1 <= r.correlation <= 1
