"""Series diagnostics: a simple Dickey-Fuller style test and the autocorrelation function.

Both are one window pass (lags by observation) followed by one grouped
aggregation per symbol, with no per-symbol loop.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from equitylens.functions.columns import NORMAL_95_TWO_SIDED, two_sided_normal_p
from equitylens.functions.shipping import ship_by_value
from equitylens.operators.returns import by_symbol
from equitylens.sources.ingest import with_clean


def unit_root_sums(y: str, before: str) -> Column:
    """The aggregate that ``unit_root_statistic`` needs, over rows with a value and the value before it."""
    dy, x = F.col(y) - F.col(before), F.col(before)
    return F.struct(F.regr_count(dy, x).alias("m"), F.regr_sxx(dy, x).alias("sxx"), F.regr_sxy(dy, x).alias("sxy"), F.regr_syy(dy, x).alias("syy"))


def unit_root_statistic(sums: str) -> Column:
    m, sxx, sxy, syy = (F.col(f"{sums}.{c}") for c in ("m", "sxx", "sxy", "syy"))
    sse = syy - sxy * sxy / sxx
    # An exact fit leaves rounding noise of syy, not a true error.
    return F.coalesce(F.when((m >= 2) & (sxx > 0) & (sse > 1e-12 * syy), (sxy / sxx) / F.sqrt(sse / m / sxx)), F.lit(0.0))


def unit_root_conclusion(statistic: str) -> Column:
    return F.when(F.abs(statistic) > NORMAL_95_TWO_SIDED, F.lit("Stationary")).otherwise(F.lit("Non-Stationary"))


def unit_root_test(series: DataFrame, value: str, label: str | None = None) -> DataFrame:
    """Regress ``dy[t]`` on a constant and ``y[t-1]`` per symbol; test the slope.

    With centred sums over the ``m = n - 1`` pairs: ``b = Sxy/Sxx``,
    ``SSE = Syy - Sxy^2/Sxx``, ``t = b / sqrt(SSE/m/Sxx)`` (divisor ``m``);
    ``t`` is 0 when ``m < 2``, ``Sxx = 0`` or ``SSE <= 0``.  The p-value is
    ``2 * (1 - Phi(|t|))``.  This is *not* a valid Dickey-Fuller p-value:
    the statistic does not follow a normal law under the unit-root null, so
    the verdict over-rejects and calls explosive series stationary.  It is
    kept as the documented research convention.  The verdict uses the exact
    critical value ``|t| > 1.959963984540054``.
    """
    w = by_symbol()
    lagged = series.filter(F.col(value).isNotNull()).select("symbol", F.col(value).alias("y"), F.lag(value).over(w).alias("y_prev"))
    stats = lagged.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n_obs"), unit_root_sums("y", "y_prev").alias("sums"))
    out = stats.select("symbol", "n_obs", unit_root_statistic("sums").alias("test_stat"))
    out = out.select("*", two_sided_normal_p("test_stat").alias("p_value"), (F.abs("test_stat") > NORMAL_95_TWO_SIDED).alias("is_stationary"),
                     unit_root_conclusion("test_stat").alias("conclusion"))
    if label is not None:
        out = out.select("symbol", F.lit(label).alias("series"), *[c for c in out.columns if c != "symbol"])
    return out


def unit_root_tests(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """The test on each symbol's clean prices and on its non-null clean returns."""
    return unit_root_test(prices, "close_price", "price").unionByName(
        unit_root_test(returns, "log_return", "return"))


def _lag_sums(returns: DataFrame, max_lags: int, value: str) -> DataFrame:
    """Per symbol: n_obs, var, the sums s0, s1, ... of centred products at each lag, and the unit-root sums."""
    w = by_symbol()
    whole = Window.partitionBy("symbol")
    x = returns.filter(F.col(value).isNotNull()).select(
        "symbol", "date", F.col(value).alias("v_raw"), (F.col(value) - F.avg(value).over(whole)).alias("xc"))
    prods = [(F.col("xc") * F.lag("xc", k).over(w)).alias(f"p{k}") for k in range(max_lags + 1)]
    return x.select("symbol", "v_raw", F.lag("v_raw").over(w).alias("v_before"), *prods).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.var_pop("v_raw").alias("var"), (F.min("v_raw") < F.max("v_raw")).alias("varies"),
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lags + 1)], unit_root_sums("v_raw", "v_before").alias("unit_root"))


def return_diagnostics(returns: DataFrame, max_lags: int = 10, value: str = "log_return") -> DataFrame:
    """One row per symbol from one pass over its returns: ``test_stat`` of the unit-root test, and ``acf`` from lag 0 on."""
    lags = F.array(*[F.when(F.col("var") > 0, F.try_divide(F.col(f"s{k}"), F.col("n_obs") - k) / F.col("var")).otherwise(0.0) for k in range(max_lags + 1)])
    return _lag_sums(returns, max_lags, value).select("symbol", unit_root_statistic("unit_root").alias("test_stat"),
                                                      F.slice(lags, 1, F.least(F.col("n_obs"), F.lit(max_lags + 1)).cast("int")).alias("acf"))


def acf(returns: DataFrame, max_lags: int = 20, value: str = "log_return") -> DataFrame:
    """Autocorrelation at lags ``0..max_lags`` (only lags below the series length).

    ``acf[k] = (sum of the n-k centred products / (n-k)) / var_pop`` with the
    whole-series mean, so values may leave [-1, 1]; zero variance gives 0 at
    every lag.  The 95% band is ``1.96 / sqrt(n)``.  All lags come from one
    sorted window pass and one aggregation of ``max_lags + 1`` sums.
    """
    sums = _lag_sums(returns, max_lags, value)
    per_lag = F.array(*[F.struct(F.lit(k).cast("bigint").alias("lag"), F.col(f"s{k}").alias("s"))
                        for k in range(max_lags + 1)])
    n = F.col("n_obs")
    var = F.col("var")
    long = sums.select("symbol", "n_obs", "var", F.inline(per_lag)).filter(F.col("lag") < n)
    val = F.when(var > 0, (F.col("s") / (n - F.col("lag"))) / var).otherwise(F.lit(0.0))
    return long.select("symbol", "lag", val.alias("acf"), (1.96 / F.sqrt(n.cast("double"))).alias("conf_band"),
                       "n_obs")


def _partial(correlations: pd.Series) -> pd.Series:
    """Partial autocorrelations from the autocorrelations r0, r1, ... of each series (Durbin-Levinson)."""
    r = np.array([np.asarray(c, dtype=float) for c in correlations])
    r = r.reshape(len(correlations), -1)
    out, f, left = np.zeros_like(r), np.zeros_like(r), np.ones(len(r))
    for k in range(1, r.shape[1]):
        last = (r[:, k] - (f[:, 1:k] * r[:, k - 1:0:-1]).sum(axis=1)) / left
        f[:, 1:k] -= last[:, None] * f[:, k - 1:0:-1]
        f[:, k] = out[:, k] = last
        left = left * (1 - last * last)
    return pd.Series(list(out[:, 1:]))


def pacf(returns: DataFrame, max_lags: int = 20, value: str = "log_return") -> DataFrame:
    """Partial autocorrelation at lags ``1..max_lags`` (only lags below the series length).

    Sums of products are not divided by their number of terms, so values stay within [-1, 1].  A
    constant series gives 0 at every lag.  Python sees one short array per symbol.
    """
    scaled = [F.when(F.col("varies"), F.coalesce(F.col(f"s{k}") / F.col("s0"), F.lit(0.0))).otherwise(F.lit(float(k == 0)))
              for k in range(max_lags + 1)]
    partial = F.pandas_udf(_partial, ArrayType(DoubleType()))
    found = _lag_sums(returns, max_lags, value).select("symbol", "n_obs", partial(F.array(*scaled)).alias("f"))
    long = found.select("symbol", "n_obs", F.posexplode("f").alias("pos", "pacf"))
    return long.filter("pos + 1 < n_obs").select("symbol", (F.col("pos") + 1).cast("bigint").alias("lag"), "pacf",
                                                 (1.96 / F.sqrt(F.col("n_obs").cast("double"))).alias("conf_band"), "n_obs")


def _unit_root_sql_body(source: str, value: str, label: str) -> str:
    t = "t"
    # Simpson's rule from |t| on; the tail beyond 12 more is below double precision.
    p = f"""(SELECT sum(CASE WHEN i IN (0, 2400) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                         * exp(-power(abs({t}) + i * 0.005, 2) / 2)) * 0.005 / 3 * 2 / sqrt(2 * pi()) FROM range(0, 2401) AS steps(i))"""
    return f"""
SELECT symbol, '{label}' AS series, n_obs, t AS test_stat, {p} AS p_value,
       abs(t) > {NORMAL_95_TWO_SIDED!r} AS is_stationary,
       CASE WHEN abs(t) > {NORMAL_95_TWO_SIDED!r} THEN 'Stationary' ELSE 'Non-Stationary' END AS conclusion
FROM (
  SELECT symbol, n_obs,
         coalesce(CASE WHEN m >= 2 AND sxx > 0 AND syy - sxy * sxy / sxx > 0
                       THEN (sxy / sxx) / sqrt((syy - sxy * sxy / sxx) / m / sxx) END, 0.0) AS t
  FROM (
    SELECT symbol, count(*)::BIGINT AS n_obs, regr_count(y - y_prev, y_prev) AS m,
           regr_sxx(y - y_prev, y_prev) AS sxx, regr_sxy(y - y_prev, y_prev) AS sxy,
           regr_syy(y - y_prev, y_prev) AS syy
    FROM (SELECT symbol, {value} AS y, lag({value}) OVER (PARTITION BY symbol ORDER BY date) AS y_prev
          FROM {source} WHERE {value} IS NOT NULL)
    GROUP BY symbol))"""


UNIT_ROOT_TEST_SQL = with_clean(
    _unit_root_sql_body("clean_prices", "close_price", "price") + "\nUNION ALL\n"
    + _unit_root_sql_body("clean_returns", "log_return", "return"))

ACF_SQL = with_clean("""
SELECT symbol, k::BIGINT AS lag,
       CASE WHEN v > 0 THEN (s / (n - k)) / v ELSE 0.0 END AS acf, 1.96 / sqrt(n) AS conf_band, n AS n_obs
FROM (
  SELECT a.symbol, k, sum(a.xc * b.xc) AS s, any_value(a.n) AS n, any_value(a.v) AS v
  FROM x a CROSS JOIN range(0, 21) AS lags(k)
  JOIN x b ON a.symbol = b.symbol AND b.pos = a.pos - k
  GROUP BY a.symbol, k)""", """
x AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos,
         log_return - avg(log_return) OVER (PARTITION BY symbol) AS xc,
         count(*) OVER (PARTITION BY symbol) AS n,
         var_pop(log_return) OVER (PARTITION BY symbol) AS v
  FROM clean_returns WHERE log_return IS NOT NULL)""")

ship_by_value(sys.modules[__name__])
