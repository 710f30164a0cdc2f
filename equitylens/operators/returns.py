"""Per-symbol return construction: log returns, differencing, lag features.

All operators window over ``partitionBy(symbol).orderBy(date)``; a
symbol's clean series has at most one row per trading day, so each window
partition is bounded by the calendar, not by the size of the panel.
Lags count observations, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.sources.ingest import with_clean


def by_symbol(key: str = "symbol", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def log_returns(prices: DataFrame, value: str = "close_price", digits: int | None = 6,
                key: str = "symbol", order: str = "date") -> DataFrame:
    """``ln(p[t] / p[t-1])`` between consecutive clean rows of each symbol.

    A symbol's first row gives no output.  ``digits`` rounds halves away
    from zero; ``None`` keeps full precision.
    """
    w = by_symbol(key, order)
    prev = F.lag(value).over(w)
    r = F.log(F.try_divide(F.col(value), F.col("_prev")))
    if digits is not None:
        r = F.round(r, digits)
    return (
        prices.select(order, key, value, prev.alias("_prev"))
        .filter(F.col("_prev").isNotNull())
        .select(order, key, r.alias("log_return"))
    )


def difference_expr(value: str, d: int, w) -> Column:
    """The order-``d`` difference at each row, built as repeated first differences.

    ``D(k, s) = D(k-1, s) - D(k-1, s+1)`` with ``D(0, s) = lag(value, s)``,
    which reproduces repeated first differencing operation for operation.
    """
    memo: dict[tuple[int, int], Column] = {}

    def level(k: int, s: int) -> Column:
        if (k, s) not in memo:
            if k == 0:
                memo[(k, s)] = F.col(value) if s == 0 else F.lag(value, s).over(w)
            else:
                memo[(k, s)] = level(k - 1, s) - level(k - 1, s + 1)
        return memo[(k, s)]

    return level(d, 0)


def difference(prices: DataFrame, d: int = 1, value: str = "close_price",
               key: str = "symbol", order: str = "date") -> DataFrame:
    """Order-``d`` differences by observation; the first ``d`` rows of a symbol give none."""
    if d < 1:
        raise ValueError("d must be at least 1")
    w = by_symbol(key, order)
    return (
        prices.select(order, key, difference_expr(value, d, w).alias("diff_value"),
                      F.lag(value, d).over(w).alias("_anchor"))
        .filter(F.col("_anchor").isNotNull())
        .drop("_anchor")
    )


def lag_features(diffs: DataFrame, p: int = 2, value: str = "diff_value",
                 key: str = "symbol", order: str = "date") -> DataFrame:
    """Target with its ``p`` previous values (lag 1 first); rows lacking ``p`` lags are dropped."""
    w = by_symbol(key, order)
    lags = [F.lag(value, j).over(w) for j in range(1, p + 1)]
    out = diffs.select(order, key, F.col(value).alias("target"),
                       F.array(*lags).cast("array<double>").alias("lags"))
    if p > 0:
        out = out.filter(F.col("lags")[p - 1].isNotNull())
    return out


def returns_reconciliation(vendor: DataFrame, computed: DataFrame) -> DataFrame:
    """Vendor returns against returns computed from clean prices, per (symbol, date)."""
    v = vendor.select("date", "symbol", F.col("log_return").alias("vendor_return"), F.lit(True).alias("_v"))
    c = computed.select("date", "symbol", F.col("log_return").alias("computed_return"), F.lit(True).alias("_c"))
    j = v.join(c, ["symbol", "date"], "full_outer")
    status = (
        F.when(F.col("_v") & F.col("_c"), F.lit("both"))
        .when(F.col("_v"), F.lit("vendor_only"))
        .otherwise(F.lit("computed_only"))
    )
    return j.select(
        "date", "symbol", status.alias("status"), "vendor_return", "computed_return",
        (F.col("vendor_return") - F.col("computed_return")).alias("diff"),
    )


LOG_RETURNS_SQL = with_clean("""
SELECT date, symbol, round(ln(close_price / prev), 6) AS log_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean_prices)
WHERE prev IS NOT NULL""")

DIFFERENCE_SQL = with_clean("""
SELECT date, symbol, close_price - prev AS diff_value
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean_prices)
WHERE prev IS NOT NULL""")

LAG_FEATURES_SQL = with_clean("""
SELECT date, symbol, diff_value AS target, [l1, l2] AS lags
FROM (SELECT *, lag(diff_value, 1) OVER w AS l1, lag(diff_value, 2) OVER w AS l2
      FROM diffs WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE l2 IS NOT NULL""", extra_ctes="""
diffs AS (
  SELECT date, symbol, close_price - prev AS diff_value
  FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean_prices)
  WHERE prev IS NOT NULL)""")

RETURNS_RECONCILIATION_SQL = with_clean("""
SELECT coalesce(v.date, c.date) AS date, coalesce(v.symbol, c.symbol) AS symbol,
       CASE WHEN v.symbol IS NOT NULL AND c.symbol IS NOT NULL THEN 'both'
            WHEN v.symbol IS NOT NULL THEN 'vendor_only' ELSE 'computed_only' END AS status,
       v.log_return AS vendor_return, c.log_return AS computed_return,
       v.log_return - c.log_return AS diff
FROM clean_returns v FULL OUTER JOIN computed c ON v.symbol = c.symbol AND v.date = c.date""",
    extra_ctes="""
computed AS (
  SELECT date, symbol, round(ln(close_price / prev), 6) AS log_return
  FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean_prices)
  WHERE prev IS NOT NULL)""")
