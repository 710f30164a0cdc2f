"""Risk measures per symbol: rolling volatility, drawdown, regimes, extreme days.

Each is one window or one aggregation keyed by symbol.  Window partitions
hold one symbol's clean series, bounded by its trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.operators.returns import by_symbol
from equitylens.sources.ingest import with_clean

TRADING_DAYS = 252
REGIMES = ("NORMAL", "ELEVATED", "HIGH_VOL")


def rolling_volatility(returns: DataFrame, window: int = 30, annualisation: int = TRADING_DAYS) -> DataFrame:
    """Mean of squared returns over the row and up to ``window - 1`` earlier rows.

    ``window_size`` counts the frame's rows, null returns included, so it
    grows from 1; the variance is not centred.
    """
    frame = by_symbol().rowsBetween(-(window - 1), 0)
    r = F.col("log_return")
    var = F.avg(r * r).over(frame)
    return returns.select(
        "date", "symbol", "log_return",
        var.alias("variance_30d"),
        F.count(F.lit(1)).over(frame).cast("bigint").alias("window_size"),
    ).withColumn("rolling_vol_ann", F.sqrt(F.col("variance_30d") * annualisation) * 100)


def drawdown(prices: DataFrame) -> DataFrame:
    """Running peak and ``(price - peak) / peak``, a fraction at or below zero."""
    run = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("close_price").over(run)
    return prices.select("date", "symbol", "close_price", peak.alias("running_max")).withColumn(
        "drawdown_pct", (F.col("close_price") - F.col("running_max")) / F.col("running_max")
    )


def regime_label(abs_return, mean_vol):
    return (
        F.when(abs_return > 2 * mean_vol, F.lit("HIGH_VOL"))
        .when(abs_return > mean_vol, F.lit("ELEVATED"))
        .otherwise(F.lit("NORMAL"))
    )


def vol_regime(returns: DataFrame) -> DataFrame:
    """Label each symbol-day against the symbol's whole-history mean absolute return.

    Thresholds are strict; a null return falls through to ``NORMAL``.  The
    mean uses the full history, so labels look ahead by design.
    """
    a = F.abs(F.col("log_return"))
    mean_vol = F.avg(a).over(Window.partitionBy("symbol"))
    return returns.select("date", "symbol", a.alias("abs_return"), mean_vol.alias("mean_vol")).withColumn(
        "vol_regime", regime_label(F.col("abs_return"), F.col("mean_vol"))
    )


def abs_return_stats(returns: DataFrame, *keys: str) -> DataFrame:
    """Mean and population variance of ``|log_return|`` per symbol, or per group of ``keys``."""
    a = F.abs(F.col("log_return"))
    return returns.groupBy(*(keys or ("symbol",))).agg(
        F.avg(a).alias("mean_vol"), F.var_pop(a).alias("var_vol"),
        F.count("log_return").cast("bigint").alias("n_returns"),
    )


def regime_summary(regimes: DataFrame) -> DataFrame:
    """Per symbol counts and 1-decimal shares of each regime."""
    counts = [F.count_if(F.col("vol_regime") == r).cast("bigint").alias(f"{r.lower()}_days") for r in REGIMES]
    out = regimes.groupBy("symbol").agg(*counts, F.count(F.lit(1)).cast("bigint").alias("total_days"))
    for r in REGIMES:
        out = out.withColumn(f"{r.lower()}_pct", F.round(100.0 * F.col(f"{r.lower()}_days") / F.col("total_days"), 1))
    return out


def regime_distribution(regimes: DataFrame) -> DataFrame:
    """Count and percent of all symbol-days per regime label."""
    counts = regimes.groupBy("vol_regime").agg(F.count(F.lit(1)).cast("bigint").alias("days"))
    # At most three rows remain, so a global window over them is trivial.
    total = F.sum("days").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("pct", 100.0 * F.col("days") / total)


def extreme_day_ranks(returns: DataFrame) -> DataFrame:
    """``BEST`` for positive returns, else ``WORST``; rank each side by ``|r|`` descending."""
    day_type = F.when(F.col("log_return") > 0, F.lit("BEST")).otherwise(F.lit("WORST"))
    typed = returns.withColumn("day_type", day_type)
    w = Window.partitionBy("symbol", "day_type").orderBy(F.abs(F.col("log_return")).desc_nulls_last())
    return typed.select("symbol", "date", "log_return", "day_type",
                        F.rank().over(w).cast("bigint").alias("rank_num"))


def extreme_days(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best and ``k`` worst days per symbol, ties kept.

    The rank filter is planned as a per-partition group limit, so only the
    top rows of each side survive the window.
    """
    return extreme_day_ranks(returns).filter(F.col("rank_num") <= k)


ROLLING_VOLATILITY_SQL = with_clean("""
SELECT date, symbol, log_return, v AS variance_30d, n::BIGINT AS window_size,
       sqrt(252 * v) * 100 AS rolling_vol_ann
FROM (SELECT *, avg(log_return * log_return) OVER w AS v, count(*) OVER w AS n
      FROM clean_returns
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))""")

DRAWDOWN_SQL = with_clean("""
SELECT date, symbol, close_price, m AS running_max, (close_price - m) / m AS drawdown_pct
FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM clean_prices)""")

VOL_REGIME_CTE_SQL = """
regimes AS (
  SELECT date, symbol, abs_return, mean_vol,
         CASE WHEN abs_return > 2 * mean_vol THEN 'HIGH_VOL'
              WHEN abs_return > mean_vol THEN 'ELEVATED' ELSE 'NORMAL' END AS vol_regime
  FROM (SELECT date, symbol, abs(log_return) AS abs_return,
               avg(abs(log_return)) OVER (PARTITION BY symbol) AS mean_vol FROM clean_returns))"""

VOL_REGIME_SQL = with_clean("SELECT * FROM regimes", VOL_REGIME_CTE_SQL)

ABS_RETURN_STATS_SQL = with_clean("""
SELECT symbol, avg(abs(log_return)) AS mean_vol, var_pop(abs(log_return)) AS var_vol,
       count(log_return)::BIGINT AS n_returns
FROM clean_returns GROUP BY symbol""")

REGIME_SUMMARY_SQL = with_clean("""
SELECT symbol, nd AS normal_days, ed AS elevated_days, hd AS high_vol_days, t AS total_days,
       round(100.0 * nd / t, 1) AS normal_pct, round(100.0 * ed / t, 1) AS elevated_pct,
       round(100.0 * hd / t, 1) AS high_vol_pct
FROM (SELECT symbol, count(*) FILTER (WHERE vol_regime = 'NORMAL')::BIGINT AS nd,
             count(*) FILTER (WHERE vol_regime = 'ELEVATED')::BIGINT AS ed,
             count(*) FILTER (WHERE vol_regime = 'HIGH_VOL')::BIGINT AS hd,
             count(*)::BIGINT AS t
      FROM regimes GROUP BY symbol)""", VOL_REGIME_CTE_SQL)

REGIME_DISTRIBUTION_SQL = with_clean("""
SELECT vol_regime, count(*)::BIGINT AS days, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM regimes GROUP BY vol_regime""", VOL_REGIME_CTE_SQL)

EXTREME_DAY_RANKS_CTE_SQL = """
ranked AS (
  SELECT symbol, date, log_return, day_type,
         (rank() OVER (PARTITION BY symbol, day_type ORDER BY abs(log_return) DESC NULLS LAST))::BIGINT AS rank_num
  FROM (SELECT *, CASE WHEN log_return > 0 THEN 'BEST' ELSE 'WORST' END AS day_type FROM clean_returns))"""

EXTREME_DAY_RANKS_SQL = with_clean("SELECT * FROM ranked", EXTREME_DAY_RANKS_CTE_SQL)
EXTREME_DAYS_SQL = with_clean("SELECT * FROM ranked WHERE rank_num <= 5", EXTREME_DAY_RANKS_CTE_SQL)
