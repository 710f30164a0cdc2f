"""Sector views: attach sectors, equal-weight daily sector returns and their summaries.

The symbol master is small next to the return fact table; the join is left
to the optimizer and adaptive execution, which broadcast it when its
measured size is under the broadcast threshold and shuffle otherwise.
Sector aggregations use partial (map-side) aggregation, so a sector that
holds a large share of rows does not load one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.sources.ingest import FACTORS, with_clean
from equitylens.functions.columns import guarded_corr

RISK_FREE_PCT = 6.5
TRADING_DAYS = 252


def attach_sector(returns: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Add the clean-metadata sector; ``inner`` drops symbols the master lacks."""
    return returns.join(metadata.select("symbol", "sector"), "symbol", how).select(
        "date", "symbol", "log_return", "sector")


def sector_daily_returns(with_sector: DataFrame) -> DataFrame:
    """Mean, row count, min and max of member returns per (date, sector)."""
    r = F.col("log_return")
    return with_sector.groupBy("date", "sector").agg(
        F.avg(r).alias("avg_sector_return"),
        F.count(F.lit(1)).cast("bigint").alias("stock_count"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def sector_cumulative_returns(daily: DataFrame) -> DataFrame:
    """``exp(running sum of the sector mean) - 1`` per sector, nulls skipped.

    Runs on one row per (date, sector), so the per-sector window is bounded
    by the calendar whatever the number of symbols.
    """
    run = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "sector",
                        (F.exp(F.sum("avg_sector_return").over(run)) - 1).alias("cumulative_return"))


def sector_performance(daily: DataFrame, risk_free_pct: float = RISK_FREE_PCT,
                       trading_days: int = TRADING_DAYS) -> DataFrame:
    """Annualised return, volatility, Sharpe ratio and total return per sector."""
    m = F.col("avg_sector_return")
    agg = (
        daily.filter(F.col("sector").isNotNull() & m.isNotNull())
        .groupBy("sector")
        .agg(F.avg(m).alias("_mean"), F.stddev_samp(m).alias("_sd"), F.sum(m).alias("_sum"),
             F.count(F.lit(1)).cast("bigint").alias("n_days"))
    )
    ret = F.col("_mean") * trading_days * 100
    vol = F.col("_sd") * math.sqrt(trading_days) * 100
    return agg.select(
        "sector",
        ret.alias("annual_return_pct"),
        vol.alias("annual_vol_pct"),
        F.when(vol > 0, (ret - risk_free_pct) / vol).otherwise(F.lit(0.0)).alias("sharpe"),
        ((F.exp(F.col("_sum")) - 1) * 100).alias("total_return_pct"),
        "n_days",
    )


def sector_macro_correlation(daily: DataFrame, factors: DataFrame) -> DataFrame:
    """Correlation of each sector's daily mean return with each factor level, same date."""
    j = daily.filter(F.col("sector").isNotNull()).select("date", "sector", "avg_sector_return").join(
        factors, "date")
    y = F.col("avg_sector_return")
    aggs = []
    for f in FACTORS:
        aggs += [guarded_corr(y, f).alias(f"c_{f}"), F.regr_count(y, f).cast("bigint").alias(f"n_{f}")]
    wide = j.groupBy("sector").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f"c_{f}").alias("correlation"),
                               F.col(f"n_{f}").alias("n_pairs")) for f in FACTORS])
    return wide.select("sector", F.inline(pairs))


SECTOR_DAILY_CTE_SQL = """
with_sector AS (
  SELECT r.date, r.symbol, r.log_return, m.sector
  FROM clean_returns r JOIN clean_metadata m ON r.symbol = m.symbol),
sector_daily AS (
  SELECT date, sector, avg(log_return) AS avg_sector_return, count(*)::BIGINT AS stock_count,
         min(log_return) AS min_return, max(log_return) AS max_return
  FROM with_sector GROUP BY date, sector)"""

ATTACH_SECTOR_SQL = with_clean("SELECT * FROM with_sector", SECTOR_DAILY_CTE_SQL)
SECTOR_DAILY_RETURNS_SQL = with_clean("SELECT * FROM sector_daily", SECTOR_DAILY_CTE_SQL)

SECTOR_CUMULATIVE_RETURNS_SQL = with_clean("""
SELECT date, sector, exp(sum(avg_sector_return) OVER (PARTITION BY sector ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS cumulative_return
FROM sector_daily""", SECTOR_DAILY_CTE_SQL)

SECTOR_PERFORMANCE_CTE_SQL = SECTOR_DAILY_CTE_SQL + """,
sector_perf AS (
  SELECT sector, mu * 252 * 100 AS annual_return_pct, sd * sqrt(252) * 100 AS annual_vol_pct,
         CASE WHEN sd * sqrt(252) * 100 > 0 THEN (mu * 252 * 100 - 6.5) / (sd * sqrt(252) * 100)
              ELSE 0.0 END AS sharpe,
         (exp(s) - 1) * 100 AS total_return_pct, n AS n_days
  FROM (SELECT sector, avg(avg_sector_return) AS mu, stddev_samp(avg_sector_return) AS sd,
               sum(avg_sector_return) AS s, count(*)::BIGINT AS n
        FROM sector_daily WHERE sector IS NOT NULL AND avg_sector_return IS NOT NULL GROUP BY sector))"""

SECTOR_PERFORMANCE_SQL = with_clean("SELECT * FROM sector_perf", SECTOR_PERFORMANCE_CTE_SQL)


def _corr_sql(y: str, x: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


def factor_correlation_sql(source: str, key: str, y: str) -> str:
    """DuckDB body correlating ``y`` with each factor per ``key`` over ``source``."""
    parts = [
        f"SELECT {key}, '{f}' AS factor, {_corr_sql(y, f)} AS correlation, "
        f"regr_count({y}, {f})::BIGINT AS n_pairs FROM {source} GROUP BY {key}"
        for f in FACTORS
    ]
    return "\nUNION ALL\n".join(parts)


SECTOR_MACRO_CORRELATION_SQL = with_clean(
    factor_correlation_sql("sd_factors", "sector", "avg_sector_return"),
    SECTOR_DAILY_CTE_SQL + """,
sd_factors AS (
  SELECT s.sector, s.avg_sector_return, f.*
  FROM sector_daily s JOIN clean_factors f ON s.date = f.date WHERE s.sector IS NOT NULL)""")


def sector_regime_distribution(regimes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count and percent of symbol-days in each volatility regime, per sector and calendar month.

    Symbols absent from the master are dropped; a null sector is a group of its own.
    """
    keys = ["sector", "year_month"]
    days = (regimes.join(metadata.select("symbol", "sector"), "symbol")
            .groupBy("sector", F.date_format("date", "yyyy-MM").alias("year_month"), "vol_regime").agg(F.count(F.lit(1)).alias("days")))
    return days.withColumn("pct", 100.0 * F.col("days") / F.sum("days").over(Window.partitionBy(*keys)))


def return_rollup(with_sector: DataFrame) -> DataFrame:
    """Returns per sector and month, per sector, per month and in total, in one table.

    ``level`` names what a row sums up, and so tells the symbols without a sector from a total.  Returns
    are first summed up per symbol and month; only these sums are grouped four times.  Days are equally weighted.
    """
    r = F.col("log_return")
    months = with_sector.groupBy("sector", F.date_format("date", "yyyy-MM").alias("year_month"), "symbol").agg(
        F.count(r).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("s2"), F.count_if(r > 0).alias("up"))
    levels = months.groupingSets([["sector", "year_month"], ["sector"], ["year_month"], []], "sector", "year_month").agg(
        F.grouping_id().alias("_level"), F.count_distinct("symbol").alias("n_symbols"), *[F.sum(c).alias(c) for c in ("n", "s", "s2", "up")])
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    spread = F.greatest(F.col("s2") - F.col("s") * F.col("s") / n, F.lit(0.0))
    name = F.element_at(F.array(*map(F.lit, ("sector_month", "sector", "month", "total"))), F.col("_level").cast("int") + 1)
    return levels.filter("n_symbols > 0").select(
        name.alias("level"), "sector", "year_month", F.col("n_symbols").cast("bigint").alias("n_symbols"), n.alias("n_returns"),
        F.when(n > 0, F.col("s") / n).alias("avg_return"), F.when(n > 1, F.sqrt(spread / (n - 1))).alias("volatility"), F.when(n > 0, 100.0 * F.col("up") / n).alias("up_pct"))


_ROLLUP_COLUMNS_SQL = """count(DISTINCT symbol)::BIGINT AS n_symbols, count(log_return)::BIGINT AS n_returns, avg(log_return) AS avg_return,
       stddev_samp(log_return) AS volatility, 100.0 * count(*) FILTER (WHERE log_return > 0) / nullif(count(log_return), 0) AS up_pct
FROM by_month"""

RETURN_ROLLUP_SQL = with_clean(f"""
SELECT 'sector_month' AS level, sector, year_month, {_ROLLUP_COLUMNS_SQL} GROUP BY sector, year_month
UNION ALL SELECT 'sector', sector, NULL, {_ROLLUP_COLUMNS_SQL} GROUP BY sector
UNION ALL SELECT 'month', NULL, year_month, {_ROLLUP_COLUMNS_SQL} GROUP BY year_month
UNION ALL SELECT 'total', NULL, NULL, {_ROLLUP_COLUMNS_SQL} HAVING count(*) > 0""", SECTOR_DAILY_CTE_SQL + """,
by_month AS (SELECT *, strftime(date, '%Y-%m') AS year_month FROM with_sector)""")
