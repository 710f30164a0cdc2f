"""Calendar-month roll-ups of symbol returns and the best and worst month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.sources.ingest import with_clean


def monthly_performance(returns: DataFrame) -> DataFrame:
    """Sum, row count, min, max and mean square of returns per (symbol, month)."""
    r = F.col("log_return")
    out = returns.groupBy("symbol", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum(r).alias("monthly_log_return"),
        F.count(F.lit(1)).cast("bigint").alias("trading_days"),
        F.min(r).alias("worst_day"),
        F.max(r).alias("best_day"),
        F.avg(r * r).alias("avg_variance"),
    )
    return out.withColumn("monthly_return_pct", (F.exp("monthly_log_return") - 1) * 100)


def best_worst_month(monthly: DataFrame) -> DataFrame:
    """The single best and worst symbol-month by percent return.

    One partial aggregation, no sort: ties go to the smallest symbol and
    then the smallest month, by binary string order.
    """
    pct = F.col("monthly_return_pct")
    row = F.struct("symbol", "year_month", "monthly_return_pct")
    picked = monthly.filter(pct.isNotNull()).agg(
        F.min_by(row, F.struct((-pct).alias("k"), "symbol", "year_month")).alias("best"),
        F.min_by(row, F.struct(pct.alias("k"), "symbol", "year_month")).alias("worst"),
    )
    kinds = F.array(
        F.struct(F.lit("BEST").alias("kind"), F.col("best").alias("m")),
        F.struct(F.lit("WORST").alias("kind"), F.col("worst").alias("m")),
    )
    return (
        picked.filter(F.col("best").isNotNull())
        .select(F.inline(kinds))
        .select("kind", "m.symbol", "m.year_month", "m.monthly_return_pct")
    )


MONTHLY_CTE_SQL = """
monthly AS (
  SELECT symbol, strftime(date, '%Y-%m') AS year_month, sum(log_return) AS monthly_log_return,
         count(*)::BIGINT AS trading_days, min(log_return) AS worst_day, max(log_return) AS best_day,
         avg(log_return * log_return) AS avg_variance,
         (exp(sum(log_return)) - 1) * 100 AS monthly_return_pct
  FROM clean_returns GROUP BY symbol, strftime(date, '%Y-%m'))"""

MONTHLY_PERFORMANCE_SQL = with_clean("SELECT * FROM monthly", MONTHLY_CTE_SQL)

BEST_WORST_MONTH_CTE_SQL = MONTHLY_CTE_SQL + """,
best_worst AS (
  (SELECT 'BEST' AS kind, symbol, year_month, monthly_return_pct FROM monthly
   WHERE monthly_return_pct IS NOT NULL
   ORDER BY monthly_return_pct DESC, symbol, year_month LIMIT 1)
  UNION ALL
  (SELECT 'WORST' AS kind, symbol, year_month, monthly_return_pct FROM monthly
   WHERE monthly_return_pct IS NOT NULL
   ORDER BY monthly_return_pct ASC, symbol, year_month LIMIT 1))"""

BEST_WORST_MONTH_SQL = with_clean("SELECT * FROM best_worst", BEST_WORST_MONTH_CTE_SQL)
