"""Do past winners keep winning?  Monthly returns of portfolios formed by past returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.operators.adjusted import ADJUSTED_CTE_SQL
from equitylens.sources.ingest import with_clean


def momentum_backtest(prices: DataFrame, portfolios: int = 5, value: str = "adjusted_close") -> DataFrame:
    """Mean return per month of ``portfolios`` portfolios, formed by the return from 13 to 2 months before.

    The month before stays out of the signal.  Members need month-end prices at both ends of the signal
    and in the month before; the last portfolio holds the past winners.  ``n_held`` counts the members
    that still have a price in the month itself.  Months are calendar months, so halts leave gaps.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    ends = prices.groupBy("symbol", month.alias("m")).agg(F.max_by(value, "date").alias("p"))
    by_month = Window.partitionBy("symbol").orderBy("m")
    then = lambda months: F.max("p").over(by_month.rangeBetween(months, months))
    # Each row is the month before the one that it forms portfolios for.
    formed = ends.select("symbol", (F.col("m") + 1).alias("m"), F.round(then(-1) / then(-12), 9).alias("signal"), (100 * (then(1) / F.col("p") - 1)).alias("pct"))
    formed = formed.filter(F.col("signal").isNotNull()).join(ends.select("m").distinct(), "m", "left_semi")
    place = F.row_number().over(Window.partitionBy("m").orderBy("signal", "symbol")) - 1
    ranked = formed.select("m", "pct", (1 + F.floor(portfolios * place / F.count(F.lit(1)).over(Window.partitionBy("m")))).cast("int").alias("portfolio"))
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)
    return ranked.groupBy("m", "portfolio").agg(F.count(F.lit(1)).alias("n_members"), F.count("pct").alias("n_held"), F.avg("pct").alias("return_pct")).select(
        label.alias("year_month"), "portfolio", "n_members", "n_held", "return_pct")


MOMENTUM_BACKTEST_SQL = with_clean("""
SELECT strftime(m, '%Y-%m') AS year_month, portfolio, count(*) AS n_members, count(pct) AS n_held, avg(pct) AS return_pct
FROM (SELECT m, pct, (1 + floor(5 * (row_number() OVER (PARTITION BY m ORDER BY signal, symbol) - 1) / count(*) OVER (PARTITION BY m)))::INT AS portfolio
      FROM (SELECT months.m, b.symbol, round(c.p / d.p, 9) AS signal, 100 * (a.p / b.p - 1) AS pct
            FROM (SELECT DISTINCT m FROM ends) months JOIN ends b ON b.m = months.m - INTERVAL 1 MONTH
            JOIN ends c ON c.symbol = b.symbol AND c.m = months.m - INTERVAL 2 MONTH JOIN ends d ON d.symbol = b.symbol AND d.m = months.m - INTERVAL 13 MONTH
            LEFT JOIN ends a ON a.symbol = b.symbol AND a.m = months.m))
GROUP BY m, portfolio""", ADJUSTED_CTE_SQL + """,
ends AS (SELECT symbol, date_trunc('month', date) AS m, arg_max(adjusted_close, date) AS p FROM adjusted GROUP BY ALL)""")
