"""Prices on the latest share count, and the falls from peak to recovery that they show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.operators.returns import by_symbol
from equitylens.sources.ingest import with_clean

#: Prices this close (relative) are equal: adjusting a price rounds it.
SAME_PRICE = 1e-9


def split_adjusted_prices(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Divide each price by all share factors that took effect after its date.

    ``splits`` has one row per symbol and ex_date.  A symbol's factors travel as one short array, so the
    prices are joined once by symbol and no row is repeated.
    """
    factors = splits.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ex_date", "share_factor"))).alias("_f"))
    later = F.filter(F.coalesce("_f", F.array().cast("array<struct<ex_date: date, share_factor: double>>")),
                     lambda f: f["ex_date"] > F.col("date"))
    adjustment = F.aggregate(later, F.lit(1.0), lambda product, f: product * f["share_factor"])
    return (prices.join(factors, "symbol", "left").select("date", "symbol", "close_price", adjustment.alias("adjustment"))
            .withColumn("adjusted_close", F.col("close_price") / F.col("adjustment")))


def drawdown_episodes(prices: DataFrame, value: str = "adjusted_close") -> DataFrame:
    """One row for each unbroken run of rows below the symbol's highest price so far.

    ``recovery_date`` is the first date back at the peak, null while the symbol is still below it.
    """
    w = by_symbol()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = prices.select("symbol", "date", F.col(value).alias("p"), F.max(value).over(run).alias("peak"),
                         F.lag("date").over(w).alias("before"), F.lead("date").over(w).alias("after"))
    under = F.col("p") < F.col("peak") * (1 - SAME_PRICE)
    rows = rows.withColumn("under", under).withColumn("episode", F.count_if(~F.col("under")).over(run)).filter("under")
    lowest = F.min("p").over(Window.partitionBy("symbol", "episode"))
    return (rows.withColumn("lowest", lowest).groupBy("symbol", "episode").agg(
        F.min("before").alias("peak_date"),
        F.min(F.when(F.col("p") <= F.col("lowest") * (1 + SAME_PRICE), F.col("date"))).alias("trough_date"),
        F.max_by(F.struct("after"), "date")["after"].alias("recovery_date"),
        F.max("peak").alias("peak_price"), F.min("p").alias("trough_price"), F.count(F.lit(1)).alias("n_rows"))
        .select("symbol", "peak_date", "trough_date", "recovery_date", "peak_price", "trough_price",
                ((F.col("trough_price") - F.col("peak_price")) / F.col("peak_price")).alias("drawdown_pct"), "n_rows"))


#: DuckDB tables of usable splits and of adjusted prices, for the statements that build on them.
ADJUSTED_CTE_SQL = """
splits AS (
  SELECT symbol, ex_date, max(share_factor) AS share_factor FROM stock_splits
  WHERE share_factor > 0 AND isfinite(share_factor) GROUP BY symbol, ex_date),
adjusted AS (
  SELECT p.date, p.symbol, any_value(p.close_price) AS close_price, coalesce(product(s.share_factor), 1.0) AS adjustment,
         any_value(p.close_price) / coalesce(product(s.share_factor), 1.0) AS adjusted_close
  FROM clean_prices p LEFT JOIN splits s ON s.symbol = p.symbol AND s.ex_date > p.date GROUP BY p.date, p.symbol)"""

SPLIT_ADJUSTED_PRICES_SQL = with_clean("SELECT * FROM adjusted", ADJUSTED_CTE_SQL)
