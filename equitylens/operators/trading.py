"""How completely and how heavily symbols trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.operators.returns import by_symbol


def trading_day_coverage(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open days between each symbol's first and last price, and how many of them lack a price.

    Open days are numbered once over the calendar, so a gap is a jump in these numbers and no symbol is
    paired with the days it misses.  A price on a closed day neither fills nor breaks a gap.
    """
    opened = calendar.filter("is_open").select("date", F.lit(1).alias("open"))
    # One row per calendar day at most, whatever the number of symbols.
    days = prices.select("date").distinct().join(opened, "date", "full_outer").select("date", F.coalesce("open", F.lit(0)).alias("open"))
    days = days.withColumn("number", F.sum("open").over(Window.partitionBy(F.lit(1)).orderBy("date")))
    w = by_symbol()
    before = F.col("number") - F.col("open")  # open days before this date
    priced = F.last(F.when(F.col("open") == 1, F.col("number")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = prices.select("symbol", "date").join(days, "date").select(
        "symbol", "date", "open", "number", before.alias("before"),
        (before - F.coalesce(priced, F.first(before).over(w))).alias("gap"))
    open_days = F.max("number") - F.min("before")
    return rows.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), open_days.alias("open_days"),
        (open_days - F.sum("open")).alias("missing_days"), F.max("gap").alias("longest_gap"),
        F.count_if(F.col("open") == 0).alias("off_calendar_days"))


def monthly_liquidity(volume: DataFrame, prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Traded value, idle days and price impact (mean absolute return per traded value) of each month."""
    value = F.col("close_price") * F.col("volume")
    rows = (volume.join(prices.select("symbol", "date", "close_price"), ["symbol", "date"], "left")
            .join(returns.select("symbol", "date", "log_return"), ["symbol", "date"], "left")
            .select("symbol", F.date_format("date", "yyyy-MM").alias("year_month"), "volume", "log_return", value.alias("value")))
    return rows.groupBy("symbol", "year_month").agg(
        F.count(F.lit(1)).alias("volume_days"), F.count_if(F.col("volume") == 0).alias("zero_volume_days"),
        F.sum("value").alias("traded_value"),
        F.avg(F.when(F.col("value") > 0, F.abs("log_return") / F.col("value"))).alias("illiquidity"))
