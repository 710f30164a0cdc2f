"""Returns around events, counted in trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.sources.ingest import with_clean


def split_event_study(returns: DataFrame, splits: DataFrame, calendar: DataFrame, window: int = 10) -> DataFrame:
    """Mean return against the market on each trading day around changes of share count.

    ``splits`` has one row per symbol and ex_date; a factor of 1 is no event.  Day 0 is the first open
    day on or after ex_date.  The market's return is the mean over all symbols with a return that day.

    Open days are numbered, and the range join runs on blocks of these numbers: an event meets the two
    blocks that its window can touch, so each return is compared with events near it only.
    """
    by_date = Window.orderBy("date")  # over calendar days and ex_dates, not over returns
    events = splits.filter("share_factor <> 1").select("symbol", "ex_date").distinct()
    opened = calendar.filter("is_open").select("date").distinct().select("date", F.row_number().over(by_date).alias("day"))
    dates = opened.unionByName(events.select(F.col("ex_date").alias("date"), F.lit(None).cast("int").alias("day"))).groupBy("date").agg(F.max("day").alias("day"))
    first_open = dates.select(F.col("date").alias("ex_date"), F.min("day").over(by_date.rowsBetween(0, Window.unboundedFollowing)).alias("day0")).filter("day0 IS NOT NULL")
    width = 2 * window + 1
    block = lambda day: F.floor(day / width)
    near = events.join(first_open, "ex_date").select("symbol", "day0", F.explode(F.array_distinct(F.array(block(F.col("day0") - window), block(F.col("day0") + window)))).alias("block"))
    known = returns.filter(F.col("log_return").isNotNull())
    market = known.groupBy("date").agg(F.avg("log_return").alias("market"))
    placed = known.join(opened, "date").withColumn("block", block(F.col("day")))
    around = placed.join(near, ["symbol", "block"]).withColumn("offset", F.col("day") - F.col("day0")).filter(F.abs("offset") <= window)
    abnormal = around.join(market, "date").groupBy("offset").agg(F.count(F.lit(1)).alias("n_returns"), F.avg(F.col("log_return") - F.col("market")).alias("avg_abnormal"))
    return abnormal.select("*", F.sum("avg_abnormal").over(Window.orderBy("offset")).alias("cumulative_abnormal"))


SPLIT_EVENT_STUDY_SQL = with_clean("""
SELECT "offset", count(*) AS n_returns, avg(abnormal) AS avg_abnormal, sum(avg(abnormal)) OVER (ORDER BY "offset") AS cumulative_abnormal
FROM (SELECT (o.day - e.day0)::INT AS "offset", r.log_return - m.market AS abnormal
      FROM clean_returns r JOIN opened o USING (date) JOIN market m USING (date) JOIN events e ON e.symbol = r.symbol AND abs(o.day - e.day0) <= 10
      WHERE r.log_return IS NOT NULL)
GROUP BY "offset" """, """
opened AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM trading_calendar WHERE is_open),
market AS (SELECT date, avg(log_return) AS market FROM clean_returns GROUP BY date),
events AS (SELECT symbol, ex_date, min(day) AS day0
           FROM (SELECT DISTINCT symbol, ex_date FROM stock_splits WHERE share_factor > 0 AND isfinite(share_factor) AND share_factor <> 1) JOIN opened ON date >= ex_date
           GROUP BY symbol, ex_date)""")
