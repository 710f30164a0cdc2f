"""Feed quality counts per symbol over the raw price deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.sources.ingest import with_clean

MICROS_PER_DAY = 86_400_000_000

# Row-level counters of the raw price feed, summed at every level below.
QUALITY_COUNTERS = ("null_prices", "nan_prices", "non_positive_prices", "late_rows")


def quality_flags(raw: DataFrame) -> DataFrame:
    """0/1 counters per raw row; a row is late from the second UTC calendar day after its date."""
    p = F.col("close_price")
    utc_day = F.floor(F.unix_micros("loaded_at") / MICROS_PER_DAY)
    return raw.select(
        "symbol", "date", "loaded_at", "close_price", "sector",
        p.isNull().cast("long").alias("null_prices"),
        F.coalesce(F.isnan(p), F.lit(False)).cast("long").alias("nan_prices"),
        (p.isNotNull() & ~F.isnan(p) & (p <= 0)).cast("long").alias("non_positive_prices"),
        (utc_day >= F.unix_date("date") + 2).cast("long").alias("late_rows"),
    )


def distinct_row_counts(raw: DataFrame) -> DataFrame:
    """Deliveries and counters per distinct raw row; copies collapse map-side before the shuffle."""
    return quality_flags(raw).groupBy("symbol", "date", "loaded_at", "close_price", "sector").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in QUALITY_COUNTERS])


def day_quality(distinct_rows: DataFrame) -> DataFrame:
    """Per (symbol, date): delivered rows, distinct rows, distinct versions and the counters."""
    return distinct_rows.groupBy("symbol", "date").agg(
        F.sum("rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("versions"),
        *[F.sum(c).alias(c) for c in QUALITY_COUNTERS])


def symbol_quality(days: DataFrame, metadata: DataFrame) -> DataFrame:
    """Roll per-day quality up to one row per symbol and flag membership in the clean metadata."""
    per = days.groupBy("symbol").agg(
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        *[F.sum(c).cast("bigint").alias(c) for c in QUALITY_COUNTERS if c != "late_rows"],
        F.count_if(F.col("versions") > 1).cast("bigint").alias("corrected_days"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )
    known = metadata.select("symbol", F.lit(True).alias("in_metadata"))
    return per.join(known, "symbol", "left").select(
        "symbol", "raw_rows", "null_prices", "nan_prices", "non_positive_prices", "corrected_days",
        "late_rows", "repeated_rows", F.coalesce("in_metadata", F.lit(False)).alias("in_metadata"))


def price_quality_report(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Raw rows, invalid prices by reason, corrected days, late and repeated rows per symbol."""
    return symbol_quality(day_quality(distinct_row_counts(raw)), metadata)


PRICE_QUALITY_REPORT_SQL = with_clean("""
SELECT q.symbol, q.raw_rows, q.null_prices, q.nan_prices, q.non_positive_prices, q.corrected_days,
       q.late_rows, q.repeated_rows, q.symbol IN (SELECT symbol FROM clean_metadata) AS in_metadata
FROM (
  SELECT symbol, count(*)::BIGINT AS raw_rows,
         count(*) FILTER (WHERE close_price IS NULL)::BIGINT AS null_prices,
         count(*) FILTER (WHERE isnan(close_price))::BIGINT AS nan_prices,
         count(*) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price) AND close_price <= 0)::BIGINT
           AS non_positive_prices,
         count(*) FILTER (WHERE epoch_us(loaded_at) // 86400000000 >= (date - DATE '1970-01-01') + 2)::BIGINT
           AS late_rows,
         (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_prices d WHERE d.symbol = s.symbol)))::BIGINT
           AS repeated_rows,
         (SELECT count(*) FROM (SELECT symbol, date FROM stock_prices c WHERE c.symbol = s.symbol
                                GROUP BY symbol, date HAVING count(DISTINCT loaded_at) > 1))::BIGINT
           AS corrected_days
  FROM stock_prices s GROUP BY symbol) q""")
