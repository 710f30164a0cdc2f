"""Storing and scanning the clean market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.sources.ingest import (ingest_macro, ingest_metadata, ingest_prices, ingest_returns,
                                       ingest_volume, read_raw, with_clean)

CLEAN_TABLE_NAMES = ("prices", "returns", "volume", "metadata", "factors")
TABLE_KEYS = {
    "prices": ("symbol", "date"),
    "returns": ("symbol", "date"),
    "volume": ("symbol", "date"),
    "metadata": ("symbol",),
    "factors": ("date",),
}


def ingest_all(spark: SparkSession, base: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Clean tables by stored name, plus the quarantine tables of prices and volume."""
    prices, bad_prices = ingest_prices(read_raw(spark, base, "stock_prices"))
    volume, bad_volume = ingest_volume(read_raw(spark, base, "stock_volume"))
    clean = {
        "prices": prices,
        "returns": ingest_returns(read_raw(spark, base, "stock_returns")),
        "volume": volume,
        "metadata": ingest_metadata(read_raw(spark, base, "stock_metadata")),
        "factors": ingest_macro(read_raw(spark, base, "macro_indicators")),
    }
    return clean, {"prices": bad_prices, "volume": bad_volume}


def write_table_replace(df: DataFrame, path: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing any earlier version, and return the stored table.

    Rows are clustered by ``keys`` within each file so min/max statistics
    prune well on key filters.
    """
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_market_tables(tables: dict[str, DataFrame], root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the five clean tables under ``root/<name>`` in replace mode.

    Returns the stored tables read back and a ``(table_name, row_count)`` frame
    counted from the stored files.
    """
    stored = {name: write_table_replace(tables[name], f"{root}/{name}", TABLE_KEYS[name])
              for name in CLEAN_TABLE_NAMES}
    spark = next(iter(stored.values())).sparkSession
    counts = None
    for name in CLEAN_TABLE_NAMES:
        c = stored[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return stored, counts


def read_market_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in CLEAN_TABLE_NAMES}


def scan_market_tables(prices: DataFrame, returns: DataFrame, volume: DataFrame, metadata: DataFrame) -> DataFrame:
    """One long panel row per (symbol, date) present in prices, returns or volume."""
    panel = (
        prices.select("symbol", "date", "close_price")
        .join(returns.select("symbol", "date", "log_return"), ["symbol", "date"], "full_outer")
        .join(volume.select("symbol", "date", "volume"), ["symbol", "date"], "full_outer")
    )
    return panel.join(metadata.select("symbol", "sector"), "symbol", "left").select(
        "date", "symbol", "close_price", "log_return", "volume", "sector")


SCAN_MARKET_TABLES_SQL = with_clean("""
SELECT coalesce(pr.date, v.date) AS date, coalesce(pr.symbol, v.symbol) AS symbol,
       pr.close_price, pr.log_return, v.volume, m.sector
FROM (SELECT coalesce(p.date, r.date) AS date, coalesce(p.symbol, r.symbol) AS symbol,
             p.close_price, r.log_return
      FROM clean_prices p FULL OUTER JOIN clean_returns r ON p.symbol = r.symbol AND p.date = r.date) pr
FULL OUTER JOIN clean_volume v ON pr.symbol = v.symbol AND pr.date = v.date
LEFT JOIN clean_metadata m ON m.symbol = coalesce(pr.symbol, v.symbol)""")

WRITE_MARKET_TABLES_SQL = with_clean("""
SELECT 'prices' AS table_name, count(*)::BIGINT AS row_count FROM clean_prices
UNION ALL SELECT 'returns', count(*)::BIGINT FROM clean_returns
UNION ALL SELECT 'volume', count(*)::BIGINT FROM clean_volume
UNION ALL SELECT 'metadata', count(*)::BIGINT FROM clean_metadata
UNION ALL SELECT 'factors', count(*)::BIGINT FROM clean_factors""")
