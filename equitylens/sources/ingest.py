"""Raw feed readers and the ingest rules that turn them into clean tables.

The five raw tables arrive dirty: repeated deliveries, corrections, late
rows, NaN and non-positive values, untrimmed sector names.  Each
``ingest_*`` function returns the clean table (and, where rows can be
unusable, a quarantine table with a ``reason`` column).  Every rule is a
grouping on the logical key.

Repeated deliveries collapse map-side before any shuffle, by hash
aggregation without a sort, so even a hot group of copies ships at most
one row per input partition.  The collapsed prices are then
hash-partitioned by ``symbol`` once: that exchange serves every later
per-symbol window, aggregate or ``(symbol, date)`` join over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.functions.columns import nan_to_null, positive_or_null

FACTORS = ("repo_rate", "cpi", "usd_inr", "crude_oil", "nifty_vix")

RAW_COLUMNS = {
    "stock_prices": ("date", "symbol", "close_price", "sector", "loaded_at"),
    "stock_returns": ("date", "symbol", "log_return"),
    "stock_volume": ("date", "symbol", "volume"),
    "stock_metadata": ("symbol", "sector", "start_price"),
    "macro_indicators": ("date",) + FACTORS,
    "watch_lists": ("list_id", "name", "symbols", "created_at"),
    "stock_splits": ("ex_date", "symbol", "share_factor"),
    "trading_calendar": ("date", "is_open"),
}


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table stored as ``{base}/{table}.{fmt}``, with its declared columns."""
    cols = RAW_COLUMNS[table]
    return spark.read.format(fmt).load(f"{base}/{table}.{fmt}").select(*cols)


def by_symbol_partitions(df: DataFrame) -> DataFrame:
    """Hash-partition rows by symbol, the key of every later per-symbol operator."""
    return df.repartition("symbol")


def price_reject_reason(price: str = "close_price"):
    c = F.col(price)
    return (
        F.when(c.isNull(), F.lit("null_price"))
        .when(F.isnan(c), F.lit("nan_price"))
        .when(c <= 0, F.lit("non_positive_price"))
    )


def price_versions(raw: DataFrame) -> DataFrame:
    """One row per delivered version ``(symbol, date, loaded_at)``, copies collapsed.

    ``v`` is the version's (price, sector) when its price is valid, and
    ``valid_at`` its ``loaded_at`` in that case (else null).  Rows that share
    the key are copies of one another, so they collapse as whole rows.
    """
    valid = price_reject_reason().isNull()
    return raw.select("symbol", "date", "loaded_at", "close_price", "sector").distinct().select(
        "symbol", "date", "loaded_at",
        F.when(valid, F.struct("close_price", "sector")).alias("v"),
        F.when(valid, F.col("loaded_at")).alias("valid_at"),
    )


def winners_from_versions(versions: DataFrame, changed_by: int | None = None) -> DataFrame:
    """Clean price rows from version rows: latest valid version wins; ``versions`` counts all.

    With ``changed_by``, only the days that have a version of this ``batch``.
    """
    changed = F.lit(True) if changed_by is None else F.max("batch") == changed_by
    return (
        versions.groupBy("symbol", "date")
        .agg(
            F.count("*").alias("versions"),
            F.max_by(F.struct("v", "loaded_at"), "valid_at").alias("w"),
            changed.alias("changed"),
        )
        .filter(F.col("w").isNotNull() & F.col("changed"))
        .select(
            "date",
            "symbol",
            F.col("w.v.close_price").alias("close_price"),
            F.col("w.v.sector").alias("sector"),
            F.col("w.loaded_at").alias("loaded_at"),
            F.col("versions").cast("bigint").alias("versions"),
        )
    )


def quarantine_prices(raw: DataFrame) -> DataFrame:
    """Unusable price rows with their ``reason``."""
    return raw.withColumn("reason", price_reject_reason()).filter(F.col("reason").isNotNull())


def ingest_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One valid closing price per (symbol, date); the latest valid delivery wins.

    ``versions`` counts the distinct ``loaded_at`` values delivered for the
    key, valid or not.  Symbol and sector stay exactly as delivered.  Copies
    share (symbol, date, loaded_at), so collapsing them first also yields
    the distinct versions.  Returns ``(clean, quarantine)``.
    """
    return winners_from_versions(by_symbol_partitions(price_versions(raw))), quarantine_prices(raw)


def closing_prices(raw: DataFrame) -> DataFrame:
    """The date, symbol and close_price of ``ingest_prices``, for work that needs no other column."""
    latest = raw.filter(price_reject_reason().isNull()).groupBy("symbol", "date").agg(
        F.max_by("close_price", "loaded_at").alias("close_price"))
    return by_symbol_partitions(latest).select("date", "symbol", "close_price")


def price_history(raw: DataFrame) -> DataFrame:
    """Every valid price with the time span in which it was the known one: revisions by symbol and date.

    ``known_until`` is null for the current price.  Prices known at an instant have ``known_from`` up to
    it and ``known_until`` behind it; they are the clean prices of the rows loaded by then.
    """
    known = raw.filter(price_reject_reason().isNull()).groupBy("symbol", "date", "loaded_at").agg(F.max("close_price").alias("close_price"))
    by_arrival = Window.partitionBy("symbol", "date").orderBy("loaded_at")
    return known.select("symbol", "date", F.row_number().over(by_arrival).cast("bigint").alias("revision"), "close_price",
                        F.col("loaded_at").alias("known_from"), F.lead("loaded_at").over(by_arrival).alias("known_until"))


def ingest_returns(raw: DataFrame) -> DataFrame:
    """One return per (symbol, date); NaN read as missing, null rows kept."""
    return raw.groupBy("date", "symbol").agg(F.max(nan_to_null("log_return")).alias("log_return"))


def ingest_volume(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One volume per (symbol, date); negative volumes are quarantined.

    Returns ``(clean, quarantine)``.
    """
    negative = F.col("volume") < 0
    quarantine = raw.filter(negative).withColumn("reason", F.lit("negative_volume"))
    clean = (
        raw.filter(F.col("volume").isNull() | ~negative)
        .groupBy("date", "symbol")
        .agg(F.max("volume").cast("bigint").alias("volume"))
    )
    return clean, quarantine


def normalise_sector(c: str = "sector"):
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def ingest_metadata(raw: DataFrame) -> DataFrame:
    """Symbol master with sectors trimmed; an empty sector becomes null."""
    return raw.select("symbol", normalise_sector().alias("sector"), F.col("start_price").cast("double"))


def ingest_macro(raw: DataFrame) -> DataFrame:
    """One row of factor levels per date; NaN, zero and negative levels become null."""
    return raw.groupBy("date").agg(*[F.max(positive_or_null(f)).alias(f) for f in FACTORS])


def ingest_splits(raw: DataFrame) -> DataFrame:
    """One share factor per (symbol, ex_date); rows without a positive, finite factor are left out."""
    usable = (F.col("share_factor") > 0) & (F.col("share_factor") < float("inf"))
    return raw.filter(usable).groupBy("symbol", "ex_date").agg(F.max("share_factor").alias("share_factor"))


def clean_prices(spark: SparkSession, base: str) -> DataFrame:
    return closing_prices(read_raw(spark, base, "stock_prices"))


def clean_returns(spark: SparkSession, base: str) -> DataFrame:
    return ingest_returns(read_raw(spark, base, "stock_returns"))


def clean_volume(spark: SparkSession, base: str) -> DataFrame:
    return ingest_volume(read_raw(spark, base, "stock_volume"))[0]


def clean_metadata(spark: SparkSession, base: str) -> DataFrame:
    return ingest_metadata(read_raw(spark, base, "stock_metadata"))


def clean_factors(spark: SparkSession, base: str) -> DataFrame:
    return ingest_macro(read_raw(spark, base, "macro_indicators"))


def clean_splits(spark: SparkSession, base: str) -> DataFrame:
    return ingest_splits(read_raw(spark, base, "stock_splits"))


def watch_list_members(lists: DataFrame) -> DataFrame:
    """``(list_id, symbol)`` for each distinct entry of each list, nulls skipped."""
    return (
        lists.select("list_id", F.explode(F.array_distinct("symbols")).alias("symbol"))
        .filter(F.col("symbol").isNotNull())
    )


# DuckDB SQL stating the same ingest rules over the raw tables, used as the
# shared prefix of every query check.
CLEAN_CTES_SQL = r"""
clean_prices AS (
  SELECT v.date, v.symbol, v.close_price, v.sector, v.loaded_at, c.versions
  FROM (SELECT date, symbol, close_price, sector, loaded_at,
               row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) AS rn
        FROM stock_prices
        WHERE close_price IS NOT NULL AND NOT isnan(close_price) AND close_price > 0) v
  JOIN (SELECT symbol, date, count(DISTINCT loaded_at)::BIGINT AS versions
        FROM stock_prices GROUP BY symbol, date) c
    ON v.symbol = c.symbol AND v.date = c.date
  WHERE v.rn = 1
),
clean_returns AS (
  SELECT date, symbol, max(CASE WHEN isnan(log_return) THEN NULL ELSE log_return END) AS log_return
  FROM stock_returns GROUP BY date, symbol
),
clean_volume AS (
  SELECT date, symbol, max(volume)::BIGINT AS volume
  FROM stock_volume WHERE volume IS NULL OR volume >= 0 GROUP BY date, symbol
),
clean_metadata AS (
  SELECT symbol, nullif(regexp_replace(sector, '^\s+|\s+$', '', 'g'), '') AS sector,
         start_price::DOUBLE AS start_price
  FROM stock_metadata
),
clean_factors AS (
  SELECT date,
    max(CASE WHEN isnan(repo_rate) OR repo_rate <= 0 THEN NULL ELSE repo_rate END) AS repo_rate,
    max(CASE WHEN isnan(cpi) OR cpi <= 0 THEN NULL ELSE cpi END) AS cpi,
    max(CASE WHEN isnan(usd_inr) OR usd_inr <= 0 THEN NULL ELSE usd_inr END) AS usd_inr,
    max(CASE WHEN isnan(crude_oil) OR crude_oil <= 0 THEN NULL ELSE crude_oil END) AS crude_oil,
    max(CASE WHEN isnan(nifty_vix) OR nifty_vix <= 0 THEN NULL ELSE nifty_vix END) AS nifty_vix
  FROM macro_indicators GROUP BY date
),
members AS (
  SELECT DISTINCT list_id, symbol
  FROM (SELECT list_id, unnest(symbols) AS symbol FROM watch_lists) WHERE symbol IS NOT NULL
)"""


def with_clean(body: str, extra_ctes: str = "") -> str:
    """Prefix a DuckDB query with the clean-table CTEs (and optional extra CTEs)."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_CTES_SQL}{extra}\n{body}"


INGEST_PRICES_SQL = with_clean("SELECT * FROM clean_prices")
INGEST_RETURNS_SQL = with_clean("SELECT * FROM clean_returns")
INGEST_VOLUME_SQL = with_clean("SELECT * FROM clean_volume")
INGEST_METADATA_SQL = with_clean("SELECT * FROM clean_metadata")
INGEST_MACRO_SQL = with_clean("SELECT * FROM clean_factors")

PRICE_HISTORY_SQL = """
SELECT symbol, date, row_number() OVER w AS revision, close_price, loaded_at AS known_from, lead(loaded_at) OVER w AS known_until
FROM (SELECT DISTINCT symbol, date, loaded_at, close_price FROM stock_prices WHERE NOT isnan(close_price) AND close_price > 0)
WINDOW w AS (PARTITION BY symbol, date ORDER BY loaded_at)"""
