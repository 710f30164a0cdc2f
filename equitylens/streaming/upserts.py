"""Keyed merges of late deliveries into stored tables, rewriting only the partitions they touch.

Stored tables are partitioned by calendar month of ``date``.  A merge reads
the months the incoming rows fall in, merges by key, cuts the lineage with
a reliable checkpoint and overwrites exactly those month partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.sources.ingest import FACTORS, ingest_prices, price_versions, quarantine_prices, winners_from_versions

MONTH = "month"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("date", "yyyy-MM"))


def store_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a month-partitioned table at ``path``, replacing it."""
    with_month(df).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    return read_partitioned(df.sparkSession, path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(MONTH)


def _overwrite_months(merged: DataFrame, path: str) -> None:
    (merged.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(MONTH).parquet(path))


def _touched_months(incoming: DataFrame) -> list[str]:
    # One entry per calendar month touched: bounded by the calendar, not the data volume.
    return [r[0] for r in with_month(incoming).select(MONTH).distinct().collect()]


def _stored_months(path: str, like: DataFrame, months: list[str]) -> DataFrame:
    # With the columns given, a table that has no rows yet can be read too.
    stored = like.sparkSession.read.schema(with_month(like).schema).parquet(path)
    return stored.filter(F.col(MONTH).isin(months)).drop(MONTH)


def store_prices(raw: DataFrame, root: str) -> DataFrame:
    """Store raw price rows under ``root``: clean prices, all delivered versions and the quarantine."""
    store_partitioned(price_versions(raw), f"{root}/versions")
    store_partitioned(quarantine_prices(raw).distinct(), f"{root}/quarantine")
    return store_partitioned(ingest_prices(raw)[0], f"{root}/clean")


def merge_price_corrections(raw: DataFrame, root: str) -> DataFrame:
    """Merge a later batch of raw price rows into the tables that ``store_prices`` made.

    The clean rows of the touched months follow from all versions delivered so far, invalid ones
    included, so the result equals one ingest of all rows, and merging a batch twice changes nothing.
    """
    months = _touched_months(raw)
    new = price_versions(raw)
    versions = _stored_months(f"{root}/versions", new, months).unionByName(new).groupBy("symbol", "date", "loaded_at").agg(
        F.max_by("v", "valid_at").alias("v"), F.max("valid_at").alias("valid_at")).checkpoint()
    bad = quarantine_prices(raw)
    bad = _stored_months(f"{root}/quarantine", bad, months).unionByName(bad).distinct().checkpoint()
    _overwrite_months(with_month(versions), f"{root}/versions")
    _overwrite_months(with_month(bad), f"{root}/quarantine")
    _overwrite_months(with_month(winners_from_versions(versions)), f"{root}/clean")
    return read_partitioned(raw.sparkSession, f"{root}/clean")


def merge_factor_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """A delivered date replaces the stored row of that date; new dates are inserted."""
    inc = incoming.select("date", *FACTORS)
    return stored.join(inc.select("date"), "date", "left_anti").unionByName(inc)


def upsert_macro_indicators(spark: SparkSession, path: str, incoming_clean: DataFrame) -> DataFrame:
    """Upsert clean factor rows (one per date) into the month-partitioned table at ``path``."""
    months = _touched_months(incoming_clean)
    stored = spark.read.parquet(path).filter(F.col(MONTH).isin(months)).drop(MONTH)
    merged = with_month(merge_factor_rows(stored, incoming_clean)).checkpoint()
    _overwrite_months(merged, path)
    return read_partitioned(spark, path)
