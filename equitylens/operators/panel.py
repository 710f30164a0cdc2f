"""Panel reshaping, membership, date alignment and panel summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.sources.ingest import FACTORS, with_clean


def pivot_panel(long: DataFrame, value: str, columns: list[str], index: str = "date",
                column: str = "symbol") -> DataFrame:
    """Long to wide: one row per ``index``, one column per entry of ``columns``.

    Absent cells are null.  Duplicate (index, column) keys raise an error
    instead of being silently collapsed.  The column list is explicit: a
    wide panel's width is part of its schema.

    The cells of a row meet in one task while they are still long, so that a
    task builds only the wide rows it returns.
    """
    cells = long.filter(F.col(column).isin(columns)).repartition(index).groupBy(index, column).agg(
        F.first(value).alias("_v"), F.count(F.lit(1)).alias("_n"))
    checked = cells.withColumn(
        "_v", F.when(F.col("_n") == 1, F.col("_v")).otherwise(
            F.raise_error(F.lit(f"duplicate ({index}, {column}) key in pivot_panel")).cast(
                long.schema[value].dataType)))
    return checked.groupBy(index).pivot(column, columns).agg(F.first("_v"))


def unpivot_panel(wide: DataFrame, value: str, index: str = "date", column: str = "symbol") -> DataFrame:
    """Wide to long, one row per non-null cell.

    Columns are taken by place, so their names may hold dots or differ only in case.
    """
    at = wide.columns.index(index)
    names = [c for k, c in enumerate(wide.columns) if k != at]
    if not names:
        return wide.select(index, F.lit(None).cast("string").alias(column),
                           F.lit(None).cast("double").alias(value)).limit(0)
    placed = wide.toDF(*[f"_{k}" for k in range(len(wide.columns))])
    cells = [F.struct(F.lit(c).alias(column), F.col(f"_{k}").alias(value)) for k, c in enumerate(wide.columns) if k != at]
    return placed.select(F.col(f"_{at}").alias(index), F.inline(F.array(*cells))).filter(F.col(value).isNotNull())


def select_symbols(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Clean return rows of each list's members; unknown members give no rows."""
    return members.join(returns, "symbol").select("list_id", "date", "symbol", "log_return")


def drop_missing(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Per list, only the dates on which every member with any return has a non-null one."""
    sel = select_symbols(members, returns)
    # Members are distinct per list: count them against the symbols having returns, not over the joined rows.
    having = members.join(returns.select("symbol").distinct(), "symbol", "left_semi")
    n_members = having.groupBy("list_id").agg(F.count(F.lit(1)).alias("_m"))
    present = sel.filter(F.col("log_return").isNotNull())
    complete = (
        present.groupBy("list_id", "date").agg(F.count(F.lit(1)).alias("_c"))
        .join(n_members, "list_id")
        .filter(F.col("_c") == F.col("_m"))
        .select("list_id", "date")
    )
    return present.join(complete, ["list_id", "date"], "left_semi").select(
        "list_id", "date", "symbol", "log_return")


def tail_per_symbol(series: DataFrame, n: int = 60, value: str = "close_price") -> DataFrame:
    """Each symbol's ``n`` latest rows; ``position_from_end`` is 1 for the latest.

    The row-number filter is planned as a per-partition group limit.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (
        series.select("date", "symbol", value, F.row_number().over(w).alias("position_from_end"))
        .filter(F.col("position_from_end") <= n)
        .withColumn("position_from_end", F.col("position_from_end").cast("bigint"))
    )


def last_price(prices: DataFrame) -> DataFrame:
    """The latest clean price per symbol and its date, as one partial aggregation."""
    return prices.groupBy("symbol").agg(
        F.max("date").alias("date"), F.max_by("close_price", "date").alias("close_price"))


def panel_profile(prices: DataFrame) -> DataFrame:
    """Distinct dates and symbols, row count, first and last date."""
    return prices.agg(
        F.count_distinct("date").cast("bigint").alias("n_dates"),
        F.count_distinct("symbol").cast("bigint").alias("n_symbols"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def approx_panel_profile(raw_prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``panel_profile`` over raw rows, with HyperLogLog++ distinct counts.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the 95% error well inside 5% while the sketches stay a few kilobytes.
    """
    return raw_prices.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("n_symbols"),
        F.approx_count_distinct("date", rsd).cast("bigint").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def common_dates(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Dates carried by at least one return row and one factor row."""
    return returns.select("date").intersect(factors.select("date"))


def align_dates(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Return rows whose date has a factor row; no columns added."""
    return returns.join(factors.select("date"), "date", "left_semi").select("date", "symbol", "log_return")


def macro_join(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Each return row with the same day's factor levels; exact date match only."""
    return returns.join(factors, "date").select(
        "date", "symbol", "log_return", "repo_rate", "cpi", "usd_inr", "crude_oil", "nifty_vix")


def macro_join_as_of(returns: DataFrame, factors: DataFrame, max_age: int = 7) -> DataFrame:
    """Each return row with every factor's latest non-null level, at most ``max_age`` calendar days old.

    A level holds for its own date and the ``max_age`` days after it, so the factors become one row for
    each of these days and the returns are joined by date alone.
    """
    held = factors.select("*", F.posexplode(F.sequence(F.lit(0), F.lit(max_age))).alias("_at", "_age"))
    latest = [F.min_by(f, F.when(F.col(f).isNotNull(), F.col("_age"))).alias(f) for f in FACTORS]
    levels = held.groupBy(F.date_add("date", F.col("_age")).alias("date")).agg(*latest)
    return returns.join(levels, "date", "left").select("date", "symbol", "log_return", *FACTORS)


SELECT_SYMBOLS_SQL = with_clean("""
SELECT m.list_id, r.date, r.symbol, r.log_return
FROM members_clean m JOIN clean_returns r ON m.symbol = r.symbol""", """
members_clean AS (SELECT * FROM members WHERE symbol IS NOT NULL)""")

DROP_MISSING_SQL = with_clean("""
SELECT s.list_id, s.date, s.symbol, s.log_return
FROM sel s JOIN complete c ON s.list_id = c.list_id AND s.date = c.date
WHERE s.log_return IS NOT NULL""", """
sel AS (SELECT m.list_id, r.date, r.symbol, r.log_return
        FROM members m JOIN clean_returns r ON m.symbol = r.symbol),
nm AS (SELECT list_id, count(DISTINCT symbol) AS m FROM sel GROUP BY list_id),
complete AS (
  SELECT p.list_id, p.date FROM
    (SELECT list_id, date, count(*) AS c FROM sel WHERE log_return IS NOT NULL GROUP BY list_id, date) p
    JOIN nm ON p.list_id = nm.list_id WHERE p.c = nm.m)""")

TAIL_PER_SYMBOL_SQL = with_clean("""
SELECT date, symbol, close_price, pos AS position_from_end FROM
  (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY date DESC))::BIGINT AS pos FROM clean_prices)
WHERE pos <= 60""")

LAST_PRICE_SQL = with_clean("""
SELECT symbol, max(date) AS date, arg_max(close_price, date) AS close_price FROM clean_prices GROUP BY symbol""")

PANEL_PROFILE_SQL = with_clean("""
SELECT count(DISTINCT date)::BIGINT AS n_dates, count(DISTINCT symbol)::BIGINT AS n_symbols,
       count(*)::BIGINT AS n_rows, min(date) AS first_date, max(date) AS last_date FROM clean_prices""")

COMMON_DATES_SQL = with_clean("""
SELECT DISTINCT r.date FROM clean_returns r SEMI JOIN clean_factors f ON r.date = f.date""")

ALIGN_DATES_SQL = with_clean("""
SELECT r.date, r.symbol, r.log_return FROM clean_returns r SEMI JOIN clean_factors f ON r.date = f.date""")

MACRO_JOIN_CTE_SQL = """
macro_joined AS (
  SELECT r.date, r.symbol, r.log_return, f.repo_rate, f.cpi, f.usd_inr, f.crude_oil, f.nifty_vix
  FROM clean_returns r JOIN clean_factors f ON r.date = f.date)"""

MACRO_JOIN_SQL = with_clean("SELECT * FROM macro_joined", MACRO_JOIN_CTE_SQL)


def ordered_output(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort ascending by ``keys`` for delivery; a distributed range sort placed at the sink only."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


ORDERED_OUTPUT_SQL = with_clean("SELECT * FROM clean_returns ORDER BY symbol, date")

MACRO_JOIN_AS_OF_SQL = with_clean(
    "SELECT r.date, r.symbol, r.log_return, "
    + ", ".join(f"CASE WHEN r.date - {f}_days.date <= 7 THEN {f}_days.{f} END AS {f}" for f in FACTORS)
    + " FROM clean_returns r "
    + " ".join(f"ASOF LEFT JOIN (SELECT date, {f} FROM clean_factors WHERE {f} IS NOT NULL) {f}_days ON r.date >= {f}_days.date" for f in FACTORS))
