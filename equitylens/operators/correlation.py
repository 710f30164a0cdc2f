"""Correlations: returns against macro factor levels, and returns across symbols.

``macro_correlation`` is one grouped aggregation per symbol with a guarded
Pearson correlation for each factor.

``cross_asset_correlation`` needs pairwise-complete statistics for every
pair of watch-list members.  Emitting one row per pair and date would
square the fact table, so the pair sums are computed as blocked matrix
products instead: each symbol's series is packed into one row, the members
of a list are hashed into blocks, and every (list, block, block) cell is one
group that multiplies two dense masked matrices with NumPy.  A group holds
all dates of its symbols, so its sums are final and leave it a few rows of
the matrix at a time; no pair is ever shuffled.  What is shuffled are the
series, once for each block of their list.  Blocks are formed within each
list, so no pair is computed that no list asks for, and a list of a few
symbols is a single block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.columns import clamp_unit, guarded_corr
from equitylens.sources.ingest import FACTORS, with_clean
from equitylens.operators.panel import MACRO_JOIN_CTE_SQL
from equitylens.operators.sectors import factor_correlation_sql
from equitylens.functions.shipping import ship_by_value


def macro_correlation(joined: DataFrame) -> DataFrame:
    """Per (symbol, factor): Pearson correlation of returns with factor levels and the pair count."""
    y = F.col("log_return")
    aggs = []
    for f in FACTORS:
        aggs += [guarded_corr(y, f).alias(f"c_{f}"), F.regr_count(y, f).cast("bigint").alias(f"n_{f}")]
    wide = joined.groupBy("symbol").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f"c_{f}").alias("correlation"),
                               F.col(f"n_{f}").alias("n_pairs")) for f in FACTORS])
    return wide.select("symbol", F.inline(pairs))


PAIR_STATS_SCHEMA = "list_id long, symbol_a string, symbol_b string, n long, sa double, sb double, saa double, sbb double, sab double"
#: Pairs that leave a group at a time.
PAIRS_SENT = 1 << 17
#: Blocks of a list that would fit into fewer, so that its pairs spread over several tasks.
SPREAD_BLOCKS, SPREAD_SIZE = 8, 256


def _series_matrix(batches: list[pa.RecordBatch]) -> np.ndarray:
    """Symbols by dates: each return less the mean of its symbol, NaN where there is none."""
    days = np.concatenate([b["days"].flatten().to_numpy(zero_copy_only=False) for b in batches])
    values = np.concatenate([b["x"].flatten().to_numpy(zero_copy_only=False) for b in batches])
    sizes = np.concatenate([b["days"].value_lengths().to_numpy(zero_copy_only=False) for b in batches])
    row = np.repeat(np.arange(len(sizes)), sizes)
    means = np.bincount(row, values, len(sizes)) / np.maximum(sizes, 1)
    dates, at = np.unique(days, return_inverse=True)
    matrix = np.full((len(sizes), len(dates)), np.nan)
    matrix[row, at] = values - means[row]
    return matrix


def _block_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masked Gram sums between two symbol blocks of one list; pairs that share no date count 0."""
    held = list(batches)
    list_id, bi, bj = (held[0][c][0].as_py() for c in ("list_id", "pair_i", "pair_j"))
    blk = np.concatenate([b["blk"].to_numpy() for b in held])
    symbols = pa.concat_arrays([b["symbol"] for b in held])
    matrix = _series_matrix(held)
    del held
    rows_a, rows_b = np.flatnonzero(blk == bi), np.flatnonzero(blk == bj)
    if not len(rows_a) or not len(rows_b):
        return
    xb = matrix[rows_b]
    fb = (~np.isnan(xb)).astype(float)
    xb = np.nan_to_num(xb)
    xbb = xb * xb
    step = max(1, PAIRS_SENT // len(rows_b))
    for at in range(0, len(rows_a), step):
        rows = rows_a[at:at + step]
        xa = matrix[rows]
        fa = (~np.isnan(xa)).astype(float)
        xa = np.nan_to_num(xa)
        sums = {"n": np.rint(fa @ fb.T).astype(np.int64), "sa": xa @ fb.T, "sb": fa @ xb.T, "saa": (xa * xa) @ fb.T, "sbb": fa @ xbb.T, "sab": xa @ xb.T}
        pairs = {"list_id": np.full(len(rows) * len(rows_b), list_id), "symbol_a": symbols.take(pa.array(np.repeat(rows, len(rows_b)))),
                 "symbol_b": symbols.take(pa.array(np.tile(rows_b, len(rows)))), **{k: m.reshape(-1) for k, m in sums.items()}}
        yield pa.RecordBatch.from_pydict(pairs)
        if bi != bj:
            mirrored = {"symbol_a": "symbol_b", "symbol_b": "symbol_a", "sa": "sb", "sb": "sa", "saa": "sbb", "sbb": "saa"}
            yield pa.RecordBatch.from_pydict({c: pairs[mirrored.get(c, c)] for c in pairs})


def pairwise_return_stats(returns: DataFrame, members: DataFrame, block_size: int = 2048) -> DataFrame:
    """Pairwise-complete sums of (centred) returns for every ordered pair of members of a list.

    Returns are centred by each symbol's overall mean first, which leaves
    correlations unchanged and keeps the raw-moment formula well conditioned.
    Blocks hold about ``block_size`` symbols at most.
    """
    size = F.count(F.lit(1))
    spread = F.least(F.lit(SPREAD_BLOCKS), F.ceil(size / SPREAD_SIZE))
    sizes = members.groupBy("list_id").agg(F.greatest(F.ceil(size / block_size), spread).cast("int").alias("blocks"))
    placed = members.join(sizes, "list_id").withColumn("blk", F.pmod(F.xxhash64("symbol"), F.col("blocks")).cast("int"))
    series = returns.filter(F.col("log_return").isNotNull()).groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col("log_return").alias("x"))).alias("s")).select(
        "symbol", F.col("s.day").alias("days"), F.col("s.x").alias("x"))
    # A member without a value has an empty series, so that pairs that share no date are found too.
    rows = placed.join(series, "symbol", "left").select(
        "list_id", "symbol", "blk", "blocks", F.coalesce("days", F.array().cast("array<int>")).alias("days"),
        F.coalesce("x", F.array().cast("array<double>")).alias("x"))
    copies = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "list_id", F.least("blk", "other").alias("pair_i"), F.greatest("blk", "other").alias("pair_j"), "symbol", "blk", "days", "x")
    return copies.groupBy("list_id", "pair_i", "pair_j").applyInArrow(_block_pair_sums, PAIR_STATS_SCHEMA)


def pair_correlation(stats: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """Pearson correlation from pair sums; null below two dates or at zero variance.

    A side's centred sum of squares at or below ``rel_tol`` times its raw sum
    of squares is rounding noise and counts as zero variance.
    """
    n = F.nullif(F.col("n"), F.lit(0)).cast("double")
    caa = F.col("saa") - F.col("sa") * F.col("sa") / n
    cbb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cab = F.col("sab") - F.col("sa") * F.col("sb") / n
    ok = (F.col("n") >= 2) & (caa > rel_tol * F.col("saa")) & (cbb > rel_tol * F.col("sbb"))
    r = F.when(F.col("symbol_a") == F.col("symbol_b"), F.lit(1.0)).otherwise(clamp_unit(cab / F.sqrt(caa * cbb)))
    return stats.select("list_id", "symbol_a", "symbol_b", F.when(ok, r).alias("correlation"), F.col("n").alias("n_dates"))


def cross_asset_correlation(members: DataFrame, returns: DataFrame, block_size: int = 2048) -> DataFrame:
    """Correlation matrix per watch list over pairwise-complete dates, both orders and the diagonal."""
    having = members.join(returns.select("symbol").distinct(), "symbol", "left_semi").select("list_id", "symbol")
    return pair_correlation(pairwise_return_stats(returns, having, block_size))


MACRO_CORRELATION_SQL = with_clean(factor_correlation_sql("macro_joined", "symbol", "log_return"),
                                   MACRO_JOIN_CTE_SQL)

CROSS_ASSET_CORRELATION_SQL = with_clean("""
SELECT p.list_id, p.symbol_a, p.symbol_b,
       CASE WHEN p.symbol_a = p.symbol_b THEN
              CASE WHEN s.n >= 2 AND s.vxx > 0 THEN 1.0 END
            WHEN s.n >= 2 AND s.vxx > 0 AND s.vyy > 0 THEN greatest(-1.0, least(1.0, s.sxy / sqrt(s.vxx * s.vyy)))
       END AS correlation,
       coalesce(s.n, 0)::BIGINT AS n_dates
FROM pairs p LEFT JOIN stats s ON p.symbol_a = s.symbol_a AND p.symbol_b = s.symbol_b""", """
having_m AS (SELECT * FROM members WHERE symbol IN (SELECT symbol FROM clean_returns)),
pairs AS (SELECT a.list_id, a.symbol AS symbol_a, b.symbol AS symbol_b
          FROM having_m a JOIN having_m b ON a.list_id = b.list_id),
u AS (SELECT DISTINCT symbol FROM having_m),
x AS (SELECT r.date, r.symbol, r.log_return FROM clean_returns r
      WHERE r.log_return IS NOT NULL AND r.symbol IN (SELECT symbol FROM u)),
stats AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
         regr_sxx(a.log_return, b.log_return) AS vyy, regr_syy(a.log_return, b.log_return) AS vxx,
         regr_sxy(a.log_return, b.log_return) AS sxy
  FROM x a JOIN x b ON a.date = b.date GROUP BY a.symbol, b.symbol)""")


ship_by_value(sys.modules[__name__])
