"""Losses to expect on bad days, and whether volatility forecasts would have warned of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.operators import risk, smoothing
from equitylens.operators.returns import by_symbol

#: Size of the quantile sketches: ranks are off by less than half a percent, and exact in small periods.
SKETCH_SIZE = 1000
#: 5% quantile of the normal distribution, and the 5% critical value of chi-square with one degree.
NORMAL_5, CHI_SQUARE_5 = 1.645, 3.841


def month_sketches(returns: DataFrame) -> DataFrame:
    """One quantile sketch of the non-null returns per symbol and month."""
    known = returns.filter(F.col("log_return").isNotNull())
    return known.groupBy("symbol", F.date_format("date", "yyyy-MM").alias("year_month")).agg(F.kll_sketch_agg_double("log_return", SKETCH_SIZE).alias("sketch"))


def value_at_risk(sketches: DataFrame) -> DataFrame:
    """One-day value at risk per symbol, month and year, from monthly sketches alone.

    ``var_95`` and ``var_99`` are the losses that 5% and 1% of the period's returns exceed, as positive log returns.
    """
    periods = sketches.select("symbol", F.explode(F.array("year_month", F.substring("year_month", 1, 4))).alias("period"), "sketch")
    merged = periods.groupBy("symbol", "period").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("s"))
    loss = lambda share: -F.kll_sketch_get_quantile_double("s", F.lit(share))
    return merged.select("symbol", "period", F.kll_sketch_get_n_double("s").alias("n_returns"), loss(0.05).alias("var_95"), loss(0.01).alias("var_99"))


def volatility_backtest(returns: DataFrame, warm_up: int = 30) -> DataFrame:
    """How often each volatility measure, taken as a forecast, understated the next day's loss.

    A return after a symbol's first ``warm_up`` is a breach if it lies below the 5% quantile of a normal law
    with the volatility known at the return before it.  ``lr_stat`` is the likelihood ratio test of a
    breach on 5% of days, which is rejected at the 5% level.
    """
    rolling = risk.rolling_volatility(returns).filter(F.col("log_return").isNotNull()).select("symbol", "date", "log_return", F.col("rolling_vol_ann").alias("rolling"))
    both = rolling.join(smoothing.ewma_volatility(returns).select("symbol", "date", F.col("ewma_vol").alias("ewma")), ["symbol", "date"])
    w, models = by_symbol(), ("ewma", "rolling")
    scored = both.select("symbol", "log_return", F.row_number().over(w).alias("at"), *[F.lag(m).over(w).alias(m) for m in models]).filter(F.col("at") > warm_up)
    breach = lambda m: F.count_if(F.col("log_return") < -NORMAL_5 * F.col(m) / 100 / math.sqrt(risk.TRADING_DAYS))
    counts = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_days"), *[breach(m).alias(m) for m in models])
    rows = counts.select("symbol", "n_days", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("breaches")) for m in models])))
    n, x = F.col("n_days").cast("double"), F.col("breaches").cast("double")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / n / expected)).otherwise(0.0)
    return rows.select("symbol", "model", "n_days", "breaches", (100 * x / n).alias("breach_pct"), (2 * (part(x, 0.05) + part(n - x, 0.95))).alias("lr_stat")).withColumn(
        "is_rejected", F.col("lr_stat") > CHI_SQUARE_5)


VOLATILITY_BACKTEST_SQL = f"""
WITH vols AS (
  SELECT symbol, date, log_return, 'ewma' AS model, ewma_vol AS vol FROM ({smoothing.EWMA_VOLATILITY_SQL}) JOIN ({risk.ROLLING_VOLATILITY_SQL}) USING (symbol, date)
  UNION ALL
  SELECT symbol, date, log_return, 'rolling', rolling_vol_ann FROM ({risk.ROLLING_VOLATILITY_SQL}) WHERE log_return IS NOT NULL),
known AS (SELECT *, lag(vol) OVER w AS before, row_number() OVER w AS pos FROM vols WINDOW w AS (PARTITION BY symbol, model ORDER BY date)),
counts AS (SELECT symbol, model, count(*)::DOUBLE AS n, count(*) FILTER (WHERE log_return < -1.645 * before / 100 / sqrt(252))::DOUBLE AS x
           FROM known WHERE pos > 30 GROUP BY symbol, model),
tested AS (SELECT *, 2 * (CASE WHEN x > 0 THEN x * ln(x / n / 0.05) ELSE 0 END + CASE WHEN x < n THEN (n - x) * ln((1 - x / n) / 0.95) ELSE 0 END) AS lr FROM counts)
SELECT symbol, model, n::BIGINT AS n_days, x::BIGINT AS breaches, 100 * x / n AS breach_pct, lr AS lr_stat, lr > 3.841 AS is_rejected FROM tested"""
