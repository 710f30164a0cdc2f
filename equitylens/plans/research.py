"""Composite research jobs built from the operators.

Each function wires operators into one lazy plan (or a few written
stages); nothing here loops over symbols or collects data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitylens.functions.columns import two_sided_normal_p
from equitylens.operators import backtest, correlation, diagnostics, monthly, panel, risk, sectors, smoothing
from equitylens.operators.autoregression import ar_forecast, fit_models
from equitylens.sources.csv_io import count_csv_rows, write_csv_replace
from equitylens.sources.ingest import watch_list_members, with_clean

MARKET_ANALYSES = ("rolling_volatility", "sector_daily_returns", "extreme_days", "sector_cumulative_returns",
                   "vol_regime", "macro_join", "monthly_performance", "drawdown")

EXPORTED_RESULTS = ("sector_performance", "macro_correlation", "monthly_performance", "drawdown",
                    "forecast_summary")

EXPORT_KEYS = {
    "sector_performance": ("sector",),
    "macro_correlation": ("symbol", "factor"),
    "monthly_performance": ("symbol", "year_month"),
    "drawdown": ("symbol", "date"),
    "forecast_summary": ("symbol",),
}


def count_rows(results: dict[str, DataFrame], name_col: str = "result_name") -> DataFrame:
    """``(name, row_count)`` per result, as one union of global counts."""
    out = None
    for name, df in results.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(name_col),
                                                                               "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def market_analyses(prices: DataFrame, returns: DataFrame, metadata: DataFrame, factors: DataFrame,
                    register: bool = True) -> dict[str, DataFrame]:
    """The eight market analyses by name; optionally registered as temporary views of that name."""
    daily = sectors.sector_daily_returns(sectors.attach_sector(returns, metadata))
    results = {
        "rolling_volatility": risk.rolling_volatility(returns),
        "sector_daily_returns": daily,
        "extreme_days": risk.extreme_days(returns),
        "sector_cumulative_returns": sectors.sector_cumulative_returns(daily),
        "vol_regime": risk.vol_regime(returns),
        "macro_join": panel.macro_join(returns, factors),
        "monthly_performance": monthly.monthly_performance(returns),
        "drawdown": risk.drawdown(prices),
    }
    if register:
        for name, df in results.items():
            df.createOrReplaceTempView(name)
    return results


def market_analytics(prices: DataFrame, returns: DataFrame, metadata: DataFrame, factors: DataFrame) -> DataFrame:
    """Run the eight analyses, keep them as views by name, and report each row count."""
    return count_rows(market_analyses(prices, returns, metadata, factors))


def series_analysis(prices: DataFrame, returns: DataFrame, steps: int = 10, acf_lags: int = 10) -> DataFrame:
    """One row per symbol with clean prices: tests, ACF, model, forecast, backtest scores, smoothing.

    Each of the two series is read and sorted once.
    """
    def tests(name: str) -> list[Column]:
        stat = f"{name}_test_stat"
        return [F.col(stat), F.when(F.col(stat).isNotNull(), two_sided_normal_p(stat)).alias(f"{name}_p_value"),
                F.when(F.col(stat).isNotNull(), diagnostics.unit_root_conclusion(stat)).alias(f"{name}_conclusion")]

    models = backtest.price_models(prices, steps).withColumnRenamed("test_stat", "price_test_stat")
    both = models.join(diagnostics.return_diagnostics(returns, acf_lags).withColumnRenamed("test_stat", "return_test_stat"), "symbol", "left")
    return both.select("symbol", *tests("price"), *tests("return"), "acf", "coefficients", "forecast", "rmse", "mae", "mape", "direction_pct",
                       "n_forecasts", F.array_repeat("smoothed", steps).alias("es_forecast"), "last_price")


def forecast_summary(series: DataFrame) -> DataFrame:
    """Flat exported row per symbol with the stated export rounding."""
    return series.select(
        "symbol",
        F.col("price_conclusion").alias("price_stationary"),
        F.col("return_conclusion").alias("return_stationary"),
        F.round("rmse", 4).alias("rmse"),
        F.round("mae", 4).alias("mae"),
        F.round("direction_pct", 1).alias("direction_pct"),
        F.round("last_price", 2).alias("last_price"),
        F.round(F.element_at("forecast", -1), 2).alias("forecast_10d"),
    )


def history_with_forecast(prices: DataFrame, n: int = 60, steps: int = 30, p: int = 2, d: int = 1) -> DataFrame:
    """Each symbol's last ``n`` prices (steps ``1-n..0``) followed by ``steps`` forecast rows."""
    hist = panel.tail_per_symbol(prices, n).select(
        "symbol", F.lit("history").alias("kind"), (1 - F.col("position_from_end")).cast("bigint").alias("step"),
        "date", F.col("close_price").alias("value"))
    models = fit_models(prices, p, d).filter("is_fitted")
    fc = ar_forecast(prices, steps, p, d, models=models).select(
        "symbol", F.lit("forecast").alias("kind"), "step", F.lit(None).cast("date").alias("date"),
        F.col("forecast").alias("value"))
    return hist.unionByName(fc)


def research_report_figures(distribution: DataFrame, best_worst: DataFrame, performance: DataFrame) -> DataFrame:
    """Headline figures: regime shares, best and worst month, best sector by Sharpe ratio."""
    regimes = distribution.select(F.concat(F.lit("regime_pct:"), "vol_regime").alias("name"),
                                  F.lit(None).cast("string").alias("label"), F.col("pct").alias("value"))
    months = best_worst.select(
        F.when(F.col("kind") == "BEST", F.lit("best_month_pct")).otherwise(F.lit("worst_month_pct")).alias("name"),
        F.concat_ws(" ", "symbol", "year_month").alias("label"), F.col("monthly_return_pct").alias("value"))
    best = performance.filter(F.col("sharpe").isNotNull()).agg(
        F.min_by(F.struct("sector", "sharpe"), F.struct((-F.col("sharpe")).alias("k"), "sector")).alias("b"))
    sector = best.filter(F.col("b").isNotNull()).select(
        F.lit("best_sector_sharpe").alias("name"), F.col("b.sector").alias("label"), F.col("b.sharpe").alias("value"))
    return regimes.unionByName(months).unionByName(sector)


def dashboard_panels(sector_cumulative: DataFrame, price_forecast: DataFrame, ewma_volatility: DataFrame,
                     macro_correlation: DataFrame, asset_correlation: DataFrame, regime_share: DataFrame) -> DataFrame:
    """All points of the six dashboard panels in one long table, ready to plot.

    Every row of a source is one point: its panel, series, x (as text) and value, which may be null.
    Cumulative returns are in percent, and sectors without a name are left out.  ``list_id`` tells the
    watch lists of the correlation matrices apart and is null in all other panels.
    """
    def points(panel_name: str, df: DataFrame, series: str, x, value, list_id=F.lit(None)) -> DataFrame:
        return df.select(F.lit(panel_name).alias("panel"), list_id.cast("bigint").alias("list_id"),
                         F.col(series).alias("series"), x.cast("string").alias("x"), value.cast("double").alias("value"))

    return reduce(DataFrame.unionByName, [
        points("sector_cumulative", sector_cumulative.filter("sector IS NOT NULL"), "sector", F.col("date"),
               100 * F.col("cumulative_return")),
        points("price_forecast", price_forecast, "symbol", F.col("step"), F.col("value")),
        points("ewma_volatility", ewma_volatility, "symbol", F.col("date"), F.col("ewma_vol")),
        points("macro_correlation", macro_correlation, "symbol", F.col("factor"), F.col("correlation")),
        points("asset_correlation", asset_correlation, "symbol_a", F.col("symbol_b"), F.col("correlation"),
               F.col("list_id")),
        points("regime_share", regime_share, "vol_regime", F.lit("all"), F.col("pct")),
    ])


def watchlist_risk_report(lists: DataFrame, prices: DataFrame, returns: DataFrame) -> DataFrame:
    """One risk row per (list, member) for members with clean prices or returns.

    Risk is computed for the symbols on a list only.
    """
    listed = watch_list_members(lists).select("symbol").distinct()
    prices, returns = (df.join(listed, "symbol", "left_semi") for df in (prices, returns))
    known = prices.select("symbol").distinct().join(returns.select("symbol").distinct(), "symbol", "full_outer")
    members = watch_list_members(lists).join(known, "symbol", "left_semi")
    last = panel.last_price(prices).select("symbol", F.col("close_price").alias("last_price"))
    dd = risk.drawdown(prices).groupBy("symbol").agg(F.min("drawdown_pct").alias("max_drawdown"))
    rv = risk.rolling_volatility(returns).groupBy("symbol").agg(
        F.max_by("rolling_vol_ann", "date").alias("rolling_vol"))
    ew = smoothing.ewma_volatility(returns).groupBy("symbol").agg(F.max_by("ewma_vol", "date").alias("ewma_vol"))
    hv = risk.regime_summary(risk.vol_regime(returns)).select("symbol", "high_vol_pct")
    per_symbol = (
        known.join(last, "symbol", "left").join(dd, "symbol", "left").join(rv, "symbol", "left")
        .join(ew, "symbol", "left").join(hv, "symbol", "left")
    )
    return members.join(per_symbol, "symbol", "left").select(
        "list_id", "symbol", "last_price", "max_drawdown", "rolling_vol", "ewma_vol", "high_vol_pct")


def export_rounding(name: str, df: DataFrame) -> DataFrame:
    """Apply the digits each exported result is published with."""
    if name == "sector_performance":
        return df.select("sector", F.round("annual_return_pct", 2).alias("annual_return_pct"),
                         F.round("annual_vol_pct", 2).alias("annual_vol_pct"), F.round("sharpe", 3).alias("sharpe"),
                         F.round("total_return_pct", 2).alias("total_return_pct"), "n_days")
    if name == "macro_correlation":
        return df.select("symbol", "factor", F.round("correlation", 4).alias("correlation"), "n_pairs")
    return df


def export_results_csv(results: dict[str, DataFrame], root: str) -> DataFrame:
    """Write results as CSV folders with headers, each replacing an earlier one; report the data rows written."""
    spark = next(iter(results.values())).sparkSession
    out = None
    for name in results:
        write_csv_replace(export_rounding(name, results[name]), f"{root}/{name}", EXPORT_KEYS[name])
        c = count_csv_rows(spark, f"{root}/{name}").select(F.lit(name).alias("result_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def research_results(prices: DataFrame, returns: DataFrame, analyses: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five exported results over clean prices and returns and the market analyses of the same inputs."""
    return {
        "sector_performance": sectors.sector_performance(analyses["sector_daily_returns"]),
        "macro_correlation": correlation.macro_correlation(analyses["macro_join"]),
        "monthly_performance": analyses["monthly_performance"],
        "drawdown": analyses["drawdown"],
        "forecast_summary": forecast_summary(series_analysis(prices, returns)),
    }


def _sub(sql: str) -> str:
    """A complete DuckDB statement used as a subquery of another."""
    return f"({sql}\n)"


def _counts_sql(statements: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result_name, (SELECT count(*) FROM {_sub(sql)})::BIGINT AS row_count"
        for name, sql in statements.items())


# DuckDB statements of what the composite jobs return, built from the statements of their parts.
MARKET_ANALYTICS_SQL = _counts_sql({
    "rolling_volatility": risk.ROLLING_VOLATILITY_SQL,
    "sector_daily_returns": sectors.SECTOR_DAILY_RETURNS_SQL,
    "extreme_days": risk.EXTREME_DAYS_SQL,
    "sector_cumulative_returns": sectors.SECTOR_CUMULATIVE_RETURNS_SQL,
    "vol_regime": risk.VOL_REGIME_SQL,
    "macro_join": panel.MACRO_JOIN_SQL,
    "monthly_performance": monthly.MONTHLY_PERFORMANCE_SQL,
    "drawdown": risk.DRAWDOWN_SQL,
})

EXPORT_RESULTS_CSV_SQL = _counts_sql({
    "sector_performance": sectors.SECTOR_PERFORMANCE_SQL,
    "macro_correlation": correlation.MACRO_CORRELATION_SQL,
    "monthly_performance": monthly.MONTHLY_PERFORMANCE_SQL,
    "drawdown": risk.DRAWDOWN_SQL,
    "forecast_summary": with_clean("SELECT DISTINCT symbol FROM clean_prices"),
})

RESEARCH_REPORT_FIGURES_SQL = f"""
SELECT 'regime_pct:' || vol_regime AS name, NULL::VARCHAR AS label, pct AS value
FROM {_sub(risk.REGIME_DISTRIBUTION_SQL)}
UNION ALL
SELECT CASE WHEN kind = 'BEST' THEN 'best_month_pct' ELSE 'worst_month_pct' END,
       symbol || ' ' || year_month, monthly_return_pct
FROM {_sub(monthly.BEST_WORST_MONTH_SQL)}
UNION ALL
SELECT * FROM (SELECT 'best_sector_sharpe', sector, sharpe FROM {_sub(sectors.SECTOR_PERFORMANCE_SQL)}
               ORDER BY sharpe DESC, sector LIMIT 1)"""

WATCHLIST_RISK_REPORT_SQL = with_clean(f"""
SELECT m.list_id, m.symbol, lp.close_price AS last_price, dd.max_drawdown, rv.rolling_vol, ew.ewma_vol,
       hv.high_vol_pct
FROM members m
LEFT JOIN (SELECT symbol, close_price FROM {_sub(panel.LAST_PRICE_SQL)}) lp USING (symbol)
LEFT JOIN (SELECT symbol, min(drawdown_pct) AS max_drawdown FROM {_sub(risk.DRAWDOWN_SQL)} GROUP BY symbol) dd
  USING (symbol)
LEFT JOIN (SELECT symbol, arg_max(rolling_vol_ann, date) AS rolling_vol FROM {_sub(risk.ROLLING_VOLATILITY_SQL)}
           GROUP BY symbol) rv USING (symbol)
LEFT JOIN (SELECT symbol, arg_max(ewma_vol, date) AS ewma_vol FROM {_sub(smoothing.EWMA_VOLATILITY_SQL)}
           GROUP BY symbol) ew USING (symbol)
LEFT JOIN (SELECT symbol, high_vol_pct FROM {_sub(risk.REGIME_SUMMARY_SQL)}) hv USING (symbol)
WHERE m.symbol IN (SELECT symbol FROM clean_prices UNION SELECT symbol FROM clean_returns)""")
