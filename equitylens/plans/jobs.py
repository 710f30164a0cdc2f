"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads the raw tables it needs, applies the ingest rules, runs its
operators and returns the result DataFrame (lazily, except where the job
is defined by what it writes).  Jobs that write put their output under
the session's shared checkpoint directory (see ``sources.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.operators import (adjusted, arima, autoregression, backtest, correlation, diagnostics, events,
                                  factor_model, momentum, monthly, order_selection, panel, quality, returns as rets,
                                  risk, sectors, smoothing, tail_risk, trading)
from equitylens.plans import research
from equitylens.sources import csv_io, ingest, tables
from equitylens.sources.ingest import with_clean
from equitylens.sources.storage import job_dir


def _prices(spark, base):
    return ingest.clean_prices(spark, base)


def _returns(spark, base):
    return ingest.clean_returns(spark, base)


def _metadata(spark, base):
    return ingest.clean_metadata(spark, base)


def _factors(spark, base):
    return ingest.clean_factors(spark, base)


def _lists(spark, base):
    return ingest.read_raw(spark, base, "watch_lists")


def _members(spark, base):
    return ingest.watch_list_members(_lists(spark, base))


def _daily(spark, base):
    return sectors.sector_daily_returns(sectors.attach_sector(_returns(spark, base), _metadata(spark, base)))


# Ingest and storage ----------------------------------------------------------------------------------------

def _store_clean(spark: SparkSession, name: str, clean: DataFrame, keys: tuple[str, ...],
                 quarantine: DataFrame | None = None) -> DataFrame:
    root = job_dir(spark, name)
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return tables.write_table_replace(clean, f"{root}/clean", keys)


def ingest_prices(spark: SparkSession, base: str) -> DataFrame:
    clean, bad = ingest.ingest_prices(ingest.read_raw(spark, base, "stock_prices"))
    return _store_clean(spark, "ingest_prices", clean, ("symbol", "date"), bad)


def ingest_returns(spark: SparkSession, base: str) -> DataFrame:
    return _store_clean(spark, "ingest_returns", _returns(spark, base), ("symbol", "date"))


def ingest_volume(spark: SparkSession, base: str) -> DataFrame:
    clean, bad = ingest.ingest_volume(ingest.read_raw(spark, base, "stock_volume"))
    return _store_clean(spark, "ingest_volume", clean, ("symbol", "date"), bad)


def ingest_metadata(spark: SparkSession, base: str) -> DataFrame:
    return _store_clean(spark, "ingest_metadata", _metadata(spark, base), ("symbol",))


def ingest_macro(spark: SparkSession, base: str) -> DataFrame:
    return _store_clean(spark, "ingest_macro", _factors(spark, base), ("date",))


def write_market_tables(spark: SparkSession, base: str) -> DataFrame:
    clean, _ = tables.ingest_all(spark, base)
    _, counts = tables.write_market_tables(clean, job_dir(spark, "market_tables"))
    return counts


def scan_market_tables(spark: SparkSession, base: str) -> DataFrame:
    return tables.scan_market_tables(_prices(spark, base), _returns(spark, base),
                                     ingest.clean_volume(spark, base), _metadata(spark, base))


def _symbols_of(df: DataFrame) -> list[str]:
    # The distinct symbol names become the wide panel's columns, i.e. its schema.
    return [r[0] for r in df.select("symbol").distinct().orderBy("symbol").collect()]


def pivot_panel(spark: SparkSession, base: str) -> DataFrame:
    prices = _prices(spark, base)
    return panel.pivot_panel(prices, "close_price", _symbols_of(prices))


def export_panel_csv(spark: SparkSession, base: str) -> DataFrame:
    prices, returns = _prices(spark, base), _returns(spark, base)
    factors = _factors(spark, base)
    panels = {
        "prices": panel.pivot_panel(prices, "close_price", _symbols_of(prices)),
        "returns": panel.pivot_panel(returns, "log_return", _symbols_of(returns)),
        "factors": factors.select("date", *ingest.FACTORS),
    }
    return csv_io.export_panel_csv(panels, job_dir(spark, "panels"))


def unpivot_panel(spark: SparkSession, base: str, list_id: int | None = None) -> DataFrame:
    """Round trip of one watch list's price panel (the smallest list id by default)."""
    members = _members(spark, base)
    if list_id is None:
        list_id = members.agg(F.min("list_id")).first()[0]
    prices = _prices(spark, base).join(members.filter(F.col("list_id") == list_id).select("symbol"),
                                       "symbol", "left_semi")
    wide = panel.pivot_panel(prices, "close_price", _symbols_of(prices))
    return panel.unpivot_panel(wide, "close_price")


# The round trip gives back the clean prices of the list's members (DuckDB statement).
UNPIVOT_PANEL_SQL = with_clean("""
SELECT date, symbol, close_price FROM clean_prices
WHERE symbol IN (SELECT symbol FROM members WHERE list_id = (SELECT min(list_id) FROM members))""")


# Returns, risk and sectors --------------------------------------------------------------------------------

def log_returns(spark: SparkSession, base: str) -> DataFrame:
    return rets.log_returns(_prices(spark, base))


def difference(spark: SparkSession, base: str) -> DataFrame:
    return rets.difference(_prices(spark, base))


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return rets.lag_features(rets.difference(_prices(spark, base)))


def returns_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return rets.returns_reconciliation(_returns(spark, base), rets.log_returns(_prices(spark, base)))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return risk.rolling_volatility(_returns(spark, base))


def drawdown(spark: SparkSession, base: str) -> DataFrame:
    return risk.drawdown(_prices(spark, base))


def vol_regime(spark: SparkSession, base: str) -> DataFrame:
    return risk.vol_regime(_returns(spark, base))


def abs_return_stats(spark: SparkSession, base: str) -> DataFrame:
    return risk.abs_return_stats(_returns(spark, base))


def regime_summary(spark: SparkSession, base: str) -> DataFrame:
    return risk.regime_summary(risk.vol_regime(_returns(spark, base)))


def regime_distribution(spark: SparkSession, base: str) -> DataFrame:
    return risk.regime_distribution(risk.vol_regime(_returns(spark, base)))


def extreme_day_ranks(spark: SparkSession, base: str) -> DataFrame:
    return risk.extreme_day_ranks(_returns(spark, base))


def extreme_days(spark: SparkSession, base: str) -> DataFrame:
    return risk.extreme_days(_returns(spark, base))


def attach_sector(spark: SparkSession, base: str) -> DataFrame:
    return sectors.attach_sector(_returns(spark, base), _metadata(spark, base))


def sector_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    return _daily(spark, base)


def sector_cumulative_returns(spark: SparkSession, base: str) -> DataFrame:
    return sectors.sector_cumulative_returns(_daily(spark, base))


def sector_performance(spark: SparkSession, base: str) -> DataFrame:
    return sectors.sector_performance(_daily(spark, base))


def sector_macro_correlation(spark: SparkSession, base: str) -> DataFrame:
    return sectors.sector_macro_correlation(_daily(spark, base), _factors(spark, base))


def return_rollup(spark: SparkSession, base: str) -> DataFrame:
    return sectors.return_rollup(attach_sector(spark, base))


def split_event_study(spark: SparkSession, base: str) -> DataFrame:
    return events.split_event_study(_returns(spark, base), ingest.clean_splits(spark, base),
                                    ingest.read_raw(spark, base, "trading_calendar"))


def value_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Store one quantile sketch per symbol and month, and read all periods off the stored sketches."""
    stored = tables.write_table_replace(tail_risk.month_sketches(_returns(spark, base)), job_dir(spark, "return_sketches"), ("symbol",))
    return tail_risk.value_at_risk(stored)


def volatility_backtest(spark: SparkSession, base: str) -> DataFrame:
    return tail_risk.volatility_backtest(_returns(spark, base))


def momentum_backtest(spark: SparkSession, base: str) -> DataFrame:
    return momentum.momentum_backtest(split_adjusted_prices(spark, base))


def price_history_as_known(spark: SparkSession, base: str) -> DataFrame:
    return ingest.price_history(ingest.read_raw(spark, base, "stock_prices"))


def monthly_performance(spark: SparkSession, base: str) -> DataFrame:
    return monthly.monthly_performance(_returns(spark, base))


def best_worst_month(spark: SparkSession, base: str) -> DataFrame:
    return monthly.best_worst_month(monthly.monthly_performance(_returns(spark, base)))


def price_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.price_quality_report(ingest.read_raw(spark, base, "stock_prices"), _metadata(spark, base))


# Panel, membership and alignment ---------------------------------------------------------------------------

def select_symbols(spark: SparkSession, base: str) -> DataFrame:
    return panel.select_symbols(_members(spark, base), _returns(spark, base))


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    return panel.drop_missing(_members(spark, base), _returns(spark, base))


def tail_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    return panel.tail_per_symbol(_prices(spark, base))


def last_price(spark: SparkSession, base: str) -> DataFrame:
    return panel.last_price(_prices(spark, base))


def panel_profile(spark: SparkSession, base: str) -> DataFrame:
    return panel.panel_profile(_prices(spark, base))


def approx_panel_profile(spark: SparkSession, base: str) -> DataFrame:
    return panel.approx_panel_profile(ingest.read_raw(spark, base, "stock_prices"))


def common_dates(spark: SparkSession, base: str) -> DataFrame:
    return panel.common_dates(_returns(spark, base), _factors(spark, base))


def align_dates(spark: SparkSession, base: str) -> DataFrame:
    return panel.align_dates(_returns(spark, base), _factors(spark, base))


def macro_join(spark: SparkSession, base: str) -> DataFrame:
    return panel.macro_join(_returns(spark, base), _factors(spark, base))


def macro_join_as_of(spark: SparkSession, base: str) -> DataFrame:
    return panel.macro_join_as_of(_returns(spark, base), _factors(spark, base))


def macro_factor_model(spark: SparkSession, base: str) -> DataFrame:
    return factor_model.macro_factor_model(macro_join_as_of(spark, base))


def macro_correlation(spark: SparkSession, base: str) -> DataFrame:
    return correlation.macro_correlation(panel.macro_join(_returns(spark, base), _factors(spark, base)))


def cross_asset_correlation(spark: SparkSession, base: str) -> DataFrame:
    return correlation.cross_asset_correlation(_members(spark, base), _returns(spark, base))


def ordered_output(spark: SparkSession, base: str) -> DataFrame:
    return panel.ordered_output(_returns(spark, base), ["symbol", "date"])


# Time-series models ----------------------------------------------------------------------------------------

def unit_root_test(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.unit_root_tests(_prices(spark, base), _returns(spark, base))


def acf(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.acf(_returns(spark, base))


def pacf(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.pacf(_returns(spark, base))


def split_adjusted_prices(spark: SparkSession, base: str) -> DataFrame:
    return adjusted.split_adjusted_prices(_prices(spark, base), ingest.clean_splits(spark, base))


def drawdown_episodes(spark: SparkSession, base: str) -> DataFrame:
    return adjusted.drawdown_episodes(split_adjusted_prices(spark, base))


def trading_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    return trading.trading_day_coverage(_prices(spark, base), ingest.read_raw(spark, base, "trading_calendar"))


def monthly_liquidity(spark: SparkSession, base: str) -> DataFrame:
    return trading.monthly_liquidity(ingest.clean_volume(spark, base), _prices(spark, base), _returns(spark, base))


def ar_fit(spark: SparkSession, base: str) -> DataFrame:
    return autoregression.ar_fit(_prices(spark, base))


def ar_residuals(spark: SparkSession, base: str) -> DataFrame:
    return autoregression.ar_residuals(_prices(spark, base))


def ar_information_criteria(spark: SparkSession, base: str) -> DataFrame:
    return autoregression.ar_information_criteria(autoregression.ar_residuals(_prices(spark, base)))


def ar_forecast(spark: SparkSession, base: str) -> DataFrame:
    return autoregression.ar_forecast(_prices(spark, base))


def walk_forward_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return backtest.walk_forward_forecasts(_prices(spark, base))


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    prices = _prices(spark, base)
    return backtest.forecast_metrics(backtest.walk_forward_forecasts(prices), prices.select("symbol").distinct())


def ar_order_selection(spark: SparkSession, base: str) -> DataFrame:
    return order_selection.ar_order_selection(split_adjusted_prices(spark, base))


def augmented_unit_root_test(spark: SparkSession, base: str) -> DataFrame:
    return order_selection.augmented_unit_root_tests(split_adjusted_prices(spark, base), _returns(spark, base))


def arima_fit(spark: SparkSession, base: str) -> DataFrame:
    return arima.arima_fit(split_adjusted_prices(spark, base))


def forecast_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return backtest.forecast_model_comparison(
        split_adjusted_prices(spark, base).select("date", "symbol", F.col("adjusted_close").alias("close_price")))


def exp_smoothing(spark: SparkSession, base: str) -> DataFrame:
    return smoothing.exp_smoothing(_prices(spark, base))


def exp_smoothing_forecast(spark: SparkSession, base: str) -> DataFrame:
    return smoothing.exp_smoothing_forecast(smoothing.exp_smoothing(_prices(spark, base)))


def ewma_volatility(spark: SparkSession, base: str) -> DataFrame:
    return smoothing.ewma_volatility(_returns(spark, base))


def ewma_volatility_tail(spark: SparkSession, base: str) -> DataFrame:
    """The latest 500 EWMA volatilities of each symbol, for charts."""
    return panel.tail_per_symbol(ewma_volatility(spark, base), 500, "ewma_vol")


def sector_regime_distribution(spark: SparkSession, base: str) -> DataFrame:
    return sectors.sector_regime_distribution(vol_regime(spark, base), _metadata(spark, base))


# Composite research jobs -------------------------------------------------------------------------------------

def market_analytics(spark: SparkSession, base: str) -> DataFrame:
    return research.market_analytics(_prices(spark, base), _returns(spark, base), _metadata(spark, base),
                                     _factors(spark, base))


def series_analysis(spark: SparkSession, base: str) -> DataFrame:
    return research.series_analysis(_prices(spark, base), _returns(spark, base))


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    return research.forecast_summary(research.series_analysis(_prices(spark, base), _returns(spark, base)))


def history_with_forecast(spark: SparkSession, base: str) -> DataFrame:
    return research.history_with_forecast(_prices(spark, base))


def research_report_figures(spark: SparkSession, base: str) -> DataFrame:
    returns = _returns(spark, base)
    return research.research_report_figures(
        risk.regime_distribution(risk.vol_regime(returns)),
        monthly.best_worst_month(monthly.monthly_performance(returns)),
        sectors.sector_performance(_daily(spark, base)))


def dashboard_panels(spark: SparkSession, base: str) -> DataFrame:
    """The points behind the research dashboard's six panels."""
    return research.dashboard_panels(
        sector_cumulative=sector_cumulative_returns(spark, base), price_forecast=history_with_forecast(spark, base),
        ewma_volatility=ewma_volatility_tail(spark, base), macro_correlation=macro_correlation(spark, base),
        asset_correlation=cross_asset_correlation(spark, base), regime_share=regime_distribution(spark, base))


def watchlist_risk_report(spark: SparkSession, base: str) -> DataFrame:
    return research.watchlist_risk_report(_lists(spark, base), _prices(spark, base), _returns(spark, base))


def export_results_csv(spark: SparkSession, base: str, names: tuple[str, ...] = research.EXPORTED_RESULTS) -> DataFrame:
    """Export the five results, or those named; clean inputs are ingested once and shared by the writes.

    The returned counts are read from the written files, so the inputs are
    released as soon as the writes are done.
    """
    inputs = [df.persist() for df in (_prices(spark, base), _returns(spark, base), _metadata(spark, base),
                                      _factors(spark, base))]
    try:
        results = research.research_results(*inputs[:2], research.market_analyses(*inputs, register=False))
        return research.export_results_csv({name: results[name] for name in names}, job_dir(spark, "results"))
    finally:
        for df in inputs:
            df.unpersist()


def read_results_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the forecast summary of these tables and read its files back."""
    export_results_csv(spark, base, ("forecast_summary",))
    return csv_io.read_csv(spark, f"{job_dir(spark, 'results')}/forecast_summary", csv_io.FORECAST_SUMMARY_SCHEMA)


def research_run(spark: SparkSession, base: str) -> DataFrame:
    """Ingest and store the clean tables, run and store every analysis once over them, export five results."""
    root = job_dir(spark, "research_run")
    clean, quarantine = tables.ingest_all(spark, base)
    for name, bad in quarantine.items():
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    stored, _ = tables.write_market_tables(clean, f"{root}/tables")
    analyses = research.market_analyses(stored["prices"], stored["returns"], stored["metadata"], stored["factors"], register=False)
    analyses = {name: tables.write_table_replace(df, f"{root}/analyses/{name}") for name, df in analyses.items()}
    return research.export_results_csv(research.research_results(stored["prices"], stored["returns"], analyses), f"{root}/results")
