"""Walk-forward backtest of the autoregression and its error scores.

Origins are ``i = floor(train_frac * n)``, then every ``horizon`` rows while
``i < n - horizon``.  The model for an origin uses only rows before it:
its moments are running sums over the expanding window, read at the row
just before the origin, so every refit of every symbol comes out of one
sorted window pass and one batched solve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.operators.autoregression import _solve_udf, forecast_expr, walk_forward_frame
from equitylens.operators.diagnostics import unit_root_statistic, unit_root_sums
from equitylens.operators.returns import by_symbol
from equitylens.operators.smoothing import exp_smoothing


def is_origin(train_frac: float, horizon: int) -> Column:
    """Whether a row of ``walk_forward_frame`` is the last one before an origin."""
    first = F.floor(F.lit(float(train_frac)) * F.col("n"))
    return (F.col("pos") >= first) & (((F.col("pos") - first) % horizon) == 0) & (F.col("pos") < F.col("n") - horizon)


def is_fitted(p: int, d: int) -> Column:
    """Whether the rows up to this one are enough for a model."""
    return (F.col("pos") - d) > (p + 5)


def walk_forward_forecasts(prices: DataFrame, train_frac: float = 0.8, horizon: int = 5,
                           p: int = 2, d: int = 1) -> DataFrame:
    """One row per scored origin and step: forecast paired with the actual price.

    Origins whose training prefix is too short to fit give no rows.
    """
    frame, origin = walk_forward_frame(prices, p, d, horizon), F.col("pos")
    origins = frame.filter(is_origin(train_frac, horizon) & is_fitted(p, d)).select(
        "symbol", origin.cast("bigint").alias("origin"), "hist", "levels", "actuals", "dates",
        _solve_udf("gram", "xty").alias("coefficients"))
    fc = forecast_expr(F.col("coefficients"), F.col("hist"), F.col("levels"), horizon, p, d)
    steps = F.arrays_zip(F.sequence(F.lit(1), F.lit(horizon)).alias("step"), F.col("dates").alias("date"),
                         F.col("actuals").alias("actual"), fc.alias("forecast"))
    return origins.select("symbol", "origin", F.inline(steps)).select(
        "symbol", "origin", F.col("step").cast("bigint").alias("step"), "date", "actual", "forecast")


def forecast_metrics(forecasts: DataFrame, symbols: DataFrame) -> DataFrame:
    """RMSE, MAE, MAPE and direction score per symbol over its (origin, step) sequence.

    ``symbols`` lists every symbol to report; those without forecasts get
    null metrics and ``n_forecasts = 0``.  The direction score compares
    consecutive pairs across block boundaries too; a single forecast
    scores 50.
    """
    w = Window.partitionBy("symbol").orderBy("origin", "step")
    err = F.col("actual") - F.col("forecast")
    agree = F.signum(F.col("actual") - F.lag("actual").over(w)) == F.signum(
        F.col("forecast") - F.lag("forecast").over(w))
    scored = forecasts.select("symbol", err.alias("e"), F.col("actual"), agree.alias("agree"))
    per = scored.groupBy("symbol").agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        (F.avg(F.abs("e") / F.greatest(F.abs("actual"), F.lit(1e-8))) * 100).alias("mape"),
        F.avg(F.col("agree").cast("double")).alias("_dir"),
        F.count(F.lit(1)).cast("bigint").alias("n_forecasts"),
    )
    per = per.withColumn("direction_pct",
                         F.when(F.col("n_forecasts") == 1, F.lit(50.0)).otherwise(F.col("_dir") * 100))
    return symbols.select("symbol").join(per, "symbol", "left").select(
        "symbol", "rmse", "mae", "mape", "direction_pct",
        F.coalesce("n_forecasts", F.lit(0)).cast("bigint").alias("n_forecasts"))


def price_models(prices: DataFrame, steps: int = 10, alpha: float = 0.3, train_frac: float = 0.8, horizon: int = 5, p: int = 2, d: int = 1) -> DataFrame:
    """One row per symbol from one pass over its prices: model, forecasts, backtest scores and unit-root statistic.

    The results are those of ``ar_fit``, ``ar_forecast``, ``forecast_metrics``, ``exp_smoothing_forecast``,
    ``last_price`` and ``unit_root_test``.  A symbol's last row stands for one more origin, so its model is
    solved together with those of the backtest.
    """
    frame = walk_forward_frame(prices, p, d, horizon).withColumn("before", F.lag("close_price").over(by_symbol()))
    is_last = F.col("pos") == F.col("n")
    fit = F.struct("pos", is_last.alias("is_last"), is_fitted(p, d).alias("is_fitted"), "gram", "xty", "hist", "levels", "actuals")
    closes = F.sort_array(F.collect_list(F.struct("date", "close_price")))["close_price"]
    # Only rows that a model is read from keep its moments: the aggregate sorts its input, and may spill it.
    rows = frame.select("symbol", "date", "close_price", "before", F.when(is_last | (is_origin(train_frac, horizon) & is_fitted(p, d)), fit).alias("fit"))
    per = rows.groupBy("symbol").agg(
        F.collect_list("fit").alias("fits"), closes.alias("closes"),
        unit_root_sums("close_price", "before").alias("sums"))
    smoothed = F.aggregate(F.slice("closes", 2, F.size("closes")), F.col("closes")[0], lambda s, x: s * (1 - alpha) + x * alpha)
    per = per.select("symbol", F.struct(unit_root_statistic("sums").alias("test_stat"), smoothed.alias("smoothed"), F.element_at("closes", -1).alias("last_price")).alias("own"), "fits")
    solved = per.select("symbol", "own", F.inline("fits")).withColumn("coefficients", _solve_udf(F.when(F.col("is_fitted"), F.col("gram")), F.when(F.col("is_fitted"), F.col("xty"))))
    ahead = forecast_expr(F.col("coefficients"), F.col("hist"), F.col("levels"), max(steps, horizon), p, d)
    solved = solved.withColumn("ahead", F.when(F.col("is_fitted"), ahead))
    block = F.struct("pos", F.arrays_zip(F.col("actuals").alias("x"), F.slice("ahead", 1, horizon).alias("f")).alias("pairs"))
    per = solved.groupBy("symbol").agg(
        F.first("own").alias("own"), F.max_by(F.struct("coefficients", F.slice("ahead", 1, steps).alias("forecast")), "pos").alias("model"),
        F.flatten(F.sort_array(F.collect_list(F.when(~F.col("is_last"), block)))["pairs"]).alias("pairs"))
    n = F.size("pairs")
    mean = lambda values, count: F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), count.cast("double"))
    errors = lambda f: F.transform("pairs", lambda r: f(F.abs(r["x"] - r["f"]), r["x"]))
    same_way = F.zip_with(F.slice("pairs", 2, n), F.slice("pairs", 1, F.greatest(n - 1, F.lit(0))), lambda now, then: (
        F.signum(now["x"] - then["x"]) == F.signum(now["f"] - then["f"])).cast("double"))
    return per.select(
        "symbol", "own.*", "model.*", F.sqrt(mean(errors(lambda e, _: e * e), n)).alias("rmse"), mean(errors(lambda e, _: e), n).alias("mae"),
        (mean(errors(lambda e, x: e / F.greatest(F.abs(x), F.lit(1e-8))), n) * 100).alias("mape"),
        F.when(n == 1, 50.0).when(n > 1, mean(same_way, n - 1) * 100).alias("direction_pct"), n.cast("bigint").alias("n_forecasts"))


def forecast_model_comparison(prices: DataFrame, alpha: float = 0.3, horizon: int = 5) -> DataFrame:
    """Score the autoregression against exponential smoothing and the last price, at the same origins.

    The two baselines forecast every step as the smoothed value and the price of the last row before the
    origin.  One row per symbol and model; ``rmse_ratio`` is the model's rmse over that of the last price.
    Errors within ``1e-9`` of the price are rounding and count as none.
    """
    known = exp_smoothing(prices, alpha).select("symbol", F.row_number().over(by_symbol()).cast("bigint").alias("origin"), "smoothed", "close_price")
    scored = walk_forward_forecasts(prices, horizon=horizon).join(known, ["symbol", "origin"])
    models = {"ar": "forecast", "exp_smoothing": "smoothed", "last_value": "close_price"}

    def scores(forecast: str) -> Column:
        gap = F.abs(F.col("actual") - F.col(forecast))
        error = F.when(gap > 1e-9 * F.abs("actual"), gap).otherwise(0.0)
        return F.struct(F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mae"), (F.avg(error / F.greatest(F.abs("actual"), F.lit(1e-8))) * 100).alias("mape"))

    per = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), *[scores(forecast).alias(model) for model, forecast in models.items()])
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.col(model).alias("s")) for model in models])
    return (prices.select("symbol").distinct().join(per, "symbol", "left").select("symbol", "n", F.col("last_value.rmse").alias("base"), F.inline(rows))
            .select("symbol", "model", "s.rmse", "s.mae", "s.mape", F.try_divide("s.rmse", F.col("base")).alias("rmse_ratio"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_forecasts")))
