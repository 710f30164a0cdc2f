"""How returns react to changes of all macro factors together."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.operators.returns import by_symbol
from equitylens.sources.ingest import FACTORS

ship_by_value(sys.modules[__name__])

#: A factor of which the others leave no larger share has no coefficient of its own.
DEPENDENT = 1e-10


def regressions(rows: pd.Series) -> pd.DataFrame:
    """Least squares for each symbol: its rows hold a return and then the factor changes."""
    def one(values: np.ndarray) -> tuple:
        table = np.array([np.asarray(v, dtype=float) for v in values])
        if len(table) <= 10 or np.ptp(table[:, 0]) == 0:
            return None, None, None
        size = np.linalg.norm(table[:, 1:], axis=0)
        table = table - table.mean(axis=0)
        q, r = np.linalg.qr(table[:, 1:] / np.where(size > 0, size, 1))
        if np.min(np.abs(np.diag(r))) <= DEPENDENT:
            return None, None, None
        inverse = np.linalg.inv(r)
        beta = inverse @ (q.T @ table[:, 0])
        errors = table[:, 0] - table[:, 1:] / size @ beta
        sse, free = errors @ errors, len(table) - table.shape[1]
        deviation = np.sqrt(sse / free * np.sum(inverse ** 2, axis=1))
        return (beta / size).tolist(), (beta / deviation).tolist() if sse > 0 else None, 1 - sse / (table[:, 0] @ table[:, 0])

    return pd.DataFrame([one(v) for v in rows], columns=["beta", "t_stat", "r_squared"]).astype({"r_squared": "float64"})


def macro_factor_model(joined: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the changes of all factors since its row before.

    ``joined`` has each return with factor levels (see ``panel.macro_join_as_of``).  One row per symbol and
    factor: the coefficient, its t-value and the model's share of explained variance; all null for ten
    or fewer usable days, constant returns, or factors that do not move independently.
    """
    w = by_symbol()
    rows = joined.select("symbol", F.array("log_return", *[F.col(f) - F.lag(f).over(w) for f in FACTORS]).alias("_row"))
    usable = F.when(F.size(F.array_compact("_row")) == len(FACTORS) + 1, F.col("_row"))
    regress = F.pandas_udf(regressions, "beta array<double>, t_stat array<double>, r_squared double")
    fits = rows.groupBy("symbol").agg(F.collect_list(usable).alias("_rows")).select("symbol", F.size("_rows").cast("bigint").alias("n_obs"), regress("_rows").alias("_m"))
    names = F.array(*map(F.lit, FACTORS))
    return fits.select("symbol", "n_obs", "_m", F.posexplode(names).alias("_k", "factor")).select(
        "symbol", "factor", "n_obs", F.get("_m.beta", F.col("_k")).alias("beta"), F.get("_m.t_stat", F.col("_k")).alias("t_stat"), F.col("_m.r_squared").alias("r_squared"))
