"""Helpers comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("stock_prices", "stock_returns", "stock_volume", "stock_metadata", "watch_lists", "macro_indicators", "stock_splits",
          "trading_calendar")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "hour") and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalise(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10]
        return sa[:26] == sb[:26]
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, keys: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets, floats within tolerance."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if keys:
        g = {tuple(_norm_value(v) for v in r): r for r in got[keys].itertuples(index=False, name=None)}
        got_rows = {tuple(_norm_value(v) for v in k): tuple(_norm_value(v) for v in row)
                    for k, row in zip(got[keys].itertuples(index=False, name=None),
                                      got[cols].itertuples(index=False, name=None))}
        want_rows = {tuple(_norm_value(v) for v in k): tuple(_norm_value(v) for v in row)
                     for k, row in zip(want[keys].itertuples(index=False, name=None),
                                       want[cols].itertuples(index=False, name=None))}
        assert len(g) == len(got_rows)
        assert got_rows.keys() == want_rows.keys(), "key sets differ"
        bad = [k for k in got_rows if not _close(got_rows[k], want_rows[k], rel, abs_)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[0]}: {got_rows[bad[0]]} vs {want_rows[bad[0]]}"
    else:
        a, b = normalise(got, cols), normalise(want, cols)
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[0]}"
    return got
