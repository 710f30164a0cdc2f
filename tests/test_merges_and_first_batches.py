"""Price merges, feeds that start without usable rows, and normal tail probabilities; all rows are made up."""

import math
from datetime import date, datetime

import pytest

from equitylens.functions.columns import two_sided_normal_p
from equitylens.sources.ingest import ingest_prices

DAY = date(2023, 3, 1)


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_normal_tail(spark):
    got = spark.createDataFrame([(k / 8,) for k in range(-72, 73)], "z double").select("z", two_sided_normal_p("z").alias("p")).collect()
    assert all(r.p == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-12) for r in got)
