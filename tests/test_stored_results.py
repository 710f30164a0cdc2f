"""What jobs leave behind: stored tables, exported files, named views and sorted output."""

import os

import pytest
from pyspark.sql import functions as F

from equitylens.operators import correlation, panel
from equitylens.plans import jobs, research
from equitylens.sources import ingest, tables
from equitylens.sources.storage import job_dir


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def views(spark):
    return {t.name for t in spark.catalog.listTables() if t.isTemporary}


def test_results_are_views_by_name(spark, base):
    counts = {r.result_name: r.row_count for r in jobs.market_analytics(spark, base).collect()}
    assert set(counts) == set(research.MARKET_ANALYSES) and all(spark.table(name).count() == n for name, n in counts.items())
    assert rows_of(spark.table("drawdown")) == rows_of(jobs.drawdown(spark, base))
    for name in counts:
        spark.catalog.dropTempView(name)


def test_research_run_stores_every_analysis(spark, base):
    """All eight analyses are stored, and a view that the user had keeps its content."""
    spark.range(3).createOrReplaceTempView("drawdown")
    before = views(spark)
    jobs.research_run(spark, base).collect()
    assert views(spark) == before and spark.table("drawdown").count() == 3
    spark.catalog.dropTempView("drawdown")
    root = job_dir(spark, "research_run")
    for name in research.MARKET_ANALYSES:
        assert spark.read.parquet(f"{root}/analyses/{name}").count() == getattr(jobs, name)(spark, base).count() > 0


def test_exported_files_hold_the_results(spark, base):
    jobs.export_results_csv(spark, base).collect()
    for name in research.EXPORTED_RESULTS:
        want = research.export_rounding(name, getattr(jobs, name)(spark, base))
        got = spark.read.schema(want.schema).option("header", True).csv(f"{job_dir(spark, 'results')}/{name}")
        keys = list(research.EXPORT_KEYS[name])
        joined = got.alias("g").join(want.alias("w"), keys, "full_outer")
        differs = [F.when(F.col(f"g.{c}").cast("double").isNotNull(), F.abs(F.col(f"g.{c}").cast("double") - F.col(f"w.{c}").cast("double")) > 1e-9).otherwise(~F.col(f"g.{c}").cast("string").eqNullSafe(F.col(f"w.{c}").cast("string")))
                   for c, kind in want.dtypes if c not in keys and kind != "string"]
        assert got.count() == want.count() == joined.count()
        assert all(joined.filter(F.coalesce(d, F.lit(True))).isEmpty() for d in differs), name


def test_tables_are_replaced(spark, tmp_path, base):
    """A second run over other data leaves nothing of the first one."""
    clean, _ = tables.ingest_all(spark, base)
    tables.write_market_tables(clean, str(tmp_path))
    fewer = {name: df.limit(3) if name == "prices" else df for name, df in clean.items()}
    _, counts = tables.write_market_tables(fewer, str(tmp_path))
    assert {r.table_name: r.row_count for r in counts.collect()}["prices"] == 3
    stored = tables.read_market_tables(spark, str(tmp_path))
    assert stored["prices"].count() == 3 and rows_of(stored["factors"]) == rows_of(clean["factors"])


def test_negative_volumes_are_quarantined(spark):
    rows = [("2022-01-03", "A", 5), ("2022-01-03", "A", 5), ("2022-01-04", "A", -1), ("2022-01-05", "A", None), ("2022-01-06", "A", 0)]
    raw = spark.createDataFrame(rows, "date string, symbol string, volume long").withColumn("date", F.to_date("date"))
    clean, bad = ingest.ingest_volume(raw)
    assert {r.date.day: r.volume for r in clean.collect()} == {3: 5, 5: None, 6: 0}
    assert [(r.date.day, r.volume, r.reason) for r in bad.collect()] == [(4, -1, "negative_volume")]


def test_output_is_in_order(spark, base):
    rows = [(r.symbol, r.date) for r in jobs.ordered_output(spark, base).collect()]
    unordered = [(r.symbol, r.date) for r in jobs.ingest_returns(spark, base).orderBy(F.xxhash64("date", "symbol")).collect()]
    assert rows == sorted(unordered) != unordered


def test_only_listed_pairs_are_correlated(spark):
    """Two lists that share one member: no pair across them, and every pair within, even without a common date."""
    days = [f"2022-01-{d:02d}" for d in range(3, 9)]
    returns = [(d, s, 0.01 * i * (k + 1) - 0.02 * (i % 2)) for i, d in enumerate(days) for k, s in enumerate("ABC")] + [("2022-02-01", "D", 0.1)]
    returns = spark.createDataFrame(returns, "date string, symbol string, log_return double").withColumn("date", F.to_date("date"))
    members = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (2, "C"), (2, "D"), (2, "unknown")], "list_id long, symbol string")
    for size in (1, 256):
        stats = correlation.pairwise_return_stats(returns, members.filter("symbol <> 'unknown'"), block_size=size)
        pairs = {(r.list_id, r.symbol_a, r.symbol_b): r.n for r in stats.collect()}
        assert len(pairs) == 4 + 9 and pairs[2, "B", "D"] == 0 and pairs[2, "D", "D"] == 1 and pairs[1, "A", "B"] == 6
        found = {(r.list_id, r.symbol_a, r.symbol_b): r for r in correlation.cross_asset_correlation(members, returns, block_size=size).collect()}
        assert found.keys() == pairs.keys() and found[2, "B", "D"].correlation is None and found[1, "A", "A"].correlation == 1.0


def test_pairs_are_final_where_they_are_computed(spark):
    """What is shuffled before the matrix products are series; behind them nothing is, as pairs grow with the square of a list."""
    returns = spark.createDataFrame([("2022-01-03", "A", 0.1)], "date string, symbol string, log_return double").withColumn("date", F.to_date("date"))
    members = spark.createDataFrame([(1, "A")], "list_id long, symbol string")
    plan = correlation.cross_asset_correlation(members, returns)._jdf.queryExecution().sparkPlan().toString()
    top = plan[:plan.index("FlatMapGroupsInArrow")]
    assert "Aggregate" not in top and "Join" not in top and "Window" not in top


def test_wide_rows_are_not_shuffled(spark):
    long = spark.createDataFrame([("2022-01-03", "A", 1.0), ("2022-01-03", "B", 2.0)], "date string, symbol string, v double")
    wide = panel.pivot_panel(long, "v", ["A", "B"])
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(date") == plan.count("Exchange ") == 1
    assert [tuple(r) for r in wide.collect()] == [("2022-01-03", 1.0, 2.0)]
