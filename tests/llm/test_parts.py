"""Hashes are dealt into as many parts as the corpus needs, without a setting and without a change of results."""

import pytest
from pyspark.sql import functions as F

from equitylens.llm import near_copies, parts, passages


@pytest.mark.parametrize("search", [near_copies.find_near_copies, passages.remove_repeated_passages])
def test_results_do_not_depend_on_parts(spark, data_root, monkeypatch, search):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = lambda: sorted(tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in search(docs).collect())
    usual = rows()
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    assert parts.parts_for(docs) > 8 and rows() == usual


def test_parts_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1000)
    docs = spark.range(50).select(F.lit("x" * 1000).alias("text"))
    assert [parts.parts_for(d) for d in (docs, docs.union(docs), docs.limit(0))] == [50, 100, 8]
    postings = spark.range(400).select((F.col("id") % 100).cast("int").alias("part"))
    sizes = parts.by_part(postings, 100).count().groupBy(F.spark_partition_id()).agg(F.sum("count")).collect()
    assert len(sizes) > 50 and max(r[1] for r in sizes) <= 24
