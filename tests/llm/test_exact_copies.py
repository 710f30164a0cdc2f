"""Exact copies against grouping by text in plain Python."""

import hashlib
import string

from pyspark.sql import functions as F

from equitylens.llm import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def check(docs, rows):
    groups = {}
    for i, text in docs:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, rows)) == want


def test_equals_grouping_by_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").distinct()
    check([tuple(r) for r in docs.collect()], exact_copies.find_exact_copies(docs).collect())


def test_odd_texts(spark):
    long = "ÀB éS " * 20000
    texts = [None, "", " ", "É", "é", "İI", "iI", "a\nB", "A\nb", long, long.lower(), long + "x", "x" * 9000, "X" * 9000, "😀A", "😀a", "A" * 511 + "e b", "\x00\x7f\x80Z"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, recipe string")
    check([(r.doc_id, r.text) for r in docs.collect()], exact_copies.find_exact_copies(docs).collect())
    assert exact_copies.find_exact_copies(docs.limit(0)).count() == 0


def test_colliding_identifiers_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a" * 600 + "e b"), (2, "c" * 600 + "e d"), (3, "C" * 600 + "e d")], "doc_id long, text string")
    weak = lambda seed: (lambda chunk: F.length(chunk)) if seed == 0 else exact_copies.chunk_id(seed)
    rows = exact_copies.find_exact_copies(docs, weak).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {1: 1, 2: 3, 3: 3}
