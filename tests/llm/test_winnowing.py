"""Winnowing against a plain loop, its match guarantee, and the order of the edits."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from equitylens.llm import winnowing


def edited(docs):
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    for k, (i, text) in enumerate(docs):
        cut = len(text) // 3
        yield i, len(text), text[:len(text) - cut] + docs[(k + 1) % len(docs)][1][:cut]


def check(docs, rows):
    want = sorted((i, n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in edited(docs))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want


def test_entries_and_match_guarantee(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))) for _ in range(60)] + ["", None, "A  b"]
    grams = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))), lambda at: F.shiftrightunsigned(F.xxhash64(F.slice(words, at, 5)), 32))
    rows = grams.select("text", hashed.alias("all"), F.transform(winnowing.fingerprint(F.col("text")), lambda e: F.struct(
        F.shiftrightunsigned(e, 31).alias("h"), winnowing.place(e).alias("at"))).alias("got")).collect()
    for r in rows:
        want = []
        for at in range(max(1, len(r["all"]) - 7)):
            part = list(enumerate(r["all"]))[at:at + 8]
            least = min(h for _, h in part)
            want.append((least, max(k for k, h in part if h == least)))
        want = list(dict.fromkeys(want)) if (r.text or "").strip() else []
        assert [(e.h, e.at) for e in r.got] == want
    passage = " ".join(f"p{k}" for k in range(12))  # window + gram - 1 words
    pairs = spark.createDataFrame([(f"{texts[k]} {passage} x", f"y{k} {passage.upper()} {texts[k + 1]}") for k in range(40)], "a string, b string")
    near = winnowing.likeness(*[winnowing.hashes_of(winnowing.fingerprint(F.col(c))) for c in "ab"])
    assert pairs.filter(near > 0).count() == 40


def test_texts_without_blanks_survive_insertions(spark):
    rng = random.Random(7)
    # Made-up texts: random Chinese characters.
    one, other = ("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(3000)) for _ in range(2))
    pairs = [(one, "新" + one), (one, one[:1500] + "新" + one[1500:]), (one, other[:1001] + one[1000:1019] + other[1020:]), (one, other)]
    near = winnowing.likeness(*[winnowing.hashes_of(winnowing.fingerprint(F.col(c))) for c in "ab"])
    start, middle, passage, none = (r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(near).collect())
    assert start > 0.95 and middle > 0.95 and passage > 0 and none == 0


@pytest.mark.parametrize("at_once", [100_000, 3])
def test_order_over_sparse_ids_and_odd_texts(spark, monkeypatch, at_once):
    monkeypatch.setattr(winnowing, "ORDERED_AT_ONCE", at_once)
    rng = random.Random(at_once)
    texts = [None, "", "é😀 a", "x" * 5000, "the word " * 2000, "A b"] + [" ".join(rng.choice(["ab", "cé", "d"]) for _ in range(rng.randint(1, 90))) for _ in range(30)]
    docs = [(rng.choice([1, 1 << 12, 1 << 40]) * rng.randint(-500, 500) * 64 + k, t) for k, t in enumerate(texts)]
    given = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, block string")
    check(docs, winnowing.compare_with_edits(given).collect())
    one = winnowing.compare_with_edits(given.limit(1)).collect()
    assert len(one) == 1 and one[0].near_next == 1 and winnowing.compare_with_edits(given.limit(0)).count() == 0


def test_sample_documents(spark, data_root):
    base = f"{data_root}/odd"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    rows = winnowing.fingerprint_report(spark, base).collect()
    check(docs.items(), rows)
    seen = {}
    assert all(seen.setdefault(docs[r.doc_id] or "", r.fingerprint) == r.fingerprint for r in rows)
    long = [r for r in rows if r.n_chars > 1000]
    assert sum(r.near_edited for r in long) / len(long) > 0.45 and sum(r.near_next for r in long) / len(long) < 0.1
