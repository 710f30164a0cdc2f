"""Passage removal against a dictionary of all windows, on made-up word lists."""

import random
import re

import pytest

from equitylens.llm.passages import remove_repeated_passages, repeated_passage_report

SPACE = r"[^\x20\x09-\x0D]+"


def expected(docs, window):
    words = {i: re.findall(SPACE, text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - window + 1) if first[tuple(w[at:at + window])] < i for k in range(window)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("window", [2, 7, 50])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(window - 1, 3 * window))] for _ in range(6)]
    docs = []
    for i in range(80):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [f"w{rng.randint(0, 10 ** 6)}é" for _ in range(rng.randint(1, 60))]
        docs.append((i * 7, "".join(w + rng.choice([" ", "\n", " \t", "  "]) for w in words)))
    docs += [(1000, None), (1001, ""), (1002, " \n "), (1003, "x" * 5000), (1004, docs[3][1]), (1005, "the " * 3000)]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), window).collect()
    want = expected(docs, window)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_removed, re.findall(SPACE, r.text or "")) == want[r.doc_id]
        assert (r.text is None) == (r.doc_id == 1000)


def test_odd_rows(spark):
    schema = "doc_id long, text string, found string, part int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "x", 1), (4, text, None, 2), (4, text, None, 2), (9, text, "y", None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (9, 60)]


def test_report_covers_all_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    report = repeated_passage_report(spark, base)
    assert report.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert report.count() == spark.read.parquet(f"{base}/documents.parquet").count()
