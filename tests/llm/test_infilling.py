"""Fill-in-the-middle against slices of the list of lines, and the texts given back."""

import hashlib
import random
import re

from equitylens.llm import infilling


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, d = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    spm = d % 100 < 50
    return doc_id, len(lines), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_all_documents(spark, data_root):
    base, sha = f"{data_root}/odd", lambda t: hashlib.sha256(t.encode()).hexdigest()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    want = [(*expected(*d)[:5], sha(expected(*d)[5]), sha(d.text or "")) for d in docs]
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, infilling.infilling_report(spark, base).collect()), key=order) == sorted(want, key=order)


def test_odd_texts(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\r\nb c\x0bd", "é😀\n" * 50, "x<", "<P\n>", "has <S> inside", "line\n" * 30000, "y" * 300000, "<\n<P\nP>\n" * 9]
    rows = [(i, t, "x") for i, t in enumerate(texts * 5)]
    docs = spark.createDataFrame(rows + [(0, "same id\nother text\n", "x")], "doc_id long, text string, key string")
    made = infilling.fill_in_middle(docs)
    assert sorted(map(str, map(tuple, made.collect()))) == sorted(str(expected(r.doc_id, r.text)) for r in docs.collect())
    back = made.select("doc_id", infilling.restored(made["output"], made["form"]).alias("text")).collect()
    assert sorted(map(tuple, back)) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(docs, percent=0).collect()} == {"plain"}


def test_skip_list_finds_every_unit():
    rng = random.Random(5)
    for n in (0, 1, 7, 8, 9, 64, 65, 1000):
        lengths = [rng.randrange(4) for _ in range(n)]
        places = infilling.SkipList(lengths)
        assert [places.find(k) for k in range(n + 1)] == [sum(lengths[:k]) for k in range(n + 1)]
