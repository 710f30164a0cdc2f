"""Packing: every token placed once, ids as the tokenizer gives them, and few sequences."""

import math
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from equitylens.llm import packing


def check(docs, rows, file, capacity=1024):
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(file), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in docs:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for k, r in enumerate(sorted(by_doc.pop(doc_id), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == capacity)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids) and (k == 0 or at > capacity)
    assert not by_doc
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= capacity
    return len(by_sequence), math.ceil(sum(r.length for r in rows) / capacity)


def test_all_documents(spark, data_root, tokenizer_dir):
    base = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check(docs, packing.packed_documents(spark, base).collect(), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert used <= 1.01 * least + 1


def test_odd_texts(spark, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", "a   b \n c ", "\n\n x", "x" * 20000, "word " * 3000, "don't  stop<|endoftext|> it's", "é😀   z　 q", " lead", "tab\t x", "a\n b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    check([(r.doc_id, r.text) for r in docs.collect()], packing.pack_documents(docs, file).collect(), file)
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_evolution_improves_on_best_fit():
    rng = random.Random(3)
    better = 0
    for _ in range(5):
        cuts = [sorted(rng.sample(range(1, 200), 2)) for _ in range(60)]  # 60 sequences that can be filled exactly
        sizes = [x for a, b in cuts for x in (a, b - a, 200 - b)]
        first = packing.best_fit([], list(range(len(sizes))), sizes, 200)
        last = packing.evolve([], sizes, 200, seed=1, generations=40)
        assert sorted(i for held in last for i in held) == list(range(len(sizes))) and 60 <= len(last) <= len(first)
        better += packing.fitness(last, sizes, 200) < packing.fitness(first, sizes, 200)
    assert better or len(first) == 60
