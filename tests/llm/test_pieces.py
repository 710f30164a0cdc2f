"""Piece encoding: round trips, and scores no worse than a search over all segmentations."""

import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from equitylens.llm import pieces


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_scores_are_the_best():
    rng = random.Random(1)
    made = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))): -rng.randint(1, 50) / 2 for _ in range(12)}
    vocabulary = pieces.Vocabulary([(p, s, 256 + k) for k, (p, s) in enumerate(made.items())], list(range(256)), 256 + len(made))
    segmenter, scores = pieces.Segmenter(vocabulary), {256 + k: s for k, s in enumerate(made.values())}
    for _ in range(300):
        text = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 12)))
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                best[end] = max(best[end], best[start] + made.get(text[start:end], segmenter.spelled if end - start == 1 else -math.inf))
        assert sum(scores.get(i, segmenter.spelled) for i in segmenter.ids(text)) == pytest.approx(best[-1])


def test_units_are_as_small_as_the_pieces_allow(model):
    vocabulary = pieces.read_vocabulary(model)
    text = "▁the▁cat,▁a▁cat.\nThe▁▁(cat)▁"
    units = pieces.word_pattern(vocabulary).findall(text)
    assert units == ["▁the", "▁cat", ",", "▁a", "▁cat", ".\n", "The", "▁▁(", "cat", ")", "▁"]
    scored = vocabulary._replace(pieces=[(p, -1.0, number) for p, _, number in vocabulary.pieces])
    segmenter = pieces.Segmenter(scored)
    assert len(segmenter.ids(text)) == sum(len(segmenter.ids(unit)) for unit in units)
    for joined, want in (("t,", ["▁cat,", "▁a"]), ("t▁a", ["▁cat,▁a"])):
        with_more = vocabulary._replace(pieces=[*vocabulary.pieces, (joined, -1.0, vocabulary.size)])
        assert pieces.word_pattern(with_more).findall("▁cat,▁a") == want


def test_round_trip_of_odd_texts(spark, model):
    texts = [None, "", " ", "  a   b ", "▁", "a▁ ▁▁b", "日本語 😀 \x00\x01", "x" * 20000, "the cat " * 4000, "tab\tline\n\n é ﬁ"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == dict(enumerate(texts))
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_all_documents_come_back(spark, data_root):
    base = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    rows = pieces.piece_report(spark, base).collect()
    assert len(rows) >= len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.decoded_sha256 == (text if text is None else hashlib.sha256(text.encode()).hexdigest())


def test_no_more_pieces_than_merging_needs(spark, data_root, tokenizer_dir):
    docs, file = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    own = SentencePieceProcessor(model_file=file)
    rows = docs.select("doc_id", F.replace("text", F.lit("▁"), F.lit(" ")).alias("text")).filter("text IS NOT NULL")
    scores = pieces.piece_scores(docs, file)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    needed = pieces.encode_pieces(rows, file, scores).agg(F.sum(F.size("ids"))).first()[0]
    assert needed <= sum(map(len, own.encode([r.text for r in rows.collect()], num_threads=1)))
    assert pieces.piece_scores(docs.limit(0), file).keys() == scores.keys()


def test_scores_count_the_pieces_of_every_text(spark, model):
    # Made-up texts: many alike, and one word that a single text holds.
    texts = ["the cat sat"] * 6000 + ["a zebra  ▁ sat", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = pieces.read_vocabulary(model)
    used = {number: 1 for _, _, number in vocabulary.pieces}
    fewest = pieces.encode_pieces(docs, model, {number: -1.0 for number in used})
    for r in fewest.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
        if r["id"] in used:
            used[r["id"]] += r["count"]
    total = sum(used.values())
    assert pieces.piece_scores(docs, model) == pytest.approx({number: math.log(n / total) for number, n in used.items()})
