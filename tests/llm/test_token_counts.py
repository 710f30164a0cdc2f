"""Token counts against the tokenizer library itself, on documents and on random strings."""

import os
import random

import pytest
from tokenizers import Tokenizer

from equitylens.llm import token_counts

#: Bits that meet in contractions, white space, special tokens, long runs and characters of several bytes.
BITS = ["'", " ", "  ", "\n", "\t", "s", "t", "r", "e", "ll", "d", "a", "x", "!", "<", "|", ">", "1", "é", "中", "。", "-", "=", "　", "😀", "<|endoftext|>",
        "<|endof", "text|>", "there", "ing", "the "]


@pytest.fixture(scope="module")
def file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_all_documents(spark, data_root, count):
    base = f"{data_root}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, len((r.text or "").encode()), count(r.text), count(r.text) > 512) for r in docs]
    assert sorted(map(tuple, token_counts.token_count_report(spark, base).collect())) == sorted(want)


def test_odd_texts_in_chunks(spark, file, count):
    texts = [None, "", " ", "   ", "x" * 5000, " " * 3000 + "y", "word " * 3000, "中文，" * 900, "!'s 's !!'ll", "<|endoftext|>" * 40, "a  <|endoftext|>  b", "\x1c\x85  ​z"]
    docs = spark.createDataFrame([(i % 9 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    want = sorted(str((r.doc_id, len((r.text or "").encode()), count(r.text))) for r in docs.collect())
    for chunk in (7, 1000, token_counts.CHUNK):
        assert sorted(str(tuple(r)) for r in token_counts.count_tokens(docs, file, chunk).collect()) == want
    assert token_counts.count_tokens(docs.limit(0), file).count() == 0


def test_random_strings_and_any_order_of_composition(file, count):
    rng = random.Random(11)
    with open(file, encoding="utf-8") as f:
        machine = token_counts.Transducer(f.read())
    for _ in range(20000):
        some = rng.sample(BITS, rng.randint(1, 8))
        text = "".join(rng.choices(some, k=rng.choice((3, 8, 30))))
        assert machine.read(machine.start, text)[1] == count(text), text
        cuts = sorted(rng.choices(range(len(text) + 1), k=4))
        maps = [token_counts.map_chunk(machine, text[a:b], k == 0) for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(text)]))]
        while len(maps) > 1:
            at = rng.randrange(len(maps) - 1)
            maps[at:at + 2] = [token_counts.compose(machine, maps[at], maps[at + 1])]
        assert maps[0].tokens == count(text), (text, cuts)


def test_memory_is_bounded(file, count):
    with open(file, encoding="utf-8") as f:
        machine = token_counts.Transducer(f.read())
    for text in ("x" * 20000, "中" * 20000, " " * 20000, "-" * 20000, "ab1" * 20000):
        assert machine.read(machine.start, text)[1] == count(text)
    assert len(machine.states) < 2000 and max(map(len, machine.states)) < 300
