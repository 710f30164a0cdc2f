"""Language identification for texts that may mix languages.

Each word's likelihood under each language comes from byte-trigram counts.  A text is a mixture:
expectation-maximisation estimates which share of its words each language wrote, and the set of
languages with the best likelihood after a penalty for its size is kept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.llm import hashing

ship_by_value(sys.modules[__name__])

BUCKETS = 1 << 16
#: ASCII letters in lower case, bytes of other scripts as they are, everything else a gap (0).
SYMBOLS = np.arange(256, dtype=np.uint32)
SYMBOLS[65:91] = SYMBOLS[97:123]
SYMBOLS[:65] = SYMBOLS[91:97] = SYMBOLS[123:128] = 0


def trigrams(data: np.ndarray, rows: np.ndarray = np.zeros(1, np.int64)) -> np.ndarray:
    """The bucket of the three symbols that end at each byte; before the start of each row are gaps."""
    symbols = np.concatenate((np.zeros(2, np.uint32), SYMBOLS[data]))
    earlier, before = symbols[:-2].copy(), symbols[1:-1].copy()
    rows = rows[rows < len(data)]
    before[rows] = earlier[rows] = 0
    earlier[rows[rows + 1 < len(data)] + 1] = 0
    code = (earlier << np.uint32(16)) | (before << np.uint32(8)) | symbols[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in each language, once for each task."""
    totals: dict[str, np.ndarray] = {}
    for batch, data, offsets in hashing.pieces(batches):
        for row, lang in enumerate(batch["lang"].to_pylist()):
            found = trigrams(data[offsets[row]:offsets[row + 1]])
            totals[lang] = totals.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
    for lang, n in totals.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": n[used]})


def learn(docs: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of each trigram bucket (buckets x languages).

    Fits on about ``per_language`` documents of each language at most, chosen by a hash of doc_id.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = (sample.mapInArrow(count_trigrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[counts["bucket"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(likely: np.ndarray, firsts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood they reach.

    ``likely`` holds each word's likelihood by language, ``firsts`` the first word of each text.
    """
    sizes = np.diff(firsts, append=len(likely))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        belongs = likely * np.repeat(shares, sizes, axis=0)
        belongs /= belongs.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(belongs, firsts, axis=0) / sizes[:, None]
    reached = np.log(np.einsum("wl,wl->w", likely, np.repeat(shares, sizes, axis=0)))
    return shares, np.add.reduceat(reached, firsts)


def choose(words: np.ndarray, firsts: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Shares of the languages of each text, zero for those outside the chosen set.

    ``words`` has each word's log likelihood by language.  Sets of all sizes compete; each further
    language must gain more than half the logarithm of the number of words.  A text is settled once
    even all languages together would not make up for one more.
    """
    likely = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -30))
    sizes = np.diff(firsts, append=len(words))
    shares, most = mixture(likely, firsts, np.ones((len(firsts), words.shape[1])), 2 * rounds)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, value = mixture(likely, firsts, (rank < 1).astype(float), 1)
    for size in range(2, words.shape[1] + 1):
        cost = (size - 1) * (1 + 0.5 * np.log(sizes))
        open_ = np.flatnonzero(most - cost > value)
        if not len(open_):
            break
        held = np.isin(np.repeat(np.arange(len(sizes)), sizes), open_)
        fitted, reached = mixture(likely[held], np.cumsum(sizes[open_]) - sizes[open_], (rank[open_] < size).astype(float), rounds)
        better = reached - cost[open_] > value[open_]
        best[open_[better]], value[open_[better]] = fitted[better], (reached - cost[open_])[better]
    return best


def predict(langs: list[str], table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in hashing.pieces(batches, hashing.SLICE_BYTES):
            shares = np.zeros((len(batch), len(langs)))
            inside = SYMBOLS[data] > 0
            edges = np.zeros(len(data) + 1, dtype=bool)
            edges[offsets] = True
            starts = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1]))))
            if len(starts) and langs:
                cuts = np.union1d(starts, offsets[:-1][np.diff(offsets) > 0])  # no word reaches into the next text
                likely = np.add.reduceat(table[trigrams(data, offsets[:-1])], cuts, axis=0)[np.isin(cuts, starts)]
                firsts = np.searchsorted(starts, offsets)
                filled = np.flatnonzero(np.diff(firsts))
                shares[filled] = choose(likely, firsts[filled])
            order = np.argsort(-shares, axis=1, kind="stable")
            letters = batch["letters"].to_pylist()
            found = [[langs[k] for k in row if s[k] > 0] if ok else [] for row, s, ok in zip(order, shares, letters)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([(f[0] if f else langs[0] if langs else None) if ok else "und" for f, ok in zip(found, letters)], pa.string()),
                pa.array([float(min(s.max(initial=0), 1)) if ok else 0.0 for s, ok in zip(shares, letters)]),
                pa.array([[{"lang": langs[k], "share": float(s[k])} for k in row if s[k] > 0] if ok else [] for row, s, ok in zip(order, shares, letters)],
                         pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=["doc_id", "lang_pred", "score", "languages"])

    return run


def has_letter(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the languages of every text in ``docs`` from the labelled documents.

    ``docs`` needs doc_id and text, ``labelled`` doc_id, text and lang; other columns are ignored
    and no label is read for a prediction.  Returns doc_id, lang_pred (the language of most
    words), score (its share of the words, 0 to 1) and languages (all languages of the chosen set
    with their shares).  A text that is null or has no letter gets ``und``, score
    0 and no languages.  Where nothing is labelled, other texts get a null lang_pred.
    """
    langs, table = learn(labelled)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        has_letter("text").alias("letters"))
    return texts.mapInArrow(predict(langs, table), "doc_id long, lang_pred string, score double, "
                                                   "languages array<struct<lang: string, share: double>>")


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language from a model that has not seen a third of the documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return (identify_languages(docs, docs.filter(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))
