"""Removal of passages that repeat across documents, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window.  Any repeated window holds at
least one whole block of the other document, so looking up every rolling run of words of block
length among all blocks finds every repeat.  Hits are extended to all windows that hold them, and
those windows are compared by their own hashes, which leaves maximal exact repeats.  A passage that
occurs in very many documents costs one posting for each of its places, never a pair of places.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.llm import hashing
from equitylens.llm.parts import by_part, parts_for

ship_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
WHITE_SPACE = " \t\n\x0b\f\r"


def block_postings(window: int, parts: int) -> Callable[[Batches], Batches]:
    """All rolling runs of block length, the lowest bit telling the runs that are blocks."""
    block = (window + 1) // 2

    def run(batches: Batches) -> Batches:
        for batch, data, offsets in hashing.pieces(batches):
            words, firsts = hashing.word_hashes(data, offsets, fold_case=False)
            found, rows, positions = hashing.windows(words, firsts, block)
            long_enough = (np.diff(firsts) >= window)[rows]
            found, rows, positions = found[long_enough], rows[long_enough], positions[long_enough]
            kept = (found.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | (positions % block == 0)
            yield hashing.postings(found, hashing.longs(batch["doc_id"])[rows], parts, kept.astype(np.uint32))

    return run


def anchor_hits(rows: pa.Table, parts: int) -> pa.Table:
    """The runs equal to a block of another document, addressed to their documents."""
    docs, stored = hashing.unpacked(rows, np.uint32)
    keys, is_block = stored >> np.uint32(1), (stored & np.uint32(1)).astype(bool)
    seen = np.zeros(1 << 24, dtype=bool)  # most runs equal no block: one look-up settles them
    seen[keys[is_block] & np.uint32(0xFFFFFF)] = True
    maybe = seen[keys & np.uint32(0xFFFFFF)]
    docs, keys, is_block = docs[maybe], keys[maybe], is_block[maybe]
    order = np.argsort(keys, kind="stable")
    docs, keys, is_block = docs[order], keys[order], is_block[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
    hit = np.zeros(len(keys), dtype=bool)
    if len(starts):
        shared = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        shared &= np.logical_or.reduceat(is_block, starts)
        hit = np.repeat(shared, np.diff(starts, append=len(keys)))
    part = np.uint64(rows["part"][0].as_py()) << np.uint64(32)
    return hashing.addressed(docs[hit], keys[hit].astype(np.uint64) | part, parts)


def window_postings(window: int, parts: int) -> Callable[[Batches], Batches]:
    """The windows that hold an anchor hit, by the hash of all their words."""
    block = (window + 1) // 2

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part, data, offsets in hashing.pieces(iter([batch.filter(batch["found"].is_valid())])):
                words, firsts = hashing.word_hashes(data, offsets, fold_case=False)
                runs, _, _ = hashing.windows(words, firsts, block)
                keys = (hashing.part_of(runs, parts).astype(np.uint64) << np.uint64(32)) | ((runs & np.uint64(0xFFFFFFFF)) >> np.uint64(1))
                hits = np.concatenate(([0], np.cumsum(np.isin(keys, hashing.listed(part["found"])[1]))))
                found, rows, positions = hashing.windows(words, firsts, window)
                first_run = np.concatenate(([0], np.cumsum(np.maximum(np.diff(firsts) - block + 1, 0))))[rows] + positions
                holds = hits[first_run + window - block + 1] > hits[first_run]
                yield hashing.postings(found[holds], hashing.longs(part["doc_id"])[rows[holds]], parts)

    return run


def later_windows(rows: pa.Table, parts: int) -> pa.Table:
    """The windows that also start in a document with a smaller id, addressed to their documents."""
    docs, found = hashing.unpacked(rows, np.uint64)
    order = np.argsort(found, kind="stable")
    docs, found = docs[order], found[order]
    starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    later = docs > np.repeat(np.minimum.reduceat(docs, starts), np.diff(starts, append=len(docs)))
    return hashing.addressed(docs[later], found[later], parts)


def cut(window: int) -> Callable[[Batches], Batches]:
    """Take the words of the listed windows out of each text, with the white space behind them."""

    def run(batches: Batches) -> Batches:
        for batch, data, offsets in hashing.pieces(batches):
            words, firsts = hashing.word_hashes(data, offsets, fold_case=False)
            found, rows, positions = hashing.windows(words, firsts, window)
            in_row = lambda x, row: hashing.mixed(x + row.astype(np.uint64) * hashing.WORD_STEP)
            list_rows, listed = hashing.listed(batch["found"])
            starts = (firsts[rows] + positions)[np.isin(in_row(found, rows), in_row(listed, list_rows))]
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + window, -1)
            removed = np.cumsum(cover[:-1]) > 0
            gone = np.concatenate(([0], np.cumsum(removed)))
            keep = np.ones(len(data), dtype=bool)
            if removed.any():
                begins = np.concatenate([hashing.word_spans(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[0] + offsets[a]
                                         for a, b in hashing.slices(offsets)])
                stops = np.minimum(np.append(begins[1:], len(data)), np.repeat(offsets[1:], np.diff(firsts)))
                step = np.zeros(len(data) + 1, dtype=np.int8)
                np.add.at(step, begins[removed], 1)
                np.add.at(step, stops[removed], -1)
                keep = np.cumsum(step[:-1], dtype=np.int8) == 0
            ends = np.concatenate(([0], np.cumsum(keep)))[offsets].astype(np.int32)
            texts = pa.StringArray.from_buffers(len(batch), pa.py_buffer(ends), pa.py_buffer(data[keep]))
            texts = pa.compute.if_else(batch["text"].is_valid(), texts, None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], texts, pa.array(np.diff(firsts)), pa.array(np.diff(gone[firsts]))],
                names=["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in an earlier document.

    Takes doc_id (long) and text; other columns are ignored.  Returns doc_id, text without the
    removed words, n_words and n_removed.  The earliest document of a passage (smallest doc_id)
    keeps it, and a passage repeated within one document only stays.  Windows are judged on the
    texts as given.  A null text stays null with no words; texts shorter than a window are
    returned unchanged; rows that share a doc_id are judged alike, as one document; a row without
    doc_id is returned unchanged and no passage is removed because of it.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = parts_for(docs)
    known = docs.filter("doc_id is not null")

    def grouped(rows: DataFrame, judge: Callable[[pa.Table, int], pa.Table]) -> DataFrame:
        found = by_part(rows, parts).applyInArrow(lambda part: judge(part, parts), hashing.POSTINGS_SCHEMA)
        return by_part(found, parts).applyInArrow(hashing.per_doc, "doc_id long, found binary")

    hits = grouped(known.mapInArrow(block_postings(window, parts), hashing.POSTINGS_SCHEMA), anchor_hits)
    near = docs.join(hits, "doc_id", "left")
    later = grouped(near.mapInArrow(window_postings(window, parts), hashing.POSTINGS_SCHEMA), later_windows)
    return docs.join(later, "doc_id", "left").mapInArrow(cut(window), "doc_id long, text string, n_words long, n_removed long")


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Remove fifty-word repeats from all documents; report word counts and a digest of the words kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    words = F.regexp_replace(F.trim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
