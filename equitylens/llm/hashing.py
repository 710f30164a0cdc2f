"""Vectorised hashes of words and word windows, and packed postings that Spark shuffles by hash.

Words are the maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  All functions work on the UTF-8 bytes of a whole Arrow batch at once.

A postings row holds, for one Arrow batch and one part of the hash space, the hashes that fall
into the part together with the documents they come from.  Rows of one part meet in one task, so
a hash costs its own eight bytes and a small share of a row in the shuffle instead of a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from equitylens.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20
POSTINGS_SCHEMA = "part int, docs binary, counts binary, hashes binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def inverse(odd: np.uint64) -> np.uint64:
    """The inverse of an odd number modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def window_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: np.uint64) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair, from one running sum."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(step, n), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(inverse(step), n + 1)[starts])


def byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (null counts as empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes; a longer row comes alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every row (one more at the end)."""
    inside = ~SEPARATORS[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    starts = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edges[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the first word of every row (one more at the end)."""
    values, hashes, firsts, done = byte_values(fold_case), [], [np.zeros(1, np.int64)], 0
    for a, b in slices(offsets):
        part, local = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, first = word_spans(part, local)
        hashes.append(window_sums(values[part], starts, ends, BYTE_STEP))
        firsts.append(first[1:] + done)
        done += len(starts)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.concatenate(firsts)


def windows(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and position (from the row's first word) of every run of ``size`` words within a row."""
    lengths = np.maximum(np.diff(firsts) - size + 1, 0)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = firsts[rows] + positions
    return window_sums(words, starts, starts + size, WORD_STEP), rows, positions


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def postings(hashes: np.ndarray, docs: np.ndarray, parts: int, kept: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part.  ``docs`` ascend in runs; ``kept`` is what is stored for each hash (default: itself)."""
    part = part_of(hashes, parts)
    order = np.argsort(part.astype(np.int16) if parts < 1 << 15 else part, kind="stable")
    docs, kept = docs[order], (hashes if kept is None else kept)[order]
    sizes = np.bincount(part, minlength=parts)
    ends, filled = np.cumsum(sizes), np.flatnonzero(sizes)
    out: dict[str, list] = {"part": [], "docs": [], "counts": [], "hashes": []}
    for p, a, b in zip(filled.tolist(), (ends - sizes)[filled].tolist(), ends[filled].tolist()):
        changes = np.flatnonzero(np.concatenate(([True], docs[a + 1:b] != docs[a:b - 1])))
        ids = docs[a:b][changes]
        out["part"].append(p)
        out["docs"].append(np.diff(ids, prepend=0).tobytes())  # small steps: the shuffle compresses them
        out["counts"].append(np.diff(changes, append=b - a).astype(np.uint32).tobytes())
        out["hashes"].append(b"".join(kept[f][a:b].tobytes() for f in kept.dtype.names) if kept.dtype.names else kept[a:b].tobytes())
    return pa.RecordBatch.from_pydict(out, schema=pa.schema(
        [("part", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())]))


def fields(held: bytes, dtype: np.dtype) -> np.ndarray:
    """Records whose fields are stored one after the other, which compresses better than whole records."""
    out, at = np.empty(len(held) // dtype.itemsize, dtype), 0
    for name in dtype.names:
        out[name] = np.frombuffer(held, dtype[name], len(out), at)
        at += out[name].itemsize * len(out)
    return out


def unpacked(rows: pa.Table, dtype: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Documents and stored values of all hashes in some postings rows."""
    read = fields if np.dtype(dtype).names else np.frombuffer
    docs = [np.repeat(np.cumsum(np.frombuffer(d, np.int64)), np.frombuffer(c, np.uint32))
            for d, c in zip(rows["docs"].to_pylist(), rows["counts"].to_pylist())]
    return np.concatenate(docs), np.concatenate([read(h, dtype) for h in rows["hashes"].to_pylist()])


def addressed(docs: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Values packed for their way back to documents: postings rows by the hash of the doc_id."""
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    return pa.Table.from_batches([postings(mixed(docs.astype(np.uint64)), docs, parts, values)])


def per_doc(rows: pa.Table) -> pa.Table:
    """One row for each document with all its values as bytes."""
    docs, values = unpacked(rows, np.uint64)
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    starts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
    ends = np.append(starts[1:], len(docs))
    return pa.table({"doc_id": docs[starts], "found": pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def pieces(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut into runs of rows with about ``size`` bytes of text, each with its bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in slices(offsets, size):
            yield batch.slice(a, b - a), data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def longs(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).to_numpy(zero_copy_only=False)


def listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every unsigned long in a column of packed values."""
    values = [row or b"" for row in column.to_pylist()]
    return np.repeat(np.arange(len(values)), [len(v) // 8 for v in values]), np.frombuffer(b"".join(values), np.uint64)
