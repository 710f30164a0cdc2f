"""Similarity join of documents on word shingles with a token-group matrix.

Sets that share their most common shingle form a group, and each group stores the union of its
shingles.  A set can only be similar to a member of a group when it shares enough shingles with that
union, so a group is opened for the sets that pass this bound and stays closed for all others.
Before that, every shingle is looked up once to find those that more than one document holds: the
others cannot link anything, and a document with too many of them has no partner at all.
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
from equitylens.llm.components import connected_components
from equitylens.llm.parts import by_part, parts_for
from equitylens.sources.storage import shared_root

ship_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
#: Members of a group and queries of a task; larger groups are split, and each part is searched.
GROUP_SETS = 500
EDGES = "a long, b long"
#: A shingle's last 40 bits; the part of the hash space it falls into tells most of the others.
SHORT_HASH = np.dtype([("low", np.uint32), ("high", np.uint8)])
#: Highest six bits of the entry that holds the size of a document's set instead of a shingle.
SIZE_MARK = np.uint64(63)
#: Most rows of a table that is sent whole to every executor.
BROADCAST_ROWS = 100_000


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of the distinct shingles of every text, rows ascending."""
    words, firsts = hashing.word_hashes(data, offsets, fold_case=True)
    found, rows, _ = hashing.windows(words, firsts, size)
    n = np.diff(firsts)
    short = np.flatnonzero((n > 0) & (n < size))
    found = np.concatenate((found, hashing.window_sums(words, firsts[short], firsts[short + 1], hashing.WORD_STEP)))
    rows = np.concatenate((rows, short))
    _, first = np.unique(hashing.mixed(found + rows.astype(np.uint64) * hashing.WORD_STEP), return_index=True)
    first = first[np.argsort(rows[first], kind="stable")]
    return found[first], rows[first]


def describe_sets(size: int) -> Callable[[Batches], Batches]:
    """Size and digest of each text's shingle set."""

    def run(batches: Batches) -> Batches:
        for batch, data, offsets in hashing.pieces(batches):
            found, rows = shingles(data, offsets, size)
            ends = np.searchsorted(rows, np.arange(len(batch) + 1))
            digests = []
            for salt in (0, 1):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashing.mixed(found + np.uint64(salt)))))
                digests.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends)), *digests], names=["doc_id", "n", "key_a", "key_b"])

    return run


def shingle_postings(size: int, parts: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in hashing.pieces(batches):
            found, rows = shingles(data, offsets, size)
            kept = np.empty(len(found), SHORT_HASH)
            kept["low"], kept["high"] = found & np.uint64(0xFFFFFFFF), (found >> np.uint64(32)) & np.uint64(0xFF)
            yield hashing.postings(found, hashing.longs(batch["doc_id"])[rows], parts, kept)

    return run


def shared_shingles(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Shingles that more than one document holds; their highest six bits tell how common they are."""

    def run(rows: pa.Table) -> pa.Table:
        docs, kept = hashing.unpacked(rows, SHORT_HASH)
        found = (kept["high"].astype(np.uint64) << np.uint64(32)) | kept["low"]
        order = np.argsort(found)
        docs, found = docs[order], found[order]
        starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        counts = np.diff(starts, append=len(found))
        common = np.repeat(np.log2(counts).astype(np.uint64), counts)
        shared = np.repeat(counts > 1, counts)
        part = np.uint64(rows["part"][0].as_py() % (1 << 18))
        ranked = (common << np.uint64(58)) | (part << np.uint64(40)) | found
        return hashing.addressed(docs[shared], ranked[shared], parts)

    return run


def set_sizes(parts: int) -> Callable[[Batches], Batches]:
    """The size of each set, addressed to its document like the shingles."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes = (SIZE_MARK << np.uint64(58)) | hashing.longs(batch["n"]).astype(np.uint64)
            yield from hashing.addressed(hashing.longs(batch["doc_id"]), sizes, parts).to_batches()

    return run


def promising_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The sets that share enough shingles to have a partner, each with those from rare to common."""

    def run(rows: pa.Table) -> pa.Table:
        docs, found = hashing.unpacked(rows, np.uint64)
        order = np.lexsort((found, docs))
        docs, found = docs[order], found[order]
        new = np.concatenate(([True], (docs[1:] != docs[:-1]) | (found[1:] != found[:-1])))  # repeated rows hold a shingle twice
        docs, found = docs[new], found[new]
        starts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
        last = np.append(starts[1:], len(docs)) - 1
        sizes = found & np.uint64((1 << 58) - 1)
        stops = last + 1 - np.add.reduceat((found >> np.uint64(58)) == SIZE_MARK, starts)
        kept = np.flatnonzero((stops <= last) & (stops > starts) & (100 * (stops - starts) >= percent * sizes[last].astype(np.int64)))
        starts, stops, last = starts[kept], stops[kept], last[kept]
        return pa.table({"doc_id": docs[starts], "n": sizes[last].astype(np.int64),
                         "tokens": pa.array([found[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
                         "topic": found[stops - 1].view(np.int64)})

    return run


def rarest(percent: int) -> Callable[[Batches], Batches]:
    """The rarest shingles of each set: two similar sets always share one of them."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            docs, groups, tokens = [], [], []
            for doc, group, n, held in zip(*(batch[c].to_pylist() for c in ("doc_id", "gid", "n", "tokens"))):
                alone = n - len(held) // 8  # the rarest ones of all are in no other document
                some = held[:8 * max(0, n + (-n * percent // 100) + 1 - alone)]
                tokens.append(some)
                docs += [doc] * (len(some) // 8)
                groups += [group] * (len(some) // 8)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs, pa.int64()), "gid": pa.array(groups, pa.int64()),
                                              "token": pa.array(np.frombuffer(b"".join(tokens), np.int64))})

    return run


class Group:
    """The members of a group, searchable by shingle."""

    def __init__(self, docs: list[int], sizes: list[int], tokens: list[bytes]):
        self.docs, self.sizes = np.array(docs), np.array(sizes)
        self.tokens = [np.frombuffer(t, np.uint64) for t in tokens]
        flat = np.concatenate(self.tokens)
        order = np.argsort(flat)
        self.union, self.owners = flat[order], np.repeat(np.arange(len(docs)), [len(t) for t in self.tokens])[order]

    def similar(self, tokens: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Places of the members similar to a set; empty where the union rules them all out."""
        low, high = np.searchsorted(self.union, tokens, "left"), np.searchsorted(self.union, tokens, "right")
        held = high > low
        if 100 * held.sum() < percent * size:
            return np.zeros(0, np.int64)
        low, counts = low[held], (high - low)[held]
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(self.owners[places], minlength=len(self.docs))
        return np.flatnonzero(100 * both >= percent * (self.sizes + size - both))


def connect_within(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Give each member of a group its component among the group's members."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        group = Group(*(rows[c].to_pylist() for c in ("doc_id", "n", "tokens")))
        root = np.full(len(group.docs), -1)
        for first in range(len(root)):
            waiting = [first] if root[first] < 0 else []
            root[waiting] = first
            while waiting and (root < 0).any():
                at = waiting.pop()
                new = [k for k in group.similar(group.tokens[at], group.sizes[at], percent) if root[k] < 0]
                root[new] = first
                waiting += new
        return rows.append_column("component", pa.array(group.docs[root]))

    return run


def links_across(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links from the queries sent to a group to its members, one for each component among them."""

    def run(rows: pa.Table) -> pa.Table:
        members, queries = rows.filter(rows["member"]), rows.filter(pa.compute.invert(rows["member"]))
        group = Group(*(members[c].to_pylist() for c in ("doc_id", "n", "tokens")))
        of, a, b = members["component"].to_numpy(), [], []
        for doc, n, tokens, own in zip(*(queries[c].to_pylist() for c in ("doc_id", "n", "tokens", "component"))):
            near = group.similar(np.frombuffer(tokens, np.uint64), n, percent)
            near = near[np.unique(of[near], return_index=True)[1]]
            near = near[of[near] != own]
            a += [doc] * len(near)
            b += group.docs[near].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def few_rows(df: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it is small; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def search(sets: DataFrame, members: DataFrame, routes: DataFrame, percent: int) -> DataFrame:
    """Open the groups in ``routes`` (doc_id, gid) for the sets sent there.

    ``members`` has the group and component of each set.  The shingles join last, once for both sides.
    """
    loads = routes.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("tasks"))
    opened = members.join(loads, "gid").select("doc_id", "gid", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
                                               "component", F.lit(True).alias("member"))
    asked = routes.join(loads, "gid").join(members.select("doc_id", "component"), "doc_id").select(
        "doc_id", "gid", F.pmod(F.hash("doc_id"), F.col("tasks")).alias("task"), "component", F.lit(False).alias("member"))
    return (sets.select("doc_id", "n", "tokens").join(opened.union(asked), "doc_id")
            .groupBy("gid", "task").applyInArrow(links_across(percent), EDGES))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components of similar sets: vertex and component, for every set that has a partner.

    ``sets`` has doc_id, n (size), tokens (its shared shingles from rare to common) and topic.
    """
    sets = sets.checkpoint()  # the look-up of all shingles stands behind these few rows
    large = sets.groupBy("topic").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).alias("splits")).filter("splits > 1")
    split = F.pmod(F.hash("doc_id"), F.coalesce("splits", F.lit(1)))
    sets = sets.join(few_rows(large), "topic", "left").select("doc_id", "n", "tokens", F.xxhash64("topic", split).alias("gid"))
    own = sets.groupBy("gid").applyInArrow(connect_within(percent), "doc_id long, n long, tokens binary, gid long, component long").checkpoint()
    members = own.select("doc_id", "gid", "component")
    rare = own.mapInArrow(rarest(percent), "doc_id long, gid long, token long")
    matrix = rare.select("token", F.col("gid").alias("other")).distinct()
    routes = rare.join(matrix, "token").filter("other > gid").select("doc_id", F.col("other").alias("gid")).distinct().checkpoint()
    # One set of each component first: in a large class of copies that links nearly all of its groups.
    first = routes.join(members.drop("gid"), "doc_id").groupBy("component", "gid").agg(F.min("doc_id").alias("doc_id"))
    inside = members.filter("doc_id <> component").select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    known = connected_components(inside.union(search(own, members, first.select("doc_id", "gid"), percent)))
    reached = known.select(F.col("vertex").alias("doc_id"), F.col("component").alias("reached"))
    members = members.join(reached, "doc_id", "left").select("doc_id", "gid", F.coalesce("reached", "doc_id").alias("component")).checkpoint()
    held = members.groupBy("gid").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = routes.join(members.drop("gid"), "doc_id").join(held, "gid").filter("low <> component or high <> component")
    links = search(own, members, rest.select("doc_id", "gid"), percent).checkpoint()
    return known if links.isEmpty() else connected_components(known.toDF("a", "b").union(links))


def find_near_copies(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id (long) and text; other columns are ignored.  A document's set has its distinct runs of
    ``size`` words, compared after lower-casing A to Z; a text with fewer words is one shingle.  Returns one
    row for each row given: doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links.  A text that is null or has no words has an empty set and links with nothing.  Rows without
    doc_id get a null component_id.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = parts_for(docs)
    described = docs.mapInArrow(describe_sets(size), "doc_id long, n long, key_a long, key_b long").checkpoint()
    known = described.filter("doc_id is not null and n > 0")
    alike = known.groupBy("n", "key_a", "key_b").agg(F.min("doc_id").alias("first"))
    sizes = alike.select(F.col("first").alias("doc_id"), "n").mapInArrow(set_sizes(parts), hashing.POSTINGS_SCHEMA)
    places = docs.filter("doc_id is not null").mapInArrow(shingle_postings(size, parts), hashing.POSTINGS_SCHEMA)
    shared = by_part(places, parts).applyInArrow(shared_shingles(parts), hashing.POSTINGS_SCHEMA)
    sets = by_part(shared.union(sizes), parts).applyInArrow(promising_sets(percent), "doc_id long, n long, tokens binary, topic long")
    linked = link_sets(sets, percent).withColumnRenamed("vertex", "first")
    classes = alike.join(linked, "first", "left").select("n", "key_a", "key_b", F.coalesce("component", "first").alias("component_id"))
    return described.join(classes, ["n", "key_a", "key_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that each document belongs to, on five-word shingles at three quarters."""
    return find_near_copies(spark.read.parquet(f"{base}/documents.parquet"))
