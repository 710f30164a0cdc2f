"""Merkle manifests: one digest for a whole table, and a short proof for each of its rows.

The rows of each tree are numbered in order and dealt into aligned blocks.  A block keeps each of its
levels as one string, the hex digests of its nodes one after the other.  Fixed-width substrings of a
level are runs of sibling nodes: their digests make the next level, and what flanks a node in its run
is that node's part of the proof.  The roots of the blocks are the leaves of the next layer of blocks,
and the roots of all trees are the leaves of the last tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.llm.exact_copies import lower_ascii
from equitylens.sources.storage import shared_root

#: Nodes hashed together, levels in a block, and digits of a digest.
RUN, LEVELS, WIDTH = 8, 3, 64
BLOCK = RUN ** LEVELS


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Iterable[Column]) -> Column:
    """Digest of a row: each value as text behind its number of bytes and a colon, null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame) -> DataFrame:
    """Add at, each row's place in its tree by ``rank``, and size, the rows of that tree.

    Rows are sorted over all tasks; only one count for each task and tree is summed up in order.
    """
    rows = rows.checkpoint().repartitionByRange("tree", "rank").sortWithinPartitions("tree", "rank").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = "coalesce(sum(_rows) over (partition by tree order by _part rows between unbounded preceding and 1 preceding), 0)"
    parts = parts.select(F.col("tree").alias("_tree"), F.col("_part").alias("_of"), (F.expr(earlier) - F.col("_first")).alias("_shift"),
                         F.expr("sum(_rows) over (partition by tree)").alias("size"))
    placed = rows.join(parts, (F.col("_part") == F.col("_of")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return placed.select("tree", "size", (F.col("_at") + F.col("_shift")).alias("at"), "node", "item")


def run_of(level: Column, number: Column) -> Column:
    return F.substring(level, number.cast("int") * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH))


def parents(level: Column) -> Column:
    """The next level of a block: the digests of its runs."""
    last = F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(run_of(level, k), 256)), "")


def flanks(level: Column, at: Column) -> Column:
    """What stands before and behind node ``at`` in its run."""
    run, own = run_of(level, F.floor(at / RUN)), (at % RUN).cast("int") * WIDTH
    return F.struct(F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + WIDTH + 1, F.lit(RUN * WIDTH)).alias("behind"))


def block_layer(nodes: DataFrame) -> DataFrame:
    """One row for each block: its nodes, and its levels from the nodes up to its root."""
    held = F.sort_array(F.collect_list(F.struct("at", "node", "item")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(held.alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.node", ""))
    for k in range(LEVELS):  # a small tree ends where a single node is left
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > RUN ** k, parents(level)).otherwise(level))
    return blocks.checkpoint()


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The layers of blocks over numbered nodes, and the root of each tree (tree and node)."""
    largest, layers = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        layers.append(block_layer(nodes))
        nodes = layers[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), F.col(f"level{LEVELS}").alias("node"), F.lit(None).alias("item"))
        if largest <= BLOCK:
            return layers, nodes.select("tree", "node")
        largest = math.ceil(largest / BLOCK)


def descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """All leaves (node and item) with ``root`` and ``path``, the flanks met from the leaf up to the root.

    ``above`` has tree, root and the path that every tree's own root still has to go.
    """
    above = above.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(layers):
        up = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "root", "path")
        blocks = blocks.join(up, (F.col("block") == F.col("_at")) & F.col("tree").eqNullSafe(F.col("_tree")))

        def leaf(held: Column) -> Column:
            steps = [F.when(F.col("size") > RUN ** k, flanks(F.col(f"level{k}"), F.floor((held["at"] % BLOCK) / RUN ** k))) for k in range(LEVELS)]
            return F.struct(held["at"].alias("at"), held["node"].alias("node"), held["item"].alias("item"), F.concat(F.array_compact(F.array(*steps)), F.col("path")).alias("path"))

        above = blocks.select("tree", "root", F.inline(F.transform("nodes", leaf)))
    return above.drop("at")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["behind"]))


def build_manifest(rows: DataFrame, fields: list[str], tree: str, rank: str, item: Column | None = None) -> DataFrame:
    """Digest a table: one Merkle tree for each value of ``tree``, and one over the roots of these.

    A leaf is the digest of a row's ``fields``; leaves ascend by ``rank``, equal ones by their digest,
    nulls first.  Each run of eight nodes, the last one of a level often shorter, has one parent, as
    long as there are several nodes; the root of a single row is its leaf.  Returns one row for each row given:
    item (any further column asked for, null if none), leaf, subroot, root and path (the digests
    before and behind the row's node at each level; ``fold`` gives the root back).  Rows that repeat
    the rank, or whole rows, are leaves of their own.  A table without rows has no root.
    """
    shared_root(rows.sparkSession)
    leaves = rows.select(F.col(tree).alias("tree"), row_digest(rows[f] for f in fields).alias("node"), F.col(rank).alias("rank"), (F.lit(None) if item is None else item).alias("item"))
    layers, subroots = grow(numbered(leaves.withColumn("rank", F.struct("rank", "node"))))
    tops, root = grow(numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), "node", F.col("tree").alias("item"))))
    trees = descend(tops, root.select("tree", F.col("node").alias("root"), F.array().cast("array<struct<before: string, behind: string>>").alias("path")))
    trees = trees.select(F.col("item").alias("tree"), F.struct("root", F.col("node").alias("subroot")).alias("root"), "path")
    return descend(layers, trees).select("item", F.col("node").alias("leaf"), "root.subroot", "root.root", "path")


def manifest_report(spark: SparkSession, base: str) -> DataFrame:
    """The documents' manifest with a drill: are rows found out whose letters were changed to lower case?

    A third of the rows, those whose doc_id has a CRC-32 that 3 divides, is altered before its proof
    is checked; ``verified`` says whether the row given still leads to the root.
    """
    docs, fields = spark.read.parquet(f"{base}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"]
    altered = row_digest(lower_ascii(docs[f]) if f == "text" else docs[f] for f in fields)
    item = F.struct("doc_id", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, altered).alias("altered"))
    proofs = build_manifest(docs, fields, tree="lang", rank="doc_id", item=item)
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["behind"]))
    return (proofs.select("item.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                          fold(F.coalesce("item.altered", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
