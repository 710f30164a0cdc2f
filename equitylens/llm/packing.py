"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Pieces are dealt into shards that one task can hold.  For each shard several islands evolve their own
populations; then each island's best packing migrates to its neighbour and evolution goes on.
A crossover injects whole well-filled sequences of one parent into the other, drops the sequences
that hold the same pieces, and puts displaced pieces where they fit best.
"""

from __future__ import annotations

import json
import math
import os
import random
import re
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.llm.memo import Memo
from equitylens.sources.storage import shared_root

ship_by_value(sys.modules[__name__])

Packing = list[list[int]]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: A blank followed by white space or the end: only there may a token reach over a blank.
LOOSE_BLANK = re.compile(r" (?=\s|\Z)")


#: How the byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes: its ids are in the order of merging, special tokens aside.

    Vocabulary files write printable bytes as themselves and the others as characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items() if not token.startswith("<|")}


def piece_rows(tokenizer_json: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenise texts and cut them into pieces, of which only the first may be shorter than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        encode = lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        quick = Encoding("words", pat_str=SPLIT, mergeable_ranks=byte_ranks(json.loads(tokenizer_json)["model"]["vocab"]), special_tokens={})
        # Only a word with < can hold a special token, which the quick encoder does not know.
        encode_words = lambda words: [encode([w])[0] if "<" in w else array("I", quick.encode_ordinary(w)).tobytes() for w in words]
        memo, end = Memo(encode_words), array("I", [end_id]).tobytes()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                if LOOSE_BLANK.search(text):
                    ids = encode([text])[0] + end
                else:  # every blank begins a token, so words can be encoded one by one
                    first, *rest = text.split(" ")
                    ids = memo.joined([first, *[" " + w for w in rest]]) + end
                cuts = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(packing: Packing, items: list[int], sizes: list[int], capacity: int) -> Packing:
    """Put each item, largest first, into the sequence that it fills best, or else into a new one."""
    spare: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set where some sequence has room r
    for at, held in enumerate(packing):
        room = capacity - sum(sizes[i] for i in held)
        spare[room].append(at)
        free |= 1 << room
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        fits = free >> sizes[item]
        if fits:
            room = sizes[item] + (fits & -fits).bit_length() - 1
            at = spare[room].pop()
            if not spare[room]:
                free ^= 1 << room
            packing[at].append(item)
        else:
            room, at = capacity, len(packing)
            packing.append([item])
        room -= sizes[item]
        spare[room].append(at)
        free |= 1 << room
    return packing


def crossover(one: Packing, other: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """``one`` with about half of the best-filled sequences of ``other`` in it."""
    ranked = sorted(other, key=lambda held: -sum(sizes[i] for i in held))
    injected = [list(held) for held in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.7]
    taken = {i for held in injected for i in held}
    kept = sorted((list(held) for held in one if taken.isdisjoint(held)), key=lambda held: sum(sizes[i] for i in held))
    kept = kept[1 + len(kept) // 50:]  # the emptiest are dissolved
    held_now = taken.union(*kept)
    return best_fit(injected + kept, [i for held in one for i in held if i not in held_now], sizes, capacity)


def fitness(packing: Packing, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of as many, those with fuller ones. Smaller values win."""
    return len(packing), -sum((sum(sizes[i] for i in held) / capacity) ** 2 for held in packing)


def evolve(parents: list[Packing], sizes: list[int], capacity: int, seed: int, population: int = 3, generations: int = 4) -> Packing:
    """The best packing after some generations; stops where no packing can have fewer sequences."""
    rng, least = random.Random(seed), math.ceil(sum(sizes) / capacity)
    parents = parents or [best_fit([], list(range(len(sizes))), sizes, capacity)]
    rank = lambda packing: fitness(packing, sizes, capacity)
    while len(parents) < population and len(min(parents, key=len)) > least:
        some = [i for i in range(len(sizes)) if rng.random() < 0.3]
        parents.append(best_fit(best_fit([], some, sizes, capacity), list(set(range(len(sizes))).difference(some)), sizes, capacity))
    parents.sort(key=rank)
    for _ in range(generations):
        if len(parents[0]) <= least:
            break
        children = [crossover(*rng.sample(parents, 2), sizes, capacity, rng) for _ in range(population)]
        parents = sorted(parents + children, key=rank)[:population]
    return parents[0]


def island(capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Evolve one island's population from the packings that its rows bring, or from none."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard, number = key
        items = rows[["item", "length"]].drop_duplicates("item").sort_values("item").reset_index(drop=True)
        place = dict(zip(items["item"], items.index))
        parents = []
        for _, held in rows[rows["bin"] >= 0].groupby("origin"):
            packing: Packing = [[] for _ in range(held["bin"].max() + 1)]
            for item, at in zip(held["item"], held["bin"]):
                packing[at].append(place[item])
            parents.append(packing)
        best = evolve(parents, items["length"].tolist(), capacity, seed=int(1 + shard * 64 + number))
        order = [i for held in best for i in held]
        return pd.DataFrame({"shard": shard, "island": number, "item": items["item"].to_numpy()[order], "length": items["length"].to_numpy()[order],
                             "bin": [at for at, held in enumerate(best) for _ in held], "bins": len(best)})

    return run


def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The packing of the island with the fewest sequences, with each item's offset."""
    best = rows[rows["island"] == rows.sort_values(["bins", "island"])["island"].iloc[0]].sort_values(["bin", "item"])
    return pd.DataFrame({"item": best["item"], "sequence_id": best["bin"].astype("int64") + (int(key[0]) << 32),
                         "offset": best.groupby("bin")["length"].cumsum() - best["length"]})


def pack(items: DataFrame, capacity: int, shard_items: int = 4000, islands: int = 2, migrations: int = 1) -> DataFrame:
    """Pack items (item, a unique long, and length, 1 to ``capacity``) into few sequences.

    Returns item, sequence_id and offset (the room taken before it in its sequence).  Every item is placed.
    """
    full, items = items.filter(F.col("length") == capacity), items.filter(F.col("length") < capacity)
    alone = full.select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    shards = max(1, math.ceil(items.count() / shard_items))
    state = items.select(F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard"), F.explode(F.array(*map(F.lit, range(islands)))).alias("island"),
                         "item", "length", F.lit(-1).alias("bin"), F.lit(0).alias("origin"))
    schema = "shard long, island int, item long, length long, bin int, bins int"
    for step in range(migrations + 1):
        if step:  # each island keeps its own elite and gets its neighbour's
            state = state.withColumn("origin", F.col("island")).withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % islands)))
        state = state.groupBy("shard", "island").applyInPandas(island(capacity), schema)
    return alone.union(state.groupBy("shard").applyInPandas(settle, "item long, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Takes doc_id and text; other columns are ignored.  Returns one row for each piece: doc_id, piece
    (from 0), start (the document's tokens before it), length, ids_crc32 (checksum of its ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset.  Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder.  A null text counts as empty, and an
    empty text is one piece with the end token.  Rows that repeat a doc_id are packed each for itself.
    """
    shared_root(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(piece_rows(f.read(), end_id, capacity), PIECES)
    pieces = rows.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens of the public 50k byte-level vocabulary."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), default_tokenizer())
