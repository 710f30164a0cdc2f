"""Counting tokens with a byte-pair tokenizer compiled into a finite-state transducer.

Each transition reads one character and says by how many tokens the text grows; a merge can make that
negative.  A state is the end of the text read so far, back to the last cut that no later character can
undo.  States and transitions are compiled when they are first met.

Long texts are cut into chunks.  A chunk's state map says what the chunk does to any state that enters
it: up to the first place where all states meet, its text is kept to be read later; from there on, the
tokens and the state that leaves it are known.  State maps compose, so chunks can be read in any order.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.llm.packing import SPLIT, byte_ranks, default_tokenizer

ship_by_value(sys.modules[__name__])

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
#: A text can be cut before white space that follows something else: no token and no rule reaches over.
MEETING = regex.compile(r"(?<=\S)(?=\s)")
CHUNK = 65536


class State(dict):
    """Transitions by character: the next state, and how many tokens more the text has."""

    __slots__ = ("machine", "text", "tokens")

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.machine.step(self, char)
        return step


class Transducer:
    """Counts the tokens that a byte-level tokenizer file gives, special tokens in texts included."""

    def __init__(self, tokenizer_json: str, limit: int = 500_000):
        file = json.loads(tokenizer_json)
        splitter = file["pre_tokenizer"]
        if file["model"]["type"] != "BPE" or file["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only byte-level tokenizers without a normaliser can be compiled")
        self.specials = tuple(t["content"] for t in file["added_tokens"])
        if any(regex.search(r"\s", s) for s in self.specials) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("special tokens that take or hold white space can't be compiled")
        ranks = byte_ranks(file["model"]["vocab"])
        spelled = dict(zip((t for t in file["model"]["vocab"] if not t.startswith("<|")), ranks))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        self.merges = {(spelled[a], spelled[b]): k for k, (a, b) in enumerate(pairs)}
        self.begun = {token[:k] for token in ranks for k in range(len(token))}
        self.waiting = {word[:k] for word in (*self.specials, *CONTRACTIONS) for k in range(1, len(word))}
        self.split, self.limit = regex.compile(SPLIT).findall, limit
        self.forget()

    def forget(self) -> None:
        self.states: dict[str, State] = {}
        self.cuts: dict[bytes, list[int]] = {b"": [0]}
        self.start = self.state("")

    def state(self, text: str) -> State:
        if text not in self.states:
            made = self.states[text] = State()
            made.machine, made.text, made.tokens = self, text, self.tokens(self.split(text))
        return self.states[text]

    def cuts_of(self, word: bytes) -> list[int]:
        """Where the tokens of a word begin and end."""
        if word not in self.cuts:
            parts = [word[k:k + 1] for k in range(len(word))]
            while len(parts) > 1:
                rank, at = min((self.merges.get(pair, len(self.merges)), k) for k, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.merges):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.cuts[word] = list(accumulate(map(len, parts), initial=0))
        return self.cuts[word]

    def tokens(self, words: list[str]) -> int:
        return sum(len(self.cuts_of(word.encode())) - 1 for word in words)

    def step(self, state: State, char: str) -> tuple[State, int]:
        text = state.text + char
        for special in self.specials:
            if text.endswith(special):
                return self.start, self.tokens(self.split(text[:-len(special)])) + 1 - state.tokens
        words = self.split(text)
        return self.state(text[self.settled(text, words):]), self.tokens(words) - state.tokens

    def settled(self, text: str, words: list[str]) -> int:
        """The last place before which no later character can change a token."""
        starts = list(accumulate(map(len, words), initial=0))
        start, word = starts[-2], words[-1]
        if word.isspace() and start:
            return start
        open_at = [k for k in range(len(text)) if text[k:] in self.waiting]
        if open_at:  # a contraction or special token may begin there and split what is before it anew
            held = max(k for k, s in enumerate(starts) if s <= open_at[0])
            while held and words[held - 1].isspace():
                held -= 1
            if starts[held] < start:
                return starts[held]
        if word in CONTRACTIONS:
            return start
        spelled = word.encode()
        # Later tokens begin where a token has begun, or behind a part that is split off.
        ends = {k for k in range(len(spelled) + 1) if spelled[k:] in self.begun} | {len(text[start:k].encode()) for k in open_at if k >= start}
        if word.isspace():
            ends.add(len(word[:-1].encode()))
        common = set.intersection(*(set(self.cuts_of(spelled[:k])) for k in ends))
        # The rest must read like the word it comes from: whole characters, and no contraction.
        whole = [k for k in common if k < len(spelled) and spelled[k] & 0xC0 != 0x80 and spelled[k:k + 1] != b"'"]
        return start + len(spelled[:max(whole, default=0)].decode())

    def read(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and how many tokens it adds."""
        tokens = 0
        for char in text:
            state, more = state[char]
            tokens += more
        return state, tokens


class StateMap(NamedTuple):
    """What a chunk does to the state that enters it: ``head`` is read from that state, then it leaves
    with ``tokens`` more and in state ``leaving``, or in the state behind the head if that is None."""

    head: str
    tokens: int
    leaving: str | None


def map_chunk(machine: Transducer, text: str, first: bool) -> StateMap:
    meeting = None if first else MEETING.search(text)
    if not first and not meeting:
        return StateMap(text, 0, None)
    cut = meeting.start() if meeting else 0
    state, tokens = machine.read(machine.start, text[cut:])
    return StateMap(text[:cut], tokens, state.text)


def compose(machine: Transducer, one: StateMap, other: StateMap) -> StateMap:
    if one.leaving is None:
        return StateMap(one.head + other.head, other.tokens, other.leaving)
    state, tokens = machine.read(machine.state(one.leaving), other.head)
    return StateMap(one.head, one.tokens + tokens + other.tokens, state.text if other.leaving is None else other.leaving)


def chunk_maps(tokenizer_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Transducer(tokenizer_json)
        for batch in batches:
            maps = []
            for chunk, text in zip(batch["chunk"].to_pylist(), batch["text"].to_pylist()):
                if len(machine.states) > machine.limit:
                    machine.forget()
                maps.append(map_chunk(machine, text, chunk == 0))
            if maps:
                made = [pa.array(c, t) for c, t in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["n_bytes"], batch["chunk"], *made], names=["row", "doc_id", "n_bytes", "chunk", "head", "tokens", "leaving"])

    return run


def joined_maps(tokenizer_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compose the maps of each text, neighbours first, in as many rounds as the logarithm of their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = None
        for batch in batches:
            counts = []
            for held in batch["maps"].to_pylist():
                maps = [StateMap(m["head"], m["tokens"], m["leaving"]) for m in held]
                if len(maps) > 1:
                    machine = machine or Transducer(tokenizer_json)
                while len(maps) > 1:
                    maps = [compose(machine, *maps[k:k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
                counts.append(maps[0].tokens)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK) -> DataFrame:
    """Count each text's tokens under a byte-level tokenizer: doc_id, n_bytes (in UTF-8) and n_tokens.

    Takes doc_id and text; other columns are ignored.  Gives one row for each row given, also where
    they repeat a doc_id or have none.  A null text counts as empty and has no tokens.  No tokens are
    added at either end; strings of special tokens inside a text count as these tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    kind, text = docs.schema["doc_id"].dataType.simpleString(), F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    cut = F.when(F.char_length("text") <= chunk, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)))
    chunks = rows.select("row", "doc_id", "n_bytes", F.posexplode(cut).alias("chunk", "text"))
    maps = chunks.mapInArrow(chunk_maps(tokenizer), f"row long, doc_id {kind}, n_bytes long, chunk int, head string, tokens long, leaving string")
    texts = maps.groupBy("row", "doc_id", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("chunk", "head", "tokens", "leaving"))).alias("maps"))
    return texts.select("doc_id", "n_bytes", "maps").mapInArrow(joined_maps(tokenizer), f"doc_id {kind}, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under the public 50k byte-level vocabulary, and which have more than 512."""
    counts = count_tokens(spark.read.parquet(f"{base}/documents.parquet"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
