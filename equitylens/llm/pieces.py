"""SentencePiece encoding and decoding: an Aho-Corasick automaton over the pieces drives a Viterbi search.

The automaton reads a text once.  At every position it reports all pieces that end there, by
following its output links, and each relaxes the best score of that position.
"""

from __future__ import annotations

import math
import os
import re
import sys
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value
from equitylens.llm.memo import Memo

ship_by_value(sys.modules[__name__])

#: The character that stands for a blank inside pieces.
BLANK = "▁"
#: Latin letters, as a range of a pattern.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Rows encoded or decoded at a time.
ROWS = 500
#: Distinct words that are counted before they are sent off, and words whose pieces are remembered.
COUNTED = REMEMBERED = 1 << 18


class Vocabulary(NamedTuple):
    pieces: list[tuple[str, float, int]]  # text, score, id
    bytes: list[int]  # ids of the 256 single bytes
    size: int
    beaten: frozenset[int] = frozenset()  # ids of pieces that score below others which spell the same


def read_vocabulary(model_file: str) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, single)):
        raise ValueError("the model has no piece for every byte")
    return Vocabulary([(model.id_to_piece(i), model.get_score(i), i) for i in plain], single, len(ids))


class Segmenter:
    """Finds the segmentation with the highest sum of piece scores.

    Any character may be spelled out in bytes, at a lower score than any piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.bytes = vocabulary.bytes
        self.spelled = min(score for _, score, _ in vocabulary.pieces) - 10
        self.characters = {piece for piece, _, _ in vocabulary.pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score, number in vocabulary.pieces:
            if number not in vocabulary.beaten:
                self.automaton.add_word(piece, (len(piece), score, number))
        self.automaton.make_automaton()

    def ids(self, text: str) -> list[int]:
        if not self.characters.issuperset(text):
            return self.ids_with_bytes(text)
        # Every character is a piece, which scores above its bytes. The last place stands for the start of the text.
        best, back = [-math.inf] * len(text) + [0.0], [(0, 0.0, 0)] * len(text)
        for last, piece in self.automaton.iter(text):
            length, score, _ = piece
            score += best[last - length]
            if score > best[last]:
                best[last], back[last] = score, piece
        out, last = [], len(text) - 1
        while last >= 0:
            length, _, number = back[last]
            out.append(number)
            last -= length
        out.reverse()
        return out

    def ids_with_bytes(self, text: str) -> list[int]:
        n, spelled = len(text), self.spelled
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        at = 0  # positions up to here are settled
        for last, (length, score, number) in self.automaton.iter(text):
            while at < last:
                at += 1
                if best[at - 1] + spelled > best[at]:
                    best[at], back[at] = best[at - 1] + spelled, (at - 1, -1)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], back[last + 1] = best[start] + score, (start, number)
        while at < n:
            at += 1
            if best[at - 1] + spelled > best[at]:
                best[at], back[at] = best[at - 1] + spelled, (at - 1, -1)
        out: list[int] = []
        while n:
            start, number = back[n]
            out += [self.bytes[b] for b in reversed(text[start:n].encode())] if number < 0 else [number]
            n = start
        return out[::-1]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in runs of a few rows, so that little is held at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def word_pattern(vocabulary: Vocabulary) -> re.Pattern:
    """What is segmented by itself: the smallest units that no piece reaches over.

    Letters and other characters are kept apart if no piece joins them, as the same words then return with
    any punctuation.  Otherwise a unit is a word with the blanks before it, or else the whole text.
    """
    units = (f"{BLANK}*[{LETTERS}]+|{BLANK}*[^{BLANK}{LETTERS}]+|{BLANK}+", f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+", "(?s).+")
    return next(p for p in map(re.compile, units) if all(p.match(piece).end() == len(piece) for piece, _, _ in vocabulary.pieces))


def encoder(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    words = word_pattern(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        memo = Memo(lambda units: [array("i", segmenter.ids(u)).tobytes() for u in units], REMEMBERED)
        own_blank = array("i", [vocabulary.bytes[b] for b in BLANK.encode()]).tobytes()
        for batch in runs(batches):
            rows: list[bytes | None] = []
            for text in batch["text"].to_pylist():
                if text is None:
                    rows.append(None)
                    continue
                # A stand-in for blanks that the text itself holds is spelled in bytes, so that it comes back.
                rows.append(own_blank.join(memo.joined(words.findall(s.replace(" ", BLANK))) for s in (" " + text).split(BLANK)))
            offsets = np.concatenate(([0], np.cumsum([len(r or b"") // 4 for r in rows]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(r or b"" for r in rows), np.int32)),
                                           mask=pa.array([r is None for r in rows]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])

    return run


def decoder(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the text to rows with ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = [b""] * vocabulary.size
        for piece, _, number in vocabulary.pieces:
            spelled[number] = piece.replace(BLANK, " ").encode()
        for byte, number in enumerate(vocabulary.bytes):
            spelled[number] = bytes([byte])
        for batch in runs(batches):
            texts = [None if ids is None else b"".join(map(spelled.__getitem__, ids)).decode(errors="replace")[1:]
                     for ids in (None if x is None else x.tolist() for x in batch["ids"].to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return run


def with_scores(vocabulary: Vocabulary, scores: dict[int, float]) -> Vocabulary:
    return vocabulary._replace(pieces=[(piece, scores[number], number) for piece, _, number in vocabulary.pieces])


def word_counter(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of all texts as ``encoder`` segments them, with how often each occurs."""
    words = word_pattern(vocabulary)

    def sent(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in runs(batches):
            for text in batch["text"].to_pylist():
                for part in (" " + text).split(BLANK):
                    counts.update(words.findall(part.replace(" ", BLANK)))
            if len(counts) > COUNTED:
                yield sent(counts)
                counts.clear()
        yield sent(counts)

    return run


def piece_counter(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each piece is used in words that occur ``n`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, used = Segmenter(vocabulary), np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                for number in segmenter.ids(word):
                    used[number] += n
        found = np.flatnonzero(used)
        yield pa.RecordBatch.from_pydict({"id": found.astype(np.int32), "n": used[found]})

    return run


def piece_scores(docs: DataFrame, model_file: str, rounds: int = 1) -> dict[int, float]:
    """The log probability of every piece, from how often it is used in all texts.

    The texts are split into as few pieces as possible, whose counts are the scores.  With more ``rounds``
    they are split anew by them and counted again, which makes the scores likelier but the texts a little
    longer.  Each distinct word is split once, for all its places.  Unused pieces count once.
    """
    vocabulary = read_vocabulary(model_file)
    words = (docs.filter("text IS NOT NULL").select("text").mapInArrow(word_counter(vocabulary), "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    scores = {number: -1.0 for _, _, number in vocabulary.pieces}
    for _ in range(rounds):
        used = words.mapInArrow(piece_counter(with_scores(vocabulary, scores)), "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
        counts = {number: 1 for number in scores} | {r["id"]: r["n"] + 1 for r in used if r["id"] in scores}
        total = math.log(sum(counts.values()))
        scores = {number: math.log(n) - total for number, n in counts.items()}
    return scores


def without_beaten(vocabulary: Vocabulary) -> Vocabulary:
    """Marks the pieces that no best segmentation has, so that texts are not searched for them."""
    segmenter = Segmenter(vocabulary)
    return vocabulary._replace(beaten=frozenset(number for piece, _, number in vocabulary.pieces if segmenter.ids(piece) != [number]))


def encode_with(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary = without_beaten(vocabulary)
    return docs.select("doc_id", "text").mapInArrow(encoder(vocabulary), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def encode_pieces(docs: DataFrame, model_file: str, scores: dict[int, float] | None = None) -> DataFrame:
    """Encode texts as piece ids: doc_id and ids, for each row given; other columns are ignored.

    The segmentation with the best sum of ``scores`` is taken, by default the model's own.  Models built by
    merging pairs store the order of merging there, which says little about a whole segmentation: with
    ``piece_scores`` texts need fewer pieces.  Ids then differ from those of the model's own encoder, which
    merges, but decode to the same texts.

    Blanks and all other characters are kept as they are.  A null text has null ids, an empty text
    the single piece of the blank that begins every text.  Of segmentations with equal scores the
    one found first, with the longer last piece, is taken.
    """
    vocabulary = read_vocabulary(model_file)
    return encode_with(docs, vocabulary if scores is None else with_scores(vocabulary, scores))


def with_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids with the text decoded from them."""
    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoder(read_vocabulary(model_file)), f"doc_id {key}, ids array<int>, text string")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts that ``encode_pieces`` was given: doc_id and text. Null ids give a null text."""
    return with_texts(encoded, model_file).select("doc_id", "text")


def piece_report(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document under the public 32k vocabulary, with a digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    encoded = encode_pieces(docs, model, piece_scores(docs, model))
    decoded = with_texts(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
