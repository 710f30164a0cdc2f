"""Document fingerprints by winnowing.

Every run of a few words (k-gram) is hashed, and of each window of consecutive hashes the smallest is
kept, the rightmost of equals, with its place.  Two texts that share a passage of at least
``window + gram - 1`` words therefore share a fingerprint entry inside it.  In long runs without white
space, as in Chinese or Thai, every character starts a word of a few characters, so that k-grams move on
by one character and an insertion changes only those around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.llm.exact_copies import lower_ascii
from equitylens.sources.storage import shared_root

BLACK = r"[^\x20\x09-\x0D]"
#: A run of up to 24 characters without white space is one word.
SHORT_RUN = f"(?<!{BLACK}){BLACK}{{1,24}}+(?!{BLACK})"
#: Group 1 is the word; in a longer run it has up to 4 characters, and the next one starts a character later.
WORDS = f"(?=({SHORT_RUN}|{BLACK}{{1,4}}))(?:{SHORT_RUN}|{BLACK})"
#: An entry is a long: the hash in its upper bits, below them the place, counted down.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1
#: Ids that agree in all but this many lower bits are ordered together; up to so many blocks are ordered at once.
BLOCK_BITS, ORDERED_AT_ONCE = 10, 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, gram: int = 5, window: int = 8) -> Column:
    """The entries of a text: hash and place of the smallest k-gram of every window, in order.

    ``window`` is a power of two.  Case A to Z and white space don't count.  A text with fewer words
    than a k-gram has one entry for all of them; a null text or one without words has none.
    """

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (gram - 1), F.lit(1)))
        # Places count down, so that the smaller of two entries with equal hashes is the right one.
        return F.transform(starts, lambda at: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(words, at, gram)), PLACE_BITS + 1), PLACE_BITS) + (F.lit(LAST_PLACE) - at))

    def doubled(step: int) -> Callable[[Column], Column]:
        """From the minima of windows of ``step`` hashes to those of twice as many."""
        return lambda least: F.when(F.size(least) > step, let(F.slice(least, step + 1, F.size(least)), lambda ahead: F.zip_with(
            F.slice(least, 1, F.size(ahead)), ahead, lambda a, b: F.least(a, b)))).otherwise(F.array(F.array_min(least)))

    def winnowed(words: Column) -> Column:
        least = hashes(words)
        for k in range(window.bit_length() - 1):
            least = let(least, doubled(1 << k))
        return F.when(F.size(words) > 0, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))

    return let(F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(1)), winnowed)


def place(entry: Column) -> Column:
    """The number of the entry's first word, from 0."""
    return F.lit(LAST_PLACE - 1) - entry.bitwiseAND(F.lit(LAST_PLACE))


def hashes_of(entries: Column) -> Column:
    return F.array_distinct(F.transform(entries, lambda e: F.shiftrightunsigned(e, PLACE_BITS)))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two lists of distinct hashes, 0 to 1; two empty ones are alike."""
    return let(F.size(F.array_intersect(one, other)), lambda both: F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(
        both / F.greatest(F.size(one) + F.size(other) - both, F.lit(1))))


def next_lower(ids: DataFrame) -> DataFrame:
    """Each distinct id with the next lower one (null after the last), ordered in blocks of bounded size."""
    n = ids.count()
    if n <= ORDERED_AT_ONCE:
        return ids.select("id", F.lead("id").over(Window.orderBy(F.desc("id"))).alias("next"))
    blocks = ids.select("id", F.shiftright("id", BLOCK_BITS).alias("block"))
    ends = blocks.groupBy("block").agg(F.max("id").alias("top"))
    below = next_lower(ends.select(F.col("block").alias("id"))).join(ends.withColumnRenamed("block", "next"), "next").select(F.col("id").alias("block"), "top")
    inside = F.lead("id").over(Window.partitionBy("block").orderBy(F.desc("id")))
    return blocks.withColumn("next", inside).join(below, "block", "left").select("id", F.coalesce("next", "top").alias("next"))


def with_next(docs: DataFrame) -> DataFrame:
    """Every document with the text of the next one by descending doc_id; after the last comes the first.

    Blocks of ids are ordered for themselves.  Each also gets a copy of the first document of the
    next block, so no text is ordered twice and no task sees more than a block.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.shiftright("doc_id", BLOCK_BITS).alias("block"))
    blocks = docs.groupBy("block").agg(F.max("doc_id").alias("top")).checkpoint()
    n, highest = blocks.agg(F.count(F.lit(1)), F.max("top")).first()
    order = next_lower(blocks.select(F.col("block").alias("id"))).withColumnsRenamed({"id": "to", "next": "block"})
    guests = order.join(blocks, "block", "left").select("to", F.coalesce("top", F.lit(highest)).alias("doc_id"))
    guests = F.broadcast(guests) if n <= ORDERED_AT_ONCE else guests
    both = docs.withColumn("guest", F.lit(False)).unionByName(
        docs.join(guests, "doc_id").select("doc_id", "text", F.col("to").alias("block"), F.lit(True).alias("guest")))
    order = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"))
    entries = both.repartition("block").withColumn("entries", fingerprint(F.col("text")))
    return entries.withColumns({"next_text": F.lead("text").over(order), "next_entries": F.lead("entries").over(order)}).filter("not guest").drop("block", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last third replaced by the start of the next one.

    Takes doc_id (long, unique) and text; other columns are ignored.  Returns doc_id, n_chars,
    edited_sha256, entries and edited_entries (see ``fingerprint``), and near_edited and near_next: how
    alike the text's fingerprint is to the edited text's and to the next document's.  A null text
    counts as empty.  Rows without doc_id are left out, as they have no place in the order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("doc_id is not null")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next_text", cut))
    rows = with_next(docs).withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "entries", "next_entries", fingerprint(F.col("edited")).alias("edited_entries"))
    near = lambda other: let(hashes_of(F.col("entries")), lambda own: likeness(own, hashes_of(F.col(other))))
    return rows.withColumns({"near_edited": near("edited_entries"), "near_next": near("next_entries")}).drop("next_entries")


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and how far they survive an edit of the last third."""
    shown = lambda entries: F.array_join(F.transform(entries, lambda e: F.hex(F.shiftrightunsigned(e, PLACE_BITS))), " ")
    return compare_with_edits(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_chars", "edited_sha256", shown("entries").alias("fingerprint"), shown("edited_entries").alias("edited_fingerprint"), "near_edited", "near_next")
