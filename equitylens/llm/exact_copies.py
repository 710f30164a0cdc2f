"""Exact duplicate detection by content-defined chunk recipes.

Each text is cut into chunks where its own content says so, and becomes the ordered list of its
chunks' identifiers: its recipe.  Two texts are equal when their recipes are.  A chunk's text is
moved once for each task that holds it, to verify that its identifier belongs to no other chunk;
after that only identifiers move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A chunk ends behind the first space after an e or s past its 512th character, else after 4096 characters.
CHUNKS = r"(?s).{512,4095}?(?<=[es]) |.{1,4096}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    runs = F.regexp_extract_all(text, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]+"), F.lit(0))
    lowered = F.array_join(F.transform(runs, lambda run: F.when(run < "\x80", F.lower(run)).otherwise(run)), "")
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(lowered)


def chunk_id(seed: int) -> Callable[[Column], Column]:
    return lambda chunk: F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(seed)).alias("b"))


def verified_seed(chunked: DataFrame, identify: Callable[[int], Callable[[Column], Column]]) -> int:
    """The first seed for which no two different chunks share an identifier."""
    for seed in range(100):
        chunks = chunked.select(F.explode("chunks").alias("chunk")).select(identify(seed)(F.col("chunk")).alias("id"), "chunk")
        if chunks.distinct().groupBy("id").count().filter("count > 1").isEmpty():
            return seed
    raise RuntimeError("no seed gives every chunk an identifier of its own")


def find_exact_copies(docs: DataFrame, identify: Callable[[int], Callable[[Column], Column]] = chunk_id) -> DataFrame:
    """Group texts that are identical after lower-casing A to Z; the largest doc_id of a group stays.

    Takes doc_id and text; other columns are ignored.  Returns one row for each row given: doc_id,
    keep_id (doc_id of the row that stays), group_size (rows in the group), kept and text_sha256
    (digest of the normalised text).  A null text counts as empty, and all empty texts are copies
    of each other.  Rows that repeat the doc_id that stays are all kept; a row without doc_id is
    kept only where its whole group has none.
    """
    chunked = (docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
               .select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0)).alias("chunks")))
    recipes = chunked.select("doc_id", "text_sha256", F.transform("chunks", identify(verified_seed(chunked, identify))).alias("recipe"))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return find_exact_copies(spark.read.parquet(f"{base}/documents.parquet"))
