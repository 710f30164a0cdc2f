"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is stored as Parquet and
read again as the next stage's documents.  All stages but the last return the columns they were
given.  Documents are matched by doc_id, which should be unique: rows that share one go only if every one
of them is rejected, and a row without doc_id passes all filters unchanged.  Texts may be null or empty,
and a table may have no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.llm import exact_copies, languages, near_copies, packing, passages
from equitylens.sources.storage import job_dir


#: Languages to train on; texts in any other one go.
LANGUAGES = ("de", "en", "es", "fr")


def without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """The documents but for those whose verdict, a condition on a row with their doc_id, is to reject them."""
    gone = verdicts.groupBy("doc_id").agg(F.bool_and(F.expr(rejected)).alias("gone")).filter("gone")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are mostly in a language not wanted, or in none: null, or without a letter.

    The languages are learned from the documents' own labels.  Without any label, all texts with a letter stay.
    """
    labelled = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    wanted = ", ".join(f"'{lang}'" for lang in LANGUAGES)
    return without(docs, languages.identify_languages(docs, labelled), f"lang_pred IS NOT NULL AND lang_pred NOT IN ({wanted})")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest doc_id."""
    return without(docs, exact_copies.find_exact_copies(docs), "NOT kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, keep the document with the smallest doc_id."""
    return without(docs, near_copies.find_near_copies(docs), "component_id <> doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of fifty words and more out of all documents but the first that has them.

    A document of which nothing is left is dropped; n_chars, where given, follows the new text.
    """
    cut = (passages.remove_repeated_passages(docs).filter("n_removed > 0 and doc_id is not null").dropDuplicates(["doc_id"])
           .select("doc_id", F.col("text").alias("_text_left"), (F.col("n_removed") < F.col("n_words")).alias("_words_left")))
    changed = F.col("_text_left").isNotNull()
    out = docs.join(cut, "doc_id", "left").filter(F.coalesce("_words_left", F.lit(True))).withColumn("text", F.coalesce("_text_left", "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", keep_wanted_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
