"""Licence detection by digests of whole normalised texts, and by the headers of source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.llm.license_texts import HEADERS, known_texts
from equitylens.llm.near_copies import few_rows

#: Spellings that count as the same, replaced in this order on both sides of a comparison.
SPELLINGS = [("licence", "license"), ("isation", "ization"), ("ising", "izing"), ("ised", "ized"), ("ise", "ize"), ("acknowledgement", "acknowledgment"),
             ("judgement", "judgment"), ("favour", "favor"), ("whilst", "while"), ("fulfil ", "fulfill "), ("copyright owner", "copyright holder"),
             ("non commercial", "noncommercial"), ("sub license", "sublicense"), ("https ", "http ")]

#: A sign anywhere, or 'copyright' with a (c) or a year anywhere behind it, or a (c) with a year.  Licences themselves
#: speak of copyright holders, notices or treaties, and such words may come first in a wrapped line.
COPYRIGHT_LINE = (r"©|^(portions )?copyright (?!(holder|owner|notice|statement|license|law|treaty|interest|and|or)s?\b)((c )?yyyy|(c )?year|by|(.* )?(c|\d{4}))( |$)"
                  r"|^c (.* )?\d{4}( |$)|^all rights reserved$")


def normalised_lines(text: Column) -> Column:
    """Lines in lower case without punctuation; copyright lines and empty lines are left out."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    for other, usual in SPELLINGS:
        words = F.replace(words, F.lit(other), F.lit(usual))
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


#: What of a text is compared with the known ones.
HEADER, LINE, WHOLE = range(3)


def find_licenses(docs: DataFrame, known: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Find the documents whose whole text, or a whole line, is a known licence text.

    ``docs`` has doc_id and text, ``known`` license and text (a licence may have several texts);
    other columns are ignored.  ``headers`` has the same columns: a few short passages that state a
    licence wherever they stand, also across lines, unless the whole text is a licence (which may quote
    them).  Texts are compared after normalising case, punctuation, copyright
    lines and equivalent spellings.  Returns one row for each row given: doc_id, licenses (distinct
    identifiers, sorted), whole_text (the text as a whole is a licence) and n_lines (lines that are
    one).  A text that is null or has no words matches nothing.  Rows that share a doc_id, or have none, each
    get what their own text states.
    """
    joined = lambda lines: F.array_join(lines, " ")
    passages = [] if headers is None else [r[0] for r in headers.select(joined(normalised_lines(F.col("text")))).distinct().collect()]
    known = known.select("license", "text") if headers is None else known.select("license", "text").union(headers.select("license", "text"))
    digests = (known.select("license", F.sha2(joined(normalised_lines(F.col("text"))), 256).alias("digest"))
               .filter(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.sort_array(F.collect_set("license")).alias("licenses")))
    lines = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", normalised_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    lines = lines.select("row", "doc_id", "lines", joined("lines").alias("words"))
    unit = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    units = [F.array(unit(WHOLE, F.col("words"))), F.transform("lines", lambda line: unit(LINE, line))]
    if passages:
        stated = [F.when(F.contains(F.concat(F.lit(" "), "words", F.lit(" ")), F.lit(f" {x} ")), F.lit(x)) for x in passages]
        units.append(F.transform(F.array_compact(F.array(*stated)), lambda x: unit(HEADER, x)))
    every = lambda licenses: F.array_sort(F.array_distinct(F.flatten(F.collect_set(licenses))))
    # Every row has a whole text, so each is grouped with what was found in it and none is lost.
    found = lines.select("row", "doc_id", F.inline(F.concat(*units))).select("row", "doc_id", "kind", F.sha2("text", 256).alias("digest"))
    found = found.join(few_rows(digests), "digest", "left").withColumn("kind", F.when(F.col("licenses").isNotNull(), F.col("kind")))
    whole = F.coalesce(F.max("kind") == WHOLE, F.lit(False))
    return found.groupBy("row", "doc_id").agg(
        F.when(whole, every(F.when(F.col("kind") != HEADER, F.col("licenses")))).otherwise(every(F.col("licenses"))).alias("licenses"),
        whole.alias("whole_text"), F.count_if(F.col("kind") == LINE).alias("n_lines")).drop("row")


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document's text, lines or file header state."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    headers = spark.createDataFrame(HEADERS, "license string, text string")
    return find_licenses(spark.read.parquet(f"{base}/documents.parquet"), known, headers)
