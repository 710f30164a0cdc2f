"""URL filtering by host and path rules, held in Bloom filter cascades.

A rule is a key: a host with the start of a path.  The first filter of a cascade encodes the
listed keys; each further one encodes the keys that the one before lets through wrongly, out of
every key that occurs in the corpus.  For those keys the cascade answers exactly, so rules are
applied in the scan of the pages, without a join.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


#: English pages of example.com are blocked except on www; Spanish and French pages of .net hosts are blocked.
LANGUAGE_RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
                  Rule("net", "/es/", "block"), Rule("net", "/fr/", "block")]


class Bloom(NamedTuple):
    bits: np.ndarray
    probes: int
    level: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Bit numbers of each key, a pair of hashes."""
        step = np.arange(1 + 97 * self.level, 1 + 97 * self.level + self.probes, dtype=np.uint64)
        mixed = (keys[:, :1] + step * (keys[:, 1:] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(20)) % np.uint64(len(self.bits))

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self.places(keys)].all(axis=1)


def bloom(keys: np.ndarray, wrong: float, level: int) -> Bloom:
    """A filter that holds ``keys`` and lets about a share ``wrong`` of other keys through."""
    probes = max(1, round(-math.log2(wrong)))
    made = Bloom(np.zeros(max(64, math.ceil(len(keys) * probes / math.log(2))), dtype=bool), probes, level)
    made.bits[made.places(keys)] = True
    return made


def listed(cascade: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Keys that leave the cascade at an odd level are listed: that level holds the wrong ones only."""
    inside, open_ = np.zeros(len(keys), dtype=bool), np.arange(len(keys))
    for k, level in enumerate(cascade):
        open_ = open_[level.has(keys[open_])]
        inside[open_] = k % 2 == 0
    return inside


def hashed(key: str | Column) -> Column:
    """Two independent hashes; the cascade tells keys apart by both."""
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def pairs(hashes: pa.Array) -> np.ndarray:
    """The hash pairs of keys in a column that holds a list of two hashes for each."""
    return hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64).reshape(-1, 2)


def build_cascade(spark: SparkSession, keys: list[str], corpus_keys: DataFrame, n_corpus: int) -> list[Bloom]:
    """A cascade that answers exactly for ``keys`` and for every key in ``corpus_keys`` (column key).

    The first level is sized so that about as many corpus keys pass it wrongly as there are
    ``keys``, which bounds what the driver gathers by the length of the list.
    """
    if not keys:
        return []
    own = spark.createDataFrame([(k,) for k in keys], "key string").select(hashed("key").alias("h")).toPandas()
    own = np.array(own["h"].tolist(), dtype=np.int64).view(np.uint64)
    cascade = [bloom(own, min(0.5, len(keys) / max(n_corpus, 1)), 0)]
    first = F.arrow_udf(lambda h: pa.array(cascade[0].has(pairs(h))), "boolean")
    passed = corpus_keys.select("key", hashed("key").alias("h")).filter(first("h")).distinct().collect()
    wrong = np.array([r["h"] for r in passed if r["key"] not in set(keys)], dtype=np.int64).view(np.uint64).reshape(-1, 2)
    held, others = own, wrong
    while len(others):
        cascade.append(bloom(others, 0.5, len(cascade)))
        held, others = others, held[cascade[-1].has(held)]
    return cascade


def membership(cascade: list[Bloom]) -> Callable[[pa.Array], pa.Array]:
    """Tell for lists of hashed keys which of them are listed."""

    def held(h: pa.Array) -> pa.Array:
        sizes = np.concatenate(([0], np.cumsum(h.value_lengths().to_numpy(zero_copy_only=False))))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(listed(cascade, pairs(h.flatten()))))

    return held


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    Takes page_id and url; other columns are ignored.  Returns page_id, host, path, rule (host and
    path of the rule, or null) and verdict (``otherwise`` where no rule fits).  A rule fits its host and
    all subdomains where the url's path starts with the rule's; of two that are equally long the
    one with the longer host wins.  A url that is null or has no ``://`` has an empty host and path.
    Rules are a list on the driver; of a rule given twice the last verdict holds.
    """
    spark, verdicts = pages.sparkSession, {r.host + r.path: r.verdict for r in rules}
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", rest.alias("rest")).select(
        "page_id", F.regexp_extract("rest", r"(?s)^[^/?#]*", 0).alias("host"), F.regexp_extract("rest", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"))
    parts = parts.withColumn("host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    if not verdicts:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    labels = F.array(*[F.lit(n) for n in sorted({r.host.count(".") + 1 for r in rules})])
    lengths = F.array(*[F.lit(n) for n in sorted({len(r.path) for r in rules})])
    hosts = F.transform(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.char_length("path")), lambda n: F.left("path", n))
    ranked = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (F.char_length(h) + F.char_length(p)).alias("length"), F.char_length(h).alias("host_length"), F.concat(h, p).alias("key")))))
    parts = parts.withColumn("keys", F.transform(F.sort_array(F.array_distinct(ranked), asc=False), lambda k: k["key"]))
    corpus_keys = parts.select(F.explode("keys").alias("key"))
    n_corpus = corpus_keys.agg(F.approx_count_distinct("key")).first()[0]
    for verdict in sorted(set(verdicts.values())):
        cascade = build_cascade(spark, [k for k, v in verdicts.items() if v == verdict], corpus_keys, n_corpus)
        parts = parts.withColumn(f"is_{verdict}", F.arrow_udf(membership(cascade), "array<boolean>")(F.transform("keys", hashed)))
    found = F.array(*[F.array_position(f"is_{v}", True) for v in sorted(set(verdicts.values()))])
    place = F.array_min(F.filter(found, lambda n: n > 0))
    verdict = F.coalesce(*[F.when(F.array_position(f"is_{v}", True) == place, v) for v in sorted(set(verdicts.values()))], F.lit(otherwise))
    return parts.select("page_id", "host", "path", F.when(place.isNotNull(), F.element_at("keys", place.cast("int"))).alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge all page urls by the language rules."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"), LANGUAGE_RULES)
