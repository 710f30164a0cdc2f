"""Merkle manifests against a plain tree built level by level."""

import hashlib
import string
import zlib

from pyspark.sql import functions as F

from equitylens.llm import manifest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over nodes, and for each node its siblings before and behind it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // 8 * 8
            paths[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 8])))
        nodes, at = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r.lang, []).append(r)
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    grown = {}
    for t in order:
        held = sorted(((r.doc_id is not None, r.doc_id, leaf(r[f] for f in FIELDS), r) for r in trees[t]), key=lambda x: x[:3])
        grown[t] = (*climb([x[2] for x in held]), held)
    root, tops = climb([grown[t][0] for t in order])
    out = []
    for t, top in zip(order, tops):
        subroot, paths, held = grown[t]
        for path, (_, _, own, r) in zip(paths, held):
            node = own if zlib.crc32(str(r.doc_id).encode()) % 3 else leaf(r[f].translate(LOWER) if f == "text" and r.text else r[f] for f in FIELDS)
            for before, behind in path + top:
                node = sha(before + node + behind)
            out.append((r.doc_id, own, subroot, root, sha("".join(b + c for b, c in path + top)), node, node == root))
    return out


def check(rows, got):
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_all_documents(spark, data_root):
    base = f"{data_root}/odd"
    rows = spark.read.parquet(f"{base}/documents.parquet").collect()
    got = manifest.manifest_report(spark, base).collect()
    check(rows, got)
    assert {r.verified for r in got} == {True, False}


def test_several_layers_and_odd_rows(spark, tmp_path):
    """Trees of 1, 8, 9, 513 and 4700 rows, one without a name; nulls, long texts and a repeated id, made up for the test."""
    sizes = {None: 1, "": 8, "É": 9, "a": 513, "b": 4700}
    rows = [(1000 * k + i, None if i % 7 == 0 else "Word " * (i % 5), lang, "s" if i % 3 else None, None if i % 11 == 0 else i, "x")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(5, "X" * 300000, "b", None, 1, "x"), (5, "again", "b", None, 1, "x"), (5, "again", "b", None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, node string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check(docs.collect(), manifest.manifest_report(spark, str(tmp_path)).collect())


def test_empty_table_and_any_columns(spark):
    docs = spark.createDataFrame([(3, "b", 1.5), (1, "a", None), (None, "a", 2.5)], "at long, path string, size double")
    proofs = manifest.build_manifest(docs, docs.columns, tree="path", rank="at")
    assert proofs.filter(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
    assert manifest.build_manifest(docs.limit(0), docs.columns, tree="path", rank="at").count() == 0
