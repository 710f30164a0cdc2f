"""Licence look-up on spelling variants, and on the notices that the sample documents end with."""

import hashlib
import re
import textwrap

import regex

from equitylens.llm import license_scan
from equitylens.llm.license_texts import BSD_3, HEADERS, ISC, LONG_TEXTS, MIT, known_texts


def test_variants_and_odd_texts(spark):
    known = spark.createDataFrame([(*k, "x") for k in known_texts()], "license string, text string, doc_id string")
    # Texts made up for the test from the known ones.
    texts = [
        ("The MIT Licence\n\nCopyright (c) 2020 A. Person\n\n" + MIT.lower().replace(",", " ;"), ["MIT"], True, 0),
        ("© 2019 Someone\n" + ISC.replace(". ", ".\n"), ["ISC"], True, 0),
        ("Some prose.\n  LICENSED under the Apache License - Version 2.0!\nReleased under the MIT license", ["Apache-2.0", "MIT"], False, 2),
        ("Released under the MIT License.", ["MIT"], True, 1),
        (MIT + " Also, buy me a drink.", [], False, 0), ("Licensed under the MIT License or later", [], False, 0),
        (None, [], False, 0), ("", [], False, 0), ("!!\n...", [], False, 0), ("word " * 40000, [], False, 0),
    ]
    docs = spark.createDataFrame([(i, t[0], 1) for i, t in enumerate(texts)], "doc_id long, text string, license int")
    rows = sorted(license_scan.find_licenses(docs, known).collect())
    assert [tuple(r)[1:] for r in rows] == [t[1:] for t in texts]
    assert license_scan.find_licenses(docs.limit(0), known).count() == 0
    assert license_scan.find_licenses(docs, known.limit(0)).filter("size(licenses) > 0").count() == 0


def test_every_notice_is_found(spark, data_root):
    base = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    rows = license_scan.license_report(spark, base).collect()
    noticed = {i for i, t in texts.items() if re.search(r"(?m)^.*[Ll]icensed? .*$|^.*License\.$", t or "")}
    assert len(rows) == len(texts) and noticed and {r.doc_id for r in rows if r.licenses} == noticed


def test_copyright_lines_with_names_first_and_wrapped_texts(spark):
    known = spark.createDataFrame(known_texts(), "license string, text string")
    # Copyright lines made up for the test.
    owners = ["Copyright (c) Microsoft Corporation.", "Copyright (c) Jane Doe 2019", "Copyright Jane Doe, 2019-2021", "Jane Doe © 2019", "(c) Jane Doe 2019",
              "Copyright (c) <year> <copyright holders>", "Portions Copyright (C) 1998 Jane Doe", "Copyright 2019 Jane Doe. All rights reserved."]
    texts = [f"MIT License\n\n{owner}\n\n{MIT}" for owner in owners] + [MIT.replace("OR COPYRIGHT", "OR\nCOPYRIGHT")] + ["\n".join(textwrap.wrap(MIT, n)) for n in range(20, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    missed = [texts[r.doc_id] for r in license_scan.find_licenses(docs, known).collect() if r.licenses != ["MIT"] or not r.whole_text]
    assert not missed


def test_long_texts_and_file_headers(spark):
    known, headers = (spark.createDataFrame(x, "license string, text string") for x in (known_texts(), HEADERS))
    full = {path.stem: path.read_text() for path in LONG_TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} == set(full)
    apache = full["Apache-2.0"]
    header = apache[apache.index("Copyright [yyyy]"):].replace("[yyyy] [name of copyright owner]", "2019 A. Person")
    gnu = full["GPL-3.0-only"]
    program = gnu[gnu.index("    This program is free"):gnu.index("Also add information")]
    commented = lambda text: "/*\n" + "".join(f" * {line.strip()}\n" for line in text.splitlines()) + " */\nint x = 1;\n"
    texts = [(text, [name], True) for name, text in full.items()]
    texts += [(apache[:apache.index("APPENDIX")], ["Apache-2.0"], True), (apache.replace("[yyyy] [name of copyright owner]", "2019 A. Person"), ["Apache-2.0"], True),
              (gnu.replace("https:", "http:"), ["GPL-3.0-only"], True),
              (BSD_3, ["BSD-3-Clause"], True), (commented(header), ["Apache-2.0"], False), (commented(program), ["GPL-3.0-or-later"], False),
              (commented(program.replace("either version 3 of the License, or", "version 3 of the License.")).replace("(at your option) any later version.", ""), ["GPL-3.0-only"], False)]
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sorted(license_scan.find_licenses(docs, known, headers).collect())
    assert [(r.licenses, r.whole_text) for r in rows] == [t[1:] for t in texts]


def test_rows_keep_their_own_licences(spark):
    """Rows without doc_id and rows that share one are told apart."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    rows = [(None, MIT), (None, "prose"), (7, MIT), (7, ISC), (7, "prose\nReleased under the MIT License"), (8, "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((str(r.doc_id), r.licenses, r.whole_text, r.n_lines) for r in license_scan.find_licenses(docs, known).collect())
    assert got == [("7", ["ISC"], True, 0), ("7", ["MIT"], False, 1), ("7", ["MIT"], True, 0), ("8", [], False, 0), ("None", [], False, 0), ("None", ["MIT"], True, 0)]


def plain_lines(text):
    text = regex.sub(r"[^\p{L}\p{N}\n©]+", " ", (text or "").lower())
    for other, usual in license_scan.SPELLINGS:
        text = text.replace(other, usual)
    lines = [line.strip(" ") for line in text.split("\n")]
    return [line for line in lines if line and not re.search(license_scan.COPYRIGHT_LINE, line)]


def test_equals_a_plain_look_up(spark, data_root):
    base, digests = f"{data_root}/odd", {}
    for name, text in [*known_texts(), *HEADERS]:
        digests.setdefault(hashlib.sha256(" ".join(plain_lines(text)).encode()).digest(), set()).add(name)
    find = lambda text: digests.get(hashlib.sha256(text.encode()).digest(), set()) if text else set()
    want = []
    for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        lines = plain_lines(r.text)
        whole, single = find(" ".join(lines)), [found for line in lines if (found := find(line))]
        stated = [find(x) for _, text in HEADERS if f" {(x := ' '.join(plain_lines(text)))} " in f" {' '.join(lines)} "]
        want.append((r.doc_id, sorted(set().union(whole, *single, *([] if whole else stated))), bool(whole), len(single)))
    assert sorted(map(tuple, license_scan.license_report(spark, base).collect())) == sorted(want)
