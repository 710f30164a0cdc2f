"""Language identification: held-out accuracy, mixed texts and odd rows."""

import re

import numpy as np

from equitylens.llm import languages


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    rows = languages.language_report(spark, base).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    right = np.mean([r.lang == r.lang_pred for r in held])
    assert right >= 0.97, (right, [(r.lang, r.lang_pred, r.score, r.text[:80]) for r in held if r.lang != r.lang_pred][:10])


def test_mixed_and_odd_texts(spark):
    # Texts made up for the test.
    en, de = "the quick brown fox jumps over the lazy dog and then the other one ", "der schnelle braune fuchs springt über den faulen hund und dann ein anderer "
    labelled = spark.createDataFrame([(1, en * 5, "en", "x"), (2, de * 5, "de", "x"), (3, None, "en", "x"), (4, en, None, "x")],
                                     "doc_id long, text string, lang string, score string")
    rows = [(1, en), (2, de * 40 + en * 15), (3, None), (4, ""), (5, "123 !?"), (6, "é"), (1, en), (7, de * 3000)]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, languages string")
    got = {r.doc_id: r for r in languages.identify_languages(docs, labelled).collect()}
    assert got[1].lang_pred == "en" and [x.lang for x in got[1].languages] == ["en"]
    assert got[2].lang_pred == "de" and [x.lang for x in got[2].languages] == ["de", "en"]
    assert 0.6 < got[2].score < 0.85 and got[7].lang_pred == "de"
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (3, 4, 5)) and got[6].lang_pred in ("de", "en")
    assert languages.identify_languages(docs.limit(0), labelled).count() == 0
    assert {r.lang_pred for r in languages.identify_languages(docs, labelled.limit(0)).collect()} == {None, "und"}


#: One sentence in each of five languages, made up for the test.
FIVE = {"en": "the quick brown fox jumps over the lazy dog and then the other one ", "de": "der schnelle braune fuchs springt über den faulen hund und dann ein anderer ",
        "it": "la volpe veloce salta sopra il cane pigro e poi anche sopra un altro ", "fi": "nopea ruskea kettu hyppää laiskan koiran yli ja sitten vielä toisen ",
        "pl": "szybki brązowy lis przeskakuje nad leniwym psem a potem nad innym "}


def test_a_text_may_have_any_number_of_languages(spark):
    labelled = spark.createDataFrame([(k, t * 9, lang) for k, (lang, t) in enumerate(FIVE.items())], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "".join(t * 12 for t in FIVE.values())), (2, FIVE["fi"] * 5)], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.identify_languages(docs, labelled).collect()}
    assert {x.lang for x in got[1].languages} == set(FIVE) and got[1].score < 0.3
    assert [x.lang for x in got[2].languages] == ["fi"]


def test_equals_a_plain_search(spark, data_root):
    """Every size of set is fitted word by word, and the best value after the penalty wins."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    langs, table = languages.learn(docs)
    rows = {r.doc_id: r for r in languages.identify_languages(docs, docs).collect()}
    checked = 0
    for r in docs.limit(60).collect():
        text = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in (r.text or "").encode())
        words = []
        for m in re.finditer(rb"[^ ]+", text):
            # A word is read up to the next one, so that its last letters are seen with the gap behind them.
            following = re.compile(rb"[^ ]").search(text, m.end())
            stop = following.start() if following else len(text)
            shown = (b"  " + (r.text or "").encode())[m.start():stop + 2]
            found = languages.trigrams(np.frombuffer(shown, np.uint8))[2:]
            words.append(table[found].sum(axis=0))
        if not words:
            continue
        likely = np.exp(np.maximum(np.array(words) - np.max(words, axis=1, keepdims=True), -30))

        def fit(allowed, rounds):
            share = allowed / allowed.sum()
            for _ in range(rounds):
                belongs = likely * share
                share = (belongs / belongs.sum(axis=1, keepdims=True)).mean(axis=0)
            return share, np.log(likely @ share).sum()

        order = np.argsort(-fit(np.ones(len(langs)), 10)[0], kind="stable")
        fits = []
        for size in range(1, len(langs) + 1):
            share, reached = fit(np.isin(np.arange(len(langs)), order[:size]).astype(float), 5)
            fits.append((reached - (size - 1) * (1 + 0.5 * np.log(len(words))), share))
        best = max(fits, key=lambda f: f[0])[1]
        assert rows[r.doc_id].lang_pred == langs[int(np.argmax(best))]
        assert abs(rows[r.doc_id].score - best.max()) < 1e-3
        checked += 1
    assert checked > 40
