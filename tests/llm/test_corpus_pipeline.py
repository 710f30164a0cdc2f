"""The pipeline on small made-up documents: each stage's decisions take effect, clean documents stay."""

import corpus_pipeline


def test_stages(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    long, shared = words("a", 200), words("s", 60)
    rows = [(1, long), (2, long.upper()), (3, long + " more words here"), (4, words("b", 80) + "\n" + shared), (5, shared + "\n" + words("c", 80)),
            (6, "123 !!"), (7, None), (8, words("d", 30)), (9, words("e", 3000))]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, len(t or ""), "x") for i, t in rows], "doc_id long, text string, lang string, n_chars int, keep_id string")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_next = stage(spark, docs, "").checkpoint()
        assert docs_next.schema == docs.schema
        docs = docs_next
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == {1, 2, 3, 4, 5, 8, 9} and left[1] == left[0] - {1} and left[2] == left[1] - {3}
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert left[3] == left[2] and texts[5] == (words("c", 80), len(words("c", 80))) and texts[4][0].endswith(shared)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == left[3]


def test_unwanted_languages_and_missing_labels(spark):
    # Sentences made up for the test.
    texts = {"en": "the quick brown fox jumps over the lazy dog and then the other one ", "it": "la volpe veloce salta sopra il cane pigro e poi anche sopra un altro "}
    rows = [(k, text * n, lang) for k, (lang, text, n) in enumerate((lang, text, n) for lang, text in texts.items() for n in (3, 5, 9))] + [(9, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda docs: {r.doc_id for r in corpus_pipeline.keep_wanted_languages(spark, docs, "").collect()}
    assert kept(docs) == {0, 1, 2} and kept(docs.drop("lang")) == {0, 1, 2, 3, 4, 5}


def test_repeated_ids_lose_no_text(spark):
    """Two rows share an id; one is a copy, the other is like nothing else."""
    docs = spark.createDataFrame([(1, "some words that come twice"), (2, "some words that come twice"), (1, "a text of its own")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert {r.text for r in stage(spark, docs, "").collect()} == {"some words that come twice", "a text of its own"}


def test_empty_table_and_run(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 100
