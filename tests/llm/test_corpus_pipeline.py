"""Stages of the corpus pipeline on small rows made up for the tests, with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tradewind.llm import mixing
from tradewind.session import new_work_dir

COLUMNS = "doc_id long, text string, source string"


def test_texts_that_share_an_id_are_kept_unless_alike(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(5, one, "x"), (5, two, "x"), (5, one, "x"), (3, two, "y"), (None, one, "x"), (None, three, "x"), (8, None, "x")]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, got)) == Counter([(5, one, "x"), (3, two, "y"), (None, one, "x"), (None, three, "x"), (8, None, "x")])


def test_mix_repeats_each_row_by_its_own_copies(spark):
    rows = [((None, 7, k)[k % 3], f"text {k}" + " w" * (k % 5), "ab"[k % 2]) for k in range(60)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = Counter(r["text"] for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    assert sum(got.values()) == sum(r["copies"] for r in mixing.mix_sources(docs).collect())
    assert max(got.values()) <= mixing.COPIES and {text for id_, text, _ in rows if id_ is None} & set(got)


def test_columns_with_names_that_stages_use_are_passed_on(spark):
    rows = [(k, f"{word} number {k} of the {word}s", lang, "x", "own", 5, 0.5, False, 7.0, k)
            for k, (word, lang) in enumerate([("house", "en"), ("katze", "de")] * 20)]
    docs = spark.createDataFrame(rows, COLUMNS.replace("source", "lang string, source") + ", lang_pred string, copies int, "
                                 "score double, accepted boolean, toxicity double, row long")
    folder = new_work_dir(spark, "labels")
    spark.createDataFrame([(k, 0) for k in range(40)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        got = stage(spark, docs, folder)
        assert got.schema.names == docs.schema.names and {tuple(r) for r in got.collect()} <= set(rows) and not got.isEmpty()
