"""What classifiers learn from, how well they do on texts that taught nothing, and what the pipeline keeps."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from scoreline.llm import language_id, toxicity
from scoreline.llm.shared import sample_of_each


def test_a_sample_holds_each_label_however_often_rows_repeat(spark):
    rows = [("a", 1)] * 5000 + [("a", i) for i in range(3000)] + [("b", i) for i in range(7)] + [("c", 5)] * 400 + [(None, 1)]
    found = sample_of_each(spark.createDataFrame(rows, "label string, id long"), "label", 100, "id").toPandas()
    assert found.groupby("label").size().to_dict() == {"a": 100, "b": 7, "c": 1}
    assert not found.duplicated().any()


def test_an_id_with_both_labels_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (3, None), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (3, 1), (None, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity.labelled_sample(docs, labels, 10).collect()] == [(1, 1, "a")]


def test_held_out_texts_are_classified_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    language = language_id.document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = language.where("lang_pred != 'und' and lang is not null").agg(F.count_if(F.expr("lang_pred = lang")), F.count("*")).first()
    assert n > 100 and right >= 0.99 * n
    toxic = toxicity.document_toxicity(docs, labels).where("held_out").join(labels, "doc_id")
    share = {r["toxic"]: r["share"] for r in toxic.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.8 and share[0] < 0.03, share


def test_what_each_stage_of_the_pipeline_keeps(spark, tmp_path):
    # made-up articles: each has words of its own, so that only the planted copies are alike
    stems = ["window", "garden", "river", "market", "story", "winter", "paper", "music"]
    text = lambda i: " ".join(f"the {stems[(i + j) % 8]} of {stems[(i * j) % 8]}{chr(97 + i % 26)}{chr(97 + j % 26)}" for j in range(60))
    rows = [(i, text(i), "en") for i in range(24)]
    rows += [(100, text(3) + " ", "en"), (101, text(3).replace("the", "\tthe"), "en"), (102, text(4) + " indeed", "en"), (103, None, "en"), (104, "12 %", None)]
    phrase = " ".join(f"quite{chr(97 + k)}" for k in range(14))
    rows.append((105, f"{phrase} and the river {text(30)[:80]}", "en"))
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", phrase)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, gone = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        gone.append({r[0] for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()})
        docs = kept
    # a text with a further space at its end differs by it, but not in its words
    assert gone[0] == {103, 104} and gone[1] | gone[2] == {100, 101, 102} and gone[3] == {105}
    assert {r[0] for r in corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").collect()} == set(range(24))
