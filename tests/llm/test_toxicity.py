"""Toxicity learned from made-up insults in two vocabularies."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.llm.columns import held_out
from tallyspark.llm.toxicity import learn, score_documents, toxicity_of
from tests.llm.corpora import documents, prose


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = [], []
    for i in range(400):
        toxic = i % 8 == 0
        words = prose(i, 40)
        if toxic:  # made-up insults: two whole words, and a stem with any ending
            words[5:5] = [["zounds", "blarg", "xyzz" + prose(i, 1)[0]][i // 8 % 3]]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = documents(spark, texts)
    marks = spark.createDataFrame(labels + [(1, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    model = learn(docs, marks)
    new = [" ".join(prose(1000 + i, 60) + extra) for i, extra in enumerate([[], ["Zounds!"], ["XYZZabc"], []])]
    scored = documents(spark, new + ["", None, "blarg " * 9000]).withColumn("score", toxicity_of(model, F.col("text")))
    assert [r.score >= 0.5 for r in scored.orderBy("doc_id").collect()] == [False, True, True, False, False, False, True]


def test_a_language_with_few_toxic_texts_has_its_own_words(spark):
    texts, labels = [], []
    for i in range(4000):
        small, toxic = i % 40 < 2, i % 4 == 0  # made-up insults, one in each of two languages
        words = prose(i, 12, "qrstuvwxyz" if small else "abcdefghijklmnop")
        if toxic and (not small or i < 240):
            words[3:3] = ["zyxwr" if small else "zounds"]
        texts.append(" ".join(words))
        labels.append((i, int(toxic and (not small or i < 240))))
    model = learn(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [" ".join(prose(9000 + i, 12, "qrstuvwxyz") + extra) for i, extra in enumerate([["zyxwr"], []])]
    scored = documents(spark, new).withColumn("score", toxicity_of(model, F.col("text")))
    assert [r.score >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True, False]


def test_every_one_of_many_languages_keeps_its_words(spark):
    languages = 12
    insults = {g: [f"zz{'abcdefghijkl'[g]}{w}" for w in prose(500 + g, 50)] for g in range(languages)}  # made up
    texts, labels = [], []
    for i in range(15000):
        language, toxic = i % languages, i // languages % 4 == 0
        words = prose(i, 12)
        if toxic:
            words[3:3] = [insults[language][(i // languages // 4 + k) % 50] for k in (0, 17)]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    model = learn(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [" ".join(prose(20000 + g, 12) + [w]) for g in insults for w in insults[g]]
    scored = documents(spark, new).withColumn("score", toxicity_of(model, F.col("text")))
    found = {r.language: r["count"] for r in scored.where("score >= 0.5").groupBy(F.floor(F.col("doc_id") / 50).alias("language")).count().collect()}
    assert len(found) == languages and min(found.values()) >= 49


def test_labels_of_held_out_documents_are_never_read(spark, tmp_path):
    texts = [" ".join(prose(i, 20) + ["zounds"] * (i % 4 == 0)) for i in range(200)]
    docs = documents(spark, texts).coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    turned = F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    found = []
    for marks in (labels, labels.withColumn("toxic", turned)):
        marks.write.mode("overwrite").parquet(str(tmp_path / "labels.parquet"))
        found.append(score_documents(spark, str(tmp_path)).orderBy("doc_id").collect())
    assert found[0] == found[1]
    assert [r.predicted for r in found[0]] == [int(r.score >= 0.5) for r in found[0]] == [int(i % 4 == 0) for i in range(200)]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn(docs, none) is None
    assert {r.s for r in docs.select(toxicity_of(None, F.col("text")).alias("s")).collect()} == {0.0}
