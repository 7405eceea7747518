"""Quality learned from small made-up texts: running prose is good, repeated and shouted words are not."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.columns import held_out
from tallyspark.llm.quality import in_parts, learn, quality_of, score_documents
from tests.llm.corpora import documents, prose

WORDS = prose(5, 60)


def running(seed: int) -> str:
    return " ".join(prose(seed, 30) + WORDS[seed % 30:seed % 30 + 30])


def junk(seed: int) -> str:
    stuck, shouted = prose(seed, 2), prose(seed + 1, 30)
    return " ".join([stuck[0]] * 20 + [stuck[1]] * 30) if seed % 2 else "!! ".join(shouted).upper()


def corpus(spark):
    texts = [junk(i) if i % 5 < 2 else running(i) for i in range(300)]
    return documents(spark, texts), [(i, int(i % 5 >= 2)) for i in range(300)]


def test_held_out_accuracy_columns_and_odd_rows(spark, tmp_path):
    docs, marks = corpus(spark)
    odd = documents(spark, [None, "", " \n ", running(7) + " " + running(8) * 500], first=1000)
    docs = docs.unionByName(odd)
    labels = spark.createDataFrame([*marks, (3, None), (None, 1), (3, 1), (1000, 0)], "doc_id long, quality int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scored = score_documents(spark, str(tmp_path))
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    found = {r.doc_id: r for r in scored.join(docs.select("doc_id", held_out(F.col("doc_id")).alias("out")), "doc_id").collect()}
    assert all(r.held_out == r.out and r.predicted == (r.score >= 0.3) for r in found.values())
    assert [found[i].predicted for i in range(300) if found[i].held_out] == [int(i % 5 >= 2) for i in range(300) if found[i].held_out]
    assert found[1000].score == found[1001].score == found[1002].score and found[1003].predicted == 1


def test_labels_of_held_out_documents_are_never_read(spark):
    docs, marks = corpus(spark)
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    turned = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = learn(docs.coalesce(1), labels), learn(docs.coalesce(1), turned)
    assert one.bias == other.bias and np.array_equal(one.odds, other.odds)


def test_long_texts_in_parts(spark):
    texts = ["", "ab cd", "ab " * 40, "x" * 95, "end"]
    parts = list(in_parts(texts, 30))
    assert all(sum(map(len, p)) <= 30 for _, p in parts)
    assert {i for places, _ in parts for i in places} == set(range(5))
    joined = dict.fromkeys(range(5), "")
    for places, some in parts:
        for place, part in zip(places, some, strict=True):
            joined[place] += part
    assert list(joined.values()) == texts


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a text", None])
    model = learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.s for r in docs.select(quality_of(model, F.col("text")).alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(quality_of(model, F.col("text"))).count() == 0
