"""The stages of the corpus pipeline, each on the tables of the one before."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline
from tests.llm.corpora import documents, prose


def test_decisions_take_effect(spark, tmp_path):
    leak = " ".join(prose(900, 40))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(prose(i, 60)) for i in range(60)]
    texts += [texts[0], texts[1] + " more", "12 34", None, texts[2][:80] + " " + leak]
    docs = documents(spark, texts, sources=["a", "b", None, "c", "d"] * 13)
    docs = docs.unionByName(docs.where("doc_id = 5"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, apply in pipeline.STAGES:
        docs = apply(spark, docs, str(tmp_path))
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert set(kept["language_id"]) == set(range(65)) - {62, 63}
    assert kept["near_duplicates"] == Counter(set(range(65)) - {60, 61, 62, 63})
    assert set(kept["decontamination"]) == set(range(60))
    assert set(kept["source_mix"]) <= set(range(60)) and max(kept["source_mix"].values()) <= 2
    assert kept["shards"] == kept["source_mix"]
    assert {"shard", "slot"} <= set(docs.columns)
    assert pipeline.run(spark, str(tmp_path)).count() == sum(kept["shards"].values())


def test_rows_under_one_id_or_none_are_judged_by_their_text(spark, tmp_path):
    leak = " ".join(prose(900, 40))
    benchmark = [(1, leak)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(prose(i, 60)) for i in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, leak), (None, leak), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'web' AS source", "9 AS n_chars")
    for name, apply in pipeline.STAGES[1:3]:
        docs = apply(spark, docs, str(tmp_path)).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
