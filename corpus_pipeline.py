"""From raw documents to training shards.

Five stages, each written as a table that the next one reads: documents in no
known language go, one document of each group of near-duplicates stays,
documents with benchmark passages go, sources are mixed to their weights, and
the mix is cut into shards. Every stage works on all rows of the one before
and keeps the columns of `documents`; the last adds `shard` and `slot`.

Every row is judged by its own text, whatever its doc_id: rows that share one may
differ, and rows may have none. Languages are learned from the `lang` of the
documents; where no row has one, no language is known and nothing is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, hilbert_shards, language_id, ngram_join, source_mixing
from tallyspark.llm.columns import read_corpus, sent_if_small
from tallyspark.session import stage

# A document is kept when one language clearly leads; mixed texts have lower scores than plain ones.
LEAST_LANGUAGE_SCORE = 0.4
OWN_ID = "__own_id"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    found = language_id.language_of(language_id.learn(docs), F.col("text"))
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The rows with an id for each text, `OWN_ID`: the doc_id, or a high number made from the row if others share it or it is null.

    Of rows equal in doc_id and text one stays.
    """
    shared = sent_if_small(stage(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.lit(True).alias("__shared"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n"), "shared_ids"))
    marked = docs.join(shared, "doc_id", "left")
    odd = F.col("doc_id").isNull() | F.col("__shared").isNotNull()
    made = F.xxhash64("doc_id", "text").bitwiseAND(2**62 - 1).bitwiseOR(2**62)
    return marked.where(~odd).withColumn(OWN_ID, F.col("doc_id").cast("long")).unionByName(
        marked.where(odd).withColumn(OWN_ID, made).dropDuplicates([OWN_ID])).drop("__shared")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    rows = with_own_ids(docs)
    found = ngram_join.near_duplicates(rows.select(F.col(OWN_ID).alias("doc_id"), "text"))
    copies = stage(found.where("doc_id != class_id").select(F.col("doc_id").alias(OWN_ID)), "copies")
    return rows.join(sent_if_small(copies), OWN_ID, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    found = decontamination.leaks(docs, read_corpus(spark, tables_dir, "benchmark"))
    leaked = sent_if_small(stage(found.select(F.col("doc_id").alias("__id"), "text_key").distinct(), "contaminated"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (decontamination.text_key(F.col("text")) == F.col("text_key"))
    return docs.join(leaked, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mixing.mix_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return hilbert_shards.write_order(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus made from the `documents` table of a folder."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
