"""Ranked search against scoring every document by hand, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm import lexical_search
from tallyspark.llm.lexical_search import search
from tests.llm.corpora import documents, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_hand(docs, items, most=20):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            m = 100 - 25 + (25 * sum(held.values()) * n_docs) // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * held[t]) // (1000 * held[t] + 12 * m))
                for t in terms(text) if held[t]), doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:most], 1)]
    return sorted(out)


def test_against_scoring_every_document(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = prose(1, 120) + ["Éa", "éa", "x9", "日本語"]
    texts = ["-".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=draw.randint(0, 80))) for _ in range(700)]
    texts += [None, "", "...", texts[5], texts[5], "x9 " * 5000, texts[6].upper()]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(40)]
    items += [(50, texts[5]), (51, None), (52, "unheard"), (53, "x9 X9 x9"), (54, vocabulary[0])]
    docs = documents(spark, texts).repartition(3)
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string")
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 9, F.col("doc_id")))
    wanted = [row for row in ranked_by_hand(list(enumerate(texts)), items, 21) if row[2] != 9]
    wanted = sorted((item, sum(w[0] == item and w[1] <= rank for w in wanted), *rest) for item, rank, *rest in wanted)
    wanted = [row for row in wanted if row[1] <= 20]
    assert sorted(map(tuple, search(docs, queries).collect())) == wanted
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 50)
    monkeypatch.setattr(lexical_search, "OPENED", 3)
    assert sorted(map(tuple, search(docs, queries, group_terms=200).collect())) == wanted


def test_empty_tables(spark):
    docs = documents(spark, ["a b", "b"])
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, queries).count() == 1
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0
