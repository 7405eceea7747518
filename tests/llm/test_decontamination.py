"""Benchmark passages in documents: whole, changed, shifted, and none."""

from __future__ import annotations

import random

from tallyspark.llm.decontamination import MASKS, contaminated, overlaps
from tests.llm.corpora import documents, prose


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [prose(i, 40) for i in range(6)] + [prose(77, 4)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (3, "")], "item_id long, text string")
    changed = [w if i % 7 else "other" for i, w in enumerate(items[1])]
    inserted = items[2][:20] + ["new", "words"] + items[2][20:]
    noise = [prose(100 + i, 60) for i in range(5)]
    texts = [" ".join(w) for w in (
        noise[0] + items[0], changed + noise[1], noise[2][:7] + inserted, items[3][:8] + noise[3], noise[4], items[6])]
    texts += [None, "", " ".join(prose(4, 12000) + items[4]), "\n".join(items[5]).upper() + "!"]
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect())
    assert found == [(0, 0), (1, 1), (2, 2), (5, 6), (8, 4), (9, 5)]
    in_blocks = overlaps(docs, benchmark, block_seeds=100).collect()
    assert sorted(in_blocks) == sorted(overlaps(docs, benchmark).collect())
    assert contaminated(docs.unionByName(docs), benchmark).count() == 6
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_repeated_phrases_and_shared_ids(spark):
    item, short, two = prose(1, 40), prose(2, 5), prose(3, 2)
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short)), (2, " ".join(two))], "item_id long, text string")
    noise = [prose(100 + i, 9) for i in range(9)]
    texts = [
        noise[0] + item[:7] + noise[1] + item[:7] + noise[2] + item[:7],  # seven words of the item, three times
        noise[3] + short + noise[4], noise[5] + short[:4] + noise[6], two * 3,
        noise[7] + item[:20], noise[8] + item[20:]]
    docs = documents(spark, [" ".join(t) for t in texts])
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(1, 1), (4, 0), (5, 0)}
    points = {(r.doc_id, r.item_id): r.points for r in overlaps(docs, benchmark).collect()}
    assert points[0, 0] == 7
    # Halves of an item in two texts under one id do not add up.
    halves = documents(spark, [" ".join(noise[0] + item[:15]), " ".join(noise[1] + item[20:35])]).selectExpr("1L AS doc_id", "text")
    assert contaminated(halves, benchmark).isEmpty()


def points_by_hand(doc, item):
    masks = MASKS if len(item) >= 7 else ["1" * len(item)]
    shifts = {
        p - q for mask in masks for q in range(len(item) - len(mask) + 1) for p in range(len(doc) - len(mask) + 1)
        if all(doc[p + i] == item[q + i] for i, mark in enumerate(mask) if mark == "1")}
    words = {}
    for shift in shifts:
        beside = [(q, doc[q + shift] == item[q]) for q in range(len(item)) if 0 <= q + shift < len(doc)]
        stretches = [beside[i:j] for j in range(1, len(beside) + 1) for i in range(j)]
        best = max(sum(1 if same else -1 for _, same in s) for s in stretches)
        first = next(s for s in sorted(stretches, key=lambda s: (s[-1][0], -s[0][0])) if sum(1 if same else -1 for _, same in s) == best)
        for q, same in first:
            words[q] = words.get(q, False) or same
    return sum(1 if same else -1 for same in words.values())


def test_points_against_comparing_every_place(spark):
    draw = random.Random(5)
    items = [draw.choices("abcdefghijklmnop", k=k) for k in (4, 6, 9, 14, 14, 25)]
    texts = [draw.choices("abcdefghijklmnop", k=30) + items[i % 6][i % 3:] * draw.randint(1, 2) + draw.choices("abcdefgh", k=9) for i in range(40)]
    for words in texts[::3]:
        words[draw.randrange(len(words))] = "x"
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.points for r in overlaps(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert found == {(d, i): p for d, doc in enumerate(texts) for i, item in enumerate(items) if (p := points_by_hand(doc, item))}
