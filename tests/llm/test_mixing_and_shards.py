"""Source targets, systematic sampling, the Hilbert curve and shards."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm.hilbert_shards import hilbert_index, write_order
from tallyspark.llm.source_mixing import mix_documents, source_targets, with_copies, word_count
from tests.llm.corpora import documents, prose


def fill(sizes):
    """Share out 1.5 times all sizes by weight, again and again, until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 500, "é": 30, "z": 70, None: 90}, {"a": 5}, {"a": 0, "b": 0}, {"b": 9, "a": 1}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        assert found == pytest.approx(fill(sizes))


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    texts = [" ".join(prose(i, 1 + i % 37)) for i in range(400)] + [None, "", "a b c"]
    sources = [("s1", "s2", "s3", None)[min(i % 7, 3)] for i in range(403)]
    docs = documents(spark, texts, sources=sources)
    sizes = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    taken = with_copies(sizes, source_targets(sizes)).collect()
    by_source = Counter()
    for r in taken:
        by_source[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    assert all(abs(by_source[r.source] - r.target) <= 40 for r in taken)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in taken if r.copies})
    assert mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2), (1, 5)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_hold_every_row(spark):
    docs = documents(spark, [" ".join(prose(i, i % 9)) for i in range(101)] + [None], sources=[None, "a", "b"] * 34)
    rows = write_order(docs.unionByName(docs.limit(5)), shards=16).collect()
    assert len(rows) == 107
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    assert {len(v) for v in slots.values()} == {6, 7}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert write_order(docs.limit(3)).count() == 3 and write_order(docs.limit(0)).count() == 0


def test_sums_past_64_bits(spark):
    # Few rows stand for a source of billions: their copies add up to 10^10, in billionths more than 64 bits hold.
    rows = spark.createDataFrame([(i, "web", 1) for i in range(5)], "doc_id long, source string, size long")
    targets = spark.createDataFrame([("web", 5, 1e10)], "source string, source_size long, target double")
    assert [r.copies for r in with_copies(rows, targets).select("copies").collect()] == [2 * 10**9] * 5
