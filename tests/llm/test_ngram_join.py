"""The near-duplicate join and connected components against brute force."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm import cells
from tallyspark.llm.cells import alike, smallest_reached
from tallyspark.llm.components import connected_components
from tallyspark.llm.ngram_join import bands_for, copy_classes, near_duplicates, neighbourhoods, signatures
from tests.llm.corpora import documents, prose


def grams(text):
    words = (text or "").lower().replace(".", " ").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [grams(t) for t in texts]
    links = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                links[a].add(b)
                links[b].add(a)
    found = {}
    for a in range(len(sets)):
        reached, ahead = {a}, [a]
        while ahead:
            new = links[ahead.pop()] - reached
            reached |= new
            ahead += new
        found[a] = (min(reached), len(links[a]))
    return found


def test_links_and_classes_of_a_crowded_group(spark, monkeypatch):
    monkeypatch.setattr(cells.in_cells, "__defaults__", (7,))  # groups above seven texts are cut
    draw = random.Random(3)
    base, texts = prose(1, 120), []
    for _ in range(40):
        words = list(base)
        for at in draw.sample(range(120), draw.randint(0, 5)):
            words[at] = "changed" + str(draw.randint(0, 10**6))
        texts.append(" ".join(words))
    texts += [" ".join(prose(s, 80)) for s in range(10, 30)]
    texts += ["Short text", "short  text.", "short words", None, "", "...", " ".join(prose(5, 9000)), " ".join(prose(5, 9000)) + " more"]
    texts += [texts[0]] * 5
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_force(texts)


def test_pages_of_one_template_stay_apart(spark):
    # Two pages share three tenths of their n-grams, the text of the template.
    template = prose(7, 130)
    texts = [" ".join(template + prose(1000 + i, 150)) for i in range(4000)] + [" ".join(template + prose(1000, 150) + ["more"])]
    _, classes = copy_classes(signatures(documents(spark, texts), *bands_for(0.8)).persist())
    found = neighbourhoods(classes)
    assert found.groupBy("neighbourhood").count().agg(F.max("count")).first()[0] < 10
    assert {r.copy_id for r in found.where("neighbourhood = 0").collect()} >= {0, 4000}


def test_repeated_and_missing_rows(spark):
    docs = documents(spark, ["one two three four five six", "one two three four five six"])
    twice = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    found = sorted(((r.doc_id, r.class_id, r.n_links) for r in near_duplicates(twice).collect()), key=str)
    assert [f for f in found if f[0] is not None][:2] == [(0, 0, found[0][2]), (1, 0, found[1][2])]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_noise(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(500 + i, 100) for i in range(50)]
    links = chain + star + [(7, 7), (None, 3), (900, 901), (901, 900)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 1 for i in range(1, 61)} | {100: 100} | {500 + i: 100 for i in range(50)} | {900: 900, 901: 900}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_comparing_a_cell_never_holds_a_number_for_every_pair():
    rows = 3000
    rng = np.random.default_rng(3)
    cell = pa.table({"left": np.zeros(rows, np.int32), "right": np.zeros(rows, np.int32), "sketch": rng.integers(0, 2**62, rows)})
    tracemalloc.start()
    try:
        close = alike(cell, ["sketch"], 12)
        reached = smallest_reached(close, np.arange(rows))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sketch = cell["sketch"].to_numpy()
    assert close[0].tolist() == [i > 0 and int(sketch[0] ^ s).bit_count() <= 12 for i, s in enumerate(sketch)]
    assert (reached <= np.arange(rows)).all()
    assert peak < rows * rows * 8
