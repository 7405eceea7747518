"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams form one copy class, so copies are joined
once however many there are. The classes' MinHash signatures are cut into
bands, and classes that agree in a whole band meet there. The number of bands and
of rows in a band follows from the similarity asked for and the share of such
pairs that must meet.

Where two classes meet, their sketches of `SKETCH_BITS` single-bit MinHashes are
compared, and only those that agree enough are joined into a neighbourhood; one in
a million pairs at the threshold fails this. So pages of one template, which meet
by chance now and then, don't grow together. Inside a neighbourhood, pairs are
decided on the full n-gram sets. Only the number of links and one link per text
leave a task, so results grow with the texts and not with the pairs of a
large group of near copies, and large neighbourhoods are spread over tasks.

Results: `class_id` is the smallest doc_id that can be reached over links,
`n_links` counts the other documents at or above the threshold. A text shorter
than n words is one n-gram; texts without words (also null) link with
nothing. Rows that share a doc_id count as one document, the one with the
fewest n-grams. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.cells import Links, alike, count_links, smallest_reached, some_rows
from tallyspark.llm.columns import read_corpus, sent_if_small, words
from tallyspark.llm.components import connected_components
from tallyspark.session import stage

GRAM_WORDS = 5
SIMILARITY = 0.8
# Share of the pairs just at the threshold that must become candidates.
RECALL = 0.995
# Of pairs half as similar, no larger share may.
FALSE_CANDIDATES = 0.025
SKETCH_BITS = 256
# N-grams whose texts are compared in one step.
GRAMS_AT_ONCE = 2048


def bands_for(similarity: float, recall: float = RECALL, false_candidates: float = FALSE_CANDIDATES) -> tuple[int, int]:
    """(bands, rows per band) with the fewest hashes that keep both shares."""
    for rows in range(1, 64):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= false_candidates:
            return bands, rows
    raise ValueError(f"no banding separates similarity {similarity}")


SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
SIGNATURE = [*SKETCH, "bands"]


def most_differing(similarity: float) -> int:
    """Sketch bits in which a pair of this similarity differs, five standard deviations above the mean."""
    share = (1 - similarity) / 2
    return math.ceil(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def ngram_set(text: Column, n: int = GRAM_WORDS) -> Column:
    """64-bit hashes of the distinct word n-grams of a text."""
    hashed = F.transform(words(text), lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        last = F.size(h) - n + 1
        whole = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))
        return F.when(last >= 1, F.transform(
            F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]))).otherwise(whole)

    # A one-element array binds the word hashes to a name, so they are computed once.
    return F.array_distinct(F.flatten(F.transform(F.array(hashed), grams)))


def signatures(docs: DataFrame, bands: int, rows: int, n: int = GRAM_WORDS) -> DataFrame:
    """Per row with words: doc_id, size and two hashes of its n-gram set, its sketch and band keys."""
    draw = np.random.default_rng(20)
    hashes = max(bands * rows, SKETCH_BITS)
    factors = draw.integers(0, 2**32, hashes, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, hashes, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = np.uint64(0x9E3779B97F4A7C15)
        for whole in batches:
            # Slices keep the hashed n-grams in the processor's cache.
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                sets = batch.column(1)
                grams = sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                once, again = np.add.reduceat(grams, starts), np.bitwise_xor.reduceat(grams * mixer, starts)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat(short * f + c, starts) for f, c in zip(factors, shifts, strict=True)])
                bits = np.packbits(least[:SKETCH_BITS].T * np.uint32(0x9E3779B1) >> np.uint32(31), axis=1)
                sketch = np.ascontiguousarray(bits).view(np.int64)
                keys = np.empty((len(sizes), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(sizes), band, np.uint64)
                    for low in least[band * rows:(band + 1) * rows]:
                        key = (key ^ low) * mixer
                        key ^= key >> np.uint64(29)
                    keys[:, band] = key
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(sizes, pa.int32()), pa.array(once.view(np.int64)),
                    pa.array(again.view(np.int64)), *map(pa.array, np.ascontiguousarray(sketch.T)),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                ], ["doc_id", "size", "once", "again", *SIGNATURE])

    sets = docs.select("doc_id", ngram_set(F.col("text"), n).alias("grams")).where(F.size("grams") > 0)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    return sets.mapInArrow(sign, f"doc_id {id_type}, size int, once long, again long, {sketch}, bands array<long>")


def copy_classes(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, classes) of equal n-gram sets; a class is named by its smallest doc_id."""
    identity = ["size", "once", "again"]
    one_each = signed.groupBy("doc_id").agg(F.min(F.struct(*identity, *SIGNATURE)).alias("s")).select("doc_id", "s.*")
    classes = one_each.groupBy(*identity).agg(
        F.min("doc_id").alias("copy_id"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in SIGNATURE])
    classes = stage(classes, "copy_classes")
    members = one_each.drop(*SIGNATURE).join(classes.drop(*SIGNATURE), identity).select("doc_id", "copy_id", "copies")
    return members, classes


def neighbourhoods(classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(copy_id, neighbourhood) of the classes that share a band and much of their sketch with another."""
    most = most_differing(similarity)

    def sketches_in(cell: pa.Table) -> Links | None:
        close, ids = alike(cell, SKETCH, most), cell["id"].to_numpy()
        own = close.any(axis=1)
        return (ids[own], close.sum(axis=1)[own], smallest_reached(close, ids)[own]) if own.any() else None

    banded = classes.select(F.col("copy_id").alias("id"), *SKETCH, F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    met = count_links(stage(banded.join(shared, "band"), "shared_bands"), ["band"], sketches_in)
    return connected_components(met.select("id", "reached").distinct()).select(
        F.col("node").alias("copy_id"), F.col("component").alias("neighbourhood"))


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets of n-gram hashes."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    twice = seen[column] > 1
    owners, column = owners[twice], np.unique(column[twice], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, GRAMS_AT_ONCE):
        here = slice(*np.searchsorted(column, [start, start + GRAMS_AT_ONCE]))
        holds = np.zeros((len(sets), GRAMS_AT_ONCE), np.float32)
        holds[owners[here], column[here] - start] = 1
        for some in some_rows(len(sets)):
            shared[some] += holds[some] @ holds.T
    return shared


def links_at(similarity: float) -> Callable[[pa.Table], Links | None]:
    """The links between a cell's texts at or above the similarity."""
    most = most_differing(similarity)

    def links_in(cell: pa.Table) -> Links | None:
        ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
        close = alike(cell, SKETCH, most)
        sets, sizes = cell["grams"].chunk(0), cell["size"].to_numpy().astype(np.float32)
        clusters = smallest_reached(close, ids)
        found = []
        for cluster in np.unique(clusters[close.any(axis=1)]):
            rows = np.flatnonzero(clusters == cluster)
            shared = shared_grams([sets[int(r)].values.to_numpy() for r in rows])
            linked, others = close[np.ix_(rows, rows)], np.zeros(len(rows), np.int64)
            for some in some_rows(len(rows)):
                union = sizes[rows][some, None] + sizes[rows][None, :] - shared[some]
                linked[some] &= shared[some] >= np.float32(similarity) * union
                others[some] = linked[some] @ copies[rows]
            own = linked.any(axis=1)
            found.append((ids[rows][own], others[own], smallest_reached(linked, ids[rows])[own]))
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else None

    return links_in


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, n: int = GRAM_WORDS, recall: float = RECALL,
    false_candidates: float = FALSE_CANDIDATES,
) -> DataFrame:
    """Per document: doc_id, class_id and n_links. Reads doc_id (a whole number) and text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(signatures(docs, *bands_for(similarity, recall, false_candidates), n), "signatures")
    members, classes = copy_classes(signed)
    near = stage(
        classes.join(neighbourhoods(classes, similarity), "copy_id").select(
            F.col("copy_id").alias("doc_id"), "neighbourhood", "copies", "size", *SKETCH), "near_texts")
    grams = docs.join(sent_if_small(near), "doc_id").withColumn("grams", ngram_set(F.col("text"), n))
    texts = grams.where(F.size("grams") == F.col("size")).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("id"), "neighbourhood", "copies", "size", *SKETCH, "grams")
    links = stage(count_links(stage(texts, "near_grams"), ["neighbourhood"], links_at(similarity)), "links")
    reached = links.groupBy(F.col("id").alias("copy_id")).agg(F.sum("links").alias("others"))
    groups = connected_components(links.select("id", "reached")).withColumnRenamed("node", "copy_id")
    found = members.join(reached, "copy_id", "left").join(groups, "copy_id", "left").select(
        "doc_id", F.coalesce("component", "copy_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"))
