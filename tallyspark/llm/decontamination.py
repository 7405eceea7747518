"""Training documents that contain passages of a benchmark, words changed or not.

Fixed masks are laid over every run of words in benchmark and corpus; a mask
hashes the words at its marked places and ignores the others, so a changed
word in between does not hide a match. Equal hashes align a document with a
benchmark item, and the aligned words are compared one by one: the best
stretch of an alignment scores a point for each equal word and loses one for
each changed word. A document is contaminated where the words of an item in such
stretches reach `LEAST_SHARE` of the item or `LEAST_WORDS` points, whichever is
less. Each word of the item counts once, however often the document repeats it.

An item too short for the masks is found where all its words follow each other
in a document. Items of one or two words match nothing: any text may hold them.

The seeds of the benchmark are sent to all tasks in blocks of a fixed number
of items, so the corpus is hashed where it is read and only matches are
shuffled, whatever the size of either side.

Results: null and empty texts match nothing; texts that share a doc_id are judged one by one;
of a benchmark text that occurs under several ids each id is reported;
repeated documents are reported once; an empty corpus or benchmark gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import read_corpus, words

# Marked places are hashed, others may hold any word. All weigh six words.
MASKS = ("1111011", "110110101", "1100101011")
LEAST_ITEM = 3
LEAST_SHARE = 0.5
LEAST_WORDS = 30
# Hashes that one broadcast may hold, about 100 bytes each.
BLOCK_SEEDS = 500_000


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def text_key(text: Column) -> Column:
    """Tells texts under one doc_id apart."""
    return F.xxhash64(text)


def seeds(texts: DataFrame, hashes: str, place: str, seed: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """One row per mask and place in the array of word hashes `hashes`.

    `place` counts from 0. Masks that would reach past the end are left out.
    """
    shortest = min(map(len, masks))
    places = F.when(F.size(hashes) >= shortest, F.sequence(F.lit(0), F.greatest(F.size(hashes) - shortest, F.lit(0))))
    at = texts.withColumn(place, F.explode(places))
    masked = [
        F.when(F.col(place) + len(mask) <= F.size(hashes), F.xxhash64(
            F.lit(int(mask, 2)), *[F.get(F.col(hashes), F.col(place) + i) for i, mark in enumerate(mask) if mark == "1"]))
        for mask in masks
    ]
    return at.withColumn(seed, F.explode(F.array(*masked)))


def best_stretch(equal: Column) -> Column:
    """The stretch of an array of booleans with the highest score, +1 for true and -1 for false.

    Returns its score `best` and the places `start` and `end`, the latter not included.
    """
    names = ("at", "now", "since", "best", "start", "end")
    begin = F.struct(*[F.lit(0).alias(n) for n in names])

    def step(so_far: Column, same: Column) -> Column:
        at = so_far["at"] + 1
        fresh = so_far["now"] <= 0
        now = F.greatest(so_far["now"], F.lit(0)) + F.when(same, 1).otherwise(-1)
        since = F.when(fresh, so_far["at"]).otherwise(so_far["since"])
        better = now > so_far["best"]
        return F.struct(
            at.alias("at"), now.alias("now"), since.alias("since"), F.greatest(so_far["best"], now).alias("best"),
            F.when(better, since).otherwise(so_far["start"]).alias("start"), F.when(better, at).otherwise(so_far["end"]).alias("end"))

    return F.aggregate(equal, begin, step)


def overlaps(docs: DataFrame, benchmark: DataFrame, block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """Documents and items with aligned passages: doc_id, text_key, item_id, item_words and their points."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct()
    size, shortest = F.size("item"), min(map(len, MASKS))
    # At most one mask for each length below the shortest of `MASKS`.
    n_seeds, lengths = items.agg(
        F.sum(size * len(MASKS)), F.collect_set(F.when(size.between(LEAST_ITEM, shortest - 1), size))).first()
    short = ["1" * n for n in sorted(lengths)]
    blocks = max(1, math.ceil((n_seeds or 0) / block_seeds))
    hashed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), word_hashes(F.col("text")).alias("doc"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)
        own_seeds = seeds(own, "item", "item_place", "seed")
        for mask in short:
            own_seeds = own_seeds.unionByName(seeds(own.where(size == len(mask)), "item", "item_place", "seed", [mask]))
        own_seeds = own_seeds.where("seed IS NOT NULL").select(
            "seed", "item_id", F.xxhash64("item").alias("item_key"), "item_place", size.alias("item_words"))
        shift = F.col("place") - F.col("item_place")
        # The words of the document opposite the item, as far as there are any.
        opposite = F.slice("doc", F.greatest(shift, F.lit(0)) + 1, F.col("item_words") + F.least(shift, F.lit(0)))
        hits = (
            seeds(hashed, "doc", "place", "seed", [*MASKS, *short]).join(F.broadcast(own_seeds), "seed")
            .select("doc_id", "text_key", "item_id", "item_key", shift.alias("shift"), opposite.alias("opposite"))
            .groupBy("doc_id", "text_key", "item_id", "item_key", "shift").agg(F.first("opposite").alias("opposite"))
        )
        found = hits if found is None else found.unionByName(hits)
    first = F.greatest(-F.col("shift"), F.lit(0))
    equal = F.zip_with(F.slice("item", first + 1, F.size("opposite")), "opposite", lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = F.slice("equal", F.col("stretch.start") + 1, F.col("stretch.end") - F.col("stretch.start"))
    passage = ["doc_id", "text_key", "item_id", "item_key", "item_words"]
    return (
        found.join(items.withColumn("item_key", F.xxhash64("item")), ["item_id", "item_key"])
        .select("doc_id", "text_key", "item_id", "item_key", size.alias("item_words"), first.alias("first"), equal.alias("equal"))
        .withColumn("stretch", best_stretch(F.col("equal")))
        .select(*passage, (F.col("first") + F.col("stretch.start")).alias("first"), F.posexplode(shared).alias("place", "same"))
        # A word that one alignment changes and another has is shared.
        .groupBy(*passage, (F.col("first") + F.col("place")).alias("word")).agg(F.max("same").alias("same"))
        .groupBy(*passage).agg(F.sum(F.when(F.col("same"), 1).otherwise(-1)).alias("points"))
        .groupBy("doc_id", "text_key", "item_id", "item_words").agg(F.max("points").alias("points"))
    )


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated text and benchmark item: doc_id, text_key, item_id, item_words and points."""
    return overlaps(docs, benchmark).where(
        F.col("points") >= F.least(F.col("item_words") * LEAST_SHARE, F.lit(LEAST_WORDS)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document and benchmark item: doc_id, item_id, item_words and points."""
    return leaks(docs, benchmark).groupBy("doc_id", "item_id", "item_words").agg(F.max("points").alias("points"))


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they contain."""
    return contaminated(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
