"""Quality scores from learned vectors of words and character n-grams.

Every word and every run of three to five characters inside a word, its edges
included, has a vector, found by hash. The mean vector of a text goes through
a softmax, and vectors and output weights are learned together by stochastic
gradient descent on labelled texts. A word that only repeats the one before it
counts as the mark of a repetition, so that texts stuck on random words look
alike. Since the output is linear in the mean, a learned model comes down to
one number for each hash bucket, and scoring sums these over the whole text.

Labels of held-out documents are never read. The model is fitted on a bounded
number of labelled texts and scores every row. A null text, or one without
words, has the score of the output's bias alone; with no label to learn from
all scores are 0.5. Repeated rows are scored each; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import TEXTS_AT_ONCE, held_out, read_corpus, some_texts

TRAINING_TEXTS = 4000
GRAMS = (3, 4, 5)
BUCKET_BITS = 16
DIMENSIONS = 8
# Texts seen in training, each several times.
STEPS = 25_000
LEARNING_RATE = 2.0
# A document counts as good from this score on: most are, and a lost good one costs more than a kept bad one.
GOOD_SCORE = 0.3
# Characters that a task takes apart at once; longer texts are cut at blanks and their counts added up.
CHARS_AT_ONCE = 1_000_000

_SPACE = ord(" ")
_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
_REPEATED = np.uint32(0)
# Weights of the characters of a word, by place; they start over in very long words.
_PLACES = np.cumprod(np.full(1024, 0x85EBCA6B, np.uint32), dtype=np.uint32)


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MIX) >> np.uint32(32 - BUCKET_BITS)


def in_parts(texts: Iterable[str], most: int = CHARS_AT_ONCE) -> Iterator[tuple[list[int], list[str]]]:
    """The places and texts, as many at once as have `most` characters; a longer text comes in several parts."""
    places, parts, held = [], [], 0
    for place, text in enumerate(texts):
        start = 0
        while start == 0 or start < len(text):
            end = len(text)
            if end - start > most:
                blank = text.rfind(" ", start + 1, start + most)
                end = blank if blank > 0 else start + most
            if parts and held + end - start > most:
                yield places, parts
                places, parts, held = [], [], 0
            places.append(place)
            parts.append(text[start:end])
            held += end - start
            start = max(end, 1)
    if parts:
        yield places, parts


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of (text, bucket): first one for the words, then one for the n-grams of each length."""
    # Each text with a space on both sides, so that every word has two edges.
    chars = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    blank = (chars == _SPACE) | ((chars >= 9) & (chars <= 13))
    chars = np.where(blank, np.uint32(_SPACE), chars)

    inside = np.flatnonzero(~blank)
    if not len(inside):
        return
    first = np.flatnonzero(blank[inside - 1])
    place = np.arange(len(inside)) - np.repeat(first, np.diff(first, append=len(inside)))
    words = np.add.reduceat(chars[inside] * _PLACES[place % len(_PLACES)], first, dtype=np.uint32)
    of_word = owner[inside[first]]
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    yield of_word, buckets(np.where(repeated, _REPEATED, words))

    hashes = chars
    for n in range(2, max(GRAMS) + 1):
        hashes = hashes[:-1] * _STEP + chars[n - 1:]
        if n in GRAMS:
            # Blanks may only be at the ends.
            inner = ~blank[1:len(hashes) + 1]
            for i in range(2, n - 1):
                inner &= ~blank[i:len(hashes) + i]
            at = np.flatnonzero(inner)
            yield owner[at + 1], buckets(hashes[at] + np.uint32(n))


@dataclass
class QualityModel:
    """What each bucket adds to the log odds of a good text, by its share of the text, and the bias."""

    odds: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for places, parts in in_parts(texts):
            for owner, bucket in features(parts):
                of_text = np.array(places)[owner]
                sums += np.bincount(of_text, self.odds[bucket], len(texts))
                counts += np.bincount(of_text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -30, 30)))


def bucket_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its features that each holds."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for _, parts in in_parts([text]):
        for _, bucket in features(parts):
            counts += np.bincount(bucket, minlength=len(counts))
    distinct = np.flatnonzero(counts)
    return distinct.astype(np.int32), (counts[distinct] / max(counts.sum(), 1)).astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> QualityModel:
    """Learn vectors and output weights, one text at a time; `texts` holds distinct buckets and their shares."""
    draw = np.random.default_rng(7)
    vectors = draw.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    wanted = np.eye(2, dtype=np.float32)[good.astype(int)]
    for step in range(STEPS):
        if step % len(texts) == 0:
            order = draw.permutation(len(texts))
        row, rate = order[step % len(texts)], LEARNING_RATE * (1 - step / STEPS)
        found, shares = texts[row]
        mean = shares @ vectors[found]
        guess = np.exp((raw := mean @ output + bias) - raw.max())
        slope = wanted[row] - guess / guess.sum()
        towards = output @ slope
        output += rate * np.outer(mean, slope)
        bias += 0.01 * rate * slope
        vectors[found] += rate * np.outer(shares, towards)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """`text` and `good` of at most `most` labelled documents that are not held out, picked by hash.

    A document with several labels is good if one of them says so.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on at most `most` labelled texts."""

    def read_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                found = [bucket_shares(t or "") for t in some.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in found], pa.list_(pa.int32())),
                     pa.array([s for _, s in found], pa.list_(pa.float32())), some.column(1)],
                    ["buckets", "shares", "good"])

    # Whole texts as counts of hash buckets, for a bounded number of texts.
    found = labelled_texts(docs, labels, most).mapInArrow(
        read_shares, "buckets array<int>, shares array<float>, good boolean").toArrow()
    if found.num_rows == 0:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(found["buckets"], found["shares"], strict=True)]
    return fit(texts, np.array(found["good"].to_pylist(), bool))


def quality_of(model: QualityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = QualityModel(**shared.value)
        for batch in batches:
            scores = [model.scores(some) for some in some_texts(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; `held_out` marks those whose labels were not read."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = learn(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
