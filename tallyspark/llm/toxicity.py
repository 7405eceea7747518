"""Toxicity scores from many weak voters.

Voters are lexicon entries, found as words and word beginnings that labelled
toxic texts use far more than others, and patterns of shouting. A generative
label model estimates how often each voter fires on toxic and on other texts,
and how voters fire together beyond that; voters that repeat each other share
one voice. Its posterior labels train a linear classifier over the same signs,
which scores whole texts.

Labels of held-out documents are never read. The model is fitted on a bounded
number of labelled texts and scores every row. A null or empty text gets the
score of a text without any sign; without labels to learn from all scores are
0. Repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import held_out, read_corpus, some_texts

TRAINING_TEXTS = 20_000
# Far more than the insults that so many texts hold in dozens of languages; only bounds the classifier's memory.
LEXICON_ENTRIES = 5000
# Texts whose signs are worked on at once in training.
BLOCK_TEXTS = 2000
# An entry must be in this many toxic texts and this much likelier in them. A share of all toxic texts
# would shut out the words of languages with few of them.
LEAST_TOXIC = 4
LEAST_LOG_ODDS = 2.5
# A word beginning may be in this many other texts per toxic one.
BEGINNING_SLIPS = 0.05
BEGINNINGS = (4, 5, 6)
PATTERNS = ("capitals", "exclamations", "symbols")
# Voters this correlated, given the label, repeat each other.
ECHO = 0.6
REMEMBERED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


def entries(word: str) -> list[str]:
    """The lexicon entries a word could match: itself and its beginnings, marked by a star."""
    return [word] + [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]


def patterns(text: str) -> list[int]:
    """Which of `PATTERNS` a text shows, by place."""
    letters = max(sum(map(str.isalpha, text)), 1)
    capitals = sum(map(str.isupper, text))
    signs = (capitals > 0.5 * letters, text.count("!") > 0.02 * letters,
             sum(map(text.count, "#$%&*@")) > 0.05 * letters)
    return [i for i, sign in enumerate(signs) if sign]


@dataclass
class ToxicityModel:
    """Weights of the signs: first the patterns, then the lexicon entries in `places`."""

    places: dict[str, int]
    weights: np.ndarray
    bias: float

    def signs(self, texts: list[str], known: dict[str, tuple[int, ...]]) -> list[list[int]]:
        """Distinct signs of each text; `known` remembers those of words between calls."""
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [set(t.split()) for t in texts]
        for token in set().union(*split).difference(known):
            known[token] = tuple({
                self.places[e] for w in _LETTERS.findall(token.lower()) for e in entries(w) if e in self.places})
        return [[*patterns(t), *set().union(*filter(None, map(known.__getitem__, s)))]
                for t, s in zip(texts, split, strict=True)]


def sign_matrix(signs: list[list[int]], width: int) -> np.ndarray:
    fired = np.zeros((len(signs), width), np.uint8)
    for row, found in zip(fired, signs, strict=True):
        row[found] = 1
    return fired


def in_blocks(signs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """A few rows at a time as numbers, with their places."""
    for start in range(0, len(signs), BLOCK_TEXTS):
        rows = slice(start, start + BLOCK_TEXTS)
        yield rows, signs[rows].astype(np.float64)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from its votes.

    Each round estimates the voters' firing rates, and their correlations given
    the label, from the mean of the last posterior and the known labels: a
    voter that fires alone agrees with no other, so only labels can tell how
    good it is. A voter's say is divided by how many voters it moves with. A
    voter that does not fire abstains: most know one language only.
    """
    belief = labels.astype(np.float64)
    prior = np.log(belief.mean() / (1 - belief.mean()))
    for _ in range(rounds):
        held = (belief + labels) / 2
        toxic = held.sum()
        fired, fired_toxic, moved = np.zeros(votes.shape[1]), np.zeros(votes.shape[1]), np.zeros((votes.shape[1],) * 2, np.float32)
        for rows, some in in_blocks(votes):
            fired += some.sum(axis=0)
            fired_toxic += held[rows] @ some
        rate, other = (fired_toxic + 0.5) / (toxic + 1), (fired - fired_toxic + 0.5) / (len(votes) - toxic + 1)
        for rows, some in in_blocks(votes):
            rest = (some - np.outer(held[rows], rate) - np.outer(1 - held[rows], other)).astype(np.float32)
            moved += rest.T @ rest
        spread = np.sqrt(np.diag(moved) / len(votes) + 1e-6)
        together = np.clip(moved / len(votes) / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum((together * (together > ECHO)).sum(axis=0), 1)
        weights = say * np.log(rate / other)
        odds = prior + np.concatenate([some @ weights for _, some in in_blocks(votes)])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(signs: np.ndarray, belief: np.ndarray, penalty: float = 0.3, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method; returns weights and bias."""
    ridge = np.full(signs.shape[1] + 1, penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(len(ridge))
    for _ in range(steps):
        slope, bend = ridge * weights, np.diag(ridge)
        for rows, some in in_blocks(signs):
            inputs = np.hstack([some, np.ones((len(some), 1))])
            guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope += inputs.T @ (guess - belief[rows])
            bend += (inputs.T * np.maximum(guess * (1 - guess), 1e-6)) @ inputs
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Distinct `text` and `toxic` of at most `most` labelled documents that are not held out, picked by hash.

    Copies of one text would make its chance words look telling.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.col("toxic") > 0).alias("toxic")).distinct()


def find_lexicon(texts: DataFrame) -> list[str]:
    """The entries that toxic texts use far more than others, the most telling first.

    A word beginning stands for all entries that start with it, if hardly any other text has it.
    """
    found = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " "), " "))
    word = F.explode(found).alias("word")
    own = F.array(F.col("word"), *[
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS])
    in_texts = texts.select("toxic", F.monotonically_increasing_id().alias("row"), word).where("word != ''").select(
        "toxic", "row", F.explode(own).alias("entry")).where("entry IS NOT NULL")
    toxic = F.sum(F.col("toxic").cast("int"))
    counts = in_texts.groupBy("row", "toxic", "entry").agg(F.lit(1)).groupBy("entry").agg(
        toxic.alias("toxic"), F.count(F.lit(1)).alias("n"))
    total = texts.agg(toxic, F.count(F.lit(1))).first()
    toxic_texts, other_texts = total[0] or 0, total[1] - (total[0] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (other_texts + 1))
    clear = ~F.col("entry").endswith("*") | (F.col("n") - F.col("toxic") <= BEGINNING_SLIPS * F.col("toxic"))
    best = counts.where(F.col("toxic") >= LEAST_TOXIC).where(clear).withColumn(
        "odds", odds).where(F.col("odds") >= LEAST_LOG_ODDS)
    found = [r["entry"] for r in best.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "entry").limit(
        2 * LEXICON_ENTRIES).collect()]
    stems = {e[:-1] for e in found if e.endswith("*")}
    return [e for e in found if not any(
        e[:n] in stems for n in range(1, len(e.rstrip("*")) + (not e.endswith("*"))))][:LEXICON_ENTRIES]


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Fit on at most `most` labelled texts; None without any toxic or any other one."""
    texts = labelled_texts(docs, labels, most).persist()
    places = {e: i + len(PATTERNS) for i, e in enumerate(find_lexicon(texts))}
    width = len(PATTERNS) + len(places)
    bare = ToxicityModel(places, np.zeros(width), 0.0)

    def read_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            signs = [found for some in some_texts(batch.column(0)) for found in bare.signs(some, known)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signs, pa.list_(pa.int32())), batch.column(1)], ["signs", "toxic"])

    # A few numbers per text, for a bounded number of texts.
    found = texts.mapInArrow(read_signs, "signs array<int>, toxic boolean").toArrow()
    texts.unpersist()
    toxic = np.array(found["toxic"].to_pylist(), bool)
    if not toxic.any() or toxic.all():
        return None
    votes = sign_matrix(found["signs"].to_pylist(), width)
    return ToxicityModel(places, *fit_linear(votes, posterior_labels(votes, toxic)))


def toxicity_of(model: ToxicityModel | None, text: Column) -> Column:
    """The score of each whole text, 0 to 1."""
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(**shared.value)
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            signs = (found for some in some_texts(batch) for found in model.signs(some, known))
            sums = np.array([model.weights[found].sum() for found in signs]) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; `held_out` marks those whose labels were not read."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = learn(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_of(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
