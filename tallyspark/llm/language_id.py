"""Language identification: known words first, character n-grams for the rest.

A model is learned from labelled texts: how often each language uses each
word, and each character n-gram inside words. A word is a run of letters and
their combining marks, in any script. A text is scored word by word.
A known word adds its log frequency in every language; an unknown word falls
back to its longest n-grams that the model knows, and, where it knows none,
to shorter ones, down to single letters. The language with the highest sum
wins; the score is its share of the probability, with the evidence of long
texts held to that of `EVIDENCE_WORDS` average words so that scores stay
comparable.

The model keeps an entry for each word and language that go together, and one
number for all other words of a language, so it grows with what was learned and
not with words times languages.

Results per input row: a text that is null or has no letter is `und` with
score 0, as is every text when there was nothing to learn from; repeated rows
are scored each; equal sums go to the first language in code point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import held_out, read_corpus, sent_if_small
from tallyspark.llm.word_arrays import byte_set, cut_words, slices
from tallyspark.session import stage

UNDETERMINED = "und"
# Labelled texts to learn from, per language: enough for stable frequencies of
# common words, and the bound on the size of the model.
TRAINING_TEXTS = 4000
# Words and n-grams seen less often say more about the sample than the language.
LEAST_SEEN = 3
LONGEST_GRAM = 5
EVIDENCE_WORDS = 12
# Texts scored at once; each takes a number for every language.
TEXTS_AT_ONCE = 1024

# The same words as in `learn`.
_WORDS = regex.compile(r"[\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")
# Every ASCII character that is no letter ends a word; others are looked at once per distinct piece.
_BETWEEN = byte_set("".join(chr(c) for c in range(128) if not chr(c).isalpha()))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of runs that begin at `starts`, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


@dataclass
class LanguageModel:
    """Log frequencies by language.

    Row r of words and n-grams has entries `starts[r]` to `starts[r + 1]`: a column
    and what the row adds there over a row never seen in that language. `unseen`
    holds the log frequency of such a row, for words and each length of n-gram.
    """

    languages: list[str]
    word_rows: dict[str, int]
    gram_rows: dict[str, int]
    starts: np.ndarray
    columns: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray

    def evidence(self, word: str) -> tuple[int, list[int]]:
        """The rows that speak for a word, its own or those of its longest known n-grams, and their kind."""
        row = self.word_rows.get(word)
        if row is not None:
            return 0, [row]
        marked, known = f"^{word}$", self.gram_rows
        for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            if rows := [known[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in known]:
                return n, rows
        return 0, []

    def identify(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """The winning language and its score for each text; n-grams of one word add their mean."""
        found = cut_words(texts, _BETWEEN)
        pieces = found.words.dictionary_encode()
        rows, shares, owners, lettered = [], [], [], np.zeros(len(pieces.dictionary), bool)
        kinds = np.zeros((len(pieces.dictionary), len(self.unseen)), np.int64)
        for i, piece in enumerate(pieces.dictionary.to_pylist()):
            lettered[i] = _LETTER.search(piece) is not None
            for word in [piece] if piece.isascii() else _WORDS.findall(piece.lower()):
                kind, speak = self.evidence(word)
                if speak:
                    kinds[i, kind] += 1
                    rows += speak
                    shares += [1.0 / len(speak)] * len(speak)
                    owners += [i] * len(speak)
        # Entries of each distinct piece, in the order of pieces, then those of each text.
        rows = np.array(rows, np.int64)
        per_row = self.starts[rows + 1] - self.starts[rows]
        at = spread(self.starts[rows], per_row)
        columns, gains = self.columns[at], self.gains[at] * np.repeat(shares, per_row)
        lengths = np.bincount(np.repeat(np.array(owners, np.int64), per_row), minlength=len(lettered))
        codes, width = pieces.indices.to_numpy(), len(self.languages)
        at = spread((np.cumsum(lengths) - lengths)[codes], lengths[codes])
        cells = np.repeat(found.text, lengths[codes]) * width + columns[at]
        totals = np.bincount(cells, gains[at], len(texts) * width).reshape(len(texts), width)
        counts = np.stack([np.bincount(found.text, kinds[codes, k], len(texts)) for k in range(kinds.shape[1])], axis=1)
        totals += counts @ self.unseen

        evident = np.maximum(counts.sum(axis=1), 1)
        totals *= (np.minimum(evident, EVIDENCE_WORDS) / evident)[:, None]
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1)[:, None]).sum(axis=1)
        known = np.bincount(found.text, lettered[codes], len(texts)) > 0
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(known, scores, 0.0)


def training_texts(docs: DataFrame, per_language: int) -> DataFrame:
    """About `per_language` labelled texts of each language (all, if it has fewer), picked by hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    # One row for each language; sent to the tasks, so that no text moves.
    shares = sent_if_small(stage(labelled.groupBy("lang").agg((per_language / F.count(F.lit(1))).alias("share")), "language_shares"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")


def learn(docs: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the rows with a `lang` that are not held out."""
    letter_runs = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " "), " ")
    counts = (
        training_texts(docs, per_language)
        .select("lang", F.explode(letter_runs).alias("word")).where("word != ''")
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).persist()
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(marked))),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n))))
    by_gram = counts.select("lang", "n", F.explode(grams).alias("word")).groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    seen = counts.withColumn("kind", F.lit(0)).unionByName(by_gram.withColumn("kind", F.length("word")))
    # Bounded by the number of training texts, whatever the size of the corpus.
    found = seen.where(F.col("n") >= LEAST_SEEN).orderBy("kind", "word", "lang").toArrow()
    counts.unpersist()

    languages = sorted(pc.unique(found["lang"]).to_pylist())
    columns = pc.index_in(found["lang"], value_set=pa.array(languages, pa.string())).to_numpy().astype(np.int32)
    kinds, n = found["kind"].to_numpy(), found["n"].to_numpy()
    names = found["word"].combine_chunks().to_pylist()
    # N-grams compete only with those of their own length.
    opens = np.flatnonzero([i == 0 or names[i] != names[i - 1] or kinds[i] != kinds[i - 1] for i in range(len(names))])
    unseen = np.zeros((LONGEST_GRAM + 1, len(languages)))
    for kind in range(LONGEST_GRAM + 1):
        sums = np.bincount(columns[kinds == kind], n[kinds == kind], len(languages))
        unseen[kind] = np.log(0.5) - np.log(sums + 0.5 * max(int((kinds[opens] == kind).sum()), 1))
    rows = [{names[at]: row for row, at in enumerate(opens) if (kinds[at] > 0) == is_gram} for is_gram in (False, True)]
    return LanguageModel(languages, *rows, np.append(opens, len(names)), columns, np.log(2.0 * n + 1), unseen)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of `lang` and `score` for each whole text."""
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                some = pc.fill_null(batch.slice(first, TEXTS_AT_ONCE), "")
                for start, end in slices(some):
                    if model.languages:
                        found = model.identify(some.slice(start, end - start))
                    else:
                        found = [UNDETERMINED] * (end - start), np.zeros(end - start)
                    names += found[0]
                    scores.append(found[1])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores), pa.float64())],
                                             ["lang", "score"])

    return identify(text)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; `held_out` marks those the model could not learn from."""
    docs = read_corpus(spark, tables_dir, "documents")
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(learn(docs), F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
