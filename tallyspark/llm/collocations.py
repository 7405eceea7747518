"""Phrases whose words belong together, mined per language from every text.

Texts are cut into chunks wherever two words hash to a trigger, so equal
passages fall into equal chunks wherever they stand. A chunk ends with the
first four words of the next one, and each phrase of up to five words counts
in the chunk where it begins, once. The distinct chunks form a dictionary with
the number of times that each was seen; phrases are counted in the dictionary,
weighted by it, so a passage copied a million times is read once.

Phrases are counted in three steps: words, pairs of frequent words, and longer
phrases made of frequent pairs. The frequent ones of a step go to the tasks of
the next as bits of a filter of fixed size. It may let a rare phrase through,
never hold a frequent one back, and the exact counts decide, so a filter that a
huge corpus fills up costs time and changes no result.

Results: null and empty texts have no phrases; texts without a language count
as `und`; repeated rows count as often as they occur; an empty table gives an
empty result. Equal scores are ordered by frequency, then by phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import read_corpus
from tallyspark.llm.word_arrays import byte_set, cut_words, run_hashes, slices, word_hashes
from tallyspark.session import stage

UNDETERMINED = "und"
LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000
# Words between two triggers, on average.
CHUNK_WORDS = 12
# The filter of frequent phrases has two to this power bits, 16 MB.
FILTER_BITS = 27

_BREAKS = ".,;:!?\n\x0b\x0c\r"
BREAKS, BETWEEN, BLANK = byte_set(_BREAKS), byte_set(_BREAKS + " \t"), byte_set(" ")


def counted(columns: dict[str, pa.Array], count: pa.Array) -> pa.RecordBatch:
    """The distinct rows with the sum of their counts, `n`."""
    names = list(columns)
    sums = pa.table({**columns, "n": count}).group_by(names, use_threads=False).aggregate([("n", "sum")])
    sums = sums.select([*names, "n_sum"]).rename_columns([*names, "n"]).combine_chunks()
    return pa.RecordBatch.from_arrays([c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in sums.columns], names=sums.column_names)


def cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, own, n) of batches of (lang, text): `own` words of a chunk are its own, not the next one's."""
    for batch in batches:
        langs, texts = batch.column(0), pc.fill_null(batch.column(1), "")
        for start, end in slices(texts):
            found = cut_words(texts.slice(start, end - start), BETWEEN, BREAKS)
            total = len(found.words)
            if not total:
                continue
            opens = np.ones(total, bool)
            opens[1:] = found.stretch[1:] != found.stretch[:-1]
            stretches = np.flatnonzero(opens)
            pairs = run_hashes(word_hashes(found.words), 2)
            opens[:-1] |= pairs % np.uint64(CHUNK_WORDS) == 0
            begin = np.flatnonzero(opens)
            following = np.append(begin[1:], total)
            stretch_end = np.append(stretches[1:], total)[np.searchsorted(stretches, begin, "right") - 1]
            length = np.minimum(following + LONGEST - 1, stretch_end) - begin
            offsets = np.append(0, np.cumsum(length))
            places = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
            chunks = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), found.words.take(pa.array(places))), " ")
            yield counted({
                "lang": langs.take(pa.array(start + found.text[begin])), "chunk": chunks,
                "own": pa.array((following - begin).astype(np.int32))}, pa.array(np.ones(len(begin), np.int64)))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts and how often each was seen."""
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    return texts.mapInArrow(cut_chunks, "lang string, chunk string, own int, n long").groupBy(
        "lang", "chunk", "own").agg(F.sum("n").alias("n"))


class PhraseFilter:
    """A fixed number of bits with those of all phrases of `length` words set; the bits go to each task once."""

    def __init__(self, phrases: DataFrame, length: int):
        def to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = cut_words(batch.column(0), BLANK)
                bits = run_hashes(word_hashes(found.words), length)[::length] >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((bits >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["slot", "bits"])

        # At most one row for each 64 bits of the filter.
        slots = phrases.select("phrase").mapInArrow(to_bits, "slot long, bits long").groupBy("slot").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        table[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
        self.length = length
        self.shared = phrases.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def passes(self, words: np.ndarray) -> np.ndarray:
        """Whether a phrase may be known that begins at each of the hashed words."""
        bits = run_hashes(words, self.length) >> np.uint64(64 - FILTER_BITS)
        known = np.zeros(len(words), bool)
        known[:len(bits)] = (self.shared.value[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)
        return known


def count_phrases(dictionary: DataFrame, sizes: list[int], least: int, known: PhraseFilter | None = None) -> DataFrame:
    """(lang, phrase, f) of the phrases of `sizes` words that occur `least` times, their parts in `known`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chunks, own, n = batch.columns
            for start, end in slices(chunks):
                found = cut_words(chunks.slice(start, end - start), BLANK)
                row = found.text
                begin = np.searchsorted(row, np.arange(end - start))
                place = np.arange(len(row)) - begin[row]
                left = np.append(begin[1:], len(row))[row] - np.arange(len(row))
                starts = place < own.to_numpy()[start:end][row]
                passes = known.passes(word_hashes(found.words)) if known else None
                for size in sizes:
                    fits = starts & (left >= size)
                    if known:
                        for i in range(size - known.length + 1):
                            fits[:len(fits) - i] &= passes[i:]
                    at = np.flatnonzero(fits)
                    if len(at):
                        words = [found.words.take(pa.array(at + i)) for i in range(size)]
                        rows = pa.array(start + row[at])
                        yield counted({"lang": langs.take(rows), "phrase": pc.binary_join_element_wise(*words, " ")}, n.take(rows))

    counts = dictionary.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
    return counts.agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def first_per_language(phrases: DataFrame, order: list[Column], most: int) -> DataFrame:
    """The first `most` rows of each language with their rank; large languages are cut down in many tasks first."""
    parts = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for by in (["lang", "part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
    return dealt.drop("part")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The `most` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` is how often the phrase occurs, `n` the number of words of the language.
    Of all cuts of the phrase in two, the one with the lowest score counts;
    `l` and `r` say how often its two parts occur. A phrase that is always part
    of the same longer phrase is left out.
    """
    dictionary = stage(chunk_dictionary(docs), "phrase_dictionary")
    words = stage(count_phrases(dictionary, [1], least), "frequent_words")
    pairs = stage(count_phrases(dictionary, [2], least, PhraseFilter(words, 1)), "frequent_pairs")
    longer = stage(count_phrases(dictionary, list(range(3, LONGEST + 1)), least, PhraseFilter(pairs, 2)), "frequent_phrases")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))

    parts = F.split("phrase", " ")
    size = F.size(parts)

    def piece(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(parts, start, length), " ")

    # All longer phrases that hold a phrase are at most as frequent as those with one word more.
    around = longer.select("lang", "f", F.explode(F.array(piece(1, size - 1), piece(2, size - 1))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("f").alias("around"))
    candidates = pairs.unionByName(longer).join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("around") < F.col("f"), F.lit(True)))

    known = words.unionByName(pairs).unionByName(longer.where(size < LONGEST))
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", piece(1, F.col("k")).alias("left"), piece(F.col("k") + 1, size).alias("right"))
    whole = "decimal(38,0)"
    score = F.expr(f"CAST(1000 * CAST(a AS {whole}) * n AS {whole}) div CAST(CAST(l AS {whole}) * r AS {whole})")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = first_per_language(scored, [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_corpus(spark, tables_dir, "documents"))
