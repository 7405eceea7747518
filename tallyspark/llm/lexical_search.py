"""Ranked full-text search: the best documents for each of many queries.

Documents are scored like BM25 in whole numbers. Each block of documents gets
a tree over the grid of its terms and documents: a cell holds the highest
impact of a term in a document below it and is cut into four, down to single
entries; empty cells are not stored. A query follows the paths of its terms'
rows together. The sum of their cells bounds the score of every document in a
range, and the ranges with the highest bounds are opened first, until no range
left can reach the list. Results are exact.

Texts are read once, for the counts of the terms that the queries use. The
queries go to all tasks in groups of bounded size, and each task returns only its
best documents for each query.

Results: null texts and texts without terms match nothing and do not count;
documents without a doc_id count, but are never returned;
queries without any known term have no result; equal scores are ordered by
doc_id; a query repeated in all columns counts once; repeated documents are
ranked each; with an empty table on either side the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import read_corpus
from tallyspark.llm.word_arrays import byte_set, cut_words, slices
from tallyspark.session import stage

BEST = 20
# Documents in one tree, and ranges that a search opens at once.
BLOCK_DOCS = 1 << 14
OPENED = 64
# Terms of all queries that go to the tasks together; a longer query is a group of its own.
GROUP_TERMS = 200_000
BETWEEN = byte_set("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def terms_of(texts: pa.Array) -> Iterator[tuple[int, pa.StringArray, np.ndarray]]:
    """(first text, terms, text of each term counted from the first) for a few texts at a time."""
    texts = pc.fill_null(texts, "")
    for start, end in slices(texts):
        found = cut_words(texts.slice(start, end - start), BETWEEN)
        yield start, found.words, found.text


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, item_id, term, times) of the distinct queries; `query` numbers them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, terms, text in terms_of(batch.column(2)):
                rows = pa.array(start + text)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), terms], ["query", "item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    distinct = queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text").distinct()
    return distinct.mapInArrow(cut, f"query long, item_id {kind}, term string").groupBy("query", "item_id", "term").agg(
        F.count(F.lit(1)).alias("times"))


def term_counts(docs: DataFrame, terms: pa.StringArray) -> DataFrame:
    """Per document with any term: doc_id, its number of terms `n`, and the places in `terms` that it holds with counts."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for start, found, text in terms_of(batch.column(1)):
                lengths = np.bincount(text)
                filled = np.flatnonzero(lengths)
                places = pc.index_in(found, value_set=wanted)
                known = places.is_valid().to_numpy(zero_copy_only=False)
                keys, times = np.unique(
                    text[known].astype(np.int64) * len(wanted) + places.drop_null().to_numpy(), return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.append(filled, len(lengths)) * len(wanted)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(start + filled)), pa.array(lengths[filled]),
                    pa.ListArray.from_arrays(offsets, pa.array((keys % max(len(wanted), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


class ImpactTree:
    """The highest impact in each quarter of a grid of terms by documents, level by level.

    Node 0 of every level is the empty cell. `highest` holds the nodes' values and
    `below` the four nodes under each, ordered by row and column; the last level
    holds single entries.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, shape: tuple[int, int]):
        self.depth = max(max(shape) - 1, 1).bit_length()
        # Rows and columns interleaved, so that the quarters of a cell are next to each other at every level.
        place = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            place |= ((rows >> bit & 1) << (2 * bit + 1)) | ((columns >> bit & 1) << (2 * bit))
        order = np.argsort(place)
        place, values = place[order], impacts[order]
        self.highest, self.below = [np.append(0, values)], []
        for _ in range(self.depth):
            first = np.flatnonzero(np.diff(place >> 2, prepend=-1))
            under = np.zeros((len(first) + 1, 4), np.int32)
            under[np.cumsum(np.diff(place >> 2, prepend=-1) != 0), place & 3] = np.arange(1, len(place) + 1)
            values = np.maximum.reduceat(values, first) if len(first) else values
            place = place[first] >> 2
            self.highest.insert(0, np.append(0, values))
            self.below.insert(0, under)

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, above: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the `most` highest weighted sums of the rows that are over `above`, and ties with the last."""
        scores, columns = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.highest[0]) < 2:
            return columns, scores
        # Open ranges by level: where they begin, their bounds, and the node of each row's path.
        levels = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(rows)), np.int32)) for _ in range(self.depth)]
        levels[0] = (np.zeros(1, np.int64), weights @ self.highest[0][np.ones((len(rows), 1), np.int32)], np.ones((1, len(rows)), np.int32))
        while True:
            top = [bounds.max(initial=0) for _, bounds, _ in levels]
            level = len(top) - 1 - int(np.argmax(top[::-1]))
            if top[level] <= above:
                return columns, scores
            start, bounds, nodes = levels[level]
            picked = np.argsort(-bounds)[:OPENED]
            picked = picked[bounds[picked] > above]
            rest = np.ones(len(bounds), bool)
            rest[picked] = False
            levels[level] = (start[rest], bounds[rest], nodes[rest])
            # The half of a cell that a row's path takes, by the bit of the row at this level.
            upper = 2 * (rows >> (self.depth - 1 - level) & 1)
            for side in (0, 1):
                under = self.below[level][nodes[picked], upper + side]
                reach = self.highest[level + 1][under] @ weights
                keep = reach > above
                begin = 2 * start[picked][keep] + side
                if level + 1 < self.depth:
                    now = levels[level + 1]
                    levels[level + 1] = tuple(map(np.concatenate, zip(now, (begin, reach[keep], under[keep]), strict=True)))
                else:
                    scores, columns = np.append(scores, reach[keep]), np.append(columns, begin)
            if len(scores) > most:
                # Ties with the last one stay: their order is up to the caller.
                last = np.partition(scores, -most)[-most]
                scores, columns = scores[scores >= last], columns[scores >= last]
                above = max(above, int(last) - 1)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search_group(docs: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The candidates of every task for a group of queries: item_id, query, doc_id, score."""
    asked = queries.toArrow()
    terms = pc.unique(asked["term"])
    counts = stage(term_counts(docs, terms), "term_counts")
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    weights = np.zeros(len(terms), np.int64)
    weights[holding["term"].to_numpy()] = [term_weight(n_docs, df) for df in holding["df"].to_pylist()]

    place = pc.index_in(asked["term"], value_set=terms).to_numpy()
    keys, query = np.unique(asked["query"].to_numpy(), return_inverse=True)
    order = np.argsort(query, kind="stable")
    cuts = np.searchsorted(query[order], np.arange(1, len(keys)))
    rows = np.split(place[order], cuts)
    factors = np.split((weights[place] * asked["times"].to_numpy())[order], cuts)
    shared = docs.sparkSession.sparkContext.broadcast((keys, rows, factors, len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows, factors, width = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(keys)
        for block in blocks(batches):
            block = block.filter(pc.is_valid(block["doc_id"]))
            n, ends = block["n"].to_numpy(), np.append(0, np.cumsum(pc.list_value_length(block["terms"]).to_numpy()))
            held, times = (pc.list_flatten(block[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
            column = np.repeat(np.arange(len(n)), np.diff(ends))
            length = 100 - 25 + (25 * n * n_docs) // n_terms
            impacts = (1_000_000_000 * times) // (1000 * times + 12 * length[column])
            tree = ImpactTree(held, column, impacts, (width, len(n)))
            ids = block["doc_id"].to_numpy()
            for i, (scores, docs_so_far) in enumerate(best):
                # A document that only ties with the last one may still have the smaller id.
                above = int(scores[-1]) - 1 if len(scores) == most else 0
                found, reached = tree.best(rows[i], factors[i], most, max(above, 0))
                scores, docs_so_far = np.append(scores, reached), np.append(docs_so_far, ids[found])
                first = np.lexsort((docs_so_far, -scores))[:most]
                best[i] = scores[first], docs_so_far[first]
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(keys, sizes)), pa.array(np.concatenate([np.zeros(0, np.int64), *(d for _, d in best)])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(s for s, _ in best)]))], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches, `BLOCK_DOCS` at a time."""
    held, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCS):
            held.append(batch.slice(start, BLOCK_DOCS))
            rows += held[-1].num_rows
            if rows >= BLOCK_DOCS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, queries: DataFrame, most: int = BEST, group_terms: int = GROUP_TERMS) -> DataFrame:
    """The `most` best documents with a score above 0 for each of `queries` (item_id, text): item_id, rank, doc_id, score."""
    asked = stage(query_terms(queries), "query_terms")
    groups = max(1, math.ceil(asked.count() / group_terms))
    found = None
    for group in range(groups):
        part = search_group(docs, asked.where(F.pmod("query", F.lit(groups)) == group), most)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = asked.select("query", "item_id").distinct()
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
