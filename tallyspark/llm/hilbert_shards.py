"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is cut into cells of about equal row counts, in the order of
its values. A Hilbert curve visits all cells so that neighbours on the curve
are neighbours in every dimension; rows are sorted along it and cut into
shards of equal row counts. Every shard then covers a small range of each
dimension, so the minima and maxima in its files let readers skip most files
whatever mix of dimensions they filter on.

Shard sizes differ by one row at most, also where one value holds most rows.
A null is a dimension's lowest value. Repeated rows get places of their own;
ties are settled by id and text. With fewer rows than shards some shards stay
empty; an empty table gives an empty result. Columns named `shard` or `slot`
in the input are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import byte_length, read_corpus, sent_if_small
from tallyspark.llm.layout import PART, POSITION, ROW, lay_out, numbered, running_total
from tallyspark.session import stage

SHARDS = 16
# 2**CELL_BITS cells per dimension.
CELL_BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of `cells` (rows x dimensions, each below 2**bits).

    Goes from the coarsest halving of the cube to the finest: in each half the
    curve inside is mirrored or has two axes swapped, which is undone on the
    coordinates below that halving. The halves passed, read as a Gray code,
    are the digits of the index.
    """
    at = cells.astype(np.int64).T.copy()
    dims = len(at)
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for d in range(dims):
            upper = (at[d] & half) != 0
            swap = np.where(upper, 0, (at[0] ^ at[d]) & below)
            at[0] ^= np.where(upper, below, swap)
            at[d] ^= swap
    for d in range(1, dims):
        at[d] ^= at[d - 1]
    turned = np.zeros_like(at[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(at[-1] & (1 << level), (1 << level) - 1, 0)
    at ^= turned
    index = np.zeros_like(at[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (at[d] >> level & 1)
    return index


def with_cells(rows: DataFrame, dimensions: Sequence[str], bits: int = CELL_BITS) -> DataFrame:
    """Add `__cell0`, `__cell1`, ...: each dimension's cell, from its values' place among all rows."""
    for i, name in enumerate(dimensions):
        counts = rows.groupBy(F.col(name).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
        order = Window.orderBy(F.col("__value").asc_nulls_first())
        before = F.coalesce(F.sum("__n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        cell = F.floor(before * (1 << bits) / F.sum("__n").over(Window.partitionBy()))
        cells = counts.select("__value", cell.cast("int").alias(f"__cell{i}"))
        rows = rows.join(cells, F.col(name).eqNullSafe(F.col("__value"))).drop("__value")
    return rows


def shard_along_curve(
    rows: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int = SHARDS, bits: int = CELL_BITS
) -> DataFrame:
    """Add `shard` (0 to shards-1) and `slot` (place in the shard, from 0).

    Dimensions should take few distinct values; one row per value goes
    through one task when they are cut into cells.
    """
    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    celled = with_cells(rows.drop("shard", "slot"), dimensions, bits)
    cells = [f"__cell{i}" for i in range(len(dimensions))]
    order = [F.col(c).asc_nulls_first() for c in ("__curve", *dimensions, *ties)]
    laid = lay_out(celled.withColumn("__curve", curve(F.struct(*cells))), order, "shards")
    n = laid.count()
    placed = running_total(laid, F.lit(1), "__place").withColumn("__place", F.col("__place") - 1)
    return (
        placed.withColumn("shard", F.expr(f"__place * {shards} div {max(n, 1)}").cast("int"))
        .withColumn("slot", F.col("__place") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}"))
        .drop("__place", "__curve", PART, POSITION, *cells)
    )


def size_class(size: Column) -> Column:
    """Sizes in steps of about a tenth, so that the dimension has few values at any scale."""
    return F.floor(F.log2(size.cast("double")) * 8).cast("int")


def write_order(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Whole documents with `shard` and `slot`, in that order over as many partitions as a shuffle has: ready to be written.

    A shard may take several partitions, so tasks do not grow with the corpus.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    held = numbered(docs.select(own), "shard_documents")
    size = size_class(byte_length(F.col("text")) + 1).alias("size_class")
    placed = stage(shard_along_curve(
        held.select(ROW, "doc_id", "lang", "source", size), ["lang", "source", "size_class"], ["doc_id"], shards,
    ).select(ROW, "shard", "slot"), "shard_places")
    parts = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return held.join(sent_if_small(placed), ROW).select(*own, "shard", "slot").repartitionByRange(
        parts, "shard", "slot").sortWithinPartitions("shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard by language, source and size, under the equal-rows law."""
    text = F.coalesce("text", F.lit(""))
    facts = stage(read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (byte_length(F.col("text")) + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard_facts")
    placed = shard_along_curve(
        facts.withColumn("size_class", size_class(F.col("size"))), ["lang", "source", "size_class"],
        ["size", "text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
