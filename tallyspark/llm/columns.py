"""Column expressions and table access that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5
# Rows of a few numbers that may be sent to all tasks.
SENT_ROWS = 1_000_000
# Texts that a Python task takes apart at once; Arrow batches hold many more.
TEXTS_AT_ONCE = 256


def read_corpus(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def byte_length(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sent_if_small(rows: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """Mark narrow rows for a broadcast join if there are at most `most` of them.

    Counts the rows, so they should be a stored table.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def some_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array, a few at a time; null is empty."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield [t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
