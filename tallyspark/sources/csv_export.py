"""Headed CSV export and its faithful read-back.

Dialect: a null is written as an empty field, an empty string as two
quotes, a field holding a comma, quote or line break is quoted with quotes
doubled, and leading or trailing spaces are kept (Spark trims them by
default when writing). Output is a folder of part files, each with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reading with a null marker that cannot occur keeps an unquoted empty field
# (null) apart from a quoted one (empty string).
READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write every column of `df` (already formatted as text) to a CSV folder, replacing it."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by `export_csv` back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
