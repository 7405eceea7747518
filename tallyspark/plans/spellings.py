"""One spelling for each customer, category and payment method.

Values that differ only in case, white space or Unicode form are variants of
one another; the variant on the most lines becomes the standard. Unicode forms
are composed in Python, for distinct values only, so the work there follows the
number of spellings, not of lines.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir, stage
from tallyspark.sources.tables import read_sheet_rows

SPELLED_COLUMNS = ["customer_name", "category", "payment_method"]


def variants(rows: DataFrame, columns: list[str] = SPELLED_COLUMNS) -> DataFrame:
    """Per column and distinct value: column_name, value, lines, and the standard spelling of its group.

    Nulls have no row. Of spellings on equally many lines the first in code point order is the standard.
    """
    @F.arrow_udf("string")
    def same_for_variants(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array([" ".join(unicodedata.normalize("NFC", v).lower().split()) for v in values.to_pylist()], pa.string())

    counts = reduce(DataFrame.unionByName, [
        rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(c).alias("column_name"), "value", "lines") for c in columns])
    most_used = Window.partitionBy("column_name", "group").orderBy(F.desc("lines"), F.asc("value"))
    return counts.withColumn("group", same_for_variants("value")).withColumn(
        "standard", F.first("value").over(most_used)).drop("group")


def with_standards(rows: DataFrame, found: DataFrame, columns: list[str] = SPELLED_COLUMNS) -> DataFrame:
    """The rows with standard spellings; only values that change are joined."""
    out = rows
    for c in columns:
        changed = found.where((F.col("column_name") == c) & (F.col("value") != F.col("standard"))).select(
            F.col("value").alias(c), F.col("standard").alias("__standard"))
        out = out.join(changed, c, "left").withColumn(c, F.coalesce("__standard", c)).drop("__standard")
    return out.select(rows.columns)


def unify_spellings(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the landed sheet rows with standard spellings to `location`; return the variants found.

    Copies of one row of a sheet count once, and stay in the written rows.
    """
    rows = read_sheet_rows(spark, tables_dir)
    found = stage(variants(rows.dropDuplicates(["source_file", "sheet_row"])), "spellings")
    with_standards(rows, found).write.parquet(location or new_work_dir(spark, "unified_rows"))
    return found


UNIFY_SPELLINGS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (source_file, sheet_row) * FROM sheet_rows),
v AS (SELECT 'customer_name' AS column_name, customer_name AS value FROM r UNION ALL
      SELECT 'category', category FROM r UNION ALL SELECT 'payment_method', payment_method FROM r),
n AS (SELECT column_name, value, count(*) AS lines,
             trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g')) AS variant
      FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, lines, first_value(value) OVER (PARTITION BY column_name, variant ORDER BY lines DESC, value) AS standard
FROM n
"""
