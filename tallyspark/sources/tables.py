"""Readers for the sales tables kept as parquet, one folder or file per table.

A table `name` lives at `<tables_dir>/<name>.parquet`; that path may be a
single file or a folder of parts at any depth (the warehouse store adds a
folder for each load batch, and folders can be merged). Reads use the declared schema, so column pruning
and filter pushdown reach the parquet scan and an empty folder is an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.schemas import TABLE_SCHEMAS
from tallyspark.sources.merges import live_paths


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every parquet file under `path` that no merge has replaced, with a declared schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*live_paths(spark, path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of one table with its declared schema (extra columns dropped)."""
    return read_parts(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def read_order_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_sheet")
