"""Loading landed sheets in the order they arrived, with an account of every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.warehouse_load import append_batch
from tallyspark.session import stage
from tallyspark.sources import star_store

LINES_PER_TASK = 500_000


def by_quarter(sheet_rows: DataFrame) -> DataFrame:
    """The landed lines with their `landed_quarter`, stored so that each quarter is read alone and by many tasks.

    Lines land in time order, so as they come, a few files hold all lines of a quarter.
    """
    quarter = F.concat(F.year("landed_at"), F.lit("-Q"), F.quarter("landed_at"))
    tasks = sheet_rows.count() // LINES_PER_TASK + 1
    return stage(sheet_rows.withColumn("landed_quarter", quarter).repartition(tasks, "source_file", "sheet_row"),
                 "landed_quarters", "landed_quarter")


def replay_by_quarter(spark: SparkSession, sheet_rows: DataFrame, location: str) -> DataFrame:
    """Load the lines landed in each calendar quarter as a batch of its own, then the first batch once more.

    One row per load and star table: load_no, batch, table_name, rows_added,
    and the first and last id of the members that the load added. The last
    load shows that a batch that lands again adds nothing.
    """
    landed = by_quarter(sheet_rows)
    # A few names, however many lines landed.
    quarters = [r[0] for r in landed.select("landed_quarter").distinct().orderBy("landed_quarter").collect()]
    loads = [(no, name, f"{name}.load{no}") for no, name in enumerate(quarters + quarters[:1], 1)]
    for _, name, batch_id in loads:
        append_batch(spark, landed.where(F.col("landed_quarter") == name).drop("landed_quarter"), location, batch_id)
    expected = spark.createDataFrame(
        [(no, name, batch_id, table) for no, name, batch_id in loads for table in star_store.STAR_TABLES],
        "load_no int, batch string, batch_id string, table_name string")
    added = star_store.batch_additions(spark, location).withColumnRenamed(star_store.BATCH_COLUMN, "batch_id")
    return expected.join(added, ["batch_id", "table_name"], "left").select(
        "load_no", "batch", "table_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), "first_id", "last_id")
