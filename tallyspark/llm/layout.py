"""Rows in one global order with running totals, without a task that sees them all.

Rows are range-partitioned and sorted, and the layout is written to the shared
folder, so a lost executor cannot change it. A total then needs the sums of
the partitions before (one row per partition and group) and a running sum
inside the partition. A group may span any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stage

PART, POSITION, ROW = "__part", "__position", "__row"


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """The rows, stored with a number each, `ROW`, so that narrow results find their way back to them."""
    return stage(rows.withColumn(ROW, F.monotonically_increasing_id()), job)


def lay_out(rows: DataFrame, order: list[Column], job: str) -> DataFrame:
    """The rows with their partition and their position in it, `PART` and `POSITION`.

    Rows equal in all of `order` share a partition, so it should end in a key.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn(PART, F.spark_partition_id()).withColumn(POSITION, F.monotonically_increasing_id()), job)


def running_total(laid_out: DataFrame, value: Column, name: str, groups: list[str] | None = None) -> DataFrame:
    """Add the sum of `value` over the group's earlier rows and this one, as `name`."""
    groups = groups or []
    valued = laid_out.withColumn("__value", value)
    keys = [F.col(g).alias(f"__key{i}") for i, g in enumerate(groups)]
    names = [f"__key{i}" for i in range(len(groups))]
    sums = valued.groupBy(F.col(PART).alias("__at"), *keys).agg(F.sum("__value").alias("__sum"))
    earlier = Window.partitionBy(*names).orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("__at", *names, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    same = F.col(PART) == F.col("__at")
    for g, n in zip(groups, names, strict=True):
        same &= F.col(g).eqNullSafe(F.col(n))
    so_far = Window.partitionBy(PART, *groups).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    return (
        valued.join(before, same)
        .withColumn(name, F.col("__before") + F.sum("__value").over(so_far))
        .drop("__value", "__before", "__at", *names)
    )
