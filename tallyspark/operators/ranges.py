"""Totals over all rows with a smaller value, without a task that sees them all.

Rows are summed per distinct value first. The values are range-partitioned, and
each takes the sums of the partitions before its own and of the smaller values
inside it. Equal values always get equal totals, so ranks made from them tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stage


def totals_below(rows: DataFrame, value: str, sums: dict[str, Column]) -> DataFrame:
    """Per distinct `value`: the sum of each of `sums` over the rows with a strictly smaller one, 0 for the smallest.

    `value` must not be null.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_value = stage(
        rows.groupBy(value).agg(*[F.sum(c).alias(n) for n, c in sums.items()]).repartitionByRange(parts, value)
        .withColumn("__part", F.spark_partition_id()), "value_ranges")
    # One row for each partition.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_value.groupBy("__part").agg(*[F.sum(n).alias(n) for n in sums]).select(
        "__part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"__{n}") for n in sums])
    smaller = Window.partitionBy("__part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return by_value.join(F.broadcast(before), "__part").select(
        value, *[(F.col(f"__{n}") + F.coalesce(F.sum(n).over(smaller), F.lit(0))).alias(n) for n in sums])
