"""Grouped sums, counts and ranks shared by the audit and warehouse reports.

All groupings aggregate partially on the map side before the shuffle, so a
hot key (a walk-in customer, a best-selling category) ships one partial row
per task, not its lines. Ranks are computed over the grouped rows, whose
number is bounded by the grouping's distinct values (categories, brands,
staff), never over sale lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue_sum(col: str = "total_price") -> Column:
    """Sum of non-null money, 0 when there is none (a sheet total)."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def non_null_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose grouping keys are all non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def rank_desc(value: Column | str, partition: Sequence[str] = ()) -> Column:
    """1 + the number of rows (in the partition) with a strictly larger value.

    Null values rank after every non-null value.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition).orderBy(v.desc_nulls_last())
    return F.rank().over(w)


def with_rank(df: DataFrame, value: str, name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    return df.withColumn(name, rank_desc(value, partition))


def revenue_by(df: DataFrame, keys: Sequence[str], rank: bool = True) -> DataFrame:
    """Revenue per non-null key group of a sheet, ranked largest first."""
    grouped = non_null_groups(df, keys).groupBy(*keys).agg(revenue_sum().alias("revenue"))
    return with_rank(grouped, "revenue") if rank else grouped


def lines_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Line counts per non-null key group, ranked most frequent first."""
    grouped = non_null_groups(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    return with_rank(grouped, "lines")


def top_n(df: DataFrame, value: str, label: str, n: int) -> DataFrame:
    """The n rows with the largest value, ties by label ascending, ranked 1..n.

    orderBy + limit plans as a distributed top-k (TakeOrderedAndProject): each
    task keeps n rows, so nothing unbounded reaches one task.
    """
    top = df.orderBy(F.col(value).desc_nulls_last(), F.col(label).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(label).asc())
    return top.withColumn("rank", F.row_number().over(w))


def mode_of(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "lines") -> DataFrame:
    """Most frequent non-null value per key group, ties to the smallest value.

    Counts (key, value) pairs with a partial aggregate, keeps each key's top
    count, and picks the smallest value holding it. Every step aggregates or
    joins rows already reduced to distinct (key, value) pairs.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    best = counts.groupBy(*keys).agg(F.max(count_name).alias(count_name))
    return (
        counts.join(best, [*keys, count_name], "inner")
        .groupBy(*keys)
        .agg(F.min(value).alias(value), F.max(count_name).alias(count_name))
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in a stated order (Spark rows have no implicit order)."""
    return df.orderBy(*order_by).limit(n)
