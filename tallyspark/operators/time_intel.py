"""Time intelligence over the fact table: calendar, last year, to-date, rolling.

Fact lines are first reduced to daily (or monthly) totals with a partial
aggregate, so everything after that works on at most one row per calendar
day; windows are partitioned by year (or year and quarter / month) on those
daily rows. Shifts between periods are equi-joins on a month index, never
range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import calendar_attributes, month_index

MONEY_SUM = "decimal(22,2)"


def calendar(fact: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Gap-free date table over whole years of the fact's sale dates."""
    span = fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
            )
        ).alias("date_key")
    )
    attrs = calendar_attributes("date_key")
    return days.select("date_key", *[c.alias(n) for n, c in attrs.items()])


def calendar_months(cal: DataFrame) -> DataFrame:
    """(year, month, mi, month_end) of every month in the calendar."""
    return cal.groupBy("year", "month").agg(F.max("date_key").alias("month_end")).withColumn(
        "mi", month_index(F.col("year"), F.col("month"))
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per sale date (partial aggregate; one row per day)."""
    return fact.groupBy("sale_date").agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (year, month) with its month index."""
    m = fact.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue")
    )
    return m.withColumn("mi", month_index(F.col("year"), F.col("month")))


def revenue_with_last_year(fact: DataFrame) -> DataFrame:
    """Per calendar month: revenue and revenue of the same month a year earlier."""
    cal_m = calendar_months(calendar(fact))
    monthly = monthly_revenue(fact)
    ly = monthly.select((F.col("mi") + 12).alias("mi"), F.col("revenue").alias("revenue_ly"))
    return (
        cal_m.join(monthly.select("mi", "revenue"), "mi", "left")
        .join(ly, "mi", "left")
        .select("year", "month", "mi", "revenue", "revenue_ly")
    )


def yoy(revenue_col: str = "revenue", ly_col: str = "revenue_ly"):
    """(coalesce(revenue, 0) - ly) / ly as a double; null when ly is null or 0."""
    cur = F.coalesce(F.col(revenue_col), F.lit(0)).cast("double")
    ly = F.col(ly_col).cast("double")
    return F.try_divide(cur - ly, ly)


def revenue_to_date(fact: DataFrame) -> DataFrame:
    """Month-, quarter- and year-to-date revenue for every calendar day."""
    cal = calendar(fact).select("date_key", "year", "quarter", "month")
    daily = daily_revenue(fact).withColumnRenamed("sale_date", "date_key")
    days = cal.join(daily, "date_key", "left")
    upto = Window.unboundedPreceding, Window.currentRow
    w_m = Window.partitionBy("year", "month").orderBy("date_key").rowsBetween(*upto)
    w_q = Window.partitionBy("year", "quarter").orderBy("date_key").rowsBetween(*upto)
    w_y = Window.partitionBy("year").orderBy("date_key").rowsBetween(*upto)
    return days.select(
        "date_key", "year", "quarter", "month",
        F.sum("revenue").over(w_m).cast(MONEY_SUM).alias("mtd"),
        F.sum("revenue").over(w_q).cast(MONEY_SUM).alias("qtd"),
        F.sum("revenue").over(w_y).cast(MONEY_SUM).alias("ytd"),
    )


def rolling_3m(fact: DataFrame) -> DataFrame:
    """Per calendar month: revenue of that month and the two before it.

    Each monthly total is sent to the three months whose window holds it and
    summed there, an equi-join-free fan-out of three rows per month.
    """
    cal_m = calendar_months(calendar(fact))
    monthly = monthly_revenue(fact)
    spread = monthly.select(
        "mi", "revenue", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("ahead")
    ).select((F.col("mi") + F.col("ahead")).alias("mi"), "revenue")
    sums = spread.groupBy("mi").agg(F.sum("revenue").cast(MONEY_SUM).alias("rolling_3m"))
    return cal_m.join(sums, "mi", "left").select("year", "month", "mi", "rolling_3m")


def month_end_to_date(fact: DataFrame) -> DataFrame:
    """Per calendar month at its last day: mtd, qtd, ytd and rolling 3 months."""
    cal_m = calendar_months(calendar(fact)).withColumn("quarter", F.floor((F.col("month") - 1) / 3) + 1)
    monthly = monthly_revenue(fact).select("mi", "revenue")
    months = cal_m.join(monthly, "mi", "left")
    upto = Window.unboundedPreceding, Window.currentRow
    w_q = Window.partitionBy("year", "quarter").orderBy("month").rowsBetween(*upto)
    w_y = Window.partitionBy("year").orderBy("month").rowsBetween(*upto)
    td = months.select(
        "year", "month", "mi",
        F.col("revenue").cast(MONEY_SUM).alias("mtd"),
        F.sum("revenue").over(w_q).cast(MONEY_SUM).alias("qtd"),
        F.sum("revenue").over(w_y).cast(MONEY_SUM).alias("ytd"),
    )
    roll = rolling_3m(fact).select("mi", "rolling_3m")
    return td.join(roll, "mi", "left")
