"""Customers over time: first-purchase cohorts, and scores of recency, frequency and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio
from tallyspark.operators.ranges import totals_below
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"
SCORES = 5


def customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact lines of customers that the dimension knows."""
    known = read_table(spark, tables_dir, "dim_customer").select("customer_id")
    return read_table(spark, tables_dir, "fact_sales").join(known, "customer_id", "left_semi")


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase and months since: customers active, their share, and revenue.

    Lines are summed per customer and month before customers are followed, so
    the walk-in customer is a row per month.
    """
    month = F.trunc("sale_date", "month")
    monthly = customer_lines(spark, tables_dir).groupBy("customer_id", month.alias("month")).agg(F.sum("total_price").alias("revenue"))
    followed = monthly.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.round(F.months_between("month", "first")).cast("int")
    cells = followed.groupBy("first", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return cells.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "months_since", "cohort_size", "active",
        ratio(F.col("active"), F.col("cohort_size")).alias("retention"), "revenue")


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buying customer with revenue rank, running share of revenue, and scores from 1 to 5.

    A score is the fifth of all customers that are worse in recency, invoices or revenue; equal values tie.
    """
    lines = customer_lines(spark, tables_dir)
    customers = stage(lines.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"), F.count_distinct("invoice_id").alias("invoices"),
        F.sum("total_price").cast(MONEY_SUM).alias("revenue")), "customer_totals")
    everyone, everything = customers.select(F.count(F.lit(1))).scalar(), customers.select(F.sum("revenue")).scalar()
    one = {"worse": F.lit(1)}

    def score(worse: str) -> Column:
        return (1 + F.floor(SCORES * F.col(worse) / everyone)).cast("int")

    by_revenue = totals_below(customers, "revenue", {**one, "below": F.col("revenue")}).withColumnRenamed("worse", "poorer")
    equal = customers.groupBy("revenue").agg(F.count(F.lit(1)).alias("equal"))
    ranked = (
        customers.join(by_revenue.join(equal, "revenue"), "revenue")
        .join(totals_below(customers, "last_purchase", one).withColumnRenamed("worse", "earlier"), "last_purchase")
        .join(totals_below(customers, "invoices", one).withColumnRenamed("worse", "rarer"), "invoices")
    )
    return ranked.select(
        "customer_id", "last_purchase", "invoices", "revenue",
        (everyone - F.col("poorer") - F.col("equal") + 1).cast("long").alias("revenue_rank"),
        ratio(everything - F.col("below"), everything).alias("running_share"),
        score("earlier").alias("recency_score"), score("rarer").alias("frequency_score"), score("poorer").alias("money_score"))


CUSTOMER_COHORTS_SQL = """
WITH f AS (SELECT customer_id, sale_date, total_price FROM fact_sales SEMI JOIN dim_customer USING (customer_id)),
c AS (SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first FROM f)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', date_trunc('month', first), date_trunc('month', sale_date))::INT AS since,
       (SELECT count(DISTINCT customer_id) FROM c o WHERE strftime(o.first, '%Y-%m') = strftime(c.first, '%Y-%m')) AS size,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / size, sum(total_price)
FROM c GROUP BY 1, 2, 3
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(sale_date) AS last_purchase, count(DISTINCT invoice_id) AS invoices, sum(total_price) AS revenue
           FROM fact_sales SEMI JOIN dim_customer USING (customer_id) GROUP BY 1),
w AS (SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank, count(*) OVER () AS n,
             sum(revenue) OVER (ORDER BY revenue DESC) AS down_to, sum(revenue) OVER () AS everything,
             rank() OVER (ORDER BY last_purchase) - 1 AS earlier, rank() OVER (ORDER BY invoices) - 1 AS rarer,
             rank() OVER (ORDER BY revenue) - 1 AS poorer FROM c)
SELECT customer_id, last_purchase, invoices, revenue, revenue_rank, down_to::DOUBLE / nullif(everything, 0),
       1 + 5 * earlier // n, 1 + 5 * rarer // n, 1 + 5 * poorer // n
FROM w
"""
