"""How the revenue of past months changes as late lines land, to know when a month can be closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.functions.numeric import ratio
from tallyspark.schemas import SHEET_COLUMNS
from tallyspark.sources.tables import read_sheet_rows
from tallyspark.streaming.sheet_stream import marked_lines


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month and month of landing: lines and revenue added, revenue known by then, and its share of the whole.

    A line that landed several times counts when it landed first.
    """
    clean = marked_lines(read_sheet_rows(spark, tables_dir)).where("reason IS NULL").withColumn("sale_date", F.col("sale_day"))
    lines = clean.groupBy(*SHEET_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    added = lines.groupBy(year_month(F.col("sale_date")).alias("year_month"), year_month(F.col("landed_at")).alias("known_at")).agg(
        F.count(F.lit(1)).alias("lines_added"), F.sum("total_price").cast("decimal(22,2)").alias("revenue_added"))
    # One row for each month of landing.
    month = Window.partitionBy("year_month")
    known = F.sum("revenue_added").over(month.orderBy("known_at")).cast("decimal(22,2)")
    return added.withColumns({"revenue_known": known, "__all": F.sum("revenue_added").over(month)}).withColumn(
        "share_known", ratio(F.col("revenue_known"), F.col("__all"))).drop("__all")


MONTH_RESTATEMENTS_SQL = r"""
WITH p AS (SELECT *, regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS d FROM sheet_rows),
t AS (SELECT * REPLACE (CAST(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')
            WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y') END AS DATE) AS sale_date) FROM p),
l AS (SELECT invoice_id, sale_date, customer_name, customer_type, product_name, category, brand, quantity, unit_price, total_price,
             payment_method, salesperson, branch_name, city, min(landed_at) AS landed_at
      FROM t WHERE invoice_id IS NOT NULL AND sale_date IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL),
m AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, strftime(landed_at, '%Y-%m') AS known_at, count(*) AS n, sum(total_price) AS added
      FROM l GROUP BY 1, 2)
SELECT year_month, known_at, n, added, sum(added) OVER (PARTITION BY year_month ORDER BY known_at) AS known,
       known::DOUBLE / nullif(sum(added) OVER (PARTITION BY year_month), 0)::DOUBLE
FROM m
"""
