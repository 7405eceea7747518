"""Dashboard jobs over the order workbook (`order_sheet`).

The order sheet is turned into the canonical sales table (standard names,
parsed order timestamp, year and yyyy-MM), filtered by the dashboard's
region and category selections, and summarised into panels: KPIs, monthly
sales, sales by category and by region (with shares), and the top ten
products and customers. The filtered rows can be exported as CSV.

Selections follow one rule: `None` selects everything, an empty list selects
nothing, and a list holding `None` also keeps null values. Values compare
exactly as typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_sheet_timestamp, year_month
from tallyspark.functions.numeric import ratio
from tallyspark.session import new_work_dir
from tallyspark.sources.csv_export import export_csv, read_csv_text
from tallyspark.sources.tables import read_order_sheet
from tallyspark.sources.workbooks import read_order_workbooks

CANONICAL_COLUMNS = [
    "invoice_id", "order_ts", "customer_name", "region", "category", "product_name",
    "quantity", "total_sales", "profit", "year", "year_month",
]

DEFAULT_CATEGORIES = ("Laptop", "Accessories")


def canonical_orders(order_sheet: DataFrame) -> DataFrame:
    """Standard names, the order timestamp parsed leniently, year and yyyy-MM."""
    ts = parse_sheet_timestamp(F.col("order_date"))
    return order_sheet.select(
        F.col("order_id").alias("invoice_id"),
        ts.alias("order_ts"),
        F.col("cust_name").alias("customer_name"),
        "region",
        "category",
        F.col("product").alias("product_name"),
        F.col("qty").alias("quantity"),
        F.col("amount").alias("total_sales"),
        "profit",
    ).withColumns({"year": F.year("order_ts"), "year_month": year_month(F.col("order_ts"))})


def selection(col: str, chosen: Sequence[str | None] | None) -> Column:
    """Membership in a selection; null is kept only when None is selected."""
    if chosen is None:
        return F.lit(True)
    values = [v for v in chosen if v is not None]
    cond = F.col(col).isin(*values) if values else F.lit(False)
    if any(v is None for v in chosen):
        cond = cond | F.col(col).isNull()
    return cond


def filtered_orders(
    spark: SparkSession,
    tables_dir: str,
    regions: Sequence[str | None] | None = None,
    categories: Sequence[str | None] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    rows = canonical_orders(read_order_sheet(spark, tables_dir))
    return rows.where(selection("region", regions) & selection("category", categories))


def ingest_order_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical sales table of the order sheet and return it as written."""
    target = out_dir or new_work_dir(spark, "canonical_orders")
    canonical_orders(read_order_sheet(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*CANONICAL_COLUMNS)


def ingest_order_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical sales table of every order workbook under `folder` to a new place and return it as written."""
    target = out_dir or new_work_dir(spark, "canonical_orders")
    canonical_orders(read_order_workbooks(spark, folder)).write.parquet(target)
    return spark.read.parquet(target).select(*CANONICAL_COLUMNS)


INGEST_ORDER_SHEET_SQL = r"""
WITH p AS (SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d FROM order_sheet),
t AS (SELECT *, CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')
            WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y') END AS order_ts FROM p)
SELECT order_id AS invoice_id, order_ts, cust_name AS customer_name, region, category, product AS product_name,
       qty AS quantity, amount AS total_sales, profit, CAST(year(order_ts) AS INTEGER) AS year,
       strftime(order_ts, '%Y-%m') AS year_month
FROM t
"""


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable regions and categories of the unfiltered sheet, null included."""
    sheet = read_order_sheet(spark, tables_dir)
    long = sheet.select("region", "category").unpivot([], ["region", "category"], "column_name", "value")
    return long.distinct()


FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'region' AS column_name, region AS value FROM order_sheet
UNION SELECT DISTINCT 'category', category FROM order_sheet
"""


def dashboard_panels(rows: DataFrame, top: int = 10) -> DataFrame:
    """All panels of the filtered rows as (panel, label, value, share, rank).

    Each panel is one aggregate that reads only its own columns, with the
    selection pushed into the scan. The top lists are distributed top-k over
    the grouped rows.
    """
    value_t = "decimal(38,4)"
    amount = F.col("total_sales")
    kpi = rows.agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast(value_t).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(value_t).alias("total_profit"),
        F.count_distinct("invoice_id").cast(value_t).alias("total_orders"),
        F.count_distinct("customer_name").cast(value_t).alias("total_customers"),
    ).select(
        F.stack(
            F.lit(4),
            F.lit("total_sales"), F.col("total_sales"), F.lit("total_profit"), F.col("total_profit"),
            F.lit("total_orders"), F.col("total_orders"), F.lit("total_customers"), F.col("total_customers"),
        ).alias("label", "value")
    ).select(F.lit("kpi").alias("panel"), "label", "value",
             F.lit(None).cast("double").alias("share"), F.lit(None).cast("int").alias("rank"))

    dims = {"monthly": "year_month", "category": "category", "region": "region",
            "top_products": "product_name", "top_customers": "customer_name"}
    per_panel = {
        panel: rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("label")).agg(
            F.coalesce(F.sum(amount), F.lit(0)).cast(value_t).alias("value"))
        for panel, c in dims.items()
    }
    out = kpi
    for panel in ("monthly", "category"):
        out = out.unionByName(per_panel[panel].select(
            F.lit(panel).alias("panel"), "label", "value",
            F.lit(None).cast("double").alias("share"), F.lit(None).cast("int").alias("rank")))
    region = per_panel["region"]
    region_total = region.select(F.sum("value")).scalar()
    out = out.unionByName(region.select(
        F.lit("region").alias("panel"), "label", "value",
        ratio(F.col("value"), region_total).alias("share"), F.lit(None).cast("int").alias("rank")))
    for panel in ("top_products", "top_customers"):
        best = per_panel[panel].orderBy(F.col("value").desc(), F.col("label").asc()).limit(top)
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("label").asc())))
        out = out.unionByName(ranked.select(
            F.lit(panel).alias("panel"), "label", "value",
            F.lit(None).cast("double").alias("share"), F.col("rank").cast("int")))
    return out


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    regions: Sequence[str | None] | None = None,
    categories: Sequence[str | None] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Every dashboard panel for a region and category selection."""
    return dashboard_panels(filtered_orders(spark, tables_dir, regions, categories))


def export_filtered_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str | None] | None = None,
    categories: Sequence[str | None] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Write the filtered rows with year and month as CSV; return them read back as text."""
    rows = filtered_orders(spark, tables_dir, regions, categories)
    as_text = rows.select(
        "invoice_id",
        F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss").alias("order_ts"),
        "customer_name", "region", "category", "product_name",
        F.col("quantity").cast("string").alias("quantity"),
        F.col("total_sales").cast("string").alias("total_sales"),
        F.col("profit").cast("string").alias("profit"),
        F.col("year").cast("string").alias("year"),
        "year_month",
    )
    target = out_dir or new_work_dir(spark, "filtered_csv")
    export_csv(as_text, target)
    return read_csv_text(spark, target, CANONICAL_COLUMNS)


DASHBOARD_REFRESH_SQL = f"""
WITH rows AS (SELECT * FROM ({INGEST_ORDER_SHEET_SQL}) WHERE category IN ('Laptop', 'Accessories')),
kpi AS (
  SELECT 'kpi' AS panel, 'total_sales' AS label, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) AS value FROM rows
  UNION ALL SELECT 'kpi', 'total_profit', CAST(coalesce(sum(profit), 0) AS DECIMAL(38,4)) FROM rows
  UNION ALL SELECT 'kpi', 'total_orders', CAST(count(DISTINCT invoice_id) AS DECIMAL(38,4)) FROM rows
  UNION ALL SELECT 'kpi', 'total_customers', CAST(count(DISTINCT customer_name) AS DECIMAL(38,4)) FROM rows),
m AS (SELECT 'monthly' AS panel, year_month AS label, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) AS value
      FROM rows WHERE year_month IS NOT NULL GROUP BY 2),
c AS (SELECT 'category', category, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) FROM rows
      WHERE category IS NOT NULL GROUP BY 2),
r AS (SELECT 'region' AS panel, region AS label, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) AS value
      FROM rows WHERE region IS NOT NULL GROUP BY 2),
p AS (SELECT product_name AS label, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) AS value
      FROM rows WHERE product_name IS NOT NULL GROUP BY 1),
u AS (SELECT customer_name AS label, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,4)) AS value
      FROM rows WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT panel, label, value, CAST(NULL AS DOUBLE) AS share, CAST(NULL AS INTEGER) AS rank FROM kpi
UNION ALL SELECT panel, label, value, NULL, NULL FROM m
UNION ALL SELECT *, NULL, NULL FROM c
UNION ALL SELECT panel, label, value, CAST(value AS DOUBLE) / (SELECT CAST(sum(value) AS DOUBLE) FROM r), NULL FROM r
UNION ALL SELECT * FROM (SELECT 'top_products', label, value, NULL,
                         CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rk FROM p) WHERE rk <= 10
UNION ALL SELECT * FROM (SELECT 'top_customers', label, value, NULL,
                         CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rk FROM u) WHERE rk <= 10
"""


def kpi_card_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline cards as the dashboard prints them, over all orders."""
    totals = read_order_sheet(spark, tables_dir).agg(
        F.sum("amount").alias("Total Sales"), F.sum("profit").alias("Total Profit"),
        F.count_distinct("order_id").alias("Total Orders"), F.count_distinct("cust_name").alias("Total Customers"))

    def card(name: str) -> Column:
        whole = F.bround(F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,4)"), 0).cast("decimal(38,0)")
        sign = "$" if name in ("Total Sales", "Total Profit") else ""
        return F.struct(F.lit(name).alias("card"), F.concat(F.lit(sign), F.format_number(whole, 0)).alias("label"))

    return totals.select(F.inline(F.array(*[card(c) for c in totals.columns])))
