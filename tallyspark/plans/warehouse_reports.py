"""Report jobs over the warehouse star (fact_sales and its five dimensions).

Every fact row counts, repeats included. Each job takes (spark, tables_dir)
where `tables_dir` holds the six tables, and returns a DataFrame. The `*_SQL`
constants state the same results in DuckDB SQL; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.functions.numeric import ratio
from tallyspark.operators import checks, time_intel
from tallyspark.operators.aggregates import rank_desc
from tallyspark.operators.star import attach, denormalize, open_star, revenue_per_key

MONEY_SUM = "decimal(22,2)"


def _share_of_all(df: DataFrame, value: str = "revenue") -> F.Column:
    """value / the sum of value over all rows of `df`, as a double.

    The total is a one-value subquery, evaluated once.
    """
    total = df.select(F.sum(value)).scalar()
    return ratio(F.col(value), total)


# --------------------------------------------------------------------------
# Core measures, shares and splits.


def core_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, invoices and the three ratios per product category."""
    star = open_star(spark, tables_dir)
    lines = attach(star.fact_sales, star.dim_product, "dim_product", ["category"])
    grouped = lines.groupBy("category").agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_id").alias("invoices"),
        (F.sum(F.col("unit_price").cast("double")) / F.count("unit_price")).alias("avg_unit_price"),
    )
    return grouped.select(
        "category", "revenue", "units", F.col("invoices").cast("long"),
        ratio(F.col("revenue"), F.col("invoices")).alias("avg_sale_value"),
        "avg_unit_price",
        ratio(F.col("units"), F.col("invoices")).alias("avg_basket_units"),
    )


CORE_MEASURES_SQL = """
SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.invoice_id) AS invoices,
       CAST(sum(f.total_price) AS DOUBLE) / NULLIF(count(DISTINCT f.invoice_id), 0) AS avg_sale_value,
       avg(CAST(f.unit_price AS DOUBLE)) AS avg_unit_price,
       CAST(sum(f.quantity) AS DOUBLE) / NULLIF(count(DISTINCT f.invoice_id), 0) AS avg_basket_units
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
"""


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product name's share of its category's revenue."""
    star = open_star(spark, tables_dir)
    per_product = revenue_per_key(star.fact_sales, "product_id")
    named = attach(per_product, star.dim_product, "dim_product", ["category", "product_name"])
    grouped = named.groupBy("category", "product_name").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    w = Window.partitionBy("category")
    with_cat = grouped.withColumn("category_revenue", F.sum("revenue").over(w).cast(MONEY_SUM))
    return with_cat.select(
        "category", "product_name", "revenue", "category_revenue",
        ratio(F.col("revenue"), F.col("category_revenue")).alias("share"),
    )


CATEGORY_SHARE_SQL = """
WITH g AS (SELECT p.category, p.product_name, sum(f.total_price) AS revenue
           FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT category, product_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY category) AS DECIMAL(22,2)) AS category_revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE), 0) AS share
FROM g
"""


def customer_type_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and share of the total per customer type."""
    star = open_star(spark, tables_dir)
    per_customer = revenue_per_key(star.fact_sales, "customer_id")
    typed = attach(per_customer, star.dim_customer, "dim_customer", ["customer_type"])
    grouped = typed.groupBy("customer_type").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return grouped.select("customer_type", "revenue", _share_of_all(grouped).alias("share"))


CUSTOMER_TYPE_SPLIT_SQL = """
WITH g AS (SELECT c.customer_type, sum(f.total_price) AS revenue
           FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT customer_type, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST((SELECT sum(total_price) FROM fact_sales) AS DOUBLE) AS share FROM g
"""


def payment_method_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and share of the total per payment method as stored."""
    star = open_star(spark, tables_dir)
    grouped = star.fact_sales.groupBy("payment_method").agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue"))
    return grouped.select("payment_method", "revenue", _share_of_all(grouped).alias("share"))


PAYMENT_METHOD_SPLIT_SQL = """
SELECT payment_method, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(total_price) AS DOUBLE) / CAST((SELECT sum(total_price) FROM fact_sales) AS DOUBLE) AS share
FROM fact_sales GROUP BY payment_method
"""


def pct_of_total_revenue(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2024,
    categories: tuple[str, ...] = ("Laptop", "Monitor"),
) -> DataFrame:
    """Sliced revenue per category over the unfiltered grand total.

    The year slicer is a date range, so it reaches the parquet scan.
    """
    star = open_star(spark, tables_dir)
    fact = star.fact_sales
    grand = fact.select(F.sum("total_price")).scalar()
    sliced = fact.where(F.col("sale_date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))
    per_product = revenue_per_key(sliced, "product_id")
    prods = star.dim_product.where(F.col("category").isin(*categories)).select("product_id", "category")
    grouped = per_product.join(prods, "product_id").groupBy("category").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    return grouped.select("category", "revenue", ratio(F.col("revenue"), grand).alias("pct"))


PCT_OF_TOTAL_REVENUE_SQL = """
SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.total_price) AS DOUBLE) / CAST((SELECT sum(total_price) FROM fact_sales) AS DOUBLE) AS pct
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE year(f.sale_date) = 2024 AND p.category IN ('Laptop', 'Monitor')
GROUP BY p.category
"""


def slicer_revenue(
    spark: SparkSession,
    tables_dir: str,
    date_from: str = "2023-03-01",
    date_to: str = "2023-08-31",
    categories: tuple[str, ...] = ("Laptop", "Desktop"),
    branch_names: tuple[str, ...] = ("Central",),
    payment_methods: tuple[str, ...] = ("Card", "Installment"),
) -> DataFrame:
    """Revenue, units and invoices per category and month under dashboard slicers.

    Slicers on the fact reach the scan; dimension slicers become semi-joins
    against the (filtered, small) dimension keys. Null attributes never pass.
    """
    star = open_star(spark, tables_dir)
    fact = star.fact_sales.where(
        F.col("sale_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
        & F.col("payment_method").isin(*payment_methods)
    )
    branches = star.dim_branch.where(F.col("branch_name").isin(*branch_names)).select("branch_id")
    prods = star.dim_product.where(F.col("category").isin(*categories)).select("product_id", "category")
    sliced = fact.join(branches, "branch_id", "left_semi").join(prods, "product_id")
    return sliced.groupBy(
        "category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_id").cast("long").alias("invoices"),
    )


SLICER_REVENUE_SQL = """
SELECT p.category, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.invoice_id) AS invoices
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_branch b ON f.branch_id = b.branch_id
WHERE f.sale_date BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
  AND p.category IN ('Laptop', 'Desktop') AND b.branch_name = 'Central'
  AND f.payment_method IN ('Card', 'Installment')
GROUP BY 1, 2, 3
"""


def cash_sales_share(spark: SparkSession, tables_dir: str, cash_label: str = "Cash") -> DataFrame:
    """Per branch: revenue, revenue paid exactly as `cash_label`, and its share."""
    star = open_star(spark, tables_dir)
    per_branch = star.fact_sales.groupBy("branch_id").agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.sum(F.when(F.col("payment_method") == cash_label, F.col("total_price"))).cast(MONEY_SUM).alias("cash_revenue"),
    )
    known = per_branch.join(star.dim_branch.select("branch_id"), "branch_id", "left_semi")
    return known.select(
        "branch_id", "revenue", "cash_revenue", ratio(F.col("cash_revenue"), F.col("revenue")).alias("cash_share")
    )


CASH_SALES_SHARE_SQL = """
SELECT f.branch_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(CASE WHEN payment_method = 'Cash' THEN total_price END) AS DECIMAL(22,2)) AS cash_revenue,
       CAST(sum(CASE WHEN payment_method = 'Cash' THEN total_price END) AS DOUBLE)
         / NULLIF(CAST(sum(total_price) AS DOUBLE), 0) AS cash_share
FROM fact_sales f WHERE f.branch_id IN (SELECT branch_id FROM dim_branch) GROUP BY f.branch_id
"""


# --------------------------------------------------------------------------
# Rankings.


def product_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product name ranked by revenue; names merge across brands."""
    star = open_star(spark, tables_dir)
    per_product = revenue_per_key(star.fact_sales, "product_id")
    named = per_product.join(star.dim_product.select("product_id", "product_name"), "product_id")
    per_name = named.groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
    names = star.dim_product.where(F.col("product_name").isNotNull()).select("product_name").distinct()
    ranked = names.join(per_name, "product_name", "left")
    return ranked.select(
        "product_name", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        rank_desc(F.coalesce(F.col("revenue"), F.lit(0))).alias("rank"),
    )


PRODUCT_REVENUE_RANK_SQL = """
WITH n AS (SELECT DISTINCT product_name FROM dim_product WHERE product_name IS NOT NULL),
r AS (SELECT p.product_name, sum(f.total_price) AS revenue
      FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1)
SELECT n.product_name, CAST(r.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(r.revenue, 0) DESC) AS INTEGER) AS rank
FROM n LEFT JOIN r ON n.product_name = r.product_name
"""


def branch_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch name ranked by revenue; cities of one name merge."""
    star = open_star(spark, tables_dir)
    per_branch = revenue_per_key(star.fact_sales, "branch_id")
    named = per_branch.join(star.dim_branch.select("branch_id", "branch_name"), "branch_id")
    per_name = named.groupBy("branch_name").agg(F.sum("revenue").alias("revenue"))
    names = star.dim_branch.where(F.col("branch_name").isNotNull()).select("branch_name").distinct()
    ranked = names.join(per_name, "branch_name", "left")
    return ranked.select(
        "branch_name", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        rank_desc(F.coalesce(F.col("revenue"), F.lit(0))).alias("rank"),
    )


BRANCH_REVENUE_RANK_SQL = """
WITH n AS (SELECT DISTINCT branch_name FROM dim_branch WHERE branch_name IS NOT NULL),
r AS (SELECT b.branch_name, sum(f.total_price) AS revenue
      FROM fact_sales f JOIN dim_branch b ON f.branch_id = b.branch_id GROUP BY 1)
SELECT n.branch_name, CAST(r.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(r.revenue, 0) DESC) AS INTEGER) AS rank
FROM n LEFT JOIN r ON n.branch_name = r.branch_name
"""


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's revenue and its rank within category and within brand."""
    star = open_star(spark, tables_dir)
    per_product = revenue_per_key(star.fact_sales, "product_id")
    sold = star.dim_product.join(per_product, "product_id")
    return sold.select(
        "product_id", "product_name", "category", "brand",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        rank_desc("revenue", ["category"]).alias("rank_in_category"),
        rank_desc("revenue", ["brand"]).alias("rank_in_brand"),
    )


PRODUCT_PERFORMANCE_SQL = """
WITH r AS (SELECT product_id, sum(total_price) AS revenue FROM fact_sales GROUP BY 1)
SELECT p.product_id, p.product_name, p.category, p.brand, CAST(r.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC) AS INTEGER) AS rank_in_category,
       CAST(rank() OVER (PARTITION BY p.brand ORDER BY r.revenue DESC) AS INTEGER) AS rank_in_brand
FROM dim_product p JOIN r ON p.product_id = r.product_id
"""


def salesperson_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salesperson's revenue, invoices and rank; unknown staff is one group."""
    star = open_star(spark, tables_dir)
    lines = attach(star.fact_sales, star.dim_employee, "dim_employee", ["salesperson"])
    grouped = lines.groupBy("salesperson").agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("invoice_id").cast("long").alias("invoices"),
    )
    return grouped.select("salesperson", "revenue", "invoices", rank_desc("revenue").alias("rank"))


SALESPERSON_LEADERBOARD_SQL = """
SELECT e.salesperson, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, count(DISTINCT f.invoice_id) AS invoices,
       CAST(rank() OVER (ORDER BY sum(f.total_price) DESC) AS INTEGER) AS rank
FROM fact_sales f LEFT JOIN dim_employee e ON f.employee_id = e.employee_id GROUP BY e.salesperson
"""


def top_salesperson_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: the leading salesperson's revenue, tied leaders summed."""
    star = open_star(spark, tables_dir)
    per_pair = star.fact_sales.groupBy("branch_id", "employee_id").agg(F.sum("total_price").alias("revenue"))
    named = attach(per_pair, star.dim_employee, "dim_employee", ["salesperson"])
    per_person = named.groupBy("branch_id", "salesperson").agg(F.sum("revenue").alias("revenue"))
    best = per_person.withColumn("best", F.max("revenue").over(Window.partitionBy("branch_id")))
    leaders = best.where(F.col("revenue") == F.col("best")).groupBy("branch_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("top_revenue"), F.count(F.lit(1)).cast("int").alias("leaders")
    )
    return star.dim_branch.join(leaders, "branch_id").select(
        "branch_id", "branch_name", "city", "top_revenue", "leaders"
    )


TOP_SALESPERSON_REVENUE_SQL = """
WITH p AS (SELECT f.branch_id, e.salesperson, sum(f.total_price) AS revenue
           FROM fact_sales f LEFT JOIN dim_employee e ON f.employee_id = e.employee_id GROUP BY 1, 2),
m AS (SELECT branch_id, max(revenue) AS best FROM p GROUP BY 1),
l AS (SELECT p.branch_id, sum(p.revenue) AS top_revenue, count(*) AS leaders
      FROM p JOIN m ON p.branch_id = m.branch_id AND p.revenue = m.best GROUP BY 1)
SELECT b.branch_id, b.branch_name, b.city, CAST(l.top_revenue AS DECIMAL(22,2)) AS top_revenue,
       CAST(l.leaders AS INTEGER) AS leaders
FROM dim_branch b JOIN l ON b.branch_id = l.branch_id
"""


# --------------------------------------------------------------------------
# Customers.


def repeat_customer_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buying customer id with its distinct invoices and repeat flag."""
    star = open_star(spark, tables_dir)
    per_customer = star.fact_sales.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("invoices"))
    known = per_customer.join(star.dim_customer.select("customer_id"), "customer_id", "left_semi")
    return known.select("customer_id", F.col("invoices").cast("long"), (F.col("invoices") > 1).alias("is_repeat"))


REPEAT_CUSTOMER_FLAG_SQL = """
SELECT customer_id, count(DISTINCT invoice_id) AS invoices, count(DISTINCT invoice_id) > 1 AS is_repeat
FROM fact_sales WHERE customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
"""


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buying customers with more than one invoice."""
    flags = repeat_customer_flag(spark, tables_dir)
    one = flags.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("is_repeat")).cast("long").alias("repeat_customers"),
    )
    return one.select("customers", "repeat_customers", ratio(F.col("repeat_customers"), F.col("customers")).alias("rate"))


REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeat_customers,
       CAST(count(*) FILTER (WHERE is_repeat) AS DOUBLE) / NULLIF(count(*), 0) AS rate
FROM ({REPEAT_CUSTOMER_FLAG_SQL})
"""


# --------------------------------------------------------------------------
# Time intelligence.


def calendar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free date table covering whole years of the fact's sales."""
    return time_intel.calendar(open_star(spark, tables_dir).fact_sales)


CALENDAR_TABLE_SQL = """
WITH s AS (SELECT unnest(generate_series(make_date(year(min(sale_date)), 1, 1),
                                         make_date(year(max(sale_date)), 12, 31), INTERVAL 1 DAY)) AS d
           FROM fact_sales)
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day,
       strftime(d, '%A') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       isodow(d) >= 6 AS is_weekend
FROM s
"""

_MONTHS_SQL = """
WITH cal AS (SELECT unnest(generate_series(make_date(year(min(sale_date)), 1, 1),
                                           make_date(year(max(sale_date)), 12, 1), INTERVAL 1 MONTH)) AS m0
             FROM fact_sales),
mon AS (SELECT date_trunc('month', sale_date) AS m0, sum(total_price) AS revenue FROM fact_sales GROUP BY 1),
months AS (SELECT CAST(year(c.m0) AS INTEGER) AS year, CAST(month(c.m0) AS INTEGER) AS month,
                  mon.revenue AS revenue, ly.revenue AS revenue_ly
           FROM cal c LEFT JOIN mon ON mon.m0 = c.m0
           LEFT JOIN mon ly ON ly.m0 = c.m0 - INTERVAL 12 MONTH)
"""


def revenue_last_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: revenue beside the same month's revenue a year earlier."""
    both = time_intel.revenue_with_last_year(open_star(spark, tables_dir).fact_sales)
    return both.where(F.col("revenue_ly").isNotNull()).select("year", "month", "revenue", "revenue_ly")


REVENUE_LAST_YEAR_SQL = _MONTHS_SQL + """
SELECT year, month, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(revenue_ly AS DECIMAL(22,2)) AS revenue_ly
FROM months WHERE revenue_ly IS NOT NULL
"""


def revenue_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change per calendar month as a fraction."""
    both = time_intel.revenue_with_last_year(open_star(spark, tables_dir).fact_sales)
    return both.select("year", "month", time_intel.yoy().alias("yoy")).where(F.col("yoy").isNotNull())


REVENUE_YOY_SQL = _MONTHS_SQL + """
SELECT year, month, (CAST(coalesce(revenue, 0) AS DOUBLE) - CAST(revenue_ly AS DOUBLE)) / CAST(revenue_ly AS DOUBLE) AS yoy
FROM months WHERE revenue_ly IS NOT NULL AND revenue_ly <> 0
"""


def revenue_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-, quarter- and year-to-date revenue for every calendar day."""
    td = time_intel.revenue_to_date(open_star(spark, tables_dir).fact_sales)
    return td.where(F.col("ytd").isNotNull()).select("date_key", "mtd", "qtd", "ytd")


REVENUE_TO_DATE_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(make_date(year(min(sale_date)), 1, 1),
                                                make_date(year(max(sale_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
             FROM fact_sales),
daily AS (SELECT sale_date, sum(total_price) AS revenue FROM fact_sales GROUP BY 1),
j AS (SELECT d, revenue FROM cal LEFT JOIN daily ON daily.sale_date = cal.d),
t AS (SELECT d AS date_key,
             sum(revenue) OVER (PARTITION BY year(d), month(d) ORDER BY d ROWS UNBOUNDED PRECEDING) AS mtd,
             sum(revenue) OVER (PARTITION BY year(d), quarter(d) ORDER BY d ROWS UNBOUNDED PRECEDING) AS qtd,
             sum(revenue) OVER (PARTITION BY year(d) ORDER BY d ROWS UNBOUNDED PRECEDING) AS ytd FROM j)
SELECT date_key, CAST(mtd AS DECIMAL(22,2)) AS mtd, CAST(qtd AS DECIMAL(22,2)) AS qtd, CAST(ytd AS DECIMAL(22,2)) AS ytd
FROM t WHERE ytd IS NOT NULL
"""


def rolling_3m_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the three calendar months ending with each month."""
    r = time_intel.rolling_3m(open_star(spark, tables_dir).fact_sales)
    return r.where(F.col("rolling_3m").isNotNull()).select("year", "month", "rolling_3m")


ROLLING_3M_REVENUE_SQL = """
WITH cal AS (SELECT unnest(generate_series(make_date(year(min(sale_date)), 1, 1),
                                           make_date(year(max(sale_date)), 12, 1), INTERVAL 1 MONTH)) AS m0
             FROM fact_sales),
r AS (SELECT c.m0, sum(f.total_price) AS rolling_3m FROM cal c
      JOIN fact_sales f ON f.sale_date >= c.m0 - INTERVAL 2 MONTH AND f.sale_date < c.m0 + INTERVAL 1 MONTH
      GROUP BY 1)
SELECT CAST(year(m0) AS INTEGER) AS year, CAST(month(m0) AS INTEGER) AS month,
       CAST(rolling_3m AS DECIMAL(22,2)) AS rolling_3m FROM r
"""


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month at month end: mtd, qtd, ytd beside rolling three-month revenue."""
    t = time_intel.month_end_to_date(open_star(spark, tables_dir).fact_sales)
    return t.where(F.col("ytd").isNotNull()).select("year", "month", "mtd", "qtd", "ytd", "rolling_3m")


TREND_REPORT_SQL = _MONTHS_SQL + """
, t AS (SELECT year, month, revenue AS mtd,
               sum(revenue) OVER (PARTITION BY year, (month - 1) // 3 ORDER BY month ROWS UNBOUNDED PRECEDING) AS qtd,
               sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd,
               sum(revenue) OVER (ORDER BY year * 12 + month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3
        FROM months)
SELECT year, month, CAST(mtd AS DECIMAL(22,2)) AS mtd, CAST(qtd AS DECIMAL(22,2)) AS qtd,
       CAST(ytd AS DECIMAL(22,2)) AS ytd, CAST(r3 AS DECIMAL(22,2)) AS rolling_3m
FROM t WHERE ytd IS NOT NULL
"""


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures per (year, month) and overall, with monthly YoY.

    One grouping-sets aggregate produces the monthly rows and the total row,
    so the total's distinct invoice count is exact, not a sum of months.
    """
    fact = open_star(spark, tables_dir).fact_sales
    dated = fact.select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        "invoice_id", "quantity", "total_price",
    )
    grouped = dated.groupingSets([["year", "month"], []], "year", "month").agg(
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_id").cast("long").alias("invoices"),
    )
    yoy = time_intel.revenue_with_last_year(fact).select("year", "month", time_intel.yoy().alias("yoy"))
    return grouped.join(yoy, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "revenue", "units", "invoices",
        ratio(F.col("revenue"), F.col("invoices")).alias("avg_sale_value"), "yoy",
    )


EXECUTIVE_SUMMARY_SQL = _MONTHS_SQL + """
, g AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
               sum(total_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
               count(DISTINCT invoice_id) AS invoices
        FROM fact_sales GROUP BY GROUPING SETS ((1, 2), ()))
SELECT g.year, g.month, CAST(g.revenue AS DECIMAL(22,2)) AS revenue, g.units, g.invoices,
       CAST(g.revenue AS DOUBLE) / NULLIF(g.invoices, 0) AS avg_sale_value,
       CASE WHEN m.revenue_ly <> 0 THEN (CAST(coalesce(m.revenue, 0) AS DOUBLE) - CAST(m.revenue_ly AS DOUBLE))
                                        / CAST(m.revenue_ly AS DOUBLE) END AS yoy
FROM g LEFT JOIN months m ON g.year = m.year AND g.month = m.month
"""


# --------------------------------------------------------------------------
# Reporting extracts and fast counts.


def denormalized_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact line with its dimension attributes."""
    return denormalize(open_star(spark, tables_dir))


DENORMALIZED_SALES_SQL = """
SELECT f.invoice_id, f.sale_date, d.year, d.quarter, d.month, c.customer_name, c.customer_type,
       p.product_name, p.category, p.brand, e.salesperson, b.branch_name, b.city,
       f.quantity, f.unit_price, f.total_price, f.payment_method
FROM fact_sales f
LEFT JOIN dim_date d ON f.sale_date = d.date_key
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_employee e ON f.employee_id = e.employee_id
LEFT JOIN dim_branch b ON f.branch_id = b.branch_id
"""


def approx_invoice_count(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct invoices per branch and month, with exact line counts.

    Uses the HLL sketch aggregate (relative standard error about
    1.04 / sqrt(2^lg_config_k), 0.8% at 14). Small groups stay in the
    sketch's list mode, which is practically exact, so a branch-month with a
    handful of invoices is not off by one. Sketches are fixed-size buffers
    merged across tasks; sketches per group could also be stored and merged
    later for rollups.
    """
    fact = open_star(spark, tables_dir).fact_sales
    sketch = F.hll_sketch_agg(F.col("invoice_id"), lg_config_k)
    return fact.groupBy("branch_id", year_month(F.col("sale_date")).alias("year_month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("invoices_est"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


# --------------------------------------------------------------------------
# Integrity checks.


def _star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    star = open_star(spark, tables_dir)
    return {n: star.table(n) for n in
            ["fact_sales", "dim_date", "dim_customer", "dim_product", "dim_employee", "dim_branch"]}


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary- and unique-key values held by more than one row."""
    return checks.check_unique(_star_tables(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every required column."""
    return checks.check_not_null(_star_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key values that point to no dimension row."""
    return checks.check_foreign_keys(_star_tables(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts longer than the declared column lengths."""
    return checks.check_domains(_star_tables(spark, tables_dir))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'sale_date' AS fk_column, strftime(sale_date, '%Y-%m-%d') AS missing_value, count(*) AS fact_rows
FROM fact_sales WHERE sale_date NOT IN (SELECT date_key FROM dim_date) GROUP BY sale_date
UNION ALL
SELECT 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM fact_sales
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
UNION ALL
SELECT 'product_id', CAST(product_id AS VARCHAR), count(*) FROM fact_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
UNION ALL
SELECT 'employee_id', CAST(employee_id AS VARCHAR), count(*) FROM fact_sales
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM dim_employee) GROUP BY employee_id
UNION ALL
SELECT 'branch_id', CAST(branch_id AS VARCHAR), count(*) FROM fact_sales
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM dim_branch) GROUP BY branch_id
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'dim_date' AS table_name, 'date_key' AS key_columns, strftime(date_key, '%Y-%m-%d') AS key_value, count(*) AS rows
FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM dim_customer
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', 'customer_name,customer_type', customer_name || '|' || customer_type, count(*)
  FROM dim_customer WHERE customer_name IS NOT NULL AND customer_type IS NOT NULL
  GROUP BY customer_name, customer_type HAVING count(*) > 1
UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM dim_product
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'dim_product', 'product_name,brand', product_name || '|' || brand, count(*) FROM dim_product
  WHERE product_name IS NOT NULL AND brand IS NOT NULL GROUP BY product_name, brand HAVING count(*) > 1
UNION ALL SELECT 'dim_employee', 'employee_id', CAST(employee_id AS VARCHAR), count(*) FROM dim_employee
  WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'dim_employee', 'salesperson', salesperson, count(*) FROM dim_employee
  WHERE salesperson IS NOT NULL GROUP BY salesperson HAVING count(*) > 1
UNION ALL SELECT 'dim_branch', 'branch_id', CAST(branch_id AS VARCHAR), count(*) FROM dim_branch
  WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1
UNION ALL SELECT 'dim_branch', 'branch_name,city', branch_name || '|' || city, count(*) FROM dim_branch
  WHERE branch_name IS NOT NULL AND city IS NOT NULL GROUP BY branch_name, city HAVING count(*) > 1
UNION ALL SELECT 'fact_sales', 'invoice_id,product_id', invoice_id || '|' || CAST(product_id AS VARCHAR), count(*)
  FROM fact_sales WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY invoice_id, product_id HAVING count(*) > 1
"""


def branch_city_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rank of every branch in its city, across the chain and inside the city.

    Inside a city all branch names compete, so one without sales there stands
    ahead of a negative revenue.
    """
    star = open_star(spark, tables_dir)
    per_id = star.fact_sales.groupBy("branch_id").agg(F.sum("total_price").alias("r"))
    branches = star.dim_branch.where("branch_name IS NOT NULL").join(per_id, "branch_id", "left").groupBy(
        "branch_name", "city").agg(F.sum("r").cast("decimal(22,2)").alias("revenue"))
    counted = F.coalesce("revenue", F.lit(0))
    names = star.dim_branch.select(F.count_distinct("branch_name")).scalar()
    absent = names - F.count(F.lit(1)).over(Window.partitionBy("city"))
    in_city = F.rank().over(Window.partitionBy("city").orderBy(counted.desc())) + F.when(counted < 0, absent).otherwise(0)
    return branches.select(
        "branch_name", "city", "revenue", F.rank().over(Window.orderBy(counted.desc())).alias("chain_rank"),
        in_city.cast("int").alias("city_rank"))


BRANCH_CITY_RANK_SQL = """
WITH b AS (SELECT branch_name, city, sum(total_price) AS revenue FROM dim_branch d LEFT JOIN fact_sales f USING (branch_id)
           WHERE branch_name IS NOT NULL GROUP BY branch_name, city),
names AS (SELECT DISTINCT branch_name FROM b)
SELECT branch_name, city, revenue,
       1 + (SELECT count(*) FROM b o WHERE coalesce(o.revenue, 0) > coalesce(b.revenue, 0)) AS chain_rank,
       1 + (SELECT count(*) FROM names n LEFT JOIN b o ON o.branch_name = n.branch_name AND o.city IS NOT DISTINCT FROM b.city
            WHERE coalesce(o.revenue, 0) > coalesce(b.revenue, 0)) AS city_rank
FROM b
"""
