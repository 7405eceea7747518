"""Jobs of the exploratory sheet audit.

Each job reads the landed sheet (`sheet_rows`) from `tables_dir` and returns
a DataFrame. Most start from the audit's cleaned sheet (`clean_sheet_rows`):
repeated rows once, dates parsed leniently, totals filled only when the whole
column is empty. Profiles of the raw sheet (shape, types, missing values,
duplicates) read it as landed.

The `*_SQL` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_name
from tallyspark.functions.numeric import ratio, round_half_even_ratio
from tallyspark.operators import aggregates as agg
from tallyspark.operators import profiling
from tallyspark.operators.cleaning import clean_for_audit, sheet_view
from tallyspark.schemas import SHEET_COLUMNS
from tallyspark.session import new_work_dir, stage
from tallyspark.sources.tables import read_sheet_rows

NUMERIC = ["quantity", "unit_price", "total_price"]
TEXTS = [c for c in SHEET_COLUMNS if c not in NUMERIC and c != "sale_date"]


def _clean(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The cleaned sheet: the one given, or else made from the landed rows."""
    return clean_for_audit(read_sheet_rows(spark, tables_dir)) if clean is None else clean


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_view(read_sheet_rows(spark, tables_dir))


# --------------------------------------------------------------------------
# Shared pieces of the DuckDB statements.

CLEAN_SHEET_SQL = r"""
WITH sheet AS (
  SELECT DISTINCT invoice_id, sale_date, customer_name, customer_type, product_name, category,
         brand, quantity, unit_price, total_price, payment_method, salesperson, branch_name, city
  FROM sheet_rows
), parsed AS (
  SELECT *, regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS d FROM sheet
)
SELECT invoice_id,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')
            WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
       END AS sale_date,
       customer_name, customer_type, product_name, category, brand, quantity, unit_price,
       CASE WHEN (SELECT count(total_price) FROM sheet_rows) > 0 THEN total_price
            ELSE CAST(quantity * unit_price AS DECIMAL(12,2)) END AS total_price,
       payment_method, salesperson, branch_name, city
FROM parsed
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_SHEET_SQL})\n{body}"


# --------------------------------------------------------------------------
# The cleaned sheet and raw-sheet profiles.


def clean_sheet_rows(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The audit's cleaned sheet (lineage dropped)."""
    return _clean(spark, tables_dir, clean)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the landed sheet, repeats included."""
    return profiling.table_shape(_sheet(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 14 AS columns FROM sheet_rows"


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every sheet column."""
    return profiling.column_info(_sheet(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per sheet column before any cleaning, most missing first."""
    return profiling.missing_report(_sheet(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows repeating an earlier row in all fourteen columns."""
    return profiling.duplicate_count(_sheet(spark, tables_dir))


DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM sheet_rows) - (SELECT count(*) FROM (
  SELECT DISTINCT invoice_id, sale_date, customer_name, customer_type, product_name, category,
         brand, quantity, unit_price, total_price, payment_method, salesperson, branch_name, city
  FROM sheet_rows)) AS duplicates
"""


def describe_columns(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Summary of every cleaned column: spread, frequencies, date range."""
    return profiling.describe(_clean(spark, tables_dir, clean), NUMERIC, TEXTS, ["sale_date"])


def histograms(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Equal-width histograms of quantity (20 bins) and both prices (40 bins)."""
    return profiling.histograms(_clean(spark, tables_dir, clean))


def kde_curves(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Smoothed density curves over each histogram, in counts per bin."""
    return profiling.kde_curves(_clean(spark, tables_dir, clean))


def correlation_matrix(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Pearson correlations of quantity, unit price and total price."""
    return profiling.correlation_matrix(_clean(spark, tables_dir, clean), NUMERIC)


def approx_price_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate unit-price quartiles per category, rank error 1/accuracy.

    percentile_approx keeps a bounded quantile summary per group and merges
    summaries across tasks, so a category holding a third of all lines costs
    no more memory than a small one.
    """
    clean = _clean(spark, tables_dir).where(F.col("category").isNotNull())
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    grouped = clean.groupBy("category").agg(F.count("unit_price").alias("lines"), q.alias("q"))
    return grouped.select(
        "category",
        F.col("lines").cast("long"),
        F.col("q")[0].cast("decimal(12,2)").alias("q25"),
        F.col("q")[1].cast("decimal(12,2)").alias("q50"),
        F.col("q")[2].cast("decimal(12,2)").alias("q75"),
    )


# --------------------------------------------------------------------------
# Breakdowns.


def revenue_by_category(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Revenue per category as typed, largest first."""
    return agg.revenue_by(_clean(spark, tables_dir, clean), ["category"])


REVENUE_BY_CATEGORY_SQL = _over_clean("""
SELECT category, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(sum(total_price), 0) DESC) AS INTEGER) AS rank
FROM clean WHERE category IS NOT NULL GROUP BY category
""")


def revenue_by_brand(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Revenue per brand as typed, largest first."""
    return agg.revenue_by(_clean(spark, tables_dir, clean), ["brand"])


REVENUE_BY_BRAND_SQL = _over_clean("""
SELECT brand, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(sum(total_price), 0) DESC) AS INTEGER) AS rank
FROM clean WHERE brand IS NOT NULL GROUP BY brand
""")


def line_counts_by_category(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Sale lines per category, most frequent first."""
    return agg.lines_by(_clean(spark, tables_dir, clean), ["category"])


def line_counts_by_brand(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Sale lines per brand, most frequent first."""
    return agg.lines_by(_clean(spark, tables_dir, clean), ["brand"])


def line_counts_by_payment(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Sale lines per payment method exactly as typed, most frequent first."""
    return agg.lines_by(_clean(spark, tables_dir, clean), ["payment_method"])


def _lines_sql(col: str) -> str:
    return _over_clean(f"""
SELECT {col}, count(*) AS lines, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM clean WHERE {col} IS NOT NULL GROUP BY {col}
""")


LINE_COUNTS_BY_CATEGORY_SQL = _lines_sql("category")
LINE_COUNTS_BY_BRAND_SQL = _lines_sql("brand")
LINE_COUNTS_BY_PAYMENT_SQL = _lines_sql("payment_method")


def branch_performance(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per branch name (cities merged): revenue, priced lines, revenue per line.

    The average divides by lines with a total, not by distinct invoices, and
    is rounded exactly to cents with halves to even.
    """
    clean = agg.non_null_groups(_clean(spark, tables_dir, clean), ["branch_name"])
    grouped = clean.groupBy("branch_name").agg(
        agg.revenue_sum().alias("revenue"), F.count("total_price").alias("invoices")
    )
    return grouped.select(
        "branch_name",
        "revenue",
        F.col("invoices").cast("long"),
        round_half_even_ratio(F.col("revenue"), F.col("invoices"), 2).cast("decimal(22,2)").alias("avg_sale_value"),
    )


def top_salespeople(spark: SparkSession, tables_dir: str, n: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The n salespeople with the most revenue, ties by name."""
    grouped = agg.revenue_by(_clean(spark, tables_dir, clean), ["salesperson"], rank=False)
    return agg.top_n(grouped, "revenue", "salesperson", n).select(
        F.col("rank").cast("int"), "salesperson", "revenue"
    )


TOP_SALESPEOPLE_SQL = _over_clean("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, salesperson) AS INTEGER) AS rank, salesperson, revenue
FROM (SELECT salesperson, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
      FROM clean WHERE salesperson IS NOT NULL GROUP BY salesperson)
ORDER BY revenue DESC, salesperson LIMIT 10
""")


def top_salesperson_share(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The leading salesperson(s) and their share of all revenue."""
    clean = _clean(spark, tables_dir, clean)
    per_person = agg.revenue_by(clean, ["salesperson"], rank=False)
    leaders = per_person.where(F.col("revenue") == per_person.select(F.max("revenue")).scalar())
    total = clean.select(agg.revenue_sum().alias("t")).scalar()
    return leaders.select("salesperson", "revenue", ratio(F.col("revenue"), total).alias("share"))


TOP_SALESPERSON_SHARE_SQL = _over_clean("""
, per AS (SELECT salesperson, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
          FROM clean WHERE salesperson IS NOT NULL GROUP BY salesperson)
SELECT salesperson, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST((SELECT coalesce(sum(total_price), 0) FROM clean) AS DOUBLE), 0) AS share
FROM per WHERE revenue = (SELECT max(revenue) FROM per)
""")


def brand_revenue_vs_units(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per brand: revenue and units, each ranked, to compare the leaders."""
    clean = agg.non_null_groups(_clean(spark, tables_dir, clean), ["brand"])
    grouped = clean.groupBy("brand").agg(
        agg.revenue_sum().alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
    )
    return grouped.select(
        "brand", "revenue", "units",
        agg.rank_desc("revenue").alias("revenue_rank"),
        agg.rank_desc("units").alias("units_rank"),
    )


BRAND_REVENUE_VS_UNITS_SQL = _over_clean("""
SELECT brand, revenue, units,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank
FROM (SELECT brand, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM clean WHERE brand IS NOT NULL GROUP BY brand)
""")


def revenue_vs_volume(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per (category, brand): revenue rank against line-count rank."""
    clean = agg.non_null_groups(_clean(spark, tables_dir, clean), ["category", "brand"])
    grouped = clean.groupBy("category", "brand").agg(
        agg.revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.select(
        "category", "brand", "revenue", "lines",
        agg.rank_desc("revenue").alias("revenue_rank"),
        agg.rank_desc("lines").alias("volume_rank"),
    )


REVENUE_VS_VOLUME_SQL = _over_clean("""
SELECT category, brand, revenue, lines,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY lines DESC) AS INTEGER) AS volume_rank
FROM (SELECT category, brand, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue,
             count(*) AS lines
      FROM clean WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY category, brand)
""")


def dominant_payment_by_branch(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Most frequent payment method per branch name and whether it is the chain's."""
    clean = _clean(spark, tables_dir, clean).where(F.col("payment_method").isNotNull())
    per_branch = agg.mode_of(agg.non_null_groups(clean, ["branch_name"]), ["branch_name"], "payment_method")
    overall = agg.mode_of(clean, [], "payment_method").select(F.col("payment_method")).scalar()
    return per_branch.select(
        "branch_name", "payment_method", F.col("lines").cast("long"),
        F.coalesce(F.col("payment_method") == overall, F.lit(False)).alias("matches_overall"),
    )


DOMINANT_PAYMENT_BY_BRANCH_SQL = _over_clean("""
, c AS (SELECT branch_name, payment_method, count(*) AS lines FROM clean
        WHERE payment_method IS NOT NULL AND branch_name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT branch_name, payment_method, lines,
             row_number() OVER (PARTITION BY branch_name ORDER BY lines DESC, payment_method) AS rn FROM c),
o AS (SELECT payment_method FROM clean WHERE payment_method IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, payment_method LIMIT 1)
SELECT branch_name, payment_method, lines,
       coalesce(payment_method = (SELECT payment_method FROM o), false) AS matches_overall
FROM b WHERE rn = 1
""")


# --------------------------------------------------------------------------
# Time series of the sheet.


def monthly_resample(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Revenue per month labelled by month end; empty months inside the span are 0.

    The month spine is generated from the first and last month (a sequence
    bounded by the span in months) and left-joined to the monthly sums.
    """
    dated = _clean(spark, tables_dir, clean).where(F.col("sale_date").isNotNull())
    monthly = dated.groupBy(F.last_day(F.col("sale_date")).alias("month_end")).agg(
        agg.revenue_sum().alias("revenue")
    )
    span = dated.agg(
        F.trunc(F.min("sale_date").cast("date"), "month").alias("first"),
        F.trunc(F.max("sale_date").cast("date"), "month").alias("last"),
    ).where(F.col("first").isNotNull())
    spine = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))
    return spine.join(monthly, "month_end", "left").select(
        "month_end", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue")
    )


MONTHLY_RESAMPLE_SQL = _over_clean("""
, m AS (SELECT last_day(CAST(sale_date AS DATE)) AS month_end, sum(total_price) AS revenue
        FROM clean WHERE sale_date IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(generate_series(date_trunc('month', min(sale_date)), date_trunc('month', max(sale_date)),
                                    INTERVAL 1 MONTH)) AS m0 FROM clean WHERE sale_date IS NOT NULL)
SELECT last_day(CAST(m0 AS DATE)) AS month_end, CAST(coalesce(m.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM s LEFT JOIN m ON m.month_end = last_day(CAST(m0 AS DATE))
""")


def seasonality(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Revenue per calendar month across years: twelve rows, January first.

    A month with no dated rows is null; a month whose rows all lack totals is 0.
    """
    dated = _clean(spark, tables_dir, clean).where(F.col("sale_date").isNotNull())
    by_month = dated.groupBy(F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), agg.revenue_sum().alias("revenue")
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (
        months.join(F.broadcast(by_month), "month", "left")
        .select(
            "month",
            month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
            F.when(F.col("n") > 0, F.col("revenue")).cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("month")
    )


SEASONALITY_SQL = _over_clean("""
SELECT CAST(m.month AS INTEGER) AS month, strftime(make_date(2000, CAST(m.month AS INTEGER), 1), '%B') AS month_name,
       CAST(CASE WHEN s.n > 0 THEN coalesce(s.revenue, 0) END AS DECIMAL(22,2)) AS revenue
FROM range(1, 13) AS m(month)
LEFT JOIN (SELECT month(sale_date) AS month, count(*) AS n, sum(total_price) AS revenue
           FROM clean WHERE sale_date IS NOT NULL GROUP BY 1) s ON s.month = m.month
""")


def peak_months(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Calendar months with revenue, ranked largest first."""
    season = seasonality(spark, tables_dir, clean).where(F.col("revenue").isNotNull())
    return season.select("month", "month_name", "revenue", agg.rank_desc("revenue").alias("rank"))


PEAK_MONTHS_SQL = f"""
SELECT month, month_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM ({SEASONALITY_SQL}) WHERE revenue IS NOT NULL
"""


# --------------------------------------------------------------------------
# The whole audit.

# Sections over the sheet as it landed, and over the cleaned sheet.
LANDED_SECTIONS = {
    "shape": table_shape,
    "column_info": column_info,
    "missing": missing_report,
    "duplicates": duplicate_count,
}
CLEAN_SECTIONS = {
    "describe": describe_columns,
    "histograms": histograms,
    "kde": kde_curves,
    "correlation": correlation_matrix,
    "revenue_by_category": revenue_by_category,
    "revenue_by_brand": revenue_by_brand,
    "lines_by_category": line_counts_by_category,
    "lines_by_brand": line_counts_by_brand,
    "lines_by_payment": line_counts_by_payment,
    "revenue_vs_volume": revenue_vs_volume,
    "brand_revenue_vs_units": brand_revenue_vs_units,
    "monthly_resample": monthly_resample,
    "seasonality": seasonality,
    "peak_months": peak_months,
    "top_salespeople": top_salespeople,
    "top_salesperson_share": top_salesperson_share,
    "branch_performance": branch_performance,
    "dominant_payment_by_branch": dominant_payment_by_branch,
}


def eda_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every audit section, write each as a table under `out_dir`, return the index.

    The cleaned sheet is written once first and every section reads it, so
    the deduplication shuffle runs once for the whole audit. Returns one row
    per section: its name, where it was written and how many rows it holds.
    """
    target = out_dir or new_work_dir(spark, "eda_report")
    clean = stage(_clean(spark, tables_dir), "audited_sheet")
    sections = {name: job(spark, tables_dir) for name, job in LANDED_SECTIONS.items()}
    sections |= {name: job(spark, tables_dir, clean=clean) for name, job in CLEAN_SECTIONS.items()}
    index = None
    for name, result in sections.items():
        path = f"{target}/{name}"
        result.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), F.lit(path).alias("path"), F.col("rows").cast("long"))
        index = part if index is None else index.unionByName(part)
    return index
