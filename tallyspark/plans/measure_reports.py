"""Jobs built on the measure engine: a measure pack, live refresh and a forecast.

`measure_engine` evaluates all nineteen measures, each under the grouping
and slicers a report page would use, into one long table. `live_star_refresh`
answers measure queries against the warehouse files as they are at call
time. `revenue_forecast` projects monthly revenue from the warehouse history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.measures import CORE_MEASURES, DATE_COLUMNS, TIME_MEASURES, Context, MeasureEngine
from tallyspark.operators.star import open_star
from tallyspark.operators import time_intel

# (measure, grouping, slicers) of the standard report pages.
PACK = [
    ("total_revenue", ("category",), {}),
    ("total_units", ("category",), {}),
    ("invoice_count", ("category",), {}),
    ("avg_sale_value", ("category",), {}),
    ("avg_unit_price", ("category",), {}),
    ("avg_basket_size", ("category",), {}),
    ("revenue_ly", ("year", "month"), {}),
    ("revenue_yoy", ("year", "month"), {}),
    ("revenue_mtd", ("year", "month"), {}),
    ("revenue_qtd", ("year", "month"), {}),
    ("revenue_ytd", ("year", "month"), {}),
    ("rolling_3m_revenue", ("year", "month"), {}),
    ("product_rank", ("product_name",), {}),
    ("pct_of_total_revenue", ("category",), {"sale_date": ("2024-01-01", "2024-12-31")}),
    ("top_salesperson_revenue", ("branch_name",), {}),
    ("category_share", ("category", "product_name"), {}),
    ("repeat_customer_flag", ("customer_id",), {}),
    ("cash_sales_pct", ("branch_name",), {}),
    ("branch_rank", ("branch_name",), {}),
]


def measure_pack(engine: MeasureEngine, pack=PACK) -> DataFrame:
    """Long table (measure, grouping, group_key, value) over every pack entry.

    Plain aggregates of one context come from one aggregate, and time measures
    over dates alone from one table of daily revenue.
    """
    contexts: dict[tuple, list[str]] = {}
    for measure, by, filters in pack:
        shared = "core" if measure in CORE_MEASURES else measure
        contexts.setdefault((shared, tuple(by), tuple(filters.items())), []).append(measure)
    by_day = engine.by_day()
    out = None
    for (shared, by, filters), measures in contexts.items():
        ctx = Context(by, dict(filters))
        dates_only = shared in TIME_MEASURES and {*by, *ctx.filters} <= set(DATE_COLUMNS)
        found = engine.core_measures(ctx, *measures) if shared == "core" else (by_day if dates_only else engine).evaluate(shared, ctx)
        key = F.concat_ws(";", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
                                 for c in by])
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        part = found.select(key.alias("group_key"), F.inline(values)).select(
            "measure", F.lit(",".join(by)).alias("grouping"), "group_key", "value")
        out = part if out is None else out.unionByName(part)
    return out


def measure_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nineteen measures under the standard report contexts."""
    return measure_pack(MeasureEngine(open_star(spark, tables_dir)))


def live_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures per category and month, read from the files as they are now.

    The star is opened on every call, so the file listing is current: rows
    appended or rewritten since the previous call are included.
    """
    engine = MeasureEngine(open_star(spark, tables_dir))
    by = ("category", "year", "month")
    return engine.core_measures(Context(by), "total_revenue", "invoice_count", "total_units")


def side_by_side(engine: MeasureEngine, ctx: Context, columns: dict[str, str]) -> DataFrame:
    """Several measures of one context as columns; groups in which all are null have no row.

    `columns` maps measure names to column names.
    """
    core = [m for m in columns if m in CORE_MEASURES]
    parts = [engine.core_measures(ctx, *core)] if core else []
    parts += [engine.evaluate(m, ctx) for m in columns if m not in core]
    types = {c: part.schema[c].dataType for part in parts for c in part.columns if c in columns}
    long = None
    for part in parts:
        row = part.select(*ctx.by, *[F.col(m) if m in part.columns else F.lit(None).cast(types[m]).alias(m) for m in columns])
        long = row if long is None else long.unionByName(row)
    # At most one part has a value for a group and measure.
    return long.groupBy(*ctx.by).agg(*[F.max(m).alias(c) for m, c in columns.items()]).dropna(
        "all", subset=list(columns.values()))


TO_DATE = {"revenue_mtd": "mtd", "revenue_qtd": "qtd", "revenue_ytd": "ytd"}


def revenue_to_date_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, quarter and year to date of laptops, accessories and uncategorised products, day by day."""
    ctx = Context(("category", "sale_date"), {"category": ["Laptop", "Accessories", None]})
    found = side_by_side(MeasureEngine(open_star(spark, tables_dir)), ctx, TO_DATE)
    return found.where("ytd IS NOT NULL").withColumnRenamed("sale_date", "date_key")


REVENUE_TO_DATE_BY_CATEGORY_SQL = """
WITH f AS (SELECT p.category, s.sale_date, s.total_price FROM fact_sales s LEFT JOIN dim_product p USING (product_id)
           WHERE p.category IN ('Laptop', 'Accessories') OR p.category IS NULL),
span AS (SELECT date_trunc('year', min(sale_date)) AS lo, date_trunc('year', max(sale_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS hi FROM fact_sales),
cal AS (SELECT CAST(d AS DATE) AS date_key FROM span, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS u(d))
SELECT category, date_key,
       CAST(sum(total_price) FILTER (sale_date >= date_trunc('month', date_key)) AS DECIMAL(22,2)) AS mtd,
       CAST(sum(total_price) FILTER (sale_date >= date_trunc('quarter', date_key)) AS DECIMAL(22,2)) AS qtd,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS ytd
FROM cal JOIN f ON sale_date BETWEEN date_trunc('year', date_key) AND date_key GROUP BY ALL
"""


TREND_CARD = {"total_revenue": "revenue", "revenue_ly": "revenue_ly", "revenue_yoy": "yoy", **TO_DATE,
              "rolling_3m_revenue": "rolling_3m"}


def trend_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend measures as cards: one for the whole calendar, each year and each quarter."""
    engine = MeasureEngine(open_star(spark, tables_dir)).by_day()
    cards = None
    for by in ((), ("year",), ("year", "quarter")):
        card = side_by_side(engine, Context(by), TREND_CARD)
        periods = [F.col(c) if c in by else F.lit(None).cast("int").alias(c) for c in ("year", "quarter")]
        card = card.select(*periods, *TREND_CARD.values())
        cards = card if cards is None else cards.unionByName(card)
    return cards


TREND_CARDS_SQL = """
WITH span AS (SELECT year(min(sale_date)) AS a, year(max(sale_date)) AS b FROM fact_sales),
years AS (SELECT unnest(generate_series(a, b)) AS y FROM span),
periods AS (
  SELECT NULL AS year, NULL AS quarter, make_date(a, 1, 1) AS lo, make_date(b, 12, 31) AS hi FROM span
  UNION ALL SELECT y, NULL, make_date(y, 1, 1), make_date(y, 12, 31) FROM years
  UNION ALL SELECT y, q, make_date(y, 3 * q - 2, 1), last_day(make_date(y, 3 * q, 1)) FROM years, unnest([1, 2, 3, 4]) AS u(q)),
sums AS (
  SELECT year, quarter,
    sum(total_price) FILTER (sale_date BETWEEN lo AND hi) AS revenue,
    sum(total_price) FILTER (sale_date BETWEEN lo - INTERVAL 1 YEAR AND last_day(CAST(hi - INTERVAL 1 YEAR AS DATE))) AS revenue_ly,
    sum(total_price) FILTER (sale_date BETWEEN date_trunc('month', hi) AND hi) AS mtd,
    sum(total_price) FILTER (sale_date BETWEEN date_trunc('quarter', hi) AND hi) AS qtd,
    sum(total_price) FILTER (sale_date BETWEEN date_trunc('year', hi) AND hi) AS ytd,
    sum(total_price) FILTER (sale_date BETWEEN date_trunc('month', hi) - INTERVAL 2 MONTH AND hi) AS rolling_3m
  FROM periods, fact_sales GROUP BY year, quarter)
SELECT CAST(year AS INTEGER), CAST(quarter AS INTEGER), revenue, revenue_ly,
       CASE WHEN revenue_ly <> 0 THEN (coalesce(CAST(revenue AS DOUBLE), 0) - CAST(revenue_ly AS DOUBLE)) / CAST(revenue_ly AS DOUBLE) END AS yoy,
       mtd, qtd, ytd, rolling_3m
FROM sums WHERE coalesce(revenue, revenue_ly, mtd, qtd, ytd, rolling_3m) IS NOT NULL
"""


SLICED_PACK = {
    "total_revenue": "revenue", "total_units": "units", "invoice_count": "invoices", "avg_sale_value": "avg_sale_value",
    "avg_unit_price": "avg_unit_price", "avg_basket_size": "avg_basket_units", "cash_sales_pct": "cash_share",
    "top_salesperson_revenue": "top_revenue", "pct_of_total_revenue": "pct_of_total", "revenue_ly": "revenue_ly",
    "revenue_yoy": "yoy", **TO_DATE, "rolling_3m_revenue": "rolling_3m",
}


def measure_engine_sliced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures per month from 10 November 2020 to 15 August 2021, part months included."""
    ctx = Context(("year", "month"), {"sale_date": ("2020-11-10", "2021-08-15")})
    return side_by_side(MeasureEngine(open_star(spark, tables_dir)), ctx, SLICED_PACK)


def revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    """Monthly revenue history with a trend-and-season forecast for `horizon` months.

    The trend is a least-squares line over the month index (Spark's
    regr_slope / regr_intercept aggregates); the seasonal factor of each
    calendar month is its mean ratio of actual revenue to trend. Months
    without sales inside the span count as 0. The forecast of a month is
    trend x seasonal factor; history rows carry the fitted value too.
    """
    fact = open_star(spark, tables_dir).fact_sales
    monthly = time_intel.monthly_revenue(fact).select("mi", F.col("revenue").cast("double").alias("revenue"))
    span = monthly.agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", F.col("hi") + horizon)).alias("mi"), "hi")
    series = months.join(monthly, "mi", "left").withColumn(
        "revenue", F.when(F.col("mi") <= F.col("hi"), F.coalesce("revenue", F.lit(0.0))))
    hist = series.where(F.col("revenue").isNotNull())
    fit = hist.agg(F.regr_slope("revenue", "mi").alias("b"), F.regr_intercept("revenue", "mi").alias("a"))
    b, a = fit.select("b").scalar(), fit.select("a").scalar()
    trend = a + b * F.col("mi")
    season = hist.withColumn("m", F.col("mi") % 12).groupBy("m").agg(
        F.avg(F.try_divide(F.col("revenue"), trend)).alias("factor"))
    out = series.withColumn("m", F.col("mi") % 12).join(season, "m", "left")
    forecast = trend * F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        F.floor(F.col("mi") / 12).cast("int").alias("year"),
        (F.col("mi") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("mi") <= F.col("hi"), F.lit("actual")).otherwise(F.lit("forecast")).alias("kind"),
        F.col("revenue").alias("revenue"),
        forecast.alias("forecast"),
    )
