"""Measures under slicers and unusual groupings, on a few made-up sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.operators.measures import Context, MeasureEngine
from tallyspark.operators.star import Star
from tallyspark.plans import dashboard, measure_reports, warehouse_reports
from tallyspark.schemas import STAR_SCHEMAS
from tests.conftest import assert_same

SALES = [  # day, product, revenue, payment
    ("2023-02-28", 1, 100, "Cash"), ("2024-02-28", 1, 10, "Cash"), ("2024-02-29", 2, 20, "Card"),
    ("2024-06-10", 1, 5, "Cash"), ("2024-06-20", 2, 7, "Card"), ("2025-02-10", 2, 40, "Cash"), ("2025-03-31", 1, 3, "Card"),
]


@pytest.fixture(scope="module")
def engine(spark):
    def table(name, rows):
        schema = STAR_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    fact = [{"invoice_id": f"I{i}", "sale_date": dt.date.fromisoformat(d), "product_id": p, "quantity": 1,
             "total_price": Decimal(r), "payment_method": m} for i, (d, p, r, m) in enumerate(SALES)]
    products = [{"product_id": 1, "product_name": "P1", "category": "Laptop"}, {"product_id": 2, "product_name": "P2", "category": "Monitor"},
                {"product_id": 3, "product_name": "P3", "category": "Laptop"}]
    rest = {t: table(t, []) for t in ("dim_date", "dim_customer", "dim_employee", "dim_branch")}
    return MeasureEngine(Star(spark, "", table("fact_sales", fact), dim_product=table("dim_product", products), **rest))


def values(engine, measure, by=(), **filters):
    rows = engine.evaluate(measure, Context(tuple(by), filters)).collect()
    return {tuple(r)[:-1]: round(float(r[-1]), 6) for r in rows if r[-1] is not None}


def test_cards_and_grains(engine):
    assert values(engine, "revenue_mtd", sale_date=("2024-01-01", "2024-06-15")) == {(): 5.0}
    assert values(engine, "revenue_ytd") == {(): 43.0}
    assert values(engine, "revenue_ytd", ["year"]) == {(2023,): 100.0, (2024,): 42.0, (2025,): 43.0}
    assert values(engine, "revenue_qtd", ["year"], year=[2025], month=[1, 2]) == {(2025,): 40.0}
    assert values(engine, "revenue_ly", ["year", "quarter"]) == {(2024, 1): 100.0, (2025, 1): 30.0, (2025, 2): 12.0}
    assert values(engine, "revenue_ly", ["year", "month"], year=[2025]) == {(2025, 2): 30.0, (2025, 6): 12.0}
    by_day = {str(day): r for (day,), r in values(engine, "revenue_ly", ["sale_date"]).items()}
    assert by_day == {"2024-02-28": 100.0, "2024-02-29": 100.0, "2025-02-28": 10.0, "2025-06-10": 5.0, "2025-06-20": 7.0}
    assert values(engine, "revenue_yoy", ["year", "quarter", "month"], quarter=[2]) == {(2025, 2, 6): -1.0}
    assert values(engine, "rolling_3m_revenue", sale_date=("2025-01-01", "2025-04-30")) == {(): 43.0}
    assert values(engine, "revenue_ytd", ["category"]) == {("Laptop",): 3.0, ("Monitor",): 40.0}


def test_ranks_and_cash_under_slicers(engine):
    assert values(engine, "product_rank", ["product_name"], category=["Laptop"]) == {("P1",): 1.0, ("P3",): 2.0}
    assert values(engine, "cash_sales_pct", ["payment_method"], year=[2024]) == {
        ("Cash",): 1.0, ("Card",): round(15 / 27, 6)}


@pytest.mark.parametrize("job,sql", [
    (warehouse_reports.branch_city_rank, warehouse_reports.BRANCH_CITY_RANK_SQL),
    (measure_reports.revenue_to_date_by_category, measure_reports.REVENUE_TO_DATE_BY_CATEGORY_SQL),
    (measure_reports.trend_cards, measure_reports.TREND_CARDS_SQL),
])
def test_reports_match_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_sliced_pack_matches_single_measures(spark, sf001, duck001):
    found = measure_reports.measure_engine_sliced(spark, sf001).collect()
    assert sorted((r.year, r.month) for r in found) == [(2020, 11), (2020, 12)] + [(2021, m) for m in range(1, 9)]
    part = next(r for r in found if (r.year, r.month) == (2021, 8))
    want = duck001.execute("""SELECT sum(total_price) FILTER (sale_date BETWEEN '2021-08-01' AND '2021-08-15'),
        sum(total_price) FILTER (sale_date BETWEEN '2020-08-01' AND '2020-08-15'),
        sum(total_price) FILTER (sale_date BETWEEN '2021-05-16' AND '2021-08-15'),
        sum(total_price) FILTER (sale_date BETWEEN '2021-01-01' AND '2021-08-15') FROM fact_sales""").fetchone()
    assert (part.revenue, part.revenue_ly, part.rolling_3m, part.ytd) == want


def test_card_labels(spark, sf001, duck001):
    found = {r.card: r.label for r in dashboard.kpi_card_labels(spark, sf001).collect()}
    orders, customers = duck001.execute("SELECT count(DISTINCT order_id), count(DISTINCT cust_name) FROM order_sheet").fetchone()
    sales, profit = duck001.execute("SELECT sum(amount), sum(profit) FROM order_sheet").fetchone()
    assert found == {"Total Sales": f"${round(sales):,}", "Total Profit": f"${round(profit):,}",
                     "Total Orders": f"{orders:,}", "Total Customers": f"{customers:,}"}
