"""Warehouse report jobs against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tallyspark.plans import warehouse_reports as wr
from tests.conftest import assert_same

CASES = [
    ("core_measures", wr.core_measures, wr.CORE_MEASURES_SQL),
    ("category_share", wr.category_share, wr.CATEGORY_SHARE_SQL),
    ("customer_type_split", wr.customer_type_split, wr.CUSTOMER_TYPE_SPLIT_SQL),
    ("payment_method_split", wr.payment_method_split, wr.PAYMENT_METHOD_SPLIT_SQL),
    ("pct_of_total_revenue", wr.pct_of_total_revenue, wr.PCT_OF_TOTAL_REVENUE_SQL),
    ("slicer_revenue", wr.slicer_revenue, wr.SLICER_REVENUE_SQL),
    ("cash_sales_share", wr.cash_sales_share, wr.CASH_SALES_SHARE_SQL),
    ("product_revenue_rank", wr.product_revenue_rank, wr.PRODUCT_REVENUE_RANK_SQL),
    ("branch_revenue_rank", wr.branch_revenue_rank, wr.BRANCH_REVENUE_RANK_SQL),
    ("product_performance", wr.product_performance, wr.PRODUCT_PERFORMANCE_SQL),
    ("salesperson_leaderboard", wr.salesperson_leaderboard, wr.SALESPERSON_LEADERBOARD_SQL),
    ("top_salesperson_revenue", wr.top_salesperson_revenue, wr.TOP_SALESPERSON_REVENUE_SQL),
    ("repeat_customer_flag", wr.repeat_customer_flag, wr.REPEAT_CUSTOMER_FLAG_SQL),
    ("repeat_customer_rate", wr.repeat_customer_rate, wr.REPEAT_CUSTOMER_RATE_SQL),
    ("calendar_table", wr.calendar_table, wr.CALENDAR_TABLE_SQL),
    ("revenue_last_year", wr.revenue_last_year, wr.REVENUE_LAST_YEAR_SQL),
    ("revenue_yoy", wr.revenue_yoy, wr.REVENUE_YOY_SQL),
    ("revenue_to_date", wr.revenue_to_date, wr.REVENUE_TO_DATE_SQL),
    ("rolling_3m_revenue", wr.rolling_3m_revenue, wr.ROLLING_3M_REVENUE_SQL),
    ("trend_report", wr.trend_report, wr.TREND_REPORT_SQL),
    ("executive_summary", wr.executive_summary, wr.EXECUTIVE_SUMMARY_SQL),
    ("denormalized_sales", wr.denormalized_sales, wr.DENORMALIZED_SALES_SQL),
    ("check_foreign_keys", wr.check_foreign_keys, wr.CHECK_FOREIGN_KEYS_SQL),
    ("check_unique_keys", wr.check_unique_keys, wr.CHECK_UNIQUE_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def _pd(tables, name):
    return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_not_null_and_domains_brute_force(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    nn = {(r["table_name"], r["column_name"]): r for r in wr.check_not_null(spark, tables).collect()}
    assert len(nn) == 19
    for (t, c), r in nn.items():
        df = _pd(tables, t)
        assert (r["null_rows"], r["rows"]) == (int(df[c].isna().sum()), len(df))
    dom = {(r["table_name"], r["column_name"]): r for r in wr.check_domains(spark, tables).collect()}
    assert len(dom) == 12
    for (t, c), r in dom.items():
        lens = _pd(tables, t)[c].dropna().map(len)
        assert r["violations"] == int((lens > r["max_length"]).sum())
        assert r["longest"] == (int(lens.max()) if len(lens) else None)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_invoice_count_within_5pct(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    fact = _pd(tables, "fact_sales")
    fact["ym"] = pd.to_datetime(fact["sale_date"]).dt.strftime("%Y-%m")
    fact["b"] = fact["branch_id"].fillna(-1).astype("int64")
    exact = fact.groupby(["b", "ym"]).agg(n=("invoice_id", "nunique"), lines=("invoice_id", "size")).reset_index()
    got = wr.approx_invoice_count(spark, tables).toPandas()
    got["b"] = got["branch_id"].fillna(-1).astype("int64")
    both = exact.merge(got, left_on=["b", "ym"], right_on=["b", "year_month"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["lines_x"] == both["lines_y"]).all()
    rel = (both["invoices_est"] - both["n"]).abs() / both["n"]
    assert (rel <= 0.05).all(), both[rel > 0.05]
