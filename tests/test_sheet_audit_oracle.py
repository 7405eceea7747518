"""Sheet-audit jobs against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tallyspark.plans import sheet_audit as sa
from tests.conftest import assert_same

CASES = [
    ("clean_sheet_rows", sa.clean_sheet_rows, sa.CLEAN_SHEET_SQL),
    ("table_shape", sa.table_shape, sa.TABLE_SHAPE_SQL),
    ("duplicate_count", sa.duplicate_count, sa.DUPLICATE_COUNT_SQL),
    ("revenue_by_category", sa.revenue_by_category, sa.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_brand", sa.revenue_by_brand, sa.REVENUE_BY_BRAND_SQL),
    ("line_counts_by_category", sa.line_counts_by_category, sa.LINE_COUNTS_BY_CATEGORY_SQL),
    ("line_counts_by_brand", sa.line_counts_by_brand, sa.LINE_COUNTS_BY_BRAND_SQL),
    ("line_counts_by_payment", sa.line_counts_by_payment, sa.LINE_COUNTS_BY_PAYMENT_SQL),
    ("top_salespeople", sa.top_salespeople, sa.TOP_SALESPEOPLE_SQL),
    ("top_salesperson_share", sa.top_salesperson_share, sa.TOP_SALESPERSON_SHARE_SQL),
    ("brand_revenue_vs_units", sa.brand_revenue_vs_units, sa.BRAND_REVENUE_VS_UNITS_SQL),
    ("revenue_vs_volume", sa.revenue_vs_volume, sa.REVENUE_VS_VOLUME_SQL),
    ("dominant_payment_by_branch", sa.dominant_payment_by_branch, sa.DOMINANT_PAYMENT_BY_BRANCH_SQL),
    ("monthly_resample", sa.monthly_resample, sa.MONTHLY_RESAMPLE_SQL),
    ("seasonality", sa.seasonality, sa.SEASONALITY_SQL),
    ("peak_months", sa.peak_months, sa.PEAK_MONTHS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
