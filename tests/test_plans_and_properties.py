"""Plan shape (pushdown, pruning, no Python) and properties that must hold at any partitioning."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import clean_for_audit
from tallyspark.plans import sheet_audit as sa
from tallyspark.plans import warehouse_reports as wr
from tallyspark.schemas import SHEET_COLUMNS, SHEET_ROWS
from tallyspark.sources.tables import read_sheet_rows
from tests.conftest import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slicers_reach_the_scan(spark, sf001):
    plan = _plan(wr.slicer_revenue(spark, sf001))
    assert "PushedFilters" in plan and "sale_date" in plan.split("PushedFilters")[1][:400]
    plan = _plan(wr.pct_of_total_revenue(spark, sf001))
    assert "GreaterThanOrEqual(sale_date" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(wr.payment_method_split(spark, sf001))
    schemas = [s.split("]")[0] for s in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("customer_id" not in s and "invoice_id" not in s for s in schemas)


def test_reports_run_without_python(spark, sf001):
    for job in (wr.core_measures, wr.executive_summary, wr.revenue_to_date, sa.describe_columns, sa.kde_curves):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = read_sheet_rows(spark, sf001)
    for job in (sa.revenue_vs_volume, sa.monthly_resample, sa.branch_performance):
        want = rows_of(job(spark, sf001))
        for n in (1, 29):
            assert rows_of(job(spark, sf001, clean=clean_for_audit(base.repartition(n)))) == want


# Made-up sheet lines drawn by hypothesis: a few values per column so repeats occur.
line = st.tuples(
    st.sampled_from(["I1", "I2", None]), st.sampled_from(["2024-01-02", "01/02/2024", "bad", None]),
    st.sampled_from(["Ann", " Ann", None]), st.sampled_from(["Retail", None]), st.sampled_from(["Mouse"]),
    st.sampled_from(["Laptop", "laptop ", None]), st.sampled_from(["Acme", None]), st.sampled_from([1, -1, None]),
    st.sampled_from([None, 10]), st.sampled_from([None, 10, 20]), st.sampled_from(["Cash", None]),
    st.sampled_from(["Sam"]), st.sampled_from(["Main", None]), st.sampled_from(["Oslo"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=0, max_size=12))
def test_audit_cleaning_is_idempotent_and_distinct(spark, lines):
    import datetime as dt
    from decimal import Decimal
    rows = [("f.xlsx", i, dt.datetime(2025, 1, 1), *l[:8],
             None if l[8] is None else Decimal(l[8]), None if l[9] is None else Decimal(l[9]), *l[10:])
            for i, l in enumerate(lines)]
    sheet = spark.createDataFrame(rows, SHEET_ROWS)
    clean = clean_for_audit(sheet)
    distinct_raw = {tuple(l) for l in lines}
    assert clean.count() == len(distinct_raw)
    once = rows_of(clean.dropDuplicates(SHEET_COLUMNS))
    assert once == rows_of(clean)
