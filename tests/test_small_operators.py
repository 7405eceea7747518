"""Header renaming, strict parsing, ordered preview and empty star creation."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tallyspark.operators.aggregates import preview
from tallyspark.operators.cleaning import LAYOUT_BRANCH, LAYOUT_ORDERS, parse_dates_strict, rename_columns


def test_rename_both_layouts(spark):
    branch = spark.createDataFrame([], ", ".join(f"`{h}` string" for h in LAYOUT_BRANCH) + ", extra string")
    assert rename_columns(branch, LAYOUT_BRANCH).columns == list(LAYOUT_BRANCH.values()) + ["extra"]
    orders = spark.createDataFrame([], ", ".join(f"`{h}` string" for h in LAYOUT_ORDERS))
    assert rename_columns(orders, LAYOUT_ORDERS).columns == list(LAYOUT_ORDERS.values())


def test_strict_parse_raises_on_bad_text(spark):
    good = spark.createDataFrame([("2024-02-29",), (None,), ("03/04/2025",)], "sale_date string")
    assert [r[0].isoformat() if r[0] else None for r in parse_dates_strict(good).collect()] == [
        "2024-02-29", None, "2025-03-04"]
    # Made-up unparseable date.
    bad = spark.createDataFrame([("not a date",)], "sale_date string")
    with pytest.raises((PySparkException, CapturedException), match="not a date"):
        parse_dates_strict(bad).collect()


def test_preview_orders_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r.x for r in preview(df, ["x"], 2).collect()] == [1, 2]
