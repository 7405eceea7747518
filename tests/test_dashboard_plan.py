"""The dashboard's panels read the sheet with the selection pushed down and repeat no row."""

from __future__ import annotations

from tallyspark.plans import dashboard


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_selection_reaches_every_scan_and_no_row_is_repeated(spark, sf0001, capsys):
    plan = plan_of(dashboard.dashboard_refresh(spark, sf0001), capsys)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("In(category" in line for line in scans)
    assert "grouping_id" not in plan


def test_export_pushes_its_selection(spark, sf0001, capsys):
    plan = plan_of(dashboard.filtered_orders(spark, sf0001), capsys)
    assert "PushedFilters: [In(category" in plan
