"""Loads that meet an existing star: nothing already there may change or vanish."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tallyspark.plans.batch_replay import replay_by_quarter
from tallyspark.schemas import SHEET_ROWS


def sheet(spark, file, *lines):
    """Sheet lines made up for the test: (invoice, date, customer, product, total)."""
    base = {"source_file": file, "landed_at": dt.datetime(2025, 3, 10), "customer_type": "Retail", "category": "Laptop",
            "brand": "Acme", "quantity": 1, "payment_method": "Cash", "salesperson": "Ann", "branch_name": "Central",
            "city": "Oslo"}
    rows = []
    for i, (invoice, date, customer, product, total) in enumerate(lines):
        row = base | {"sheet_row": i + 2, "invoice_id": invoice, "sale_date": date, "customer_name": customer,
                      "product_name": product, "unit_price": Decimal(total), "total_price": Decimal(total)}
        rows.append(tuple(row.get(f.name) for f in SHEET_ROWS.fields))
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_replay_accounts_for_every_load(spark, tmp_path):
    loc = str(tmp_path / "wh")
    first = sheet(spark, "a", ("I1", "2025-03-04", "Zoe", "P1", "10.00"), ("I1", "n/a", "Zoe", "P1", "10.00"))
    later = sheet(spark, "b", ("I1", "2025-03-04", "Zoe", "P1", "10.00"), ("I2", "2025-06-04", "Bo", "P1", "10.00")).withColumn(
        "landed_at", F.lit("2025-06-10").cast("timestamp_ntz"))
    found = {(r.load_no, r.batch, r.table_name): r[3:] for r in replay_by_quarter(spark, first.unionByName(later), loc).collect()}
    assert len(found) == 18
    assert found[1, "2025-Q1", "dim_customer"] == (1, 1, 1) and found[2, "2025-Q2", "dim_customer"] == (1, 2, 2)
    assert found[2, "2025-Q2", "dim_product"] == (0, None, None) and found[2, "2025-Q2", "fact_sales"] == (1, None, None)
    assert all(added == (0, None, None) for (no, batch, _), added in found.items() if no == 3 and batch == "2025-Q1")
    assert replay_by_quarter(spark, first.limit(0), loc).count() == 0
