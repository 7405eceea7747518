"""Order-sheet dashboard jobs: oracle SQL, selection rules and the CSV round trip."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import dashboard as db
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_oracles(spark, which, duck001, duck_odd):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duck001 if which == "sf0.01" else duck_odd
    assert_same(db.ingest_order_sheet(spark, tables), con, db.INGEST_ORDER_SHEET_SQL)
    assert_same(db.filter_options(spark, tables), con, db.FILTER_OPTIONS_SQL)
    assert_same(db.dashboard_refresh(spark, tables), con, db.DASHBOARD_REFRESH_SQL)


def test_selection_rules(spark):
    # Made-up rows for the selection rules.
    df = spark.createDataFrame([("Laptop",), ("laptop ",), (None,), ("Desktop",)], "category string")
    def pick(chosen):
        return sorted((r[0] is None, r[0] or "") for r in df.where(db.selection("category", chosen)).collect())
    assert len(pick(None)) == 4
    assert pick([]) == []
    assert pick(["Laptop"]) == [(False, "Laptop")]
    assert pick(["Laptop", None]) == [(False, "Laptop"), (True, "")]


def test_csv_round_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "export")
    back = db.export_filtered_csv(spark, odd_dir, out_dir=out)
    rows = db.filtered_orders(spark, odd_dir)
    expected = rows.select(
        "invoice_id", F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss").alias("order_ts"),
        "customer_name", "region", "category", "product_name",
        *[F.col(c).cast("string").alias(c) for c in ["quantity", "total_sales", "profit", "year"]],
        "year_month",
    )
    assert rows_of(back) == rows_of(expected)
    parts = glob.glob(os.path.join(out, "*.csv"))
    assert parts
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            assert fh.readline().startswith("invoice_id,order_ts,customer_name")
    # A second export to the same folder replaces it.
    again = db.export_filtered_csv(spark, odd_dir, out_dir=out)
    assert again.count() == rows.count()


def test_csv_dialect(spark, tmp_path):
    # Made-up awkward texts: comma, quote, line break, padding and empty.
    from tallyspark.sources.csv_export import export_csv, read_csv_text
    df = spark.createDataFrame([('a,b', ' q"x ', "", None, "l1\nl2")], "a string, b string, c string, d string, e string")
    out = str(tmp_path / "dialect")
    export_csv(df.coalesce(1), out)
    text = open(glob.glob(os.path.join(out, "*.csv"))[0], encoding="utf-8").read()
    assert text == 'a,b,c,d,e\n"a,b"," q""x ","",,"l1\nl2"\n'
    assert read_csv_text(spark, out, ["a", "b", "c", "d", "e"]).collect()[0] == tuple(df.collect()[0])
