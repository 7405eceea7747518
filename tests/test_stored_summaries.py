"""Totals that are stored for pages, and forecasts: against SQL, exact counts and the plain repeat of last year."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.plans import category_forecast, restatements, slicer_cube
from tallyspark.sources.tables import read_table
from tests.conftest import assert_same, duck_for, rows_of

JOBS = {
    "slicer_cube": (slicer_cube.slicer_cube, slicer_cube.SLICER_CUBE_SQL),
    "month_restatements": (restatements.month_restatements, restatements.MONTH_RESTATEMENTS_SQL),
}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_against_sql(spark, job, which, sf0001, duck_odd):
    run, sql = JOBS[job]
    assert_same(run(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)), duck_odd if which == "odd" else duck_for(sf0001), sql)


def exact_counts(fact):
    counts = {}
    year = F.date_format("sale_date", "yyyy")
    for grain, period in {"month": year_month(F.col("sale_date")), "quarter": F.concat(year, F.lit("-Q"), F.quarter("sale_date")),
                          "year": year, "all": F.lit("all")}.items():
        for scope, branch in {"branch": F.col("branch_id"), "chain": F.lit(None)}.items():
            for r in fact.groupBy(branch.alias("b"), period.alias("p")).agg(
                    F.count_distinct("invoice_id").alias("i"), F.count_distinct("customer_id").alias("c")).collect():
                counts[scope, r.b, grain, r.p] = (r.i, r.c)
    return counts


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_year_and_their_range_holds(spark, which):
    rows = category_forecast.category_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)).toPandas()
    assert not rows.duplicated(["category", "origin", "year_month"]).any() and (rows.groupby("origin").size() == 12 * 7).all()
    fact = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], which), "fact_sales").join(
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], which), "dim_product"), "product_id", "left")
    revenue = {(r.category, r.m): float(r.r) for r in fact.groupBy("category", year_month(F.col("sale_date")).alias("m")).agg(
        F.sum("total_price").alias("r")).collect()}
    known = rows[rows["actual"].notna()]
    actual = known["actual"].astype(float)
    last_year = np.array([revenue.get((c, f"{int(m[:4]) - 1}{m[4:]}"), 0.0) for c, m in zip(known["category"], known["year_month"])])
    assert (known["forecast"] - actual).abs().sum() < (last_year - actual).abs().sum()
    assert 0.6 <= ((known["low"] <= actual) & (actual <= known["high"])).mean() <= 0.95
    assert max(known["year_month"]) == "2024-12" and set(rows["origin"]) == {"2023-12", *(f"2024-{m:02}" for m in range(1, 13))}


def test_forecasts_use_nothing_after_their_month():
    months = pd.DataFrame({"mi": range(100, 148), "revenue": np.arange(48.0) % 12 + 50, "first": 100, "last": 147})
    changed = months.assign(revenue=months["revenue"].where(months["mi"] <= 140, 1e6))
    one, other = (category_forecast.forecast_category(("Laptop",), m) for m in (months, changed))
    assert one[one["origin"] <= 140].equals(other[other["origin"] <= 140]) and not one.equals(other)


def test_forecasts_of_short_histories():
    for short in (np.zeros(0), np.zeros(30), np.array([5.0])):
        forecast, low, high = category_forecast.with_range(short)
        assert len(forecast) == 12 and (low <= forecast).all() and (forecast <= high).all()


def test_cube_of_no_lines_is_empty(spark):
    empty = spark.createDataFrame([], "invoice_id string, total_price decimal(12,2), quantity int, " + ", ".join(f"{c} string" for c in slicer_cube.SLICERS))
    assert rows_of(slicer_cube.cube_totals(empty)) == []


def test_invoices_spread_over_batches_count_once():
    lines = [("I1", "a"), ("I1", "a"), ("I1", "b"), ("I2", None), ("I2", None), ("I3", "a")]
    table = pa.table({"invoice_id": [i for i, _ in lines], **{c: [v if c == "brand" else "x" for _, v in lines] for c in slicer_cube.SLICERS}})
    brand = 1 << slicer_cube.SLICERS.index("brand")
    for size in (1, 2, 4, 6):
        marked = pa.Table.from_batches(slicer_cube.mark_invoices(iter(table.to_batches(max_chunksize=size)))).to_pylist()
        assert sum(r["firsts"] & 1 for r in marked) == 3
        assert sorted(str(r["brand"]) for r in marked if r["firsts"] >> brand & 1) == ["None", "a", "a", "b"]
