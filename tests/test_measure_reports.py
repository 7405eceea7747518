"""Measure pack, live refresh, forecast and the whole audit run."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators.measures import MEASURES
from tallyspark.plans import measure_reports as mr
from tallyspark.plans import sheet_audit as sa
from tallyspark.plans import warehouse_reports as wr


def test_measure_pack_covers_all_and_agrees(spark, sf001):
    pack = mr.measure_engine(spark, sf001).toPandas()
    assert set(pack["measure"]) == set(MEASURES)
    ranks = pack[pack.measure == "product_rank"]
    want = wr.product_revenue_rank(spark, sf001).toPandas()
    got = {k.split("=", 1)[1]: v for k, v in zip(ranks["group_key"], ranks["value"])}
    assert got == {n: float(r) for n, r in zip(want["product_name"], want["rank"])}


def test_forecast_matches_numpy(spark, sf001):
    got = mr.revenue_forecast(spark, sf001, horizon=6).toPandas().sort_values(["year", "month"])
    fact = pd.read_parquet(os.path.join(sf001, "fact_sales.parquet"))
    d = pd.to_datetime(fact["sale_date"])
    fact["mi"] = d.dt.year * 12 + d.dt.month - 1
    monthly = fact.groupby("mi")["total_price"].sum().astype(float)
    mi = np.arange(monthly.index.min(), monthly.index.max() + 1)
    y = monthly.reindex(mi, fill_value=0.0).to_numpy()
    b, a = np.polyfit(mi, y, 1)
    trend = a + b * mi
    factors = pd.Series(y / trend).groupby(mi % 12).mean()
    future = np.arange(mi.max() + 1, mi.max() + 7)
    want = (a + b * future) * factors.reindex(future % 12).to_numpy()
    fc = got[got.kind == "forecast"]["forecast"].to_numpy()
    np.testing.assert_allclose(fc, want, rtol=1e-6)
    assert (got.kind == "actual").sum() == len(mi)


def test_eda_report_writes_every_section(spark, odd_dir, tmp_path):
    index = sa.eda_report(spark, odd_dir, out_dir=str(tmp_path / "eda")).toPandas()
    assert set(index["section"]) == {*sa.LANDED_SECTIONS, *sa.CLEAN_SECTIONS}
    assert (index[index.section != "correlation"]["rows"] > 0).all()
    describe = spark.read.parquet(str(tmp_path / "eda" / "describe"))
    assert describe.count() == 14
