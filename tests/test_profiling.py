"""Profiles of the sheet against brute-force pandas/numpy computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tallyspark.plans import sheet_audit as sa
from tallyspark.schemas import SHEET_COLUMNS

NUMERIC = ["quantity", "unit_price", "total_price"]
BINS = {"quantity": 20, "unit_price": 40, "total_price": 40}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def clean_pd(spark, tables):
    pdf = sa.clean_sheet_rows(spark, tables).toPandas()
    for c in NUMERIC:
        pdf[c] = pdf[c].astype("float64")
    return pdf


def test_column_info_and_missing(spark, tables):
    raw = pd.read_parquet(os.path.join(tables, "sheet_rows.parquet"))[SHEET_COLUMNS]
    info = {r["column_name"]: r for r in sa.column_info(spark, tables).collect()}
    assert [info[c]["position"] for c in SHEET_COLUMNS] == list(range(1, 15))
    for c in SHEET_COLUMNS:
        assert info[c]["non_null"] == int(raw[c].notna().sum())
    assert info["unit_price"]["data_type"] == "decimal(12,2)"
    assert info["quantity"]["data_type"] == "int"
    miss = {r["column_name"]: r for r in sa.missing_report(spark, tables).collect()}
    expected = {c: int(raw[c].isna().sum()) for c in SHEET_COLUMNS if raw[c].isna().any()}
    assert set(miss) == set(expected)
    for c, m in expected.items():
        assert miss[c]["missing"] == m
        assert miss[c]["missing_pct"] == round(100 * m / len(raw), 2) or abs(
            miss[c]["missing_pct"] - 100 * m / len(raw)) <= 0.005 + 1e-12
        assert miss[c]["rank"] == 1 + sum(1 for v in expected.values() if v > m)


def test_describe(spark, tables, clean_pd):
    got = {r["column_name"]: r for r in sa.describe_columns(spark, tables).collect()}
    assert list(got) == SHEET_COLUMNS or set(got) == set(SHEET_COLUMNS)
    for c in NUMERIC:
        s = clean_pd[c].dropna()
        r = got[c]
        assert r["count"] == len(s)
        assert math.isclose(r["mean"], s.mean(), rel_tol=1e-9)
        assert math.isclose(r["std"], s.std(ddof=1), rel_tol=1e-9)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert math.isclose(r[name], s.quantile(p), rel_tol=1e-12, abs_tol=1e-9), (c, name)
        assert r["min"] == s.min() and r["max"] == s.max()
    for c in [x for x in SHEET_COLUMNS if x not in NUMERIC and x != "sale_date"]:
        s = clean_pd[c].dropna()
        vc = s.value_counts()
        top_freq = vc.max()
        top = min(v for v, n in vc.items() if n == top_freq)
        r = got[c]
        assert (r["count"], r["unique"], r["top"], r["freq"]) == (len(s), s.nunique(), top, top_freq)
    d = clean_pd["sale_date"].dropna()
    assert got["sale_date"]["count"] == len(d)
    assert got["sale_date"]["min_ts"] == d.min().to_pydatetime()


def _hist(values: np.ndarray, bins: int):
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for v in values:
        b = 0
        while b < bins - 1 and v >= lo + (b + 1) * w:
            b += 1
        counts[b] += 1
    return lo, w, counts


def test_histograms(spark, tables, clean_pd):
    got = sa.histograms(spark, tables).toPandas()
    for c, bins in BINS.items():
        vals = clean_pd[c].dropna().to_numpy()
        lo, w, counts = _hist(vals, bins)
        g = got[got.column_name == c].sort_values("bin")
        assert list(g["bin"]) == list(range(bins))
        assert list(g["count"]) == counts
        assert math.isclose(g["lower"].iloc[0], lo)
        assert sum(counts) == len(vals)


def test_kde(spark, tables, clean_pd):
    got = sa.kde_curves(spark, tables).toPandas()
    for c, bins in BINS.items():
        vals = clean_pd[c].dropna().to_numpy()
        n, s = len(vals), vals.std(ddof=1)
        h = s * n ** (-0.2)
        lo, hi = vals.min(), vals.max()
        w = (hi - lo) / bins
        xs = lo + np.arange(200) * (hi - lo) / 199
        z = (xs[:, None] - vals[None, :]) / h
        dens = (w / h) * np.exp(-0.5 * z * z).sum(axis=1) / math.sqrt(2 * math.pi)
        g = got[got.column_name == c].sort_values("point")
        assert len(g) == 200
        np.testing.assert_allclose(g["density"].to_numpy(), dens, rtol=1e-7, atol=1e-9)


def test_correlation(spark, tables, clean_pd):
    got = {(r["column_x"], r["column_y"]): r["corr"] for r in sa.correlation_matrix(spark, tables).collect()}
    assert len(got) == 9
    for x in NUMERIC:
        for y in NUMERIC:
            pair = clean_pd[[x, y]].dropna()
            want = 1.0 if x == y else pair[x].corr(pair[y])
            assert math.isclose(got[(x, y)], want, rel_tol=1e-9), (x, y)


def test_approx_quartiles_rank_error(spark, tables, clean_pd):
    got = sa.approx_price_quartiles(spark, tables).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(clean_pd.loc[clean_pd.category == r["category"], "unit_price"].dropna().to_numpy())
        n = len(vals)
        assert r["lines"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            if n == 0:
                assert r[name] is None or pd.isna(r[name])
                continue
            v = float(r[name])
            ranks = np.nonzero(vals == v)[0] + 1
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            assert len(ranks) and ((ranks >= lo) & (ranks <= hi)).any(), (r["category"], name)
