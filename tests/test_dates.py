"""Sheet date parsing against a plain-Python parser over every typed date in the tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_sheet_timestamp

FORMS = [
    (re.compile(r"\d{4}-\d{2}-\d{2}"), "%Y-%m-%d"),
    (re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"), "%Y-%m-%d %H:%M:%S"),
    (re.compile(r"\d{2}/\d{2}/\d{4}"), "%m/%d/%Y"),
]


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    for pattern, fmt in FORMS:
        if pattern.fullmatch(t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def _texts(which):
    root = os.environ["TEST_DATA_DIR"]
    sheet = pd.read_parquet(os.path.join(root, which, "sheet_rows.parquet"), columns=["sale_date"])["sale_date"]
    orders = pd.read_parquet(os.path.join(root, which, "order_sheet.parquet"), columns=["order_date"])["order_date"]
    # Made-up edge spellings on top of the tables' own texts.
    extra = ["2024-02-29", "2023-02-29", "2025-03-04 24:00:00", "2025-03-04 23:59:60", " 03/04/2025 ",
             "3/4/2025", "2025-3-4", "12025-03-04", "2025-03-04T10:00:00", "2025-03-04 10:00", "", "  ",
             "\t2025-01-31\n", "13/01/2025", "00/10/2025", "2025-00-10"]
    return sorted(set(sheet.dropna()) | set(orders.dropna()) | set(extra)) + [None]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_python_parser(spark, which):
    texts = _texts(which)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_sheet_timestamp(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == python_parse(t), repr(t)
