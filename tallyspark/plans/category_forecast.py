"""Revenue forecasts per category with a range, and how far such forecasts missed before.

A forecast is the mean of the last twelve months, moved on by part of the growth
over the twelve before them, times the usual course of a year. The range comes
from the category's own past: the same forecast is made from every earlier month,
and the middle of actual revenue over forecast gives its bounds. Nothing after the
month that a forecast is made in is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index
from tallyspark.operators.star import attach
from tallyspark.sources.tables import read_table

YEAR = 12
GROWTH_KEPT = 0.7
# The range leaves out this share of past outcomes on either side.
TAIL = 0.1
FEWEST_OUTCOMES = 12
FORECASTS = "category string, origin int, mi int, forecast double, low double, high double"


def next_year(past: np.ndarray) -> np.ndarray:
    """Forecast of the twelve months after `past`; zeros without a past."""
    if not len(past):
        return np.zeros(YEAR)
    level, before = past[-YEAR:].mean(), past[-2 * YEAR:-YEAR]
    if len(before) == YEAR and before.mean() > 0 and level > 0:
        level *= np.clip(level / before.mean(), 0.5, 2.0) ** GROWTH_KEPT
    years = len(past) // YEAR
    if not years:
        return np.full(YEAR, level)
    months = past[len(past) - years * YEAR:].reshape(years, YEAR)
    means = months.mean(axis=1, keepdims=True)
    course = np.divide(months, means, out=np.ones_like(months), where=means > 0)
    # Few years say little about the course of a year.
    return level * (1 + (course.mean(axis=0) - 1) * years / (years + 1))


def with_range(past: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forecast, low, high) of the twelve months after `past`."""
    outcomes = []
    for end in range(YEAR, len(past)):
        earlier, actual = next_year(past[:end]), past[end:end + YEAR]
        earlier = earlier[:len(actual)]
        outcomes.append(actual[earlier > 0] / earlier[earlier > 0])
    ratios = np.concatenate(outcomes) if outcomes else np.empty(0)
    low, high = np.quantile(ratios, [TAIL, 1 - TAIL]) if len(ratios) >= FEWEST_OUTCOMES else (0.0, 2.0)
    forecast = next_year(past)
    bounds = np.stack([forecast, forecast * low, forecast * high])
    return forecast, bounds.min(axis=0), bounds.max(axis=0)


def forecast_category(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one category from the last month with sales and from each of the twelve before it."""
    first, last = int(months["first"].iloc[0]), int(months["last"].iloc[0])
    revenue = np.zeros(last - first + 1)
    revenue[months["mi"].to_numpy() - first] = months["revenue"].to_numpy()

    def rows() -> Iterator[pd.DataFrame]:
        for origin in range(last - YEAR, last + 1):
            forecast, low, high = with_range(revenue[:max(origin - first + 1, 0)])
            yield pd.DataFrame({"category": key[0], "origin": origin, "mi": origin + 1 + np.arange(YEAR),
                                "forecast": forecast, "low": low, "high": high})

    return pd.concat(rows(), ignore_index=True).astype({"category": object, "origin": "int32", "mi": "int32"})


def category_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, month of forecast and each of the twelve months after it: forecast, range and actual revenue.

    Spark adds up the lines; a task then holds one category's months.
    """
    lines = read_table(spark, tables_dir, "fact_sales").groupBy("product_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_price").alias("revenue"))
    monthly = attach(lines, read_table(spark, tables_dir, "dim_product"), "dim_product", ["category"]).groupBy(
        "category", month_index(F.year("month"), F.month("month")).alias("mi")).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    span = monthly.agg(F.min("mi").alias("first"), F.max("mi").alias("last"))
    series = monthly.withColumns({
        "revenue": F.col("revenue").cast("double"), **{end: span.select(end).scalar() for end in ("first", "last")}})
    found = series.groupBy("category").applyInPandas(forecast_category, FORECASTS).alias("f").join(
        monthly.alias("m"), F.col("f.category").eqNullSafe(F.col("m.category")) & (F.col("f.mi") == F.col("m.mi")), "left")
    past = F.col("f.mi") <= span.select("last").scalar()

    def as_month(mi: str):
        return F.format_string("%04d-%02d", F.floor(F.col(mi) / YEAR), F.col(mi) % YEAR + 1)

    return found.select(
        "f.category", as_month("f.origin").alias("origin"), as_month("f.mi").alias("year_month"), "forecast", "low", "high",
        F.when(past, F.coalesce("m.revenue", F.lit(0))).cast("decimal(22,2)").alias("actual"))
