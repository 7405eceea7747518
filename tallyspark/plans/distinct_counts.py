"""Distinct invoices and customers of any branch and period from small stored summaries.

Every load leaves one row per branch and month with two sketches. Sketches add
up without counting anyone twice, whether an invoice shows up in several months
or loads or a line is loaded again, so every count comes from them alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import folder_names, new_work_dir, stage
from tallyspark.sources import star_store

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB for each sketch.
SKETCH_BITS = 14
COUNTED = {"invoices": "invoice_id", "customers": "customer_id"}
LOAD = "load"
# Stands for rows that were in the warehouse before its first load.
EARLIER_ROWS = "earlier-rows"


def summarise_new_loads(spark: SparkSession, location: str, summaries: str) -> None:
    """Add the summaries of those loads of the star at `location` that have none yet; reads no line of the others."""
    known = {name.removeprefix(f"{LOAD}=") for name in folder_names(spark, summaries)}
    lines = star_store.read_loads(spark, location, "fact_sales", known)
    if lines is None:
        return
    load = F.when(F.col(star_store.BATCH_COLUMN) == "", EARLIER_ROWS).otherwise(F.col(star_store.BATCH_COLUMN))
    lines.groupBy(load.alias(LOAD), "branch_id", F.trunc("sale_date", "month").alias("month")).agg(
        *[F.hll_sketch_agg(column, F.lit(SKETCH_BITS)).alias(name) for name, column in COUNTED.items()]
    ).write.mode("append").partitionBy(LOAD).parquet(summaries)


def distinct_counts(spark: SparkSession, summaries: str) -> DataFrame:
    """Estimates for each branch and the chain per month, quarter, year and over all time."""
    union = [F.hll_union_agg(name).alias(name) for name in COUNTED]
    monthly = stage(spark.read.parquet(summaries).groupBy("branch_id", "month").agg(*union), "monthly_sketches")
    year = F.date_format("month", "yyyy")
    periods = {"month": F.date_format("month", "yyyy-MM"), "quarter": F.concat(year, F.lit("-Q"), F.quarter("month")),
               "year": year, "all": F.lit("all")}
    scopes = {"branch": F.col("branch_id"), "chain": F.lit(None).cast("long")}
    found = [
        monthly.groupBy(F.lit(scope).alias("scope"), branch.alias("branch_id"), F.lit(grain).alias("grain"), period.alias("period")).agg(*union)
        for scope, branch in scopes.items() for grain, period in periods.items()]
    return reduce(DataFrame.unionByName, found).select(
        "scope", "branch_id", "grain", "period",
        *[F.hll_sketch_estimate(name).cast("double").alias(f"{name}_est") for name in COUNTED])


def stored_distinct_counts(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Bring the stored summaries of the warehouse up to date and answer every count from them."""
    target = summaries or new_work_dir(spark, "distinct_summaries")
    summarise_new_loads(spark, tables_dir, target)
    return distinct_counts(spark, target)
