"""The warehouse star: access, dimension lookups and denormalisation.

A `Star` holds lazy frames over the six tables. Frames list their files when
they are created, so `Star.refresh()` (or `open_star` again) is what makes a
later query see rows written since; a long-lived frame keeps its listing.

Fact rows reach their dimension attributes through left joins on the
surrogate key (a null or dangling key gives null attributes). Only the
dimensions a report needs are joined: Spark does not remove unused outer
joins. Reports that only add up money aggregate the fact to the key first
and join the dimension to those partial sums, so a hot key (the walk-in
customer holds a tenth of the lines) becomes one row before any join
shuffle. Join strategy is left to Spark: small dimensions are broadcast from
their measured size, larger ones are shuffle-joined, with adaptive skew
handling for hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

DIMENSION_KEYS = {
    "dim_date": ("sale_date", "date_key"),
    "dim_customer": ("customer_id", "customer_id"),
    "dim_product": ("product_id", "product_id"),
    "dim_employee": ("employee_id", "employee_id"),
    "dim_branch": ("branch_id", "branch_id"),
}

# Which dimension carries each attribute a report may group or slice by.
ATTRIBUTE_HOME = {
    "year": "dim_date", "quarter": "dim_date", "month": "dim_date", "month_name": "dim_date",
    "day": "dim_date", "day_name": "dim_date", "week_of_year": "dim_date", "is_weekend": "dim_date",
    "customer_name": "dim_customer", "customer_type": "dim_customer",
    "product_name": "dim_product", "category": "dim_product", "brand": "dim_product",
    "salesperson": "dim_employee",
    "branch_name": "dim_branch", "city": "dim_branch",
}


@dataclass(frozen=True)
class Star:
    """Lazy frames over the warehouse tables at `location`."""

    spark: SparkSession
    location: str
    fact_sales: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_employee: DataFrame
    dim_branch: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def refresh(self) -> "Star":
        """Re-list the tables' files so changed or appended rows are seen."""
        return open_star(self.spark, self.location)


def open_star(spark: SparkSession, location: str) -> Star:
    """Open the six warehouse tables stored under `location`."""
    names = ["fact_sales", "dim_date", "dim_customer", "dim_product", "dim_employee", "dim_branch"]
    frames = {n: read_table(spark, location, n) for n in names}
    return Star(spark=spark, location=location, **frames)


def attach(fact: DataFrame, dim: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Left-join the named dimension attributes onto fact-grain rows."""
    fk, pk = DIMENSION_KEYS[table]
    if not columns:
        return fact
    side = dim.select(F.col(pk).alias(f"__{pk}"), *columns)
    joined = fact.join(side, fact[fk] == side[f"__{pk}"], "left")
    return joined.drop(f"__{pk}")


def with_attributes(star: Star, fact: DataFrame, attributes: list[str]) -> DataFrame:
    """Attach every attribute in `attributes`, one join per needed dimension."""
    by_table: dict[str, list[str]] = {}
    for a in attributes:
        if a in fact.columns:
            continue
        by_table.setdefault(ATTRIBUTE_HOME[a], []).append(a)
    out = fact
    for table, cols in by_table.items():
        out = attach(out, star.table(table), table, cols)
    return out


def denormalize(star: Star) -> DataFrame:
    """Every fact line with its date, customer, product, employee and branch attributes."""
    f = star.fact_sales
    out = attach(f, star.dim_date, "dim_date", ["year", "quarter", "month"])
    out = attach(out, star.dim_customer, "dim_customer", ["customer_name", "customer_type"])
    out = attach(out, star.dim_product, "dim_product", ["product_name", "category", "brand"])
    out = attach(out, star.dim_employee, "dim_employee", ["salesperson"])
    out = attach(out, star.dim_branch, "dim_branch", ["branch_name", "city"])
    return out.select(
        "invoice_id", "sale_date", "year", "quarter", "month", "customer_name", "customer_type",
        "product_name", "category", "brand", "salesperson", "branch_name", "city",
        "quantity", "unit_price", "total_price", "payment_method",
    )


def revenue_per_key(fact: DataFrame, key: str) -> DataFrame:
    """Revenue per surrogate key: the partial sums joined to a dimension."""
    return fact.groupBy(key).agg(F.sum("total_price").alias("revenue"))
