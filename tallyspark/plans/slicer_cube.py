"""Totals for every combination of the dashboard's slicers, so that pages need not read sale lines."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyspark.functions.dates import year_month
from tallyspark.operators.star import attach
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

SLICERS = ["year_month", "category", "brand", "branch_name", "payment_method"]


# Bounds the memory of a task, however many lines there are.
LINES_PER_TASK = 200_000


def codes_of(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each value, the same for equal ones; null is a value."""
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)


def mark_firsts(lines: pa.Table) -> pa.Table:
    """Lines of whole invoices with `firsts`: bit s is set on one line for each invoice and combination of values of subset s."""
    slicers = [codes_of(lines[c]) for c in SLICERS]
    combination, firsts = [codes_of(lines["invoice_id"])], np.zeros(lines.num_rows, np.int64)
    firsts[np.unique(combination[0], return_index=True)[1]] = 1
    for subset in range(1, 2 ** len(SLICERS)):
        newest = subset.bit_length() - 1
        pairs = combination[subset - (1 << newest)] * lines.num_rows + slicers[newest]
        _, first, numbers = np.unique(pairs, return_index=True, return_inverse=True)
        firsts[first] |= 1 << subset
        combination.append(numbers)
    return lines.drop_columns("invoice_id").append_column("firsts", pa.array(firsts))


def mark_invoices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`mark_firsts` over lines sorted by invoice; the last invoice of a batch waits for the next one."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        codes = codes_of(table["invoice_id"])
        start = int(np.argmax(codes == codes[-1]))
        if held and (start or held[0]["invoice_id"][0].as_py() != table["invoice_id"][0].as_py()):
            yield from mark_firsts(pa.concat_tables([*held, table.slice(0, start)])).to_batches()
            held = []
        elif start:
            yield from mark_firsts(table.slice(0, start)).to_batches()
        held.append(table.slice(start))
    if held:
        yield from mark_firsts(pa.concat_tables(held)).to_batches()


def cube_totals(lines: DataFrame, tasks: int = 1) -> DataFrame:
    """Revenue, units and distinct invoices per subset of the slicers and combination of its values.

    The lines of an invoice are brought together once, in a number of `tasks`. There
    each invoice marks the lines that count it, so that invoices add up like revenue.
    Only the sums per combination of all slicers are then repeated for the subsets.
    """
    # Ship the code with the tasks, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    needed = lines.select("invoice_id", "total_price", "quantity", *SLICERS)
    marked = needed.repartition(tasks, "invoice_id").sortWithinPartitions("invoice_id").mapInArrow(
        mark_invoices, StructType([*needed.drop("invoice_id").schema, StructField("firsts", LongType())]))
    finest = marked.groupBy(*SLICERS, "firsts").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")).repartition(tasks, *SLICERS)
    subset = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SLICERS) - 1))).alias("subset")
    chosen = {c: F.col("subset").bitwiseAND(1 << i) != 0 for i, c in enumerate(SLICERS)}
    sliced = finest.select("*", subset).withColumns({c: F.when(used, F.col(c)) for c, used in chosen.items()})
    counted = F.when(F.getbit("firsts", "subset") == 1, F.col("lines")).otherwise(0)
    cells = sliced.groupBy("subset", *SLICERS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum(counted).alias("invoices"))
    names = F.concat_ws(",", *[F.when(used, F.lit(c)) for c, used in chosen.items()])
    return cells.select(names.alias("grouped_by"), *SLICERS, F.col("revenue").cast("decimal(22,2)"), "units", "invoices")


def slicer_cube(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the cube of the warehouse's sales as a table, and return it.

    Rows are sorted by `grouped_by`: a page that asks for one subset skips the others.
    """
    fact = read_table(spark, tables_dir, "fact_sales")
    tasks = fact.count() // LINES_PER_TASK + 1
    lines = fact.withColumn("year_month", year_month(F.col("sale_date")))
    lines = attach(lines, read_table(spark, tables_dir, "dim_product"), "dim_product", ["category", "brand"])
    lines = attach(lines, read_table(spark, tables_dir, "dim_branch"), "dim_branch", ["branch_name"])
    target = location or new_work_dir(spark, "slicer_cube")
    cube = cube_totals(lines, tasks)
    cube.sortWithinPartitions("grouped_by").write.parquet(target)
    return spark.read.schema(cube.schema).parquet(target)


SLICER_CUBE_SQL = """
WITH f AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, category, brand, branch_name, payment_method, invoice_id, total_price, quantity
           FROM fact_sales LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_branch USING (branch_id))
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(brand) = 0 THEN 'brand' END, CASE WHEN grouping(branch_name) = 0 THEN 'branch_name' END,
                 CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END) AS grouped_by,
       year_month, category, brand, branch_name, payment_method, sum(total_price), sum(quantity), count(DISTINCT invoice_id)
FROM f GROUP BY CUBE (year_month, category, brand, branch_name, payment_method)
"""
