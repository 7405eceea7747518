"""Repair of a warehouse star that no longer meets its declared keys.

Members inserted twice under one unique key become one, which keeps the
smallest id and that row's attributes; fact lines move to the kept id. Keys
compare exactly as typed, and a key with a null part is never merged. Repeated
fact rows then count once, missing dates are added to the date table, and lines
that still violate the schema are set aside with the first problem that applies.

Only the ids that change are joined to the fact. Removing repeats and finding
repeated keys share one shuffle by (invoice_id, product_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.star import Star, open_star
from tallyspark.plans.warehouse_load import FACT_COLUMNS, date_members
from tallyspark.session import new_work_dir, stage
from tallyspark.sources.tables import table_path

# The declared unique key of each dimension; a product's category is an attribute.
UNIQUE_KEYS = {
    "dim_customer": ("customer_id", ["customer_name", "customer_type"]),
    "dim_product": ("product_id", ["product_name", "brand"]),
    "dim_employee": ("employee_id", ["salesperson"]),
    "dim_branch": ("branch_id", ["branch_name", "city"]),
}

# Bounds the memory of a task, however many lines there are.
LINES_PER_TASK = 500_000


def merged_members(dim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """(old id, kept id) of the members that another one with the same key replaces."""
    filled = dim.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    kept = filled.groupBy(*keys).agg(F.min(id_col).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return filled.join(kept, keys).where(F.col(id_col) != F.col("kept")).select(id_col, "kept")


def repaired(star: Star) -> dict[str, DataFrame]:
    """The tables of the repaired star; its fact carries `problem`, null for sound lines."""
    tables: dict[str, DataFrame] = {}
    fact = star.fact_sales
    dangling = F.lit(False)
    for table, (id_col, keys) in UNIQUE_KEYS.items():
        dim = star.table(table)
        moved = stage(merged_members(dim, id_col, keys), "merged_members")
        tables[table] = dim.join(moved, id_col, "left_anti").select(dim.columns)
        present = tables[table].select(id_col, F.lit(True).alias(f"has_{id_col}"))
        fact = fact.join(moved, id_col, "left").withColumn(id_col, F.coalesce("kept", id_col)).drop("kept").join(
            present, id_col, "left")
        dangling |= F.col(id_col).isNotNull() & F.col(f"has_{id_col}").isNull()
    known = star.dim_date
    tables["dim_date"] = known.unionByName(
        date_members(star.fact_sales).join(known.select("date_key"), "date_key", "left_anti"))

    early = F.when(F.expr("product_id IS NULL OR quantity IS NULL OR unit_price IS NULL"), "missing_value").when(dangling, "dangling_key")
    key = ["invoice_id", "product_id"]
    tasks = star.fact_sales.count() // LINES_PER_TASK + 1
    # One sort puts equal rows and equal keys side by side.
    order = [*key, *[c for c in FACT_COLUMNS if c not in key]]
    sorted_lines = fact.select(*FACT_COLUMNS, early.alias("problem")).repartition(tasks, *key).sortWithinPartitions(*order)
    copy = F.row_number().over(Window.partitionBy(*order).orderBy(F.lit(0)))
    sound = F.count(F.when(F.col("problem").isNull(), 1)).over(Window.partitionBy(*key))
    tables["fact_sales"] = sorted_lines.withColumn("copy", copy).where("copy = 1").drop("copy").withColumn("sound", sound).withColumn(
        "problem", F.when(F.col("problem").isNull() & (F.col("sound") > 1), "repeated_key").otherwise(F.col("problem"))).drop("sound")
    return tables


def repair_star(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the repaired star to a new `location`; return every remaining fact line with its problem.

    Sound lines become the fact, the others go to `<location>/_set_aside`.
    """
    target = location or new_work_dir(spark, "repaired_star")
    tables = repaired(open_star(spark, tables_dir))
    lines = stage(tables.pop("fact_sales"), "repaired_lines")
    for table, rows in tables.items():
        rows.write.parquet(table_path(target, table))
    lines.where("problem IS NOT NULL").write.parquet(f"{target}/_set_aside")
    lines.where("problem IS NULL").drop("problem").write.parquet(table_path(target, "fact_sales"))
    return lines


REPAIR_STAR_SQL = """
WITH c AS (SELECT customer_id AS id, CASE WHEN customer_name IS NULL OR customer_type IS NULL THEN customer_id
             ELSE min(customer_id) OVER (PARTITION BY customer_name, customer_type) END AS kept FROM dim_customer),
p AS (SELECT product_id AS id, CASE WHEN product_name IS NULL OR brand IS NULL THEN product_id
             ELSE min(product_id) OVER (PARTITION BY product_name, brand) END AS kept FROM dim_product),
e AS (SELECT employee_id AS id, CASE WHEN salesperson IS NULL THEN employee_id
             ELSE min(employee_id) OVER (PARTITION BY salesperson) END AS kept FROM dim_employee),
b AS (SELECT branch_id AS id, CASE WHEN branch_name IS NULL OR city IS NULL THEN branch_id
             ELSE min(branch_id) OVER (PARTITION BY branch_name, city) END AS kept FROM dim_branch),
f AS (SELECT DISTINCT invoice_id, sale_date, coalesce(c.kept, customer_id) AS customer_id, coalesce(p.kept, product_id) AS product_id,
             coalesce(e.kept, employee_id) AS employee_id, coalesce(b.kept, branch_id) AS branch_id,
             quantity, unit_price, total_price, payment_method,
             CASE WHEN product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                  WHEN (customer_id IS NOT NULL AND c.id IS NULL) OR p.id IS NULL OR (employee_id IS NOT NULL AND e.id IS NULL)
                    OR (branch_id IS NOT NULL AND b.id IS NULL) THEN 'dangling_key' END AS problem
      FROM fact_sales LEFT JOIN c ON c.id = customer_id LEFT JOIN p ON p.id = product_id
        LEFT JOIN e ON e.id = employee_id LEFT JOIN b ON b.id = branch_id)
SELECT * EXCLUDE (problem), CASE WHEN problem IS NULL AND count(*) FILTER (WHERE problem IS NULL)
         OVER (PARTITION BY invoice_id, product_id) > 1 THEN 'repeated_key' ELSE problem END AS problem
FROM f
"""
