"""Explicit schemas of every table the jobs read or write.

Reading with a declared schema keeps every partition typed alike and lets a
job fail early when a landed file drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PROFIT = T.DecimalType(14, 4)

# The fourteen sheet columns in workbook order, under their canonical names.
SHEET_COLUMNS = [
    "invoice_id", "sale_date", "customer_name", "customer_type", "product_name",
    "category", "brand", "quantity", "unit_price", "total_price",
    "payment_method", "salesperson", "branch_name", "city",
]

# Lineage columns added when a workbook lands.
LINEAGE_COLUMNS = ["source_file", "sheet_row", "landed_at"]

SHEET_FIELDS = [
    T.StructField("invoice_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_price", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("salesperson", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
]

SHEET_ROWS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
    + SHEET_FIELDS
)

ORDER_SHEET = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("profit", PROFIT),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("payment_method", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_type", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

DIM_EMPLOYEE = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("salesperson", T.StringType()),
    ]
)

DIM_BRANCH = T.StructType(
    [
        T.StructField("branch_id", T.LongType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

STAR_SCHEMAS = {
    "fact_sales": FACT_SALES,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_employee": DIM_EMPLOYEE,
    "dim_branch": DIM_BRANCH,
}

TABLE_SCHEMAS = {"sheet_rows": SHEET_ROWS, "order_sheet": ORDER_SHEET, **STAR_SCHEMAS}

# Keyed dimensions: (table, id column, natural-key columns in key order).
KEYED_DIMENSIONS = [
    ("dim_customer", "customer_id", ["customer_name", "customer_type"]),
    ("dim_product", "product_id", ["product_name", "category", "brand"]),
    ("dim_employee", "employee_id", ["salesperson"]),
    ("dim_branch", "branch_id", ["branch_name", "city"]),
]

# Declared text lengths of the warehouse schema, in characters.
STAR_TEXT_LIMITS = [
    ("dim_date", "month_name", 15),
    ("dim_date", "day_name", 15),
    ("dim_customer", "customer_name", 150),
    ("dim_customer", "customer_type", 50),
    ("dim_product", "product_name", 255),
    ("dim_product", "category", 100),
    ("dim_product", "brand", 100),
    ("dim_employee", "salesperson", 150),
    ("dim_branch", "branch_name", 150),
    ("dim_branch", "city", 100),
    ("fact_sales", "invoice_id", 30),
    ("fact_sales", "payment_method", 30),
]

# The same limits applied to sheet columns before a load.
SHEET_TEXT_LIMITS = [
    ("invoice_id", 30),
    ("customer_name", 150),
    ("customer_type", 50),
    ("product_name", 255),
    ("category", 100),
    ("brand", 100),
    ("payment_method", 30),
    ("salesperson", 150),
    ("branch_name", 150),
    ("city", 100),
]
