"""Cleaning of landed sheet lines.

Two cleaning orders exist and both are kept on purpose:

* the exploratory audit removes repeated rows first (texts as typed, nulls
  equal), then parses dates leniently into timestamps, and fills totals from
  quantity x unit price only when the whole total column is empty;
* the warehouse load parses dates strictly into days (rejecting unparseable
  text), drops rows missing an invoice, a date or a total, and removes
  repeated rows after the time of day is dropped.

Deduplication hashes all fourteen columns, so a hot customer or product does
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import is_bad_date, parse_sheet_date, parse_sheet_timestamp
from tallyspark.schemas import MONEY, SHEET_COLUMNS, SHEET_TEXT_LIMITS

REQUIRED_FOR_LOAD = ["invoice_id", "sale_date", "total_price"]


def sheet_view(sheet_rows: DataFrame) -> DataFrame:
    """The fourteen sheet columns, lineage dropped."""
    return sheet_rows.select(*SHEET_COLUMNS)


def fill_empty_totals(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Derive total_price = quantity * unit_price only if it is null in every row.

    The check is one scalar aggregate (a single-value subquery), so no row is
    moved; a partly null column is left as it is.
    """
    probe = source if source is not None else df
    any_total = probe.select((F.count("total_price") > 0).alias("present")).scalar()
    derived = (F.col("quantity") * F.col("unit_price")).try_cast(MONEY)
    return df.withColumn("total_price", F.when(any_total, F.col("total_price")).otherwise(derived))


def clean_for_audit(sheet_rows: DataFrame) -> DataFrame:
    """The audit's cleaned sheet: distinct rows, lenient timestamps, total fill."""
    sheet = sheet_view(sheet_rows)
    distinct_rows = sheet.dropDuplicates(SHEET_COLUMNS)
    parsed = distinct_rows.withColumn("sale_date", parse_sheet_timestamp(F.col("sale_date")))
    # Emptiness of the total column does not change with deduplication, so the
    # probe reads the raw scan instead of the shuffled rows.
    return fill_empty_totals(parsed, source=sheet).select(*SHEET_COLUMNS)


def parse_for_load(sheet: DataFrame) -> DataFrame:
    """Adds `date_ok` and replaces sale_date with its day (time dropped)."""
    return sheet.withColumn("date_ok", ~is_bad_date(F.col("sale_date"))).withColumn(
        "sale_date", parse_sheet_date(F.col("sale_date"))
    )


def clean_for_load(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loader cleaning. Returns (clean lines, rejected lines with a reason).

    Rejected lines are the non-null dates that fail to parse; they are set
    aside, never loaded. Rows missing an invoice, a date or a total are
    dropped, and the others deduplicated on the fourteen columns after the
    date lost its time.
    """
    sheet = sheet_view(sheet_rows)
    parsed = parse_for_load(sheet.withColumn("raw_sale_date", F.col("sale_date")))
    rejected = parsed.where(~F.col("date_ok")).select(
        *[F.col("raw_sale_date").alias("sale_date") if c == "sale_date" else F.col(c) for c in SHEET_COLUMNS],
        F.lit("bad_date").alias("reason"),
    )
    # A bad date is null by now. Each further test of the date would parse it again.
    clean = parsed.select(*SHEET_COLUMNS).dropna(subset=REQUIRED_FOR_LOAD).dropDuplicates(SHEET_COLUMNS)
    return clean, rejected


def too_long(prefix: str = "") -> Column:
    """True when any sheet text exceeds the warehouse's declared length."""
    cond = F.lit(False)
    for col, limit in SHEET_TEXT_LIMITS:
        cond = cond | F.coalesce(F.char_length(F.col(prefix + col)) > limit, F.lit(False))
    return cond


# Branch workbook headers (first layout) and the order workbook headers
# (second layout), each mapped to canonical column names.
LAYOUT_BRANCH = {
    "Invoice ID": "invoice_id", "Date": "sale_date", "Customer Name": "customer_name",
    "Customer Type": "customer_type", "Product Name": "product_name", "Category": "category",
    "Brand": "brand", "Quantity": "quantity", "Unit Price": "unit_price", "Total Price": "total_price",
    "Payment Method": "payment_method", "Salesperson": "salesperson", "Branch": "branch_name", "City": "city",
}
LAYOUT_ORDERS = {
    "Order id": "invoice_id", "Order Date": "sale_date", "Cust Name": "customer_name", "Region": "region",
    "Category": "category", "Product": "product_name", "Qty": "quantity", "Amount": "total_price",
    "Profit 10%": "profit",
}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename headers by exact name; absent keys are ignored, other columns pass through."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def parse_dates_strict(df: DataFrame, col: str = "sale_date", keep_time: bool = False) -> DataFrame:
    """Parse a typed date column, failing the job on any non-null text that does not parse."""
    parsed = parse_sheet_timestamp(F.col(col)) if keep_time else parse_sheet_date(F.col(col))
    bad = F.col(col).isNotNull() & parsed.isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), F.col(col)))).otherwise(parsed)
    return df.withColumn(col, checked.cast("timestamp_ntz" if keep_time else "date"))
