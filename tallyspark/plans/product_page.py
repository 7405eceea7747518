"""The product page under a panel of slicers that each measure lifts in its own way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio
from tallyspark.sources.tables import read_table

CASH = "Cash"


def product_page(
    fact: DataFrame, products: DataFrame, dates: tuple[str, str], categories: Sequence[str], brands: Sequence[str],
    payments: Sequence[str],
) -> DataFrame:
    """Revenue, rank and shares of every product name with a line that passes all slicers.

    The rank counts product names that sold more in the category, names without
    sales as 0. The share of the total ignores all slicers, the share of the
    category the brand slicer, and the cash ratio puts cash in place of the payment
    slicer. Lines are read once and summed per product before any join.
    """
    in_dates = F.col("sale_date").between(*[F.lit(d).cast("date") for d in dates])

    def sold(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("total_price")))

    chosen = in_dates & F.col("payment_method").isin(*payments)
    per_product = fact.groupBy("product_id").agg(
        sold(chosen).alias("revenue"), F.count(F.when(chosen, 1)).alias("lines"),
        sold(in_dates & (F.col("payment_method") == CASH)).alias("cash"), F.sum("total_price").alias("total"))
    named = per_product.join(products, "product_id", "left")
    total = per_product.select(F.sum("total")).scalar()
    all_names = products.select(F.count_distinct("product_name")).scalar()

    in_category = named.where(F.col("category").isin(*categories))
    category_revenue = in_category.groupBy("category").agg(F.sum("revenue").alias("category_revenue"))
    names = in_category.where(F.col("brand").isin(*brands) & F.col("product_name").isNotNull()).groupBy(
        "category", "product_name").agg(*[F.sum(c).alias(c) for c in ("revenue", "cash", "lines")]).where("lines > 0")
    category = Window.partitionBy("category")
    unsold = F.when(F.col("revenue") < 0, all_names - F.count(F.lit(1)).over(category)).otherwise(0)
    rank = F.rank().over(category.orderBy(F.desc("revenue"))) + unsold
    return names.withColumn("revenue_rank", rank.cast("int")).join(category_revenue, "category").select(
        "category", "product_name", F.col("revenue").cast("decimal(22,2)").alias("revenue"), "revenue_rank",
        ratio(F.col("revenue"), total).alias("pct_of_total"), ratio(F.col("revenue"), F.col("category_revenue")).alias("category_share"),
        ratio(F.col("cash"), F.col("revenue")).alias("cash_ratio"))


def sliced_product_page(
    spark: SparkSession, tables_dir: str, dates: tuple[str, str] = ("2023-01-01", "2024-12-31"),
    categories: Sequence[str] = ("Laptop", "Desktop"), brands: Sequence[str] = ("Halbyte", "Idrana"), payments: Sequence[str] = ("Card",),
) -> DataFrame:
    """The product page of two categories and two brands, paid by card in 2023 and 2024, unless told otherwise."""
    return product_page(
        read_table(spark, tables_dir, "fact_sales"), read_table(spark, tables_dir, "dim_product"), dates, categories, brands, payments)


SLICED_PRODUCT_PAGE_SQL = """
WITH s AS (SELECT f.total_price AS t, f.payment_method AS pay, p.category, p.brand, p.product_name,
                  f.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AS d
           FROM fact_sales f LEFT JOIN dim_product p USING (product_id)),
x AS (SELECT category, product_name, sum(t) AS revenue FROM s
      WHERE d AND pay = 'Card' AND category IN ('Laptop', 'Desktop') AND brand IN ('Halbyte', 'Idrana')
        AND product_name IS NOT NULL GROUP BY ALL)
SELECT category, product_name, revenue,
       1 + (SELECT count(*) FROM (SELECT DISTINCT product_name FROM dim_product WHERE product_name IS NOT NULL) n
            LEFT JOIN x o ON o.product_name = n.product_name AND o.category = x.category
            WHERE coalesce(o.revenue, 0) > x.revenue) AS revenue_rank,
       revenue::DOUBLE / nullif((SELECT sum(total_price) FROM fact_sales), 0),
       revenue::DOUBLE / nullif((SELECT sum(t) FROM s WHERE d AND pay = 'Card' AND s.category = x.category), 0),
       (SELECT sum(t) FROM s WHERE d AND pay = 'Cash' AND s.category = x.category AND s.product_name = x.product_name
          AND brand IN ('Halbyte', 'Idrana'))::DOUBLE / nullif(revenue, 0)
FROM x
"""
