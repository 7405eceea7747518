"""Products that are bought together.

Names in one basket are paired inside the basket. A very large basket is cut
into blocks of names, and every two blocks meet in a cell of their own, so its
pairs are spread over many tasks and each pair is counted once. Names travel as
numbers and come back after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

BLOCK_NAMES = 400


def pairs_in_baskets(items: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """(a, b, together) with a < b, for distinct (basket, item) rows; no pair is left out."""
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_names).cast("int").alias("blocks"))
    crowded = stage(sizes.where("blocks > 1"), "large_baskets")
    block, other = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        items.join(crowded, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block).withColumn("other", other)
        .groupBy("basket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("item", "block")).alias("items"))
    )
    meets = (F.col("low") == F.col("high")) | (F.col("a.block") != F.col("b.block"))
    return (
        cells.where(F.size("items") > 1).select("low", "high", "items", F.explode("items").alias("a"))
        .select("low", "high", "a", F.explode(F.filter("items", lambda b: b["item"] > F.col("a.item"))).alias("b"))
        .where(meets).groupBy(F.col("a.item").alias("a"), F.col("b.item").alias("b")).agg(F.count(F.lit(1)).alias("together"))
    )


def bought_together(spark: SparkSession, tables_dir: str, block_names: int = BLOCK_NAMES) -> DataFrame:
    """Every pair of product names on a common invoice, with confidence both ways and lift.

    Lines without a named product are left out; quantities and returns make no difference.
    """
    products = read_table(spark, tables_dir, "dim_product").where("product_name IS NOT NULL")
    names = products.groupBy("product_name").agg(F.min("product_id").alias("item"))
    of_product = products.join(names, "product_name").select("product_id", "item")
    lines = read_table(spark, tables_dir, "fact_sales").select(F.col("invoice_id").alias("basket"), "product_id")
    items = stage(lines.join(of_product, "product_id").select("basket", "item").distinct(), "basket_items")
    baskets = items.select(F.count_distinct("basket")).scalar()
    holding = stage(items.groupBy("item").agg(F.count(F.lit(1)).alias("holding")).join(names, "item"), "product_baskets")

    def side(name: str) -> DataFrame:
        return holding.select(F.col("item").alias(name), F.struct("product_name", "holding").alias(f"of_{name}"))

    both = pairs_in_baskets(items, block_names).join(side("a"), "a").join(side("b"), "b")
    first, second = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    together = F.col("together")
    return both.select(first.alias("x"), second.alias("y"), "together").select(
        F.col("x.product_name").alias("product_a"), F.col("y.product_name").alias("product_b"), "together",
        ratio(together, F.col("x.holding")).alias("a_to_b"), ratio(together, F.col("y.holding")).alias("b_to_a"),
        ratio(together.cast("double") * baskets, F.col("x.holding").cast("double") * F.col("y.holding")).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, product_name FROM fact_sales JOIN dim_product USING (product_id) WHERE product_name IS NOT NULL),
h AS (SELECT product_name, count(*) AS n FROM i GROUP BY ALL),
t AS (SELECT a.product_name AS a, b.product_name AS b, count(*) AS together
      FROM i a JOIN i b ON a.invoice_id = b.invoice_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT a, b, together, together / x.n, together / y.n,
       together::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM i) / (x.n::DOUBLE * y.n)
FROM t JOIN h x ON x.product_name = a JOIN h y ON y.product_name = b
"""
