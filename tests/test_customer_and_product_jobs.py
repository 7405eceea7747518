"""Jobs on customers, products and spellings against SQL on whole tables, and on small made-up rows."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import customers, market_basket, product_page, spellings, star_repair
from tallyspark.schemas import STAR_SCHEMAS
from tests.conftest import assert_same, rows_of

JOBS = {
    "bought_together": (market_basket.bought_together, market_basket.BOUGHT_TOGETHER_SQL),
    "customer_cohorts": (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    "customer_value_scores": (customers.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL),
    "sliced_product_page": (product_page.sliced_product_page, product_page.SLICED_PRODUCT_PAGE_SQL),
    "unify_spellings": (spellings.unify_spellings, spellings.UNIFY_SPELLINGS_SQL),
    "repair_star": (star_repair.repair_star, star_repair.REPAIR_STAR_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_against_sql(spark, job, which, duck001, duck_odd):
    run, sql = JOBS[job]
    assert_same(run(spark, os.path.join(os.environ["TEST_DATA_DIR"], which)), duck_odd if which == "odd" else duck001, sql)


def test_large_baskets_are_cut_into_cells(spark):
    baskets = {"huge": range(100), "small": [3, 7], "one": [5], "mid": range(0, 100, 9)}
    rows = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket string, item long")
    counts = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] = counts.get(pair, 0) + 1
    found = market_basket.pairs_in_baskets(rows, block_names=8).collect()
    assert {(r.a, r.b): r.together for r in found} == counts and len(found) == len(counts)


def test_composed_accents_and_tied_spellings(spark):
    names = ["José", "José", " JOS\u00c9  ", "Jose", "A  b", "a b", None]
    rows = spark.createDataFrame([(n, None, "x") for n in names], "customer_name string, category string, payment_method string")
    found = {(r.column_name, r.value): r.standard for r in spellings.variants(rows).collect()}
    assert found == {("customer_name", n): s for n, s in zip(names, [" JOS\u00c9  "] * 3 + ["Jose"] + ["A  b"] * 2)} | {("payment_method", "x"): "x"}
    fixed = [r.customer_name for r in spellings.with_standards(rows, spellings.variants(rows)).collect()]
    assert sorted(fixed, key=str) == sorted([" JOS\u00c9  "] * 3 + ["Jose"] + ["A  b"] * 2 + [None], key=str)


def test_repair_changes_nothing_the_second_time(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    lines = star_repair.repair_star(spark, sf0001, first)
    again = star_repair.repair_star(spark, first, second)
    assert again.where("problem IS NOT NULL").isEmpty()
    assert rows_of(again) == rows_of(lines.where("problem IS NULL"))
    for table, schema in STAR_SCHEMAS.items():
        one, other = (spark.read.schema(schema).parquet(os.path.join(at, f"{table}.parquet")) for at in (first, second))
        assert rows_of(one) == rows_of(other)
    dates = spark.read.parquet(os.path.join(first, "dim_date.parquet"))
    assert lines.join(dates, F.col("sale_date") == F.col("date_key"), "left_anti").isEmpty()
    aside = spark.read.parquet(os.path.join(first, "_set_aside"))
    assert aside.count() == lines.where("problem IS NOT NULL").count()
