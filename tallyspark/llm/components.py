"""Connected components of a link table of any size.

Links are replaced round by round by stars around smaller nodes until every
component is one star around its smallest node. Each half round needs one
minimum per node, which Spark combines before it shuffles, so a node with very
many links is one row per task. Every round is written to the shared folder;
the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import Scratch

MOST_ROUNDS = 60


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and a sum over them that changes with any link."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    `links` has two columns of one type; direction, repeats, self-links and
    links with a null end do not matter.
    """
    scratch = Scratch(links.sparkSession, "components")
    one, other = links.columns
    # Every link leads from its larger node `a` to its smaller node `b`.
    stars = scratch.put(links.select(
        F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).where(
            F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other))).distinct())
    before = _fingerprint(stars)
    for _ in range(MOST_ROUNDS):
        # A node's larger neighbours move to the smallest of its neighbours and itself, ...
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        outward = stars.select(F.col("b").alias("u"), F.col("a").alias("larger")).join(
            smallest.withColumnRenamed("a", "u"), "u").select(F.col("larger").alias("a"), F.col("m").alias("b")).distinct()
        # ... then the node and its smaller neighbours move to the smallest of these.
        smallest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        stars = scratch.put(inward.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        scratch.drop_older()
        after = _fingerprint(stars)
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
