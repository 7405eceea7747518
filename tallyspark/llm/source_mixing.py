"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by weight; what would exceed `MOST_COPIES`
times a source is shared out again among the others. A document's expected
copies are its source's target over its source's size. Documents are lined up
within their source by size, expected copies are summed along the line, one
random offset is added, and a document is taken once for each whole number
its stretch of the line crosses. So a document's copies are its expectation
rounded up or down, and a source misses its target by about its largest
document at most.

Results: a null text has size 0; null sources form one source, the last; a
source without words has target 0 and gives nothing; repeated rows are
documents of their own; an empty table gives an empty mix. Runs agree on the
same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import read_corpus, sent_if_small
from tallyspark.llm.layout import PART, POSITION, ROW, lay_out, numbered, running_total
from tallyspark.session import stage

# Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2
# Expected copies are summed as whole billionths, so that sums are exact in any order; as decimals they don't overflow.
UNIT = 1_000_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Per source: source_size and target. `sizes` has columns source and size.

    Sources are filled up in the order in which they reach their cap: the
    rest of the mix, shared by weight among the sources left, must not give
    the next one more than `most` times its size. One row per source goes
    through one task here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    return (
        totals.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
        # The first source that the level does not fill sets the level for all after it.
        .withColumn("open_level", F.first(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")), True)
                    .over(by_cap.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "source_size",
                F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap")).alias("target"))
    )


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to rows with doc_id, source and size."""
    known = targets.select(F.col("source").alias("__source"), "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    laid = lay_out(docs, [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed))], "mix")
    lined_up = running_total(
        laid.join(known, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__expected", expected.cast("long")),
        F.col("__expected").cast("decimal(28,0)"), "__end", ["source"])
    offset = F.pmod(F.xxhash64(F.lit("offset"), "source", F.lit(seed)), F.lit(UNIT))
    crossed = F.expr(f"(__end + __offset) div {UNIT} - (__end - __expected + __offset) div {UNIT}")
    return (
        lined_up.withColumn("__offset", offset).withColumn("copies", crossed.cast("int"))
        .drop("__source", "__expected", "__end", "__offset", PART, POSITION)
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, in its own columns."""
    held = numbered(docs, "mix_documents")
    sizes = stage(held.select(ROW, "doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    taken = stage(with_copies(sizes, source_targets(sizes), seed).where("copies > 0").select(
        ROW, F.col("copies").alias("__copies")), "mix_copies")
    return held.join(sent_if_small(taken), ROW).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_corpus(spark, tables_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    return with_copies(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
