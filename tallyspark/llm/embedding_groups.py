"""Near-duplicate embeddings by cosine similarity.

Random hyperplanes cut the space; the sides a vector lies on are its key in a
table, and vectors that share a key in any of several tables are compared
exactly. The number of planes follows from the number of vectors, so that a
key gathers about `KEY_VECTORS` of them, and the number of tables from the
share of threshold pairs that must meet.

First only ids and a short sketch of further signs go to every table. A vector
follows, to one table, where the sketch of another there is near enough, which one
in a million pairs at the threshold fails; so vectors without near
copies never move. Links are counted where two vectors
meet first, so each counts once, and only counts and one link per vector leave
a task: results grow with the vectors, not with the pairs in a dense group.

Equal vectors are compared once, and a key that gathers very many vectors is
spread over several tasks.

Results per vec_id: vectors that are null, empty, zero or hold null or
non-finite components link with nothing, nor do vectors of unlike length.
Rows that share a vec_id count as one vector, the lowest. An empty table gives
an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.cells import Links, across_blocks, alike, count_links, smallest_reached
from tallyspark.llm.columns import read_corpus
from tallyspark.llm.components import connected_components
from tallyspark.session import stage

COSINE = 0.95
RECALL = 0.9995
KEY_VECTORS = 64
MOST_PLANES = 30
SKETCH_BITS = 256
# Two hashes that equal vectors share.
SAME = ["once", "again"]
SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]


def tables_for(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, planes per table) for this many vectors."""
    planes = min(MOST_PLANES, max(4, round(math.log2(max(vectors, 1) / KEY_VECTORS + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), planes


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of one width as rows of unit length, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_keys(vectors: DataFrame, tables: int, planes: int) -> DataFrame:
    """Add `keys`, a vector's key in each table, and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(planes)
        for batch in batches:
            widths = batch.column("width").to_numpy()
            keys, sketch = np.zeros((len(widths), tables), np.int32), np.zeros((len(SKETCH), len(widths)), np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                normals = np.random.default_rng(int(width)).standard_normal((width, tables * planes + SKETCH_BITS))
                above = matrix(batch.column("vector").take(pa.array(rows)), width) @ normals > 0
                keys[rows] = above[:, :-SKETCH_BITS].reshape(len(rows), tables, planes) @ weights
                sketch[:, rows] = np.packbits(above[:, -SKETCH_BITS:], axis=1).view(np.int64).T
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, keys.ravel()), *map(pa.array, sketch)],
                [*batch.schema.names, "keys", *SKETCH])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(sign, f"{fields}, keys array<int>, " + ", ".join(f"{name} long" for name in SKETCH))


def candidates(keyed: DataFrame, cosine: float) -> DataFrame:
    """(id, table) of the vectors that meet another with a near sketch in that table."""
    share = math.acos(cosine) / math.pi
    most = math.ceil(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))

    def near_in(cell: pa.Table) -> Links | None:
        own = alike(cell, SKETCH, most).any(axis=1)
        ids = cell["id"].to_numpy()[own]
        return (ids, cell["table"].to_numpy()[own], ids) if len(ids) else None

    met = keyed.select("id", "width", *SKETCH, F.posexplode("keys").alias("table", "key"))
    return count_links(met, ["table", "width", "key"], near_in).select("id", F.col("links").cast("int").alias("table")).distinct()


def links_at(cosine: float) -> Callable[[pa.Table], Links | None]:
    """The links of a cell's vectors that meet here first, at or above `cosine`."""
    def links_in(cell: pa.Table) -> Links | None:
        rows = matrix(cell["vector"].chunk(0), cell["width"][0].as_py())
        linked = (rows @ rows.T >= cosine) & across_blocks(cell)
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return None
        ids, copies, linked = cell["id"].to_numpy()[some], cell["copies"].to_numpy()[some], linked[np.ix_(some, some)]
        keys = cell["keys"].chunk(0).take(pa.array(some)).flatten().to_numpy().reshape(len(some), -1)
        for earlier in range(cell["table"][0].as_py()):
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        links = linked @ copies
        own = links > 0
        return ids[own], links[own], smallest_reached(linked, ids)[own]

    return links_in


def embedding_groups(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept. Reads vec_id and embedding."""
    one_each = stage(vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
                     .withColumns({"once": F.xxhash64("vector"), "again": F.xxhash64(F.lit(1), "vector")}), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = one_each.where(finite & F.exists("vector", lambda x: x != 0))
    distinct = usable.groupBy(*SAME).agg(F.first("vector").alias("vector"), F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    tables, planes = tables_for(one_each.count(), cosine, recall)
    keyed = stage(with_keys(distinct.withColumn("width", F.size("vector")), tables, planes), "keyed_vectors")
    near = stage(candidates(keyed, cosine), "near_vectors")
    placed = keyed.drop(*SKETCH).join(near, "id").withColumn("key", F.get("keys", F.col("table")))
    found = stage(count_links(placed, ["table", "width", "key"], links_at(cosine)), "links")
    groups = connected_components(found.select("id", "reached"))
    of_distinct = (
        keyed.select("id", *SAME, "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(*SAME, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    return one_each.drop("vector").join(of_distinct, SAME, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(read_corpus(spark, tables_dir, "embeddings"))
