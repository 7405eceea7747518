"""All pairs inside groups of any size, compared in tasks of bounded size.

A group with more rows than `CELL_ROWS` is cut into blocks by id. Every two
blocks, and every block with itself, meet in a cell of their own, so each pair
of rows is together in exactly one cell, and no cell holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stage

CELL_ROWS = 2000
# A cell has millions of pairs: of the numbers about them, only those of so many rows are held at a time.
ROWS_AT_ONCE = 512


def some_rows(count: int) -> Iterator[slice]:
    """Slices of a cell's rows, a few at a time."""
    return (slice(start, start + ROWS_AT_ONCE) for start in range(0, count, ROWS_AT_ONCE))


def in_cells(rows: DataFrame, group: list[str], id_col: str, most: int = CELL_ROWS) -> tuple[DataFrame, list[str]]:
    """The rows, repeated for each cell they belong to and sorted by cell, and the columns that name a cell."""
    crowded = stage(
        rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("blocks")).where("blocks > 1"),
        "crowded_groups")
    cell = [*group, "left", "right"]
    return (
        rows.join(crowded, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(id_col), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
        .drop("blocks", "other").repartition(*cell).sortWithinPartitions(*cell)
    ), cell


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows equal in `by`, over batch borders; at most one run is held back."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        keys = np.stack([held[name].to_numpy() for name in by])
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *ends[:-1]], ends, strict=False):
            yield held.slice(start, end - start)
        held = held.slice(ends[-1]) if len(ends) else held
    if held is not None and held.num_rows:
        yield held


def across_blocks(cell: pa.Table) -> np.ndarray:
    """Which pairs of a cell's rows meet in it: all but a row with itself, or those of unlike blocks."""
    if cell["left"][0].as_py() == cell["right"][0].as_py():
        return ~np.eye(cell.num_rows, dtype=bool)
    block = cell["block"].to_numpy()
    return block[:, None] != block[None, :]


def alike(cell: pa.Table, sketch: list[str], most: int) -> np.ndarray:
    """Which pairs that meet in a cell differ in at most `most` bits of their sketches, which are columns of longs."""
    columns = [cell[name].to_numpy().view(np.uint64) for name in sketch]
    close = across_blocks(cell)
    for here in some_rows(cell.num_rows):
        close[here] &= sum(np.bitwise_count(c[here, None] ^ c[None, :]).astype(np.int16) for c in columns) <= most
    return close


def smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches over links, its own included."""
    reached = ids
    while True:
        least = [np.where(linked[here], reached[None, :], np.iinfo(np.int64).max).min(axis=1) for here in some_rows(len(ids))]
        lower = np.minimum(reached, np.concatenate(least))
        if (lower == reached).all():
            return reached
        reached = lower


Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_links(rows: DataFrame, group: list[str], links_in: Callable[[pa.Table], Links | None]) -> DataFrame:
    """(id, links, reached) of each row and cell where `links_in` finds links; `rows` has a long column id."""
    celled, cell = in_cells(rows, group, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, cell):
            found = links_in(table.combine_chunks()) if table.num_rows > 1 else None
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "links", "reached"])

    return celled.mapInArrow(compare, "id long, links long, reached long")
