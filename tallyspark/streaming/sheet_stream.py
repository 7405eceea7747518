"""Continuous ingest of landed sheet files with Structured Streaming.

Landed sheet lines (files with the `sheet_rows` schema) are read as a file
stream. Lines are cleaned (a line needs an invoice, a total and a date naming a
real day; the date keeps no time), deduplicated across the whole stream, and
appended. Lines failing cleaning are set aside in a rejects table, copies of one
row of a file once.

Deduplication is keyed state of the stream: two hashes for each line seen, kept
on the executors' disks and saved with the checkpoint. A batch looks up its own
lines and reads no earlier ones, however old the months it has lines for.

A batch takes files up to a number of bytes, so that many small files don't make
many batches. The state has one part for each core of the cluster at the first
start, since every part is opened and saved in every batch.

Exactly-once across restarts: the checkpoint records which files each batch read
and the state before it, and every write of batch N goes to a `batch_id=N` folder
with overwrite. A batch replayed after a crash finds the same new lines and
rewrites the same folders, so nothing is lost or doubled. The checkpoint and the
tables of an output folder belong together.

Monthly revenue per branch is the sum of per-batch deltas of the newly appended
lines (one row per month and branch per batch), so a late line corrects its own
month however late it arrives, and readers never meet a table being rewritten.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tallyspark.functions.dates import is_bad_date, parse_sheet_date, year_month
from tallyspark.schemas import SHEET_COLUMNS, SHEET_FIELDS, SHEET_ROWS
from tallyspark.session import path_exists

LINE_COLUMNS = SHEET_COLUMNS
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_BYTES = 256 * 1024 * 1024
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STORED_LINES = StructType(
    [StructField(f.name, DateType() if f.name == "sale_date" else f.dataType) for f in SHEET_FIELDS]
    + [StructField("batch_id", LongType())])
STORED_DELTAS = StructType([
    StructField("year_month", StringType()), StructField("branch_name", StringType()),
    StructField("revenue", DecimalType(22, 2)), StructField("lines", LongType()), StructField("batch_id", LongType())])


def marked_lines(rows: DataFrame) -> DataFrame:
    """Landed lines with `sale_day`, their date without its time, and `reason`, why they are set aside; null for clean lines."""
    reason = (
        F.when(is_bad_date(F.col("sale_date")), "bad_date")
        .when(F.col("sale_date").isNull(), "missing_date")
        .when(F.col("invoice_id").isNull(), "missing_invoice")
        .when(F.col("total_price").isNull(), "missing_total")
    )
    return rows.withColumns({"sale_day": parse_sheet_date(F.col("sale_date")), "reason": reason})


def first_landings(marked: DataFrame) -> DataFrame:
    """Each clean line once, whatever file it comes in; each rejected row of a file once."""
    clean = F.col("reason").isNull()
    own = [F.when(clean, F.col("sale_day").cast("string")).otherwise(F.col(c)) if c == "sale_date" else F.col(c) for c in LINE_COLUMNS]
    place = [F.when(~clean, F.col(c).cast("string")) for c in ("source_file", "sheet_row", "landed_at")]
    values = [*own, *place]
    # Hashes skip nulls, so where they are is hashed too.
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    hashes = {f"__hash{seed}": F.xxhash64(F.lit(seed), *values, nulls) for seed in (0, 1)}
    return marked.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes)


@dataclass
class SheetStream:
    """Paths of one ingest: landed files in, tables and checkpoint out.

    A batch takes `max_bytes_per_trigger` of files, or a number of files if that is given.
    """

    spark: SparkSession
    landing_dir: str
    output_dir: str
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = BATCH_BYTES

    @property
    def lines_path(self) -> str:
        return os.path.join(self.output_dir, "lines")

    @property
    def rejects_path(self) -> str:
        return os.path.join(self.output_dir, "rejects")

    @property
    def deltas_path(self) -> str:
        return os.path.join(self.output_dir, "monthly_deltas")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.output_dir, "_checkpoint")

    # -- reading ---------------------------------------------------------

    def _table(self, path: str, schema: StructType) -> DataFrame:
        """A table of batch folders as it is now; empty before the first batch and after batches without rows."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def lines(self) -> DataFrame:
        """The clean lines table as it is now."""
        return self._table(self.lines_path, STORED_LINES).select(*LINE_COLUMNS)

    def monthly_revenue(self) -> DataFrame:
        """Revenue and lines per (year_month, branch_name), from every batch's delta."""
        return self._table(self.deltas_path, STORED_DELTAS).groupBy("year_month", "branch_name").agg(
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("lines").cast("long").alias("lines")
        )

    # -- one micro-batch -------------------------------------------------

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the new lines, the rejected ones and the revenue that a batch adds."""
        batch = batch.persist()
        batch.where("reason IS NOT NULL").select(*SHEET_ROWS.fieldNames(), "reason").write.mode("overwrite").parquet(
            os.path.join(self.rejects_path, f"batch_id={batch_id}"))
        target = os.path.join(self.lines_path, f"batch_id={batch_id}")
        batch.where("reason IS NULL").select(
            *[F.col("sale_day").alias(c) if c == "sale_date" else F.col(c) for c in LINE_COLUMNS]
        ).sortWithinPartitions("sale_date").write.mode("overwrite").parquet(target)
        batch.unpersist()
        delta = self._table(target, STORED_LINES).groupBy(year_month(F.col("sale_date")).alias("year_month"), "branch_name").agg(
            F.sum("total_price").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
        delta.write.mode("overwrite").parquet(os.path.join(self.deltas_path, f"batch_id={batch_id}"))

    # -- running -----------------------------------------------------------

    def start(self, available_now: bool = True, processing_time: str | None = None):
        """Start the stream; unless the session names a state store, one on disk, which holds more keys than memory does."""
        if self.spark.conf.get(STATE_STORE, None) is None:
            self.spark.conf.set(STATE_STORE, DISK_STATE)
        if self.spark.conf.get(COUNT_STATE, None) is None:
            # To keep count of its keys, the store would look up every new one once more.
            self.spark.conf.set(COUNT_STATE, "false")
        reader = self.spark.readStream.schema(SHEET_ROWS)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        new = first_landings(marked_lines(reader.parquet(self.landing_dir)))
        writer = new.writeStream.foreachBatch(self.write_batch).option(
            "checkpointLocation", self.checkpoint_path
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        # The stream takes its settings from the session when it starts; later starts keep the parts of the first.
        partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
        self.spark.conf.set(SHUFFLE_PARTITIONS, min(int(partitions), self.spark.sparkContext.defaultParallelism))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, partitions)

    def run_to_end(self) -> None:
        """Process every landed file available now, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
