"""Waves that add nothing, restarts, a crash inside a batch, and what a batch reads."""

from __future__ import annotations

import pytest

from tallyspark.streaming.sheet_stream import SheetStream
from tests.conftest import rows_of
from tests.test_star_store import sheet

REVENUE = [((4, "2025-01"), (4, "Central"), (2, "5"), (2, "1")), ((4, "2025-03"), (4, "Central"), (2, "10"), (2, "1"))]


class CrashingStream(SheetStream):
    """Stops after the tables of a batch are written, before the stream notes the batch as done."""

    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        raise RuntimeError("power cut")


def waves(spark):
    rejects = sheet(spark, "r", ("I9", "n/a", "Zoe", "P1", "9.00"))
    lines = sheet(spark, "a", ("I1", "2025-03-04", "Zoe", "P1", "10.00"), ("I2", "2025-01-31 10:00:00", "Bo", "P1", "5.00"))
    same_day = sheet(spark, "b", ("I2", "2025-01-31", "Bo", "P1", "5.00"))
    return [rejects, lines, lines, same_day, rejects]


def test_waves_of_repeats_and_rejects_across_restarts_and_crashes(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    stream = SheetStream(spark, landing, out)
    assert stream.lines().count() == 0 and stream.monthly_revenue().count() == 0
    for wave in waves(spark):
        wave.write.mode("append").parquet(landing)
        with pytest.raises(Exception, match="power cut"):
            CrashingStream(spark, landing, out).run_to_end()
        SheetStream(spark, landing, out).run_to_end()
    assert sorted(r.invoice_id for r in stream.lines().collect()) == ["I1", "I2"]
    assert rows_of(stream.monthly_revenue()) == REVENUE
    assert [r.reason for r in spark.read.parquet(stream.rejects_path).collect()] == ["bad_date"]


def test_a_batch_reads_no_earlier_lines(spark, tmp_path):
    landing = str(tmp_path / "in")
    stream = SheetStream(spark, landing, str(tmp_path / "out"))
    _, lines, again, _, _ = waves(spark)
    lines.write.mode("append").parquet(landing)
    stream.run_to_end()
    (tmp_path / "out" / "lines").rename(tmp_path / "elsewhere")
    again.union(sheet(spark, "c", ("I3", "2025-03-04", "Zoe", "P1", "10.00"))).write.mode("append").parquet(landing)
    stream.run_to_end()
    assert [r.invoice_id for r in stream.lines().collect()] == ["I3"]


def test_many_small_files_make_one_batch_with_state_for_each_core(spark, tmp_path):
    landing, cores = str(tmp_path / "in"), spark.sparkContext.defaultParallelism
    stream = SheetStream(spark, landing, str(tmp_path / "out"))
    lines = sheet(spark, "a", *[(f"I{i}", "2025-03-04", "Zoe", "P1", "10.00") for i in range(30)])
    lines.repartition(30).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        stream.run_to_end()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stream.lines().count() == 30
    assert [f.name for f in (tmp_path / "out" / "lines").iterdir()] == ["batch_id=0"]
    assert len([f for f in (tmp_path / "out" / "_checkpoint" / "state" / "0").iterdir() if f.name.isdigit()]) == cores


def test_the_state_is_not_counted(spark, tmp_path):
    landing = str(tmp_path / "in")
    sheet(spark, "a", ("I1", "2025-03-04", "Zoe", "P1", "10.00")).write.parquet(landing)
    stream = SheetStream(spark, landing, str(tmp_path / "out"))
    query = stream.start()
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (1, 0)
    assert stream.lines().count() == 1
