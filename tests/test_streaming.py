"""Structured Streaming jobs on small files written by the tests (readings made up)."""

from __future__ import annotations

import datetime as dt
import os

from lakeworks.plans import streams
from lakeworks.streaming import occupancy as S
from lakeworks.streaming.sources import SLOT_READINGS_SCHEMA, file_stream
from tests.oracle import spark_rows

EPOCH = dt.datetime(1970, 1, 1)


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, modification times in batch order."""
    rid = 0
    for i, batch in enumerate(batches):
        rows = []
        for seconds, status in batch:
            event = EPOCH + dt.timedelta(seconds=seconds)
            rows.append((rid, "T1", "P1", 1, status, event, event + dt.timedelta(seconds=1)))
            rid += 1
        out = os.path.join(folder, f"b{i}")
        spark.createDataFrame(rows, SLOT_READINGS_SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _stream(spark, folder):
    return file_stream(spark, folder, SLOT_READINGS_SCHEMA, options={"recursiveFileLookup": "true"}, glob="*.parquet", max_files_per_trigger=1)


def test_late_rows_count_while_window_open(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(spark, src, [[(1, "Occupied"), (1000, "Occupied")], [(2, "Occupied")], [(3, "Occupied"), (965, "Occupied")], [(5000, "Occupied")]])
    table, dropped = streams.late_drop(spark, _stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ckpt"), size="60 seconds", delay="20 seconds")
    got = sorted((int((r.window_start - EPOCH).total_seconds()), r["count"]) for r in table.collect())
    assert got == [(0, 2), (960, 2)]
    assert dropped == 1


def test_complete_mode_equals_batch(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(spark, src, [[(1, "Occupied"), (2, "Occupied"), (70, "Available")], [(3, "Available"), (61, "Occupied"), (62, "occupied ")]])
    streamed = streams.complete_table(spark, S.windowed_congestion(_stream(spark, src), "1 minute", 0.5), "CongestionTest", str(tmp_path / "t"), str(tmp_path / "c"))
    batch = S.windowed_congestion(spark.read.option("recursiveFileLookup", "true").schema(SLOT_READINGS_SCHEMA).parquet(src), "1 minute", 0.5)
    assert spark_rows(streamed) == spark_rows(batch)
    assert len(spark_rows(batch)) == 2


def test_ingest_restart_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(spark, src, [[(1, "Occupied")], [(2, "Available")]])
    table, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    first = streams.ingest_readings(spark, _stream(spark, src), table, ckpt).count()
    again = streams.ingest_readings(spark, _stream(spark, src), table, ckpt).count()
    assert first == again == 2


def test_bounded_copy_state_gives_same_counts(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(spark, src, [[(1, "Occupied"), (12, "Occupied")], [(13, "Available")]])
    exact = streams.complete_table(spark, S.window_counts(_stream(spark, src), "10 seconds"), "ExactCounts", str(tmp_path / "t1"), str(tmp_path / "c1"))
    bounded = streams.complete_table(
        spark, S.window_counts(_stream(spark, src), "10 seconds", copies_within="1 hour"), "BoundedCounts", str(tmp_path / "t2"), str(tmp_path / "c2")
    )
    assert spark_rows(exact) == spark_rows(bounded)
    assert [r[-1] for r in spark_rows(exact)] == [1, 2]


def test_table_stored_as_a_folder_streams_too(spark, tmp_path):
    from lakeworks.plans import streams as plans_streams

    folder = str(tmp_path / "tables")
    rows = [(i, "T1", "P1", 1, "Occupied", EPOCH + dt.timedelta(seconds=1000 + i), EPOCH + dt.timedelta(seconds=1001 + i)) for i in range(10)]
    spark.createDataFrame(rows, SLOT_READINGS_SCHEMA).repartition(3).write.parquet(f"{folder}/slot_readings.parquet")
    out = plans_streams.stream_window_counts_table(spark, folder)
    assert sum(r["count"] for r in out.collect()) == 10


def test_a_micro_batch_from_one_file_is_dealt_to_all_tasks(spark, tmp_path, monkeypatch):
    src, partitions = str(tmp_path / "in"), []
    _write_batches(spark, src, [[(i, "Occupied") for i in range(50)]])
    rolling = streams.batch_occupancy.rolling_occupancy

    def noted(batch, seconds):
        partitions.append(batch.rdd.getNumPartitions())
        return rolling(batch, seconds)

    monkeypatch.setattr(streams.batch_occupancy, "rolling_occupancy", noted)
    congested = streams.micro_batch_analytics(spark, _stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert [(r.batch_id, r.total_slots) for r in congested.collect()] == [(0, 50)]
    assert partitions == [spark.sparkContext.defaultParallelism]
