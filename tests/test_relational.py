"""Relational helpers, file options and the console sink on made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeworks.operators.relational import duplicate_keys, latest_per_key, null_safe_differs
from lakeworks.sources import files
from lakeworks.streaming import runner
from lakeworks.streaming.sources import SLOT_READINGS_SCHEMA, file_stream


def test_latest_per_key_breaks_ties_deterministically(spark):
    rows = [(1, 2, "b"), (1, 2, "a"), (1, 1, "z"), (2, 5, None), (2, 5, "c")]
    df = spark.createDataFrame(rows, "k INT, v INT, s STRING")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect())
    assert got == [(1, 2, "b"), (2, 5, "c")]
    again = sorted(tuple(r) for r in latest_per_key(df.repartition(3), ["k"], ["v"]).collect())
    assert again == got


def test_duplicate_keys_and_null_safe_difference(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "y"), (3, None)], "k INT, s STRING")
    assert [(r.k, r["count"]) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    pairs = spark.createDataFrame([(None, None), (None, "a"), ("a", "a"), ("a", "b")], "x STRING, y STRING")
    got = [r.d for r in pairs.select(null_safe_differs([F.col("x")], [F.col("y")]).alias("d")).collect()]
    assert got == [False, True, False, True]


def test_csv_inference_and_file_count(spark, tmp_path):
    df = spark.createDataFrame([(i, float(i) / 2, f"n{i}") for i in range(50)], "id INT, v DOUBLE, s STRING")
    files.write_csv(df, str(tmp_path / "csv"), files=2)
    assert len([f for f in os.listdir(tmp_path / "csv") if f.endswith(".csv")]) == 2
    inferred = files.read_csv(spark, str(tmp_path / "csv"), infer=True)
    assert dict(inferred.dtypes) == {"id": "int", "v": "double", "s": "string"}
    assert dict(files.read_csv(spark, str(tmp_path / "csv")).dtypes) == {"id": "string", "v": "string", "s": "string"}
    files.write_parquet(df, str(tmp_path / "pq"), files=3)
    assert len([f for f in os.listdir(tmp_path / "pq") if f.endswith(".parquet")]) == 3


def test_console_sink_runs(spark, tmp_path, capsys):
    import datetime as dt

    src = tmp_path / "in"
    ts = dt.datetime(2025, 3, 3)
    spark.createDataFrame([(1, "T1", "P1", 1, "Occupied", ts, ts)], SLOT_READINGS_SCHEMA).write.parquet(str(src))
    stream = file_stream(spark, str(src), SLOT_READINGS_SCHEMA)
    q = runner.start(stream, "ConsoleTest", str(tmp_path / "ckpt"), "append", "console", console_rows=5)
    q.awaitTermination()
    assert q.exception() is None
    assert runner.data_batches(q) == [(0, 1)]


def test_too_large_a_side_is_not_broadcast(spark):
    import pytest

    from lakeworks.operators.relational import join_count_by_strategy

    with pytest.raises(ValueError, match="more than 5 rows"):
        join_count_by_strategy(spark.range(20), spark.range(6), "id", 5)
