"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os

from lakeworks import cli


def test_jobs_are_found_and_helpers_are_not():
    names = cli.jobs()
    assert {"star_category_revenue", "zone_congestion", "scd2_history_replay", "stream_progress"} <= set(names)
    assert not {"load_vault", "load_warehouse", "clustered_readings"} & set(names)


def test_runs_a_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["terminal_alerts", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["terminal", "event_date", "occupancy_rate"]
