"""Layout jobs over sensor readings: clustering on slot id and event time together, and per-file statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import layout as L
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

CLUSTER_COLUMNS = ["slot_id", "event_time"]
CLUSTER_FILES = 16
STUCK_SENSOR = 999999


def clustered_readings(spark: SparkSession, folder: str) -> str:
    """Rewrite the readings into 16 files clustered on slot id and event time; returns the path."""
    out = f"{scratch_dir(spark, 'readings-zorder')}/readings"
    L.cluster_by(read_table(spark, folder, "slot_readings"), out, CLUSTER_COLUMNS, CLUSTER_FILES)
    L.write_file_stats(spark, out, CLUSTER_COLUMNS)
    return out


def layout_zorder(spark: SparkSession, folder: str) -> DataFrame:
    """The readings read back from their clustered rewrite."""
    return spark.read.parquet(clustered_readings(spark, folder))


def layout_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per data file of the readings dataset: rows, and min, max and nulls of slot id and event time."""
    return L.file_stats(spark, table_path(folder, "slot_readings"), CLUSTER_COLUMNS)


def layout_file_stats_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the clustered readings: its statistics, and how many others its slot ids overlap with."""
    stats = spark.read.parquet(f"{clustered_readings(spark, folder)}/_file_stats")
    return L.range_overlaps(stats, "slot_id")


def zorder_filter_count(spark: SparkSession, folder: str, slot_id: int = STUCK_SENSOR) -> DataFrame:
    """Readings of one sensor counted before and after clustering, with time and files read.

    Before: the dataset as given. After: the clustered copy, opening only
    the files whose recorded slot id range contains the sensor.
    """
    given = table_path(folder, "slot_readings")
    schema = spark.read.parquet(given).schema
    before, t_before = L.count_equal(spark, [given], "slot_id", slot_id, schema)
    files_before = len(spark.read.parquet(given).inputFiles())
    clustered = clustered_readings(spark, folder)
    candidates = L.files_that_may_match(spark, clustered, f"{clustered}/_file_stats", "slot_id", slot_id)
    after, t_after = L.count_equal(spark, candidates, "slot_id", slot_id, schema)
    log.info("zorder_filter_count before: %d rows, %.3fs, %d files", before, t_before, files_before)
    log.info("zorder_filter_count after: %d rows, %.3fs, %d of %d files", after, t_after, len(candidates), CLUSTER_FILES)
    metrics = [("before", before, t_before, files_before), ("after", after, t_after, len(candidates))]
    spark.createDataFrame(metrics, "phase STRING, rows BIGINT, seconds DOUBLE, files_read INT").write.mode("overwrite").parquet(
        f"{clustered}/_filter_metrics"
    )
    return spark.createDataFrame([(p, n) for p, n, _, _ in metrics], "phase STRING, rows BIGINT")


LAYOUT_ZORDER_SQL = "SELECT * FROM slot_readings"

ZORDER_FILTER_COUNT_SQL = """
SELECT p.phase, (SELECT count(*) FROM slot_readings WHERE slot_id = 999999) AS rows
FROM (VALUES ('before'), ('after')) p(phase)
"""

LAYOUT_FILE_STATS_SQL = """
SELECT 'slot_readings.parquet' AS file_name, count(*) AS rows, min(slot_id) AS slot_id_min, max(slot_id) AS slot_id_max,
       count(*) FILTER (WHERE slot_id IS NULL) AS slot_id_nulls, min(event_time) AS event_time_min,
       max(event_time) AS event_time_max, count(*) FILTER (WHERE event_time IS NULL) AS event_time_nulls
FROM slot_readings
"""
