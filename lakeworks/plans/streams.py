"""Streaming jobs over sensor readings.

Each job reads the readings as a file stream with the declared schema,
processes everything available in micro-batches with a checkpoint, and
returns the result table read back from Parquet. The library functions
taking a streaming DataFrame work on any file layout (one file or many
arriving over time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.parsing import strict_date
from lakeworks.functions.timeparts import utc_date
from lakeworks.operators import occupancy as batch_occupancy
from lakeworks.session import scratch_dir
from lakeworks.streaming import occupancy as S
from lakeworks.streaming import runner
from lakeworks.streaming.sources import SLOT_READINGS_SCHEMA, readings_stream
from lakeworks.streaming.tables import KeptTable

# Progress updates kept per query: all that a query can make, one small record per micro-batch.
PROGRESS_RETENTION = 2**31 - 1
# Files per micro-batch for raw ingest: bounds each batch's work and the
# amount redone after a restart, without one batch per file on large tables.
FILES_PER_TRIGGER = 1000


# Library jobs over a streaming DataFrame -------------------------------------------


def ingest_readings(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land raw readings as Parquet partitioned by UTC event date; restartable.

    The file sink with a checkpoint writes each micro-batch exactly once, so
    stopping and restarting neither loses nor repeats rows.
    """
    rows = stream.withColumn("event_date", utc_date("event_time"))
    runner.run_available(rows, "ReadingsIngest", checkpoint, "append", table, partition_by=["event_date"])
    landed = T.StructType([*SLOT_READINGS_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(landed).parquet(table)


def complete_table(spark: SparkSession, result: DataFrame, name: str, table: str, checkpoint: str) -> DataFrame:
    """Keep ``table`` equal to the whole aggregate ``result``; returns it read back."""
    kept = KeptTable(spark, table)
    runner.run_available(result, name, checkpoint, "complete", kept.replace)
    return kept.read()


def signups_by_month(spark: SparkSession, exports: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep a table of sign-ups per country and month from a stream of subscriber exports.

    A subscription date that isn't a real ``yyyy-MM-dd`` date (white space
    around it aside) counts under a null month. Each micro-batch passes on only
    the counts that changed, and these replace the earlier ones in the table. A
    restart goes on from the saved progress.
    """
    month = F.trunc(strict_date("subscription_date", trim=True), "month").alias("month")
    signups = exports.groupBy("country", month).agg(F.count(F.lit(1)).alias("signups"))
    kept = KeptTable(spark, table, keys=["country", "month"])
    runner.run_available(signups, "SubscriberSignups", checkpoint, "update", kept.merge)
    return kept.read()


def micro_batch_analytics(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per micro-batch, on that batch alone: zone congestion, rolling occupancy, terminal alerts.

    No state is kept between batches. Each batch is dealt to all tasks by
    reading id, since it may come as a single file, and persisted once. The
    three analyses are written to their own tables, tagged with the batch id.
    Each batch overwrites only its own ``batch=<id>`` folder, so a batch that
    is run again after a failure replaces its output instead of adding to it.
    Returns the zone congestion table.
    """

    def analyse(batch: DataFrame, batch_id: int) -> None:
        batch = batch.repartition(batch_occupancy.tasks_for(batch), "reading_id").persist()
        try:
            daily = batch_occupancy.with_occupancy_columns(batch_occupancy.distinct_readings(batch))
            results = {
                "zone_congestion": batch_occupancy.congested_zones(daily, 0.8),
                "terminal_alerts": batch_occupancy.terminal_alerts(daily, 0.85),
                "rolling_occupancy": batch_occupancy.rolling_occupancy(batch, 5),
            }
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            for name, found in results.items():
                found.select(tag, "*").write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    runner.run_available(stream, "MicroBatchAnalytics", checkpoint, "append", analyse)
    return spark.read.parquet(f"{out}/zone_congestion").drop("batch")


def late_drop(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, size: str = "10 seconds", delay: str = "10 seconds") -> tuple[DataFrame, int]:
    """Window counts under a watermark, in append mode, and the number of rows dropped as late."""
    q = runner.run_available(
        S.late_window_counts(stream, size, delay), "LateDrop", checkpoint, "append", table,
        progress_retention=PROGRESS_RETENTION,
    )
    return spark.read.parquet(table), runner.dropped_by_watermark(q)


# Jobs over the readings table -----------------------------------------------------


def readings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings into a landing table by event date, then restart: nothing is repeated."""
    out = scratch_dir(spark, "readings-ingest")
    ingest_readings(spark, readings_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER), f"{out}/landing", f"{out}/checkpoint")
    return ingest_readings(spark, readings_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER), f"{out}/landing", f"{out}/checkpoint")


def stream_zone_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal, zone and minute: share of occupied readings, kept above 0.5."""
    out = scratch_dir(spark, "stream-congestion")
    result = S.windowed_congestion(readings_stream(spark, folder), "1 minute", 0.5)
    return complete_table(spark, result, "ZoneCongestion", f"{out}/table", f"{out}/checkpoint")


def stream_sliding_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal, 15-second windows every 5 seconds: mean occupancy and an alert flag."""
    out = scratch_dir(spark, "stream-sliding")
    result = S.sliding_occupancy(readings_stream(spark, folder), "15 seconds", "5 seconds", 0.85)
    return complete_table(spark, result, "TerminalOccupancy", f"{out}/table", f"{out}/checkpoint")


def stream_watermarked_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """30-second window counts per terminal and zone, each emitted once when final."""
    out = scratch_dir(spark, "stream-watermarked")
    result = S.finalized_occupancy(readings_stream(spark, folder), "30 seconds", "10 seconds")
    runner.run_available(result, "WatermarkedOccupancy", f"{out}/checkpoint", "append", f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def stream_window_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per 10-second window in a complete-mode table; a restart changes nothing."""
    out = scratch_dir(spark, "stream-window-counts")
    for _ in range(2):
        table = complete_table(spark, S.window_counts(readings_stream(spark, folder), "10 seconds"), "WindowCounts", f"{out}/table", f"{out}/checkpoint")
    return table


def stream_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed reading stamped with the time its micro-batch ran."""
    out = scratch_dir(spark, "stream-processing-time")
    stamped = readings_stream(spark, folder).withColumn("processing_time", F.current_timestamp())
    runner.run_available(stamped, "ProcessingTime", f"{out}/checkpoint", "append", f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Batch id and input rows of each micro-batch that read data."""
    out = scratch_dir(spark, "stream-progress")
    q = runner.run_available(
        readings_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER), "Progress", f"{out}/checkpoint", "append", f"{out}/table",
        progress_retention=PROGRESS_RETENTION,
    )
    return spark.createDataFrame(runner.data_batches(q), "batch_id BIGINT, input_rows BIGINT")


def stream_concurrent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Zone congestion and sliding occupancy as two concurrent named queries on a 5-second trigger."""
    out = scratch_dir(spark, "stream-concurrent")
    specs = {
        "ZoneCongestion": S.windowed_congestion(readings_stream(spark, folder), "1 minute", 0.5),
        "TerminalOccupancy": S.sliding_occupancy(readings_stream(spark, folder), "15 seconds", "5 seconds", 0.85),
    }
    tables = {name: KeptTable(spark, f"{out}/{name}/table") for name in specs}
    queries = [
        runner.start(
            df, name, f"{out}/{name}/checkpoint", "complete", tables[name].replace,
            trigger={"processingTime": "5 seconds"},
        )
        for name, df in specs.items()
    ]
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
        for q in queries:
            q.awaitTermination()
    counts = [
        tables[name].read().agg(F.count(F.lit(1)).alias("result_rows")).select(F.lit(name).alias("query_name"), "result_rows")
        for name in specs
    ]
    return counts[0].unionByName(counts[1])


# Equivalent SQL (the whole table in one pass, as a batch) --------------------------

_DISTINCT = """
  SELECT DISTINCT ON (reading_id) *, coalesce(lower(trim(status)) = 'occupied', false) AS occ, epoch_us(event_time) AS us
  FROM slot_readings WHERE event_time IS NOT NULL
"""


def _window_start(size_us: int, offset_us: int = 0) -> str:
    return f"make_timestamp(((us - {offset_us}) - (((us - {offset_us}) % {size_us}) + {size_us}) % {size_us} + {offset_us}))"


STREAM_ZONE_CONGESTION_SQL = f"""
WITH r AS ({_DISTINCT}), w AS (SELECT *, {_window_start(60_000_000)} AS ws FROM r)
SELECT terminal, zone, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (WHERE occ) AS occupied_count, count(*) AS total_slots,
       (count(*) FILTER (WHERE occ)) / count(*) AS occupancy_rate
FROM w GROUP BY terminal, zone, ws HAVING (count(*) FILTER (WHERE occ)) / count(*) > 0.5
"""

STREAM_SLIDING_OCCUPANCY_SQL = f"""
WITH r AS ({_DISTINCT}),
w AS (SELECT *, make_timestamp(us - ((us % 5000000) + 5000000) % 5000000 - k * 5000000) AS ws
      FROM r, (VALUES (0), (1), (2)) t(k))
SELECT terminal, ws AS window_start, ws + INTERVAL 15 SECOND AS window_end,
       avg(CASE WHEN occ THEN 1.0 ELSE 0.0 END) AS avg_occupancy,
       avg(CASE WHEN occ THEN 1.0 ELSE 0.0 END) > 0.85 AS high_occupancy_alert
FROM w GROUP BY terminal, ws
"""

STREAM_WATERMARKED_OCCUPANCY_SQL = f"""
WITH r AS ({_DISTINCT}), w AS (SELECT *, {_window_start(30_000_000)} AS ws FROM r)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, terminal, zone, count(*) AS count,
       count(*) FILTER (WHERE occ) AS occupied, coalesce(list_sort(list(status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
FROM w GROUP BY ws, terminal, zone
HAVING ws + INTERVAL 30 SECOND <= (SELECT max(event_time) FROM slot_readings) - INTERVAL 10 SECOND
"""

STREAM_WINDOW_COUNTS_SQL = f"""
WITH r AS ({_DISTINCT}), w AS (SELECT *, {_window_start(10_000_000)} AS ws FROM r)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, count(*) AS count FROM w GROUP BY ws
"""

READINGS_INGEST_SQL = "SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM slot_readings"

STREAM_CONCURRENT_SQL = f"""
SELECT 'ZoneCongestion' AS query_name, (SELECT count(*) FROM ({STREAM_ZONE_CONGESTION_SQL})) AS result_rows
UNION ALL SELECT 'TerminalOccupancy', (SELECT count(*) FROM ({STREAM_SLIDING_OCCUPANCY_SQL}))
"""

STREAM_PROGRESS_SQL = "SELECT 0 AS batch_id, count(*) AS input_rows FROM slot_readings"
