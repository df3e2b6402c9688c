"""Parking jobs over sensor readings, stays and tariffs.

Readings come from ``slot_readings``; stays from ``parking_stays``; rates from
``zone_tariffs``. Layout jobs write their datasets under a fresh folder of the
shared checkpoint location.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.readings import label_lateness, to_readings
from lakeworks.operators import fees, occupancy, timeline
from lakeworks.operators.measure import median_seconds
from lakeworks.operators.relational import join_count_by_strategy
from lakeworks.session import scratch_dir
from lakeworks.sources import files
from lakeworks.sources.tables import read_table, table_path


log = logging.getLogger(__name__)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "slot_readings")


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.with_occupancy_columns(occupancy.distinct_readings(_readings(spark, folder)))


def zone_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal and zone pairs per UTC day with occupancy above 0.8."""
    return occupancy.congested_zones(_daily(spark, folder), 0.8)


def terminal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals per UTC day with occupancy above 0.85."""
    return occupancy.terminal_alerts(_daily(spark, folder), 0.85)


def rolling_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, mean occupancy of its terminal and zone over the previous five seconds."""
    return occupancy.rolling_occupancy(_readings(spark, folder), seconds=5)


def readings_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings with a normalised status and an occupied flag."""
    return to_readings(_readings(spark, folder))


def stream_lateness_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading late, on-time or current by its arrival delay."""
    labelled = label_lateness(_readings(spark, folder))
    return labelled.select("reading_id", "event_time", "arrival_time", "delay_seconds", "lateness")


def _stays_and_tariffs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "parking_stays"), read_table(spark, folder, "zone_tariffs")


def price_with_quarantine(spark: SparkSession, stays: DataFrame, tariffs: DataFrame, quarantine: str) -> DataFrame:
    """Price distinct stays; stays that end before they start are written to ``quarantine``."""
    valid, rejected = fees.split_stays(stays)
    rejected.write.mode("overwrite").parquet(quarantine)
    priced = fees.price_stays(valid, tariffs)
    return priced.select("stay_id", "vehicle_id", "zone_id", "entry_time", "exit_time", "hours", "fee")


def parking_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Price each distinct stay; stays ending before they start go to a quarantine table."""
    stays, tariffs = _stays_and_tariffs(spark, folder)
    quarantine = f"{scratch_dir(spark, 'stays-quarantine')}/rejected_stays"
    log.info("parking_fees: rejected stays written to %s", quarantine)
    return price_with_quarantine(spark, stays, tariffs, quarantine)


def top_zones_by_fees(spark: SparkSession, folder: str) -> DataFrame:
    """The five tariff zones with the highest total stay fees."""
    stays, tariffs = _stays_and_tariffs(spark, folder)
    valid, _ = fees.split_stays(stays)
    return fees.top_zones(fees.price_stays(valid, tariffs), 5)


def broadcast_join_count(spark: SparkSession, folder: str, runs: int = 5) -> DataFrame:
    """Stays joined to tariffs on zone id, counted with the default plan and with a broadcast.

    Each variant's run time (median of ``runs`` after a warm-up) is recorded
    in a timings table beside the result.
    """
    stays, tariffs = _stays_and_tariffs(spark, folder)
    counts = join_count_by_strategy(stays.select("zone_id"), tariffs.select("zone_id"), "zone_id", fees.MAX_TARIFF_ROWS)
    timings = []
    for strategy in ("default", "broadcast"):
        variant = counts.filter(F.col("strategy") == strategy)
        rows, seconds = median_seconds(lambda v=variant: v.collect(), warmups=1, runs=runs)
        timings.append((strategy, rows[0].matched_rows, seconds))
    _record(spark, "join-timings", timings, "strategy STRING, matched_rows BIGINT, median_seconds DOUBLE")
    return spark.createDataFrame([(s, n) for s, n, _ in timings], "strategy STRING, matched_rows BIGINT")


def _record(spark: SparkSession, job: str, rows: list[tuple], schema: str) -> str:
    """Write a small table of measurements under a fresh scratch folder; returns its path."""
    path = f"{scratch_dir(spark, job)}/measurements"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    log.info("%s: %s", job, rows)
    return path


def partition_filter_count(spark: SparkSession, folder: str, terminal: str = "T2") -> DataFrame:
    """Count one terminal's readings from a flat and a terminal-partitioned copy."""
    out = scratch_dir(spark, "partition-filter")
    readings = _readings(spark, folder)
    flat, parted = f"{out}/flat", f"{out}/by_terminal"
    files.write_parquet(readings, flat)
    files.write_parquet(readings, parted, partition_by=["terminal"])
    measured = []
    for name, path in (("flat", flat), ("partitioned", parted)):
        query = spark.read.parquet(path).filter(F.col("terminal") == terminal)
        n, seconds = median_seconds(query.count, warmups=1, runs=3)
        measured.append((name, n, seconds))
    _record(spark, "partition-filter-timings", measured, "layout STRING, rows BIGINT, median_seconds DOUBLE")
    return spark.createDataFrame([(name, n) for name, n, _ in measured], "layout STRING, rows BIGINT")


def readings_table_name(folder: str) -> str:
    """A catalog name for a readings location, distinct per location."""
    return "slot_readings_" + hashlib.sha1(table_path(folder, "slot_readings").encode()).hexdigest()[:10]


def sql_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the readings location as a SQL table and count readings per terminal in SQL."""
    name = readings_table_name(folder)
    files.register_table(spark, name, table_path(folder, "slot_readings"))
    return spark.sql(f"SELECT terminal, count(*) AS readings FROM {name} GROUP BY terminal")


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose known status never changes over at least 20 readings (maintenance report)."""
    return occupancy.stuck_sensors(_readings(spark, folder), min_readings=20)


def lateness_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal, how many readings arrived late, on time or current, and the late share."""
    return occupancy.lateness_by_terminal(label_lateness(_readings(spark, folder)))


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and UTC hour: readings, occupied readings and occupancy."""
    return occupancy.hourly_occupancy(_readings(spark, folder))


def stay_fee_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone, paid amounts of priced stays against their tariff fees."""
    stays, tariffs = _stays_and_tariffs(spark, folder)
    valid, _ = fees.split_stays(stays)
    priced = fees.price_stays(valid, tariffs)
    return fees.fee_reconciliation(priced)


def slot_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal, zone and UTC date: the share of time that slots were occupied, not of readings."""
    return timeline.slot_utilisation(_readings(spark, folder))


def zone_peak_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and UTC date: the most vehicles parked at once and when that was first reached."""
    stays = read_table(spark, folder, "parking_stays").select("stay_id", "zone_id", "entry_time", "exit_time").dropDuplicates(["stay_id"])
    peaks = timeline.peak_presence(stays, ["zone_id"], "entry_time", "exit_time")
    return peaks.withColumnRenamed("peak", "peak_stays")


# Equivalent SQL ------------------------------------------------------------------

_DAY = 86_400_000_000

SLOT_UTILISATION_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (terminal, zone, slot_id, event_time) terminal, zone, slot_id, epoch_us(event_time) AS us, lower(trim(status)) = 'occupied' AS occ
  FROM slot_readings WHERE slot_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(status)) IN ('occupied', 'available')
  ORDER BY terminal, zone, slot_id, event_time, reading_id DESC),
p AS (SELECT *, lead(us) OVER (PARTITION BY terminal, zone, slot_id ORDER BY us) AS next FROM r),
d AS (SELECT *, unnest(range(us // {_DAY}, (next - 1) // {_DAY} + 1)) AS day FROM p WHERE next IS NOT NULL),
t AS (SELECT terminal, zone, occ, day, least(next, (day + 1) * {_DAY}) - greatest(us, day * {_DAY}) AS us FROM d)
SELECT terminal, zone, DATE '1970-01-01' + CAST(day AS INTEGER) AS date, sum(us) / 3.6e9 AS known_hours,
       coalesce(sum(us) FILTER (WHERE occ), 0) / 3.6e9 AS occupied_hours, coalesce(sum(us) FILTER (WHERE occ), 0) / sum(us) AS utilisation
FROM t GROUP BY terminal, zone, day
"""

# The greatest number is first reached when a stay begins or at midnight.
ZONE_PEAK_STAYS_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (stay_id) zone_id, epoch_us(entry_time) AS a, epoch_us(exit_time) AS b FROM parking_stays WHERE exit_time > entry_time),
c AS (SELECT zone_id, a AS us FROM s UNION SELECT zone_id, unnest(range((a // {_DAY} + 1) * {_DAY}, b, {_DAY})) FROM s),
n AS (SELECT c.zone_id, c.us, count(*) AS stays FROM c JOIN s ON s.zone_id = c.zone_id AND s.a <= c.us AND c.us < s.b GROUP BY ALL)
SELECT DISTINCT ON (zone_id, us // {_DAY}) zone_id, DATE '1970-01-01' + CAST(us // {_DAY} AS INTEGER) AS date,
       stays AS peak_stays, make_timestamp(us) AS peak_at
FROM n ORDER BY zone_id, us // {_DAY}, stays DESC, us
"""

_DISTINCT_READINGS = """
  SELECT DISTINCT ON (reading_id) *, lower(trim(status)) = 'occupied' AS occ,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM slot_readings WHERE event_time IS NOT NULL
"""

ZONE_CONGESTION_SQL = f"""
SELECT terminal, zone, event_date, count(slot_id) AS total_slots,
       count(*) FILTER (WHERE occ) AS occupied_slots,
       CASE WHEN count(slot_id) = 0 THEN NULL ELSE (count(*) FILTER (WHERE occ)) / count(slot_id) END AS occupancy_rate
FROM ({_DISTINCT_READINGS}) GROUP BY terminal, zone, event_date
HAVING (count(*) FILTER (WHERE occ)) / nullif(count(slot_id), 0) > 0.8
"""

TERMINAL_ALERTS_SQL = f"""
SELECT terminal, event_date, (count(*) FILTER (WHERE occ)) / nullif(count(slot_id), 0) AS occupancy_rate
FROM ({_DISTINCT_READINGS}) GROUP BY terminal, event_date
HAVING (count(*) FILTER (WHERE occ)) / nullif(count(slot_id), 0) > 0.85
"""

ROLLING_OCCUPANCY_SQL = f"""
WITH r AS ({_DISTINCT_READINGS})
SELECT reading_id, terminal, zone, event_time,
       avg(CASE WHEN occ THEN 1.0 ELSE 0.0 END) OVER (
         PARTITION BY terminal, zone ORDER BY epoch_us(event_time)
         RANGE BETWEEN 5000000 PRECEDING AND CURRENT ROW) AS rolling_occupancy
FROM r
"""

READINGS_NORMALIZE_SQL = """
SELECT reading_id, terminal, zone, slot_id,
       CASE lower(trim(status)) WHEN 'occupied' THEN 'Occupied' WHEN 'available' THEN 'Available' END AS status,
       coalesce(lower(trim(status)) = 'occupied', false) AS occupied, event_time
FROM slot_readings
"""

LATENESS_LABEL_SQL = """
SELECT reading_id, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds,
       CASE WHEN event_time IS NULL THEN NULL
            WHEN (epoch_us(arrival_time) - epoch_us(event_time)) > 10000000 THEN 'late'
            WHEN (epoch_us(arrival_time) - epoch_us(event_time)) > 3000000 THEN 'on-time'
            ELSE 'current' END AS lateness
FROM slot_readings
"""

_PRICED = """
  SELECT s.*, (epoch_us(s.exit_time) - epoch_us(s.entry_time)) / 3600000000.0 AS hours,
         CAST(t.rate AS BIGINT) * (epoch_us(s.exit_time) - epoch_us(s.entry_time)) AS n
  FROM (SELECT DISTINCT ON (stay_id) * FROM parking_stays) s LEFT JOIN zone_tariffs t ON t.zone_id = s.zone_id
  WHERE s.exit_time IS NULL OR s.exit_time >= s.entry_time
"""

_FEE = """CAST((n // 36000000 + CASE WHEN 2 * (n % 36000000) > 36000000 THEN 1
                                     WHEN 2 * (n % 36000000) = 36000000 THEN (n // 36000000) % 2 ELSE 0 END) / 100.0
              AS DECIMAL(18,2))"""

PARKING_FEES_SQL = f"""
SELECT stay_id, vehicle_id, zone_id, entry_time, exit_time, hours, {_FEE} AS fee FROM ({_PRICED})
"""

TOP_ZONES_SQL = f"""
WITH f AS (SELECT zone_id, {_FEE} AS fee FROM ({_PRICED})),
z AS (SELECT zone_id, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fee, count(fee) AS stays FROM f GROUP BY zone_id HAVING count(fee) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_fee DESC, zone_id) AS INTEGER) AS rank, zone_id, total_fee, stays
FROM z ORDER BY total_fee DESC, zone_id LIMIT 5
"""

BROADCAST_JOIN_COUNT_SQL = """
SELECT s.strategy, (SELECT count(*) FROM parking_stays p JOIN zone_tariffs t ON p.zone_id = t.zone_id) AS matched_rows
FROM (VALUES ('default'), ('broadcast')) s(strategy)
"""

PARTITION_FILTER_COUNT_SQL = """
SELECT l.layout, (SELECT count(*) FROM slot_readings WHERE terminal = 'T2') AS rows
FROM (VALUES ('flat'), ('partitioned')) l(layout)
"""

SQL_TABLE_QUERY_SQL = "SELECT terminal, count(*) AS readings FROM slot_readings GROUP BY terminal"

STUCK_SENSORS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) *,
             CASE lower(trim(status)) WHEN 'occupied' THEN 'Occupied' WHEN 'available' THEN 'Available' END AS s
           FROM slot_readings WHERE slot_id IS NOT NULL)
SELECT terminal, zone, slot_id, count(*) AS readings, min(s) AS status
FROM r GROUP BY terminal, zone, slot_id
HAVING count(s) >= 20 AND min(s) = max(s)
"""

LATENESS_BY_TERMINAL_SQL = f"""
WITH l AS (SELECT DISTINCT ON (reading_id) * FROM ({LATENESS_LABEL_SQL}) x JOIN slot_readings USING (reading_id)
           WHERE lateness IS NOT NULL)
SELECT terminal, count(*) AS readings, count(*) FILTER (WHERE lateness = 'late') AS late,
       count(*) FILTER (WHERE lateness = 'on-time') AS on_time, count(*) FILTER (WHERE lateness = 'current') AS current,
       (count(*) FILTER (WHERE lateness = 'late')) / count(*) AS late_share
FROM l GROUP BY terminal
"""

STAY_FEE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT zone_id, paid_amount, {_FEE} AS fee FROM ({_PRICED}))
SELECT zone_id, count(*) AS priced_stays, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fee,
       CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid, CAST(sum(paid_amount) - sum(fee) AS DECIMAL(28,2)) AS paid_minus_fee
FROM f WHERE fee IS NOT NULL AND paid_amount IS NOT NULL GROUP BY zone_id
"""

HOURLY_OCCUPANCY_SQL = f"""
SELECT terminal, make_timestamp(us - us % 3600000000) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE occ) AS occupied, (count(*) FILTER (WHERE occ)) / count(*) AS occupancy_rate
FROM (SELECT *, epoch_us(event_time) AS us FROM ({_DISTINCT_READINGS})) GROUP BY terminal, hour_start
"""
