"""Occupancy, rolling means, lateness and fees on hand-made readings and stays.

All readings and stays are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from lakeworks.functions.readings import label_lateness, to_readings
from lakeworks.operators import fees, occupancy

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)
READINGS = "reading_id BIGINT, terminal STRING, zone STRING, slot_id BIGINT, status STRING, event_time TIMESTAMP, arrival_time TIMESTAMP"


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_status_normalisation(spark):
    statuses = ["Occupied", " occupied", "OCCUPIED ", "Available ", "available", "Unknown", "Fault", None]
    rows = [(i, "T1", "P1", 1, s, _at(i), _at(i)) for i, s in enumerate(statuses)]
    got = [(r.status, r.occupied) for r in to_readings(spark.createDataFrame(rows, READINGS)).orderBy("reading_id").collect()]
    assert got == [("Occupied", True)] * 3 + [("Available", False)] * 2 + [(None, False)] * 3


def test_threshold_is_strict_and_copies_count_once(spark):
    # Group A: 4 of 5 occupied = 0.8 exactly (dropped); group B: 5 of 5 plus a copy.
    rows = [(i, "T1", "A", i, "Occupied" if i < 4 else "Available", _at(i), _at(i)) for i in range(5)]
    rows += [(10 + i, "T1", "B", i, "Occupied", _at(i), _at(i)) for i in range(5)]
    rows += [(10, "T1", "B", 0, "Occupied", _at(0), _at(0))]
    rows += [(20, "T1", "B", None, "Occupied", _at(1), _at(1)), (21, "T1", "B", 7, "Occupied", None, _at(1))]
    daily = occupancy.with_occupancy_columns(occupancy.distinct_readings(spark.createDataFrame(rows, READINGS)))
    got = [(r.zone, r.total_slots, r.occupied_slots, r.occupancy_rate) for r in occupancy.congested_zones(daily, 0.8).collect()]
    assert got == [("B", 5, 6, 1.2)]
    alerts = occupancy.terminal_alerts(daily, 0.85).collect()
    assert [(r.terminal, r.occupancy_rate) for r in alerts] == [("T1", 10 / 10)]


def _brute_rolling(rows, seconds):
    out = {}
    for rid, term, zone, _, status, ts, _ in rows:
        peers = [r for r in rows if r[1] == term and r[2] == zone and ts - dt.timedelta(seconds=seconds) <= r[5] <= ts]
        occ = [1.0 if (r[4] or "").strip().lower() == "occupied" else 0.0 for r in peers]
        out[rid] = sum(occ) / len(occ)
    return out


def test_rolling_mean_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        ts = _at(rng.choice([rng.uniform(0, 200), 59.999999, 60.0, 55.0, 65.0, 120.0]))
        rows.append((i, rng.choice(["T1", "T2"]), "P1", i, rng.choice(["Occupied", "Available", None]), ts, ts))
    got = {r.reading_id: r.rolling_occupancy for r in occupancy.rolling_occupancy(spark.createDataFrame(rows, READINGS), 5, bucket_seconds=10).collect()}
    want = _brute_rolling(rows, 5)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_lateness_boundaries(spark):
    rows = [(i, "T1", "P1", 1, "Occupied", _at(0), _at(d)) for i, d in enumerate([-1, 3, 3.000001, 10, 10.5])]
    rows.append((9, "T1", "P1", 1, "Occupied", None, _at(0)))
    got = [(r.delay_seconds, r.lateness) for r in label_lateness(spark.createDataFrame(rows, READINGS)).orderBy("reading_id").collect()]
    assert got == [(-1.0, "current"), (3.0, "current"), (3.000001, "on-time"), (10.0, "on-time"), (10.5, "late"), (None, None)]


STAYS = "stay_id STRING, vehicle_id STRING, zone_id STRING, entry_time TIMESTAMP, exit_time TIMESTAMP, paid_amount DECIMAL(18,2)"


def test_fees_round_half_even_and_quarantine(spark):
    tariffs = spark.createDataFrame([("Z001", 50, "a"), ("Z005", 25, "b"), ("Z100", 1, "c")], "zone_id STRING, rate INT, zone_label STRING")
    stays = spark.createDataFrame(
        [
            ("S1", "V", "Z001", _at(0), _at(90 * 60), None),
            ("S2", "V", "Z005", _at(0), _at(20 * 60), None),
            ("S3", "V", "Z100", _at(0), _at(18), None),
            ("S4", "V", "Z100", _at(0), _at(54), None),
            ("S5", "V", "Z001", _at(100), _at(50), None),
            ("S6", "V", "Z001", _at(0), None, None),
            ("S7", "V", " Z001", _at(0), _at(60), None),
            ("S1", "V", "Z001", _at(0), _at(90 * 60), None),
        ],
        STAYS,
    )
    valid, rejected = fees.split_stays(stays)
    assert [r.stay_id for r in rejected.collect()] == ["S5"]
    got = {r.stay_id: (r.hours, r.fee) for r in fees.price_stays(valid, tariffs).collect()}
    assert got["S1"] == (1.5, Decimal("75.00"))
    assert got["S2"][1] == Decimal("8.33")
    assert got["S3"][1] == Decimal("0.00")
    assert got["S4"][1] == Decimal("0.02")
    assert got["S6"] == (None, None)
    assert got["S7"][1] is None
    assert len(got) == 6
    top = fees.top_zones(fees.price_stays(valid, tariffs), 2).collect()
    assert [(r.rank, r.zone_id) for r in top] == [(1, "Z001"), (2, "Z005")]
    assert top[0].stays == 1 and top[0].total_fee == Decimal("75.00")


def test_broadcast_only_after_size_proof(spark):
    from lakeworks.operators.relational import broadcast_if_small

    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(small, 10), "k")
    plan = hinted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert broadcast_if_small(big, 10) is big
    assert hinted.count() == 5 and big.join(F.broadcast(small), "k").count() == 5


def test_quarantine_location_is_the_callers(spark, tmp_path):
    from lakeworks.plans.parking import price_with_quarantine

    tariffs = spark.createDataFrame([("Z001", 50, "a")], "zone_id STRING, rate INT, zone_label STRING")
    stays = spark.createDataFrame([("S1", "V", "Z001", _at(0), _at(60), None), ("S2", "V", "Z001", _at(60), _at(0), None)], STAYS)
    priced = price_with_quarantine(spark, stays, tariffs, str(tmp_path / "rejected"))
    assert [r.stay_id for r in priced.collect()] == ["S1"]
    assert [r.stay_id for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == ["S2"]


def test_more_readings_are_rolled_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(occupancy, "ROWS_PER_TASK", 500, raising=False)
    seconds = F.timestamp_seconds(F.col("id") * 10)
    readings = spark.range(20_000).select(
        F.col("id").alias("reading_id"), F.concat(F.lit("T"), F.col("id") % 3).alias("terminal"), F.concat(F.lit("P"), F.col("id") % 2).alias("zone"),
        F.lit("Occupied").alias("status"), seconds.alias("event_time"),
    )
    tasks = Counter(r.task for r in occupancy.rolling_occupancy(readings).withColumn("task", F.spark_partition_id()).collect())
    assert tasks.total() == 20_000
    assert max(tasks.values()) < 1_500
