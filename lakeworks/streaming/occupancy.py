"""Event-time window aggregates over readings, for stream and batch input alike.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch. Copies
of a reading (same ``reading_id``) count once and readings without an event
time are ignored.

Without a watermark (complete mode) copies are removed with
``dropDuplicates`` on the id, whose state keeps every id: complete-mode
results must stay exact for arbitrarily late rows. With a watermark, copies
are collapsed by a first windowed aggregation keyed by window and id, and a
second aggregation chained on ``window_time`` produces the result. A row is
then dropped only once its window has closed (a de-duplication operator
would drop every row behind the watermark), and the per-reading state of a
window is released when the window closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.readings import is_occupied


def distinct_timed(readings: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Readings with an event time, one per id; for complete-mode results.

    By default the de-duplication state keeps every id, so the result is
    exact however late a copy comes. Copies are exact, so they share their
    arrival time; with ``copies_within`` (e.g. ``"6 hours"``) the state of an
    id is released once arrival time has moved that far past it, which
    bounds the state. Messages whose arrival time is already behind that
    point when they are read are then dropped, so choose a delay longer than
    any replay of old input.
    """
    rows = readings.filter(F.col("event_time").isNotNull())
    if copies_within is None:
        return rows.dropDuplicates(["reading_id"])
    return rows.withWatermark("arrival_time", copies_within).dropDuplicatesWithinWatermark(["reading_id"])


def distinct_in_window(readings: DataFrame, size: str, delay: str, keys: list[str]) -> DataFrame:
    """One row per window, ``keys`` and reading id, under a watermark of ``delay``.

    Output: ``window`` plus ``keys`` and ``status``; emitted when the window
    closes, so a late copy or a late reading still counts while it is open.
    """
    rows = readings.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    return rows.groupBy(F.window("event_time", size).alias("window"), *keys, "reading_id").agg(F.first("status").alias("status"))


def _bounds(col: str = "window") -> list:
    return [F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end")]


def window_counts(readings: DataFrame, size: str = "10 seconds", copies_within: str | None = None) -> DataFrame:
    """Readings per event-time window; no lateness limit."""
    agg = distinct_timed(readings, copies_within).groupBy(F.window("event_time", size)).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(*_bounds(), "count")


def windowed_congestion(readings: DataFrame, size: str = "1 minute", threshold: float = 0.5, copies_within: str | None = None) -> DataFrame:
    """Share of occupied readings per terminal, zone and window, kept above ``threshold``."""
    agg = (
        distinct_timed(readings, copies_within)
        .groupBy("terminal", "zone", F.window("event_time", size))
        .agg(F.count_if(is_occupied("status")).alias("occupied_count"), F.count(F.lit(1)).alias("total_slots"))
    )
    rate = F.col("occupied_count").cast("double") / F.col("total_slots")
    out = agg.select("terminal", "zone", *_bounds(), "occupied_count", "total_slots", rate.alias("occupancy_rate"))
    return out.filter(F.col("occupancy_rate") > threshold)


def sliding_occupancy(
    readings: DataFrame, size: str = "15 seconds", slide: str = "5 seconds", threshold: float = 0.85, copies_within: str | None = None
) -> DataFrame:
    """Mean occupancy per terminal over sliding windows, with an alert flag above ``threshold``."""
    occ = F.when(is_occupied("status"), F.lit(1.0)).otherwise(F.lit(0.0))
    agg = distinct_timed(readings, copies_within).groupBy("terminal", F.window("event_time", size, slide)).agg(F.avg(occ).alias("avg_occupancy"))
    return agg.select("terminal", *_bounds(), "avg_occupancy", (F.col("avg_occupancy") > threshold).alias("high_occupancy_alert"))


def finalized_occupancy(readings: DataFrame, size: str = "30 seconds", delay: str = "10 seconds") -> DataFrame:
    """Per window, terminal and zone: readings, occupied readings and the sorted raw statuses.

    With a watermark of ``delay``, each window is emitted once, when final,
    in append mode; rows arriving after their window closed are dropped.
    """
    per_reading = distinct_in_window(readings, size, delay, ["terminal", "zone"])
    agg = (
        per_reading.groupBy(F.window(F.window_time("window"), size).alias("window"), "terminal", "zone")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(is_occupied("status")).alias("occupied"),
            F.sort_array(F.collect_list("status")).alias("statuses"),
        )
    )
    return agg.select(*_bounds(), "terminal", "zone", "count", "occupied", "statuses")


def late_window_counts(readings: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Readings per window under a watermark: late rows count while their window is open."""
    per_reading = distinct_in_window(readings, size, delay, [])
    agg = per_reading.groupBy(F.window(F.window_time("window"), size).alias("window")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(*_bounds(), "count")
