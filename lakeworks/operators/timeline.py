"""What holds over time: states that last until they change, and how many stays overlap.

Both need each key's events in order, and one key may have a third of them all.
Time is therefore cut into ranges. Events are put in order within a key and a
range, which many tasks can do for the same key; each range leaves one row, and
only these rows are put in order per key, to carry the last state or the count
from one range to the next. Ranges divide a day, so that figures of a UTC date
are sums over its ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.readings import OCCUPIED, normalized_status
from lakeworks.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SLOT = ["terminal", "zone", "slot_id"]


def _range_size(seconds: int) -> int:
    if 86_400 % seconds:
        raise ValueError("a day must be a whole number of ranges")
    return seconds * MICROS_PER_SECOND


def _days_between(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if that is smaller, or null."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def slot_utilisation(readings: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Per terminal, zone and UTC date: hours with a known status, occupied hours and their share.

    A slot keeps the status of a reading until its next one; before the first
    and after the last its status isn't known. Readings without a slot or an
    event time, or with another status than occupied and available, don't
    count; of several at the same time the one with the greatest id does.
    """
    size = _range_size(range_seconds)
    status = normalized_status("status")
    timed = readings.where(F.col("slot_id").isNotNull() & F.col("event_time").isNotNull() & status.isNotNull()).select(
        *SLOT, F.unix_micros("event_time").alias("at"), floor_div(F.unix_micros("event_time"), size).alias("range"),
        F.struct("reading_id", (status == OCCUPIED).alias("occupied")).alias("reading"),
    )
    # One shuffle serves the removal of copies, the order within a range and the sums.
    within = [*SLOT, "range"]
    steps = timed.repartition(*within).groupBy(*within, "at").agg(F.max("reading").alias("reading")).withColumn("occupied", F.col("reading.occupied"))
    lasts = F.lead("at").over(Window.partitionBy(*within).orderBy("at")) - F.col("at")
    ranges = steps.withColumn("lasts", lasts).groupBy(*within).agg(
        F.coalesce(F.sum("lasts"), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.when(F.col("occupied"), F.col("lasts"))), F.lit(0)).alias("taken"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("occupied", "at").alias("occupied"),
    )
    carried = ranges.withColumn("next", F.lead("first").over(Window.partitionBy(*SLOT).orderBy("range")))
    # The last status of a range lasts until the first reading of a later one, split at midnight.
    first_day, last_day = floor_div(F.col("last"), MICROS_PER_DAY), floor_div(F.col("next") - 1, MICROS_PER_DAY)
    own = F.struct(floor_div(F.col("first"), MICROS_PER_DAY).alias("day"), F.col("known"), F.col("taken"))

    def part(day: Column) -> Column:
        length = F.least(F.col("next"), (day + 1) * MICROS_PER_DAY) - F.greatest(F.col("last"), day * MICROS_PER_DAY)
        return F.struct(day.alias("day"), length.alias("known"), F.when(F.col("occupied"), length).otherwise(F.lit(0)).alias("taken"))

    later = F.transform(_days_between(first_day, last_day), part)
    periods = carried.select("terminal", "zone", F.explode(F.concat(F.array(own), later)).alias("p"))
    sums = periods.groupBy("terminal", "zone", "p.day").agg(F.sum("p.known").alias("known"), F.sum("p.taken").alias("taken")).where("known > 0")
    return sums.select(
        "terminal", "zone", F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        (F.col("known") / F.lit(float(MICROS_PER_HOUR))).alias("known_hours"), (F.col("taken") / F.lit(float(MICROS_PER_HOUR))).alias("occupied_hours"),
        (F.col("taken").cast("double") / F.col("known")).alias("utilisation"),
    )


def peak_presence(stays: DataFrame, keys: Sequence[str], start: str, end: str, range_seconds: int = 3600) -> DataFrame:
    """Per key and UTC date with anything present: the greatest number present at once, and when that was first so.

    Rows are present from ``start`` up to but not including ``end``; those that
    end at or before their start, or have no end, are never present. Returns
    the keys, ``date``, ``peak`` and ``peak_at``.
    """
    keys, size = list(keys), _range_size(range_seconds)
    present = stays.where(F.col(end) > F.col(start))
    moves = F.array(F.struct(F.unix_micros(start).alias("at"), F.lit(1).alias("by")), F.struct(F.unix_micros(end).alias("at"), F.lit(-1).alias("by")))
    changes = present.select(*keys, F.explode(moves).alias("move")).groupBy(*keys, "move.at").agg(F.sum("move.by").alias("by"))

    within = Window.partitionBy(*keys, "range").orderBy("at")
    counted = changes.withColumn("range", floor_div(F.col("at"), size)).withColumn("level", F.sum("by").over(within))
    ranges = counted.groupBy(*keys, "range").agg(
        F.sum("by").alias("by"),
        F.max(F.struct("level", (-F.col("at")).alias("sooner"))).alias("top"),
        F.coalesce(F.sum(F.when(F.pmod("at", F.lit(MICROS_PER_DAY)) == 0, F.col("by"))), F.lit(0)).alias("at_midnight"),
    )
    order = Window.partitionBy(*keys).orderBy("range")
    day = floor_div(F.col("range") * size, MICROS_PER_DAY)
    carried = ranges.withColumn("day", day).withColumns({
        "before": F.coalesce(F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "day_before": F.lag("day").over(order), "day_after": F.lead("day").over(order),
    })

    def candidate(day: Column, count: Column, at: Column) -> Column:
        return F.struct(day.alias("day"), count.alias("peak"), (-at).alias("sooner"))

    top = candidate(F.col("day"), F.col("before") + F.col("top.level"), -F.col("top.sooner"))
    midnight = candidate(F.col("day"), F.col("before") + F.col("at_midnight"), F.col("day") * MICROS_PER_DAY)
    opens = F.col("day_before").isNull() | (F.col("day_before") < F.col("day"))
    # Dates without a change keep the count that the last one ended with.
    quiet = F.transform(
        _days_between(F.col("day") + 1, F.coalesce(F.col("day_after"), F.col("day")) - 1), lambda d: candidate(d, F.col("before") + F.col("by"), d * MICROS_PER_DAY)
    )
    found = carried.select(*keys, F.explode(F.concat(F.array(top, F.when(opens, midnight).otherwise(top)), quiet)).alias("c"))
    peaks = found.groupBy(*keys, "c.day").agg(F.max(F.struct("c.peak", "c.sooner")).alias("top")).where("top.peak > 0")
    return peaks.select(
        *keys, F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("top.peak").alias("peak"), F.timestamp_micros(-F.col("top.sooner")).alias("peak_at")
    )
