"""Occupancy analytics over parking-slot readings (batch; also used per micro-batch).

Occupancy is a share of *readings*: occupied readings over readings. Copies
of a message (same ``reading_id``) count once; readings without an event time
are ignored. Every threshold is strict (``>``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.readings import is_occupied, normalized_status
from lakeworks.functions.timeparts import MICROS_PER_SECOND, utc_date

# Rows that one task works on, on average. Sorting takes some hundred bytes for each.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """Tasks among which to deal the rows of ``df``, so that each has about as many however many there are."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with an event time, one row per ``reading_id``.

    Copies share every column, so keeping any one is exact. The shuffle is on
    ``reading_id``, which spreads evenly however hot a sensor is.
    """
    return readings.filter(F.col("event_time").isNotNull()).dropDuplicates(["reading_id"])


def with_occupancy_columns(readings: DataFrame) -> DataFrame:
    return readings.withColumn("occupied", is_occupied("status")).withColumn("event_date", utc_date("event_time"))


def occupancy(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: occupied readings, readings with a slot id, and their ratio.

    ``occupancy_rate`` is null when no reading has a slot id. A plain hash
    aggregate: partial counts are combined before the shuffle, so a stuck
    sensor's group costs no more than any other.
    """
    agg = readings.groupBy(*keys).agg(
        F.count("slot_id").alias("total_slots"),
        F.count_if(F.col("occupied")).alias("occupied_slots"),
    )
    return agg.withColumn("occupancy_rate", F.try_divide(F.col("occupied_slots").cast("double"), F.col("total_slots")))


def congested_zones(readings: DataFrame, threshold: float = 0.8, extra_keys: Sequence[str] = ("event_date",)) -> DataFrame:
    """Terminal and zone groups whose occupancy is above ``threshold``."""
    keys = ["terminal", "zone", *extra_keys]
    occ = occupancy(readings, keys)
    return occ.filter(F.col("occupancy_rate") > threshold).select(*keys, "total_slots", "occupied_slots", "occupancy_rate")


def terminal_alerts(readings: DataFrame, threshold: float = 0.85, extra_keys: Sequence[str] = ("event_date",)) -> DataFrame:
    """Terminal groups whose occupancy is above ``threshold``."""
    keys = ["terminal", *extra_keys]
    occ = occupancy(readings, keys)
    return occ.filter(F.col("occupancy_rate") > threshold).select(*keys, "occupancy_rate")


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    seconds: int = 5,
    out: str = "rolling_mean",
    bucket_seconds: int = 60,
    dedup_key: str | None = None,
) -> DataFrame:
    """Per row, the mean of ``value`` over rows of the same keys with time in ``[t - seconds, t]``.

    A window partitioned only by the keys would put every row of a terminal
    and zone in one task. Instead time is cut into buckets of
    ``bucket_seconds``: each row is a target in its own bucket and, when it
    falls in the last ``seconds`` of a bucket, also a context row of the next
    one. Rows are counted first, so that there are more tasks for more rows and
    each needs as much memory as before. Inside a bucket each row adds
    its value at ``t`` and takes it away just after ``t + seconds``, so one
    running sum gives every mean, however many rows a frame holds (both ends
    inclusive, peers included). Sums of whole numbers are exact; other doubles
    may carry rounding from earlier rows of the bucket. With ``dedup_key``
    copies are removed inside the same partitioning, so the job has a single
    shuffle.
    """
    if bucket_seconds < seconds:
        raise ValueError("bucket_seconds must be at least the frame length")
    span = seconds * MICROS_PER_SECOND
    size = bucket_seconds * MICROS_PER_SECOND
    us = F.unix_micros(F.col(time_col))
    bucket = ((us - F.pmod(us, F.lit(size))) / F.lit(size)).cast("long")
    own = F.struct(bucket.alias("b"), F.lit(True).alias("t"))
    spill = F.struct((bucket + 1).alias("b"), F.lit(False).alias("t"))
    tags = F.when(F.pmod(us, F.lit(size)) >= size - span, F.array(own, spill)).otherwise(F.array(own))
    tagged = df.withColumn("_us", us).withColumn("_tag", F.explode(tags))
    tagged = tagged.withColumn("_bucket", F.col("_tag.b")).withColumn("_target", F.col("_tag.t")).drop("_tag")
    rows = tagged.repartition(tasks_for(df), *keys, "_bucket")
    if dedup_key is not None:
        rows = rows.dropDuplicates([*keys, "_bucket", "_target", dedup_key])
    enter = F.struct(F.col("_us").alias("at"), F.lit(1).alias("sign"))
    leave = F.struct((F.col("_us") + span + 1).alias("at"), F.lit(-1).alias("sign"))
    events = rows.withColumn("_event", F.explode(F.array(enter, leave))).withColumns({"_at": F.col("_event.at"), "_sign": F.col("_event.sign")})
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col(value) * F.col("_sign")).over(so_far)
    counted = F.sum(F.when(F.col(value).isNotNull(), F.col("_sign"))).over(so_far)
    result = events.withColumn(out, F.try_divide(total, counted)).filter(F.col("_target") & (F.col("_sign") > 0))
    return result.drop("_us", "_bucket", "_target", "_event", "_at", "_sign")


def rolling_occupancy(readings: DataFrame, seconds: int = 5, bucket_seconds: int = 60) -> DataFrame:
    """For every distinct reading, the mean occupancy of its terminal and zone over ``[t - seconds, t]``."""
    rows = readings.filter(F.col("event_time").isNotNull()).select(
        "reading_id",
        "terminal",
        "zone",
        "event_time",
        F.when(is_occupied("status"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("_occ"),
    )
    rolled = rolling_mean(
        rows, ["terminal", "zone"], "event_time", "_occ", seconds, "rolling_occupancy", bucket_seconds, dedup_key="reading_id"
    )
    return rolled.select("reading_id", "terminal", "zone", "event_time", "rolling_occupancy")


def stuck_sensors(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Sensors whose known statuses never change over at least ``min_readings`` readings.

    Per terminal, zone and slot id (readings without a slot id are skipped,
    copies count once): ``readings`` is the number of readings, and a sensor
    is reported when at least ``min_readings`` of them have a known status
    (occupied or available) and all of those are the same; ``status`` is that
    status. One aggregate with a partial step, so a chatty sensor is no hotter
    than any other.
    """
    rows = readings.filter(F.col("slot_id").isNotNull()).dropDuplicates(["reading_id"])
    per_sensor = rows.withColumn("_s", normalized_status("status")).groupBy("terminal", "zone", "slot_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("_s").alias("_known"),
        F.min("_s").alias("_lo"),
        F.max("_s").alias("_hi"),
    )
    stuck = per_sensor.filter((F.col("_known") >= min_readings) & (F.col("_lo") == F.col("_hi")))
    return stuck.select("terminal", "zone", "slot_id", "readings", F.col("_lo").alias("status"))


def lateness_by_terminal(labelled: DataFrame) -> DataFrame:
    """Per terminal: readings with an event time by lateness label, and the late share."""
    rows = labelled.filter(F.col("lateness").isNotNull()).dropDuplicates(["reading_id"])
    agg = rows.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lateness") == "late").alias("late"),
        F.count_if(F.col("lateness") == "on-time").alias("on_time"),
        F.count_if(F.col("lateness") == "current").alias("current"),
    )
    return agg.withColumn("late_share", F.col("late").cast("double") / F.col("readings"))


def hourly_occupancy(readings: DataFrame) -> DataFrame:
    """Per terminal and UTC hour: distinct readings, occupied readings and their share.

    The hour is the event time truncated to the hour in UTC, computed from
    epoch microseconds so the session time zone does not matter.
    """
    rows = distinct_readings(readings)
    us = F.unix_micros(F.col("event_time"))
    hour_us = us - F.pmod(us, F.lit(3600 * MICROS_PER_SECOND))
    keyed = rows.withColumn("hour_start", F.timestamp_micros(hour_us)).withColumn("occupied", is_occupied("status"))
    agg = keyed.groupBy("terminal", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("occupied")).alias("occupied"),
    )
    return agg.withColumn("occupancy_rate", F.col("occupied").cast("double") / F.col("readings"))
