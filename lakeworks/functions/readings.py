"""Column expressions for parking-slot sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.parsing import WHITE_SPACE
from lakeworks.functions.timeparts import seconds_between

OCCUPIED = "Occupied"
AVAILABLE = "Available"


def _status_word(status: Column | str) -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(col, F.lit(WHITE_SPACE)))


def is_occupied(status: Column | str = "status") -> Column:
    """True when the status, trimmed and compared without case, is 'occupied'; never null."""
    return F.coalesce(_status_word(status) == F.lit("occupied"), F.lit(False))


def normalized_status(status: Column | str = "status") -> Column:
    """'Occupied', 'Available', or null for any other status."""
    word = _status_word(status)
    return F.when(word == "occupied", F.lit(OCCUPIED)).when(word == "available", F.lit(AVAILABLE))


def to_readings(raw: DataFrame) -> DataFrame:
    """Stateless mapping of raw messages to typed readings; works on batch and stream input."""
    status = normalized_status("status")
    return raw.select(
        "reading_id",
        "terminal",
        "zone",
        "slot_id",
        status.alias("status"),
        F.coalesce(status == F.lit(OCCUPIED), F.lit(False)).alias("occupied"),
        "event_time",
    )


def label_lateness(
    df: DataFrame,
    event_time: str = "event_time",
    arrival_time: str = "arrival_time",
    late_after: float = 10.0,
    current_within: float = 3.0,
) -> DataFrame:
    """Add ``delay_seconds`` and ``lateness``: late, on-time or current.

    late: delay > ``late_after``; on-time: ``current_within`` < delay <= ``late_after``;
    current: delay <= ``current_within`` (negative delays included). Null
    event times give null for both.
    """
    delay = seconds_between(event_time, arrival_time)
    label = (
        F.when(delay.isNull(), F.lit(None).cast("string"))
        .when(delay > late_after, F.lit("late"))
        .when(delay > current_within, F.lit("on-time"))
        .otherwise(F.lit("current"))
    )
    return df.withColumn("delay_seconds", delay).withColumn("lateness", label)
