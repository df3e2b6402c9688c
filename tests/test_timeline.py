"""States and overlaps over time against minute-by-minute counts; readings and stays are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from lakeworks.operators import timeline

MIDNIGHT = dt.datetime(2025, 3, 3)


def at(minutes):
    return None if minutes is None else MIDNIGHT + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("range_seconds", [600, 3600, 86_400])
def test_utilisation_by_the_minute(spark, range_seconds):
    rng = random.Random(range_seconds)
    rows = []
    for number in range(400):
        # One sensor sends half of the readings; some slots are silent for days.
        slot = 9 if rng.random() < 0.5 else rng.choice([1, 2, 3, None])
        minutes = rng.choice([None, 0, 1440, 2880, *[rng.randrange(60 * 24 * 6) for _ in range(30)]])
        rows.append((number, "T1", rng.choice("PQ"), slot, rng.choice(["Occupied", " occupied", "AVAILABLE ", "Fault", None]), at(minutes)))
    rows += rows[:50]
    schema = "reading_id long, terminal string, zone string, slot_id long, status string, event_time timestamp"
    found = {(r.zone, r.date): r for r in timeline.slot_utilisation(spark.createDataFrame(rows, schema), range_seconds).collect()}

    states = {}
    for number, _, zone, slot, status, time in sorted(set(rows), key=lambda r: r[0]):
        word = (status or "").strip().lower()
        if slot and time and word in ("occupied", "available"):
            states.setdefault((zone, slot), {})[int((time - MIDNIGHT).total_seconds() // 60)] = word
    known, taken = Counter(), Counter()
    for (zone, _), by_minute in states.items():
        times = sorted(by_minute)
        for start, end in zip(times, times[1:]):
            for minute in range(start, end):
                known[zone, at(minute).date()] += 1
                taken[zone, at(minute).date()] += by_minute[start] == "occupied"
    assert set(found) == set(known)
    for key, row in found.items():
        assert (row.known_hours, row.occupied_hours) == (pytest.approx(known[key] / 60), pytest.approx(taken[key] / 60))
        assert row.utilisation == pytest.approx(taken[key] / known[key])


@pytest.mark.parametrize("range_seconds", [600, 3600, 86_400])
def test_peaks_by_the_minute(spark, range_seconds):
    rng = random.Random(range_seconds + 1)
    stays = [("b", 1000, 1440), ("b", 1440, 1500), ("c", 100, 5 * 1440), ("c", 2 * 1440, 2 * 1440 + 1), ("c", 10, None), ("c", 10, 10), ("d", 20, 5), ("e", 5, 1440)]
    for _ in range(150):
        start = rng.choice([0, 1440, rng.randrange(4000)])
        stays.append((rng.choice(["a", "a", None, " a"]), start, start + rng.choice([1, 30, 440, 1440, 3000])))
    rows = [(zone, at(start), at(end)) for zone, start, end in stays]
    found = timeline.peak_presence(spark.createDataFrame(rows, "zone string, a timestamp, b timestamp"), ["zone"], "a", "b", range_seconds)

    present = Counter()
    for zone, start, end in stays:
        present.update((zone, minute) for minute in range(start, end or 0))
    wanted = {}
    for (zone, minute), count in sorted(present.items(), key=lambda p: p[0][1]):
        key = (zone, at(minute).date())
        if count > wanted.get(key, (0, None))[0]:
            wanted[key] = (count, at(minute))
    assert {(r.zone, r.date): (r.peak, r.peak_at) for r in found.collect()} == wanted


def test_nothing_to_count(spark):
    readings = spark.createDataFrame([], "reading_id long, terminal string, zone string, slot_id long, status string, event_time timestamp")
    assert timeline.slot_utilisation(readings).collect() == []
    assert timeline.peak_presence(readings, ["zone"], "event_time", "event_time").collect() == []
    with pytest.raises(ValueError, match="whole number"):
        timeline.peak_presence(readings, ["zone"], "event_time", "event_time", range_seconds=7000)
