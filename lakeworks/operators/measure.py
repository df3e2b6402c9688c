"""Timing actions the way a benchmark should: warm up, repeat, take the median."""

from __future__ import annotations

import statistics
import time
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")


def median_seconds(action: Callable[[], T], warmups: int = 1, runs: int = 5) -> tuple[T, float]:
    """Run ``action`` ``warmups`` times untimed, then ``runs`` times; returns (last result, median seconds)."""
    result = None
    for _ in range(warmups):
        result = action()
    samples = []
    for _ in range(max(1, runs)):
        start = time.perf_counter()
        result = action()
        samples.append(time.perf_counter() - start)
    return result, statistics.median(samples)
