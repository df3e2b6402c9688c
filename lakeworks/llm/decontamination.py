"""Benchmark passages in documents, exact or slightly edited, by the q-gram lemma.

An occurrence of a passage of m characters with at most e edits shares at least
m - q + 1 - q * e of its q-grams, and their diagonals (place in the document
minus place in the passage) lie within e of each other. So shared q-grams are
counted in bands of diagonals that overlap by half; bands that reach the bound
are regions to look at, and a banded alignment gives their edits.

Most passages are looked up by q-grams of 12 bytes. Where these could all be
broken by the edits allowed, shorter ones are taken, and for the shortest
passages, which allow no edit, the passage itself is the q-gram.

Benchmarks are queries that each worker holds. Larger ones than
``PART_BYTES`` are searched for in several parts, each over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# Lengths of q-grams, the longest that fits being taken.
Q = (12, 8)
EDIT_SHARE = 0.05
PART_BYTES = 32 * 1024 * 1024

# Letters in lower case; white space of any kind is a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
FOLD[[9, 10, 11, 12, 13]] = 32

_FLAG_BITS = 22
_FLAGS = 1 << _FLAG_BITS
_BLOCK = 1 << 20


def folded(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with A-Z in lower case and white space as spaces; places don't move."""
    return FOLD[np.frombuffer((text or "").encode("utf-8"), np.uint8)]


def grams(data: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit code of the q-gram that starts at each byte; up to 8 bytes it is the q-gram itself."""
    size = len(data) - q + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    codes = np.zeros(size, np.uint64)
    for place in range(q):
        if place == 8:
            codes *= np.uint64(0x9E3779B97F4A7C15)
        codes += data[place : place + size].astype(np.uint64) << np.uint64(8 * (place % 8))
    return codes if q <= 8 else (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Region:
    """Where a passage stands in a text, in bytes, and with how many edits."""

    item: int
    start: int
    end: int
    edits: int


class _Postings:
    """Q-grams of one length, with where they stand in the passages."""

    def __init__(self, q: int, numbers: list[int], passages: list[np.ndarray]):
        self.q = q
        codes = [grams(passages[n], q) for n in numbers]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.codes = every[order]
        self.items = np.repeat(numbers, [len(c) for c in codes])[order]
        self.offsets = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.flags = np.zeros(_FLAGS, bool)
        self.flags[self._flag(every)] = True

    @staticmethod
    def _flag(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)

    def hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Place in ``data``, passage and place in the passage of every shared q-gram."""
        for start in range(0, max(0, len(data) - self.q + 1), _BLOCK):
            codes = grams(data[start : start + _BLOCK + self.q - 1], self.q)
            at = np.flatnonzero(self.flags[self._flag(codes)])
            first = np.searchsorted(self.codes, codes[at], "left")
            count = np.searchsorted(self.codes, codes[at], "right") - first
            posting = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield np.repeat(at + start, count), self.items[posting], self.offsets[posting]


class PassageIndex:
    """Passages to look for, and their q-grams. Those of white space alone are not looked for."""

    def __init__(self, passages: list[str | None], edit_share: float = EDIT_SHARE):
        self.passages = [folded(p) for p in passages]
        self.budgets = [int(len(p) * edit_share) for p in self.passages]
        fitting: dict[int, list[int]] = {}
        bounds = np.ones(len(self.passages), np.int64)
        for number, (passage, budget) in enumerate(zip(self.passages, self.budgets, strict=True)):
            if (passage != ord(" ")).any():
                # So many q-grams are left at least when each edit breaks as many as it can.
                q = next((q for q in Q if len(passage) - q + 1 - q * budget > 0), len(passage) // (budget + 1))
                bounds[number] = len(passage) - q + 1 - q * budget
                fitting.setdefault(q, []).append(number)
        self.bounds = bounds
        self.postings = [_Postings(q, numbers, self.passages) for q, numbers in fitting.items()]

    def regions(self, data: np.ndarray) -> list[Region]:
        """Occurrences within the edit budget; of overlapping ones of a passage, the one with fewest edits."""
        parts = [hit for postings in self.postings for hit in postings.hits(data) if len(hit[0])]
        if not parts:
            return []
        place, item, offset = map(np.concatenate, zip(*parts))
        found: list[Region] = []
        for number in np.unique(item[np.bincount(item, minlength=len(self.passages))[item] >= self.bounds[item]]):
            mine = item == number
            found += self._regions_of(int(number), data, place[mine], offset[mine])
        return found

    def _regions_of(self, number: int, data: np.ndarray, place: np.ndarray, offset: np.ndarray) -> list[Region]:
        passage, budget = self.passages[number], self.budgets[number]
        bound, width = int(self.bounds[number]), budget + 1
        diagonal = place - offset
        # Bands of twice the width, each begun half a band after the last, hold every run of ``width`` diagonals.
        low = np.floor_divide(diagonal, width)
        bands, inverse = np.unique(np.concatenate([low, low - 1]), return_inverse=True)
        # A q-gram of the passage counts once in a band.
        seen = np.unique(inverse * np.int64(len(passage)) + np.concatenate([offset, offset]))
        counts = np.bincount(seen // len(passage), minlength=len(bands))
        found: list[Region] = []
        for band in bands[counts >= bound]:
            start = max(0, int(band) * width - budget)
            region = data[start : int(band) * width + 2 * width + len(passage) + budget]
            if (aligned := align(passage, region, budget)) is not None:
                found.append(Region(number, start + aligned[0], start + aligned[1], aligned[2]))
        best: list[Region] = []
        for r in sorted(found, key=lambda r: (r.edits, r.start, r.end)):
            if all(r.end <= b.start or b.end <= r.start for b in best):
                best.append(r)
        return sorted(best, key=lambda r: r.start)


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best occurrence of ``passage`` in ``region``, if within ``budget``.

    The region is only a band wide, so a column of the table is a band of it.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return exact, exact + len(passage), 0
    if not budget:
        return None
    n = len(region)
    steps = np.arange(n + 1)
    edits, starts = np.zeros(n + 1, np.int64), steps.copy()
    for i, letter in enumerate(passage, 1):
        # Only places that a start inside the band can have reached.
        diagonal = np.concatenate([[i], edits[:-1] + (region != letter)])
        take_up = edits + 1 < diagonal
        row = np.where(take_up, edits + 1, diagonal)
        origin = np.where(take_up, starts, np.concatenate([[0], starts[:-1]]))
        # Letters that only the region has: the least of all cells to the left, plus the way.
        key = (row - steps) * (n + 1) + steps
        source = np.minimum.accumulate(key) % (n + 1)
        edits, starts = row[source] + steps - source, origin[source]
        if edits.min() > budget:
            return None
    end = int(edits.argmin())
    return (int(starts[end]), end, int(edits[end])) if edits[end] <= budget else None


@lru_cache(maxsize=1)
def _worker_index(passages: tuple[str, ...]) -> PassageIndex:
    """The index of this Python worker, kept from task to task."""
    return PassageIndex(list(passages))


def _search(docs: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
    """Places of some passages in all documents, with ids as text."""
    names, shared = [name for name, _ in items], docs.sparkSession.sparkContext.broadcast(tuple(text for _, text in items))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _worker_index(shared.value)
        for batch in batches:
            rows = [
                (doc, names[r.item], r.start, r.end, r.edits) for doc, text in zip(batch["doc_id"], batch["text"]) for r in index.regions(folded(text))
            ]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_byte", "end_byte", "edits"])

    # Ids travel as text: beside a null, pandas would round whole numbers.
    schema = "doc_id string, item_id string, start_byte long, end_byte long, edits int"
    return docs.select(docs["doc_id"].cast("string").alias("doc_id"), "text").mapInPandas(search, schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Places in ``docs`` (doc_id, text) where a passage of ``benchmark`` (item_id, text) stands.

    One row for each place: doc_id, item_id, start_byte, end_byte (in the UTF-8
    text) and edits, of which one is allowed for every 20 bytes of a passage.
    Letter case of A-Z and kinds of white space don't count. Null texts hold
    nothing; passages that are null or white space are not looked for. A
    passage or document given twice gives its rows twice. A benchmark of more
    than ``part_bytes`` takes one search of all documents for each part.
    """
    queries = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text <> ''")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    found = []
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found.append(_search(docs, sorted(((r.item_id, r.text) for r in some.collect()), key=str)))
    kinds = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    return reduce(DataFrame.unionByName, found).withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places of benchmark passages in all documents; see ``find_passages``."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaking = find_passages(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["_leaking"]), "left_anti")
