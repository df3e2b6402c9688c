"""Whitening against numpy over all rows at once; vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakeworks.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, copies int, length int"


def rows_of(vectors):
    return [(i, v, "clash", i, None) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_numpy(spark, count_copies):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    # One vector has most rows; others can't be used.
    vectors = made + [made[0]] * 300 + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6]
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA), components=4, count_copies=count_copies).collect()

    x = np.floor(np.array(vectors[:360], float) * 64).astype(np.int64) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(got) == 360 * 4
    for component in range(1, 5):
        wanted = (x - sums / n) @ directions[:, -component] / math.sqrt(values[-component])
        given = np.array([got[i, component].whitened for i in range(360)])
        assert min(np.abs(given - wanted).max(), np.abs(given + wanted).max()) < 1e-6
        assert got[5, component].explained == pytest.approx(values[-component] / values.sum())
    for i in (0, 7, 359):
        assert (got[i, 1].n, got[i, 1].deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame(rows_of([[1.0, 2.0]] * 3 + [[]]), SCHEMA)).collect() == []
    # Two lengths are two fits; a row given twice comes back twice.
    mixed = rows_of([[0.0], [1.0], [0.0, 0.0], [2.0, 0.0]])
    found = whiten(spark.createDataFrame(mixed + mixed[:1], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 6)) for r in found) == [
        (0, 1, 3, 0.707107), (0, 1, 3, 0.707107), (1, 1, 3, 1.414214), (2, 1, 2, 1.0), (3, 1, 2, 1.0)
    ]


def test_large_entries_stay_exact(spark):
    vectors = [[1.0e12, 0.0], [-1.0e12, 1.0], [3.0, 5.0]]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows_of(vectors), "vec_id long, embedding array<double>, x string, copies int, length int")).collect()}
    x = [[math.floor(c * 64) + 1_000_000 for c in v] for v in vectors]
    wanted = [sum((3 * a - sum(column)) ** 2 for a, column in zip(v, zip(*x))) for v in x]
    assert found == {i: w if w < 2**63 else None for i, w in enumerate(wanted)}
