"""Type 2 dimension merges on hand-made customer rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import scd2

D = dt.date
SOURCE = "CustomerID BIGINT, Name STRING, Address STRING, LoyaltyTier STRING"


def _merge_all(spark, loads, tmp_path):
    dim = scd2.empty_dimension(spark)
    sizes = []
    for n, (date, rows) in enumerate(loads):
        path = str(tmp_path / f"load={n}")
        scd2.merge(dim, spark.createDataFrame(rows, SOURCE), date).write.parquet(path)
        dim = spark.read.parquet(path)
        scd2.check_one_current(dim)
        sizes.append((dim.count(), dim.filter("IsCurrent").count()))
    return dim, sizes


LOADS = [
    (D(2024, 1, 1), [(1, "Ann", "A St", "Gold"), (2, "Ben", "B St", "Silver"), (3, "Cy", "C St", None)]),
    (D(2024, 2, 1), [(1, "Ann", "A St", "Gold"), (2, "Ben", "B St", "Silver"), (3, "Cy", "C St", None)]),
    (D(2024, 3, 1), [(1, "Ann", "Z St", "Gold"), (2, "BEN", "B St", "Silver"), (4, "Di", "D St", "Bronze")]),
    (D(2024, 4, 1), [(2, "Ben", "B St", None), (1, "Ann", "Z St", "Gold")]),
]


def test_four_loads_keep_history(spark, tmp_path):
    dim, sizes = _merge_all(spark, LOADS, tmp_path)
    assert sizes == [(3, 3), (3, 3), (5, 4), (6, 4)]
    one = dim.filter("CustomerID = 1").orderBy("StartDate").collect()
    assert [(r.Address, r.StartDate, r.EndDate, r.IsCurrent) for r in one] == [
        ("A St", D(2024, 1, 1), D(2024, 3, 1), False),
        ("Z St", D(2024, 3, 1), None, True),
    ]
    two = dim.filter("CustomerID = 2 AND IsCurrent").first()
    assert two.LoyaltyTier is None and two.Name == "Ben" and two.StartDate == D(2024, 4, 1)
    three = dim.filter("CustomerID = 3").collect()
    assert len(three) == 1 and three[0].IsCurrent
    assert dim.select("CustomerSK").distinct().count() == dim.count()


def test_rerun_gives_same_surrogate_keys(spark, tmp_path):
    a, _ = _merge_all(spark, LOADS, tmp_path / "a")
    b, _ = _merge_all(spark, LOADS, tmp_path / "b")
    assert sorted(r.CustomerSK for r in a.collect()) == sorted(r.CustomerSK for r in b.collect())


def test_changes_are_null_safe_and_ignore_untracked(spark):
    dim = scd2.merge(scd2.empty_dimension(spark), spark.createDataFrame(LOADS[0][1], SOURCE), D(2024, 1, 1))
    src = spark.createDataFrame(
        [(1, "ANN", "A St", "Gold"), (2, "Ben", "B St", None), (3, "Cy", "C St", "Gold"), (5, "Ed", "E St", None)], SOURCE
    )
    got = {r.CustomerID: r.change for r in scd2.detect_changes(dim, src).collect()}
    assert got == {2: "changed", 3: "changed", 5: "new"}


def test_one_current_check_fails_on_two_current_rows(spark):
    bad = spark.createDataFrame(
        [("a", 1, "n", "x", None, D(2024, 1, 1), None, True), ("b", 1, "n", "y", None, D(2024, 2, 1), None, True)],
        scd2.DIMENSION_SCHEMA,
    )
    with pytest.raises(scd2.CurrentRowError):
        scd2.check_one_current(bad)


def test_version_on_date(spark):
    dim = spark.createDataFrame(
        [("a", 1, "n", "x", "Gold", D(2024, 1, 1), D(2024, 3, 1), False), ("b", 1, "n", "y", None, D(2024, 3, 1), None, True)],
        scd2.DIMENSION_SCHEMA,
    )
    facts = spark.createDataFrame([(1, D(2023, 12, 31)), (1, D(2024, 2, 29)), (1, D(2024, 3, 1)), (2, D(2024, 3, 1))], "customer_id BIGINT, d DATE")
    got = sorted(
        (r.customer_id, r.d, r.Address, r._vstart) for r in scd2.version_on(facts, dim, "customer_id", "d", ["Address"]).collect()
    )
    assert got == [
        (1, D(2023, 12, 31), None, None),
        (1, D(2024, 2, 29), "x", D(2024, 1, 1)),
        (1, D(2024, 3, 1), "y", D(2024, 3, 1)),
        (2, D(2024, 3, 1), None, None),
    ]
    assert facts.count() == scd2.version_on(facts, dim, "customer_id", "d", ["Address"]).filter(F.lit(True)).count()


def test_single_pass_history_equals_merge_replay(spark, tmp_path):
    schema = "customer_id BIGINT, name STRING, address STRING, contact STRING, loyalty_tier STRING, extract_date DATE"
    rows = []
    for date, load in LOADS:
        rows += [(c, n, a, None, t, date) for c, n, a, t in load]
    rows.append(rows[0])
    extracts = spark.createDataFrame(rows, schema)
    replayed = scd2.replay(spark, extracts, [d for d, _ in LOADS], str(tmp_path / "dim"))
    single = scd2.history_from_extracts(extracts)
    assert sorted(tuple(r) for r in replayed.collect()) == sorted(tuple(r) for r in single.select(*replayed.columns).collect())


def _model(extracts):
    """Plain-Python type 2 replay: (id, name, address, tier, start, end, current) per version."""
    versions, current = [], {}
    for date in sorted(extracts):
        for cid, name, address, tier in sorted(extracts[date], key=lambda r: r[0]):
            if cid in current and (versions[current[cid]][2], versions[current[cid]][3]) == (address, tier):
                continue
            if cid in current:
                v = versions[current[cid]]
                versions[current[cid]] = (*v[:5], date, False)
            current[cid] = len(versions)
            versions.append((cid, name, address, tier, date, None, True))
    return sorted(versions, key=lambda v: (v[0], v[4]))


def test_replay_matches_a_python_model(spark, tmp_path_factory):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.integers(0, 4), st.sampled_from(["Ann", "ANN"]), st.sampled_from(["A St", "B St", None]), st.sampled_from(["Gold", None]))
    extract = st.lists(row, max_size=5, unique_by=lambda r: r[0])
    dates = [D(2024, 1, 31), D(2024, 3, 31), D(2024, 5, 31)]
    schema = "customer_id BIGINT, name STRING, address STRING, contact STRING, loyalty_tier STRING, extract_date DATE"

    @settings(max_examples=3, deadline=None)
    @given(st.lists(extract, min_size=3, max_size=3))
    def check(loads):
        extracts = dict(zip(dates, loads))
        rows = [(c, n, a, None, t, d) for d, load in extracts.items() for c, n, a, t in load]
        df = spark.createDataFrame(rows, schema)
        dim = scd2.replay(spark, df, dates, str(tmp_path_factory.mktemp("dim")))
        cols = ["CustomerID", "Name", "Address", "LoyaltyTier", "StartDate", "EndDate", "IsCurrent"]
        got = sorted((tuple(r) for r in dim.select(*cols).collect()), key=lambda v: (v[0], v[4]))
        assert got == _model(extracts)
        single = sorted((tuple(r) for r in scd2.history_from_extracts(df).select(*cols).collect()), key=lambda v: (v[0], v[4]))
        assert single == got

    check()
