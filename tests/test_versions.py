"""Versioned tables on hand-made rows (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.versions import SchemaMismatchError, VersionedTable, VersionNotFoundError

PEOPLE = "id BIGINT, name STRING"


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_append_snapshots(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "people"))
    t.overwrite(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], PEOPLE))
    t.append(spark.createDataFrame([(4, "d"), (5, "e")], PEOPLE))
    t.overwrite(spark.createDataFrame([(6, "f"), (7, "g"), (8, "h")], PEOPLE))
    t.append(spark.createDataFrame([(9, "i"), (10, "j")], PEOPLE))
    assert sorted((r.version, r.rows) for r in t.version_sizes().collect()) == [(0, 3), (1, 5), (2, 3), (3, 5)]
    assert _bag(t.snapshot(1)) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_bag_delete_restore_and_history(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "customers"))
    t.create(spark.createDataFrame([(1, "North"), (2, None), (3, "South")], "id BIGINT, region STRING"))
    t.append(spark.createDataFrame([(1, "North")], "id BIGINT, region STRING"))
    t.delete_where(F.col("region") == "North")
    assert _bag(t.snapshot()) == [(2, None), (3, "South")]
    t.restore(1)
    assert _bag(t.snapshot()) == _bag(t.snapshot(1)) == [(1, "North"), (1, "North"), (2, None), (3, "South")]
    hist = [(r.version, r.operation, r.rows_added, r.rows_removed, r.rows_after) for r in t.history().orderBy("version").collect()]
    assert hist == [(0, "import", 3, 0, 3), (1, "append", 1, 0, 4), (2, "delete", 0, 2, 2), (3, "restore", 2, 0, 4)]
    times = [r.committed_at for r in t.history().orderBy("version").collect()]
    assert times == sorted(times)


def test_schema_is_fixed_by_first_version(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.createDataFrame([(1, "a")], PEOPLE))
    with pytest.raises(SchemaMismatchError):
        t.append(spark.createDataFrame([(1, "a", 2)], "id BIGINT, name STRING, extra INT"))


def test_expire_keeps_later_versions_only(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.createDataFrame([(1, "a")], PEOPLE))
    t.append(spark.createDataFrame([(2, "b")], PEOPLE))
    t.delete_where("id = 1")
    t.append(spark.createDataFrame([(3, "c")], PEOPLE))
    kept = t.expire(2, str(tmp_path / "t2"))
    assert [c.version for c in kept.commits()] == [2, 3]
    assert _bag(kept.snapshot(2)) == _bag(t.snapshot(2)) and _bag(kept.snapshot(3)) == _bag(t.snapshot(3))
    with pytest.raises(VersionNotFoundError):
        kept.snapshot(1)
    again = t.expire(2, str(tmp_path / "t2"))
    assert _bag(again.snapshot(3)) == _bag(t.snapshot(3))


def test_sql_registered_delete_and_restore(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "m"))
    t.create(spark.createDataFrame([(1, "North"), (2, "South"), (3, None)], "id BIGINT, region STRING"))
    t.register("members_versions_test")
    t.sql_delete("region = 'North'")
    assert spark.sql(t.snapshot_sql()).count() == 2
    assert spark.sql(t.snapshot_sql(0)).count() == 3
    t.sql_restore(0)
    assert _bag(spark.sql(t.snapshot_sql())) == _bag(t.snapshot(0))
    hist = spark.sql("SELECT version, operation, rows_after FROM members_versions_test_history ORDER BY version").collect()
    assert [tuple(r) for r in hist] == [(0, "import", 3), (1, "delete", 2), (2, "restore", 3)]


def _ops():
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), min_size=0, max_size=4)
    op = st.one_of(
        st.tuples(st.just("append"), rows),
        st.tuples(st.just("overwrite"), rows),
        st.tuples(st.just("delete"), st.integers(0, 3)),
        st.tuples(st.just("restore"), st.integers(0, 10)),
    )
    return st.tuples(rows, st.lists(op, min_size=1, max_size=4))


def test_versions_match_a_bag_model(spark, tmp_path_factory):
    from collections import Counter

    from hypothesis import given, settings

    @settings(max_examples=3, deadline=None)
    @given(_ops())
    def check(case):
        first, ops = case
        t = VersionedTable(spark, str(tmp_path_factory.mktemp("model")))
        t.create(spark.createDataFrame(first, PEOPLE))
        model = [Counter(first)]
        for kind, arg in ops:
            if kind == "append":
                t.append(spark.createDataFrame(arg, PEOPLE))
                model.append(model[-1] + Counter(arg))
            elif kind == "overwrite":
                t.overwrite(spark.createDataFrame(arg, PEOPLE))
                model.append(Counter(arg))
            elif kind == "delete":
                t.delete_where(F.col("id") == arg)
                model.append(Counter({r: n for r, n in model[-1].items() if r[0] != arg}))
            else:
                target = arg % len(model)
                t.restore(target)
                model.append(Counter(model[target]))
        for version, want in enumerate(model):
            got = Counter(tuple(r) for r in t.snapshot(version).collect())
            assert got == want, f"version {version}"

    check()


def test_commit_times_are_right_outside_utc(spark, tmp_path, monkeypatch):
    import datetime as dt
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = VersionedTable(spark, str(tmp_path / "zoned"))
        before = time.time()
        table.create(spark.range(1))
        seconds = table.history().selectExpr("unix_micros(committed_at) / 1e6 AS s").first().s
        assert before - 1 <= seconds <= time.time() + 1
        assert dt.datetime.now().astimezone().utcoffset() != dt.timedelta(0)
    finally:
        monkeypatch.undo()
        time.tzset()
