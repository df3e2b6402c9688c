"""Tables kept by streams: failures and restarts halfway; subscribers are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeworks.plans import streams
from lakeworks.streaming import runner
from lakeworks.streaming.sources import rate_stream
from lakeworks.streaming.tables import KeptTable

FILES = [
    [("Peru", "2021-03-04"), ("Peru", " 2021-03-31 "), ("peru", "2021-03-04"), ("Peru", "")],
    [("Peru", "2021-03-05"), ("Peru", "03/04/2021"), ("Peru", None), ("Côte d'Ivoire", "2021-02-30")],
    [("Peru", "2020-12-01"), ("Peru", "2021-03-04"), ('Say "hi", Inc.', "2022-01-01")],
]
SIGNUPS = {
    ("Peru", dt.date(2021, 3, 1)): 4, ("peru", dt.date(2021, 3, 1)): 1, ("Peru", None): 3, ("Côte d'Ivoire", None): 1,
    ("Peru", dt.date(2020, 12, 1)): 1, ('Say "hi", Inc.', dt.date(2022, 1, 1)): 1,
}


def signups(table):
    rows = table.collect()
    assert table.columns == ["country", "month", "signups"]
    return {(r.country, r.month): r.signups for r in rows} if len({(r.country, r.month) for r in rows}) == len(rows) else rows


def test_a_failed_write_leaves_the_last_table(spark, tmp_path):
    kept = KeptTable(spark, str(tmp_path / "table"), keys=["id"])
    assert kept.read() is None
    kept.replace(spark.createDataFrame([(1, "a"), (None, "b")], "id long, name string"), 0)
    broken = spark.range(0, 4000, 1, 8).selectExpr("id", "IF(id = 3999, raise_error('made up'), 'x') AS name")
    with pytest.raises(Exception, match="made up"):
        kept.replace(broken, 1)
    assert sorted(map(tuple, kept.read().collect()), key=str) == [(1, "a"), (None, "b")]
    kept.merge(spark.createDataFrame([(None, "c"), (2, "d")], "id long, name string"), 1)
    assert sorted(map(tuple, kept.read().collect()), key=str) == [(1, "a"), (2, "d"), (None, "c")]
    for batch in range(2, 6):
        kept.merge(spark.createDataFrame([(batch, "e")], "id long, name string"), batch)
    assert kept.read().count() == 6
    assert len([name for name in os.listdir(kept.path) if "_SUCCESS" in os.listdir(f"{kept.path}/{name}")]) == 2


def test_rate_stream_counts_up(spark, tmp_path):
    query = runner.start(rate_stream(spark, rows_per_second=50, partitions=2), "Rate", str(tmp_path / "c"), "append", str(tmp_path / "out"), trigger={"processingTime": "1 second"})
    try:
        while not runner.data_batches(query):
            query.awaitTermination(1)
    finally:
        query.stop()
        query.awaitTermination()
    values = sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert values and values == list(range(len(values)))
