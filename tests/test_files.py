"""File sources and sinks on small files written by the tests (contents made up)."""

from __future__ import annotations

import os

from lakeworks.operators import layout as L
from lakeworks.sources import files


def test_csv_round_trip_keeps_empty_null_and_spaces(spark, tmp_path):
    rows = [(1, "", None, " lead", 'say "hi"', "Żółw"), (2, "x", "y", "trail ", "a,b", "ok")]
    schema = "id BIGINT, a STRING, b STRING, c STRING, d STRING, e STRING"
    files.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), schema=schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert files.count_csv_rows(spark, str(tmp_path / "csv")).first().rows == 2


def test_json_array_reads_elements_not_lines(spark, tmp_path):
    path = tmp_path / "users.json"
    path.write_text('[\n  {"id": 1, "name": "Ann"},\n  {"id": 2, "name": null}\n]\n', encoding="utf-8")
    rows = files.read_json(spark, str(path), schema="id BIGINT, name STRING").collect()
    assert [(r.id, r.name) for r in rows] == [(1, "Ann"), (2, None)]


def test_side_files_empty_missing_and_odd_names(spark, tmp_path):
    folder = tmp_path / "cv"
    folder.mkdir()
    (folder / "ann1cv.txt").write_text("line one\nline two\n", encoding="utf-8")
    (folder / "bob2cv.txt").write_text("", encoding="utf-8")
    (folder / "Żan 3+cv.txt").write_text("x", encoding="utf-8")
    (folder / "pct%41cv.txt").write_text("y", encoding="utf-8")
    (folder / "zero%41cv.txt").write_text("", encoding="utf-8")
    side = {r.file_name: r.text for r in files.read_side_files(spark, str(folder)).collect()}
    assert side == {"ann1cv.txt": "line one\nline two\n", "bob2cv.txt": "", "Żan 3+cv.txt": "x", "pct%41cv.txt": "y", "zero%41cv.txt": ""}
    people = spark.createDataFrame([(1, "ann"), (2, "bob"), (4, "dee")], "id BIGINT, name STRING")
    from pyspark.sql import functions as F

    name = F.concat(F.col("name"), F.col("id").cast("string"), F.lit("cv.txt"))
    got = {r.id: r.cv for r in files.attach_text(people, files.read_side_files(spark, str(folder)), name, "cv").collect()}
    assert got == {1: "line one\nline two\n", 2: "", 4: None}


def test_zorder_keeps_rows_and_clusters(spark, tmp_path):
    df = spark.range(0, 4000).selectExpr("id", "id % 97 AS a", "CAST(id * 7 % 101 AS BIGINT) AS b", "CASE WHEN id % 50 = 0 THEN NULL ELSE id END AS c")
    out = str(tmp_path / "z")
    L.cluster_by(df, out, ["a", "b"], files=4)
    back = spark.read.parquet(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 4
    stats = L.file_stats(spark, out, ["a", "b"]).collect()
    assert sum(r.rows for r in stats) == 4000
    assert min(r.a_min for r in stats) == 0 and max(r.a_max for r in stats) == 96
    L.write_file_stats(spark, out, ["a", "b"])
    hits = L.files_that_may_match(spark, out, f"{out}/_file_stats", "a", 3)
    n, _ = L.count_equal(spark, hits, "a", 3)
    assert n == df.filter("a = 3").count() and len(hits) < 4


def test_register_partitioned_location_as_table(spark, tmp_path):
    path = str(tmp_path / "by_terminal")
    df = spark.createDataFrame([(1, "T1"), (2, "T1"), (3, "T2")], "reading_id BIGINT, terminal STRING")
    files.write_parquet(df, path, partition_by=["terminal"])
    files.register_table(spark, "readings_by_terminal_test", path)
    got = {r.terminal: r.n for r in spark.sql("SELECT terminal, count(*) AS n FROM readings_by_terminal_test GROUP BY terminal").collect()}
    assert got == {"T1": 2, "T2": 1}


def test_file_skipping_never_loses_rows(spark, tmp_path):
    df = spark.range(0, 3000).selectExpr("id", "CASE WHEN id % 13 = 0 THEN NULL ELSE id % 211 END AS a", "id * 37 % 997 AS b")
    out = str(tmp_path / "z")
    L.cluster_by(df, out, ["a", "b"], files=6)
    stats = L.write_file_stats(spark, out, ["a", "b"])
    for value in (0, 1, 57, 105, 210, 500):
        hits = L.files_that_may_match(spark, out, stats, "a", value)
        n, _ = L.count_equal(spark, hits, "a", value)
        assert n == df.filter(f"a = {value}").count()


def test_clustered_files_overlap_little(spark, tmp_path):
    # A tenth of the rows has one value, and another value is so frequent that several cuts fall on it.
    df = spark.range(0, 20_000).selectExpr(
        "id", "CASE WHEN id % 10 = 0 THEN 99999 WHEN id % 50 = 1 THEN NULL ELSE hash(id) % 3000 END AS a", "CASE WHEN id % 10 < 6 THEN 7 ELSE hash(id, 1) % 5000 END AS b"
    )
    out = str(tmp_path / "clustered")
    L.cluster_by(df, out, ["a", "b"], files=16)
    back = spark.read.parquet(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    stats = L.range_overlaps(L.file_stats(spark, out, ["a", "b"]), "a").collect()
    assert len(stats) == 16 and max(r.rows for r in stats) < 2 * 20_000 / 16
    rows = df.select("a", "b").collect()
    inside = sum(r.a_min <= row.a <= r.a_max for row in rows if row.a is not None for r in stats)
    assert inside / sum(row.a is not None for row in rows) < 4.5
    for r in stats:
        assert r.a_overlaps == sum(o is not r and o.a_min <= r.a_max and r.a_min <= o.a_max for o in stats)


def test_cuts_fit_the_number_of_files():
    assert [L.cuts_per_column(*given) for given in ((16, 2), (12, 2), (7, 2), (64, 3), (5, 1))] == [[4, 4], [3, 4], [1, 7], [4, 4, 4], [5]]
