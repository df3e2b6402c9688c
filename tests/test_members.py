"""Member activity statistics, engagement and strict typing on made-up rows."""

from __future__ import annotations

import os

from lakeworks.operators import activity as A

MEMBERS = "id BIGINT, name STRING, age INT, region STRING"
ACTIVITY = "user_id STRING, activity_date STRING, activity_type STRING, duration_min STRING"


def test_stats_and_engagement(spark):
    members = spark.createDataFrame(
        [(31, "Imke", 44, "Coast"), (32, "Jory", 19, "Hills"), (33, "Kalla", 52, "Delta"), (34, "Lubo", 61, None), (35, "Mina", None, None)],
        MEMBERS,
    )
    activity = spark.createDataFrame(
        [("\t31", "2025-02-03", "swim", "20"), ("31", "2025-02-04", "swim", " 70 "), ("32", "2025-02-03", "row", "40"),
         ("33", "2025-02-03", "row", "12"), ("33", "2025-02-03", "row", "18"), ("33", "2025/02/05", "row", "n/a"),
         ("34", "2025-02-06", "ski", "8"), ("35", "2025-02-06", "ski", "99"), ("x1", "2025-02-06", "ski", "5")],
        ACTIVITY,
    )
    stats = {r.id: r for r in A.activity_stats(members, activity).collect()}
    assert sorted(stats) == [31, 33, 34]
    assert (stats[31].total_duration_min, stats[31].avg_duration_min, stats[31].total_duration_hrs, stats[31].avg_duration_hrs) == (90.0, 45.0, 1.5, 0.75)
    assert (stats[33].total_duration_min, stats[33].avg_duration_min) == (30.0, 15.0)
    engaged = A.engagement(A.activity_stats(members, activity)).collect()
    assert [(r.id, r.engagement_score) for r in engaged] == [(31, 3.0)]


def test_quarantine_names_first_failing_column(spark):
    rows = [
        ("1", "2025-01-01", "run", "1.5"),
        (" 2 ", "2025-02-30", "run", "x"),
        ("99999999999999999999", "2025-01-01", "run", "1"),
        ("3", "2025/01/01", None, "1"),
        ("4", "2025-01-01", None, "1"),
        ("5", "2025-01-01", "run", "-1"),
        ("6", "2025-01-01", "run", " 2 "),
    ]
    typed = A.typed_activity(spark.createDataFrame(rows, ACTIVITY))
    reasons = [r.reason for r in typed.collect()]
    assert reasons == [None, "activity_date", "user_id", "activity_date", "activity_type", "duration_min", None]
    valid = A.valid_activity(typed).collect()
    assert [(r.user_id, str(r.activity_date), r.duration_min) for r in valid] == [(1, "2025-01-01", 1.5), (6, "2025-01-01", 2.0)]
    assert A.quarantined_activity(typed).count() + len(valid) == len(rows)
