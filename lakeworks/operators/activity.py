"""Member activity: typing raw activity text, per-member statistics, engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.parsing import decimal_number, digits_to_long, strict_date


def activity_stats(members: DataFrame, activity: DataFrame, older_than: int = 30) -> DataFrame:
    """For members older than ``older_than``: total and mean activity duration.

    Activity rows are summed per user before the join, so a very busy account
    is reduced on the map side and the join sees one row per user. Members
    with no activity rows drop out; durations that do not parse are null and
    are left out of both total and mean (which are null when none parse).
    """
    parsed = activity.select(
        digits_to_long("user_id").alias("_uid"),
        decimal_number("duration_min").alias("_dur"),
    ).filter(F.col("_uid").isNotNull())
    per_user = parsed.groupBy("_uid").agg(F.sum("_dur").alias("_total"), F.count("_dur").alias("_n"))
    older = members.filter(F.col("age") > older_than).select("id", "name", "region")
    joined = older.join(per_user, F.col("id") == F.col("_uid"), "inner")
    total = F.col("_total").cast("double")
    mean = F.try_divide(total, F.col("_n").cast("double"))
    return joined.select(
        "id",
        "name",
        "region",
        total.alias("total_duration_min"),
        mean.alias("avg_duration_min"),
        (total / 60.0).alias("total_duration_hrs"),
        (mean / 60.0).alias("avg_duration_hrs"),
    )


def engagement(stats: DataFrame, min_total_minutes: float = 50.0) -> DataFrame:
    """Members above ``min_total_minutes`` with score = 1.5 x total hours + mean hours."""
    kept = stats.filter(F.col("total_duration_min") > min_total_minutes)
    return kept.withColumn("engagement_score", 1.5 * F.col("total_duration_hrs") + F.col("avg_duration_hrs"))


def with_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Every member with ``activities``, ``total_duration_min`` and ``last_active``.

    Activity rows are counted per user before the join. Members without any
    have 0 activities; durations and dates that do not parse are left out.
    """
    per_user = (
        activity.select(digits_to_long("user_id").alias("_uid"), decimal_number("duration_min").alias("_dur"), strict_date("activity_date").alias("_day"))
        .where(F.col("_uid").isNotNull())
        .groupBy("_uid")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_dur").cast("double").alias("total_duration_min"), F.max("_day").alias("last_active"))
    )
    joined = members.join(per_user, F.col("id") == F.col("_uid"), "left")
    return joined.select(*members.columns, F.coalesce("_n", F.lit(0)).alias("activities"), "total_duration_min", "last_active")


def retention(members: DataFrame, activity: DataFrame) -> DataFrame:
    """How many members of each cohort are active in each later month.

    A cohort is the members whose first activity falls into the same month.
    Only rows of known members with a real ``yyyy-MM-dd`` date count. Each
    member is reduced to the months they were active in, so a busy account is as
    small as any other.
    """
    months = (
        activity.select(digits_to_long("user_id").alias("id"), F.trunc(strict_date("activity_date"), "month").alias("month"))
        .where(F.col("id").isNotNull() & F.col("month").isNotNull())
        .groupBy("id")
        .agg(F.collect_set("month").alias("months"))
        .join(members.select("id"), "id", "left_semi")
    )
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    # All members of a cohort are active in its own month.
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_members"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "activity_month", size.alias("cohort_members"), "active_members", (F.col("active_members") / size).alias("retention")
    )


# Strict typing with a quarantine -------------------------------------------------

ACTIVITY_COLUMNS = ["user_id", "activity_date", "activity_type", "duration_min"]


def typed_activity(activity: DataFrame) -> DataFrame:
    """Raw activity text with parsed columns and ``reason``: the first column that fails.

    ``reason`` is null for a valid row. Rules: user id is digits (after
    trimming) that fit BIGINT; the date is a real date written exactly
    ``yyyy-MM-dd``; the type is not null; the duration (after trimming) is a
    decimal number >= 0.
    """
    uid = digits_to_long("user_id")
    day = strict_date("activity_date")
    dur = decimal_number("duration_min")
    checks: list[tuple[str, Column]] = [
        ("user_id", uid.isNull()),
        ("activity_date", day.isNull()),
        ("activity_type", F.col("activity_type").isNull()),
        ("duration_min", dur.isNull() | (dur < 0)),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return activity.select(
        *ACTIVITY_COLUMNS,
        uid.alias("parsed_user_id"),
        day.alias("parsed_activity_date"),
        dur.cast("double").alias("parsed_duration_min"),
        reason.alias("reason"),
    )


def valid_activity(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNull()).select(
        F.col("parsed_user_id").alias("user_id"),
        F.col("parsed_activity_date").alias("activity_date"),
        "activity_type",
        F.col("parsed_duration_min").alias("duration_min"),
    )


def quarantined_activity(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNotNull()).select(*ACTIVITY_COLUMNS, "reason")
