"""Parking stay pricing: the zone's hourly rate times the stay's exact hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.timeparts import round_half_even_div, seconds_between
from lakeworks.operators.relational import broadcast_if_small

MICROS_PER_HOUR = 3_600_000_000
# A tariff table is a short list of zones; a larger one is joined by shuffle.
MAX_TARIFF_ROWS = 100_000


def split_stays(stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct stays split into (valid, rejected); rejected stays end before they start."""
    distinct = stays.dropDuplicates(["stay_id"])
    ends_early = F.coalesce(F.col("exit_time") < F.col("entry_time"), F.lit(False))
    return distinct.filter(~ends_early), distinct.filter(ends_early)


def price_stays(stays: DataFrame, tariffs: DataFrame, max_tariff_rows: int = MAX_TARIFF_ROWS) -> DataFrame:
    """Add ``hours`` and ``fee`` to valid stays.

    ``fee`` = rate x exact hours rounded to cents, ties to even, computed in
    integer microsecond-cents so no rounding error creeps in. Zones match
    exactly; unknown zones and open stays get a null fee. The tariff table is
    broadcast once its size is proven small.
    """
    rates = broadcast_if_small(tariffs.select("zone_id", "rate"), max_tariff_rows)
    priced = stays.join(rates, "zone_id", "left")
    micros = F.unix_micros(F.col("exit_time")) - F.unix_micros(F.col("entry_time"))
    # cents = rate * micros / (micros per hour / 100)
    cents = round_half_even_div(F.col("rate").cast("long") * micros, MICROS_PER_HOUR // 100)
    return priced.select(
        *stays.columns,
        (seconds_between("entry_time", "exit_time") / 3600.0).alias("hours"),
        (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("fee"),
    )


def zone_fee_totals(priced: DataFrame) -> DataFrame:
    """Per zone: total fee and the number of stays with a fee; zones without fees drop out."""
    totals = priced.groupBy("zone_id").agg(F.sum("fee").alias("total_fee"), F.count("fee").alias("stays"))
    return totals.filter(F.col("stays") > 0)


def top_zones(priced: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` zones with the largest total fee, ties by zone id; ranked 1..n.

    The ranking runs after the limit, on at most ``n`` rows.
    """
    best = zone_fee_totals(priced).orderBy(F.col("total_fee").desc(), F.col("zone_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_fee").desc(), F.col("zone_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "zone_id", F.col("total_fee").cast("decimal(28,2)").alias("total_fee"), "stays")


def fee_reconciliation(priced: DataFrame) -> DataFrame:
    """Per zone: what stays paid against their tariff fee.

    Only stays with both a fee and a paid amount count. A plain aggregate by
    zone with a partial step; the fleet vehicle's many stays add no skew.
    """
    both = priced.filter(F.col("fee").isNotNull() & F.col("paid_amount").isNotNull())
    agg = both.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("priced_stays"),
        F.sum("fee").cast("decimal(28,2)").alias("total_fee"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("total_paid"),
    )
    return agg.withColumn("paid_minus_fee", (F.col("total_paid") - F.col("total_fee")).cast("decimal(28,2)"))
