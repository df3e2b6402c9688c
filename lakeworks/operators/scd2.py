"""Type 2 slowly changing dimensions.

A dimension holds one row per version of a business key: the surrogate key,
the key, its attributes, and the validity ``[StartDate, EndDate)``; the
current version has a null ``EndDate`` and ``IsCurrent`` true. Only the
tracked attributes open a new version, compared null-safely (a change to or
from null counts). Keys missing from a source stay current; nothing is deleted
and expired versions are kept.

A merge is two shuffle joins on the business key (source against current rows,
then the dimension against the changed keys) plus a union; no step collects
data or depends on row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.keys import surrogate_key
from lakeworks.operators.relational import null_safe_differs

KEYS = ["CustomerID"]
TRACKED = ["Address", "LoyaltyTier"]
ATTRIBUTES = ["Name", "Address", "LoyaltyTier"]

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("CustomerSK", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("LoyaltyTier", T.StringType()),
        T.StructField("StartDate", T.DateType()),
        T.StructField("EndDate", T.DateType()),
        T.StructField("IsCurrent", T.BooleanType()),
    ]
)


def empty_dimension(spark: SparkSession, schema: T.StructType = DIMENSION_SCHEMA) -> DataFrame:
    return spark.createDataFrame([], schema)


def current_rows(dim: DataFrame) -> DataFrame:
    """The current version of each key."""
    return dim.filter(F.col("IsCurrent"))


def detect_changes(
    dim: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEYS,
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """Source rows that are new, or differ from the current row in a tracked column.

    Adds ``change``: ``'new'`` or ``'changed'``. Unchanged resends and changes to
    untracked columns do not appear.
    """
    cur = current_rows(dim).select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.lit(True).alias("_present"))
    joined = source.join(cur, list(keys), "left")
    differs = null_safe_differs([F.col(c) for c in tracked], [F.col(f"_cur_{c}") for c in tracked])
    change = F.when(F.col("_present").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(*source.columns, "change")


def merge(
    dim: DataFrame,
    source: DataFrame,
    effective_date: dt.date,
    keys: Sequence[str] = KEYS,
    tracked: Sequence[str] = TRACKED,
    attributes: Sequence[str] = ATTRIBUTES,
    sk_column: str = "CustomerSK",
) -> DataFrame:
    """Apply one source (one row per key) to the dimension, effective on ``effective_date``.

    Changed keys have their current row expired (``EndDate`` = effective date)
    and a new current row inserted; new keys get their first row. The
    surrogate key hashes the business key and the start date, so it is unique
    per version and the same on a rerun.
    """
    eff = F.lit(effective_date).cast("date")
    changes = detect_changes(dim, source, keys, tracked)
    expiring = changes.filter(F.col("change") == "changed").select(*keys).withColumn("_expire", F.lit(True))
    hit = F.coalesce(F.col("_expire"), F.lit(False)) & F.col("IsCurrent")
    kept = dim.join(expiring, list(keys), "left").select(
        *[F.col(c) for c in dim.columns if c not in ("EndDate", "IsCurrent")],
        F.when(hit, eff).otherwise(F.col("EndDate")).alias("EndDate"),
        F.when(hit, F.lit(False)).otherwise(F.col("IsCurrent")).alias("IsCurrent"),
    )
    inserted = changes.select(
        surrogate_key(*keys, eff).alias(sk_column),
        *keys,
        *attributes,
        eff.alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(True).alias("IsCurrent"),
    )
    return kept.select(*dim.columns).unionByName(inserted.select(*dim.columns))


class CurrentRowError(RuntimeError):
    """Some key does not have exactly one current row."""


def check_one_current(dim: DataFrame, keys: Sequence[str] = KEYS) -> None:
    """Raise unless every key has exactly one current row."""
    bad = dim.groupBy(*keys).agg(F.count_if(F.col("IsCurrent")).alias("_n")).filter(F.col("_n") != 1)
    if bad.limit(1).count():
        raise CurrentRowError(f"keys without exactly one current row, e.g. {bad.limit(5).collect()}")


def customer_source(extracts: DataFrame, extract_date: dt.date) -> DataFrame:
    """One extract as a merge source: one row per customer, dimension column names."""
    rows = extracts.filter(F.col("extract_date") == F.lit(extract_date)).dropDuplicates(["customer_id"])
    return rows.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("name").alias("Name"),
        F.col("address").alias("Address"),
        F.col("loyalty_tier").alias("LoyaltyTier"),
    )


def replay(
    spark: SparkSession,
    extracts: DataFrame,
    dates: Sequence[dt.date],
    folder: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge each extract in date order, every load written to its own new location.

    Each load reads the previous dimension and writes the next one to
    ``folder/load=<n>``, never over the one being read; reading it back also
    cuts the lineage. After each load every customer must have exactly one
    current row.
    """
    dim = initial if initial is not None else empty_dimension(spark)
    for n, date in enumerate(sorted(dates), start=1):
        path = f"{folder}/load={n}"
        merge(dim, customer_source(extracts, date), date).write.mode("overwrite").parquet(path)
        dim = spark.read.parquet(path)
        check_one_current(dim)
    return dim


def version_on(facts: DataFrame, dim: DataFrame, fact_key: str, fact_date: str, columns: Sequence[str]) -> DataFrame:
    """Attach to each fact row the dimension version valid on its date.

    A version is valid on d when ``StartDate <= d < EndDate`` (open end when
    current); at most one version matches, and facts with none get nulls.
    The join is an equi-join on the key with the range as an extra condition.
    """
    versions = dim.select(
        F.col(KEYS[0]).alias("_vkey"),
        *[F.col(c) for c in columns],
        F.col("StartDate").alias("_vstart"),
        F.col("EndDate").alias("_vend"),
    )
    cond = (
        (F.col(fact_key) == F.col("_vkey"))
        & (F.col("_vstart") <= F.col(fact_date))
        & (F.col("_vend").isNull() | (F.col(fact_date) < F.col("_vend")))
    )
    return facts.join(versions, cond, "left").drop("_vkey", "_vend")


def history_from_extracts(
    extracts: DataFrame,
    key: str = "customer_id",
    date: str = "extract_date",
    columns: dict[str, str] | None = None,
    tracked: Sequence[str] = ("address", "loyalty_tier"),
) -> DataFrame:
    """The dimension that merging every extract in date order produces, in one pass.

    A version starts at a key's first extract row and wherever a tracked
    column differs (null-safely) from the key's previous extract row; it ends
    where the next version starts. One shuffle by key and a window over each
    key's few extract rows replace one full rewrite of the dimension per
    extract. ``columns`` maps source columns to dimension names.
    """
    columns = columns or {"customer_id": "CustomerID", "name": "Name", "address": "Address", "loyalty_tier": "LoyaltyTier"}
    rows = extracts.select(*columns, date).dropDuplicates([key, date])
    order = Window.partitionBy(key).orderBy(date)
    first = F.row_number().over(order) == 1
    changed = null_safe_differs([F.col(c) for c in tracked], [F.lag(c).over(order) for c in tracked])
    starts = rows.withColumn("_starts", first | changed).filter(F.col("_starts")).drop("_starts")
    versions = starts.withColumn("_end", F.lead(date).over(Window.partitionBy(key).orderBy(date)))
    return versions.select(
        surrogate_key(F.col(key), F.col(date)).alias("CustomerSK"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
        F.col(date).alias("StartDate"),
        F.col("_end").alias("EndDate"),
        F.col("_end").isNull().alias("IsCurrent"),
    )


def load_audit(
    extracts: DataFrame,
    key: str = "customer_id",
    date: str = "extract_date",
    tracked: Sequence[str] = ("address", "loyalty_tier"),
) -> DataFrame:
    """Per extract date: customers delivered, and how many were new, changed or unchanged.

    The classification is the one a merge applies (tracked columns,
    null-safe), computed in one pass with a window over each key's extract
    rows; the final ranking of dates runs on one row per extract.
    """
    rows = extracts.select(key, *tracked, date).dropDuplicates([key, date])
    order = Window.partitionBy(key).orderBy(date)
    first = F.row_number().over(order) == 1
    changed = null_safe_differs([F.col(c) for c in tracked], [F.lag(c).over(order) for c in tracked])
    kinds = rows.withColumn("_first", first).withColumn("_changed", changed)
    per_date = kinds.groupBy(date).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_first")).alias("new_customers"),
        F.count_if(~F.col("_first") & F.col("_changed")).alias("changed"),
        F.count_if(~F.col("_first") & ~F.col("_changed")).alias("unchanged"),
    )
    number = F.row_number().over(Window.orderBy(date)).cast("int")
    return per_date.select(date, number.alias("load_number"), "customers", "new_customers", "changed", "unchanged")
