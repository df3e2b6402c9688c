"""Data Vault loading: hubs, links, satellites and hash-key validation.

Every vault row carries three audit columns: ``Load_Date``, ``Record_Source``
and ``Batch_ID``. Hash keys are lowercase hex SHA-256 of the business key text
(see :func:`lakeworks.functions.keys.hash_key`).

All operators are single aggregations or projections, so Spark pre-aggregates
on the map side before shuffling; a hot business key (a busy account, a
best-selling product) is reduced locally instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.keys import hash_key, iso_date
from lakeworks.session import path_exists

RECORD_SOURCE = "RetailSystem"
AUDIT_COLUMNS = ["Load_Date", "Record_Source", "Batch_ID"]


def audit(load_date: Column, record_source: str = RECORD_SOURCE, batch_id: int | Column = 1) -> list[Column]:
    """The three audit columns for a load."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return [
        load_date.cast("date").alias("Load_Date"),
        F.lit(record_source).alias("Record_Source"),
        bid.cast("int").alias("Batch_ID"),
    ]


def hub(
    stage: DataFrame,
    business_key: str,
    hash_name: str,
    load_date: str,
    record_source: str = RECORD_SOURCE,
    batch_id: int = 1,
) -> DataFrame:
    """One row per distinct business key, dated by its first appearance."""
    first_seen = stage.groupBy(business_key).agg(F.min(load_date).alias("_first"))
    return first_seen.select(
        hash_key(business_key).alias(hash_name),
        F.col(business_key),
        *audit(F.col("_first"), record_source, batch_id),
    )


def satellite(
    stage: DataFrame,
    business_key: str,
    hash_name: str,
    attributes: Sequence[str],
    load_date: str,
    record_source: str = RECORD_SOURCE,
    batch_id: int = 1,
) -> DataFrame:
    """Attributes as delivered per business key and load date; exact repeats collapse."""
    delivered = stage.select(business_key, *attributes, load_date).dropDuplicates([business_key, load_date])
    return delivered.select(
        hash_key(business_key).alias(hash_name),
        *attributes,
        *audit(F.col(load_date), record_source, batch_id),
    )


# Purchase link -----------------------------------------------------------

CUSTOMER_HK = "Hub_Customer_HK"
PRODUCT_HK = "Hub_Product_HK"
PURCHASE_HK = "Link_Purchase_HK"


def purchase_link_key(customer_id: Column | str, product_sku: Column | str, purchase_date: Column | str) -> Column:
    """Link key: hash of customer hash, product hash and the ISO date, no separator."""
    return hash_key(hash_key(customer_id), hash_key(product_sku), iso_date(purchase_date))


def purchase_grain(purchases: DataFrame) -> DataFrame:
    """Purchases summed to the link grain (customer, product, date).

    ``quantity`` sums every row (returns subtract); ``sales_amount`` sums the
    non-null amounts and is null when all are null. Summing before keying means
    no purchase is lost or multiplied by a later join.
    """
    grain = purchases.groupBy("customer_id", "product_sku", "purchase_date").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    return grain.select(
        purchase_link_key("customer_id", "product_sku", "purchase_date").alias(PURCHASE_HK),
        hash_key("customer_id").alias(CUSTOMER_HK),
        hash_key("product_sku").alias(PRODUCT_HK),
        "customer_id",
        "product_sku",
        "purchase_date",
        "quantity",
        "sales_amount",
    )


def purchase_link(grain: DataFrame, record_source: str = RECORD_SOURCE, batch_id: int = 1) -> DataFrame:
    """One link row per grain row, keyed by both hub keys and the date."""
    return grain.select(PURCHASE_HK, CUSTOMER_HK, PRODUCT_HK, *audit(F.col("purchase_date"), record_source, batch_id))


def purchase_satellite(grain: DataFrame, record_source: str = RECORD_SOURCE, batch_id: int = 1) -> DataFrame:
    """Quantity and amount per link key."""
    return grain.select(
        PURCHASE_HK,
        "purchase_date",
        "quantity",
        "sales_amount",
        *audit(F.col("purchase_date"), record_source, batch_id),
    )


# Retail vault, all six tables ---------------------------------------------

CUSTOMER_ATTRIBUTES = ["name", "address", "contact", "loyalty_tier"]
PRODUCT_ATTRIBUTES = ["name", "category", "price"]


def retail_vault(customers: DataFrame, products: DataFrame, purchases: DataFrame, grain: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six vault tables from the three staging tables, by table name.

    ``grain`` is the purchases summed to the link grain, when the caller has
    it already (the link and its satellite both come from it).
    """
    grain = grain if grain is not None else purchase_grain(purchases)
    return {
        "hub_customer": hub(customers, "customer_id", CUSTOMER_HK, "extract_date"),
        "hub_product": hub(products, "product_sku", PRODUCT_HK, "extract_date"),
        "link_purchase": purchase_link(grain),
        "sat_customer": satellite(customers, "customer_id", CUSTOMER_HK, CUSTOMER_ATTRIBUTES, "extract_date"),
        "sat_product": satellite(products, "product_sku", PRODUCT_HK, PRODUCT_ATTRIBUTES, "extract_date"),
        "sat_purchase": purchase_satellite(grain),
    }


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, str]:
    """Write each table as Parquet under ``folder/<name>``; returns the paths.

    The tables of one layer are independent, so their jobs are submitted
    together: small tables then share the cluster instead of queueing.
    """
    paths = {name: f"{folder}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return paths


def read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, counted by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Hash key validation -------------------------------------------------------


def key_check(stage: DataFrame, hash_col: Column, business_keys: Sequence[str], label: str) -> DataFrame:
    """Repeats and true collisions of a hash key over every staging row.

    A key *repeats* when it is on more than one row; it *collides* when it
    stands for more than one distinct business key. Both are found with one
    partial aggregation: a collision is ``min(key) <> max(key)`` in the group.
    """
    bk = F.struct(*[F.col(c) for c in business_keys])
    per_key = stage.select(hash_col.alias("_hk"), bk.alias("_bk")).groupBy("_hk").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min("_bk") != F.max("_bk")).alias("_collides"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("_collides")).cast("bigint").alias("collisions"),
    ).select(
        F.lit(label).alias("label"),
        "row_count",
        "distinct_keys",
        "repeated_keys",
        "collisions",
        (F.col("repeated_keys") > 0).alias("has_repeats"),
    )


def retail_key_check(customers: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Key check of both hubs and the purchase link, over staging rows before dedup."""
    return (
        key_check(customers, hash_key("customer_id"), ["customer_id"], "hub_customer")
        .unionByName(key_check(products, hash_key("product_sku"), ["product_sku"], "hub_product"))
        .unionByName(
            key_check(
                purchases,
                purchase_link_key("customer_id", "product_sku", "purchase_date"),
                ["customer_id", "product_sku", "purchase_date"],
                "link_purchase",
            )
        )
    )


class HashCollisionError(RuntimeError):
    """A hash key stands for more than one business key."""


def assert_no_collisions(report: DataFrame) -> None:
    """Fail when any label of a key check reports a collision."""
    bad = report.filter(F.col("collisions") > 0).select("label", "collisions").collect()
    if bad:
        raise HashCollisionError(", ".join(f"{r.label}: {r.collisions}" for r in bad))


def passed_key_check(report: DataFrame, path: str) -> DataFrame:
    """Write a key check to ``path`` and return it; a collision is an error, and the report stays for a look."""
    report.write.parquet(path)
    saved = report.sparkSession.read.parquet(path)
    assert_no_collisions(saved)
    return saved


# Incremental hub loading ----------------------------------------------------


def append_new_keys(
    spark: SparkSession,
    hub_path: str,
    batch: DataFrame,
    business_key: str,
    hash_name: str,
    load_date,
    batch_id: int,
    record_source: str = RECORD_SOURCE,
) -> None:
    """Append to the hub at ``hub_path`` the keys of ``batch`` it does not hold yet.

    Existing rows never change, so loading the same batch twice adds nothing.
    """
    rows = batch.select(business_key).distinct().select(
        hash_key(business_key).alias(hash_name),
        F.col(business_key),
        *audit(F.lit(load_date), record_source, batch_id),
    )
    append_new_rows(spark, hub_path, rows, [hash_name])


def append_new_rows(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], among: Column | None = None, distinct: bool = False) -> None:
    """Append to the vault table at ``path`` the rows whose ``keys`` it does not hold yet.

    ``among`` is a condition that all stored rows with one of these keys meet,
    such as a range of dates, so that the others needn't be read. ``distinct``
    says that no two of ``rows`` have the same keys.

    Works for hubs (hash key), links (link key) and satellites (hash key and
    load date). Existing rows never change, so a reload adds nothing; the
    anti join shuffles both sides on the key, or broadcasts a small table. It
    is left out where no stored row can have one of the keys.
    """
    fresh = rows if distinct else rows.dropDuplicates(list(keys))
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        existing = (existing if among is None else existing.where(among)).select(*keys)
        if among is None or not existing.isEmpty():
            fresh = fresh.join(existing, list(keys), "left_anti")
    fresh.write.mode("append").parquet(path)
