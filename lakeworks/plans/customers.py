"""Customer history jobs: a type 2 customer dimension built from the extracts.

Only address and loyalty tier are tracked; a name-only or contact-only change
does not open a version. Every load writes a new dimension folder under the
shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import scd2
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

FIRST_EXTRACT = dt.date(2024, 1, 31)
SECOND_EXTRACT = dt.date(2024, 3, 31)


def _extract_dates(extracts: DataFrame) -> list[dt.date]:
    """The distinct extract dates, ascending (one small row per extract)."""
    return [r.extract_date for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]


def scd2_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed customers of the second extract against the first load."""
    extracts = read_table(spark, folder, "customer_extracts")
    dim = scd2.replay(spark, extracts, [FIRST_EXTRACT], scratch_dir(spark, "scd2-changes"))
    return scd2.detect_changes(dim, scd2.customer_source(extracts, SECOND_EXTRACT))


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """First load from the first extract, then one merge of the second extract."""
    extracts = read_table(spark, folder, "customer_extracts")
    return scd2.replay(spark, extracts, [FIRST_EXTRACT, SECOND_EXTRACT], scratch_dir(spark, "scd2-merge"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after merging every extract in date order."""
    extracts = read_table(spark, folder, "customer_extracts")
    return scd2.replay(spark, extracts, _extract_dates(extracts), scratch_dir(spark, "scd2-history"))


def scd2_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Full type 2 history over all extracts, expired rows kept."""
    return customer_history(spark, folder)


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each customer.

    Built with the single-pass form of the replay, which yields the same
    dimension as merging every extract in order.
    """
    dim = scd2.history_from_extracts(read_table(spark, folder, "customer_extracts"))
    return scd2.current_rows(dim).select("CustomerID", "Name", "Address", "LoyaltyTier", "StartDate")


def purchases_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the customer's address and tier valid on the purchase date.

    The dimension comes from the single-pass form of the replay. It is written
    and read back, so that the join, on the customer with the validity range as
    a condition, has two plain inputs and adaptive execution can split the
    purchases of a busy account.
    """
    purchases = read_table(spark, folder, "purchases")
    path = scratch_dir(spark, "customer-versions")
    scd2.history_from_extracts(read_table(spark, folder, "customer_extracts")).write.parquet(path)
    dim = spark.read.parquet(path)
    joined = scd2.version_on(purchases, dim, "customer_id", "purchase_date", ["Address", "LoyaltyTier"])
    return joined.select(
        "customer_id",
        "product_sku",
        "purchase_date",
        "quantity",
        "sales_amount",
        F.col("Address").alias("address"),
        F.col("LoyaltyTier").alias("loyalty_tier"),
        F.col("_vstart").alias("version_start"),
    )


def customer_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date: customers delivered and how many were new, changed or unchanged."""
    return scd2.load_audit(read_table(spark, folder, "customer_extracts"))


# Equivalent SQL. A version starts at a customer's first extract row
# and wherever the tracked columns differ from the customer's previous extract
# row; this equals merging the extracts one by one.

def _history_sql(last_date: str) -> str:
    return f"""
WITH src AS (SELECT DISTINCT customer_id, name, address, loyalty_tier, extract_date
             FROM customer_extracts WHERE extract_date <= DATE '{last_date}'),
marked AS (SELECT *, lag(address) OVER w AS pa, lag(loyalty_tier) OVER w AS pt, row_number() OVER w AS rn
           FROM src WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
starts AS (SELECT * FROM marked WHERE rn = 1 OR pa IS DISTINCT FROM address OR pt IS DISTINCT FROM loyalty_tier),
v AS (SELECT *, lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS end_date FROM starts)
SELECT sha256(CAST(customer_id AS VARCHAR) || '|' || CAST(extract_date AS VARCHAR)) AS CustomerSK,
       customer_id AS CustomerID, name AS Name, address AS Address, loyalty_tier AS LoyaltyTier,
       extract_date AS StartDate, end_date AS EndDate, end_date IS NULL AS IsCurrent
FROM v
"""


SCD2_HISTORY_SQL = _history_sql("9999-12-31")

SCD2_MERGE_SQL = _history_sql("2024-03-31")

SCD2_CURRENT_SQL = f"""
SELECT CustomerID, Name, Address, LoyaltyTier, StartDate FROM ({SCD2_HISTORY_SQL}) WHERE IsCurrent
"""

SCD2_CHANGES_SQL = """
WITH e1 AS (SELECT DISTINCT customer_id, address, loyalty_tier FROM customer_extracts WHERE extract_date = DATE '2024-01-31'),
e2 AS (SELECT DISTINCT customer_id, name, address, loyalty_tier FROM customer_extracts WHERE extract_date = DATE '2024-03-31')
SELECT e2.customer_id AS CustomerID, e2.name AS Name, e2.address AS Address, e2.loyalty_tier AS LoyaltyTier,
       CASE WHEN e1.customer_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM e2 LEFT JOIN e1 ON e1.customer_id = e2.customer_id
WHERE e1.customer_id IS NULL OR e1.address IS DISTINCT FROM e2.address OR e1.loyalty_tier IS DISTINCT FROM e2.loyalty_tier
"""

PURCHASES_WITH_VERSION_SQL = f"""
SELECT p.customer_id, p.product_sku, p.purchase_date, p.quantity, p.sales_amount,
       d.Address AS address, d.LoyaltyTier AS loyalty_tier, d.StartDate AS version_start
FROM purchases p LEFT JOIN ({SCD2_HISTORY_SQL}) d
  ON d.CustomerID = p.customer_id AND d.StartDate <= p.purchase_date
 AND (d.EndDate IS NULL OR p.purchase_date < d.EndDate)
"""

LOAD_AUDIT_SQL = """
WITH src AS (SELECT DISTINCT customer_id, address, loyalty_tier, extract_date FROM customer_extracts),
m AS (SELECT *, row_number() OVER w = 1 AS first,
             (lag(address) OVER w IS DISTINCT FROM address) OR (lag(loyalty_tier) OVER w IS DISTINCT FROM loyalty_tier) AS changed
      FROM src WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
d AS (SELECT extract_date, count(*) AS customers, count(*) FILTER (WHERE first) AS new_customers,
             count(*) FILTER (WHERE NOT first AND changed) AS changed, count(*) FILTER (WHERE NOT first AND NOT changed) AS unchanged
      FROM m GROUP BY extract_date)
SELECT extract_date, CAST(row_number() OVER (ORDER BY extract_date) AS INTEGER) AS load_number, customers, new_customers, changed, unchanged
FROM d
"""
