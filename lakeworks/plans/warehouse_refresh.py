"""The retail warehouse kept current, one load after the other.

A load adds what is new to the vault and to the purchase fact, brings the
point-in-time tables and dimensions up to date, and keeps the revenue per
category as it stands then. A ledger has one row per finished load. It tells
which purchases are in already, and a load that it lists isn't done again. A
load that failed halfway isn't listed: it runs again, finds the rows that it had
added, and adds the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.keys import hash_key
from lakeworks.operators import vault as V
from lakeworks.operators import warehouse as W
from lakeworks.plans.retail import BUILDERS, LAYERS
from lakeworks.session import checkpoint_root, path_exists, remove_own_dir, scratch_dir
from lakeworks.sources.tables import read_table

LEDGER_SCHEMA = "load_number INT, load_date DATE, purchases_up_to DATE, folder STRING"
END_OF_TIME = dt.date(9999, 12, 31)

# What tells the rows of each table apart.
ROW_KEYS = {
    "hub_customer": [V.CUSTOMER_HK],
    "hub_product": [V.PRODUCT_HK],
    "sat_customer": [V.CUSTOMER_HK, "Load_Date"],
    "sat_product": [V.PRODUCT_HK, "Load_Date"],
    "link_purchase": [V.PURCHASE_HK],
    "sat_purchase": [V.PURCHASE_HK],
    "fact_purchase": [V.PURCHASE_HK],
}
# The link's rows: one for each row of the purchase grain, whose keys were checked.
PURCHASE_TABLES = ("link_purchase", "sat_purchase", "fact_purchase")
# The fact holds link and satellite joined, so that a load needn't join all earlier purchases again.
REFRESHERS = BUILDERS | {"pit_purchase": lambda t: W.pit_purchase(t["fact_purchase"], None, t["pit_customer"], t["pit_product"])}


def _between(date: str, since: dt.date | None, until: dt.date) -> Column:
    """Dates after ``since``, if given, and up to ``until``."""
    up_to = F.col(date) <= F.lit(until)
    return up_to if since is None else up_to & (F.col(date) > F.lit(since))


class RetailWarehouse:
    """The warehouse in the folder ``path``, which one job at a time loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def loads(self) -> list[Row]:
        """The finished loads, in order."""
        ledger = f"{self.path}/ledger"
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(ledger).orderBy("load_number").collect() if path_exists(self.spark, ledger) else []

    def tables(self) -> dict[str, DataFrame]:
        """Vault, point-in-time tables and star as of the last finished load."""
        current = self.loads()[-1].folder
        refreshed = [name for layer in LAYERS for name in layer if name not in ROW_KEYS]
        return {n: self.spark.read.parquet(f"{self.path}/{n}") for n in ROW_KEYS} | {n: self.spark.read.parquet(f"{current}/{n}") for n in refreshed}

    def revenue_by_load(self) -> DataFrame:
        """Per load and product category: the revenue of all purchases known after that load."""
        return self.spark.read.parquet(*[f"{load.folder}/revenue" for load in self.loads()])

    def load(self, load_date: dt.date, customers: DataFrame, products: DataFrame, purchases: DataFrame, purchases_up_to: dt.date | None = None) -> bool:
        """Add the extract rows of ``load_date`` and the purchases since the last load; False if that load is in the ledger.

        Purchases count up to ``purchases_up_to``, which is the load's own date
        by default. They have to be complete up to that date, since the next
        load starts after it.
        """
        done = self.loads()
        if any(load.load_date == load_date for load in done):
            return False
        number, until = len(done) + 1, purchases_up_to or load_date
        since = done[-1].purchases_up_to if done else None
        folder = f"{self.path}/loads/{number}-{uuid.uuid4().hex[:12]}"

        dated = F.col("extract_date") == F.lit(load_date)
        recent = _between("purchase_date", since, until)
        V.purchase_grain(purchases.where(recent)).write.parquet(f"{folder}/grain")
        grain = self.spark.read.parquet(f"{folder}/grain")
        staged = V.retail_vault(customers.where(dated), products.where(dated), purchases, grain) | {"fact_purchase": grain.select(*W.FACT_COLUMNS)}
        self._check_keys(staged, grain)
        new_purchase = _between("Load_Date", since, until)
        among = {
            "sat_customer": F.col("Load_Date") == F.lit(load_date), "sat_product": F.col("Load_Date") == F.lit(load_date),
            "link_purchase": new_purchase, "sat_purchase": new_purchase, "fact_purchase": recent,
        }
        self._append(staged, among, number)
        remove_own_dir(self.spark, f"{folder}/grain")

        built = {name: self.spark.read.parquet(f"{self.path}/{name}") for name in ROW_KEYS}
        for layer in LAYERS:
            fresh = {name: REFRESHERS[name](built) for name in layer if name not in built}
            built |= V.read_tables(self.spark, V.write_tables(fresh, folder))
        revenue = W.revenue_by(built["fact_purchase"], built["dim_product"], V.PRODUCT_HK, "category")
        revenue.select(F.lit(load_date).alias("load_date"), "category", F.col("revenue").cast("decimal(38,2)").alias("revenue")).write.parquet(f"{folder}/revenue")
        entry = [F.lit(number).alias("load_number"), F.lit(load_date).alias("load_date"), F.lit(until).alias("purchases_up_to"), F.lit(folder).alias("folder")]
        self.spark.range(1, numPartitions=1).select(*entry).write.mode("append").parquet(f"{self.path}/ledger")
        return True

    def _check_keys(self, staged: dict[str, DataFrame], grain: DataFrame) -> None:
        """Stop if a hash key stands for two business keys, among new and stored rows alike."""

        def known(name: str, rows: DataFrame) -> DataFrame:
            path = f"{self.path}/{name}"
            return rows.unionByName(self.spark.read.parquet(path).select(*rows.columns)) if path_exists(self.spark, path) else rows

        def sharing(name: str, rows: DataFrame, key: str) -> DataFrame:
            """New rows, and stored ones with the key of a new one; the other stored ones were checked when they came."""
            path = f"{self.path}/{name}"
            if not path_exists(self.spark, path):
                return rows
            stored, packed = self.spark.read.parquet(path).select(*rows.columns), F.unhex(key).alias("packed")
            shared = stored.select(packed).join(rows.select(packed), "packed", "left_semi").distinct()
            checkpoint_root(self.spark)
            shared = shared.select(F.lower(F.hex("packed")).alias(key)).checkpoint()
            return rows if shared.isEmpty() else rows.unionByName(stored.join(shared, key, "left_semi"))

        parts = ["customer_hk", "product_hk", "purchase_date"]
        links = grain.select(V.PURCHASE_HK, V.CUSTOMER_HK, V.PRODUCT_HK, F.col("purchase_date").alias("Load_Date"))
        report = (
            V.key_check(known("hub_customer", staged["hub_customer"].select("customer_id")), hash_key("customer_id"), ["customer_id"], "hub_customer")
            .unionByName(V.key_check(known("hub_product", staged["hub_product"].select("product_sku")), hash_key("product_sku"), ["product_sku"], "hub_product"))
            .unionByName(V.key_check(sharing("link_purchase", links, V.PURCHASE_HK).toDF("link_hk", *parts), F.col("link_hk"), parts, "link_purchase"))
        )
        V.assert_no_collisions(report)

    def _append(self, staged: dict[str, DataFrame], among: dict[str, Column], number: int) -> None:
        def append(name: str) -> None:
            rows = staged[name].withColumn("Batch_ID", F.lit(number)) if "Batch_ID" in staged[name].columns else staged[name]
            V.append_new_rows(self.spark, f"{self.path}/{name}", rows, ROW_KEYS[name], among.get(name), distinct=name in PURCHASE_TABLES)

        with ThreadPoolExecutor(max_workers=4) as pool:
            for appended in [pool.submit(append, name) for name in staged]:
                appended.result()


def retail_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract in order of date; revenue per category as it stood after each load.

    The last load takes all purchases that are left, later ones included.
    """
    customers, products, purchases = (read_table(spark, folder, name) for name in ("customer_extracts", "product_catalog", "purchases"))
    dates = customers.select("extract_date").union(products.select("extract_date")).distinct().orderBy("extract_date").collect()
    warehouse = RetailWarehouse(spark, scratch_dir(spark, "retail-warehouse"))
    for date, in dates:
        warehouse.load(date, customers, products, purchases, END_OF_TIME if date == dates[-1][0] else None)
    return warehouse.revenue_by_load()


RETAIL_WAREHOUSE_REFRESH_SQL = """
WITH d AS (SELECT extract_date AS load_date FROM customer_extracts UNION SELECT extract_date FROM product_catalog),
l AS (SELECT load_date, load_date = max(load_date) OVER () AS is_last FROM d),
c AS (SELECT DISTINCT ON (l.load_date, p.product_sku) l.load_date, l.is_last, p.product_sku, p.category
      FROM l JOIN product_catalog p ON p.extract_date <= l.load_date ORDER BY l.load_date, p.product_sku, p.extract_date DESC)
SELECT c.load_date, c.category, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS revenue
FROM c JOIN purchases s ON s.product_sku = c.product_sku AND (c.is_last OR s.purchase_date <= c.load_date)
GROUP BY c.load_date, c.category
"""
