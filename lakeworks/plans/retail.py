"""Retail jobs: Data Vault load, PIT tables, star schema and reports.

Each job takes a Spark session and the folder that holds the staging tables
(``customer_extracts``, ``product_catalog``, ``purchases``) and returns a
DataFrame. Jobs that the warehouse persists write their tables under a fresh
folder of the shared checkpoint location and return data read back from it.

The ``*_SQL`` constants state the same results in plain SQL over the staging
tables; the test suite compares each job with its statement.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import vault as V
from lakeworks.operators import warehouse as W
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table


def _staging(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "customer_extracts"),
        read_table(spark, folder, "product_catalog"),
        read_table(spark, folder, "purchases"),
    )


# Vault ---------------------------------------------------------------------


def vault_hub_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hub: one row per customer id, dated by its first extract."""
    customers = read_table(spark, folder, "customer_extracts")
    return V.hub(customers, "customer_id", V.CUSTOMER_HK, "extract_date")


def vault_hub_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product hub: one row per SKU, dated by its first catalog extract."""
    products = read_table(spark, folder, "product_catalog")
    return V.hub(products, "product_sku", V.PRODUCT_HK, "extract_date")


def vault_link_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase link: one row per customer, product and purchase date."""
    return V.purchase_link(V.purchase_grain(read_table(spark, folder, "purchases")))


def vault_sat_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer satellite: attributes per customer and extract."""
    customers = read_table(spark, folder, "customer_extracts")
    return V.satellite(customers, "customer_id", V.CUSTOMER_HK, V.CUSTOMER_ATTRIBUTES, "extract_date")


def vault_sat_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product satellite: name, category and price per SKU and extract."""
    products = read_table(spark, folder, "product_catalog")
    return V.satellite(products, "product_sku", V.PRODUCT_HK, V.PRODUCT_ATTRIBUTES, "extract_date")


def vault_sat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase link satellite: quantity and amount summed to the link grain."""
    return V.purchase_satellite(V.purchase_grain(read_table(spark, folder, "purchases")))


def load_vault(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, DataFrame]:
    """Write the six vault tables and return them read back from storage."""
    out = out or scratch_dir(spark, "vault")
    paths = V.write_tables(V.retail_vault(*_staging(spark, folder)), out)
    return V.read_tables(spark, paths)


def retail_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault and report the row count of each written table."""
    return V.row_counts(spark, load_vault(spark, folder))


def vault_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated hash keys and true collisions per hub and link, over staging rows.

    The report is written first; the job then fails if any key has a collision.
    """
    return V.passed_key_check(V.retail_key_check(*_staging(spark, folder)), scratch_dir(spark, "key-check"))


def vault_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer hub one extract at a time, in date order, adding only new keys."""
    customers = read_table(spark, folder, "customer_extracts")
    hub_path = f"{scratch_dir(spark, 'hub-incremental')}/hub_customer"
    dates = [r.extract_date for r in customers.select("extract_date").distinct().orderBy("extract_date").collect()]
    for load_number, date in enumerate(dates, start=1):
        batch = customers.filter(F.col("extract_date") == F.lit(date))
        V.append_new_keys(spark, hub_path, batch, "customer_id", V.CUSTOMER_HK, date, load_number)
    return spark.read.parquet(hub_path)


# PIT tables and star -------------------------------------------------------


# What each warehouse table is built from.
DEPENDS_ON = {
    "pit_customer": ["hub_customer", "sat_customer"],
    "pit_product": ["hub_product", "sat_product"],
    "pit_purchase": ["link_purchase", "sat_purchase", "pit_customer", "pit_product"],
    "dim_customer": ["pit_customer"],
    "dim_product": ["pit_product"],
    "fact_purchase": ["link_purchase", "sat_purchase"],
}
VAULT_TABLES = ["hub_customer", "hub_product", "link_purchase", "sat_customer", "sat_product", "sat_purchase"]
PIT_TABLES = ["pit_customer", "pit_product", "pit_purchase"]
STAR_TABLES = ["dim_customer", "dim_product", "fact_purchase"]
KEYED_TABLES = ["hub_customer", "hub_product", "link_purchase"]

# Tables above the vault, from those they depend on.
BUILDERS = {
    "pit_customer": lambda t: W.pit(t["hub_customer"], t["sat_customer"], V.CUSTOMER_HK),
    "pit_product": lambda t: W.pit(t["hub_product"], t["sat_product"], V.PRODUCT_HK),
    "pit_purchase": lambda t: W.pit_purchase(t["link_purchase"], t["sat_purchase"], t["pit_customer"], t["pit_product"]),
    "dim_customer": lambda t: W.dimension(t["pit_customer"], W.DIM_CUSTOMER_COLUMNS),
    "dim_product": lambda t: W.dimension(t["pit_product"], W.DIM_PRODUCT_COLUMNS),
    "fact_purchase": lambda t: W.fact(t["link_purchase"], t["sat_purchase"]),
}
# Each layer reads only tables of earlier ones.
LAYERS = [["pit_customer", "pit_product"], ["pit_purchase"], STAR_TABLES]


def _needed(targets: list[str]) -> set[str]:
    needed, todo = set(), list(targets)
    while todo:
        t = todo.pop()
        if t not in needed:
            needed.add(t)
            todo.extend(DEPENDS_ON.get(t, []))
    return needed


def load_warehouse(spark: SparkSession, folder: str, targets: list[str] | None = None, out: str | None = None) -> dict[str, DataFrame]:
    """Vault, PIT tables and star, each layer written as Parquet and read back.

    Joins therefore start from plain files of known size, so that adaptive
    execution chooses their partitions and splits busy accounts and products.
    Only the tables ``targets`` depend on are built (all when None). When a
    star table is built, the hash keys of the hubs and links it uses are
    validated first; a true collision stops the load.
    """
    needed = _needed(targets or PIT_TABLES + STAR_TABLES)
    out = out or scratch_dir(spark, "warehouse")
    customers, products, purchases = _staging(spark, folder)
    labels = [t for t in KEYED_TABLES if t in needed] if any(t in needed for t in STAR_TABLES) else []
    report = V.retail_key_check(customers, products, purchases).filter(F.col("label").isin(labels))
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The key check reads only staging tables, so it runs beside the writes.
        checked = pool.submit(V.assert_no_collisions, report) if labels else None
        # The link and its satellite both come from the purchase grain: keep
        # it while the vault is written so purchases are aggregated once.
        grain = V.purchase_grain(purchases)
        shared = "link_purchase" in needed and "sat_purchase" in needed
        if shared:
            grain.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            vault = V.retail_vault(customers, products, purchases, grain)
            built = V.read_tables(spark, V.write_tables({t: vault[t] for t in VAULT_TABLES if t in needed}, f"{out}/vault"))
        finally:
            if shared:
                grain.unpersist()
        for layer in LAYERS:
            if layer is STAR_TABLES and checked is not None:
                checked.result()
            tables = {t: BUILDERS[t](built) for t in layer if t in needed}
            if tables:
                built |= V.read_tables(spark, V.write_tables(tables, f"{out}/{'star' if layer is STAR_TABLES else 'pit'}"))
    return built


def _pit_on_vault(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A PIT table computed on the written tables it reads."""
    return BUILDERS[name](load_warehouse(spark, folder, DEPENDS_ON[name]))


def pit_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer PIT: hub joined to each customer's latest satellite row."""
    return _pit_on_vault(spark, folder, "pit_customer")


def pit_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product PIT: hub joined to each SKU's latest satellite row."""
    return _pit_on_vault(spark, folder, "pit_product")


def pit_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase PIT: link joined to its satellite and both hub PITs."""
    return _pit_on_vault(spark, folder, "pit_purchase")


PIT_AS_OF = dt.date(2024, 6, 30)


def pit_customer_as_of(spark: SparkSession, folder: str, as_of: dt.date = PIT_AS_OF) -> DataFrame:
    """Customers as they stood on ``as_of`` (2024-06-30 by default)."""
    customers = read_table(spark, folder, "customer_extracts")
    hub = V.hub(customers, "customer_id", V.CUSTOMER_HK, "extract_date")
    sat = V.satellite(customers, "customer_id", V.CUSTOMER_HK, V.CUSTOMER_ATTRIBUTES, "extract_date")
    return W.customer_snapshot(hub, sat, as_of)


def star_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, written through its vault and PIT tables and read back."""
    return load_warehouse(spark, folder, ["dim_customer"])["dim_customer"]


def star_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, written through its vault and PIT tables and read back."""
    return load_warehouse(spark, folder, ["dim_product"])["dim_product"]


def star_fact_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase fact, written from the purchase link and its satellite and read back."""
    return load_warehouse(spark, folder, ["fact_purchase"])["fact_purchase"]


def star_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: stage, vault, PIT, star, then sales amount per current product category."""
    wh = load_warehouse(spark, folder)
    return W.revenue_by(wh["fact_purchase"], wh["dim_product"], V.PRODUCT_HK, "category")


def star_customer_purchases(spark: SparkSession, folder: str, customer_name: str | None = None) -> DataFrame:
    """Purchases of the customers with the given current name, from the star.

    Without a name, the current name of the lowest customer id is used, so the
    report always has a customer to show.
    """
    customers = read_table(spark, folder, "customer_extracts")
    hub = V.hub(customers, "customer_id", V.CUSTOMER_HK, "extract_date")
    sat = V.satellite(customers, "customer_id", V.CUSTOMER_HK, V.CUSTOMER_ATTRIBUTES, "extract_date")
    dim = W.dimension(W.pit(hub, sat, V.CUSTOMER_HK), W.DIM_CUSTOMER_COLUMNS)
    name = customer_name if customer_name is not None else W.name_of_first_customer(dim)
    return W.purchases_of(read_table(spark, folder, "purchases"), dim, name)


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity times each SKU's latest list price, summed per category."""
    return W.order_revenue(read_table(spark, folder, "purchases"), read_table(spark, folder, "product_catalog"))


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories that customers buy on the same day, and how much more often than chance."""
    return W.bought_together(read_table(spark, folder, "purchases"), read_table(spark, folder, "product_catalog"))


# Equivalent SQL over the staging tables ------------------------------------

CATEGORY_REVENUE_SQL = """
WITH latest AS (
  SELECT product_sku, category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY extract_date DESC) AS rn
    FROM product_catalog) WHERE rn = 1)
SELECT l.category, CAST(sum(p.sales_amount) AS DECIMAL(38,2)) AS revenue
FROM purchases p JOIN latest l USING (product_sku)
GROUP BY l.category
"""

ORDER_REVENUE_SQL = """
WITH latest AS (
  SELECT product_sku, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY extract_date DESC) AS rn
    FROM product_catalog) WHERE rn = 1)
SELECT l.category, CAST(sum(p.quantity * l.price) AS DECIMAL(38,2)) AS revenue
FROM purchases p JOIN latest l USING (product_sku)
GROUP BY l.category
"""

HUB_CUSTOMER_SQL = """
SELECT sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, customer_id,
       min(extract_date) AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM customer_extracts GROUP BY customer_id
"""

HUB_PRODUCT_SQL = """
SELECT sha256(product_sku) AS Hub_Product_HK, product_sku,
       min(extract_date) AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM product_catalog GROUP BY product_sku
"""

LINK_PURCHASE_SQL = """
SELECT sha256(sha256(CAST(customer_id AS VARCHAR)) || sha256(product_sku) || strftime(purchase_date, '%Y-%m-%d')) AS Link_Purchase_HK,
       sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, sha256(product_sku) AS Hub_Product_HK,
       purchase_date AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM (SELECT DISTINCT customer_id, product_sku, purchase_date FROM purchases)
"""

SAT_CUSTOMER_SQL = """
SELECT DISTINCT sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, name, address, contact, loyalty_tier,
       extract_date AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM customer_extracts
"""

SAT_PRODUCT_SQL = """
SELECT DISTINCT sha256(product_sku) AS Hub_Product_HK, name, category, price,
       extract_date AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM product_catalog
"""

SAT_PURCHASE_SQL = """
SELECT sha256(sha256(CAST(customer_id AS VARCHAR)) || sha256(product_sku) || strftime(purchase_date, '%Y-%m-%d')) AS Link_Purchase_HK,
       purchase_date, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount,
       purchase_date AS Load_Date, 'RetailSystem' AS Record_Source, 1 AS Batch_ID
FROM purchases GROUP BY customer_id, product_sku, purchase_date
"""

VAULT_ROW_COUNTS_SQL = """
SELECT 'hub_customer' AS table_name, count(DISTINCT customer_id) AS row_count FROM customer_extracts
UNION ALL SELECT 'hub_product', count(DISTINCT product_sku) FROM product_catalog
UNION ALL SELECT 'link_purchase', count(*) FROM (SELECT DISTINCT customer_id, product_sku, purchase_date FROM purchases)
UNION ALL SELECT 'sat_customer', count(*) FROM (SELECT DISTINCT customer_id, extract_date FROM customer_extracts)
UNION ALL SELECT 'sat_product', count(*) FROM (SELECT DISTINCT product_sku, extract_date FROM product_catalog)
UNION ALL SELECT 'sat_purchase', count(*) FROM (SELECT DISTINCT customer_id, product_sku, purchase_date FROM purchases)
"""

KEY_CHECK_SQL = """
WITH k AS (
  SELECT 'hub_customer' AS label, sha256(CAST(customer_id AS VARCHAR)) AS hk, CAST(customer_id AS VARCHAR) AS bk FROM customer_extracts
  UNION ALL SELECT 'hub_product', sha256(product_sku), product_sku FROM product_catalog
  UNION ALL SELECT 'link_purchase',
    sha256(sha256(CAST(customer_id AS VARCHAR)) || sha256(product_sku) || strftime(purchase_date, '%Y-%m-%d')),
    CAST(customer_id AS VARCHAR) || chr(31) || product_sku || chr(31) || CAST(purchase_date AS VARCHAR) FROM purchases),
g AS (SELECT label, hk, count(*) AS n, count(DISTINCT bk) AS nb FROM k GROUP BY label, hk)
SELECT label, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE nb > 1) AS collisions,
       count(*) FILTER (WHERE n > 1) > 0 AS has_repeats
FROM g GROUP BY label
"""

INCREMENTAL_HUB_SQL = """
WITH d AS (SELECT extract_date, dense_rank() OVER (ORDER BY extract_date) AS load_no
           FROM (SELECT DISTINCT extract_date FROM customer_extracts)),
f AS (SELECT customer_id, min(extract_date) AS first_date FROM customer_extracts GROUP BY customer_id)
SELECT sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, customer_id, first_date AS Load_Date,
       'RetailSystem' AS Record_Source, CAST(load_no AS INTEGER) AS Batch_ID
FROM f JOIN d ON f.first_date = d.extract_date
"""

_LATEST_CUSTOMER = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC) AS rn
    FROM customer_extracts) WHERE rn = 1
"""

PIT_CUSTOMER_SQL = f"""
WITH latest AS ({_LATEST_CUSTOMER}),
first AS (SELECT customer_id, min(extract_date) AS first_date FROM customer_extracts GROUP BY customer_id)
SELECT sha256(CAST(l.customer_id AS VARCHAR)) AS Hub_Customer_HK, l.customer_id,
       f.first_date AS Load_Date_x, 'RetailSystem' AS Record_Source_x, 1 AS Batch_ID_x,
       l.name, l.address, l.contact, l.loyalty_tier,
       l.extract_date AS Load_Date_y, 'RetailSystem' AS Record_Source_y, 1 AS Batch_ID_y
FROM latest l JOIN first f USING (customer_id)
"""

PIT_CUSTOMER_AS_OF_SQL = """
SELECT sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, customer_id, name, address, contact, loyalty_tier,
       extract_date AS snapshot_date
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC) AS rn
      FROM customer_extracts WHERE extract_date <= DATE '2024-06-30') WHERE rn = 1
"""

_LATEST_PRODUCT = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY extract_date DESC) AS rn
    FROM product_catalog) WHERE rn = 1
"""

PIT_PRODUCT_SQL = f"""
WITH latest AS ({_LATEST_PRODUCT}),
first AS (SELECT product_sku, min(extract_date) AS first_date FROM product_catalog GROUP BY product_sku)
SELECT sha256(l.product_sku) AS Hub_Product_HK, l.product_sku,
       f.first_date AS Load_Date_x, 'RetailSystem' AS Record_Source_x, 1 AS Batch_ID_x,
       l.name, l.category, l.price,
       l.extract_date AS Load_Date_y, 'RetailSystem' AS Record_Source_y, 1 AS Batch_ID_y
FROM latest l JOIN first f USING (product_sku)
"""

PIT_PURCHASE_SQL = f"""
WITH g AS (SELECT customer_id, product_sku, purchase_date, CAST(sum(quantity) AS BIGINT) AS quantity,
                  CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount
           FROM purchases GROUP BY customer_id, product_sku, purchase_date),
lc AS ({_LATEST_CUSTOMER}),
lp AS ({_LATEST_PRODUCT})
SELECT sha256(sha256(CAST(g.customer_id AS VARCHAR)) || sha256(g.product_sku) || strftime(g.purchase_date, '%Y-%m-%d')) AS Link_Purchase_HK,
       sha256(CAST(g.customer_id AS VARCHAR)) AS Hub_Customer_HK, sha256(g.product_sku) AS Hub_Product_HK,
       lc.customer_id, lc.name AS customer_name, lc.loyalty_tier,
       lp.product_sku, lp.name AS product_name, lp.category, lp.price,
       g.purchase_date, g.quantity, g.sales_amount
FROM g LEFT JOIN lc ON lc.customer_id = g.customer_id LEFT JOIN lp ON lp.product_sku = g.product_sku
"""

DIM_CUSTOMER_SQL = f"""
SELECT sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, customer_id, name, address, contact, loyalty_tier
FROM ({_LATEST_CUSTOMER})
"""

DIM_PRODUCT_SQL = f"""
SELECT sha256(product_sku) AS Hub_Product_HK, product_sku, name, category, price
FROM ({_LATEST_PRODUCT})
"""

FACT_PURCHASE_SQL = """
SELECT sha256(sha256(CAST(customer_id AS VARCHAR)) || sha256(product_sku) || strftime(purchase_date, '%Y-%m-%d')) AS Link_Purchase_HK,
       sha256(CAST(customer_id AS VARCHAR)) AS Hub_Customer_HK, sha256(product_sku) AS Hub_Product_HK,
       purchase_date, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount
FROM purchases GROUP BY customer_id, product_sku, purchase_date
"""

CUSTOMER_PURCHASES_SQL = f"""
SELECT g.customer_id, l.name, g.product_sku, g.purchase_date, CAST(sum(g.quantity) AS BIGINT) AS quantity,
       CAST(sum(g.sales_amount) AS DECIMAL(28,2)) AS sales_amount
FROM purchases g JOIN ({_LATEST_CUSTOMER}) l ON l.customer_id = g.customer_id
WHERE l.name = (SELECT name FROM ({_LATEST_CUSTOMER}) ORDER BY customer_id LIMIT 1)
GROUP BY g.customer_id, l.name, g.product_sku, g.purchase_date
"""

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT p.customer_id, p.purchase_date, l.category
           FROM purchases p JOIN ({_LATEST_PRODUCT}) l USING (product_sku) WHERE p.quantity > 0 AND l.category IS NOT NULL),
c AS (SELECT category, count(*) AS n FROM b GROUP BY category),
t AS (SELECT x.category AS a, y.category AS b, count(*) AS n FROM b x JOIN b y USING (customer_id, purchase_date) WHERE x.category < y.category GROUP BY ALL)
SELECT t.a AS category_a, t.b AS category_b, ca.n AS baskets_a, cb.n AS baskets_b, t.n AS baskets_both,
       CAST(t.n AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, purchase_date FROM b)) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM t JOIN c ca ON ca.category = t.a JOIN c cb ON cb.category = t.b
"""
