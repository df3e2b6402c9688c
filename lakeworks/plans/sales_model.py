"""Sales as a dimensional model: customers with their history, products as they are now, one fact per purchase line.

Dimension rows have surrogate keys, and facts refer to nothing else. Each
dimension has a row for what isn't known, so that every fact finds its
dimension rows by plain joins and no purchase is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.keys import surrogate_key
from lakeworks.operators import scd2
from lakeworks.operators.relational import latest_per_key
from lakeworks.operators.vault import read_tables, write_tables
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

# Surrogate key of the row for unknown members; no hash looks like it.
UNKNOWN = "unknown"


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension and a row for unknown members, in which all but the key is null."""
    nothing = dimension.sparkSession.range(1).select(
        *[(F.lit(UNKNOWN) if f.name == key else F.lit(None).cast(f.dataType)).alias(f.name) for f in dimension.schema]
    )
    return dimension.unionByName(nothing)


def dim_product(catalog: DataFrame) -> DataFrame:
    """One row per SKU with the values of its latest catalog row; nothing is kept of earlier ones."""
    latest = latest_per_key(catalog.select("product_sku", "name", "category", "price", "extract_date"), ["product_sku"], ["extract_date"])
    return latest.select(surrogate_key("product_sku").alias("ProductSK"), "product_sku", "name", "category", "price")


def fct_sales(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per purchase line, with the keys of the customer version valid on its date and of its product.

    ``customers`` and ``products`` should be written tables: Spark then knows
    their size, and can split the purchases of a busy account or best-seller.
    """
    versioned = scd2.version_on(purchases, customers, "customer_id", "purchase_date", ["CustomerSK"])
    keyed = versioned.join(products.select("product_sku", "ProductSK"), "product_sku", "left")
    return keyed.select(
        *[F.coalesce(key, F.lit(UNKNOWN)).alias(key) for key in ("CustomerSK", "ProductSK")], "purchase_date", "quantity", "sales_amount"
    )


def build_sales_model(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Write ``dim_customer``, ``dim_product`` and ``fct_sales`` under ``out``; returns them read back."""
    dimensions = {
        "dim_customer": with_unknown(scd2.history_from_extracts(read_table(spark, folder, "customer_extracts")), "CustomerSK"),
        "dim_product": with_unknown(dim_product(read_table(spark, folder, "product_catalog")), "ProductSK"),
    }
    built = read_tables(spark, write_tables(dimensions, out))
    facts = fct_sales(read_table(spark, folder, "purchases"), built["dim_customer"], built["dim_product"])
    return built | read_tables(spark, write_tables({"fct_sales": facts}, out))


def revenue_by_tier_and_category(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines, quantity and revenue per loyalty tier at the time of purchase and current category.

    Lines are summed per pair of keys before the joins, so that busy accounts
    and best-sellers are small by then.
    """
    pairs = sales.groupBy("CustomerSK", "ProductSK").agg(
        F.count(F.lit(1)).alias("sales_lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("revenue")
    )
    described = pairs.join(customers.select("CustomerSK", F.col("LoyaltyTier").alias("loyalty_tier")), "CustomerSK").join(
        products.select("ProductSK", "category"), "ProductSK"
    )
    return described.groupBy("loyalty_tier", "category").agg(
        F.sum("sales_lines").alias("sales_lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def sales_dimensional_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales model and report it by loyalty tier and category."""
    built = build_sales_model(spark, folder, scratch_dir(spark, "sales-model"))
    return revenue_by_tier_and_category(built["fct_sales"], built["dim_customer"], built["dim_product"])


SALES_DIMENSIONAL_MODEL_SQL = """
WITH p AS (SELECT row_number() OVER () AS line, * FROM purchases),
c AS (SELECT DISTINCT ON (product_sku) product_sku, category FROM product_catalog ORDER BY product_sku, extract_date DESC),
t AS (SELECT DISTINCT ON (p.line) p.line, e.loyalty_tier
      FROM p JOIN customer_extracts e ON e.customer_id = p.customer_id AND e.extract_date <= p.purchase_date ORDER BY p.line, e.extract_date DESC)
SELECT t.loyalty_tier, c.category, count(*) AS sales_lines, CAST(sum(p.quantity) AS BIGINT) AS quantity, CAST(sum(p.sales_amount) AS DECIMAL(38,2)) AS revenue
FROM p LEFT JOIN t USING (line) LEFT JOIN c ON c.product_sku = p.product_sku
GROUP BY t.loyalty_tier, c.category
"""
