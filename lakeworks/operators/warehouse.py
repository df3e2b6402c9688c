"""Point-in-time (PIT) tables and the star schema built on the vault."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.relational import broadcast_if_small, latest_per_key, suffixed
from lakeworks.operators.vault import AUDIT_COLUMNS, CUSTOMER_HK, PRODUCT_HK, PURCHASE_HK, purchase_grain
from lakeworks.session import checkpoint_root


def latest_satellite(sat: DataFrame, hash_name: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each key's satellite row with the greatest ``Load_Date`` (on or before ``as_of``)."""
    if as_of is not None:
        sat = sat.filter(F.col("Load_Date") <= F.lit(as_of).cast("date"))
    return latest_per_key(sat, [hash_name], ["Load_Date"])


def pit(hub: DataFrame, sat: DataFrame, hash_name: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Hub rows inner-joined to their latest satellite row.

    Hub audit columns gain ``_x`` and satellite audit columns ``_y``; hubs with
    no satellite row (on or before ``as_of``) drop out.
    """
    latest = latest_satellite(sat, hash_name, as_of)
    return suffixed(hub, AUDIT_COLUMNS, "_x").join(suffixed(latest, AUDIT_COLUMNS, "_y"), hash_name, "inner")


def customer_snapshot(hub_customer: DataFrame, sat_customer: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Customers as they stood on ``as_of``: attributes of the latest row loaded by then."""
    p = pit(hub_customer, sat_customer, CUSTOMER_HK, as_of)
    return p.select(
        CUSTOMER_HK, "customer_id", "name", "address", "contact", "loyalty_tier", F.col("Load_Date_y").alias("snapshot_date")
    )


def _as_bytes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash keys as bytes, which take half the room of their text when rows are shuffled."""
    return df.withColumns({key: F.unhex(key) for key in keys})


def pit_purchase(link: DataFrame, sat_purchase: DataFrame | None, pit_customer: DataFrame, pit_product: DataFrame) -> DataFrame:
    """Each link row left-joined to its satellite row and both hub PITs.

    The link and its satellite are 1:1 on the link key, so the row count is
    the link's. Without ``sat_purchase``, the rows of ``link`` have the
    satellite's columns already, as those of the fact do. Customer and product
    columns are null for business keys that are in no extract.
    """
    hash_keys = [PURCHASE_HK, CUSTOMER_HK, PRODUCT_HK]
    measures = ["purchase_date", "quantity", "sales_amount"]
    if sat_purchase is None:
        purchases = _as_bytes(link.select(*hash_keys, *measures), hash_keys)
    else:
        purchases = _as_bytes(link.select(*hash_keys), hash_keys).join(_as_bytes(sat_purchase.select(PURCHASE_HK, *measures), [PURCHASE_HK]), PURCHASE_HK, "left")
    cust = pit_customer.select(CUSTOMER_HK, "customer_id", F.col("name").alias("customer_name"), "loyalty_tier")
    prod = pit_product.select(PRODUCT_HK, "product_sku", F.col("name").alias("product_name"), "category", "price")
    joined = purchases.join(_as_bytes(cust, [CUSTOMER_HK]), CUSTOMER_HK, "left").join(_as_bytes(prod, [PRODUCT_HK]), PRODUCT_HK, "left")
    return joined.select(
        *[F.lower(F.hex(key)).alias(key) for key in hash_keys],
        "customer_id",
        "customer_name",
        "loyalty_tier",
        "product_sku",
        "product_name",
        "category",
        "price",
        "purchase_date",
        "quantity",
        "sales_amount",
    )


def dimension(pit_table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A star dimension: a projection of a PIT table."""
    return pit_table.select(*columns)


DIM_CUSTOMER_COLUMNS = [CUSTOMER_HK, "customer_id", "name", "address", "contact", "loyalty_tier"]
DIM_PRODUCT_COLUMNS = [PRODUCT_HK, "product_sku", "name", "category", "price"]
FACT_COLUMNS = [PURCHASE_HK, CUSTOMER_HK, PRODUCT_HK, "purchase_date", "quantity", "sales_amount"]


def fact(link: DataFrame, sat_purchase: DataFrame) -> DataFrame:
    """The purchase fact: keys, date and measures at the link grain."""
    return link.select(PURCHASE_HK, CUSTOMER_HK, PRODUCT_HK).join(sat_purchase, PURCHASE_HK).select(*FACT_COLUMNS)


def revenue_by(fact_table: DataFrame, dim: DataFrame, key: str, attribute: str, measure: str = "sales_amount") -> DataFrame:
    """Sum of ``measure`` per dimension ``attribute``; facts without a dimension row drop out.

    Facts are first summed per dimension key, so the join sees one row per key
    however skewed the facts are (a few products may hold a third of them).
    """
    per_key = fact_table.groupBy(key).agg(F.sum(measure).alias("_m"))
    return per_key.join(dim.select(key, attribute), key, "inner").groupBy(attribute).agg(F.sum("_m").alias("revenue"))


def name_of_first_customer(dim_customer: DataFrame) -> DataFrame:
    """A one-row frame holding the current name of the lowest customer id."""
    return dim_customer.agg(F.min_by("name", "customer_id").alias("name"))


def purchases_of(
    purchases: DataFrame, dim_customer: DataFrame, customer_name: str | DataFrame, max_matching_customers: int = 100_000
) -> DataFrame:
    """Purchases, at the link grain, of the customers whose current name equals ``customer_name`` exactly.

    ``customer_name`` is a literal or a one-column frame of names to match.
    The name filter leaves a handful of customers. They are found first
    (checkpointed, so the dimension is computed once, and broadcast once their
    count is proven small), so that only their purchases are summed.
    """
    if isinstance(customer_name, DataFrame):
        who = dim_customer.join(customer_name.select("name").distinct(), "name", "inner")
    else:
        who = dim_customer.filter(F.col("name") == F.lit(customer_name))
    checkpoint_root(purchases.sparkSession)
    who = broadcast_if_small(who.select("customer_id", "name").checkpoint(eager=True), max_matching_customers)
    theirs = purchases.join(who, "customer_id", "left_semi")
    return purchase_grain(theirs).join(who, "customer_id").select(
        "customer_id", "name", "product_sku", "purchase_date", "quantity", "sales_amount"
    )


def latest_catalog(products: DataFrame) -> DataFrame:
    """Each SKU's row in its latest catalog extract."""
    return latest_per_key(products.select("product_sku", "category", "price", "extract_date"), ["product_sku"], ["extract_date"])


def order_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity x latest list price, summed per category.

    Quantities are summed per SKU before the join, so hot SKUs never skew it
    and the join sees one row per SKU on each side.
    """
    qty = purchases.groupBy("product_sku").agg(F.sum("quantity").cast("decimal(38,0)").alias("_q"))
    priced = qty.join(latest_catalog(products), "product_sku", "inner")
    return priced.groupBy("category").agg(F.sum(F.col("_q") * F.col("price")).cast("decimal(38,2)").alias("revenue"))


def bought_together(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product categories that customers buy on the same day, with their lift over chance.

    A basket is what a customer bought on a date, returns and products without
    a category aside. Baskets with the same categories are counted first, and
    pairs are made once for each such set: there are few of them, however many
    purchases a busy account has.
    """
    kept = purchases.where("quantity > 0").select("customer_id", "purchase_date", "product_sku").distinct()
    categories = latest_catalog(products).where(F.col("category").isNotNull()).select("product_sku", "category")
    baskets = kept.join(categories, "product_sku").groupBy("customer_id", "purchase_date").agg(F.array_sort(F.collect_set("category")).alias("set"))
    sets = baskets.groupBy("set").agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy(F.lit(1))))
    # Each category with itself and all later ones; the pairs with itself count its baskets.
    pairs = F.flatten(F.transform("set", lambda a, i: F.transform(F.slice("set", i + 1, F.size("set")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = sets.select("n", "all", F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b", "all").agg(F.sum("n").alias("both"))
    alone = counts.where("a = b")
    found = (
        counts.where("a <> b")
        .join(alone.select("a", F.col("both").alias("baskets_a")), "a")
        .join(alone.select("b", F.col("both").alias("baskets_b")), "b")
    )
    lift = F.col("both").cast("double") * F.col("all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "baskets_a", "baskets_b", F.col("both").alias("baskets_both"), lift.alias("lift"))
