"""Repeated and broken-off warehouse loads, and facts that refer to dimensions; customers and purchases are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import vault as V
from lakeworks.operators import warehouse as W
from lakeworks.plans import sales_model
from lakeworks.plans.warehouse_refresh import ROW_KEYS, RetailWarehouse

JANUARY, MARCH, MAY = dt.date(2024, 1, 31), dt.date(2024, 3, 31), dt.date(2024, 5, 31)


@pytest.fixture(scope="module")
def staging(spark):
    customers = [(1, "Ann", "A", None, "Gold", JANUARY), (1, "Ann", "B", None, None, MARCH), (2, "Bo", "C", None, "Silver", MAY)]
    products = [("p1", "Pen", "Office", Decimal(1), JANUARY), ("p1", "Pen", "School", Decimal(2), MAY), ("late", "Cup", None, Decimal(3), MAY)]
    purchases = [
        (1, "p1", dt.date(2024, 1, 5), 1, Decimal(10)), (1, "p1", dt.date(2024, 1, 5), 1, Decimal(10)), (1, "late", dt.date(2024, 2, 1), 2, Decimal(7)),
        (1, "p1", MARCH, 1, None), (3, "p1", dt.date(2024, 4, 1), -1, Decimal(-10)), (2, "never", MAY, 1, Decimal(99)), (2, "p1", dt.date(2024, 8, 1), 1, Decimal(5)),
    ]
    return (
        spark.createDataFrame(customers + customers[:1], "customer_id long, name string, address string, contact string, loyalty_tier string, extract_date date"),
        spark.createDataFrame(products, "product_sku string, name string, category string, price decimal(18,2), extract_date date"),
        spark.createDataFrame(purchases, "customer_id long, product_sku string, purchase_date date, quantity int, sales_amount decimal(18,2)"),
    )


REVENUE = {
    (JANUARY, "Office"): 20, (MARCH, "Office"): 20, (MAY, "School"): 10, (MAY, None): 7,
}


def revenue(warehouse):
    return {(r.load_date, r.category): r.revenue for r in warehouse.revenue_by_load().collect()}


def sizes(warehouse):
    return {name: table.count() for name, table in warehouse.tables().items()}


def test_loads_add_only_what_is_new(spark, staging, tmp_path, monkeypatch):
    warehouse = RetailWarehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.load(JANUARY, *staging)
    first = warehouse.tables()["hub_customer"].collect()

    # The second load breaks off after the vault has grown, then runs again.
    write = V.write_tables
    monkeypatch.setattr(V, "write_tables", lambda *given: (_ for _ in ()).throw(RuntimeError("made-up failure")))
    with pytest.raises(RuntimeError, match="made-up failure"):
        warehouse.load(MARCH, *staging)
    monkeypatch.setattr(V, "write_tables", write)
    assert [load.load_date for load in warehouse.loads()] == [JANUARY]
    assert revenue(warehouse) == {(JANUARY, "Office"): 20}
    assert warehouse.load(MARCH, *staging)

    assert warehouse.load(MAY, *staging)
    before = sizes(warehouse)
    assert before["fact_purchase"] == before["link_purchase"] == before["pit_purchase"] == 5
    assert not warehouse.load(MARCH, *staging)
    assert sizes(warehouse) == before
    assert revenue(warehouse) == REVENUE
    tables = warehouse.tables()
    assert set(first) <= set(tables["hub_customer"].collect())
    for name, keys in ROW_KEYS.items():
        assert tables[name].select(*keys).distinct().count() == before[name]
    # Purchases after the last extract come with a load that asks for them.
    assert warehouse.load(dt.date(2024, 7, 31), *staging, purchases_up_to=dt.date(2024, 12, 31))
    assert revenue(warehouse)[dt.date(2024, 7, 31), "School"] == 15


def test_a_stored_key_that_means_something_else_stops_the_load(spark, staging, tmp_path, monkeypatch):
    warehouse = RetailWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(JANUARY, *staging)
    # As if all business keys had the same hash.
    monkeypatch.setattr("lakeworks.plans.warehouse_refresh.hash_key", lambda column: F.lit("same"))
    with pytest.raises(V.HashCollisionError):
        warehouse.load(MAY, *staging)
    assert len(warehouse.loads()) == 1


def test_sales_facts_refer_to_dimension_rows(spark, staging, tmp_path):
    folder = str(tmp_path / "tables")
    for name, table in zip(("customer_extracts", "product_catalog", "purchases"), staging):
        table.write.parquet(f"{folder}/{name}.parquet")
    built = sales_model.build_sales_model(spark, folder, str(tmp_path / "model"))
    sales, customers, products = built["fct_sales"], built["dim_customer"], built["dim_product"]
    assert sales.count() == 7
    for dimension, key in ((customers, "CustomerSK"), (products, "ProductSK")):
        assert dimension.select(key).distinct().count() == dimension.count()
        assert dimension.where(f"{key} = 'unknown'").count() == 1
        assert sales.join(dimension, key, "left_anti").count() == 0
    assert products.where("product_sku = 'p1'").first().category == "School"
    report = {(r.loyalty_tier, r.category): (r.sales_lines, r.quantity, r.revenue) for r in sales_model.revenue_by_tier_and_category(sales, customers, products).collect()}
    assert report == {
        # Before a customer's first extract and for unknown customers the tier is null, as after it was taken away.
        (None, "School"): (4, 2, 10), ("Gold", None): (1, 2, 7), ("Silver", None): (1, 1, 99), ("Silver", "School"): (1, 1, 5),
    }


def test_stored_purchases_are_neither_joined_nor_checked_again(spark, staging, tmp_path):
    warehouse = RetailWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(JANUARY, *staging)
    warehouse.load(MAY, *staging)
    tables = warehouse.tables()
    pits = tables["pit_customer"], tables["pit_product"]
    joined = W.pit_purchase(tables["link_purchase"], tables["sat_purchase"], *pits)
    assert sorted(map(repr, W.pit_purchase(tables["fact_purchase"], None, *pits).collect())) == sorted(map(repr, joined.collect()))
    assert sorted(map(repr, tables["pit_purchase"].collect())) == sorted(map(repr, joined.collect()))

    # A made-up new purchase of another customer under a stored key.
    _, _, purchases = staging
    grain = V.purchase_grain(purchases.where("purchase_date = '2024-01-05'")).withColumn(V.CUSTOMER_HK, F.lit("ab"))
    with pytest.raises(V.HashCollisionError, match="link_purchase: 1"):
        warehouse._check_keys(V.retail_vault(*staging, grain), grain)
