"""Data Vault, PIT and star on small hand-made staging rows.

All customer, product and purchase rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeworks.functions.keys import hash_key
from lakeworks.operators import vault as V
from lakeworks.operators import warehouse as W

D = dt.date
CUSTOMER_SCHEMA = "customer_id BIGINT, name STRING, address STRING, contact STRING, loyalty_tier STRING, extract_date DATE"
PRODUCT_SCHEMA = "product_sku STRING, name STRING, category STRING, price DECIMAL(18,2), extract_date DATE"
PURCHASE_SCHEMA = "customer_id BIGINT, product_sku STRING, purchase_date DATE, quantity INT, sales_amount DECIMAL(18,2)"


@pytest.fixture()
def staging(spark):
    load = D(2024, 10, 6)
    customers = spark.createDataFrame(
        [
            (11, "Ondine", "Quay 4", "ondine@example.test", "Silver", load),
            (12, "Tarek", "Mill Lane 19", None, None, load),
            (13, "Wren", None, "wren@example.test", "Gold", load),
            (14, "Ysolde", "Hilltop", "ysolde@example.test", None, load),
        ],
        CUSTOMER_SCHEMA,
    )
    products = spark.createDataFrame(
        [
            ("KET-3", "Kettle", "Kitchen", Decimal("18.50"), load),
            ("LAM-8", "Reading lamp", "Lighting", Decimal("42.00"), load),
            ("PAN-1", "Frying pan", "Kitchen", Decimal("27.25"), load),
        ],
        PRODUCT_SCHEMA,
    )
    purchases = spark.createDataFrame(
        [
            (11, "KET-3", D(2024, 2, 29), 3, Decimal("55.50")),
            (11, "LAM-8", D(2024, 3, 4), 1, Decimal("42.00")),
            (12, "PAN-1", D(2024, 3, 4), 2, Decimal("54.50")),
            (14, "KET-3", D(2024, 8, 19), 1, Decimal("18.50")),
            (14, "PAN-1", D(2024, 8, 19), 4, Decimal("109.00")),
        ],
        PURCHASE_SCHEMA,
    )
    return customers, products, purchases


def test_hash_vectors(spark):
    row = spark.range(1).select(
        hash_key(F.lit(1).cast("bigint")).alias("c"),
        hash_key(F.lit("P001")).alias("p"),
        V.purchase_link_key(F.lit(1).cast("bigint"), F.lit("P001"), F.lit(D(2023, 12, 1))).alias("l"),
    ).first()
    assert row.c == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert row.p == "df1e40051eff4bcf9b4ebc93083bfcad7f5195746b3e657de6b72bf3cb8897c3"
    assert row.l == "67bee09db87df981ad5d162e3a67c4406e10840337cf5099ad872082f53671cf"


def test_golden_star(spark, staging):
    vault = V.retail_vault(*staging)
    assert {k: v.count() for k, v in vault.items()} == {
        "hub_customer": 4, "hub_product": 3, "link_purchase": 5, "sat_customer": 4, "sat_product": 3, "sat_purchase": 5,
    }
    pit_c = W.pit(vault["hub_customer"], vault["sat_customer"], V.CUSTOMER_HK)
    pit_p = W.pit(vault["hub_product"], vault["sat_product"], V.PRODUCT_HK)
    assert pit_c.columns == [
        "Hub_Customer_HK", "customer_id", "Load_Date_x", "Record_Source_x", "Batch_ID_x",
        "name", "address", "contact", "loyalty_tier", "Load_Date_y", "Record_Source_y", "Batch_ID_y",
    ]
    fact = W.fact(vault["link_purchase"], vault["sat_purchase"])
    assert W.pit_purchase(vault["link_purchase"], vault["sat_purchase"], pit_c, pit_p).count() == fact.count() == 5
    dim_p = W.dimension(pit_p, W.DIM_PRODUCT_COLUMNS)
    revenue = {r.category: r.revenue for r in W.revenue_by(fact, dim_p, V.PRODUCT_HK, "category").collect()}
    assert revenue == {"Kitchen": Decimal("237.50"), "Lighting": Decimal("42.00")}
    dim_c = W.dimension(pit_c, W.DIM_CUSTOMER_COLUMNS)
    bought = W.purchases_of(staging[2], dim_c, "Ondine").orderBy("purchase_date").collect()
    assert [(r.product_sku, r.purchase_date, r.sales_amount) for r in bought] == [
        ("KET-3", D(2024, 2, 29), Decimal("55.50")),
        ("LAM-8", D(2024, 3, 4), Decimal("42.00")),
    ]
    report = V.retail_key_check(*staging).collect()
    assert all(r.repeated_keys == 0 and r.collisions == 0 and not r.has_repeats for r in report)


def test_same_day_purchases_are_summed_not_multiplied(spark, staging):
    customers, products, purchases = staging
    extra = spark.createDataFrame(
        [(11, "KET-3", D(2024, 2, 29), 2, Decimal("37.00")), (11, "KET-3", D(2024, 2, 29), -1, None)], PURCHASE_SCHEMA
    )
    grain = V.purchase_grain(purchases.unionByName(extra))
    row = grain.filter((F.col("customer_id") == 11) & (F.col("product_sku") == "KET-3")).collect()
    assert len(row) == 1
    assert row[0].quantity == 4 and row[0].sales_amount == Decimal("92.50")
    totals = grain.agg(F.sum("quantity"), F.sum("sales_amount")).first()
    assert totals[0] == 12 and totals[1] == Decimal("316.50")


def test_hub_keeps_first_load_and_satellite_keeps_each_delivery(spark):
    rows = spark.createDataFrame(
        [
            (7, "Eve", "A St", None, "Gold", D(2024, 1, 31)),
            (7, "Eve", "A St", None, "Gold", D(2024, 1, 31)),
            (7, "EVE", "A St", None, "Gold", D(2024, 3, 31)),
        ],
        CUSTOMER_SCHEMA,
    )
    hub = V.hub(rows, "customer_id", V.CUSTOMER_HK, "extract_date").collect()
    assert len(hub) == 1 and hub[0].Load_Date == D(2024, 1, 31)
    sat = V.satellite(rows, "customer_id", V.CUSTOMER_HK, V.CUSTOMER_ATTRIBUTES, "extract_date")
    assert sat.count() == 2
    pit = W.pit(V.hub(rows, "customer_id", V.CUSTOMER_HK, "extract_date"), sat, V.CUSTOMER_HK).first()
    assert pit.name == "EVE" and pit.Load_Date_y == D(2024, 3, 31)
    as_of = W.customer_snapshot(V.hub(rows, "customer_id", V.CUSTOMER_HK, "extract_date"), sat, D(2024, 2, 1)).first()
    assert as_of.name == "Eve" and as_of.snapshot_date == D(2024, 1, 31)


def test_hub_without_satellite_drops_out_of_pit(spark, staging):
    customers, _, _ = staging
    hub = V.hub(customers, "customer_id", V.CUSTOMER_HK, "extract_date")
    sat = V.satellite(customers.filter(F.col("customer_id") != 13), "customer_id", V.CUSTOMER_HK, V.CUSTOMER_ATTRIBUTES, "extract_date")
    assert sorted(r.customer_id for r in W.pit(hub, sat, V.CUSTOMER_HK).collect()) == [11, 12, 14]


def test_collisions_are_reported_apart_from_repeats(spark, tmp_path):
    # A one-character "hash" makes different keys collide on purpose.
    rows = spark.createDataFrame([("a1",), ("a1",), ("a2",), ("b1",)], "k STRING")
    weak = F.substring(F.col("k"), 1, 1)
    report = V.key_check(rows, weak, ["k"], "weak").first()
    assert (report.row_count, report.distinct_keys, report.repeated_keys, report.collisions) == (4, 2, 1, 1)
    with pytest.raises(V.HashCollisionError):
        V.passed_key_check(V.key_check(rows, weak, ["k"], "weak"), str(tmp_path / "report"))
    # The report of the failed check can still be read.
    assert spark.read.parquet(str(tmp_path / "report")).first().collisions == 1
    strong = V.key_check(rows, hash_key("k"), ["k"], "strong").first()
    assert (strong.repeated_keys, strong.collisions, strong.has_repeats) == (1, 0, True)


def test_incremental_hub_load_adds_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "hub")
    first = spark.createDataFrame([(1, "A", "x", None, None, D(2024, 1, 31)), (2, "B", "y", None, None, D(2024, 1, 31))], CUSTOMER_SCHEMA)
    second = spark.createDataFrame([(2, "B", "z", None, None, D(2024, 3, 31)), (3, "C", "w", None, None, D(2024, 3, 31))], CUSTOMER_SCHEMA)
    V.append_new_keys(spark, path, first, "customer_id", V.CUSTOMER_HK, D(2024, 1, 31), 1)
    V.append_new_keys(spark, path, second, "customer_id", V.CUSTOMER_HK, D(2024, 3, 31), 2)
    V.append_new_keys(spark, path, second, "customer_id", V.CUSTOMER_HK, D(2024, 3, 31), 3)
    rows = sorted((r.customer_id, r.Batch_ID, r.Load_Date) for r in spark.read.parquet(path).collect())
    assert rows == [(1, 1, D(2024, 1, 31)), (2, 1, D(2024, 1, 31)), (3, 2, D(2024, 3, 31))]


def test_order_revenue_uses_latest_price(spark):
    products = spark.createDataFrame(
        [
            ("SOAP", "Soap", "Bath", Decimal("4.00"), D(2024, 2, 2)),
            ("SOAP", "Soap", "Bath", Decimal("5.50"), D(2024, 4, 9)),
            ("RUG", "Rug", "Floor", Decimal("80.00"), D(2024, 2, 2)),
            ("CLOCK", "Clock", None, Decimal("12.00"), D(2024, 4, 9)),
        ],
        PRODUCT_SCHEMA,
    )
    purchases = spark.createDataFrame(
        [(21, "SOAP", D(2024, 6, 3), 6, None), (21, "RUG", D(2024, 6, 3), 3, None), (22, "RUG", D(2024, 6, 7), -1, None),
         (23, "CLOCK", D(2024, 6, 8), 5, None), (23, "GONE", D(2024, 6, 8), 9, None)],
        PURCHASE_SCHEMA,
    )
    got = {r.category: r.revenue for r in W.order_revenue(purchases, products).collect()}
    assert got == {"Bath": Decimal("33.00"), "Floor": Decimal("160.00"), None: Decimal("60.00")}


def test_incremental_link_and_satellite_loads(spark, tmp_path, staging):
    _, _, purchases = staging
    more = spark.createDataFrame([(11, "KET-3", D(2024, 2, 29), 3, Decimal("1.00")), (15, "MUG-2", D(2024, 9, 1), 1, None)], PURCHASE_SCHEMA)
    link_path, sat_path = str(tmp_path / "link"), str(tmp_path / "sat")
    for batch in (purchases, purchases.unionByName(more), purchases):
        grain = V.purchase_grain(batch)
        V.append_new_rows(spark, link_path, V.purchase_link(grain), [V.PURCHASE_HK])
        V.append_new_rows(spark, sat_path, V.purchase_satellite(grain), [V.PURCHASE_HK, "Load_Date"])
    assert spark.read.parquet(link_path).count() == 6
    sat = spark.read.parquet(sat_path)
    assert sat.count() == 6 and sat.select(V.PURCHASE_HK).distinct().count() == 6


def test_key_check_matches_brute_force(spark):
    import random
    from collections import defaultdict

    rng = random.Random(3)
    # Made-up keys; a two-character "hash" forces collisions on purpose.
    keys = [f"{rng.choice('abc')}{rng.choice('xyz')}{rng.randint(0, 3)}" for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    got = V.key_check(df, F.substring("k", 1, 2), ["k"], "weak").first()
    groups = defaultdict(list)
    for k in keys:
        groups[k[:2]].append(k)
    assert got.row_count == len(keys)
    assert got.distinct_keys == len(groups)
    assert got.repeated_keys == sum(1 for v in groups.values() if len(v) > 1)
    assert got.collisions == sum(1 for v in groups.values() if len(set(v)) > 1)
