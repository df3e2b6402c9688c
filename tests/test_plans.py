"""Physical-plan properties: pushdown, pruning, join strategy, shuffles, no Python nodes."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from lakeworks.plans import customers, parking, retail


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


def test_filters_reach_the_scan_and_partitions_are_pruned(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from lakeworks.sources import files
    from lakeworks.sources.tables import read_table

    readings = read_table(spark, folder, "slot_readings")
    files.write_parquet(readings, str(tmp_path / "flat"))
    files.write_parquet(readings, str(tmp_path / "parted"), partition_by=["terminal"])
    flat = _executed(spark.read.parquet(str(tmp_path / "flat")).filter(F.col("terminal") == "T2").groupBy().count())
    parted = _executed(spark.read.parquet(str(tmp_path / "parted")).filter(F.col("terminal") == "T2").groupBy().count())
    assert "PushedFilters: [IsNotNull(terminal), EqualTo(terminal,T2)]" in flat
    assert re.search(r"PartitionFilters: \[[^\]]*terminal[^\]]*= T2", parted)
    assert "ReadSchema: struct<>" in parted


def test_revenue_reads_only_needed_columns_and_sums_before_the_join(spark, folder):
    plan = _executed(retail.star_category_revenue(spark, folder))
    assert "ReadSchema: struct<Hub_Product_HK:string,sales_amount:decimal(28,2)>" in plan
    assert "ReadSchema: struct<Hub_Product_HK:string,category:string>" in plan
    # Facts are aggregated per product before they meet the dimension.
    assert plan.index("HashAggregate") < plan.rindex("Join") or "BroadcastHashJoin" in plan


def test_tariffs_are_broadcast(spark, folder):
    plan = _executed(parking.parking_fees(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_rolling_window_has_one_shuffle(spark, folder):
    plan = _executed(parking.rolling_occupancy(spark, folder))
    assert _exchanges(plan) == 1
    assert plan.count("Scan parquet") == 1


@pytest.mark.parametrize(
    "job",
    [
        retail.star_category_revenue,
        retail.order_revenue,
        customers.purchases_with_customer_version,
        parking.zone_congestion,
        parking.rolling_occupancy,
        parking.parking_fees,
    ],
)
def test_no_python_evaluation(spark, folder, job):
    plan = _executed(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.fixture
def shuffled_joins(spark):
    """Joins as for tables too large to broadcast, with partitions counted as skewed at a small size."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def busy_account(spark, tmp_path):
    """Made-up purchases, half of them by one customer, written in several files."""
    days = [dt.date(2024, 1, 31), dt.date(2024, 3, 31)]
    spark.createDataFrame(
        [(i, f"n{i}", f"a{i}{d}", None, None, d) for i in range(300) for d in days],
        "customer_id BIGINT, name STRING, address STRING, contact STRING, loyalty_tier STRING, extract_date DATE",
    ).write.parquet(str(tmp_path / "customer_extracts.parquet"))
    spark.createDataFrame(
        [(f"S{i}", f"p{i}", "c", None, days[0]) for i in range(300)],
        "product_sku STRING, name STRING, category STRING, price DECIMAL(18,2), extract_date DATE",
    ).write.parquet(str(tmp_path / "product_catalog.parquet"))
    spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 7, id % 300) AS customer_id", "concat('S', id % 293) AS product_sku",
        "date_add(DATE '2024-02-01', CAST(id % 301 AS INT)) AS purchase_date", "1 AS quantity", "CAST(id AS DECIMAL(18,2)) AS sales_amount",
    ).write.parquet(str(tmp_path / "purchases.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [retail.pit_purchase, customers.purchases_with_customer_version])
def test_purchases_of_a_busy_account_are_split(spark, shuffled_joins, busy_account, job):
    joined = job(spark, busy_account)
    assert len(joined.collect()) > 20_000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert not re.search(r"hashpartitioning\([^)]*, 1\)|SinglePartition", plan)


def test_snapshots_without_deletes_are_plain_reads(spark, tmp_path):
    from lakeworks.operators.versions import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.create(spark.range(10).toDF("id"))
    table.append(spark.range(5).toDF("id"))
    assert _exchanges(_executed(table.snapshot())) == 0
    table.delete_where("id = 3")
    table.restore(1)
    assert table.snapshot().count() == 15
