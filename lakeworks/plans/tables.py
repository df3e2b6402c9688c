"""Versioned-table jobs over customer extracts and member profiles.

The customer scenario: version 0 imports the extract of 2024-01-31; 1 appends
the extract of 2024-03-31; 2 deletes Bronze-tier rows (a null tier keeps the
row); 3 overwrites with the extract of 2024-05-31; 4 appends the extract of
2024-07-31; 5 restores version 1. An extract is the distinct customer rows of
one extract date, without the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.versions import VersionedTable
from lakeworks.session import remove_own_dir, scratch_dir
from lakeworks.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "name", "address", "contact", "loyalty_tier"]
E1, E2, E3, E4 = (dt.date(2024, 1, 31), dt.date(2024, 3, 31), dt.date(2024, 5, 31), dt.date(2024, 7, 31))


def extract(customers: DataFrame, date: dt.date) -> DataFrame:
    """The distinct customer rows of one extract date, without the date."""
    return customers.filter(F.col("extract_date") == F.lit(date)).select(*CUSTOMER_COLUMNS).distinct()


def customer_scenario(spark: SparkSession, folder: str, last_version: int) -> VersionedTable:
    """Run the scenario up to and including ``last_version`` on a new table."""
    customers = read_table(spark, folder, "customer_extracts")
    table = VersionedTable(spark, f"{scratch_dir(spark, 'versioned-customers')}/customers")
    steps = [
        lambda: table.create(extract(customers, E1)),
        lambda: table.append(extract(customers, E2)),
        lambda: table.delete_where(F.col("loyalty_tier") == "Bronze"),
        lambda: table.overwrite(extract(customers, E3)),
        lambda: table.append(extract(customers, E4)),
        lambda: table.restore(1),
    ]
    for step in steps[: last_version + 1]:
        step()
    return table


def table_import(spark: SparkSession, folder: str) -> DataFrame:
    """Version 0: the first extract imported."""
    return customer_scenario(spark, folder, 0).snapshot()


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """After appending the second extract; version 0 stays readable."""
    return customer_scenario(spark, folder, 1).snapshot()


def table_delete(spark: SparkSession, folder: str) -> DataFrame:
    """After deleting Bronze-tier rows."""
    return customer_scenario(spark, folder, 2).snapshot()


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """After overwriting with the third extract."""
    return customer_scenario(spark, folder, 3).snapshot()


def table_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest contents after five versions."""
    return customer_scenario(spark, folder, 4).snapshot()


def table_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Contents as of version 2, read after all six versions."""
    return customer_scenario(spark, folder, 5).snapshot(2)


def table_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Latest contents after restoring version 1."""
    return customer_scenario(spark, folder, 5).snapshot()


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version with operation and row counts."""
    return customer_scenario(spark, folder, 5).history()


def table_expire(spark: SparkSession, folder: str, keep_from: int = 3) -> DataFrame:
    """Expire history before version 3; the sizes of the versions still readable."""
    table = customer_scenario(spark, folder, 5)
    kept = table.expire(keep_from, f"{scratch_dir(spark, 'versioned-expired')}/customers")
    remove_own_dir(spark, table.path)
    return kept.version_sizes()


def versioned_table_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite, append, overwrite, append; the size of every snapshot."""
    customers = read_table(spark, folder, "customer_extracts")
    table = VersionedTable(spark, f"{scratch_dir(spark, 'versioned-replay')}/customers")
    table.overwrite(extract(customers, E1))
    table.append(extract(customers, E2))
    table.overwrite(extract(customers, E3))
    table.append(extract(customers, E4))
    return table.version_sizes()


def table_delete_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Members as a SQL-registered versioned table: delete North, read version 0, restore it.

    Deletes, the as-of read and the restore are SQL over the registered
    table; the history is listed from its SQL view.
    """
    table = VersionedTable(spark, f"{scratch_dir(spark, 'versioned-members')}/members")
    table.create(read_table(spark, folder, "members"))
    name = "members_versions_" + table.path.rsplit("-", 1)[-1].split("/")[0]
    table.register(name)
    table.sql_delete("region = 'North'")
    spark.sql(table.snapshot_sql(0)).count()
    table.sql_restore(0)
    return spark.sql(f"SELECT version, operation, rows_after AS rows FROM {name}_history")


# Equivalent SQL ------------------------------------------------------------------


def _extract_sql(date: str) -> str:
    return f"SELECT DISTINCT customer_id, name, address, contact, loyalty_tier FROM customer_extracts WHERE extract_date = DATE '{date}'"


_E1, _E2, _E3, _E4 = (_extract_sql(d) for d in ("2024-01-31", "2024-03-31", "2024-05-31", "2024-07-31"))
_V1 = f"{_E1} UNION ALL {_E2}"
_V2 = f"SELECT * FROM ({_V1}) WHERE loyalty_tier IS NULL OR loyalty_tier <> 'Bronze'"

TABLE_IMPORT_SQL = _E1
TABLE_APPEND_SQL = _V1
TABLE_DELETE_SQL = _V2
TABLE_OVERWRITE_SQL = _E3
TABLE_CURRENT_SQL = f"{_E3} UNION ALL {_E4}"
TABLE_AS_OF_SQL = _V2
TABLE_RESTORE_SQL = _V1

TABLE_EXPIRE_SQL = f"""
SELECT 3 AS version, (SELECT count(*) FROM ({_E3})) AS rows
UNION ALL SELECT 4, (SELECT count(*) FROM ({_E3} UNION ALL {_E4}))
UNION ALL SELECT 5, (SELECT count(*) FROM ({_V1}))
"""

VERSIONED_REPLAY_SQL = f"""
SELECT 0 AS version, (SELECT count(*) FROM ({_E1})) AS rows
UNION ALL SELECT 1, (SELECT count(*) FROM ({_V1}))
UNION ALL SELECT 2, (SELECT count(*) FROM ({_E3}))
UNION ALL SELECT 3, (SELECT count(*) FROM ({_E3} UNION ALL {_E4}))
"""

TABLE_DELETE_RESTORE_SQL = """
SELECT 0 AS version, 'import' AS operation, (SELECT count(*) FROM members) AS rows
UNION ALL SELECT 1, 'delete', (SELECT count(*) FROM members WHERE region IS NULL OR region <> 'North')
UNION ALL SELECT 2, 'restore', (SELECT count(*) FROM members)
"""
