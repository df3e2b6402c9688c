"""Versioned tables on plain Parquet: append, overwrite, delete, time travel, restore.

A table at ``path`` is two Parquet datasets:

* ``path/changes`` - change rows: the data columns plus ``_change``
  ('insert' or 'delete'), partitioned by ``_version``;
* ``path/log`` - one row per committed version: operation, whether it starts
  a new base (import and overwrite do), commit time and the table schema.

A version exists once its log row is written; change rows of a version that
never reached the log are ignored, so a failed write leaves no trace in
reads and can simply be retried. Contents are bags: the snapshot at version
v is the inserts minus the deletes of the versions from the last base up to
v (``exceptAll``), read with a partition filter on ``_version``. Overwrites
start a new base instead of writing the old rows as deletes, so their cost
does not grow with the table's history. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("base", T.BooleanType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


# Operations that only add rows.
ADDING = frozenset(("import", "append", "overwrite"))
COPIES_AT_ONCE = 10_000


class SchemaMismatchError(ValueError):
    """A write whose schema differs from the table's."""


class VersionNotFoundError(LookupError):
    """A version that was never committed or whose history was expired."""


def _marked(rows: DataFrame, change: str) -> DataFrame:
    return rows.withColumn("_change", F.lit(change))


@dataclass(frozen=True)
class Commit:
    version: int
    operation: str
    base: bool
    committed_at: dt.datetime
    schema_json: str


class VersionedTable:
    """A bag-semantics table with numbered, readable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.changes_path = f"{self.path}/changes"
        self.log_path = f"{self.path}/log"
        self.sql_name: str | None = None
        self._log: list[Commit] | None = None

    # Log ---------------------------------------------------------------------

    def commits(self, refresh: bool = False) -> list[Commit]:
        """Committed versions in order (a small metadata read, kept after the first)."""
        if self._log is None or refresh:
            if not path_exists(self.spark, self.log_path):
                self._log = []
            else:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy("version").collect()
                self._log = [Commit(r.version, r.operation, r.base, r.committed_at, r.schema_json) for r in rows]
        return list(self._log)

    def latest_version(self) -> int:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError("the table has no versions")
        return commits[-1].version

    def schema(self) -> T.StructType:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError("the table has no versions")
        return T.StructType.fromJson(json.loads(commits[0].schema_json))

    @property
    def columns(self) -> list[str]:
        return self.schema().fieldNames()

    def _check_schema(self, df: DataFrame) -> None:
        want = [(f.name, f.dataType) for f in self.schema().fields]
        got = [(f.name, f.dataType) for f in df.schema.fields]
        if want != got:
            raise SchemaMismatchError(f"table schema is {want}, write has {got}")

    def _commit(self, operation: str, changes: DataFrame, base: bool, schema: T.StructType) -> int:
        """Write change rows (the data columns and ``_change``) as the next version."""
        commits = self.commits(refresh=True)
        version = commits[-1].version + 1 if commits else 0
        changes.select(*schema.fieldNames(), "_change").write.mode("overwrite").parquet(f"{self.changes_path}/_version={version}")
        # Spark takes and returns times without a zone as local ones.
        now = dt.datetime.now()
        if commits and commits[-1].committed_at and now < commits[-1].committed_at:
            now = commits[-1].committed_at
        entry = self.spark.createDataFrame([(version, operation, base, now, schema.json())], LOG_SCHEMA)
        entry.write.mode("overwrite").parquet(f"{self.log_path}/version={version}")
        self._log = [*commits, Commit(version, operation, base, now, schema.json())]
        if self.sql_name:
            self._refresh_sql()
        return version

    # Writes -------------------------------------------------------------------

    def create(self, df: DataFrame, operation: str = "import") -> int:
        """Version 0 from ``df``; its schema becomes the table's."""
        if self.commits():
            raise ValueError(f"table at {self.path} already exists")
        return self._commit(operation, _marked(df, "insert"), True, df.schema)

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df`` as a new version."""
        self._check_schema(df)
        return self._commit("append", _marked(df, "insert"), False, self.schema())

    def overwrite(self, df: DataFrame) -> int:
        """Replace the contents with ``df``; creates the table when it does not exist."""
        if not self.commits():
            return self.create(df, operation="overwrite")
        self._check_schema(df)
        return self._commit("overwrite", _marked(df, "insert"), True, self.schema())

    def delete_where(self, condition: Column | str) -> int:
        """Remove rows for which ``condition`` is true (null keeps the row)."""
        cond = F.expr(condition) if isinstance(condition, str) else condition
        return self._commit("delete", _marked(self.snapshot().filter(cond), "delete"), False, self.schema())

    def restore(self, version: int) -> int:
        """A new version whose contents equal those of ``version``.

        One pass over the change rows: each counts for the version to restore
        and against the current one, so what both share cancels out.
        """
        counted = F.lit(0)
        for (base, last), sign in ((self._window(version), 1), (self._window(None), -1)):
            counted = counted + F.when(F.col("_version").between(base, last), sign).otherwise(0)
        rows = self._changes().withColumn("_n", counted * F.when(F.col("_change") == "insert", 1).otherwise(-1))
        net = rows.where("_n <> 0").groupBy(*self.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
        # Copies come in blocks, so that a row repeated very often never becomes one huge array.
        times = F.abs("_n")
        blocks = net.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), times - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
        copies = F.array_repeat(F.lit(0), F.least(F.lit(COPIES_AT_ONCE), times - F.col("_from")).cast("int"))
        changes = blocks.withColumn("_copy", F.explode(copies)).withColumn("_change", F.when(F.col("_n") > 0, "insert").otherwise("delete"))
        return self._commit("restore", changes, False, self.schema())

    def expire(self, keep_from: int, new_path: str) -> VersionedTable:
        """A copy at ``new_path`` holding versions ``keep_from`` onwards only.

        ``keep_from`` becomes a base holding its full contents; later
        versions keep their change rows, so every kept version reads the
        same as before, and earlier versions can no longer be read. The old
        location can then be deleted to release its storage.
        """
        commits = [c for c in self.commits() if c.version >= keep_from]
        if not commits or commits[0].version != keep_from:
            raise VersionNotFoundError(f"version {keep_from} is not readable")
        out = VersionedTable(self.spark, new_path)
        cols = self.columns
        base = self.snapshot(keep_from).withColumn("_change", F.lit("insert"))
        base.write.mode("overwrite").parquet(f"{out.changes_path}/_version={keep_from}")
        later = self._changes().filter(F.col("_version") > keep_from)
        # Dynamic overwrite replaces exactly the versions copied here, so a
        # rerun after a failure rewrites them instead of adding duplicates.
        later.select(*cols, "_change", "_version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_version"
        ).parquet(out.changes_path)
        log = [(c.version, c.operation, c.base or c.version == keep_from, c.committed_at, c.schema_json) for c in commits]
        for row in log:
            self.spark.createDataFrame([row], LOG_SCHEMA).write.mode("overwrite").parquet(f"{out.log_path}/version={row[0]}")
        return out

    # Reads --------------------------------------------------------------------

    def _changes(self) -> DataFrame:
        schema = self.schema().add("_change", T.StringType()).add("_version", T.LongType())
        return self.spark.read.schema(schema).parquet(self.changes_path)

    def _window(self, version: int | None) -> tuple[int, int]:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError("the table has no versions")
        v = commits[-1].version if version is None else version
        known = [c for c in commits if c.version <= v]
        if not known or known[-1].version != v:
            raise VersionNotFoundError(f"version {v} is not readable (readable: {[c.version for c in commits]})")
        base = max(c.version for c in known if c.base)
        return base, v

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Contents at ``version`` (latest when None), as a bag; without deletes it is a plain read."""
        base, v = self._window(version)
        rows = self._changes().filter((F.col("_version") >= base) & (F.col("_version") <= v))
        cols = self.columns
        if all(c.operation in ADDING for c in self.commits() if base <= c.version <= v):
            return rows.select(*cols)
        inserts = rows.filter(F.col("_change") == "insert").select(*cols)
        deletes = rows.filter(F.col("_change") == "delete").select(*cols)
        return inserts.exceptAll(deletes)

    def history(self) -> DataFrame:
        """One row per version: operation, rows added and removed, rows after, commit time.

        Counts come from one aggregate over the change rows; an overwrite
        removes every row of the version before it.
        """
        commits = self.commits()
        log = self.spark.createDataFrame([(c.version, c.operation, c.base, c.committed_at) for c in commits], "version LONG, operation STRING, base BOOLEAN, committed_at TIMESTAMP")
        counts = self._changes().groupBy(F.col("_version").alias("version")).agg(
            F.count_if(F.col("_change") == "insert").alias("_ins"),
            F.count_if(F.col("_change") == "delete").alias("_del"),
        )
        h = log.join(counts, "version", "left").fillna(0, ["_ins", "_del"])
        order = Window.orderBy("version")
        h = h.withColumn("_segment", F.sum(F.col("base").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        seg = Window.partitionBy("_segment").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
        h = h.withColumn("rows_after", F.sum(F.col("_ins") - F.col("_del")).over(seg))
        before = F.lag("rows_after").over(order)
        removed = F.when(F.col("base"), F.coalesce(before, F.lit(0))).otherwise(F.col("_del"))
        return h.select(
            F.col("version").cast("bigint"),
            "operation",
            F.col("_ins").cast("bigint").alias("rows_added"),
            removed.cast("bigint").alias("rows_removed"),
            F.col("rows_after").cast("bigint"),
            "committed_at",
        )

    def version_sizes(self) -> DataFrame:
        """``(version, rows)`` for every readable version, each snapshot counted."""
        parts = [self.snapshot(c.version).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(c.version).cast("bigint").alias("version"), "rows") for c in self.commits()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # SQL ----------------------------------------------------------------------

    def register(self, name: str) -> None:
        """Register the change rows as SQL table ``name`` (partitioned by ``_version``).

        The history is available to SQL as the view ``<name>_history``, kept
        current with every commit.
        """
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{self.changes_path}'")
        self.sql_name = name
        self._refresh_sql()

    def _refresh_sql(self) -> None:
        self.spark.catalog.recoverPartitions(self.sql_name)
        self.history().createOrReplaceTempView(f"{self.sql_name}_history")

    def snapshot_sql(self, version: int | None = None) -> str:
        """SQL text for the contents at ``version`` over the registered table."""
        if not self.sql_name:
            raise ValueError("register the table first")
        base, v = self._window(version)
        cols = ", ".join(f"`{c}`" for c in self.columns)
        scope = f"FROM {self.sql_name} WHERE _version BETWEEN {base} AND {v}"
        return f"SELECT {cols} {scope} AND _change = 'insert' EXCEPT ALL SELECT {cols} {scope} AND _change = 'delete'"

    def sql_delete(self, predicate: str) -> int:
        """Delete the rows matching a SQL predicate, selected with SQL."""
        doomed = self.spark.sql(f"SELECT * FROM ({self.snapshot_sql()}) WHERE {predicate}")
        return self._commit("delete", _marked(doomed, "delete"), False, self.schema())

    def sql_restore(self, version: int) -> int:
        """Restore ``version``, with the bag differences computed in SQL."""
        target, current = self.snapshot_sql(version), self.snapshot_sql()
        adds = self.spark.sql(f"({target}) EXCEPT ALL ({current})")
        removes = self.spark.sql(f"({current}) EXCEPT ALL ({target})")
        return self._commit("restore", _marked(adds, "insert").unionByName(_marked(removes, "delete")), False, self.schema())
