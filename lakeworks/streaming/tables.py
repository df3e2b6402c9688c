"""Tables that a stream keeps up to date and that can be read at any moment.

A micro-batch never writes over the table that readers see. It writes the whole
new state to a folder of its own, which counts once Spark has finished it (its
``_SUCCESS`` file is there). If a write fails halfway, the table is still the
one before. A batch that runs again, because the stream stopped before its
progress was saved, starts from the state before that batch, so it gives the
same table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.relational import latest_per_key
from lakeworks.session import path_exists, remove_own_dir

_STATE = re.compile(r"batch=(\d+)-\w+")


class KeptTable:
    """The table at ``path``, kept by one stream with one checkpoint.

    Its methods ``replace`` and ``merge`` are ``foreachBatch`` sinks. A new
    state replaces an older one only after the next batch, so that readers have
    time to finish; of the states left by earlier runs none is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self._made: list[str] = []

    def _states(self) -> list[tuple[int, str]]:
        """Batch number and folder of each finished state, in order."""
        if not path_exists(self.spark, self.path):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        system = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in system.listStatus(folder)]
        found = [(int(m[1]), f"{self.path}/{name}") for name in names if (m := _STATE.fullmatch(name))]
        return sorted(state for state in found if path_exists(self.spark, f"{state[1]}/_SUCCESS"))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as it is, or as it was ahead of a batch; None if there is no state yet."""
        states = [folder for batch, folder in self._states() if before is None or batch < before]
        return self.spark.read.parquet(states[-1]) if states else None

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """``rows`` become the table, as in complete output mode."""
        folder = f"{self.path}/batch={batch_id}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        self._made.append(folder)
        while len(self._made) > 2:
            remove_own_dir(self.spark, self._made.pop(0))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Rows of ``changes`` replace those with equal keys (null equals null), as in update output mode."""
        kept = self.read(before=batch_id)
        if kept is None:
            return self.replace(changes, batch_id)
        both = kept.withColumn("_change", F.lit(0)).unionByName(changes.withColumn("_change", F.lit(1)))
        return self.replace(latest_per_key(both, self.keys, ["_change"]).drop("_change"), batch_id)
