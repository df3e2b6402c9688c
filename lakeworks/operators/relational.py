"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` values for each key.

    Written as ``max(struct(order..., rest...))`` so it is an ordinary hash
    aggregate with a map-side partial step: a hot key is reduced before the
    shuffle instead of landing whole in one window task. Ties on ``order_by``
    are broken by the remaining columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in list(order_by) + rest]).select(*df.columns)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def suffixed(df: DataFrame, columns: Iterable[str], suffix: str) -> DataFrame:
    """Rename the given columns by appending ``suffix`` (for joins that would clash)."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in columns if c in df.columns})


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unhinted, so Spark plans a shuffle join (and AQE may still switch
    to a broadcast from measured sizes).
    """
    bounded = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if bounded else df


def null_safe_differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """True when any pair differs, treating null as a value (null vs 'x' differs)."""
    cond = None
    for x, y in zip(a, b):
        d = ~x.eqNullSafe(y)
        cond = d if cond is None else (cond | d)
    return cond


def join_count_by_strategy(large: DataFrame, small: DataFrame, key: str, max_small_rows: int) -> DataFrame:
    """Inner-join row counts under the default plan and with the small side broadcast.

    Two rows, ``strategy`` ('default' or 'broadcast') and ``matched_rows``. The
    broadcast variant ships ``small`` to every task, so a table of more than
    ``max_small_rows`` rows is an error; both counts run in one distributed job.
    """
    if small.limit(max_small_rows + 1).count() > max_small_rows:
        raise ValueError(f"the side to broadcast has more than {max_small_rows} rows")
    default = large.join(small, key, "inner").agg(F.count(F.lit(1)).alias("matched_rows"))
    shipped = large.join(F.broadcast(small), key, "inner").agg(F.count(F.lit(1)).alias("matched_rows"))
    return default.select(F.lit("default").alias("strategy"), "matched_rows").unionByName(
        shipped.select(F.lit("broadcast").alias("strategy"), "matched_rows")
    )
