"""Loading the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Zone-less timestamps are turned into instants (read as UTC wall time) so
    that watermarks, windows and epoch arithmetic accept them.
    """
    df = spark.read.parquet(table_path(folder, name))
    return instants(df)


def instants(df: DataFrame) -> DataFrame:
    """Cast every TIMESTAMP_NTZ column to TIMESTAMP, reading it as UTC."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.to_utc_timestamp(F.col(c), "UTC").cast("timestamp") for c in ntz})
