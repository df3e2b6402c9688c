"""Streaming sources: file streams with a declared schema, and the rate source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.sources.files import CSV_READ_OPTIONS

SLOT_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("slot_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Files of a folder read as they arrive, under a declared schema.

    The source must be a folder; ``glob`` picks files inside it. Files are
    taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.options(**(options or {}))
    return reader.load(folder)


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """CSV files with a header row, read as they arrive; text comes through exactly, as with ``files.read_csv``."""
    return file_stream(spark, folder, schema, "csv", max_files_per_trigger=max_files_per_trigger, options={**CSV_READ_OPTIONS, **(options or {})})


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a file stream.

    A table stored as a folder of part files (the usual shape of a large
    table) is streamed directly; a table stored as a single file is streamed
    from its parent folder with an exact file-name filter, since a file
    stream needs a folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, folder, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``slot_readings`` table of a folder as a stream."""
    return table_stream(spark, folder, "slot_readings", SLOT_READINGS_SCHEMA, max_files_per_trigger)


def rate_stream(spark: SparkSession, rows_per_second: int = 5, partitions: int | None = None) -> DataFrame:
    """The built-in counter source: ``timestamp`` and ``value`` rows at a fixed rate."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load()
