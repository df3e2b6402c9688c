"""File sources and sinks: CSV, JSON, text, Parquet, side files and SQL tables.

Every reader takes a declared schema where one is known; inference costs an
extra pass over the data and is opt-in. Paths may be any Hadoop file system
URI (``file://``, ``hdfs://``, ``s3a://`` ...) with options passed through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that round-trip text exactly: quotes doubled inside quoted
# fields, white space kept, and empty text ("") kept apart from null (an
# unquoted empty field). The read-side null marker is a character that never
# occurs in text, so only truly empty fields become null.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    multiline: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """CSV with a header row: declared schema, inferred types, or all strings.

    ``multiline`` allows quoted fields with line breaks, at the price of one
    task per file; the default keeps large files splittable across tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true" if multiline else "false")
    reader = reader.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, files: int | None = None, options: Mapping[str, str] | None = None) -> None:
    """CSV with a header row; ``files`` limits the number of output files."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).options(**(options or {})).csv(path)


def read_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = True, options: Mapping[str, str] | None = None
) -> DataFrame:
    """JSON records; ``multiline`` reads files holding one array or object spread over lines."""
    reader = spark.read.option("multiLine", "true" if multiline else "false").options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """One row per line (``value``) with the decoded name of the file it came from."""
    return spark.read.options(**{"lineSep": "\n", **(options or {})}).text(path).select("value", decoded_file_name(F.col("_metadata.file_path")).alias("file_name"))


def read_parquet(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.options(**(options or {})).parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    files: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Parquet, optionally one folder per value of ``partition_by``.

    ``files`` limits the output files with a shuffle (``repartition``), which
    keeps the work before it parallel; ``coalesce`` would shrink it too.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType | str) -> DataFrame:
    """Convert CSV with a header to Parquet under a declared schema; returns the Parquet read back."""
    write_parquet(read_csv(spark, src, schema=schema), dst)
    return spark.read.parquet(dst)


def count_csv_rows(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Data rows of a CSV file (header excluded), counted by the cluster.

    The file is split across tasks and no column is materialised. Set
    ``multiline`` when quoted fields may hold line breaks.
    """
    return read_csv(spark, path, multiline=multiline).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def decoded_file_name(path: Column) -> Column:
    """The last segment of a file URI, percent-decoded ('+' stays a plus)."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def file_name_of(path: Column) -> Column:
    """The last segment of a path that is already decoded (as binary-file scans give it)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_side_files(spark: SparkSession, folder: str, glob: str | None = None, encoding: str = "UTF-8", options: Mapping[str, str] | None = None) -> DataFrame:
    """Whole text files of a folder as ``(file_name, text)``; empty files give ''.

    File contents are read by the cluster as binary files and decoded. File scans skip zero-length files, so those are found by an anti
    join of the scan's own file list (which Spark already holds) against the
    files that returned content, and given the empty text. Read errors
    surface as job failures, never as missing files.
    """
    reader = spark.read.format("binaryFile").options(**(options or {}))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(folder)
    texts = raw.select(file_name_of(F.col("path")).alias("file_name"), F.decode(F.col("content"), encoding).alias("text"))
    listed = spark.createDataFrame([(p,) for p in raw.inputFiles()], "path STRING")
    names = listed.select(decoded_file_name(F.col("path")).alias("file_name"))
    empty = names.join(raw.select(file_name_of(F.col("path")).alias("file_name")), "file_name", "left_anti")
    return texts.unionByName(empty.withColumn("text", F.lit("")))


def attach_text(df: DataFrame, side: DataFrame, file_name: Column, out: str = "text") -> DataFrame:
    """Left-join the text of the side file whose name equals ``file_name``; null when missing."""
    keyed = df.withColumn("_file_name", file_name)
    texts = side.select(F.col("file_name").alias("_file_name"), F.col("text").alias(out))
    return keyed.join(texts, "_file_name", "left").drop("_file_name")


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Register a location as a named table if the name is free; partitions are discovered."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{location}'")
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return any(r.col_name == "# Partition Information" for r in rows)
