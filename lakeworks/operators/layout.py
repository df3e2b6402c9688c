"""Data layout: clustering on several columns, per-file statistics and file skipping.

Clustering rewrites a dataset so that each file covers a compact region of
several columns at once. The rows are cut into equal parts on the first column,
each part into equal parts on the second, and so on, until there are as many
parts as files: 16 files on two columns are four bands of four. A value of
either column then lies in the range of about four files. Within a file rows
are sorted, so that Parquet row groups get tight statistics too. Rows are
unchanged: only their placement moves.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.files import decoded_file_name


def _numeric(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def cuts_per_column(files: int, columns: int) -> list[int]:
    """Into how many parts each column is cut, as alike as the number of files allows."""
    cuts, left = [], files
    for remaining in range(columns, 0, -1):
        even = left ** (1 / remaining)
        fitting = [n for n in range(1, left + 1) if left % n == 0]
        cuts.append(left if remaining == 1 else min(fitting, key=lambda n: (round(abs(math.log(n / even)), 9), n)))
        left //= cuts[-1]
    return cuts


def with_cell(df: DataFrame, cols: Sequence[str], files: int, accuracy: int = 1000) -> DataFrame:
    """Add ``_cell``, the number from 0 of the part that each row belongs to.

    The cuts of a column are quantiles within each part made so far, so there
    are fewer of them than files, and they are broadcast. A value so frequent
    that several cuts fall on it is spread over the parts between them. Nulls
    go to the last part of their column.
    """
    spread = F.xxhash64(*df.columns)
    out = df.withColumn("_cell", F.lit(0))
    for col, parts in zip(cols, cuts_per_column(files, len(cols)), strict=True):
        if parts == 1:
            continue
        valued = out.withColumn("_value", _numeric(df, col))
        cuts = valued.groupBy("_cell").agg(F.percentile_approx("_value", [i / parts for i in range(1, parts)], accuracy).alias("_cuts"))
        below = F.size(F.filter("_cuts", lambda cut: cut < F.col("_value")))
        equal = F.size(F.filter("_cuts", lambda cut: cut == F.col("_value")))
        part = F.when(F.col("_value").isNull() | F.col("_cuts").isNull(), parts - 1).otherwise(below + F.pmod(spread, F.greatest(equal, F.lit(1))))
        out = valued.join(F.broadcast(cuts), "_cell").withColumn("_cell", (F.col("_cell") * parts + part).cast("int")).drop("_value", "_cuts")
    return out


def cluster_by(df: DataFrame, path: str, cols: Sequence[str], files: int) -> None:
    """Write ``df`` to ``path`` as ``files`` Parquet files clustered on ``cols`` together."""
    laid = with_cell(df, cols, files).repartitionById(files, "_cell").sortWithinPartitions(*cols).drop("_cell")
    laid.select(*df.columns).write.mode("overwrite").parquet(path)


def file_stats(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Per data file: rows, and minimum, maximum and null count of each column.

    One scan of just the named columns, aggregated by the file each row came
    from; files without rows do not appear.
    """
    rows = spark.read.parquet(path).select(*cols, F.col("_metadata.file_path").alias("_path"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.count_if(F.col(c).isNull()).alias(f"{c}_nulls")]
    per_file = rows.groupBy("_path").agg(*aggs)
    return per_file.select(decoded_file_name(F.col("_path")).alias("file_name"), *[a for a in per_file.columns if a != "_path"])


def range_overlaps(stats: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_overlaps``: how many other files have a value range that shares a value with the file's.

    Others overlap unless they end before the file starts or start after it
    ends, which running counts of starts and ends tell. They run over one row
    per end of a range, so two per file, in one task.
    """
    ends = F.array(
        F.struct(F.col(f"{col}_min").alias("at"), F.lit(False).alias("closes")), F.struct(F.col(f"{col}_max").alias("at"), F.lit(True).alias("closes"))
    )
    points = stats.where(F.col(f"{col}_min").isNotNull()).select("file_name", F.explode(ends).alias("end")).select("file_name", "end.*")
    # At the same value starts come before ends, since ranges that touch share that value.
    so_far = Window.orderBy("at", "closes").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = points.withColumn("others", F.when(F.col("closes"), F.count_if(~F.col("closes")).over(so_far) - 1).otherwise(-F.count_if("closes").over(so_far)))
    overlaps = counted.groupBy("file_name").agg(F.sum("others").alias("_others"))
    return stats.join(overlaps, "file_name", "left").withColumn(f"{col}_overlaps", F.coalesce("_others", F.lit(0))).drop("_others")


def write_file_stats(spark: SparkSession, path: str, cols: Sequence[str]) -> str:
    """Record the per-file statistics of a dataset beside it, in ``path/_file_stats``.

    The leading underscore keeps the statistics out of reads of the data.
    """
    stats_path = f"{path.rstrip('/')}/_file_stats"
    file_stats(spark, path, cols).write.mode("overwrite").parquet(stats_path)
    return stats_path


def files_that_may_match(spark: SparkSession, path: str, stats_path: str, col: str, value) -> list[str]:
    """Data files whose recorded ``[min, max]`` of ``col`` contains ``value``.

    Reads only the statistics table (one row per file).
    """
    stats = spark.read.parquet(stats_path)
    keep = stats.filter((F.col(f"{col}_min") <= F.lit(value)) & (F.col(f"{col}_max") >= F.lit(value)))
    return [f"{path.rstrip('/')}/{r.file_name}" for r in keep.select("file_name").collect()]


def count_equal(spark: SparkSession, paths: Sequence[str], col: str, value, schema: T.StructType | None = None) -> tuple[int, float]:
    """Rows with ``col == value`` over the given files; returns (count, seconds)."""
    if not paths:
        return 0, 0.0
    reader = spark.read.schema(schema) if schema is not None else spark.read
    start = time.perf_counter()
    n = reader.parquet(*paths).filter(F.col(col) == F.lit(value)).count()
    return n, time.perf_counter() - start
