"""Whitening of embedding vectors, with each different vector worked on once.

Vectors are made whole numbers, and equal ones are put together with the number
of their copies. The covariance is a centred matrix product over the different
vectors, weighted by their copies or by one each. Its parts are made in Spark
tasks and added up by Spark; only sums of the size of the covariance reach the
driver, where its eigenvectors are found. The different vectors are then
whitened, and the results joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import remove_own_dir, scratch_dir
from lakeworks.sources.tables import read_table

COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
# Entries beyond this don't keep 1/64 in a double; a vector with one counts as not finite.
LARGEST = float(2**46)
# A vector with more than this share of all rows is joined by broadcast; there are fewer than 1,000 of them.
OFTEN = 1000


@dataclass(frozen=True)
class Fit:
    """What is known of the vectors of one length."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]


def whole_numbers(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries, with ``x``: each entry in steps of 1/64, moved up by a million."""
    usable = F.coalesce(F.forall(vector, lambda c: F.abs(c.cast("double")) < LARGEST), F.lit(False))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return rows.where(usable).withColumn("x", steps)


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, places in the batch, matrix and weights of the vectors of each length."""
    lists = batch[column]
    values, starts = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    weights, lengths = batch["weight"].to_numpy(zero_copy_only=False), np.diff(starts)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, values[starts[rows, None] + np.arange(length)], weights[rows]


def _exact(x: np.ndarray, most: float) -> np.ndarray:
    """The whole numbers as Python's own where results of up to ``most`` could leave 64 bits."""
    return x if most < 2.0**62 else x.astype(object)


def totals(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Per length of vector: the sum of weights, and the exact weighted sums of ``x`` by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for batch in batches:
            for length, _, x, weights in _by_length(batch, "x"):
                x = _exact(x, float(np.abs(x).max()) * float(weights.sum()))
                sums = [int(weights.sum()), *map(int, (x * weights[:, None]).sum(axis=0))]
                found[length] = [a + b for a, b in zip(found.get(length, [0] * len(sums)), sums)]
        flat = [(length, place, str(total)) for length, sums in found.items() for place, total in enumerate(sums)]
        yield pa.RecordBatch.from_pydict({
            "length": pa.array([f[0] for f in flat], pa.int32()), "place": pa.array([f[1] for f in flat], pa.int32()),
            "total": pa.array([f[2] for f in flat], pa.string()),
        })

    parts = vectors.mapInArrow(add, "length int, place int, total string")
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("length", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("length", "place").collect():
        found.setdefault(row.length, []).append(int(row.total))
    return {length: (sums[0], sums[1:]) for length, sums in found.items()}


def covariances(vectors: DataFrame, column: str, means: dict[int, np.ndarray], rows: dict[int, int]) -> dict[int, np.ndarray]:
    """Per length in ``means``: weighted covariance of ``column``, centred before it is multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x, weights in _by_length(batch, column):
                centred = x - means[length]
                found[length] = found.get(length, 0) + (centred * weights[:, None]).T @ centred
        for length, product in found.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * length, pa.int32()), "line": pa.array(range(length), pa.int32()),
                "products": pa.array(list(product), pa.list_(pa.float64())),
            })

    parts = vectors.mapInArrow(multiply, "length int, line int, products array<double>")
    summed = parts.select("length", "line", F.posexplode("products")).groupBy("length", "line", "pos").agg(F.sum("col").alias("total"))
    found = {length: np.zeros((length, length)) for length in means}
    for length, line, place, total in zip(*(c.to_numpy() for c in summed.toArrow().columns)):
        found[length][line, place] = total / rows[length]
    return found


def _fitted(rows: int, sums: list[int], covariance: np.ndarray, components: int) -> Fit:
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0) * len(covariance) * np.finfo(float).eps
    explained = (values[real] / np.trace(covariance)).tolist() if real.any() else []
    return Fit(rows, sums, vectors[:, real] / np.sqrt(values[real]), explained)


def _whitened(vectors: DataFrame, fits: dict[int, Fit]) -> DataFrame:
    """Each different vector with its ``deviation`` and its place on every component."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, whitened = [None] * len(batch), [[]] * len(batch)
            for length, rows, x, _ in _by_length(batch, "x"):
                fit = fits[length]
                mean = np.array([s / fit.rows for s in fit.sums])
                far = fit.rows * (np.abs(x - mean).max() + 1)
                sums = np.array(fit.sums, object)
                whole = _exact(x, max(length * far**2, float(np.abs(x).max()) * fit.rows))
                apart = whole * fit.rows - (sums if whole.dtype == object else sums.astype(np.int64))
                for row, total, places in zip(rows, (apart**2).sum(axis=1), (x - mean) @ fit.directions):
                    deviation[row] = int(total) if total < 2**63 else None
                    whitened[row] = places
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["weight"], pa.array(deviation, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))],
                names=["x", "copies", "weight", "deviation", "whitened"],
            )

    return vectors.mapInArrow(whiten, "x array<bigint>, copies long, weight long, deviation long, whitened array<double>")


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """Each row's vector on the first principal components, scaled to variance one and no correlation.

    Rows without a vector, or with an entry that is null or not finite, are left
    out. ``count_copies`` fits to every row; otherwise each different vector
    counts once, however often it is there. Vectors of different lengths are
    fitted apart from each other.

    Returns a row per row and component: the key, component (from 1, by falling
    variance), n (rows fitted to), deviation (exact sum of (n*x-S)^2, with S the
    sums of x; null if it doesn't fit a long), whitened, explained (share of the
    variance) and identity_error (how far the covariance of what was whitened
    is from the identity). Components without variance are left out, so if all
    vectors are equal there are no rows.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "whitening")
    usable = whole_numbers(rows.select(key, vector), vector).select(key, "x")
    usable.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    sizes = totals(vectors)
    counts = {length: n for length, (n, _) in sizes.items()}
    means = {length: np.array([s / n for s in sums]) for length, (n, sums) in sizes.items()}
    spread = covariances(vectors, "x", means, counts)
    fits = {length: _fitted(n, sums, spread[length], components) for length, (n, sums) in sizes.items()}

    _whitened(vectors, fits).write.parquet(f"{folder}/whitened")
    remove_own_dir(spark, f"{folder}/vectors")
    different = spark.read.parquet(f"{folder}/whitened").withColumn("length", F.size("x"))
    known = []
    for length, fit in fits.items():
        found = len(fit.explained)
        check = covariances(different.where(F.col("length") == length), "whitened", {found: np.zeros(found)}, {found: fit.rows}) if found else {}
        known.append((length, fit.rows, fit.explained, max((float(np.abs(c - np.eye(len(c))).max()) for c in check.values()), default=0.0)))
    about = F.broadcast(spark.createDataFrame(known, "length int, n long, explained array<double>, identity_error double"))

    many = F.col("copies") * OFTEN > different.agg(F.sum("copies")).first()[0] if known else F.lit(False)
    often, rare = F.broadcast(different.where(many)), different.where(~many)
    joined = usable.join(often, "x").unionByName(usable.join(often.select("x"), "x", "left_anti").join(rare, "x"))
    return (
        joined.join(about, "length")
        .select(key, "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
        .select(key, (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of the embeddings table on their first 32 components; see ``whiten``."""
    return whiten(read_table(spark, folder, "embeddings"))
