"""Exact duplicates of texts, found in DataFrame operations only.

Texts are equal when they are identical after lower-casing A-Z. Copies are
combined three times, each time comparing the whole normalised text and not
only its digest: within each input partition, within each salted share of a
digest's rows, and over the shares. However many copies a text has, no task
receives more than one row per share or input partition of it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    whole = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    return F.when(ascii_only, F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts and whether it stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The largest
    doc_id of a group stays; a null id is smaller than any other. Null counts
    as the empty text. A row given twice counts twice in group_size, and both
    rows carry the same answer. The job stops with an error if two different
    texts ever had the same SHA-256.
    """
    texts = docs.select("doc_id", normalised(docs["text"]).alias("content"))
    digests = texts.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
    shares = (
        texts.select(
            "doc_id", "content", F.sha2("content", 256).alias("text_sha256"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
        )
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("rows"))
    )
    groups = (
        shares.groupBy("text_sha256", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("rows").alias("rows"))
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.max("rows").alias("group_size"), F.count("*").alias("contents"))
        .select(
            "text_sha256",
            "keep_id",
            F.when(F.col("contents") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two texts have the same SHA-256")).cast("long"))
            .alias("group_size"),
        )
    )
    # Written and read back, so that the join below sees two plain inputs and can split a digest with many rows.
    path = scratch_dir(docs.sparkSession, "exact-copies")
    groups.write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    return digests.join(found, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents; see ``exact_copies``."""
    return exact_copies(read_table(spark, folder, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Of rows that repeat both the id and the text of the one that stays, one stays.
    """
    stay = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_digest")).distinct()
    digest = F.sha2(normalised(docs["text"]), 256)
    columns = [docs[c] for c in docs.columns]
    return (
        docs.withColumn("_sha256", digest)
        .join(stay, docs["doc_id"].eqNullSafe(F.col("_keep")) & (F.col("_sha256") == F.col("_digest")))
        .dropDuplicates(["_keep", "_sha256"])
        .select(*[F.col(c) for c in docs.columns])
        if columns
        else docs
    )
