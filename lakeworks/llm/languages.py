"""Languages of texts, with the share that each has in a text.

Each language is known by how often n-grams of four bytes occur in its texts.
A text is taken as a mixture of languages: expectation-maximisation finds the
shares under which its n-grams are likeliest. A language belongs to the text if
it raises the likelihood by more than a penalty, so that words shared by two
languages don't make a text bilingual.

Counting for the model and judging both run in Spark over whole texts. Only the
counts, one number per language and bucket of n-grams, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.classifiers import remainder
from lakeworks.sources.tables import read_table

UNKNOWN = "und"
GRAM = 4
BUCKETS = 1 << 16
# Count that every n-gram has in every language before any text is read.
SMOOTHING = 0.5
# Likelihood that a further language has to add, in natural logs, per doubling of a text's n-grams.
PENALTY = 8.0
ROUNDS, SETTLED = 25, 1e-3

# A long text is read in parts of so many bytes, each with the start of the next.
PART = 1 << 20

# Letters in lower case, a space for all other ASCII signs; bytes of other letters stay.
_SIGNS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each occurs; those of white space alone don't count."""
    signs = " ".join(text.lower().split()).encode("utf-8", "surrogatepass").translate(_SIGNS)
    data = np.frombuffer(b" " + signs + b" ", np.uint8)
    total = np.zeros(BUCKETS, np.int64) if len(data) > PART else None
    for start in range(0, max(1, len(data) - GRAM + 1), PART):
        part = data[start : start + PART + GRAM - 1].astype(np.uint32)
        size = len(part) - GRAM + 1
        if size <= 0:
            break
        codes, inside = np.zeros(size, np.uint32), np.zeros(size, bool)
        for place, factor in enumerate(_FACTORS):
            codes += part[place : place + size] * factor
            inside |= part[place : place + size] != 32
        codes = ((codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[inside]
        if total is None:
            return np.unique(codes, return_counts=True)
        total += np.bincount(codes, minlength=BUCKETS)
    if total is None:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    found = np.flatnonzero(total)
    return found, total[found]


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each bucket of n-grams occurs in each language (lang, bucket, count) of ``texts`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                buckets, counts = grams(text.as_py())
                found.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for lang, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()), "count": pa.array(counts[used], pa.int64())})

    parts = texts.select("lang", "text").mapInArrow(count, "lang string, bucket int, count long")
    return parts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LanguageModel:
    """Likelihood of each bucket of n-grams (rows) in each language (columns)."""

    names: list[str]
    likely: np.ndarray

    def shares(self, likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """The languages' shares by expectation-maximisation, and the log-likelihood under them."""
        total = counts.sum()
        shares = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(ROUNDS if len(shares) > 1 else 0):
            before = shares
            shares = shares * ((counts / (likely @ shares)) @ likely) / total
            if np.abs(shares - before).max() < SETTLED:
                break
        return shares, float(counts @ np.log(likely @ shares))

    def languages(self, text: str | None) -> dict[str, float]:
        """The languages of a text with their shares, largest first; none if it has no letter."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return {}
        buckets, counts = grams(text)
        if not len(buckets):
            return {self.names[0]: 1.0}
        likely = self.likely[buckets]
        order = np.argsort(-self.shares(likely, counts)[0], kind="stable")
        price = PENALTY * float(np.log2(counts.sum() + 1))
        best, chosen = -np.inf, (np.ones(1), order[:1])
        for size in range(1, len(order) + 1):
            shares, likelihood = self.shares(likely[:, order[:size]], counts)
            if likelihood - size * price <= best:
                break
            best, chosen = likelihood - size * price, (shares, order[:size])
        found = sorted(zip(chosen[0].tolist(), chosen[1].tolist()), key=lambda f: (-f[0], f[1]))
        return {self.names[at]: share for share, at in found}


def learn(texts: DataFrame) -> LanguageModel:
    """The model of all texts (lang, text) whose language is given; null texts teach nothing."""
    found = gram_counts(texts.where("lang IS NOT NULL AND text IS NOT NULL")).toPandas()
    names = sorted(found["lang"].unique())
    likely = np.full((BUCKETS, len(names)), SMOOTHING)
    likely[found["bucket"], np.searchsorted(names, found["lang"])] += found["count"]
    return LanguageModel(names, likely / likely.sum(axis=0) if names else likely)


def language_shares(model: LanguageModel, text: Column) -> Column:
    """The languages of each whole text as an array of (lang, share), largest share first."""

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"lang": lang, "share": share} for lang, share in model.languages(t).items()] for t in texts], dtype="object")

    return judge(text)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to each row of ``docs`` the main language of its ``text``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``languages`` has all that the text is written in. Null texts and
    those without a letter get ``und`` and 0, and so do all if the model has
    learned no language. Rows that repeat give rows that repeat.
    """
    judged = docs.withColumn("languages", language_shares(model, docs["text"]))
    first = F.get("languages", F.lit(0))
    return judged.withColumns({"lang_pred": F.coalesce(first["lang"], F.lit(UNKNOWN)), "score": F.coalesce(first["share"], F.lit(0.0))})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document (doc_id, held_out, lang_pred, score, languages).

    Documents whose id has crc32 modulo 4 of 2 are held out of learning.
    """
    docs = read_table(spark, folder, "documents")
    held = remainder(F.col("doc_id"), 4) == 2
    model = learn(docs.where(~held).select("lang", "text"))
    return predict(docs.select("doc_id", held.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "languages")
