"""Token counts of whole texts, the huge ones spliced from overlapping chunks.

A tokenizer's memory grows with the text it is given, so a huge text goes
through it in overlapping chunks. A chunk may begin inside a word; its first
matches can then differ from those of the whole text. The split pattern looks
at nothing before a match, though: where a match of the new chunk starts at the
same character as one that is proven for the chunk before, both go on alike.
The chunks are spliced there. If an overlap has no such place, as inside a very
long word, it is widened until there is one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.units import REMEMBERED_UNITS, units
from lakeworks.sources.tables import read_table


class ChunkedEncoder:
    """Tokenizes like the library does, but never gives it much more than ``chunk`` characters."""

    def __init__(self, path: str, chunk: int = 32_768, overlap: int = 512):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.chunk, self.overlap = chunk, overlap
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.guard = max((len(t.content) for t in special), default=1)
        self.counts: dict[str, int] = {}

    def _encode(self, text: str, start: int, end: int) -> tuple[list[int], dict[int, int]]:
        """Ids of text[start:end], and for each start of a match its place in the text: number of ids before it."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words, starts = found.word_ids, {}
        for i, (first, _) in enumerate(found.offsets):
            if i == 0 or words[i] is None or words[i] != words[i - 1]:
                starts.setdefault(start + first, i)
        return found.ids, starts

    def ids(self, text: str) -> list[int]:
        """Token ids of a text of any length."""
        done: list[int] = []
        proven, end, length, overlap = 0, min(len(text), self.chunk), self.chunk, self.overlap
        ids, starts = self._encode(text, 0, end)
        while end < len(text):
            begin = max(proven, end - overlap)
            new_end = min(len(text), begin + length)
            new_ids, new_starts = self._encode(text, begin, new_end)
            # The last match may be cut short, and an added token at the end too; what starts before both is proven.
            last = min(max(starts), end - self.guard)
            common = [p for p in new_starts if p in starts and proven <= p <= last]
            if common and new_end > end:
                splice = min(common)
                done += ids[starts[proven] : starts[splice]]
                # From the common place on, both chunks have the same matches.
                ids, starts = new_ids, {p: i for p, i in new_starts.items() if p >= splice}
                proven, end, length, overlap = splice, new_end, self.chunk, self.overlap
            else:
                overlap *= 2
                length = max(length, 2 * overlap)
        return done + ids[starts[proven] :] if text else []

    def count_all(self, texts: list[str]) -> list[int]:
        """Numbers of tokens; texts up to one chunk are counted by parts that were met before."""
        parts = [units(t) if len(t) <= self.chunk else None for t in texts]
        if len(self.counts) > REMEMBERED_UNITS:
            self.counts.clear()
        fresh = list({p for found in parts if found for p in found} - self.counts.keys())
        for i in range(0, len(fresh), 10_000):
            some = fresh[i : i + 10_000]
            self.counts.update(zip(some, (len(e.ids) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
        known = self.counts.__getitem__
        return [len(self.ids(t)) if found is None else sum(map(known, found)) for t, found in zip(texts, parts, strict=True)]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> ChunkedEncoder:
    """The encoder of this Python worker, with what it remembers from earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkedEncoder(path)


def token_count_column(text: Column, path: str) -> Column:
    """Number of tokens of each whole text; null counts as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(path)
        for texts in batches:
            values = ["" if t is None else t for t in texts]
            # A few texts at a time, so that new parts don't pile up.
            yield pd.Series([n for i in range(0, len(values), 500) for n in encoder.count_all(values[i : i + 500])], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each row's text (doc_id, n_bytes, n_tokens, over_limit).

    Null counts as empty and has no tokens. Rows that repeat give rows that repeat.
    """
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce(docs["text"], F.lit(""))).cast("long").alias("n_bytes"),
        token_count_column(docs["text"], path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents by ``tokenizer``, a tokenizer file that every worker can read.

    The default is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)
