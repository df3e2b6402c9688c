"""Byte-level BPE from a file of ranks: exact encoding in linear time, and decoding.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
strings finds the longest token that starts at each byte. The encoder takes it
and goes back to shorter ones where two neighbours don't fit. Two
tokens fit if merging their joined bytes by rank gives just these two again;
the answer is remembered for each pair. A row of tokens in which all
neighbours fit is the one that merging gives, and each start has one such row
before it, so a place that failed once never has to be tried again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space: there, a match may hold both.
SPACES = re.compile(r"\s ")

# A worker remembers the ids of so many matches of the split pattern, none longer than this, of a third as many words
# between spaces, and of as many pairs of tokens whether they fit. That is little over 100 MB, however many texts pass by.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
# Bytes of a match whose tokens are looked up at a time.
BLOCK = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token, from lines of its base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Remembered(dict):
    """Answers to short questions, worked out at first sight; starts afresh when it is full."""

    def __init__(self, answer: Callable[[str], bytes], share: int = 1):
        super().__init__()
        self.answer, self.most = answer, REMEMBERED // share

    def __missing__(self, question: str) -> bytes:
        found = self.answer(question)
        if len(question) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[question] = found
        return found


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes; the split pattern has no capturing groups."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.longest = max(map(len, ranks), default=1)
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        # The next shorter token that each token begins with; -1 if there is none.
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1) for token, rank in ranks.items()}
        self.fits: dict[int, bool] = {}
        self.parts = _Remembered(self._encode_match)
        # Ids of a space and the word behind it.
        self.words = _Remembered(lambda word: self._encode_matches(f" {word}"), 3)

    def merge(self, piece: bytes) -> list[int]:
        """Ids by merging the neighbours of lowest rank first; for short pieces."""
        parts, none = [piece[i : i + 1] for i in range(len(piece))], len(self.ranks) * 2
        # The rank of each part joined with the next one; a merge changes only those beside it.
        joined = [self.ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while joined and (rank := min(joined)) < none:
            at = joined.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side; ``left`` is -1 at the start of a piece."""
        pair = (left + 1) << 32 | right
        if (answer := self.fits.get(pair)) is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            wanted = [right] if left < 0 else [left, right]
            both = b"".join(map(self.tokens.__getitem__, wanted))
            # Two tokens that make up a third one never stay side by side.
            answer = self.fits[pair] = (left < 0 or both not in self.ranks) and self.merge(both) == wanted
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        text, blocks = piece.decode("latin-1"), {}
        path, places, failed = [-1], [], set()
        at, here, longest = 0, -1, []
        while at < len(piece):
            if at // BLOCK != here:
                # Two blocks are kept; one that is needed again later is made anew, and ``failed`` tells what was tried.
                here = at // BLOCK
                if here not in blocks:
                    blocks = {k: v for k, v in blocks.items() if abs(k - here) == 1} | {here: self._longest(text, here * BLOCK)}
                longest = blocks[here]
            before, rank = path[-1], longest[at - here * BLOCK]
            while rank >= 0:
                end = at + self.lengths[rank]
                if end not in failed:
                    fit = self.fits.get((before + 1) << 32 | rank)
                    if self.compatible(before, rank) if fit is None else fit:
                        path.append(rank)
                        places.append(at)
                        at = end
                        break
                rank = self.shorter[rank]
            else:
                if not places:
                    raise ValueError("the ranks don't hold every single byte")
                failed.add(at)
                path.pop()
                at = places.pop()
        return path[1:]

    def _longest(self, text: str, start: int) -> list[int]:
        """Rank of the longest token that starts at each place of a block; -1 if there is none."""
        size = min(BLOCK, len(text) - start)
        # Tokens come by their ends, so the longest one comes last; those that start behind the block go to places that are cut off.
        part = text[start : start + BLOCK + self.longest - 1]
        found = [-1] * len(part)
        for last, (before, rank) in self.automaton.iter(part):
            found[last - before] = rank
        return found[:size]

    def _encode_match(self, match: str) -> bytes:
        return array("I", self.encode_piece(match.encode("utf-8"))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if SPACES.search(text):
            return self._encode_matches(text)
        # No match goes on from anything but white space into a space.
        first, *words = text.split(" ")
        return self._encode_matches(first) + b"".join(map(self.words.__getitem__, words))

    def _encode_matches(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens with these ids."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def worker_bpe(path: str) -> ByteBpe:
    """The encoder of this Python worker, with what it remembers from earlier tasks."""
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode each row's whole text (doc_id, n_tokens, ids).

    ``ids`` holds the ids as little-endian unsigned 32-bit integers. Null
    counts as empty and has no tokens. Rows that repeat give rows that repeat.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = worker_bpe(path)
        for texts in batches:
            yield pd.Series([bpe.encode(t or "") for t in texts], dtype="object")

    return docs.select("doc_id", encode(F.coalesce(docs["text"], F.lit(""))).alias("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null gives no bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = worker_bpe(path)
        for column in batches:
            yield pd.Series([bpe.decode(ids or b"") for ids in column], dtype="object")

    return encoded.withColumn("decoded", decode(encoded["ids"]))


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Encode each row's whole text and decode it again (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The digests are those of the ids, as ``encode_documents`` gives them, and of
    the bytes that they stand for. Ids and bytes don't leave the worker.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = worker_bpe(path)
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(F.coalesce(docs["text"], F.lit(""))).alias("found")).select("doc_id", "found.*")


def default_ranks() -> str:
    """byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_encodings(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of all documents' ids and of the text they decode to (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ranks`` is a file that every worker can read.
    """
    return round_trips(read_table(spark, folder, "documents"), ranks or default_ranks())
