"""Similarity join of documents on word shingles, by parity sketches.

Documents whose sets of shingles have a Jaccard similarity of 0.8 or more are
linked, and each document gets the smallest id that links reach. No link is lost:

* A set's sketch is a row of words of 64 bits. Each shingle flips bits in one
  word, by exclusive or. So two sketches differ in no more words than the sets
  have shingles apart.
* Sets are compared per band of sizes. A band says how many shingles two linked
  sets can have apart, and its sketches have more words than that. Two linked
  sets then have a word in common, at the same place (pigeonhole).
* Shingles that very many documents hold are left out of the sketches. That
  brings sketches nearer to each other, never further apart. A set with too few
  other shingles also brings a sketch of all of them.

Sets that share a word meet in tasks that each hold a share of all words. Then
links are looked for in steps, so that a large family of near copies never
becomes all its pairs: each set is compared with one leader of those it met, a
few times, and at last with all that are still in another component. What is
compared goes through a sketch of fixed length first, then by the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.shingles import mixed, shingle_set
from lakeworks.operators.relational import broadcast_if_small
from lakeworks.session import remove_own_dir, scratch_dir
from lakeworks.sources.tables import read_table

# Counters for how common shingles are; a fixed size, whatever the input.
COUNTERS = 1 << 20
# Shingles are common if their counter is this high, and so many times the mean.
COMMON, ABOVE_MEAN = 16, 8
# Longs of the sketch of fixed length.
SKETCH = 16
# Words that a task gathers before it deals them out, and about as many that meet in one task.
GATHERED = 1 << 20
# Sets with a word in common that are dealt out with the others; larger groups of a task are known to meet.
FEW = 16
# Rounds in which each set is compared with one leader, before all pairs that are left.
LED_ROUNDS = 3
# Rows up to which the ids of documents to compare go to every task.
BROADCAST_ROWS = 1_000_000


def _counter(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(COUNTERS - 1)).astype(np.int64)


def common_shingles(docs: DataFrame, shingles: int) -> np.ndarray:
    """Which shingles very many documents hold, as a fixed number of flags.

    Any choice gives the same links as long as it is one for all documents, so
    tasks leave out counters that stayed low. In a small partition chance alone
    lifts as many counters as common shingles do, so small ones are counted
    together: a task gets at least about one shingle for each counter.
    ``shingles`` is the sum of the sizes of all documents' sets.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _counter(shingle_set(text)), 1)
        high = np.flatnonzero(total >= max(2, ABOVE_MEAN * total.mean()))
        yield pd.DataFrame({"counter": high, "n": total[high]})

    texts = docs.select("text").coalesce(max(1, shingles // COUNTERS))
    counted = texts.mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[counted["counter"].to_numpy(np.int64)] = counted["n"]
    return total >= max(COMMON, ABOVE_MEAN * total.mean())


def bands(size: int) -> list[tuple[int, int, int]]:
    """Size bands of a set: name, words of its sketches, and how many shingles a linked set can differ in.

    A set is in one band with the sizes from a power of two to the next, and
    near a power of two in one that links the sizes on both sides of it. Linked
    sets have at most a ninth of both sizes apart.
    """
    if size < 4:
        return []
    exponent = size.bit_length() - 1
    top = 2 ** (exponent + 1) - 1
    found = [(2 * exponent, 2 * top // 9, (size + min(size * 5 // 4, top)) // 9)]
    for power in (exponent, exponent + 1):
        middle = 2**power
        if 4 * middle <= 5 * size and 4 * size <= 5 * middle:
            other = size * 5 // 4 if size < middle else middle - 1
            found.append((2 * power + 1, middle // 4, (size + other) // 9))
    # A few words more, so that few sets have too many empty ones.
    return [(name, apart + 3 + apart // 20, own) for name, apart, own in found]


def sketch_words(codes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a sketch's words that have shingles; ``codes`` are sorted."""
    if not len(codes):
        return np.zeros(0, np.int64), codes
    place = ((codes >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return place[first], np.bitwise_xor.reduceat(mixed(codes), first)


def meeting_words(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """One code for each word by which this set can meet others."""
    found = []
    for band, words, apart in bands(len(codes)):
        for kind, members in enumerate((codes[~common[_counter(codes)]], codes)):
            places, values = sketch_words(members, words)
            found.append(mixed(values + mixed((places * 1024 + band * 4 + kind).astype(np.uint64))))
            if len(places) > apart:
                break
        else:
            # So few shingles that linked sets may share nothing but empty words.
            empty = np.setdiff1d(np.arange(words), places)
            found.append(mixed((empty * 1024 + band * 4 + 2).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(codes: np.ndarray) -> np.ndarray:
    """Sketch of a fixed length in which each shingle flips one bit, as longs."""
    bits = np.bincount((codes >> np.uint64(40)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_codes(codes: np.ndarray) -> tuple[int, int]:
    """Two codes of 64 bits for a whole set that isn't empty."""
    total, parity = codes.sum(dtype=np.uint64, keepdims=True), np.bitwise_xor.reduce(mixed(codes + np.uint64(1)), keepdims=True)
    return int(mixed(total ^ mixed(parity)).view(np.int64)[0]), int(mixed(parity + np.uint64(len(codes))).view(np.int64)[0])


def sketched(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, digest of the text, n_shingles, and the two codes (null if it is empty) and fixed sketch of its set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                codes = shingle_set(text.as_py())
                rows.append((len(codes), *set_codes(codes), parity_sketch(codes)) if len(codes) else (0, None, None, None))
            columns = [list(column) for column in zip(*rows)] if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], *map(pa.array, columns, types)], names=["doc_id", "digest", "n_shingles", "code", "check", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    return rows.mapInArrow(sketch, f"doc_id {id_type}, digest long, n_shingles long, code long, check long, sketch array<long>")


def _packed(rows: list[tuple[int, bool, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "share": pa.array([r[0] for r in rows], pa.int32()), "known": pa.array([r[1] for r in rows], pa.bool_()),
        "words": pa.array([r[2].tobytes() for r in rows], pa.binary()), "codes": pa.array([r[3].tobytes() for r in rows], pa.binary()),
    })


def _dealt(words: np.ndarray, codes: np.ndarray, shares: int) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Deal out what a task has gathered: by share, the low halves of words and the codes of their sets.

    Where more than a few sets of this task have a word in common, they are
    known to meet and travel spread out. Only a 0 goes to the word's share.
    """
    low, share = (words & np.uint64(0xFFFFFFFF)).astype(np.uint32), ((words >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)
    order = np.lexsort((low, share))
    low, share, codes = low[order], share[order], codes[order]
    first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (share[1:] != share[:-1])))
    sizes = np.diff(np.append(first, len(low)))
    many = np.repeat(sizes > FEW, sizes)
    meeting = (share << 32 | low)[many]
    for at in range(0, len(meeting), GATHERED // 8):
        part = slice(at, at + GATHERED // 8)
        yield int(meeting[at] * 31 + at) % shares, True, meeting[part], codes[many][part]
    heads = first[sizes > FEW]
    low, share = np.append(low[~many], low[heads]), np.append(share[~many], share[heads])
    codes = np.append(codes[~many], np.zeros(len(heads), np.int64))
    order = np.argsort(share, kind="stable")
    ends = np.searchsorted(share[order], np.arange(shares + 1))
    for number in np.flatnonzero(np.diff(ends)).tolist():
        part = order[ends[number] : ends[number + 1]]
        yield number, False, low[part], codes[part]


def _met(share: int, words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sets that share a word with another one, as (group, code); groups with the same sets appear once."""
    order = np.lexsort((codes, words))
    words, codes = words[order], codes[order]
    new = np.append(True, (words[1:] != words[:-1]) | (codes[1:] != codes[:-1]))
    words, codes = words[new], codes[new]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    sizes = np.diff(np.append(first, len(words)))
    known = np.logical_or.reduceat(codes == 0, first)
    together = mixed(np.add.reduceat(mixed(codes.view(np.uint64)), first)).view(np.int64)
    group = np.where(known, np.int64(share) << 32 | words[first].astype(np.int64), together)
    kept = np.zeros(len(first), bool)
    kept[np.unique(group, return_index=True)[1]] = True
    inside = np.repeat(kept & (sizes > 1), sizes) & (codes != 0)
    return np.repeat(group, sizes)[inside], codes[inside]


def meetings(docs: DataFrame, common: np.ndarray, shares: int) -> DataFrame:
    """Sets that have a word of their sketches in common (key, code)."""
    flags = docs.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes, size, seen = [], [], 0, set()
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                if len(shingles) < 4 or (code := set_codes(shingles)[0]) in seen:
                    continue
                seen.add(code)
                found = meeting_words(shingles, flags.value)
                words.append(found)
                codes.append(np.full(len(found), code, np.int64))
                size += len(found)
                if size >= GATHERED:
                    yield _packed(list(_dealt(np.concatenate(words), np.concatenate(codes), shares)))
                    words, codes, size, seen = [], [], 0, set()
        if size:
            yield _packed(list(_dealt(np.concatenate(words), np.concatenate(codes), shares)))

    def meet(share: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        number, known = share[0].as_py(), rows["known"].to_pylist()
        words, codes = rows["words"].to_pylist(), rows["codes"].to_pylist()
        found = [(np.frombuffer(w, np.int64), np.frombuffer(c, np.int64)) for w, c, k in zip(words, codes, known) if k]
        dealt = [(np.frombuffer(w, np.uint32), np.frombuffer(c, np.int64)) for w, c, k in zip(words, codes, known) if not k]
        if dealt:
            found.append(_met(number, *map(np.concatenate, zip(*dealt))))
        keys, members = map(np.concatenate, zip(*found))
        return pa.table({"key": pa.array(keys, pa.int64()), "code": pa.array(members, pa.int64())})

    packed = docs.select("text").mapInArrow(deal, "share int, known boolean, words binary, codes binary")
    return packed.groupBy("share").applyInArrow(meet, "key long, code long").distinct()


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and fixed sketches of two rows allow a link."""
    larger, smaller = F.greatest(f"{a}.n", f"{b}.n"), F.least(f"{a}.n", f"{b}.n")
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)])
    # 100 * common >= 80 * union leaves at most a ninth of both sizes apart.
    return (smaller * 5 >= larger * 4) & (apart * 9 <= larger + smaller)


class SimilarityJoin:
    """One run over the documents; steps are written to the shared scratch folder and deleted after use.

    Documents with equal sets are one class, known by its ``node``.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self.folder = scratch_dir(self.spark, "jaccard")
        self.docs = docs.select("doc_id", "text")

    def saved(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def dropped(self, *names: str) -> None:
        for name in names:
            remove_own_dir(self.spark, f"{self.folder}/{name}")

    def classes(self, sets: DataFrame) -> DataFrame:
        """Each different set with its node, size, sketch and smallest doc_id.

        The node is the first code. If two sets have that in common, one of them gets another node.
        """
        known = F.struct("check", F.col("n_shingles").alias("n"), "sketch")
        alike = sets.where("code is not null").groupBy("code", "check").agg(F.min("doc_id").alias("first_id"), F.min(known).alias("set"))
        twice = alike.groupBy("code").agg(F.min("check").alias("low"), F.max("check").alias("high")).where("low <> high").select("code", F.col("high").alias("check"), F.lit(True).alias("second"))
        node = F.when(F.col("second"), F.xxhash64("code", "check")).otherwise(F.col("code"))
        return alike.join(twice, ["code", "check"], "left").select("code", "check", node.alias("node"), "first_id", "set.n", "set.sketch")

    def apart(self, met: DataFrame, components: DataFrame | None, name: str) -> DataFrame:
        """Those of ``met`` (key, node, n, sketch) whose groups lie in several components so far, with ``component``."""
        if components is None:
            return met.withColumn("component", F.col("node"))
        links = components.select(F.col("node").alias("at"), F.col("component"))
        placed = self.saved(met.join(links, F.col("node") == F.col("at"), "left").drop("at").withColumn("component", F.coalesce("component", "node")), f"{name}-placed")
        split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
        rest = self.saved(placed.join(split, "key"), f"{name}-apart")
        self.dropped(f"{name}-placed")
        return rest

    def led_pairs(self, apart: DataFrame, turn: int) -> DataFrame:
        """Each class with one leader of a group, if that lies in another component and may be linked."""
        rank = F.xxhash64("node", F.lit(turn)).alias("rank")
        leaders = apart.groupBy("key").agg(F.min(F.struct(rank, "node", "component", "n", "sketch")).alias("y"))
        met = apart.alias("x").join(leaders.select(F.col("key").alias("k"), "y"), F.col("x.key") == F.col("k"))
        other = (F.col("x.component") != F.col("y.component")) & _may_link("x", "y")
        return met.where(other).groupBy("x.node").agg(F.min(F.struct("y.rank", "y.node"))["node"].alias("b")).select(F.col("node").alias("a"), "b")

    def remaining_pairs(self, apart: DataFrame) -> DataFrame:
        """All pairs of classes that met, may be linked, and lie in different components."""
        x, y = apart.alias("x"), apart.alias("y")
        met = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
        return x.join(y, met & _may_link("x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()

    def linked(self, pairs: DataFrame, classes: DataFrame, name: str) -> DataFrame:
        """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
        pairs = self.saved(pairs, f"{name}-pairs")
        if pairs.isEmpty():
            return pairs
        nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
        chosen = self.saved(classes.join(nodes, "node").select("node", "code", "check", F.col("first_id").alias("doc_id")), f"{name}-chosen")

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, checks, sets = [], [], []
                for text, code in zip(batch["text"], batch["code"].to_pylist()):
                    shingles = shingle_set(text.as_py())
                    own = set_codes(shingles) if len(shingles) else (None, None)
                    # An id may stand on several texts; a text without one is looked up by its codes alone.
                    if code is None or own[0] == code:
                        codes.append(own[0])
                        checks.append(own[1])
                        sets.append(shingles.view(np.int64))
                arrays = [pa.array(codes, pa.int64()), pa.array(checks, pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["code", "check", "codes"])

        named = self.docs.join(broadcast_if_small(chosen.where("doc_id is not null").select("doc_id", "code"), BROADCAST_ROWS), "doc_id").select("code", "text")
        nameless = self.docs.where("doc_id is null").select(F.lit(None).cast("long").alias("code"), "text")
        sets = named.unionByName(nameless).mapInArrow(collect, "code long, check long, codes array<long>")
        sets = self.saved(sets.join(broadcast_if_small(chosen.select("node", "code", "check"), BROADCAST_ROWS), ["code", "check"]).select("node", "codes"), f"{name}-sets")

        def of(end: str) -> DataFrame:
            return sets.select(F.col("node").alias(end), F.col("codes").alias(f"codes_{end}"))

        common = F.size(F.array_intersect("codes_a", "codes_b"))
        alike = common * 100 >= (F.size("codes_a") + F.size("codes_b") - common) * 80
        found = self.saved(pairs.join(of("a"), "a").join(of("b"), "b").where(alike).select("a", "b").distinct(), name)
        self.dropped(*[f"{name}-{part}" for part in ("pairs", "chosen", "sets")])
        return found

    def run(self) -> DataFrame:
        sets = self.saved(sketched(self.docs), "sets")
        classes = self.saved(self.classes(sets), "classes")
        words = classes.agg(F.sum("n")).first()[0] or 0
        common = common_shingles(self.docs, sets.agg(F.sum("n_shingles")).first()[0] or 0)
        met = meetings(self.docs, common, words // (2 * GATHERED) + self.spark.sparkContext.defaultParallelism)
        met = self.saved(met.join(classes.select("code", "node", "n", "sketch"), "code").select("key", "node", "n", "sketch"), "met")
        edges, components = None, None
        for turn in range(LED_ROUNDS + 1):
            apart = self.apart(met, components, f"turn{turn}")
            if apart.isEmpty():
                break
            found = self.linked(self.led_pairs(apart, turn) if turn < LED_ROUNDS else self.remaining_pairs(apart), classes, f"turn{turn}")
            if components is not None:
                self.dropped(f"turn{turn}-apart")
            if not found.isEmpty():
                edges = found if edges is None else edges.unionByName(found)
                components = self.saved(connected_components(edges), f"components{turn}")
        placed = classes.withColumn("component", F.col("node"))
        if components is not None:
            links = components.select(F.col("node").alias("at"), "component")
            placed = classes.join(links, F.col("node") == F.col("at"), "left").withColumn("component", F.coalesce("component", "node"))
        placed = self.saved(placed.select("code", "check", "first_id", "component"), "placed")
        smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
        ids = self.saved(placed.join(smallest, "component").select("code", "check", "component_id"), "ids")
        self.dropped("classes", "met", "placed")
        return sets.join(ids, ["code", "check"], "left").select(
            "doc_id", "n_shingles", F.when(F.col("code").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "digest"
        )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of similar documents, one row per row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (distinct shingles of five words) and
    component_id, the smallest doc_id that links reach. Texts with one to four
    words are one shingle; null texts and those without words have none, are
    linked with nothing, and stand for themselves. Rows that repeat, and texts
    with the same id, are linked like any others. Ids may be of any type that
    has an order; a null id counts only where its component has no other.
    """
    return SimilarityJoin(docs).run().drop("digest")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of similar documents over all documents; see ``near_duplicates``."""
    return near_duplicates(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Other texts with the same id stay if they are in no such component. Rows
    that have the id that stays and a similar text stay too, and so do similar
    ones that all lack an id.
    """
    found = SimilarityJoin(docs).run().where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    dropped = found.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_digest"])
    return docs.join(dropped, same, "left_anti")
