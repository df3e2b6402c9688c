"""Repair of conversations: faults are found, and the cheapest edits make the roles alternate again.

What is found of a conversation before repair is counted in DataFrame
operations. The edits come from ``repair_rules``, where conversations with the
same course share the work. A conversation is read in order by one task, since
its digest can only be made in order; the task holds a batch of messages at a
time, not the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.repair_rules import CUT_OFF, GONE, START, WHOLE, RepairRules, after, wanted

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _symbol(fault: Column, initial: Column) -> Column:
    """What ``repair_rules`` has to know of a message."""
    whole, cut_off = F.lit(WHOLE[""]), F.lit(CUT_OFF[""])
    for letter in "sua":
        whole = F.when(initial == letter, F.lit(WHOLE[letter])).otherwise(whole)
        cut_off = F.when(initial == letter, F.lit(CUT_OFF[letter])).otherwise(cut_off)
    return F.when(fault.isin("blank", "duplicate"), F.lit(GONE)).when(fault == "truncated", cut_off).otherwise(whole)


def _messages(messages: DataFrame) -> DataFrame:
    """The columns that count, without nulls in role and text."""
    return messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )


def courses(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: its counts of faults and its messages as symbols, in order of turn."""
    present = _messages(messages).withColumn("present", F.lit(True))
    ids = conversations.select("conv_id").distinct().withColumn("present", F.lit(False))
    rows = present.unionByName(ids, allowMissingColumns=True).repartition("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    within = Window.partitionBy("conv_id", "present").orderBy(*order)
    alike = Window.partitionBy("conv_id", "present", "role", "text").orderBy("place")
    body = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(body == "", F.lit("blank"))
        .when(F.col("copy") > 1, F.lit("duplicate"))
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), F.lit("truncated"))
    )
    steps = (
        rows.withColumns({"place": F.row_number().over(within), "before": F.lag("turn").over(within), "neighbours": F.concat(F.lag(initial).over(within), initial)})
        .withColumn("copy", F.row_number().over(alike))
        .select(
            "conv_id", "turn", "place", "before", "neighbours", "present", F.when(F.col("present"), F.coalesce(fault, F.lit(""))).alias("fault"),
            initial.alias("initial"),
        )
    )
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))
    course = F.array_sort(F.collect_list(F.when(F.col("present"), F.struct("place", _symbol(F.col("fault"), F.col("initial")).alias("symbol")))))
    return steps.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("neighbours").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(course, lambda step: step.symbol), "").alias("course"),
    )


def planned(found: DataFrame) -> DataFrame:
    """Replace each ``course`` by the cost of its cheapest repair and its edits, ``audit``."""
    kept = [f for f in found.schema if f.name != "course"]
    names = [f.name for f in kept] + ["cost", "audit"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RepairRules()
        for batch in batches:
            ways = batch["course"].to_pylist()
            repairs = rules.repairs(ways)
            edits = [pa.array([repairs[way][0] for way in ways], pa.int64()), pa.array([repairs[way][1] for way in ways], pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *edits], names=names)

    return found.mapInArrow(plan, T.StructType([*kept, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))


class _Repaired:
    """Digest of one conversation's repaired messages, as they pass by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.lines, self.digest = audit, 0, START, 0, hashlib.sha256()

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1
        self.state = after(self.state, role[:1])

    def insert(self) -> None:
        while self.audit.startswith("I", self.at):
            self.write(wanted(self.state), "")
            self.at += 1

    def edit(self, role: str, text: str) -> None:
        self.insert()
        letter = self.audit[self.at]
        self.at += 1
        if letter != "D":
            self.write(role if letter == "K" else wanted(self.state), text)

    def end(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``messages`` (conv_id, turn, role, text).

    Messages are taken by turn, those without one first; within a turn by role
    and text. Nulls in role or text count as one space. A message is blank,
    else a duplicate of an earlier one with its role and text, else truncated
    if it doesn't end in a full stop, exclamation or question mark. Blank ones
    and duplicates are deleted. The roles are then made to be an optional
    system message and pairs of user and assistant; see ``repair_rules``.

    Returns a row per conversation: conv_id, gaps (turns missing between the
    first and the last), blank, duplicate, truncated, illegal (neighbours whose
    roles can't follow each other), cost, audit (the edits) and
    repaired_sha256 (of the repaired ``role:text`` lines). ``conversations``
    (conv_id) may name more conversations; without messages they have zeros,
    no edits and the digest of nothing. A null id is a conversation too.
    """
    found = planned(courses(messages, messages if conversations is None else conversations))
    heads = found.withColumn("message", F.lit(False))
    rows = heads.unionByName(_messages(messages).withColumn("message", F.lit(True)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), "message", F.asc_nulls_first("turn"), "role", "text")
    kept = [*found.schema.fields, T.StructField("repaired_sha256", T.StringType())]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, current = (), None
        for batch in batches:
            done = []
            heads = zip(*(batch[f.name].to_pylist() for f in kept[:-1]))
            for values, is_message, role, text in zip(heads, *(batch[c].to_pylist() for c in ("message", "role", "text"))):
                if is_message:
                    current.edit(role, text)
                    continue
                if current:
                    done.append((*head, current.end()))
                head, current = values, _Repaired(values[-1])
            yield _batch(done, batch.schema)
        if current:
            yield _batch([(*head, current.end())], batch.schema)

    def _batch(rows: list[tuple], given: pa.Schema) -> pa.RecordBatch:
        types = [*(given.field(f.name).type for f in kept[:-1]), pa.string()]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept])

    return ordered.mapInArrow(digest, T.StructType(kept))
