"""Conversation repair against a search over all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from lakeworks.llm import conversations
from lakeworks.llm.repair_rules import SYMBOLS, RepairRules, Rope

WANTED = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Cost, edits and result by trying edits in order of cost and text; rows are (role, text, fault)."""
    todo = [(0, "", 0, ())]
    while todo:
        cost, audit, at, out = heapq.heappop(todo)
        if at == len(rows) and WANTED.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        if not any(WANTED.fullmatch("".join(role[:1] or "-" for role, _ in out) + end) for end in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(todo, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(todo, (cost + more + 3, audit + "R", at + 1, (*out, (new, text))))
    raise AssertionError("no repair")


def by_hand(rows):
    """What ``repair`` should say of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    cost, audit, repaired = cheapest(judged)
    faults = [f for _, _, f in judged]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(repaired.encode()).hexdigest(),
    )


def test_repairs_match_a_search(spark):
    rng = random.Random(3)
    talks = {9_007_199_254_740_993: [(None, None, None), (None, "user", "Hm.")], None: [(0, "assistant", "Yes.")], 5: [(2, "system", "Be kind.")]}
    for conv in range(6, 90):
        talks[conv] = [
            (rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]), rng.choice(["Yes.", "No!", "Why?\n", "so", "", " \n", None, "Été"]))
            for _ in range(rng.randint(1, 5))
        ]
    rows = [(c, t, r, x, "extra", True) for c, talk in talks.items() for t, r, x in talk]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, course string, message boolean")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair(messages).collect()}
    assert found == {conv: by_hand(talk) for conv, talk in talks.items()}


def test_conversations_without_messages(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nothing = hashlib.sha256(b"").hexdigest()
    assert conversations.repair(messages).collect() == []
    named = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert [tuple(r) for r in conversations.repair(messages, named).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", nothing)]


def test_long_conversations_share_rules():
    rng = random.Random(8)
    part = "".join(rng.choices(SYMBOLS, k=700))
    long = [part * 40 + end for end in ("", "u", "ua")] + ["u" * 5001]
    rules = RepairRules()
    together = rules.repairs(long)
    assert len(rules.matrices) < 1500
    for sequence in long:
        # One symbol after the other, without a grammar.
        alone = RepairRules()
        alone.compressed = lambda given: [[SYMBOLS.index(s) for s in one] for one in given]
        assert together[sequence] == alone.repairs([sequence])[sequence]
        assert sum(together[sequence][1].count(edit) for edit in "DKR") == len(sequence)


@pytest.mark.parametrize("seed", range(5))
def test_ropes_are_ordered_like_texts(seed):
    rng = random.Random(seed)
    texts, ropes = ["", "D", "K" * 64], [Rope(""), Rope("D"), Rope("K" * 64)]
    for _ in range(60):
        a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
        texts.append(texts[a] + texts[b])
        ropes.append(ropes[a] + ropes[b])
    assert [str(r) for r in ropes] == texts
    for _ in range(500):
        a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
        assert (ropes[a] < ropes[b]) == (texts[a] < texts[b])
