"""Cheapest repairs of role sequences, worked out on a grammar that conversations share.

A conversation is a row of symbols, one per message: what its role begins with
and whether it must go or is cut off. Repair makes the roles an optional system
message followed by pairs of user and assistant, or nothing at all. That is an
automaton of four states, so what a row of messages can do is a 4 x 4 matrix:
the cheapest edits that lead from one state to another. Matrices of neighbours
multiply, with costs added and the cheaper way taken (min-plus).

Sequences are compressed by Re-Pair: pairs of neighbours that occur more than
once become a symbol of their own. Each such rule has one matrix, made from
those of its two parts, however many conversations it stands in.

Edits are letters: D delete, I insert, K keep, R give another role. Of equally
cheap edits those that come first in ASCII order win. Choosing them part by
part is exact: in a given state the letters fix the roles and so the costs,
which means that one of two equally dear rows of edits for the same messages
never begins with the other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 3, 4, 3, 3

# States by the last role written: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)

# Symbols: a message that must go, then whole and cut-off messages by the first letter of their role.
GONE = "x"
WHOLE = {"s": "s", "u": "u", "a": "a", "": "o"}
CUT_OFF = {"s": "S", "u": "U", "a": "A", "": "O"}
SYMBOLS = GONE + "".join(WHOLE.values()) + "".join(CUT_OFF.values())

# Rules a worker keeps before it starts afresh; bounds its memory.
REMEMBERED_RULES = 50_000

_PRIME = 10**18 + 9
_FLAT = 64


def after(state: int, letter: str) -> int | None:
    """State after a message whose role begins with ``letter``; None where it can't stand."""
    if letter == "a":
        return ASSISTANT if state == USER else None
    if letter == "u":
        return USER if state != USER else None
    return SYSTEM if letter == "s" and state == START else None


def wanted(state: int) -> str:
    """The role, user or assistant, that can follow in this state."""
    return "assistant" if state == USER else "user"


class Rope:
    """A text that shares its parts; long ones aren't copied when they are joined."""

    __slots__ = ("size", "code", "shift", "text", "parts")

    def __init__(self, text: str = "", parts: tuple[Rope, Rope] | None = None):
        self.text, self.parts = text, parts
        if parts:
            left, right = parts
            self.size = left.size + right.size
            self.code = (left.code * right.shift + right.code) % _PRIME
            self.shift = left.shift * right.shift % _PRIME
        else:
            self.size = len(text)
            self.code = int.from_bytes(text.encode(), "big") % _PRIME
            self.shift = pow(256, self.size, _PRIME)

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        if self.size + other.size <= _FLAT:
            return Rope(self.text + other.text)
        return Rope(parts=(self, other))

    def __lt__(self, other: Rope) -> bool:
        """ASCII order; equal parts are stepped over by their size and code."""
        ours, theirs = [self], [other]
        while ours and theirs:
            a, b = ours.pop(), theirs.pop()
            if a.size == b.size and a.code == b.code:
                continue
            if a.parts and (a.size >= b.size or not b.parts):
                ours += a.parts[::-1]
                theirs.append(b)
            elif b.parts:
                theirs += b.parts[::-1]
                ours.append(a)
            else:
                shared = min(a.size, b.size)
                if a.text[:shared] != b.text[:shared]:
                    return a.text < b.text
                ours += [Rope(a.text[shared:])] if a.size > shared else []
                theirs += [Rope(b.text[shared:])] if b.size > shared else []
        return bool(theirs)

    def __str__(self) -> str:
        found, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.parts:
                todo += rope.parts[::-1]
            else:
                found.append(rope.text)
        return "".join(found)


# Cheapest edits from each state (outer) to each state (inner); None where there are none.
Way = tuple[int, Rope]
Matrix = list[list[Way | None]]


def _cheaper(a: Way | None, b: Way | None) -> Way | None:
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and b[1] < a[1]) else a


def times(left: Matrix, right: Matrix) -> Matrix:
    """The edits of ``left`` followed by those of ``right``."""
    found: Matrix = [[None] * 4 for _ in STATES]
    for start in STATES:
        for middle in STATES:
            if (first := left[start][middle]) is None:
                continue
            for end in STATES:
                if (then := right[middle][end]) is None:
                    continue
                cost, best = first[0] + then[0], found[start][end]
                if best is None or cost <= best[0]:
                    found[start][end] = _cheaper(best, (cost, first[1] + then[1]))
    return found


def _insertions() -> Matrix:
    """Nothing, or up to two new messages; more never pay."""
    none: Matrix = [[(0, Rope()) if a == b else None for b in STATES] for a in STATES]
    one: Matrix = [[(0, Rope()) if a == b else None for b in STATES] for a in STATES]
    for state in STATES:
        one[state][after(state, wanted(state)[0])] = (INSERT_COST, Rope("I"))
    return times(times(none, one), one)


INSERTIONS = _insertions()


def _message(symbol: str) -> Matrix:
    """What can be done with one message, after any insertions before it."""
    edits: Matrix = [[(DELETE_COST, Rope("D")) if a == b else None for b in STATES] for a in STATES]
    if symbol != GONE:
        more = CUT_OFF_COST if symbol in CUT_OFF.values() else 0
        for state in STATES:
            for letter, cost, edit in ((wanted(state)[0], ROLE_COST, "R"), (symbol.lower(), KEEP_COST, "K")):
                if (end := after(state, letter)) is not None:
                    edits[state][end] = _cheaper(edits[state][end], (cost + more, Rope(edit)))
    return times(INSERTIONS, edits)


class RepairRules:
    """Grammar rules met so far, each with its matrix."""

    def __init__(self):
        self.matrices = [_message(symbol) for symbol in SYMBOLS]
        self.names: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol that stands for these two."""
        if (name := self.names.get((left, right))) is None:
            name = self.names[left, right] = len(self.matrices)
            self.matrices.append(times(self.matrices[left], self.matrices[right]))
        return name

    def compressed(self, sequences: Sequence[str]) -> list[np.ndarray]:
        """The sequences in symbols of the grammar, which grows until no pair occurs twice."""
        place = np.full(256, -1, np.int64)
        place[list(SYMBOLS.encode())] = np.arange(len(SYMBOLS))
        text = place[np.frombuffer("".join(s + "\n" for s in sequences).encode(), np.uint8)]
        while len(text) > 1:
            codes = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] << 32 | text[1:], -1)
            pairs, counts = np.unique(codes, return_counts=True)
            often = (pairs >= 0) & (counts > 1)
            if not often.any():
                break
            pairs = pairs[often][np.argsort(-counts[often], kind="stable")]
            text = self._replaced(text, codes, self._apart(pairs))
        return np.split(text, np.flatnonzero(text == -1) + 1)[:-1]

    @staticmethod
    def _apart(pairs: np.ndarray) -> list[int]:
        """The most frequent pairs that can be replaced at once, since no two of them can overlap."""
        lefts, rights, chosen = set(), set(), []
        for pair in pairs.tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left == right:
                if not chosen:
                    return [pair]
            elif left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                chosen.append(pair)
        return chosen

    def _replaced(self, text: np.ndarray, codes: np.ndarray, chosen: list[int]) -> np.ndarray:
        chosen.sort()
        names = np.array([self.rule(pair >> 32, pair & 0xFFFFFFFF) for pair in chosen], np.int64)
        at = np.searchsorted(chosen, codes).clip(max=len(chosen) - 1)
        here = np.flatnonzero(np.array(chosen)[at] == codes)
        if chosen[0] >> 32 == chosen[0] & 0xFFFFFFFF:
            # A symbol beside itself: every other place of each run.
            first = np.append(True, np.diff(here) > 1)
            here = here[(here - here[first][np.cumsum(first) - 1]) % 2 == 0]
        text = text.copy()
        text[here] = names[at[here]]
        return np.delete(text, here + 1)

    def repairs(self, sequences: Sequence[str]) -> dict[str, tuple[int, str]]:
        """Cost and edits of the cheapest repair of each different sequence."""
        if len(self.matrices) > REMEMBERED_RULES:
            self.__init__()
        different = list(dict.fromkeys(sequences))
        found = {}
        for sequence, symbols in zip(different, self.compressed(different), strict=True):
            parts = [self.matrices[s] for s in symbols if s >= 0] + [INSERTIONS]
            while len(parts) > 1:
                pairs = [times(a, b) for a, b in zip(parts[::2], parts[1::2])]
                parts = pairs + parts[len(parts) - len(parts) % 2 :]
            best = None
            for state in COMPLETE:
                best = _cheaper(best, parts[0][START][state])
            found[sequence] = (best[0], str(best[1]))
        return found
