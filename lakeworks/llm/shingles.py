"""Sets of word shingles as sorted arrays of 64-bit codes.

Words are runs of anything but spaces, tabs and line ends, with A-Z in lower
case; a shingle is so many words in a row. Codes are worked out for a whole
text at once in numpy. Two different shingles share a code with a probability
of about 1 in 2**64.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240501)
_LETTERS = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _rng.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]

# Powers of an odd number and of its inverse modulo 2**64, for places in a block of text.
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, 1 << (length - 1).bit_length()) if length else _BLOCK
    if size not in _powers:
        inverse = pow(_BASE, -1, 2**64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, np.uint64(base), np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > _BLOCK:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; each input has its own output."""
    codes = (codes ^ codes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(31)


def word_codes(text: str | None) -> np.ndarray:
    """A code for each word of a text, in order."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    found = []
    start = 0
    while start < len(data):
        end = min(len(data), start + _BLOCK)
        # A block ends at white space; a word that is longer than a block makes the block longer.
        while end < len(data) and not _SPACE[data[end]]:
            spaces = np.flatnonzero(_SPACE[data[end : end + _BLOCK]])
            end = end + int(spaces[0]) if len(spaces) else min(len(data), end + _BLOCK)
        found.append(_block_codes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _block_codes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Codes of the distinct shingles of a text, sorted.

    A text with fewer words than a shingle has them all as its only one; a text
    without words has none.
    """
    words = word_codes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    codes = np.full(len(words) - width + 1, width, np.uint64) * _PLACES[-1]
    for place in range(width):
        codes += words[place : len(words) - width + 1 + place] * _PLACES[place]
    codes = np.sort(mixed(codes))
    return codes[np.append(True, codes[1:] != codes[:-1])]
