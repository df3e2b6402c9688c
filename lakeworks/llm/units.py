"""Cutting texts where byte-level BPE never joins, so that parts can be remembered.

Byte-level BPE splits a text into matches of a pattern before it merges. A
match that holds anything but white space never goes on into a following
space. So a text may be cut before any space that follows a letter, a digit or
an ASCII sign: the tokens of the parts are those of the whole. Words repeat
often, and each worker tokenizes a part once.
"""

from __future__ import annotations

import re

CUT = re.compile(r"(?<=[\w!-~])(?= )")

# Parts a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_UNITS = 1_000_000


def units(text: str) -> list[str]:
    """Parts of ``text`` in order; together they are the text. An empty text gives one empty part."""
    return CUT.split(text)
