"""Hash keys for the Data Vault and surrogate keys for dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def hash_key(*cols: Column | str, sep: str | None = None) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text of the columns.

    With no separator the texts are concatenated as they are (no trim, no case
    change); that is unambiguous only when all but the last part have a fixed
    width, as hub hashes do. Pass ``sep`` for other composite keys. A null part
    makes the key null, so null business keys never hash silently.
    """
    parts = [_text(c) for c in cols]
    if sep is None:
        joined = parts[0] if len(parts) == 1 else F.concat(*parts)
    else:
        joined = F.concat(*[p if i == 0 else F.concat(F.lit(sep), p) for i, p in enumerate(parts)])
    return F.sha2(joined, 256)


def iso_date(c: Column | str) -> Column:
    """A DATE as ``yyyy-MM-dd`` text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd")


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic surrogate key: hash of the parts joined by a separator."""
    return hash_key(*cols, sep="|")
