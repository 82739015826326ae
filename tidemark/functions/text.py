"""Text expressions shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space (tabs,
# line breaks, no-break spaces, ...) plus the ASCII separators 0x1C-0x1F.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_ALL_WS = r"(?U)^[\s\x1c-\x1f]*$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (``trim`` would keep tabs and NBSP)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def fold(c: Column) -> Column:
    """Stripped and lower-cased: the key used for label lookups."""
    return F.lower(strip(c))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | c.rlike(_ALL_WS)


def nz(c: Column, placeholder: str = "null") -> Column:
    """Text for use inside a detail message; null shows as a placeholder."""
    return F.coalesce(c.cast("string"), F.lit(placeholder))


def detail(*parts) -> Column:
    """Concatenate literal text and columns into one message; nulls are shown."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat(*[nz(c) for c in cols])
