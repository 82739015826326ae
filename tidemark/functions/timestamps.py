"""Mixed-layout date text to naive timestamps, as one Catalyst expression.

Accepted layouts, anchored and zero-padded (the value is stripped first):

    yyyy-MM-dd HH:mm:ss
    yyyy/MM/dd HH:mm
    MM/dd/yyyy hh:mm AM|PM   (upper-case marker; PM adds 12 unless the hour
                              is 12, 12 AM is hour 0, other hours are kept)
    dd/MM/yyyy HH:mm         (day first, always)
    yyyy-MM-dd               (midnight)
    yyyy/MM/dd               (midnight)
    aa/bb/yyyy               (midnight; month first only when bb > 12 and
                              aa <= 12, otherwise day first)

The layouts are mutually exclusive, so the first match decides: text that
matches a layout but names an impossible date or time is unparsed, with no
second attempt.  Null or blank text gives null and is not "unparsed".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip

_D2 = "[0-9]{2}"
_D4 = "[0-9]{4}"

LAYOUT_PATTERNS = {
    "ymd_hms": rf"^{_D4}-{_D2}-{_D2} {_D2}:{_D2}:{_D2}$",
    "ymd_slash_hm": rf"^{_D4}/{_D2}/{_D2} {_D2}:{_D2}$",
    "mdy_hm_ampm": rf"^{_D2}/{_D2}/{_D4} {_D2}:{_D2} (AM|PM)$",
    "dmy_hm": rf"^{_D2}/{_D2}/{_D4} {_D2}:{_D2}$",
    "ymd": rf"^{_D4}-{_D2}-{_D2}$",
    "ymd_slash": rf"^{_D4}/{_D2}/{_D2}$",
    "ab_y": rf"^{_D2}/{_D2}/{_D4}$",
}


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _parse_sql(ref: str) -> str:
    """SQL text of the parser applied to the SQL expression ``ref``."""
    s = f"regexp_replace(CAST({ref} AS STRING), {_sql_literal(_STRIP)}, '')"

    def part(pos: int, length: int) -> str:
        return f"CAST(substring({s}, {pos}, {length}) AS INT)"

    def build(y, mo, d, h, mi, se) -> str:
        # Python-style validity: year 1..9999 and second 0..59 (make_timestamp
        # alone would accept year 0 and roll second 60 into the next minute).
        return (f"IF({y} >= 1 AND {se} < 60, "
                f"try_make_timestamp_ntz({y}, {mo}, {d}, {h}, {mi}, {se}), NULL)")

    marker = f"substring({s}, 18, 2)"
    h12 = part(12, 2)
    h24 = (f"CASE WHEN {marker} = 'PM' AND {h12} <> 12 THEN {h12} + 12 "
           f"WHEN {marker} = 'AM' AND {h12} = 12 THEN 0 ELSE {h12} END")
    a, b = part(1, 2), part(4, 2)
    month_first = f"({b} > 12 AND {a} <= 12)"
    layouts = [
        ("ymd_hms", build(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                          part(18, 2))),
        ("ymd_slash_hm", build(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                               "0")),
        ("mdy_hm_ampm", build(part(7, 4), part(1, 2), part(4, 2), h24, part(15, 2), "0")),
        ("dmy_hm", build(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), "0")),
        ("ymd", build(part(1, 4), part(6, 2), part(9, 2), "0", "0", "0")),
        ("ymd_slash", build(part(1, 4), part(6, 2), part(9, 2), "0", "0", "0")),
        ("ab_y", build(part(7, 4), f"IF({month_first}, {a}, {b})",
                       f"IF({month_first}, {b}, {a})", "0", "0", "0")),
    ]
    whens = " ".join(f"WHEN {s} RLIKE {_sql_literal(LAYOUT_PATTERNS[name])} THEN {expr}"
                     for name, expr in layouts)
    return f"CASE {whens} ELSE CAST(NULL AS TIMESTAMP_NTZ) END"


def _ref(col) -> str:
    if isinstance(col, str):
        return "`" + col.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def parse_timestamp(col) -> Column:
    """Parse date text into ``timestamp_ntz``; null when blank or unparsed.

    ``col`` is a column name; the parser is one SQL expression."""
    return F.expr(_parse_sql(_ref(col)))


def is_unparsed(col, parsed) -> Column:
    """Present, non-blank text that ``parse_timestamp`` rejects (never null).

    ``col`` is the raw column's name, ``parsed`` its parsed column."""
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.coalesce((strip(raw.cast("string")) != "") & parsed.isNull(), F.lit(False))
