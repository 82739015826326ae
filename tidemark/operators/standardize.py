"""Additive standardising projections: labels, exact recodes and units.

Every function returns a column expression; the raw column is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import fold


def label_map(labels: list[str], variants: dict[str, str] | None = None) -> dict[str, str]:
    """Lookup from folded text to standard label: each label's lower case plus
    explicitly listed variants (already folded)."""
    mapping = {label.lower(): label for label in labels}
    mapping.update(variants or {})
    return mapping


def _literal_map(mapping: dict[str, str]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def normalize_label(raw: Column, mapping: dict[str, str]) -> Column:
    """Standard label by folded lookup; unmatched text stays as recorded
    (unstripped) and null stays null."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), fold(raw)), raw)


def recode_exact(raw: Column, mapping: dict[str, str]) -> Column:
    """Exact, case- and space-sensitive replacement; everything else unchanged."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), raw), raw)


def convert_units(value: Column, unit: Column, factors: dict[str, float]) -> Column:
    """Multiply by the factor for the folded unit; other units leave the value."""
    factor_map = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(float(v)))])
    factor = F.coalesce(F.try_element_at(factor_map, fold(unit)), F.lit(1.0))
    return value * factor
