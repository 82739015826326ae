"""Declarative table specs: what to standardise and which rules to check.

A spec is data.  Thresholds, vocabularies and years live in a preset (see
``tidemark.plans.mining``), never in an operator.  Rules are built lazily
because a ``Column`` needs a live session.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.sources.tables import TableSource

# Shared rules come first in every log, in this order; table rules follow
# by number.  The position decides the order of issues and of flags.
SHARED_RULES = ("DUP", "DATE", "EQUIP")


@dataclass(frozen=True)
class Rule:
    """A row check: fires where ``when`` is true (null never fires)."""
    name: str
    code: str
    text: str                               # what the rule checks, in words
    when: Callable[[], Column]
    detail: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    source: TableSource
    date_cols: tuple[str, ...] = ()
    entity_col: str | None = None
    # Adds standardised columns to kept rows (labels, units, tags).
    derive: Callable[[DataFrame], DataFrame] | None = None
    # Adds cross-row helper columns (sequence, key recovery, modal keys).
    prepare: Callable[[SparkSession, DataFrame], DataFrame] | None = None
    rules: Callable[[], list[Rule]] = lambda: []
    # Derived columns shown in the clean table, in order, before the flags.
    clean_columns: tuple[str, ...] = ()
    # Privacy classes of this log's columns.
    pii: tuple[str, ...] = ()
    proxy: tuple[str, ...] = ()
    sensitive: tuple[str, ...] = ()
    pseudonymous: tuple[str, ...] = ()
    # Rules whose outcome for a row depends on other rows of the same
    # group: rule name -> (group column, columns ``prepare`` and the rule
    # read).  Appending rows re-evaluates such a rule for touched groups only.
    cross_rules: dict = field(default_factory=dict)
    extra: dict = field(default_factory=dict)

    @property
    def sheet(self) -> str:
        return self.source.sheet

    @property
    def id_col(self) -> str:
        return self.source.id_col


def rule_order(names: list[str]) -> dict[str, int]:
    """Position of every rule name: shared rules first, then ``names``."""
    ordered = list(SHARED_RULES) + [n for n in names if n not in SHARED_RULES]
    return {name: i for i, name in enumerate(ordered)}
