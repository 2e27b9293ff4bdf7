"""Master rating scale lookups, inlined in SQL expressions as map literals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from ballast.functions.expressions import literal
from ballast.operators.joins import collect_settings

# Agency scales have about two dozen notches.
MAX_NOTCHES = 1_000

SYMBOL_COLUMNS = {"A": "symbol_a", "B": "symbol_b", "C": "symbol_c"}
NO_SYMBOL = "-"


def _constant_lookup(key: str, entries: Mapping[Any, Any], map_types: str) -> str:
    pairs = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in entries.items())
    return f"try_element_at(CAST(map({pairs}) AS MAP<{map_types}>), {key})"


@dataclass(frozen=True)
class MasterScale:
    """Rating notches ordered from best to worst. Lookups return null for values that are not on the scale."""

    notches: tuple[Row, ...]

    @classmethod
    def read(cls, table: DataFrame) -> MasterScale:
        rows = collect_settings(table, "The master scale", MAX_NOTCHES)
        return cls(tuple(sorted(rows, key=lambda row: row.notch)))

    def notch_of(self, agency: str, symbol: str) -> str:
        """Build a SQL expression that maps an agency's rating symbol to the best notch with that symbol."""
        when_clauses = []
        for agency_code, column in SYMBOL_COLUMNS.items():
            notch_by_symbol = {
                row[column]: row.notch
                for row in reversed(self.notches)
                if row[column] not in (None, NO_SYMBOL)
            }
            when_clauses.append(
                f"WHEN {literal(agency_code)} THEN {_constant_lookup(symbol, notch_by_symbol, 'STRING, INT')}"
            )
        return f"CASE {agency} {' '.join(when_clauses)} END"

    def symbol_of(self, notch: str) -> str:
        """Build a SQL expression that maps a notch to agency A's symbol, which is the one used in reports."""
        symbol_by_notch = {
            row.notch: row.symbol_a for row in self.notches if row.symbol_a != NO_SYMBOL
        }
        return _constant_lookup(notch, symbol_by_notch, "INT, STRING")

    def value_of(self, measure: str, notch: str) -> str:
        """Build a SQL expression that looks up a notch's ``pd``, ``rw_long`` or ``rw_short``."""
        return _constant_lookup(
            notch, {row.notch: row[measure] for row in self.notches}, "INT, DOUBLE"
        )

    def capped(self, notch: str) -> str:
        """Build a SQL expression that caps a downgraded notch at the worst notch, as an integer. Null stays null."""
        worst_notch = literal(self.notches[-1].notch if self.notches else None)
        return f"try_cast(IF({notch} > {worst_notch}, {worst_notch}, {notch}) AS INT)"
