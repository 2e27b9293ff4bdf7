"""Determine the exposures in scope for each reporting level. Rows are flagged, not dropped, so totals are traceable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ballast.functions.expressions import contains_any, derive_columns, holds, is_in
from ballast.operators.reshape import route
from ballast.operators.totals import summarize

# Maps each reporting level to its in-scope flag column.
LEVELS = {"CONSOLIDATED": "consolidated", "SOLO": "solo"}

# The mainland subsidiary's derivatives are excluded from the regulatory return, except securities financing (B18).
UNREPORTED_DERIVATIVES = ("B10", "B11", "B12", "B13", "B14", "B15", "B16", "B17")


@dataclass(frozen=True)
class GroupNamePatterns:
    """Customer name substrings that identify members of the banking group."""

    any_member: tuple[str, ...] = ("QUELVORA",)
    parent: tuple[str, ...] = ("QUELVORA BANK",)
    subsidiaries: tuple[str, ...] = ("QUELVORA MAINLAND", "QUELVORA FINANCE")


def flag_exclusions(
    slices: DataFrame, name_patterns: GroupNamePatterns = GroupNamePatterns()
) -> DataFrame:
    """Flag unreported derivatives as ``deleted``, and inter-office and intragroup slices for elimination."""
    return derive_columns(
        slices,
        deleted=holds(
            f"entity = 'MAINLAND' AND {is_in('portfolio', UNREPORTED_DERIVATIVES)}"
        ),
        elim_combined=holds(
            f"entity = 'PARENT' AND portfolio = 'VI' AND {contains_any('customer_name', name_patterns.parent)}"
        ),
        elim_consolidated=holds(f"""startswith(portfolio, 'IV') AND CASE entity
                WHEN 'PARENT' THEN {contains_any("customer_name", name_patterns.subsidiaries)}
                WHEN 'FINANCE' THEN {contains_any("customer_name", name_patterns.any_member)}
            END"""),
    )


def with_reporting_levels(
    flagged_df: DataFrame, solo_book: str = "entity = 'PARENT'"
) -> DataFrame:
    """Add the ``consolidated`` and ``solo`` flags. The predicate ``solo_book`` selects the parent bank's own rows."""
    return derive_columns(
        flagged_df,
        solo_book=holds(solo_book),
        consolidated="NOT (deleted OR elim_combined OR elim_consolidated)",
        solo=f"{holds(solo_book)} AND NOT (deleted OR elim_combined)",
    )


def assign_reporting_scope(
    slices: DataFrame, name_patterns: GroupNamePatterns = GroupNamePatterns()
) -> DataFrame:
    """Add exclusion flags and reporting levels to warehouse slices."""
    return with_reporting_levels(flag_exclusions(slices, name_patterns))


def sum_by_level(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Compute partial sums by ``keys`` and replicate them for each applicable reporting ``level``.

    Rows are aggregated before replication, so a level and key can occur twice and callers must aggregate again.
    """
    return route(
        summarize(rows, [*LEVELS.values(), *keys], measures, **aggregates),
        "level",
        LEVELS,
    )
