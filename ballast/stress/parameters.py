"""Look up the scenario parameters effective on a reporting date."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, literal, is_in, recode
from ballast.operators.ranking import max_by_key
from ballast.operators.rules import filter_effective

log = logging.getLogger(__name__)

BASE = "base"
SCENARIOS = (BASE, "mild", "medium", "severe")

# Legacy spellings still used in old parameter sheets.
KIND_ALIASES = {"LOAN_GOWTH": "LOAN_GROWTH"}

# Lookup key for a value in a programme's parameter sheet: (segment, kind, scenario).
ParameterCell = tuple[str, str, str]

_PARAMETER_KEY = ["programme", "segment", "kind"]


def get_effective_parameters(parameters_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the last effective row by ``line_no`` per programme, segment and kind, with a column per scenario."""
    effective_df = derive_columns(
        filter_effective(parameters_df, as_of_date),
        segment="upper(segment)",
        kind=recode("kind", KIND_ALIASES, "kind"),
    )
    return max_by_key(
        effective_df,
        _PARAMETER_KEY,
        "line_no",
        **{scenario: scenario for scenario in SCENARIOS},
    )


def scenario_parameters(parameters_df: DataFrame, as_of_date: date) -> DataFrame:
    """Unpivot the effective parameters to one row per parameter and scenario."""
    return get_effective_parameters(parameters_df, as_of_date).unpivot(
        _PARAMETER_KEY, list(SCENARIOS), "scenario", "value"
    )


def fetch_parameter_values(
    parameters_df: DataFrame,
    programme: str,
    as_of_date: date,
    cells: Collection[ParameterCell],
) -> dict[ParameterCell, float | None]:
    """Return the effective values for ``cells``. Missing values are returned as ``None`` and logged as a warning.

    Only the requested segments and kinds are collected to the driver, so this is safe for a sheet of any size.
    """
    segments = sorted({segment for segment, _, _ in cells})
    kinds = sorted({kind for _, kind, _ in cells})
    filter_condition = f"programme = {literal(programme)} AND {is_in('segment', segments)} AND {is_in('kind', kinds)}"
    rows = (
        get_effective_parameters(parameters_df, as_of_date)
        .where(filter_condition)
        .collect()
    )
    values_by_cell = {
        (row.segment, row.kind, scenario): row[scenario]
        for row in rows
        for scenario in SCENARIOS
    }
    missing = [
        "{}.{} ({})".format(*cell)
        for cell in sorted(cells)
        if values_by_cell.get(cell) is None
    ]
    if missing:
        log.warning(
            "Sheet %s lacks %s; measures that need them will be null",
            programme,
            ", ".join(missing),
        )
    return {cell: values_by_cell.get(cell) for cell in cells}
