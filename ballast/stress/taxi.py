"""Stress loans secured on taxi licences by simulating defaults of borrowers with a high stressed debt-service ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.draws import uniform_draw
from ballast.functions.expressions import derive_columns, holds, literal, recode
from ballast.operators.reshape import unpivot_groups
from ballast.stress.methods import UNCOVERED_NPL_WEIGHT
from ballast.stress.segments import get_row_key_columns, build_side_book

# Debt-service ratio (as a fraction) at or above which each borrower type is at risk.
DSR_THRESHOLDS = {"INVESTOR": 1.0, "OWNER": 0.7}
DEFAULT_SHARE = 0.25
DEFAULT_SEED = 45

TAXI_MEASURES = ("ia", "crm", "stressed_rwa")

# Per scenario: the debt-service ratio and the loan amount no longer covered by the licence.
_SCENARIOS = (
    {"scenario": "'base'", "_dsr": "double(NULL)", "_uncovered": "double(NULL)"},
    {
        "scenario": "'mild'",
        "_dsr": "licence.dsr_mild",
        "_uncovered": "licence.unsecured_20",
    },
    {
        "scenario": "'medium'",
        "_dsr": "licence.dsr_medium",
        "_uncovered": "licence.unsecured_20",
    },
    {
        "scenario": "'severe'",
        "_dsr": "licence.dsr_severe",
        "_uncovered": "licence.unsecured_50",
    },
)


def build_taxi_book(exposures: DataFrame, loan_fact: DataFrame) -> DataFrame:
    """Return taxi loan exposures joined with their loan attributes and ``licence``."""
    return build_side_book(exposures, loan_fact.where("taxi"), "licence")


def stress_taxi(
    book: DataFrame,
    default_probability: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per slice and scenario, marking ``at_risk`` rows as ``defaulted`` with ``default_probability``.

    For a defaulted loan, the uncovered amount is written off as ``ia`` and the remainder gets the past-due risk weight.
    """
    scenario_df = derive_columns(
        unpivot_groups(book, ["*"], _SCENARIOS),
        licence_id="licence.licence_id",
        at_risk=holds(f"_dsr >= {recode('licence.borrower_type', DSR_THRESHOLDS)}"),
    )
    draw_expr = uniform_draw(seed, *get_row_key_columns(book), "scenario")
    flagged_df = derive_columns(
        scenario_df,
        defaulted=f"at_risk AND {draw_expr} < {literal(default_probability)}",
    )
    return derive_columns(
        flagged_df,
        ia="IF(defaulted, _uncovered, NULL)",
        crm="IF(defaulted, amount - _uncovered, amount)",
        stressed_rw=f"IF(defaulted, {UNCOVERED_NPL_WEIGHT} * 100, rw)",
        stressed_rwa=f"IF(defaulted, {UNCOVERED_NPL_WEIGHT} * (amount - _uncovered), rwa)",
    ).drop("licence", "_dsr", "_uncovered")
