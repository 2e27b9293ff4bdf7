"""Standing corrections for known errors in warehouse portfolios, terms and risk weights."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns
from ballast.operators.rules import Correction, Hook, HookStep, apply_with_hooks

# The original warehouse value of each column is preserved as ``warehouse_<name>``.
ADJUSTABLE_COLUMNS = (
    "orig_portfolio",
    "portfolio",
    "short_term",
    "orig_rw",
    "rw",
    "amount",
    "rwa",
)


def _portfolio_updates(code: str) -> dict[str, str]:
    return {"orig_portfolio": f"'{code}'", "portfolio": f"'{code}'"}


def _risk_weight_updates(weight: str) -> dict[str, str]:
    return {"orig_rw": weight, "rw": weight, "rwa": f"amount * {weight} / 100"}


_SHORT_TERM_WEIGHT = "CASE rw WHEN 50 THEN 20 WHEN 100 THEN 50 ELSE rw END"

STANDING_CORRECTIONS = (
    # Overseas corporate loans do not qualify as short-term claims.
    Correction(
        "3.0001",
        "entity = 'PARENT' AND source_app = 'OVERSEAS' AND portfolio IN ('DUMMY', 'VI') AND short_term",
        {"short_term": "false"},
    ),
    # Unclassified overseas loans are corporate.
    Correction(
        "3",
        "entity = 'PARENT' AND source_app = 'OVERSEAS' AND orig_portfolio = 'DUMMY'",
        _portfolio_updates("VI"),
    ),
    # Unclassified cards are regulatory retail.
    Correction(
        "5",
        "entity = 'PARENT' AND source_app = 'CARD' AND portfolio = 'DUMMY'",
        _portfolio_updates("VIIIa") | _risk_weight_updates("75"),
    ),
    # Home-plan loans booked as retail are residential mortgages.
    Correction(
        "6",
        "entity = 'PARENT' AND product = 'HOMEPLAN' AND portfolio = 'VIIIa' AND rw = 75",
        _portfolio_updates("IX") | _risk_weight_updates("35"),
    ),
    # Short-term claims on banks receive the preferential risk weight.
    Correction(
        "8",
        "entity = 'PARENT' AND portfolio = 'IV' AND short_term",
        _risk_weight_updates(_SHORT_TERM_WEIGHT)
        | {"orig_rw": f"IF(orig_portfolio = 'IV', {_SHORT_TERM_WEIGHT}, orig_rw)"},
    ),
    Correction(
        "8.1",
        "entity = 'FINANCE' AND portfolio = 'IV' AND short_term",
        {"orig_portfolio": "'IV'"}
        | _risk_weight_updates("IF(orig_rw = 100 AND collateral_id IS NULL, 50, 20)"),
    ),
    # Mortgages within the loan-to-value limit receive the lower risk weight.
    Correction(
        "20",
        "entity = 'FINANCE' AND orig_portfolio = 'IX' AND orig_rw = 75 AND (orig_ltv IS NULL OR orig_ltv <= 70)",
        _risk_weight_updates("35"),
    ),
)

# Hook points between the standing corrections where effective-dated rules and corrections can run.
HOOKS = {
    "after_overseas": Hook(after="3"),
    "short_term_banks": Hook(after="8", within="orig_portfolio = 'IV'"),
}


def copy_warehouse_values(slices_df: DataFrame) -> DataFrame:
    """Copy each adjustable column to ``warehouse_<name>``."""
    return slices_df.selectExpr(
        "*", *(f"{name} AS warehouse_{name}" for name in ADJUSTABLE_COLUMNS)
    )


def reclassify(
    slices_df: DataFrame,
    corrections: Iterable[Correction] = STANDING_CORRECTIONS,
    hook_steps: Mapping[str, HookStep] | None = None,
) -> DataFrame:
    """Apply ``corrections`` in order, running any ``hook_steps`` at their hooks. ``adjustment`` records the last match.

    The ``reclassified`` flag and the resulting portfolio and risk-weighted amount are stored in separate columns so
    that later adjustments do not overwrite them.
    """
    return derive_columns(
        apply_with_hooks(
            copy_warehouse_values(slices_df),
            corrections,
            HOOKS,
            "adjustment",
            hook_steps,
        ),
        reclassified="adjustment IS NOT NULL",
        reclassified_portfolio="portfolio",
        reclassified_rwa="rwa",
    )
