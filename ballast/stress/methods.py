"""Stress methods and their formulas.

Each method defines SQL expressions over an exposure and its scenario rates; undefined outputs are null. Measures:

``crm``, ``ead``, ``stressed_rwa``
    the performing amount, its credit equivalent and its risk-weighted amount;
``crm_npl``, ``secured``, ``clean``
    the amount that becomes non-performing, and the secured and unsecured parts of its credit equivalent;
``ia``, ``ead_npl``, ``rwa_npl``
    the allowance on the unsecured part, and the non-performing exposure and risk-weighted amount net of it;
``el``
    the expected loss on banks, which are downgraded rather than defaulted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ballast.codes import CCF_MULTIPLIER, FINANCIAL_PORTFOLIOS, IN_PART_B
from ballast.functions.expressions import derive_columns, is_in, sum_non_null
from ballast.sources.master_scale import MasterScale

MEASURES = (
    "crm",
    "ead",
    "stressed_rwa",
    "crm_npl",
    "secured",
    "clean",
    "ia",
    "ead_npl",
    "rwa_npl",
    "el",
)
# The secured and unsecured parts of ``rwa_npl``. Both are null for derivatives.
NPL_RWA_PARTS = ("rwa_npl_secured", "rwa_npl_clean")
# Non-additive stressed attributes.
ATTRIBUTES = {"ltv": "DOUBLE", "stressed_notch": "INT", "stressed_rw": "DOUBLE"}
# Output columns a method may define. The other measures are derived from the defaulted amount and its coverage ratio.
RESULT_TYPES = (
    dict.fromkeys(("crm", "ead", "stressed_rwa", "crm_npl", "cover", "el"), "DOUBLE")
    | ATTRIBUTES
)

# Risk weight for unsecured non-performing exposure. The secured part is weighted at 100%.
UNCOVERED_NPL_WEIGHT = 1.5

# Expressions shared by several methods. A derivative's amount is already a credit equivalent.
COMMON_TERMS = {
    "conversion": CCF_MULTIPLIER,
    "actual_ead": f"IF(segment = 'DERIVATIVE', amount, amount * {CCF_MULTIPLIER})",
    "grown": "amount * (1 + growth)",
    "default_rate": "npl + base_npl",
    "property_factor": "(1 + price_change) * (1 - haircut)",
}


@dataclass(frozen=True)
class StressMethod:
    """A named set of SQL formulas for stressing an exposure."""

    name: str
    formulas: Mapping[str, str]


def _npl_split_formulas(coverage_expr: str) -> dict[str, str]:
    """Build formulas splitting ``grown`` into performing and defaulted parts, the latter secured at ``coverage_expr``."""
    performing_expr = "grown * (1 - default_rate)"
    return {
        "crm": performing_expr,
        "ead": f"{performing_expr} * conversion",
        "stressed_rwa": f"{performing_expr} * conversion * rw / 100",
        "crm_npl": "grown * default_rate",
        "cover": coverage_expr,
    }


def add_default_provisions(df: DataFrame) -> DataFrame:
    """Split ``crm_npl`` by its ``cover`` ratio and provision for the unsecured part. Derivatives get no allowance."""
    split_df = derive_columns(
        df,
        secured="crm_npl * cover * conversion",
        clean="crm_npl * (1 - cover) * conversion",
    )
    uncovered_rwa_expr = f"{UNCOVERED_NPL_WEIGHT} * (clean - clean * lgd)"
    return derive_columns(
        split_df,
        ia="clean * lgd",
        ead_npl="secured + clean - clean * lgd",
        rwa_npl=f"IF(segment = 'DERIVATIVE', {UNCOVERED_NPL_WEIGHT} * crm_npl, secured + {uncovered_rwa_expr})",
        rwa_npl_secured="secured",
        rwa_npl_clean=uncovered_rwa_expr,
    )


UNSTRESSED = StressMethod("unstressed", {})
HOLD = StressMethod(
    "hold", {"crm": "amount", "ead": "amount * conversion", "stressed_rwa": "rwa"}
)
HOLD_IMPLIED = StressMethod(
    "hold_implied", {**HOLD.formulas, "ead": "try_divide(rwa * 100, rw)"}
)

GROW = StressMethod(
    "grow",
    {"crm": "grown", "ead": "grown * conversion", "stressed_rwa": "rwa * (1 + growth)"},
)
GROW_AMOUNT_ONLY = StressMethod("grow_amount_only", {**HOLD.formulas, "crm": "grown"})
GROW_WITHOUT_AMOUNT = StressMethod(
    "grow_without_amount", {**GROW.formulas, "crm": "NULL"}
)
GROW_ON_BALANCE = StressMethod(
    "grow_on_balance",
    {
        measure: f"IF({IN_PART_B}, {hold_expr}, {GROW.formulas[measure]})"
        for measure, hold_expr in HOLD.formulas.items()
    },
)

SPLIT = StressMethod("split", _npl_split_formulas("npl_cover * property_factor"))

MORTGAGE_BASE = StressMethod("mortgage_base", {**GROW.formulas, "ltv": "actual_ltv"})
MORTGAGE_SPLIT = StressMethod(
    "mortgage_split", {**_npl_split_formulas("mortgage_cover"), "ltv": "shocked_ltv"}
)


def add_mortgage_terms(df: DataFrame) -> DataFrame:
    """Derive the mortgage methods' inputs from ``cmv``: actual and shocked loan-to-value, and remaining coverage."""
    property_value_df = derive_columns(
        df,
        property_value="IF(coalesce(cmv, 0) = 0 AND orig_ltv > 0, amount * 100 / orig_ltv, cmv)",
    )
    actual_ltv_df = derive_columns(
        property_value_df,
        actual_ltv="IF(property_value > 0, amount * 100 / property_value, current_ltv)",
        shocked_value="property_value * property_factor * (1 + base_growth)",
    )
    scaled_ltv_expr = "try_divide(actual_ltv, property_factor)"
    shocked_ltv_df = derive_columns(
        actual_ltv_df,
        shocked_ltv=f"IF(coalesce({scaled_ltv_expr}, 0) = 0 AND shocked_value > 0, grown * 100 / shocked_value, {scaled_ltv_expr})",
    )
    return derive_columns(
        shocked_ltv_df,
        mortgage_cover="IF(shocked_ltv > 0, least(1, 100 / shocked_ltv), 0)",
    )


_IS_DIRECT_CLAIM = is_in("portfolio", FINANCIAL_PORTFOLIOS)
_BANK_CONVERSION = f"IF({_IS_DIRECT_CLAIM}, 1, ccf / 100)"

DOWNGRADE = StressMethod(
    "downgrade",
    {
        **HOLD.formulas,
        "stressed_notch": "bank_notch",
        "stressed_rw": "bank_rw",
        "stressed_rwa": f"amount * bank_rw / 100 * {_BANK_CONVERSION}",
        "el": f"amount * bank_pd * lgd * {_BANK_CONVERSION}",
    },
)
KEEP_RATING = StressMethod("keep_rating", DOWNGRADE.formulas)


def add_bank_terms(df: DataFrame, scale: MasterScale) -> DataFrame:
    """Add the bank methods' input columns. Only direct claims are downgraded, and never to a lower risk weight."""
    downgrade_condition = f"method = '{DOWNGRADE.name}' AND {_IS_DIRECT_CLAIM}"
    notched_df = derive_columns(
        df,
        bank_notch=scale.capped(
            f"notch + base_notches + IF({downgrade_condition}, notches, 0)"
        ),
    )
    risk_weight_expr = f"IF(short_term, {scale.value_of('rw_short', 'bank_notch')}, {scale.value_of('rw_long', 'bank_notch')})"
    return derive_columns(
        notched_df,
        bank_rw=f"IF({downgrade_condition}, greatest(rw, {risk_weight_expr}), rw)",
        bank_pd=scale.value_of("pd", "bank_notch"),
    )


DERIVATIVE_BASE = StressMethod("derivative_base", {**HOLD.formulas, "ead": "amount"})
DERIVATIVE_SHOCK = StressMethod(
    "derivative_shock",
    {
        "crm": "IF(held, amount, shocked * (1 - default_rate))",
        "ead": "amount",
        "stressed_rwa": "IF(held, rwa, shocked * (1 - default_rate) * rw / 100)",
        "crm_npl": "IF(held, NULL, shocked * default_rate)",
    },
)


def add_derivative_terms(df: DataFrame) -> DataFrame:
    """Add the derivative method's input columns.

    Collateral does not grow with the market, so secured slices are ``held`` constant and the unsecured slice absorbs
    the deal's full exposure increase. Securities financing (B18) and manually entered deals are also held constant.
    """
    mitigated_condition = "NOT amount <=> orig_amount"
    deal_exposure_expr = sum_non_null(
        "current_exposure * multiplier", "potential_exposure"
    )
    return derive_columns(
        df,
        held=f"portfolio = 'B18' OR source = 'DERIVATIVE' OR collateral_id IS NOT NULL AND {mitigated_condition}",
        shocked=f"{deal_exposure_expr} - IF({mitigated_condition}, orig_amount - amount, 0)",
    )
