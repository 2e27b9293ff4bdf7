"""Asset class and business unit dimensions used by reports and stress tests."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    map_values,
    is_in,
    recode,
)
from ballast.operators.joins import DEFAULT_LOOKUP_STRATEGY, LookupStrategy, flag_listed
from ballast.sources.inputs import side_list

# The portfolios of the capital adequacy return, by regulatory asset class.
ASSET_CLASSES = {
    "SOVEREIGN": ("Ia", "Ib", "Ic"),
    "PUBLIC": ("II4", "II5"),
    "DEVBANK": ("III",),
    "BANK": ("IV",),
    "SECURITIES": ("V",),
    "CORPORATE": ("VI",),
    "FUNDS": ("VII", "X19c"),
    "CASH": ("VIII", "VII15a", "VII16"),
    "RETAIL": ("VIIIa", "VIIIb"),
    "MORTGAGE": ("IX",),
    "SUNDRY": ("X19a", "X19b", "X19d", "X19e", "20e"),
    "PASTDUE": ("XI",),
    "OTHER": ("XIII_22a", "VII15b"),
    "DERIVATIVE": ("B10", "B11", "B12", "B14", "B15", "B18"),
}

# Unmapped portfolios, such as commitments, fall back to the collateral type and then the counterparty type.
CLASS_BY_COLLATERAL = {"STANDBY": "BANK", "DEPOSIT": "CASH", "GOVT": "SOVEREIGN"}
CLASS_BY_COUNTERPARTY = {
    "BANK": "BANK",
    "PUBLIC": "PUBLIC",
    "CORPORATE": "CORPORATE",
    "SMALLBIZ": "RETAIL",
    "INDIVIDUAL": "RETAIL",
}

_IS_KNOWN_PORTFOLIO = holds(
    is_in("portfolio", chain.from_iterable(ASSET_CLASSES.values()))
)
_IS_LOW_WEIGHT = "(rw IS NULL OR rw < 100)"
_IS_OVERSEAS_ENTITY = "entity IN ('MAINLAND', 'BRANCH')"

_ASSET_CLASS_FALLBACKS = (
    ("counterparty_type = 'DUMMY' AND product = 'GLOBAL_LINE'", "SUNDRY"),
    ("counterparty_type = 'DUMMY' AND product = 'CARD_UNDRAWN'", "RETAIL"),
    (
        f"counterparty_type = 'DUMMY' AND source_app = 'UPLOAD' AND {_IS_LOW_WEIGHT}",
        "RETAIL",
    ),
    ("counterparty_type = 'DUMMY'", "CORPORATE"),
    (f"{_IS_OVERSEAS_ENTITY} AND {_IS_LOW_WEIGHT}", "RETAIL"),
    (f"{_IS_OVERSEAS_ENTITY} AND rw = 100", "CORPORATE"),
    (_IS_OVERSEAS_ENTITY, None),
    ("counterparty_type = 'BROKER'", "SECURITIES"),
    ("source_app = 'CARD'", "RETAIL"),
)

# Applied regardless of the unit booked by the source system.
_UNIT_OVERRIDES = (
    ("real_estate", "REALEST"),
    (is_in("portfolio", ASSET_CLASSES["DERIVATIVE"]), "TREASURY"),
    ("entity = 'FINANCE'", "RETAIL"),
)
# Applied when source_unit is set.
_UNIT_REFINEMENTS = (
    ("source_unit = 'WORKOUT' AND counterparty_type = 'CORPORATE'", "CORP"),
    (
        f"counterparty_type = 'SMALLBIZ' AND (source_unit = 'WORKOUT' OR NOT {_IS_KNOWN_PORTFOLIO})",
        "SMALLBIZ",
    ),
    ("team = 'BUSINESS_BANKING'", "SMALLBIZ"),
    ("source_app = 'OVERSEAS'", "INTL"),
)
# Applied when source_unit is null.
_UNIT_FALLBACKS = (
    ("entity = 'MAINLAND'", "MAINLAND"),
    ("entity = 'BRANCH'", "BRANCH"),
    ("source_app = 'OVERSEAS'", "INTL"),
    ("source_app = 'CARD'", "RETAIL"),
    ("source_app IS NULL AND account_id IS NULL", "CONSOL"),
    ("counterparty_type = 'INDIVIDUAL'", "RETAIL"),
)


def assign_asset_class(df: DataFrame) -> DataFrame:
    """Add ``asset_class`` and a ``known`` flag that is true when the portfolio alone determined it."""
    fallback_class = first_match(_ASSET_CLASS_FALLBACKS, otherwise="'SUNDRY'")
    counterparty_class = recode(
        "counterparty_type", CLASS_BY_COUNTERPARTY, otherwise=fallback_class
    )
    collateral_class = recode(
        "collateral_type", CLASS_BY_COLLATERAL, otherwise=counterparty_class
    )
    return derive_columns(
        df,
        known=_IS_KNOWN_PORTFOLIO,
        asset_class=map_values("portfolio", ASSET_CLASSES, collateral_class),
    )


def assign_business_unit(
    df: DataFrame,
    side_lists_df: DataFrame,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add each exposure's business ``unit`` and a ``real_estate`` flag for facilities on the real estate list."""
    refined_unit = first_match(_UNIT_REFINEMENTS, otherwise="source_unit")
    fallback_unit = first_match(_UNIT_FALLBACKS, otherwise="'CORP'")
    flagged_df = flag_listed(
        lookups.split(df),
        side_list(side_lists_df, "REALEST"),
        "facility_id",
        "real_estate",
        lookups,
    )
    return derive_columns(
        flagged_df,
        unit=first_match(
            _UNIT_OVERRIDES, f"IF(source_unit IS NULL, {fallback_unit}, {refined_unit})"
        ),
    )


def flag_debt_securities(df: DataFrame) -> DataFrame:
    """Add the ``debt_security`` flag, based on facility type for the mainland subsidiary and on product otherwise."""
    is_debt_security = (
        "IF(entity = 'MAINLAND', facility_type = 'BOND', startswith(product, 'AFS'))"
    )
    return derive_columns(df, debt_security=holds(is_debt_security))
