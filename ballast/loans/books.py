"""Classification rules for the wholesale and retail loan books."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    last_match,
    map_values,
    is_in,
)
from ballast.operators.joins import lookup
from ballast.operators.ranking import min_by_key
from ballast.operators.remaps import remap_keys
from ballast.sources.inputs import side_list

WHOLESALE_UNIT_GROUPS = {
    "CORP": ("LARGECORP", "MIDCORP", "INSTITUTIONS", "WORKOUT"),
    "INTL": ("EAST", "WEST", "BRANCH"),
}

# SQL expression for the warehouse's account number prefix, by source system.
ACCOUNT_PREFIXES = {"CARD": "'4400'", "LEASE": "'07'", "TRADE": "customer_id"}

SMALL_BUSINESS_UNITS = ("SME", "EQUIPMENT")
RETAIL_PRODUCT_GROUPS = {
    "MORTGAGE": ("MORTGAGE", "MORTGAGE_SHOP"),
    "TAXI": ("TAXI",),
    "CARD": ("CARD", "CREDIT_LINE"),
}

# Conditions and reason codes for soft-deleting a retail row from the loan book. The last match takes precedence.
_DELETION_RULES = (
    ("startswith(product_type, 'COLLECTION')", "1"),
    ("principal IS NULL OR principal <= 0", "1.1"),
    ("on_balance IS NOT TRUE", "1.2"),
    ("product IN ('MARGIN', 'BANK_BILL')", "1.3"),
)

_IS_UNSECURED = """
    on_balance AND unit IN ('CONSUMER', 'WEALTH')
    AND (startswith(product, 'PERSONAL') OR product IN ('CREDIT_LINE', 'OVERDRAFT', 'REBOOKED'))
"""
_UNSECURED_EXCLUSIONS = (
    ("startswith(account_no, '99999')", "STAFF"),
    ("startswith(facility_id, '#####')", "TEMPORARY"),
    ("customer_type = 'C'", "COMPANY"),
)


def _account_id() -> str:
    when_clauses = " ".join(
        f"WHEN '{system}' THEN {prefix}" for system, prefix in ACCOUNT_PREFIXES.items()
    )
    return f"CASE IF(book = 'RETAIL', source_app, NULL) {when_clauses} ELSE '' END || account_no"


def remap_accounts(loans: DataFrame, remaps: DataFrame) -> DataFrame:
    """Apply resolved ``remaps`` to ``account_no`` and rebuild the warehouse ``account_id`` from the new value."""
    return derive_columns(
        remap_keys(loans, "account_no", remaps), account_id=_account_id()
    ).select(*loans.columns)


def classify_wholesale(loans: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Return wholesale loans with their loan class and business unit from the watchlist.

    A customer-level entry takes precedence if it has a class; otherwise the account-level entry is used.
    """
    watchlist = side_list(side_lists, "WATCH")
    customer_entries = min_by_key(
        watchlist.where("account_id IS NULL"),
        ["customer_id"],
        "entry_id",
        _customer="struct(code, unit)",
    )
    account_entries = min_by_key(
        watchlist, ["account_id"], "entry_id", _account="struct(code, unit)"
    )
    wholesale = derive_columns(loans.where("book <> 'RETAIL'"), account_id="account_no")
    with_watchlist = lookup(
        lookup(wholesale, customer_entries, "customer_id"),
        account_entries,
        "account_id",
    )
    entry_expr = "IF(_customer.code IS NULL, _account, _customer)"
    with_class = derive_columns(
        with_watchlist,
        loan_class=f"{entry_expr}.code",
        unit=f"coalesce({entry_expr}.unit, IF(book = 'MAINLAND', 'MAINLAND', unit))",
    ).drop("_customer", "_account")
    return derive_columns(
        with_class,
        unit_group=map_values("unit", WHOLESALE_UNIT_GROUPS, otherwise="unit"),
    )


def classify_retail(loans: DataFrame) -> DataFrame:
    """Return retail loans with their warehouse ``account_id``, product group and classification flags.

    ``deleted`` holds the reason code for rows excluded from the loan book. ``unsecured`` flags personal loans without
    collateral, and ``exclusion`` gives the reason, if any, that such a loan is excluded from the stress test.
    """
    product_group = map_values("product", RETAIL_PRODUCT_GROUPS, otherwise="'OTHER'")
    return derive_columns(
        loans.where("book = 'RETAIL'"),
        account_id=_account_id(),
        deleted=last_match(_DELETION_RULES),
        unit_group=f"IF({is_in('unit', SMALL_BUSINESS_UNITS)}, 'SMALLBIZ', {product_group})",
        unsecured=holds(_IS_UNSECURED),
        exclusion=f"IF({_IS_UNSECURED}, {first_match(_UNSECURED_EXCLUSIONS)}, NULL)",
    )
