"""Account-level reconciliation of the loan books against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    is_in,
    select_columns,
)
from ballast.operators.exact_totals import FINE_DECIMALS, fixed_point, repeatable_sums
from ballast.operators.totals import summarize

# Source systems whose on-balance exposure slices also appear in the loan books.
LOAN_SYSTEMS = ("LOAN", "CARD", "LEASE", "TRADE", "OVERSEAS")

_IS_LOAN_SLICE = f"""
    source = 'SYSTEM' AND NOT deleted AND {is_in("source_app", LOAN_SYSTEMS)}
    AND startswith(portfolio, 'B') IS NOT TRUE
"""
_FINDING_RULES = (
    ("slices = 0", "LOAN_ONLY"),
    ("classified IS NULL", "EXPOSURE_ONLY"),
    ("difference <> 0", "AMOUNT_BREAK"),
    ("classified <> past_due", "CLASS_BREAK"),
)


def reconcile(exposure_fact: DataFrame, loan_fact: DataFrame) -> DataFrame:
    """Return one row per account in either fact table, with both sides' values and a ``status``: the first break or ``AGREED``.

    Live loans are compared with non-deleted exposure slices, including eliminated ones. Amounts are summed and
    subtracted as decimals before rounding to cents, so floating-point error cannot cause false breaks.
    """
    account_exposures = summarize(
        exposure_fact.where(f"account_id IS NOT NULL AND {_IS_LOAN_SLICE}"),
        ["account_id"],
        slices="count(*)",
        past_due=f"""bool_or({holds("orig_portfolio = 'XI'")})""",
        **repeatable_sums(["amount"]),
    )
    loans = loan_fact.where("live AND account_id IS NOT NULL").select(
        "account_id", "principal", "classified"
    )
    amount = "coalesce(amount, 0)"
    principal = "coalesce(principal, 0)"
    exact_difference = f"{fixed_point(amount, FINE_DECIMALS)} - {fixed_point(principal, FINE_DECIMALS)}"
    # Both sides have one row per account, so the full outer join needs no skew handling.
    compared = derive_columns(
        account_exposures.join(loans, "account_id", "full"),
        slices="coalesce(slices, 0)",
        amount="round(amount, 2)",
        difference=f"coalesce(double(round({exact_difference}, 2)), {amount} - {principal})",
    )
    return select_columns(
        derive_columns(
            compared, status=first_match(_FINDING_RULES, otherwise="'AGREED'")
        ),
        "account_id status principal classified slices amount past_due difference",
    )
