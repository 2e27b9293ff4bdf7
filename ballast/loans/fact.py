"""Transformations that build the loan fact table and the non-performing loan (NPL) reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ballast.execution import apply_with_narrow_projection
from ballast.exposures.collateral import sum_collateral_by_type
from ballast.functions.expressions import (
    derive_columns,
    holds,
    is_blank,
    literal,
    is_in,
    recode,
)
from ballast.loans.books import classify_retail, classify_wholesale, remap_accounts
from ballast.loans.debt_service import attach_debt_service
from ballast.operators.exact_totals import limb_sums, repeatable_sums
from ballast.operators.joins import flag_listed
from ballast.operators.ranking import first_row_per_key
from ballast.operators.reshape import route, union_tagged, unpivot_groups
from ballast.operators.totals import subtotals, summarize
from ballast.sources.inputs import side_list

PASS_CLASS = "PA"
# The loan classes that count as non-performing.
CLASSIFIED = ("SS", "LS", "DF", "LL")

# Organisation structures used for ratio reporting, expressed as overrides of the current unit groups.
UNIT_MAPPINGS = {"NEW": {}, "OLD": {"REALEST": "CORP"}}

RATIO_POPULATIONS = {
    "WHOLESALE": "NOT retail",
    "SMALLBIZ": "retail AND unit_group = 'SMALLBIZ'",
    "MORTGAGE": "retail AND unit_group = 'MORTGAGE'",
    "RETAIL": "retail",
    "ALL": "true",
}
COLLATERAL_POPULATIONS = {
    "WHOLESALE": "NOT retail",
    "WHOLESALE_EXTERNAL": "NOT retail AND NOT in_group",
    "RETAIL": "retail",
    "RETAIL_HOME": "retail AND unit IS DISTINCT FROM 'MAINLAND'",
    "RETAIL_PARENT": "retail AND (unit IN ('MAINLAND', 'FINANCE')) IS NOT TRUE",
}


def loan_fact(
    loans: DataFrame,
    corrections: DataFrame,
    applications: DataFrame,
    side_lists: DataFrame,
    collateral: DataFrame,
    remaps: DataFrame | None = None,
) -> DataFrame:
    """Build the loan fact table: one row per account, with its loan class, debt service and collateral.

    Deduplication prefers retail over wholesale rows, then follows load order. Resolved ``remaps`` are applied after the
    watchlist and debt-service joins (on source account numbers) and before the collateral join (on warehouse IDs).
    """
    add_debt_service = partial(
        attach_debt_service, corrections=corrections, applications=applications
    )
    retail = apply_with_narrow_projection(
        classify_retail(loans),
        add_debt_service,
        ["loan_id"],
        ["account_no"],
        updates=["application_id"],
    )
    all_loans = union_tagged(
        {True: retail, False: classify_wholesale(loans, side_lists)}, "retail"
    )
    if remaps is not None:
        all_loans = remap_accounts(all_loans, remaps)
    accounts = derive_columns(
        first_row_per_key(all_loans, ["account_id"], "retail DESC, loan_id"),
        loan_class=f"IF({is_blank('loan_class')}, '{PASS_CLASS}', loan_class)",
        classified=holds(is_in("loan_class", CLASSIFIED)),
        live="deleted IS NULL",
        unsecured=holds("unsecured"),
        taxi=holds("retail AND product = 'TAXI'"),
    )
    # Both sides have one row per account and are already partitioned by the join key.
    return accounts.join(sum_collateral_by_type(collateral), "account_id", "left")


def npl_ratios(fact: DataFrame) -> DataFrame:
    """Compute the ratio of classified to total live principal per unit mapping and overlapping population, using exact sums."""
    sum_exprs = repeatable_sums(["npl_amount", "principal"])
    live_loans = derive_columns(
        fact.where("live"), npl_amount="IF(classified, principal, NULL)"
    )
    pre_aggregated = summarize(live_loans, ["retail", "unit_group"], **sum_exprs)
    mapped = unpivot_groups(
        route(pre_aggregated, "population", RATIO_POPULATIONS),
        ["population", "principal", "npl_amount"],
        (
            {
                "mapping": literal(name),
                "unit_group": f"IF(population = 'WHOLESALE', {recode('unit_group', overrides, 'unit_group')}, NULL)",
            }
            for name, overrides in UNIT_MAPPINGS.items()
        ),
    )
    totals = derive_columns(
        summarize(mapped, ["mapping", "population", "unit_group"], **sum_exprs),
        npl_amount="IF(principal IS NULL, NULL, coalesce(npl_amount, 0))",
    )
    return derive_columns(totals, npl_ratio="try_divide(npl_amount, principal)")


def npl_collateral_report(fact: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Sum principal and collateral of live loans by population, NPL status and unit group. Populations overlap."""
    sum_exprs = limb_sums(["principal", "allocated_all", "allocated_deposit"])
    live_loans = flag_listed(
        fact.where("live"), side_list(side_lists, "GROUP"), "customer_id", "in_group"
    )
    pre_aggregated = summarize(
        live_loans,
        ["retail", "in_group", "unit", "classified", "unit_group"],
        **sum_exprs,
    )
    populations = route(pre_aggregated, "population", COLLATERAL_POPULATIONS)
    grouping_sets = {False: ["unit_group"], True: []}
    return subtotals(
        populations,
        ["population", "classified"],
        grouping_sets,
        [],
        "is_total",
        **sum_exprs,
    )
