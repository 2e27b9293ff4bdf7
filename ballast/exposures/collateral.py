"""Credit protection for accounts: collateral values, guarantors and issuing banks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.cells import text
from ballast.functions.expressions import derive_columns, is_in, sum_non_null
from ballast.operators.joins import DEFAULT_LOOKUP_STRATEGY, LookupStrategy, lookup
from ballast.operators.ranking import min_by_key
from ballast.operators.totals import conditional_sums, summarize
from ballast.sources.inputs import side_list

# Maps each column suffix in ``sum_collateral_by_type`` to its collateral types.
COLLATERAL_GROUPS = {
    "deposit": ("DEPOSIT",),
    "pledge": ("PLEDGE",),
    "property": ("PROPERTY", "PREMISES"),
    "govt": ("GOVT",),
    "standby": ("STANDBY",),
}

# Join key for a charge over collateral. collateral_id must be non-null to match; the other columns are null-safe.
CHARGE_KEY = ("collateral_id", "collateral_rec", "collateral_rank", "facility_id")


def compute_account_coverage(collateral_df: DataFrame) -> DataFrame:
    """Sum the position, allocated and residual market value (together ``cmv``), and uncovered amount per account."""
    totals_df = summarize(
        collateral_df,
        ["account_id"],
        ["position_amount", "allocated_cmv", "residual_cmv", "uncovered"],
    )
    return derive_columns(totals_df, cmv=sum_non_null("allocated_cmv", "residual_cmv"))


def sum_collateral_by_type(collateral_df: DataFrame) -> DataFrame:
    """Sum allocated, residual and total market value per account, overall and by type. No value is null or negative."""
    group_filters = {"all": "true"} | {
        name: is_in("collateral_type", types)
        for name, types in COLLATERAL_GROUPS.items()
    }
    totals_df = conditional_sums(
        collateral_df,
        ["account_id"],
        {"allocated": "allocated_cmv", "residual": "residual_cmv"},
        group_filters,
    )
    columns = []
    for group in group_filters:
        allocated = f"greatest(allocated_{group}, 0)"
        residual = f"greatest(residual_{group}, 0)"
        columns += [
            f"{allocated} AS allocated_{group}",
            f"{residual} AS residual_{group}",
            f"{allocated} + {residual} AS cmv_{group}",
        ]
    return totals_df.selectExpr("account_id", *columns)


def sum_market_values(collateral_df: DataFrame) -> DataFrame:
    """Return the total collateral market value (``cmv``) per account."""
    return compute_account_coverage(collateral_df).select("account_id", "cmv")


def attach_market_value(df: DataFrame, collateral_df: DataFrame) -> DataFrame:
    """Add the account's total collateral market value (``cmv``) to each row."""
    return lookup(df, sum_market_values(collateral_df), "account_id")


def attach_guarantors(slices_df: DataFrame, collateral_df: DataFrame) -> DataFrame:
    """Return one row per slice and distinct guarantor of its collateral. Slices with no guarantor appear once."""
    full_name = text(f"concat_ws(' ', {text('name_1')}, {text('name_2')})")
    guarantors_df = collateral_df.selectExpr(
        *CHARGE_KEY, "guarantor_id", f"{full_name} AS guarantor_name"
    ).distinct()
    return lookup(slices_df, guarantors_df, CHARGE_KEY, null_safe=CHARGE_KEY[1:])


def attach_lead_guarantor(
    df: DataFrame,
    collateral_df: DataFrame,
    attributes_df: DataFrame,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add the ``guarantor_id`` used for rating (the lowest per charge) and its columns from ``attributes_df``."""
    lead_guarantors_df = summarize(
        collateral_df.where("guarantor_id IS NOT NULL"),
        CHARGE_KEY,
        guarantor_id="min(guarantor_id)",
    )
    return lookups.add(
        df,
        lookup(lead_guarantors_df, attributes_df, {"guarantor_id": "subject_id"}),
        CHARGE_KEY,
        null_safe=CHARGE_KEY[1:],
    )


def attach_issuing_bank(
    df: DataFrame,
    side_lists_df: DataFrame,
    attributes_df: DataFrame | None = None,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Look up ``issuing_bank_id`` by name for the mainland subsidiary, whose source system has no bank ids.

    Existing ids are preserved. Columns of ``attributes_df``, keyed by ``subject_id``, are added in the same join.
    """
    bank_names_df = derive_columns(
        side_list(side_lists_df, "BANKNAME"), _known_as="'name ' || trim(customer_name)"
    )
    banks_df = min_by_key(
        bank_names_df, ["_known_as"], "entry_id", subject_id="customer_id"
    )
    if attributes_df is not None:
        banks_df = lookup(banks_df, attributes_df, "subject_id").unionByName(
            derive_columns(attributes_df, _known_as="'id ' || subject_id")
        )
    existing_id = "issuing_bank_id" if "issuing_bank_id" in df.columns else "NULL"
    join_key = f"coalesce('id ' || {existing_id}, IF(entity = 'MAINLAND', 'name ' || trim(customer_name), NULL))"
    joined_df = lookups.add(
        df,
        banks_df.withColumnRenamed("subject_id", "_bank_id"),
        "_known_as",
        _known_as=join_key,
    )
    return derive_columns(
        joined_df, issuing_bank_id=f"coalesce({existing_id}, _bank_id)"
    ).drop("_bank_id")
