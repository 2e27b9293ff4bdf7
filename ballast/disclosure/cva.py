"""Derivative exposure that is subject to credit valuation adjustment (CVA)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, literal_table
from ballast.operators.exact_totals import repeatable_sum
from ballast.operators.joins import flag_listed, overlay
from ballast.operators.ranking import min_by_key
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import subtotals, summarize
from ballast.sources.inputs import side_list

# Side-list sources that override the warehouse's rated flag; later sources take precedence.
RATED_SOURCES = ("S1", "S2")

# Elimination levels up to and including this one are intra-group.
INTERNAL_LEVEL = 2

# Differences are rounded to the nearest 0.00005.
STEPS_PER_UNIT = 20_000


def cva_accounts(details: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Return one row per derivative account with its exposure and its ``rated`` and ``in_group`` flags."""
    value_cols = {name: name for name in ("counterparty_id", "rated", "cva_ead")}
    accounts_df = min_by_key(
        details.where("cva_ead IS NOT NULL"), ["account_id"], "detail_id", **value_cols
    )
    for source in RATED_SOURCES:
        overrides_df = side_list(side_lists, "RATED").where(f"source = '{source}'")
        accounts_df = overlay(
            accounts_df,
            min_by_key(overrides_df, ["account_id"], "entry_id", rated="code"),
            "account_id",
        )
    group_members_df = side_list(side_lists, "GROUP").selectExpr(
        "customer_id AS counterparty_id"
    )
    return flag_listed(accounts_df, group_members_df, "counterparty_id", "in_group")


def _filter_disclosable(accounts: DataFrame) -> DataFrame:
    return accounts.where("rated IS NOT NULL AND NOT in_group")


def cva_disclosure(accounts: DataFrame) -> DataFrame:
    """Count external accounts and sum their exposure by rated flag, always with a total row. Sums are exact."""
    aggregated_df = summarize(
        _filter_disclosable(accounts),
        ["rated"],
        accounts="count(*)",
        ead=repeatable_sum("cva_ead"),
    )
    zero_row_df = literal_table(
        accounts.sparkSession,
        [{"accounts": 0}],
        "rated string, accounts bigint, ead double",
    )
    grouping_sets = {False: ["rated"], True: []}
    agg_exprs = {"accounts": "sum(accounts)", "ead": repeatable_sum("ead")}
    return subtotals(
        aggregated_df.unionByName(zero_row_df),
        [],
        grouping_sets,
        [],
        "is_total",
        {False: "accounts > 0"},
        **agg_exprs,
    )


def cva_reconciliation(
    accounts: DataFrame, details: DataFrame, side_lists: DataFrame
) -> DataFrame:
    """Return one row with the external counterparty count and the disclosed exposure versus the finance total."""
    external_df = details.where(
        f"cva_ead IS NOT NULL AND elimination_level > {INTERNAL_LEVEL}"
    )
    parts = {
        "counterparty": external_df.select("counterparty_id").distinct(),
        "computed": _filter_disclosable(accounts).select("cva_ead"),
        "reported": side_list(side_lists, "REPORTED_CVA").select("on_balance"),
    }
    totals_df = summarize(
        union_tagged(parts, "part"),
        [],
        counterparties="count_if(part = 'counterparty')",
        computed=repeatable_sum("cva_ead"),
        reported=repeatable_sum("on_balance"),
    )
    return derive_columns(
        totals_df,
        difference=f"round((reported - computed) * {STEPS_PER_UNIT}) / {STEPS_PER_UNIT}",
    )
