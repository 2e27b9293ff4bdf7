"""Select debt securities from the disclosure fact using several filters, as no single attribute identifies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ballast.disclosure.tables import round_to_whole_units
from ballast.exposures.slices import attach_attributes
from ballast.functions.expressions import derive_columns, is_in, select_columns
from ballast.operators.exact_totals import repeatable_sum
from ballast.operators.joins import (
    DEFAULT_LOOKUP_STRATEGY,
    LookupStrategy,
    flag_listed,
    lookup,
    anti_join,
)
from ballast.operators.reshape import route
from ballast.operators.totals import summarize
from ballast.sources.inputs import side_list

# Ledger accounts that hold only one leg of a repo; the other legs share its deal_ref.
DEAL_LEDGERS = {"gl103_deal": "GL103", "gl105_deal": "GL105"}

SELECTION_FILTERS = {
    1: "ledger_account = 'GL101'",
    2: "ledger_account = 'GL102'",
    3: "gl103_deal",
    4: "ledger_account = 'GL104'",
    5: "gl105_deal AND (ledger_account IN ('GL101', 'GL104', 'GL106')) IS NOT TRUE",
    6: "source = 'BRANCH' AND source_app = 'NOSTRO' AND portfolio = 'Ib'",
    7: "source_app = 'OVERSEAS' AND facility_type = 'BOND'",
    8: "listed_bond",
}

IS_SECURITY_CANDIDATE = "startswith(product, 'AFS') OR facility_type = 'BOND'"

# Descriptive columns for the extract. Neither the selection filters nor the missed-securities table use them.
DETAIL_COLUMNS = ("quality", "sector", "years", "orig_amount")


def with_ledger_accounts(
    fact: DataFrame,
    details: DataFrame,
    lookup_strategy: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Join ledger accounts and keep the columns the selections need. ``details`` is keyed by unadjusted portfolios."""
    unadjusted_keys = {
        name: f"warehouse_{name}" for name in ("orig_portfolio", "portfolio")
    }
    joined_df = attach_attributes(fact, details, unadjusted_keys, lookup_strategy)
    return select_columns(
        derive_columns(
            joined_df, ledger_account="IF(source = 'SYSTEM', ledger_account, NULL)"
        ),
        """source row_id slot ledger_account account_id deal_ref source_app orig_portfolio portfolio product
        facility_type quality sector years orig_amount exposure""",
    )


def flag_bonds(
    df: DataFrame,
    side_lists: DataFrame,
    lookup_strategy: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add a ``listed_bond`` flag that is true if the row's account is in the ``BONDS`` side list."""
    return flag_listed(
        df, side_list(side_lists, "BONDS"), "account_id", "listed_bond", lookup_strategy
    )


def filter_security_candidates(
    flagged_df: DataFrame, selection_filters: Mapping[int, str] = SELECTION_FILTERS
) -> DataFrame:
    """Keep the ``flag_bonds`` rows that belong to a deal, match a non-deal filter, or are likely debt securities.

    Other rows are safe to drop: they cannot be selected, cause another row to be selected, or be reported as missed.
    """
    conditions = (
        "deal_ref IS NOT NULL",
        IS_SECURITY_CANDIDATE,
        *selection_filters.values(),
    )
    null_deal_flags_df = derive_columns(
        flagged_df, **dict.fromkeys(DEAL_LEDGERS, "boolean(NULL)")
    )
    return null_deal_flags_df.where(
        " OR ".join(f"({condition})" for condition in conditions)
    ).drop(*DEAL_LEDGERS)


def select_debt_securities(
    df: DataFrame,
    side_lists: DataFrame,
    selection_filters: Mapping[int, str] = SELECTION_FILTERS,
) -> DataFrame:
    """Return one row per input row and matching ``selection``, with exposure rounded as in the disclosure tables.

    The bond lookup is skipped if ``flag_bonds`` has already been applied.
    """
    deal_flags_df = summarize(
        df.where(is_in("ledger_account", DEAL_LEDGERS.values())),
        ["deal_ref"],
        **{
            flag: f"bool_or(ledger_account = '{ledger}')"
            for flag, ledger in DEAL_LEDGERS.items()
        },
    )
    # A null deal_ref never matches the join key, so keep those rows out of the shuffle.
    joined_df = lookup(df.where("deal_ref IS NOT NULL"), deal_flags_df, "deal_ref")
    combined_df = joined_df.unionByName(
        df.where("deal_ref IS NULL"), allowMissingColumns=True
    )
    flagged_df = (
        combined_df
        if "listed_bond" in df.columns
        else flag_bonds(combined_df, side_lists)
    )
    selected_df = route(flagged_df, "selection", selection_filters).drop(
        "listed_bond", *DEAL_LEDGERS
    )
    return derive_columns(selected_df, exposure=round_to_whole_units("exposure"))


def compute_selection_totals(selected_df: DataFrame) -> DataFrame:
    """Compute each selection's row count and exact original amount, for reconciliation with the general ledger."""
    return summarize(
        selected_df,
        ["selection"],
        row_count="count(*)",
        orig_amount=repeatable_sum("orig_amount"),
    )


def find_missed_debt_securities(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the likely debt securities with no match in ``selected_df`` on account and original portfolio."""
    join_keys = ["account_id", "orig_portfolio"]
    unmatched_df = anti_join(
        df.where(IS_SECURITY_CANDIDATE), selected_df, join_keys, null_safe=join_keys
    )
    return select_columns(
        unmatched_df,
        "source row_id slot account_id orig_portfolio product facility_type exposure",
    )
