"""Build the exposure fact from the warehouse and the manual feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ballast.execution import (
    run_concurrently,
    materialize,
    apply_with_packed_columns,
    split_codegen_stage,
)
from ballast.exposures import feeds, rule_sheet, scope
from ballast.exposures.classification import (
    assign_asset_class,
    assign_business_unit,
    flag_debt_securities,
)
from ballast.exposures.corrections import STANDING_CORRECTIONS, reclassify
from ballast.exposures.ratings import assign_ratings
from ballast.functions.expressions import derive_columns
from ballast.operators.joins import (
    DEFAULT_LOOKUP_STRATEGY,
    LookupStrategy,
    NarrowLookupStrategy,
)
from ballast.operators.reshape import union_tagged
from ballast.operators.rules import Correction
from ballast.operators.totals import summarize
from ballast.sources.master_scale import MasterScale
from ballast.sources.store import COMPRESSION

FACT_KEY = ("row_id", "source", "slot")

# Default expressions for columns missing from a feed. Any other missing column is null.
_COLUMN_DEFAULTS = {
    "slot": "0",
    "orig_portfolio": "portfolio",
    "orig_amount": "amount",
    "orig_rw": "rw",
    "short_term": "false",
    "deleted": "false",
    "elim_combined": "false",
    "elim_consolidated": "false",
}

_IS_SOLO_BOOK = "source = 'SYSTEM' AND entity = 'PARENT' OR source IN ('RULE', 'BRANCH') OR level = 'COMBINED'"

_LOOKUP_COLUMNS = """
    entity source_app account_id currency country orig_portfolio portfolio orig_amount rw short_term source_unit
    counterparty_type team deleted issuing_bank_id
""".split()


def _with_defaults(feed: DataFrame) -> DataFrame:
    return feed.selectExpr(
        "*",
        *(
            f"{value} AS {name}"
            for name, value in _COLUMN_DEFAULTS.items()
            if name not in feed.columns
        ),
    )


def adjust_slices(
    slices_df: DataFrame,
    rules_df: DataFrame,
    month: date,
    corrections: Iterable[Correction],
    rule_hooks: Mapping[str, str],
) -> DataFrame:
    """Apply the ``corrections``, the exclusions, and the update and delete rules to the month's slices, in that order.

    A rule whose id is mapped in ``rule_hooks`` runs at that hook instead. Its changes are then visible to later
    corrections and the exclusions, and it counts as a reclassification.
    """

    def apply_rules(
        df: DataFrame, hook: str | None, condition: str = "true"
    ) -> DataFrame:
        return rule_sheet.apply_update_rules(
            df,
            rule_sheet.filter_rules_by_hook(rules_df, rule_hooks, hook),
            month,
            condition,
        )

    hook_steps = {hook: partial(apply_rules, hook=hook) for hook in rule_hooks.values()}
    corrected_df = reclassify(
        derive_columns(slices_df, deleted="false"), corrections, hook_steps
    )
    flagged_df = scope.flag_exclusions(
        corrected_df.withColumnRenamed("deleted", "deleted_at_hook")
    )
    return apply_rules(
        derive_columns(flagged_df, deleted="deleted OR deleted_at_hook").drop(
            "deleted_at_hook", "adjusted"
        ),
        None,
    )


def union_sources(
    slices_df: DataFrame,
    sheet_rows_df: DataFrame,
    rules_df: DataFrame,
    month: date,
    corrections: Iterable[Correction] = STANDING_CORRECTIONS,
    rule_hooks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the month's adjusted slices and manual rows, tagging each with its ``source`` and reporting levels."""
    source_builders = {
        "SYSTEM": lambda: adjust_slices(
            slices_df, rules_df, month, corrections, rule_hooks or {}
        ),
        "RULE": lambda: rule_sheet.build_inserted_rows(rules_df, month),
        "BRANCH": lambda: feeds.branch_exposures(
            feeds.import_branch_sheets(sheet_rows_df)
        ),
        "LEDGER": lambda: feeds.parse_ledger_exposures(sheet_rows_df),
        "DERIVATIVE": lambda: derive_columns(
            feeds.parse_derivative_exposures(sheet_rows_df), rw="double(NULL)"
        ),
    }
    # Build the feeds' query plans while the rule sheet is being collected.
    source_dfs = run_concurrently(slices_df.sparkSession, *source_builders.values())
    unioned_df = union_tagged(
        dict(zip(source_builders, map(_with_defaults, source_dfs))), "source"
    )
    return scope.with_reporting_levels(unioned_df, _IS_SOLO_BOOK)


def allocate_original_exposure(
    df: DataFrame, lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY
) -> DataFrame:
    """Split ``orig_amount``, which repeats on each of an account's ``slices``, evenly so ``allocated`` is additive."""
    key = ("account_id", "orig_portfolio", "orig_amount")
    eligible_df = df.where(
        "NOT deleted AND portfolio IS NOT NULL AND account_id IS NOT NULL"
    )
    # Most accounts have a single slice, which is also the default, so only multi-slice accounts are joined back.
    slice_counts_df = summarize(eligible_df, key, slices="count(*)").where("slices > 1")
    return derive_columns(
        lookups.add(df, slice_counts_df, key, null_safe=key[1:]),
        slices="coalesce(slices, 1)",
        allocated="orig_amount / coalesce(slices, 1)",
    )


def exposure_fact(
    unioned_df: DataFrame,
    collateral_df: DataFrame,
    ratings_df: DataFrame,
    side_lists_df: DataFrame,
    scale: MasterScale,
    *,
    whole: bool = True,
) -> DataFrame:
    """Enrich the unioned rows with business unit, rating, asset class and allocated original exposure.

    The input is materialized once. Each of the six lookups reads only the columns it needs from that copy, and the
    rows are shuffled once to join all the results. Reports read only a few columns and need no allocation, so it is
    computed only when ``whole`` is true.
    """
    materialized_df = materialize(unioned_df, "united", COMPRESSION)
    lookups = NarrowLookupStrategy(materialized_df, FACT_KEY)

    def apply_lookups(df: DataFrame) -> DataFrame:
        with_unit_df = assign_business_unit(
            allocate_original_exposure(df, lookups) if whole else df,
            side_lists_df,
            lookups,
        )
        return assign_ratings(
            with_unit_df, collateral_df, ratings_df, side_lists_df, scale, lookups
        )

    rated_df = (
        apply_with_packed_columns(
            materialized_df, apply_lookups, [*FACT_KEY, *_LOOKUP_COLUMNS]
        )
        if whole
        else apply_lookups(materialized_df)
    )
    return flag_debt_securities(assign_asset_class(split_codegen_stage(rated_df)))
