"""Measure the impact on the regulatory return of running adjustment rules between, not after, standing corrections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ballast.exposures.corrections import STANDING_CORRECTIONS
from ballast.exposures.fact import adjust_slices
from ballast.exposures.scope import with_reporting_levels
from ballast.functions.expressions import derive_columns
from ballast.operators.exact_totals import repeatable_sums
from ballast.operators.reshape import union_tagged
from ballast.operators.rules import Correction
from ballast.operators.totals import summarize


def compute_hook_effects(
    slices: DataFrame,
    rules: DataFrame,
    month: date,
    rule_hooks: Mapping[str, str],
    corrections: Sequence[Correction] = STANDING_CORRECTIONS,
) -> DataFrame:
    """Compare consolidated slice counts and RWA by entity and portfolio, with rules run last versus at ``rule_hooks``.

    The sums are exact, so ``rwa_change`` is exactly zero wherever rule order has no effect. Only aggregates are
    shuffled.
    """
    group_keys = ["entity", "portfolio"]

    def compute_consolidated_rwa(hooks: Mapping[str, str]) -> DataFrame:
        adjusted_df = adjust_slices(slices, rules, month, corrections, hooks)
        return (
            with_reporting_levels(adjusted_df)
            .where("consolidated")
            .selectExpr(*group_keys, "coalesce(rwa, 0) AS rwa")
        )

    scenarios_df = union_tagged(
        {
            False: compute_consolidated_rwa({}),
            True: compute_consolidated_rwa(rule_hooks),
        },
        "hooked",
    )
    rwa_exprs = {
        "rwa_last": "IF(hooked, 0, rwa)",
        "rwa_hooked": "IF(hooked, rwa, 0)",
        "rwa_change": "IF(hooked, rwa, -rwa)",
    }
    count_exprs = {
        "slices_last": "count_if(NOT hooked)",
        "slices_hooked": "count_if(hooked)",
    }
    return summarize(
        derive_columns(scenarios_df, **rwa_exprs),
        group_keys,
        **count_exprs,
        **repeatable_sums(rwa_exprs),
    )
