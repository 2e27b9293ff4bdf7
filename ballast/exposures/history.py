"""Adjust the full warehouse history in one pass, applying the rules in effect for each slice's month."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from ballast.exposures.corrections import (
    HOOKS,
    STANDING_CORRECTIONS,
    copy_warehouse_values,
)
from ballast.exposures.rule_sheet import apply_rules_by_month, filter_rules_by_hook
from ballast.functions.expressions import derive_columns
from ballast.functions.months import month_end_expr
from ballast.operators.intervals import join_effective
from ballast.operators.rules import Correction, apply_with_hooks
from ballast.operators.totals import summarize

# Maps rule ID to hook for the rules that run between the standing corrections.
RULE_HOOKS = {
    "21.1": "after_overseas",
    "22": "after_overseas",
    "23": "after_overseas",
    "27": "short_term_banks",
}


def adjust_history(
    slices: DataFrame,
    rules: DataFrame,
    rule_hooks: Mapping[str, str] = RULE_HOOKS,
    corrections: Iterable[Correction] = STANDING_CORRECTIONS,
) -> DataFrame:
    """Add ``report_month`` to each slice, then apply ``corrections`` and that month's update and delete ``rules``.

    A rule runs at the hook mapped to its ID in ``rule_hooks``, or last if it has none. ``trail`` records matches in
    execution order: a correction by its reason, and a rule as ``R`` plus its line number. The original warehouse values
    are preserved in ``warehouse_<name>``. The slices are scanned once and never shuffled.
    """

    def apply_hook_rules(
        df: DataFrame, hook: str | None, condition: str = "true"
    ) -> DataFrame:
        return apply_rules_by_month(
            df, filter_rules_by_hook(rules, rule_hooks, hook), condition
        )

    with_month = derive_columns(
        copy_warehouse_values(slices),
        report_month=month_end_expr("as_of"),
        deleted="false",
    )
    steps = {hook: partial(apply_hook_rules, hook=hook) for hook in rule_hooks.values()}
    return apply_hook_rules(
        apply_with_hooks(with_month, corrections, HOOKS, "trail", steps, trail=True),
        hook=None,
    )


def rule_usage(adjusted: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule and month it was in effect, count its entity's ``slices`` and how many of them it ``matched``.

    A rule with no matches month after month is obsolete: the error it was written to fix no longer occurs.
    """
    trail_counts = summarize(
        adjusted, ["entity", "report_month", "trail"], slices="count(*)"
    )
    return summarize(
        join_effective(
            trail_counts,
            rules.where("mode IN ('U', 'D')"),
            "report_month",
            on=["entity"],
        ),
        ["line_no", "rule_id", "report_month"],
        slices="sum(slices)",
        matched="sum(IF(array_contains(split(trail, ' '), 'R' || line_no), slices, 0))",
    )
