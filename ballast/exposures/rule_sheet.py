"""Apply the effective-dated sheet of manual update, delete and insert rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from ballast.execution import materialize
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    literal,
    literal_struct_array,
    recode,
)
from ballast.operators.intervals import in_force
from ballast.operators.rules import filter_effective

# Maximum number of rules embedded in the query plan. Longer sheets need additional passes over the slices.
RULES_PER_PASS = 500

_RULE_FIELDS = """
    line_no bigint, rule_id string, entity string, mode string, first_day int, last_day int,
    when_app string, when_portfolio string, when_currency string, when_rw double,
    set_portfolio string, set_rw double
"""

# Fold over the rules as an array for each row, so that a whole pass is a single step in the query plan.
_RULE_FOLD_TEMPLATE = """
aggregate(
    IF(_touched, {rules}, array()),
    named_struct('_portfolio', portfolio, '_rw', rw, '_rwa', rwa, '_deleted', false, '_rule_id', _last_rule),
    (now, rule) -> CASE
        WHEN (
            rule.entity = entity
            AND {in_force}
            AND (rule.when_app IS NULL OR rule.when_app = source_app)
            AND (rule.when_portfolio IS NULL OR rule.when_portfolio = now._portfolio)
            AND (rule.when_currency IS NULL OR rule.when_currency = currency)
            AND (rule.when_rw IS NULL OR rule.when_rw = now._rw)
        ) IS NOT TRUE THEN now
        WHEN rule.mode = 'D' THEN named_struct(
            '_portfolio', now._portfolio, '_rw', now._rw, '_rwa', now._rwa, '_deleted', true, '_rule_id', {stamp}
        )
        ELSE named_struct(
            '_portfolio', coalesce(rule.set_portfolio, now._portfolio),
            '_rw', coalesce(rule.set_rw, now._rw),
            '_rwa', CASE
                WHEN rule.set_rw IS NULL THEN now._rwa
                WHEN startswith(coalesce(rule.set_portfolio, now._portfolio), 'B')
                    THEN amount * rule.set_rw / 100 * ccf / 100
                ELSE amount * rule.set_rw / 100
            END,
            '_deleted', now._deleted,
            '_rule_id', {stamp}
        )
    END
)
"""


def _rule_condition(rule: Row, day_expr: str) -> str:
    criteria = {
        "source_app": rule.when_app,
        "portfolio": rule.when_portfolio,
        "currency": rule.when_currency,
        "rw": rule.when_rw,
    }
    predicates = [
        f"{column} = {literal(value)}"
        for column, value in criteria.items()
        if value is not None
    ]
    is_effective = in_force(day_expr, literal(rule.first_day), literal(rule.last_day))
    return " AND ".join([f"entity = {literal(rule.entity)}", is_effective, *predicates])


def _apply_rule_pass(
    slices: DataFrame,
    rule_batch: Sequence[Row],
    day_expr: str,
    audit_expr: str,
    gate: str,
) -> DataFrame:
    # Skip the fold for rows that match no rule initially (most of them): nothing can change them in this pass.
    matches_any = first_match(
        ((_rule_condition(rule, day_expr), True) for rule in rule_batch),
        otherwise="false",
    )
    flagged_df = derive_columns(slices, _touched=f"{gate} AND {matches_any}")
    rules_expr = literal_struct_array(
        [rule.asDict() for rule in rule_batch], _RULE_FIELDS
    )
    fold_expr = _RULE_FOLD_TEMPLATE.format(
        rules=rules_expr,
        in_force=in_force(day_expr, "rule.first_day", "rule.last_day"),
        stamp=audit_expr,
    )
    # Unpack with a generator so that downstream filters do not re-evaluate the fold for each field.
    folded_df = flagged_df.selectExpr("*", f"inline(array({fold_expr}))")
    updated_df = derive_columns(
        folded_df,
        portfolio="_portfolio",
        rw="_rw",
        rwa="_rwa",
        deleted="deleted OR _deleted",
        adjusted="adjusted OR _touched",
        _last_rule="_rule_id",
    )
    return updated_df.drop(
        "_touched", "_portfolio", "_rw", "_rwa", "_deleted", "_rule_id"
    )


def _apply_rule_sheet(
    df: DataFrame, rules: DataFrame, date_expr: str, audit_expr: str, gate: str = "true"
) -> DataFrame:
    """Apply the rules effective on ``date_expr`` in batches. Each match sets ``_last_rule`` to ``audit_expr``."""
    dated_rules = derive_columns(
        rules, first_day="unix_date(effective_from)", last_day="unix_date(effective_to)"
    )
    pending_rules = dated_rules.where("mode IN ('U', 'D')").drop(
        "effective_from", "effective_to"
    )
    while True:
        rule_batch = pending_rules.orderBy("line_no").take(RULES_PER_PASS)
        df = _apply_rule_pass(
            df, rule_batch, f"unix_date({date_expr})", audit_expr, gate
        )
        if len(rule_batch) < RULES_PER_PASS:
            return df
        df = materialize(df, "rules")
        pending_rules = pending_rules.where(f"line_no > {rule_batch[-1].line_no}")


def filter_rules_by_hook(
    rules: DataFrame, rule_hooks: Mapping[str, str], hook: str | None
) -> DataFrame:
    """Return the rules whose id maps to ``hook`` in ``rule_hooks``, or the unmapped rules if ``hook`` is None."""
    return rules.where(f"{recode('rule_id', rule_hooks)} <=> {literal(hook)}")


def apply_update_rules(
    slices: DataFrame, rules: DataFrame, as_of: date, gate: str = "true"
) -> DataFrame:
    """Apply the update and delete rules effective on ``as_of`` in sheet order, each to the previous rule's output.

    ``slices`` must have ``deleted`` and ``adjustment`` columns; the last matching rule's id overwrites ``adjustment``.
    ``adjusted`` flags rows that matched any rule. Rows are soft-deleted, so later rules can still match them. Slices
    that do not satisfy the SQL predicate ``gate`` are unchanged.
    """
    df = derive_columns(slices, adjusted="false", _last_rule="string(NULL)")
    df = _apply_rule_sheet(
        df, filter_effective(rules, as_of), literal(as_of), "rule.rule_id", gate
    )
    return derive_columns(df, adjustment="coalesce(_last_rule, adjustment)").drop(
        "_last_rule"
    )


def apply_rules_by_month(
    slices: DataFrame, rules: DataFrame, gate: str = "true"
) -> DataFrame:
    """Apply rules like ``apply_update_rules`` to slices that satisfy ``gate``, as of each slice's ``report_month``.

    ``slices`` must have ``deleted`` and ``trail``. Each matching rule appends ``R`` and its line number to ``trail``.
    """
    df = derive_columns(slices, adjusted="false", _last_rule="trail")
    audit_expr = "concat_ws(' ', now._rule_id, 'R' || rule.line_no)"
    return derive_columns(
        _apply_rule_sheet(df, rules, "report_month", audit_expr, gate),
        trail="_last_rule",
    ).select(*slices.columns)


def build_inserted_rows(rules: DataFrame, as_of: date) -> DataFrame:
    """Build one manual exposure for each insert rule that is effective on ``as_of`` and has an amount."""
    return (
        filter_effective(rules, as_of)
        .where("mode = 'I' AND amount IS NOT NULL")
        .selectExpr(
            "line_no AS row_id",
            "entity",
            "'MANUAL' AS source_app",
            "set_portfolio AS portfolio",
            "set_rw AS rw",
            "amount",
            "amount * set_rw / 100 AS rwa",
            "false AS deleted",
            "rule_id AS adjustment",
        )
    )
