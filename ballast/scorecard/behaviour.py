"""Build the probability of default (PD) modelling table for booked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, first_match

# Lengths of the observation and outcome windows, in calendar months.
OBSERVED_MONTHS = 12
OUTCOME_MONTHS = 12


def modelling_table(
    panel: DataFrame,
    observation_months: int = OBSERVED_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
) -> DataFrame:
    """Return one row per performing, non-excluded month, with behavioural features and an ``outcome`` label.

    Features cover the ``observation_months`` calendar months up to and including the row's month, which prevents
    target leakage. The outcome is ``BAD`` if a bad month follows within ``outcome_months``, ``GOOD`` if the history
    reaches the end of that window without one, and ``CENSORED`` otherwise. Both windows include bad and excluded
    months, and missing months are not filled. All windows reuse the existing partitioning of the panel, which has
    one row per application and month.
    """
    window_spec = "PARTITION BY application_id ORDER BY month_on_book"
    observation_window = (
        f"OVER ({window_spec} RANGE {observation_months - 1} PRECEDING)"
    )
    outcome_window = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {outcome_months} FOLLOWING)"
    )
    with_features = derive_columns(
        panel,
        months_seen=f"int(count(*) {observation_window})",
        late_months=f"int(count_if(cycles_due > 0) {observation_window})",
        worst_cycles=f"max(cycles_due) {observation_window}",
        mean_balance=f"avg(balance) {observation_window}",
        next_bad=f"min(IF(bad, struct(month_on_book, balance), NULL)) {outcome_window}",
        last_month=f"max(month_on_book) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    outcome_rules = ("next_bad IS NOT NULL", "BAD"), (
        f"last_month >= month_on_book + {outcome_months}",
        "GOOD",
    )
    return with_features.where("NOT bad AND exclusion IS NULL").selectExpr(
        *"application_id report_month month_on_book cycles_due balance".split(),
        *"months_seen late_months worst_cycles mean_balance".split(),
        "next_bad.month_on_book - month_on_book AS months_to_default",
        "next_bad.balance AS default_balance",
        f"""{first_match(outcome_rules, otherwise="'CENSORED'")} AS outcome""",
    )
