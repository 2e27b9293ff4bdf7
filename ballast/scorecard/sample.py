"""Build the scorecard development sample: application selection, labels and predictors."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from ballast.execution import split_codegen_stage
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    literal,
    is_in,
    sum_non_null,
)
from ballast.operators.joins import lookup
from ballast.operators.totals import frequency, summarize
from ballast.scorecard.history import HistoryRange

CATEGORICAL_PREDICTORS = ("education", "marital", "occupation", "job_code", "campaign")
NUMERIC_PREDICTORS = (
    "stated_age",
    "residence",
    "employment",
    "bureau_score",
    "proven_income",
)
RATIO_PREDICTORS = ("dti", "debt_ratio", "limit_ratio")
PREDICTORS = (*CATEGORICAL_PREDICTORS, *NUMERIC_PREDICTORS, *RATIO_PREDICTORS)

# Inputs to the ratios, provided to modellers alongside the predictors.
SUPPORTING_COLUMNS = (
    "declared_income",
    "other_income",
    "housing",
    "debt",
    "new_limit",
    "requested",
    "tenor",
    "revolving_limit",
    "revolving_used",
    "revolving_past_due",
    "instalments",
    "outstanding",
    "past_due",
    "public_count",
)
NUMBERED_NAMES = {
    name: f"x_{number:02}"
    for number, name in enumerate((*PREDICTORS, *SUPPORTING_COLUMNS), 1)
}

# Job codes that are not grouped into their code family.
UNGROUPED_JOB_CODES = ("1B2", "2B3", "281")

# Reason codes for excluding a form from the accepted sample.
POLICY = 2
NOT_BOOKED = 3
NO_HISTORY = 4
HISTORY_EXCLUDED = 5
INDETERMINATE = 6


@dataclass(frozen=True)
class SampleDesign:
    """Sample definition: the product, received-date window (bounds exclusive) and performance months on book."""

    product: str = "PL"
    received_after: date = date(2005, 9, 1)
    received_before: date = date(2011, 9, 1)
    performance_months: int = 12
    history: HistoryRange = field(default_factory=HistoryRange)


def _filter_after_window_start(
    applications: DataFrame, design: SampleDesign
) -> DataFrame:
    return applications.where(
        f"product = {literal(design.product)} AND received > {literal(design.received_after)}"
    )


def filter_to_sample_window(applications: DataFrame, design: SampleDesign) -> DataFrame:
    """Filter applications to the design's product and sample window."""
    return _filter_after_window_start(applications, design).where(
        f"received < {literal(design.received_before)}"
    )


def select_sample_and_later_quarters(
    applications: DataFrame, design: SampleDesign
) -> DataFrame:
    """Return the product's sampled and later applications, with ``quarter`` set only for the later ones."""
    quarter_expr = f"IF(received < {literal(design.received_before)}, NULL, trunc(received, 'quarter'))"
    return derive_columns(
        _filter_after_window_start(applications, design), quarter=quarter_expr
    )


def label_sample(
    factors: DataFrame, outcomes: DataFrame, design: SampleDesign = SampleDesign()
) -> DataFrame:
    """Label sampled forms ``bad`` or ``indeterminate`` within the performance window and add any ``exclusion``."""
    outcome_flags = outcomes.selectExpr(
        "application_id",
        f"first_bad <= {design.performance_months} AS bad",
        f"first_indeterminate <= {design.performance_months} AS indeterminate",
        "exclusion IS NOT NULL AS _history_excluded",
    )
    labelled = derive_columns(
        lookup(
            filter_to_sample_window(factors, design), outcome_flags, "application_id"
        ),
        bad=holds("bad"),
        indeterminate=holds("indeterminate"),
    )
    exclusion_rules = (
        ("policy_exclusion IS NOT NULL", POLICY),
        ("result IN ('D', 'C')", NOT_BOOKED),
        ("_history_excluded IS NULL", NO_HISTORY),
        ("NOT bad AND _history_excluded", HISTORY_EXCLUDED),
        ("NOT bad AND indeterminate", INDETERMINATE),
    )
    return derive_columns(labelled, exclusion=first_match(exclusion_rules)).drop(
        "_history_excluded"
    )


def _code_family_expr(code: str) -> str:
    return f"nullif(left(ltrim({code}), 1), '')"


def scorecard_features(factors: DataFrame) -> DataFrame:
    """Add two inflation-invariant ratios and group the most granular codes into their families."""
    external_debt = sum_non_null(
        "instalments",
        "revolving_used",
        "revolving_past_due",
        "outstanding",
        "past_due",
        "-other_income",
    )
    net_income = sum_non_null("greatest(declared_income, proven_income)", "-housing")
    with_ratios = derive_columns(
        split_codegen_stage(factors),
        debt_ratio=f"try_divide({external_debt}, {net_income})",
        limit_ratio="try_divide(revolving_limit, greatest(new_limit, requested))",
    )
    return derive_columns(
        with_ratios,
        debt_ratio="IF(debt_ratio > 0, debt_ratio, NULL)",
        limit_ratio="IF(limit_ratio <> 0, limit_ratio, NULL)",
        occupation=_code_family_expr("occupation"),
        job_code=f"IF({is_in('job_code', UNGROUPED_JOB_CODES)}, job_code, {_code_family_expr('job_code')})",
        campaign=_code_family_expr("campaign"),
    )


def accepted_sample(labelled: DataFrame) -> DataFrame:
    """Return the booked forms with a determinate outcome, which are used to build the scorecard."""
    accepted = labelled.where(
        "exclusion IS NULL AND (result IN ('C', 'I', 'D')) IS NOT TRUE"
    )
    return accepted.selectExpr(
        "form_id", "application_id", "received", "bad", *PREDICTORS
    )


def bad_rate(accepted: DataFrame) -> DataFrame:
    """Return a single row with the sample size, bad count and bad rate."""
    return summarize(
        accepted,
        [],
        forms="count(*)",
        bads="count_if(bad)",
        bad_rate="avg(double(bad))",
    )


def sample_frequencies(labelled: DataFrame) -> DataFrame:
    """Count forms by exclusion reason and outcome to show where applications drop out of the sample."""
    return frequency(labelled, ["exclusion"], ["bad"]).selectExpr(
        "exclusion",
        "bad",
        "rows AS forms",
        "share * 100 AS percent",
        "share_within * 100 AS percent_of_exclusion",
    )
