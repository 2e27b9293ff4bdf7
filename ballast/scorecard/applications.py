"""Harmonize credit applications from two origination systems and apply policy exclusion rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.execution import split_codegen_stage
from ballast.functions.cells import text, whole_number, yes_no
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    map_values,
    recode,
    sum_non_null,
)
from ballast.functions.months import year_diff
from ballast.operators.joins import lookup
from ballast.operators.totals import concat_group
from ballast.sources.inputs import side_list

# Legacy decision codes grouped by result: approved, cancelled, declined or in progress.
LEGACY_DECISION_CODES = {
    "A": ("APPR",),
    "C": ("CANCL",),
    "D": ("DECLI",),
    "I": ("EXPRE", "WIP", "*****"),
}
EDUCATION_CODES = {"B": "P", "V": None}
YES_NO_COLUMNS = ("supplementary", "vip", "blacklist", "fraud")

# Assumed monthly payment as a fraction of the revolving credit amount.
MINIMUM_PAYMENT_RATE = 0.04


def _code(column: str) -> str:
    return f"coalesce(replace({column}, ' ', ''), '')"


def _has_decline_reason(code: str) -> str:
    return f"contains(reasons, '{code}')"


def _has_deviation_code(code: str) -> str:
    return f"contains(deviation_codes, '{code}')"


# Exclusion rules for applications decided by policy rather than by score. The lowest matching code is recorded.
POLICY_EXCLUSIONS = {
    # Supplementary cards
    100: "supplementary",
    # Staff
    120: f"{_code('customer_class')} = 'S'",
    121: f"{_code('staff_no')} <> ''",
    # VIP customers
    140: f"{_code('customer_class')} = 'V'",
    141: "vip",
    142: _has_deviation_code("32"),
    # Pledged deposits
    160: f"{_code('customer_class')} = 'P'",
    161: f"{_code('income_type')} = 'T7'",
    # Age
    180: "(age BETWEEN 18 AND 65) IS NOT TRUE",
    181: "(stated_age BETWEEN 18 AND 65) IS NOT TRUE",
    # Incomplete forms
    200: _has_decline_reason("33"),
    # Income
    220: f"{_code('income_type')} = ''",
    221: _has_deviation_code("23"),
    222: _has_decline_reason("37"),
    223: _has_decline_reason("54"),
    # Negative records
    240: _has_deviation_code("10"),
    241: _has_deviation_code("11"),
    242: _has_decline_reason("01"),
    260: "blacklist",
    # Bankruptcy
    280: _has_decline_reason("02"),
    281: "public_count > 0",
    282: _has_deviation_code("13"),
    # Poor credit history
    300: _has_decline_reason("13"),
    301: _has_decline_reason("32"),
    302: _has_deviation_code("31"),
    # Over the limit
    320: _has_deviation_code("12"),
    321: _has_decline_reason("38"),
    # Fraud
    340: _has_decline_reason("36"),
    341: "fraud",
}


def recode_profile(applications: DataFrame) -> DataFrame:
    """Standardize applicant attributes and add ``age`` in years, and ``residence`` and ``employment`` in months."""
    return derive_columns(
        applications,
        age=year_diff("received", "birth"),
        residence=f"try_cast({sum_non_null('12L * residence_years', 'residence_months')} AS INT)",
        employment=f"try_cast({sum_non_null('12L * job_years', 'job_months')} AS INT)",
        marital="IF(marital NOT IN ('M', 'S'), 'O', marital)",
        education=recode("education", EDUCATION_CODES, otherwise="education"),
        public_count=whole_number(
            "translate(public_records, 'CVP,.', '')", max_digits=9
        ),
        **{name: yes_no(name) for name in YES_NO_COLUMNS},
    )


def harmonize(applications: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Recode the applicant profile and add ``result`` and ``reasons``, looking up legacy reasons in a side list.

    A decline whose reasons are null or start with ``00`` is reclassified as a cancellation.
    """
    reason_codes = derive_columns(
        side_list(side_lists, "REASONS"), _reasons=text("code")
    )
    legacy_reasons = concat_group(
        reason_codes, ["application_id", "source"], "_reasons"
    )
    with_results = derive_columns(
        lookup(
            recode_profile(applications),
            legacy_reasons,
            {"application_id": "application_id", "recommendation": "source"},
        ),
        result=f"IF(origin = 'OLD', {map_values('decision', LEGACY_DECISION_CODES, otherwise='decision')}, decision)",
        reasons=f"IF(origin = 'OLD', _reasons, {text('decline_codes')})",
    ).drop("_reasons")
    return derive_columns(
        with_results,
        result="IF(result = 'D' AND (reasons IS NULL OR startswith(reasons, '00')), 'C', result)",
    )


def debt_to_income(applications: DataFrame) -> DataFrame:
    """Add the monthly revolving ``payment``, total monthly ``debt`` and ``dti`` (debt as a percentage of proven income).

    When revolving utilization is between 80% and 100%, the payment is based on the limit instead of the balance.
    """
    is_high_utilization = "4 * revolving_limit <= 5 * revolving_used AND revolving_used <= revolving_limit"
    with_payment = derive_columns(
        applications,
        payment=f"IF({is_high_utilization}, revolving_limit, revolving_used) * {MINIMUM_PAYMENT_RATE}",
    )
    with_debt = derive_columns(
        with_payment,
        debt=sum_non_null(
            "payment", "instalments", "housing", f"new_limit * {MINIMUM_PAYMENT_RATE}"
        ),
    )
    return derive_columns(with_debt, dti="try_divide(debt * 100, proven_income)")


def flag_policy_exclusions(harmonized: DataFrame) -> DataFrame:
    """Add ``policy_exclusion``, the code of the first rule that excludes the application from scorecard samples."""
    return derive_columns(
        harmonized,
        policy_exclusion=first_match(
            (condition, code) for code, condition in POLICY_EXCLUSIONS.items()
        ),
    )


def application_factors(applications: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Return each application's harmonized attributes, debt metrics and policy exclusion as of its decision date."""
    return flag_policy_exclusions(
        debt_to_income(split_codegen_stage(harmonize(applications, side_lists)))
    )
