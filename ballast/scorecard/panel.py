"""Build the monthly performance panel and derive per-application trajectories and outcomes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ballast.functions.expressions import (
    contains_any,
    derive_columns,
    first_match,
    holds,
)
from ballast.functions.months import month_end_expr, month_diff
from ballast.operators.joins import lookup, full_outer_join
from ballast.operators.ranking import first_row_per_key, hash_prefixed_keys
from ballast.operators.reshape import collect_sequence, pivot_sequence
from ballast.operators.totals import summarize

IS_LATE = "(days_delinquent >= 60 OR cycles_due >= 4)"
BAD = holds(
    f"""days_delinquent >= 90 OR cycles_due >= 5 OR {contains_any("block_code", "OYGB")}
    OR contains(block_code, 'U') AND balance > 0"""
)
_IS_DOUBTFUL = holds(
    f"{IS_LATE} OR contains(block_code, 'X') OR kind = 'CARD' AND {contains_any('block_code', 'AJQ')}"
)

# Exclusion rules, as (condition, code), for months that do not reflect the applicant's creditworthiness.
_EXCLUSIONS = (
    ("contains(status, '4')", 1),
    ("supplementary", 2),
    ("contains(block_code, 'Z')", 100),
    ("contains(block_code, 'F')", 101),
    ("kind = 'CARD' AND contains(block_code, 'L')", 103),
)

# Maps each wide-table column prefix to its source column in the panel.
WIDE_MEASURES = {
    "cycles": "cycles_due",
    "days": "days_delinquent",
    "balance": "balance",
    "limit": "credit_limit",
    "bad": "bad",
    "indeterminate": "indeterminate",
}

_PANEL_KEY = ["application_id", "report_month"]


def flag_performance_records(performance: DataFrame) -> DataFrame:
    """Drop records with no application ID and add ``report_month``, ``bad``, ``indeterminate`` and ``exclusion``."""
    return derive_columns(
        performance.where("application_id IS NOT NULL"),
        report_month=month_end_expr("month_end"),
        bad=BAD,
        indeterminate=f"NOT {BAD} AND {_IS_DOUBTFUL}",
        exclusion=first_match(_EXCLUSIONS),
    )


def performance_panel(performance: DataFrame) -> DataFrame:
    """Deduplicate to one record per application and month, preferring non-excluded records, and add ``month_on_book``.

    Having at most one row per application and calendar month keeps downstream windows and collected arrays small,
    regardless of the number of input records.
    """
    order_by = "exclusion NULLS FIRST, status NULLS FIRST, record_id"
    deduplicated = first_row_per_key(
        flag_performance_records(performance), hash_prefixed_keys(_PANEL_KEY), order_by
    )
    with_first_month = derive_columns(
        deduplicated, first_month="min(report_month) OVER (PARTITION BY application_id)"
    )
    return derive_columns(
        with_first_month,
        month_on_book=f"{month_diff('report_month', 'first_month')} + 1",
    )


def find_duplicate_months(performance: DataFrame) -> DataFrame:
    """Return all records with a duplicate application-month key, with the record count per key as ``copies``."""
    records = flag_performance_records(performance)
    return lookup(
        records,
        summarize(records, _PANEL_KEY, copies="count(*)").where("copies > 1"),
        _PANEL_KEY,
        how="inner",
    )


def build_trajectories(panel: DataFrame) -> DataFrame:
    """Return one row per application, with each measure collected into an array by month on book."""
    return collect_sequence(panel, "application_id", "month_on_book", WIDE_MEASURES)


def pivot_trajectories(
    trajectories: DataFrame, measures: Iterable[str], months: Sequence[int]
) -> DataFrame:
    """Pivot trajectories to one column per requested measure and month on book, and add ``last_month``."""
    return pivot_sequence(
        trajectories,
        ["application_id", "array_max(steps) AS last_month"],
        measures,
        months,
    )


def split_into_blocks(trajectories: DataFrame, block_months: int) -> DataFrame:
    """Split trajectories into blocks of ``block_months`` months, with one row per application and non-empty block.

    Each block's ``steps`` and arrays are reindexed from 1, and ``months_before`` holds the block's offset.
    """
    block_offsets = f"array_distinct(transform(steps, step -> step - 1 - (step - 1) % {block_months}))"
    blocks = trajectories.selectExpr(
        "*",
        "array_max(steps) AS last_month",
        f"explode({block_offsets}) AS months_before",
    )
    return derive_columns(
        blocks,
        steps=f"filter(transform(steps, step -> step - months_before), step -> step > 0 AND step <= {block_months})",
        **{
            measure: f"slice({measure}, months_before + 1, {block_months})"
            for measure in WIDE_MEASURES
        },
    )


def compute_outcomes(panel: DataFrame) -> DataFrame:
    """Aggregate the panel to one row of outcomes per application.

    Includes the first bad, first indeterminate, second late and last months on book, the highest exclusion code,
    and the open and close dates.
    """
    return summarize(
        panel,
        ["application_id"],
        first_bad="min(IF(bad, month_on_book, NULL))",
        first_indeterminate="min(IF(indeterminate, month_on_book, NULL))",
        second_late=f"get(sort_array(collect_list(IF({IS_LATE}, month_on_book, NULL))), 1)",
        last_month="max(month_on_book)",
        exclusion="max(exclusion)",
        opened="max(opened)",
        closed="max(closed)",
    )


def join_outcomes(applications: DataFrame, panel: DataFrame) -> DataFrame:
    """Full outer join application forms to their outcomes; ``presence`` indicates which sides each row came from."""
    forms = applications.select("form_id", "application_id")
    return full_outer_join(
        forms,
        compute_outcomes(panel),
        "application_id",
        "presence",
        ("BOTH", "FORM_ONLY", "HISTORY_ONLY"),
    )
