"""Month-on-month portfolio movement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, first_match
from ballast.functions.months import in_month_range, month_end_expr, previous_month_end
from ballast.operators.totals import subtotals, summarize

# Theta sketches retain 2^14 hashes: counts are exact up to that size, with a standard error of 0.8% above it.
SKETCH_BITS = 14


def month_on_month(
    exposures: DataFrame, month: date, suffixes: tuple[str, str] = ("prior", "current")
) -> DataFrame:
    """Return each account's amounts for ``month`` and the previous month, with its ``status`` and ``rwa_change``."""
    prior_month = previous_month_end(month)
    prior, current = suffixes
    periods = {
        prior: in_month_range("as_of", prior_month, prior_month),
        current: in_month_range("as_of", month, month),
    }
    status = first_match(
        [
            (f"bool_and({periods[current]})", "NEW"),
            (f"bool_and({periods[prior]})", "CLOSED"),
        ],
        "'KEPT'",
    )
    accounts = summarize(
        exposures.where(
            f"account_id IS NOT NULL AND {in_month_range('as_of', prior_month, month)}"
        ),
        ["account_id"],
        status=status,
        **{
            f"{measure}_{suffix}": f"sum(IF({period}, {measure}, NULL))"
            for measure in ("amount", "rwa")
            for suffix, period in periods.items()
        },
    )
    return derive_columns(
        accounts,
        rwa_change=f"round(coalesce(rwa_{current}, 0) - coalesce(rwa_{prior}, 0), 2)",
    )


def distinct_obligors(exposures: DataFrame) -> DataFrame:
    """Estimate distinct customers and accounts per month and entity, per month, and overall.

    A single pass builds a sketch per month and entity; coarser grains merge the sketches to avoid rescanning.
    """
    id_columns = {"customers": "customer_id", "accounts": "account_id"}
    # Prefix the IDs because sketches ignore empty strings, which are valid IDs here.
    sketches = summarize(
        derive_columns(
            exposures.where("as_of IS NOT NULL"), report_month=month_end_expr("as_of")
        ),
        ["report_month", "entity"],
        row_count="count(*)",
        **{
            name: f"theta_sketch_agg('#' || {column}, {SKETCH_BITS})"
            for name, column in id_columns.items()
        },
    )
    grains = {
        "ENTITY": ["report_month", "entity"],
        "MONTH": ["report_month"],
        "TOTAL": [],
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in id_columns
    }
    return subtotals(sketches, [], grains, [], row_count="sum(row_count)", **estimates)
