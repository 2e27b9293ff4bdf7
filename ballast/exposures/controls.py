"""Control totals for reconciling the exposure fact with the capital adequacy return, in the return's layout.

All amounts are summed exactly, so results are deterministic regardless of how the fact is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ballast.codes import DERIVATIVE_PORTFOLIOS, IN_PART_B, OFF_BALANCE_PORTFOLIOS
from ballast.exposures.scope import sum_by_level, with_reporting_levels
from ballast.functions.expressions import derive_columns, first_match, is_in
from ballast.operators.exact_totals import repeatable_sum, repeatable_sums
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import subtotals, summarize

# Part A of the return, keyed by each section's first line number. There is one line per portfolio and risk weight.
RETURN_SECTIONS = {
    1: (
        ("Ia", (0, 10)),
        ("Ib", (0, 10, 20, 50, 100, 150)),
        ("Ic", (0,)),
        ("II4", (20, 50, 100, 150)),
        ("II5", (0, 10, 20, 50, 100, 150)),
        ("III", (0,)),
        ("IV long", (20, 50, 100, 150)),
        ("IV short", (20, 50, 100, 150)),
        ("V", (20, 50, 100, 150)),
        ("VI", (20, 50, 100, 150)),
        ("VII", (20, 50)),
        ("X19c", (100,)),
        ("VII", (150,)),
        ("VIII", (0, 100, 20)),
    ),
    49: (
        ("VII16", (20, 10, 0)),
        ("VIIIa", (75,)),
        ("VIIIb", (75,)),
        ("IX", (35, 75, 100)),
        ("X19a", (100,)),
        ("X19b", (100,)),
        ("X19d", (100,)),
        ("X19e", (100,)),
        ("XI", (0, 10, 20, 50, 75, 100, 150)),
        ("XIII_22a", (1250,)),
        ("VII_15b", (1250,)),
        ("DUMMY", (100,)),
        ("IIA_2a", (1250,)),
    ),
}
# Claims on banks are reported by term.
_TERM_FILTERS = {
    "IV long": "portfolio = 'IV' AND short_term IS NOT TRUE",
    "IV short": "portfolio = 'IV' AND short_term",
}

TOTAL_LINE = 0
UNMAPPED_LINE = 99
RETURN_UNIT = 1000

_RETURN_SUMS = repeatable_sums(["orig_amount", "amount", "rwa"])
_APPLIED_SUMS = repeatable_sums(["amount", "rwa"])

# The portfolio, amount and risk-weighted amount columns at each processing stage.
_WAREHOUSE_COLUMNS = ("warehouse_portfolio", "warehouse_amount", "warehouse_rwa")
_RECLASSIFIED_COLUMNS = ("reclassified_portfolio", "amount", "reclassified_rwa")
_FINAL_COLUMNS = ("portfolio", "amount", "rwa")
# Bridge steps as (step name expression, row filter, outflow columns, inflow columns).
_BRIDGE_STEPS = (
    ("'WAREHOUSE'", "source = 'SYSTEM'", None, _WAREHOUSE_COLUMNS),
    ("'RECLASSIFIED'", "reclassified", _WAREHOUSE_COLUMNS, _RECLASSIFIED_COLUMNS),
    ("'ADJUSTED'", "adjusted", _RECLASSIFIED_COLUMNS, _FINAL_COLUMNS),
    ("source", "source <> 'SYSTEM'", None, _FINAL_COLUMNS),
    ("IF(deleted, 'DELETED', 'ELIMINATED')", "NOT consolidated", _FINAL_COLUMNS, None),
)


def get_return_line_filters() -> dict[int, str]:
    """Map each line number of the return to the SQL condition that selects its exposures."""
    line_filters = {}
    for first_line, section in RETURN_SECTIONS.items():
        portfolio_weights = (
            (portfolio, weight) for portfolio, weights in section for weight in weights
        )
        for line, (portfolio, weight) in enumerate(portfolio_weights, first_line):
            line_filters[line] = (
                _TERM_FILTERS.get(portfolio, f"portfolio = '{portfolio}'")
                + f" AND rw = {weight}"
            )
    return line_filters


def on_balance_report(fact_df: DataFrame) -> DataFrame:
    """Sum on-balance amounts in thousands by level and return line. Line 0 holds each level's unscaled total."""
    totals_df = sum_by_level(
        fact_df.where(f"NOT {IN_PART_B}"),
        ["portfolio", "rw", "short_term"],
        [],
        **_RETURN_SUMS,
    )
    line = first_match(
        ((condition, line) for line, condition in get_return_line_filters().items()),
        otherwise=str(UNMAPPED_LINE),
    )
    grouping_sets = {False: ["line", "portfolio", "rw"], True: []}
    return derive_columns(
        subtotals(
            derive_columns(totals_df, line=line),
            ["level"],
            grouping_sets,
            [],
            label="is_total",
            **_RETURN_SUMS,
        ),
        line=f"IF(is_total, {TOTAL_LINE}, line)",
        **{
            name: f"IF(is_total, {name}, {name} / {RETURN_UNIT})"
            for name in _RETURN_SUMS
        },
    ).drop("is_total")


def build_return_line_breakdown(
    fact_df: DataFrame, lines: Iterable[int] = (1, 49)
) -> DataFrame:
    """Sum the given return lines in thousands by source, adjustment and exclusion flag, including out-of-scope rows."""
    line_filters = get_return_line_filters()
    matched_df = derive_columns(
        fact_df, line=first_match((line_filters[line], line) for line in lines)
    ).where("line IS NOT NULL")
    return summarize(
        matched_df,
        [
            "line",
            "source",
            "adjustment",
            "deleted",
            "elim_combined",
            "elim_consolidated",
        ],
        **{
            name: f"{sum_expr} / {RETURN_UNIT}"
            for name, sum_expr in _RETURN_SUMS.items()
        },
    )


def off_balance_report(fact_df: DataFrame) -> DataFrame:
    """Sum off-balance amounts by level. The ``DETAIL`` grain also shows rows excluded from a level only by deletion."""
    off_balance_df = fact_df.where(is_in("portfolio", OFF_BALANCE_PORTFOLIOS))
    undeleted_df = with_reporting_levels(
        derive_columns(off_balance_df, was_deleted="deleted", deleted="false"),
        "solo_book",
    )
    grouping_sets = {
        "DETAIL": ["portfolio", "ccf", "deleted"],
        "PORTFOLIO": ["portfolio"],
        "TOTAL": [],
    }
    totals_df = sum_by_level(
        derive_columns(undeleted_df, deleted="was_deleted"),
        grouping_sets["DETAIL"],
        [],
        **_APPLIED_SUMS,
    )
    not_deleted_filters = dict.fromkeys(["PORTFOLIO", "TOTAL"], "NOT deleted")
    return subtotals(
        totals_df,
        ["level"],
        grouping_sets,
        [],
        only=not_deleted_filters,
        **_APPLIED_SUMS,
    )


def derivative_report(fact_df: DataFrame) -> DataFrame:
    """Sum derivatives by level, portfolio and tenor. The ``BOOK`` grain holds the total across all portfolios."""
    detail_keys = ["portfolio", "tenor", "source", "adjustment"]
    totals_df = sum_by_level(
        derive_columns(fact_df, tenor="IF(portfolio = 'B18', NULL, tenor)"),
        detail_keys,
        [],
        **_APPLIED_SUMS,
    )
    grouping_sets = {
        "DETAIL": detail_keys,
        "TENOR": ["portfolio", "tenor"],
        "DERIVATIVES": [],
    }
    derivative_filters = dict.fromkeys(
        grouping_sets, is_in("portfolio", DERIVATIVE_PORTFOLIOS)
    )
    return subtotals(
        totals_df,
        ["level"],
        grouping_sets | {"BOOK": []},
        [],
        only=derivative_filters,
        **_APPLIED_SUMS,
    )


def adjustment_bridge(fact_df: DataFrame) -> DataFrame:
    """Compute each portfolio's inflows and outflows at every step from the warehouse to the consolidated return.

    Inflows minus outflows equal the portfolio's consolidated row count, amount and risk-weighted amount. Rows with the
    same steps and portfolios are aggregated before unpivoting, so the fact is scanned once and never exploded.
    """
    aggregated_df = summarize(
        fact_df,
        [
            "source",
            "reclassified",
            "adjusted",
            "deleted",
            "consolidated",
            _WAREHOUSE_COLUMNS[0],
            _RECLASSIFIED_COLUMNS[0],
            _FINAL_COLUMNS[0],
        ],
        rows="count(*)",
        **repeatable_sums(
            [*_WAREHOUSE_COLUMNS[1:], *_RECLASSIFIED_COLUMNS[1:], *_FINAL_COLUMNS[1:]]
        ),
    )
    movements = (
        {
            "step": step,
            "taken": condition,
            "side": f"'{side}'",
            **dict(zip(_FINAL_COLUMNS, columns)),
        }
        for step, condition, *side_columns in _BRIDGE_STEPS
        for side, columns in zip(("out", "in"), side_columns)
        if columns
    )
    aggregations = {
        f"{measure}_{side}": sum_fn(f"IF(side = '{side}', coalesce({measure}, 0), 0)")
        for measure, sum_fn in (
            ("rows", "sum({})".format),
            ("amount", repeatable_sum),
            ("rwa", repeatable_sum),
        )
        for side in ("in", "out")
    }
    return summarize(
        unpivot_groups(aggregated_df, ["rows"], movements).where("taken"),
        ["step", "portfolio"],
        **aggregations,
    )
