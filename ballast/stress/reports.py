"""Summary reports over the stress marts. Each report aggregates all its measures in a single pass.

The summaries, headline totals and grid use fixed-point sums, so their results are deterministic for a given mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.exposures.scope import sum_by_level
from ballast.functions.expressions import derive_columns, literal, is_in, sum_non_null
from ballast.operators.exact_totals import limb_sum, limb_sums, repeatable_sums
from ballast.operators.reshape import union_tagged, unpivot_groups
from ballast.operators.totals import subtotals, summarize
from ballast.stress.methods import MEASURES, NPL_RWA_PARTS
from ballast.stress.parameters import BASE
from ballast.stress.programmes import RATED_UNITS

ACTUAL_MEASURES = ("amount", "rwa")
_MART_SUMS = limb_sums([*ACTUAL_MEASURES, "actual_ead", *MEASURES])

# Units with their own rates are reported separately. All others, including unknown codes, are grouped together.
OTHER_UNIT = "OTHER"
_REPORTING_UNIT = f"IF({is_in('unit', RATED_UNITS)}, unit, '{OTHER_UNIT}')"

LTV_PERCENTS = (50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def summary(mart: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate row counts and all actual and stressed measures by reporting level, ``group_cols`` and scenario."""
    keys = [*group_cols, "scenario"]
    level_totals = sum_by_level(mart, keys, [], row_count="count(*)", **_MART_SUMS)
    return summarize(
        level_totals, ["level", *keys], row_count="sum(row_count)", **_MART_SUMS
    )


def cross_summary(mart: DataFrame, dimension: str = "unit") -> DataFrame:
    """Cross-tabulate asset class by ``dimension``, with subtotals and a total per reporting level and scenario."""
    level_totals = sum_by_level(
        mart, ["scenario", "asset_class", dimension], [], **_MART_SUMS
    )
    grouping_sets = {
        "CELL": ["asset_class", dimension],
        "CLASS": ["asset_class"],
        dimension.upper(): [dimension],
        "TOTAL": [],
    }
    return subtotals(
        level_totals, ["level", "scenario"], grouping_sets, [], **_MART_SUMS
    )


def headline_totals(mart: DataFrame) -> DataFrame:
    """Compute the totals required by the regulator: mortgages, non-performing exposure and derivatives.

    These go into regulatory filings, so the sums are exact and reproducible regardless of partitioning.
    """

    def segment_expr(segment: str, value: str) -> str:
        return f"IF(segment = '{segment}', {value}, NULL)"

    measures = {
        "mortgage_rwa": segment_expr(
            "MORTGAGE", sum_non_null("stressed_rwa", "rwa_npl")
        ),
        "mortgage_ead": segment_expr("MORTGAGE", "ead"),
        "mortgage_ia": segment_expr("MORTGAGE", "ia"),
        "secured": "secured",
        "clean": "clean",
        "derivative_amount": segment_expr("DERIVATIVE", sum_non_null("crm", "crm_npl")),
    }
    sums = repeatable_sums(measures)
    return summarize(
        sum_by_level(derive_columns(mart, **measures), ["scenario"], [], **sums),
        ["level", "scenario"],
        **sums,
    )


def summarize_side_book(in_scope_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate a side book's row counts and actual and stressed measures by asset class, unit and scenario."""
    sums = limb_sums([*ACTUAL_MEASURES, *measures])
    return summarize(
        in_scope_df, ["asset_class", "unit", "scenario"], row_count="count(*)", **sums
    )


def allowance_shortfall(mart: DataFrame, unsecured_mart: DataFrame) -> DataFrame:
    """Compute stressed allowances minus current allowances for solo mortgages and eligible unsecured loans.

    A loan's allowance is repeated on each of its rows. ``slice_allowance`` sums the repeated values, while
    ``actual_allowance`` prorates them so that each loan counts once. Rows are pre-aggregated by loan to limit skew
    from large accounts.
    """
    common_cols = (
        "scenario",
        "loan_id",
        "asset_class",
        f"{_REPORTING_UNIT} AS unit",
        "allowance",
    )
    books = {
        "MORTGAGE": mart.where("solo AND segment = 'MORTGAGE'").selectExpr(
            *common_cols, "ia"
        ),
        "UNSECURED": unsecured_mart.where("eligible").selectExpr(
            *common_cols, "ca", "ca_unmigrated"
        ),
    }
    stressed_cols = ("ia", "ca", "ca_unmigrated")
    loan_totals = summarize(
        union_tagged(books, "book").where(f"scenario <> '{BASE}'"),
        ["book", "scenario", "loan_id", "asset_class", "unit"],
        stressed_cols,
        row_count="count(*)",
        slice_allowance="sum(allowance)",
    )
    loan_row_count = "sum(row_count) OVER (PARTITION BY loan_id, book, scenario)"
    totals = subtotals(
        derive_columns(
            loan_totals, actual_allowance=f"slice_allowance / {loan_row_count}"
        ),
        ["book", "scenario"],
        {False: ["asset_class", "unit"], True: []},
        ["row_count", "slice_allowance", "actual_allowance", *stressed_cols],
        label="is_total",
    )
    return derive_columns(
        totals,
        shortfall="coalesce(ia, 0) + coalesce(ca, 0) - coalesce(actual_allowance, 0)",
    )


def npl_rwa_grid(mart: DataFrame) -> DataFrame:
    """Pivot consolidated performing RWA, non-performing RWA and the latter's components by asset class and unit."""
    measures = ("stressed_rwa", "rwa_npl", *NPL_RWA_PARTS)
    keys = ["scenario", "asset_class", "unit"]
    totals = summarize(
        derive_columns(mart.where("consolidated"), unit=_REPORTING_UNIT),
        keys,
        **limb_sums(measures),
    )
    unpivoted_df = unpivot_groups(
        totals, keys, ({"measure": literal(name), "figure": name} for name in measures)
    )
    pivot_exprs = {
        unit.lower(): f"max(IF(unit = '{unit}', figure, NULL))"
        for unit in (*RATED_UNITS, OTHER_UNIT)
    }
    return summarize(
        unpivoted_df,
        ["scenario", "measure", "asset_class"],
        **pivot_exprs,
        total=limb_sum("figure"),
    )


def build_securities_extract(mart: DataFrame, scenario: str = "mild") -> DataFrame:
    """Return consolidated available-for-sale securities and repos for a single scenario."""
    securities = mart.where(
        f"consolidated AND (startswith(product, 'AFS') OR product = 'REPO') AND scenario = '{scenario}'"
    )
    return derive_columns(
        securities, stressed_rw="IF(segment = 'BANK', stressed_rw, rw)"
    )


def compute_ltv_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = LTV_PERCENTS
) -> DataFrame:
    """Approximate stressed LTV percentiles per entity and scenario, using sketches that merge before the shuffle."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_df = summarize(
        mart.where("ltv IS NOT NULL"),
        ["entity", "scenario"],
        row_count="count(*)",
        quantiles=f"approx_percentile(ltv, array({fractions}), {QUANTILE_ACCURACY})",
    )
    groups = (
        {"percent": str(p), "row_count": "row_count", "ltv": f"quantiles[{i}]"}
        for i, p in enumerate(percentiles)
    )
    return unpivot_groups(quantiles_df, ["entity", "scenario"], groups)
