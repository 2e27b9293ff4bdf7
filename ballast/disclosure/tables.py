"""Credit-spread risk tables: exposure per maturity band by sector, risk weight and currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.disclosure.spread_risk import PERPETUAL_YEARS
from ballast.functions.expressions import (
    bucket_ranges,
    derive_columns,
    holds,
    is_in,
    select_columns,
    truncate,
)
from ballast.operators.reshape import route, unpivot_groups
from ballast.operators.totals import crosstab, subtotals, summarize
from ballast.sources.inputs import side_list

# Lower bounds in years of the maturity bands after the first, and upper bounds of the risk-weight bands.
MATURITY_BOUNDS = (1, 5, 10, 20)
MATURITY_BANDS = range(1, len(MATURITY_BOUNDS) + 2)
WEIGHT_BOUNDS = (0, 12, 20, 50, 75, 100, 425, 1250)

# Assets with no obligor: equity, fixed and other assets, plus cash and gold from the cash items portfolio.
NONCREDIT_PORTFOLIOS = ("X19b", "X19c", "X19d", "X19e", "20e")
_IS_NONCREDIT = f"{is_in('orig_portfolio', NONCREDIT_PORTFOLIOS)} OR orig_portfolio = 'VIII' AND orig_rw IN (0, 100)"

_SHEET_FILTERS = {
    "ON": "side = 'ON'",
    "NONCREDIT": "side = 'ON' AND noncredit",
    "OFF": "side = 'OFF'",
    "OFF_CCF": "side = 'OFF'",
}


def round_to_whole_units(expr: str) -> str:
    """Return SQL for the disclosure's rounding rule: add 0.5 and truncate toward zero. Null becomes 0."""
    return truncate(f"coalesce({expr}, 0) + 0.5")


def aggregate_sheet_cells(
    fact_df: DataFrame, side_lists_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute partial sums of the rounded ``amount`` per ``sheet``, maturity ``band`` and ``group_by`` columns.

    The finance office's balancing entries are added to the on-balance sheet as unrated, on-demand exposure in the
    ``OTHER`` sector.
    """
    balancing_df = side_list(side_lists_df, "BALANCING").selectExpr(
        "'ON' AS side",
        "on_balance AS orig_amount",
        "'HY_NR' AS quality",
        "'OTHER' AS sector",
        "0D AS years",
        "100D AS orig_rw",
    )
    exposures_df = select_columns(
        fact_df,
        "side orig_portfolio orig_rw orig_amount exposure currency quality sector years",
    )
    banded_df = derive_columns(
        exposures_df.unionByName(balancing_df, allowMissingColumns=True),
        band=bucket_ranges("years", MATURITY_BOUNDS, MATURITY_BANDS, inclusive=False),
        noncredit=holds(_IS_NONCREDIT),
    )
    totals_df = summarize(
        banded_df,
        ["side", "noncredit", "band", *group_by],
        nominal=f"sum({round_to_whole_units('orig_amount')})",
        converted=f"sum({round_to_whole_units('exposure')})",
    )
    amount = "IF(sheet = 'OFF_CCF', converted, nominal) AS amount"
    return route(totals_df, "sheet", _SHEET_FILTERS).selectExpr(
        "sheet", "band", *group_by, amount
    )


def _with_subtotals(
    cells_df: DataFrame, keys: Sequence[str], row_keys: Sequence[str]
) -> DataFrame:
    return subtotals(
        cells_df,
        keys,
        {"CELL": [*row_keys, "band"], "ROW": row_keys, "BAND": ["band"], "TOTAL": []},
        ["amount"],
    )


def summarize_by_sector(cells_df: DataFrame) -> DataFrame:
    """Aggregate every sheet by credit quality and sector, with subtotals."""
    return _with_subtotals(cells_df, ["sheet"], ["quality", "sector"])


def summarize_by_weight_and_currency(cells_df: DataFrame) -> DataFrame:
    """Aggregate the credit-equivalent sheets in two layouts, by risk-weight band and by currency, with subtotals."""
    weight_band = bucket_ranges(
        "orig_rw", WEIGHT_BOUNDS, [*map(str, WEIGHT_BOUNDS), None], inclusive=True
    )
    layouts = (
        {"layout": "'CURRENCY'", "label": "currency"},
        {"layout": "'WEIGHT'", "label": f"IF(orig_rw >= 0, {weight_band}, NULL)"},
    )
    unpivoted_df = unpivot_groups(
        cells_df.where("sheet <> 'OFF'"), ["sheet", "band", "amount"], layouts
    )
    return _with_subtotals(unpivoted_df, ["sheet", "layout"], ["label"])


def summarize_noncredit_by_portfolio(cells_df: DataFrame) -> DataFrame:
    """Aggregate assets with no credit risk by original portfolio and risk weight, with subtotals."""
    return _with_subtotals(
        cells_df.where("sheet = 'NONCREDIT'"), [], ["orig_portfolio", "orig_rw"]
    )


def pivot_maturity_bands(df: DataFrame) -> DataFrame:
    """Pivot a table to the filing layout: one column per maturity band plus a total, with 0 in empty cells."""
    keys = [name for name in df.columns if name not in ("grain", "band", "amount")]
    pivot_columns = {f"band_{band}": band for band in MATURITY_BANDS} | {"total": None}
    return crosstab(
        derive_columns(df, is_total="grain IN ('BAND', 'TOTAL')"),
        [*keys, "is_total"],
        "band",
        pivot_columns,
        "amount",
    )


def long_maturity_extract(
    fact_df: DataFrame, min_years: float = PERPETUAL_YEARS
) -> DataFrame:
    """Return on- and off-balance rows with at least ``min_years`` to maturity, rounding exposure as in the tables."""
    long_dated_df = derive_columns(
        fact_df.where(f"side IN ('ON', 'OFF') AND years >= {min_years}"),
        exposure=round_to_whole_units("exposure"),
    )
    return select_columns(
        long_dated_df,
        "source row_id slot account_id customer_name orig_portfolio side maturity years rule exposure",
    )
