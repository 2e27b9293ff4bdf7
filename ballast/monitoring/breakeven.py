"""Break-even analysis: the property price drop at which collateral shortfall reaches a share of the mortgage book.

An account with amount A and collateral V has a shortfall of ``A - V * (1 - x)`` once the price drop ``x`` exceeds its
headroom ``1 - A / V``. Total shortfall is therefore convex in ``x``: it is the maximum of the linear functions given by
cumulative sums over accounts ordered by headroom, and it reaches a target at the smallest ``x`` where any of them does.

Accounts are binned into narrow headroom bands, so a single aggregation replaces a search. The result is exact at
band boundaries, so the error is at most one band width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.exposures.collateral import attach_market_value
from ballast.functions.expressions import derive_columns, literal
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import summarize

TARGET_PERCENTS = (5, 10, 25)

# Relative width of a band. Double precision limits the number of bands to 750,000, regardless of the account count.
TOLERANCE = 5e-5


def breakeven_shock(
    slices: DataFrame, collateral: DataFrame, targets: Sequence[int] = TARGET_PERCENTS
) -> DataFrame:
    """Return the smallest ``price_fall`` at which the shortfall reaches each target percentage of an entity's mortgages."""
    mortgages = slices.where("orig_portfolio = 'IX' AND account_id IS NOT NULL")
    accounts = attach_market_value(
        summarize(mortgages, ["entity", "account_id"], ["amount"]), collateral
    )
    # Accounts already in shortfall have no headroom, so their band is null and sorts first.
    banded = derive_columns(
        accounts.where("amount > 0 AND cmv > 0"),
        band=f"floor(ln(1 - amount / cmv) / {literal(TOLERANCE)})",
    )
    band_totals = summarize(
        banded, ["entity", "band"], ["amount", "cmv"], accounts="count(*)"
    )
    cumulative_window = "OVER (PARTITION BY entity ORDER BY band NULLS FIRST)"
    cumulative_totals = derive_columns(
        band_totals,
        book="sum(amount) OVER (PARTITION BY entity)",
        short_now=f"sum(amount - cmv) {cumulative_window}",
        slope=f"sum(cmv) {cumulative_window}",
    )
    shock_exprs = {
        f"fall_{target}": f"greatest(min((book * {target} / 100 - short_now) / slope), 0)"
        for target in targets
    }
    entity_shocks = summarize(
        cumulative_totals, ["entity"], ["accounts", "amount"], **shock_exprs
    )
    return unpivot_groups(
        entity_shocks,
        ["entity"],
        (
            {
                "target_percent": str(target),
                "accounts": "accounts",
                "amount": "amount",
                "price_fall": f"fall_{target}",
            }
            for target in targets
        ),
    )
