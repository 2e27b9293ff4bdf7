"""Identify and rate financial counterparties, and compute their losses under downgrade scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.codes import OBLIGOR, OFF_BALANCE_PORTFOLIOS
from ballast.exposures.ratings import resolve_rating, select_rating
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    literal,
    literal_table,
    is_in,
    recode,
)
from ballast.operators.joins import flag_listed
from ballast.operators.reshape import route, unpivot_groups
from ballast.operators.totals import conditional_sums, subtotals
from ballast.sources.inputs import side_list
from ballast.sources.master_scale import MasterScale

# Rules that classify a counterparty as financial, ordered from most to least reliable.
_CATEGORIES = (
    ("orig_portfolio IN ('IV', 'IV_Y')", 1),
    ("orig_portfolio = 'V'", 2),
    ("customer_subtype IN ('34', '35', '36')", 3),
    ("startswith(industry, '9')", 4),
    ("startswith(industry, '803') OR startswith(industry, '804')", 5),
)

# Fallback notch for unrated counterparties, keyed by risk weight.
UNRATED_NOTCHES = {20: 4, 50: 10, 100: 13, 150: 17}

DOWNGRADE_NOTCHES = 3
# The best notch below investment grade.
FLOOR_NOTCH = 11
LOSS_GIVEN_DEFAULT = 0.45
SCENARIOS = ("current", "shift", "floor")

# Unlike the capital return, this stress test applies no credit conversion factor to portfolio B9d.
CCF_PORTFOLIOS = tuple(code for code in OFF_BALANCE_PORTFOLIOS if code != "B9d")

_SECTION_FILTERS = {"GROUP": "true", "RATING": "true", "REVIEW": "under_review"}


def bank_counterparties(
    slices: DataFrame, ratings: DataFrame, side_lists: DataFrame, scale: MasterScale
) -> DataFrame:
    """Return the parent bank's slices that have a financial counterparty, with ``category`` and rating added.

    ``eliminated`` flags intra-group counterparties and ``placeholder`` flags null or dummy customer IDs.
    """
    categorised_df = derive_columns(
        slices.where("entity = 'PARENT'"), category=first_match(_CATEGORIES)
    )
    financial_df = categorised_df.where("category IS NOT NULL")
    rated_df = resolve_rating(financial_df, select_rating(ratings, scale))
    flagged_df = derive_columns(
        flag_listed(
            rated_df, side_list(side_lists, "GROUP"), "customer_id", "eliminated"
        ),
        placeholder="customer_id IS NULL OR customer_id = '*' OR startswith(customer_id, 'INT')",
        unrated="notch IS NULL",
        notch=f"coalesce(notch, {recode('rw', UNRATED_NOTCHES)})",
    )
    return derive_columns(flagged_df, symbol=scale.symbol_of("notch"))


def compute_downgrade_loss(
    counterparties: DataFrame,
    scale: MasterScale,
    shift_notches: int = DOWNGRADE_NOTCHES,
    floor_notch: int = FLOOR_NOTCH,
    lgd: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute the expected loss and risk-weighted amount of external counterparties under three scenarios.

    ``current`` keeps the rating, ``shift`` downgrades it by ``shift_notches``, and ``floor`` downgrades it to
    ``floor_notch`` unless it is already worse.
    """
    notch_exprs = {
        "current": "notch",
        "shift": scale.capped(f"notch + {shift_notches}"),
        "floor": f"greatest(notch, {floor_notch})",
    }
    scenarios_df = unpivot_groups(
        derive_columns(
            counterparties.where("NOT eliminated AND NOT placeholder"), obligor=OBLIGOR
        ),
        [
            "row_id",
            "account_id",
            "customer_id",
            "obligor",
            "unrated",
            "portfolio",
            "ccf",
            "amount",
            "rw",
            "rwa",
        ],
        ({"scenario": literal(name), "notch": notch_exprs[name]} for name in SCENARIOS),
    )
    exposure_expr = f"amount * IF({is_in('portfolio', CCF_PORTFOLIOS)}, ccf / 100, 1)"
    risk_weight_expr = f"IF(notch IS NULL, rw, {scale.value_of('rw_long', 'notch')})"
    return derive_columns(
        scenarios_df,
        el=f"{exposure_expr} * {scale.value_of('pd', 'notch')} * {literal(lgd)}",
        stressed_rwa=f"IF(scenario = 'current', rwa, {exposure_expr} * {risk_weight_expr} / 100)",
    )


def build_downgrade_report(losses: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Pivot the scenarios into columns and aggregate by obligor, by rated status, and by obligor under review.

    Every section has a total row, even if the section is empty.
    """
    pivoted_df = conditional_sums(
        flag_listed(
            losses, side_list(side_lists, "REVIEW"), "customer_id", "under_review"
        ),
        ["obligor", "unrated", "under_review"],
        {"amount": "amount", "rwa": "stressed_rwa", "el": "el"},
        {name: f"scenario = '{name}'" for name in SCENARIOS},
    )
    sections_df = derive_columns(
        route(pivoted_df, "section", _SECTION_FILTERS),
        label="IF(section = 'RATING', IF(unrated, 'UNRATED', 'RATED'), obligor)",
        amount="amount_current",
        has_rows="true",
    )
    empty_sections_df = literal_table(
        losses.sparkSession,
        [{"section": name} for name in _SECTION_FILTERS],
        "section string",
    )
    measures = [
        "amount",
        *(f"{measure}_{name}" for name in SCENARIOS for measure in ("rwa", "el")),
    ]
    report_df = subtotals(
        sections_df.unionByName(empty_sections_df, allowMissingColumns=True),
        ["section"],
        {False: ["label"], True: []},
        measures,
        label="is_total",
        only={False: "has_rows"},
    )
    return derive_columns(
        report_df, **{name: f"coalesce({name}, 0)" for name in measures}
    )
