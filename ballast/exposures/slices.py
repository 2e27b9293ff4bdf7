"""Join warehouse slices to the detail view on the slice key, and detect duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns
from ballast.functions.months import month_end_expr
from ballast.operators.joins import DEFAULT_LOOKUP_STRATEGY, LookupStrategy
from ballast.operators.ranking import find_duplicate_rows, min_by_key

SLICE_KEY = (
    "account_id",
    "entity",
    "source_app",
    "orig_portfolio",
    "portfolio",
    "collateral_id",
    "collateral_rec",
    "collateral_rank",
)
LEDGER_ATTRIBUTES = ("ledger_account", "cost_centre", "elimination_level")

# Days allowed after month end for the warehouse load; slices loaded after that are late-arriving.
LOAD_WINDOW_DAYS = 2


def attach_attributes(
    slices: DataFrame,
    details: DataFrame,
    key_aliases: Mapping[str, str] | None = None,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add the ledger attributes from each slice's first detail row, plus a ``matched`` flag.

    The join is null-safe on every key column. ``key_aliases`` maps key columns to their names in ``slices``.
    """
    attribute_exprs = {name: name for name in LEDGER_ATTRIBUTES}
    first_details = derive_columns(
        min_by_key(details, SLICE_KEY, "detail_id", **attribute_exprs), matched="true"
    )
    join_keys = {(key_aliases or {}).get(name, name): name for name in SLICE_KEY}
    return derive_columns(
        lookups.add(slices, first_details, join_keys, null_safe=join_keys),
        matched="matched IS NOT NULL",
    )


def duplicate_slices(exposures: DataFrame) -> DataFrame:
    """Return all slices with a duplicate key within their report month, numbered in load order."""
    key = [*SLICE_KEY, "report_month"]
    dated_df = derive_columns(
        exposures.where("as_of IS NOT NULL"), report_month=month_end_expr("as_of")
    )
    return find_duplicate_rows(dated_df.selectExpr("row_id", *key), key, "row_id")
