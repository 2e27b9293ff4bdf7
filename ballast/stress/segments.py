"""Classify exposures into the segments that determine their treatment in each stress programme."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.exposures.fact import FACT_KEY
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    map_values,
    to_named_columns,
    is_in,
    sum_non_null,
)
from ballast.operators.joins import LookupStrategy, lookup
from ballast.operators.ranking import min_by_key
from ballast.operators.totals import summarize
from ballast.sources.buckets import BucketedTable, enrich

# Asset classes by segment for the standard programmes.
STANDARD_SEGMENTS = {
    "SOVEREIGN": ("SOVEREIGN", "PUBLIC", "DEVBANK"),
    "PASTDUE": ("PASTDUE", "OTHER"),
    "BANK": ("BANK", "SECURITIES"),
    "LOANS": ("CORPORATE", "FUNDS", "RETAIL", "SUNDRY"),
    "CASH": ("CASH",),
    "MORTGAGE": ("MORTGAGE",),
    "DERIVATIVE": ("DERIVATIVE",),
}

# Loan attributes included in the marts, mapped to their source columns in the loan fact.
LOAN_ATTRIBUTES = {
    **{
        name: name
        for name in "loan_id loan_class bucket days_past_due dsr allowance unit_group exclusion".split()
    },
    "loan_product": "product",
    "loan_deleted": "deleted",
    "taxi": "taxi",
    "unsecured": "unsecured",
}

# Exposure and loan columns selected for the side books, in addition to the row key.
_SIDE_BOOK_COLUMNS = (
    "account_id portfolio asset_class unit consolidated amount ccf rw rwa".split()
)
_SIDE_BOOK_LOAN_COLUMNS = "account_id loan_id product days_past_due bucket allowance unit_group exclusion".split()

CONCENTRATION_LISTS = ("MAINLAND", "INDUSTRY")
# Industry codes for property development and property investment.
PROPERTY_CODES = ("B1a", "B1b", "B1c", "B1d", "B2a", "B2b", "B2c", "B2d")
# Deduplication order for accounts listed more than once: by source (nulls last), then by entry id.
_ENTRY_ORDER = "struct(source IS NULL, source, entry_id)"

_REVERSE_SEGMENTS = (
    ("orig_portfolio = 'IX' AND entity IS DISTINCT FROM 'MAINLAND'", "MORTGAGE"),
    ("property", "PROPERTY"),
    (is_in("asset_class", STANDARD_SEGMENTS["BANK"]), "BANK"),
    (is_in("asset_class", STANDARD_SEGMENTS["DERIVATIVE"]), "DERIVATIVE"),
    ("mainland_code IS NOT NULL AND NOT debt_security", "MAINLAND"),
    (is_in("asset_class", STANDARD_SEGMENTS["PASTDUE"]), "PASTDUE"),
)


def segment_standard(exposures: DataFrame) -> DataFrame:
    """Add ``segment`` based on asset class. Rows with a null or unmapped class get ``EXCEPTION``."""
    return derive_columns(
        exposures,
        segment=map_values("asset_class", STANDARD_SEGMENTS, otherwise="'EXCEPTION'"),
    )


def join_loan_attributes(
    exposures: DataFrame | BucketedTable,
    loan_fact: DataFrame,
    also: DataFrame | None = None,
) -> DataFrame:
    """Join loan attributes by account, including deleted loans, and flag the ``taxi`` and ``unsecured`` books.

    ``also`` is an optional table with one row per account, joined without another shuffle of ``exposures``.
    Exposures that are bucketed by account are not shuffled at all.
    """
    accounts = loan_fact.select("account_id", *to_named_columns(**LOAN_ATTRIBUTES))
    if also is not None:
        accounts = accounts.join(also, "account_id", "full")
    return derive_columns(
        enrich(exposures, accounts, "account_id"),
        taxi=holds("taxi"),
        unsecured=holds("unsecured"),
    )


def get_row_key_columns(df: DataFrame) -> list[str]:
    """Return the fact key columns present in ``df``. Warehouse slices only have ``row_id``."""
    return [name for name in FACT_KEY if name in df.columns]


def build_side_book(
    exposures: DataFrame, loans: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner-join exposures to a subset of the loan fact, flagging consolidated, non-excluded rows as ``eligible``."""
    attributes = loans.selectExpr(
        *_SIDE_BOOK_LOAN_COLUMNS, "deleted AS loan_deleted", *extra_cols
    )
    book = lookup(
        exposures.selectExpr(*get_row_key_columns(exposures), *_SIDE_BOOK_COLUMNS),
        attributes,
        "account_id",
        how="inner",
    )
    return derive_columns(book, eligible="consolidated AND exclusion IS NULL")


def _filter_concentration_entries(side_lists: DataFrame) -> DataFrame:
    return side_lists.where(
        f"{is_in('list_name', CONCENTRATION_LISTS)} AND account_id IS NOT NULL"
    )


def tag_concentrations(
    exposures: DataFrame | BucketedTable,
    side_lists: DataFrame,
    also: DataFrame | None = None,
    lookups: LookupStrategy | None = None,
) -> DataFrame:
    """Add the account's ``mainland_code`` and ``industry_code``, and a ``property`` flag for property industries.

    ``also`` is an optional table with one row per account, joined without another shuffle of ``exposures``. The join
    uses the ``lookups`` strategy if given, and otherwise the bucketing of ``exposures`` where available.
    """
    code_exprs = {
        f"{name.lower()}_code": f"min_by(code, IF(list_name = '{name}', {_ENTRY_ORDER}, NULL))"
        for name in CONCENTRATION_LISTS
    }
    accounts = summarize(
        _filter_concentration_entries(side_lists), ["account_id"], **code_exprs
    )
    if also is not None:
        accounts = accounts.join(also, "account_id", "full")
    tagged_df = (lookups.add if lookups else enrich)(exposures, accounts, "account_id")
    return derive_columns(
        tagged_df, property=holds(is_in("industry_code", PROPERTY_CODES))
    )


def segment_reverse(tagged_df: DataFrame) -> DataFrame:
    """Add ``segment`` for the reverse stress programmes, where concentrations can override asset classes."""
    return derive_columns(
        tagged_df, segment=first_match(_REVERSE_SEGMENTS, otherwise="'OTHER'")
    )


def match_concentrations(exposures: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Deduplicate entries by list and account, add their ``total``, and flag accounts with exposures as ``matched``."""
    value_cols = {
        name: name for name in ("source", "code", "on_balance", "off_balance")
    }
    entries = min_by_key(
        _filter_concentration_entries(side_lists),
        ["list_name", "account_id"],
        _ENTRY_ORDER,
        **value_cols,
    )
    accounts = derive_columns(exposures.select("account_id").distinct(), matched="true")
    return derive_columns(
        entries.join(accounts, "account_id", "left"),
        total=sum_non_null("on_balance", "off_balance"),
        matched="matched IS NOT NULL",
    )


def concentration_controls(matches: DataFrame) -> DataFrame:
    """Count matched and unmatched accounts per list, and sum the listed amounts of the unmatched accounts."""
    unmatched_sums = {
        f"missing_{name}": f"sum(IF(matched, NULL, {name}))"
        for name in ("on_balance", "off_balance", "total")
    }
    return summarize(
        matches,
        ["list_name"],
        matched_accounts="count_if(matched)",
        missing_accounts="count_if(NOT matched)",
        **unmatched_sums,
    )
