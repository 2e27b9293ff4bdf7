"""Select among agency ratings and resolve the applicable rating for each exposure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.codes import FINANCIAL_PORTFOLIOS
from ballast.exposures.collateral import attach_issuing_bank, attach_lead_guarantor
from ballast.functions.expressions import derive_columns, first_match, is_in, recode
from ballast.operators.joins import DEFAULT_LOOKUP_STRATEGY, LookupStrategy
from ballast.operators.totals import summarize
from ballast.sources.master_scale import MasterScale

# Maps risk weight to the implied notch for an unrated bank or securities firm.
LONG_TERM_PROXIES = {20: 4, 50: 8, 100: 12}
SHORT_TERM_PROXIES = {20: 8, 50: 12}

# A long-term claim at this risk weight cannot be rated worse than the weight's proxy notch.
CAPPED_WEIGHT = 20


def select_rating(ratings: DataFrame, scale: MasterScale) -> DataFrame:
    """Select one ``notch`` per bond, and per issuer and currency group: the second-best distinct one, or the only one.

    A bond's expected rating, marked ``e``, is treated as final. Symbols not on the master scale are dropped.
    """
    with_notch = ratings.where(
        "kind IN ('BOND', 'ISSUER') AND subject_id IS NOT NULL"
    ).selectExpr(
        "kind",
        "subject_id",
        "IF(kind = 'BOND', NULL, currency_group) AS currency_group",
        scale.notch_of("agency", "IF(kind = 'BOND', replace(symbol, 'e', ''), symbol)")
        + " AS notch",
    )
    # The collected set is bounded by the size of the scale, regardless of how many ratings a subject has.
    grouped = summarize(
        with_notch,
        ["kind", "subject_id", "currency_group"],
        best_first="sort_array(collect_set(notch))",
    )
    return derive_columns(
        grouped.where("size(best_first) > 0"),
        notches="size(best_first)",
        notch="coalesce(get(best_first, 1), get(best_first, 0))",
    ).drop("best_first")


def collect_issuer_notches(
    selected_ratings: DataFrame, output_column: str
) -> DataFrame:
    """Return one row per issuer ``subject_id``, with its notches by currency group in the struct ``output_column``."""
    fields = ", ".join(
        f"max(IF(currency_group = '{group}', notch, NULL)) AS {group}"
        for group in ("LOC", "FGN")
    )
    return summarize(
        selected_ratings.where("kind = 'ISSUER'"),
        ["subject_id"],
        **{output_column: f"struct({fields})"},
    )


def resolve_rating(
    df: DataFrame,
    selected_ratings: DataFrame,
    backers: Sequence[str] = (),
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add the first non-null ``notch`` and its ``basis``, trying the account as a bond, the customer, then each backer.

    ``backers`` is in order of precedence. For each one, ``df`` must have the struct from ``collect_issuer_notches`` in
    ``_<backer>``. An issuer's local-currency rating applies when the currency is that of the exposure's country.
    """
    # Group by the join key only, so that Spark can eliminate the join when the caller selects no rating columns.
    bonds = summarize(
        selected_ratings.where("kind = 'BOND'"), ["subject_id"], _BOND="max(notch)"
    )
    joined = lookups.add(df, bonds, {"account_id": "subject_id"})
    joined = lookups.add(
        joined,
        collect_issuer_notches(selected_ratings, "_CUSTOMER"),
        {"customer_id": "subject_id"},
    )
    joined = derive_columns(
        joined, currency_group="IF(left(currency, 2) <=> country, 'LOC', 'FGN')"
    )
    issuer_columns = {f"_{basis}": basis for basis in ("CUSTOMER", *backers)}
    joined = derive_columns(
        joined,
        **{c: f"IF(currency_group = 'LOC', {c}.LOC, {c}.FGN)" for c in issuer_columns},
    )
    candidates = {"_BOND": "BOND"} | issuer_columns
    return derive_columns(
        joined,
        notch=f"coalesce({', '.join(candidates)})",
        basis=first_match(
            (f"{column} IS NOT NULL", basis) for column, basis in candidates.items()
        ),
    ).drop(*candidates)


def assign_ratings(
    df: DataFrame,
    collateral: DataFrame,
    ratings: DataFrame,
    side_lists: DataFrame,
    scale: MasterScale,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Assign a rating to each row, then align claims on banks and securities firms with their risk weight.

    ``proxy`` is ``CAP`` where the risk weight overrides a worse rating, and ``RW`` where it is the fallback for a
    missing one. Ratings are joined to the guarantor and issuing bank lookups first, so ``df`` is shuffled at most
    four times.
    """
    selected_ratings = select_rating(ratings, scale)
    with_banks = attach_issuing_bank(
        df, side_lists, collect_issuer_notches(selected_ratings, "_BANK"), lookups
    )
    with_guarantors = attach_lead_guarantor(
        with_banks,
        collateral,
        collect_issuer_notches(selected_ratings, "_GUARANTOR"),
        lookups,
    )
    rated = resolve_rating(
        lookups.split(with_guarantors),
        selected_ratings,
        backers=("GUARANTOR", "BANK"),
        lookups=lookups,
    )
    is_financial = is_in("portfolio", FINANCIAL_PORTFOLIOS)
    cap = LONG_TERM_PROXIES[CAPPED_WEIGHT]
    exceeds_cap = f"{is_financial} AND short_term IS NOT TRUE AND rw = {CAPPED_WEIGHT} AND notch > {cap}"
    is_unrated = f"{is_financial} AND notch IS NULL"
    implied_notch = f"IF(short_term, {recode('rw', SHORT_TERM_PROXIES)}, {recode('rw', LONG_TERM_PROXIES)})"
    with_proxies = derive_columns(
        rated,
        notch=f"CASE WHEN {exceeds_cap} THEN {cap} WHEN {is_unrated} THEN {implied_notch} ELSE notch END",
        proxy=first_match([(exceeds_cap, "CAP"), (is_unrated, "RW")]),
    )
    return derive_columns(with_proxies, symbol=scale.symbol_of("notch"))


def calibrate_proxies(rated: DataFrame) -> DataFrame:
    """Average the notches of rated claims on banks and securities firms by term and risk weight, for proxy review."""
    claims = derive_columns(
        rated.where(is_in("portfolio", FINANCIAL_PORTFOLIOS)),
        short_term="short_term IS TRUE",
    )
    mean_notches = summarize(
        claims,
        ["short_term", "rw"],
        rated="count(basis)",
        unrated="count(*) - count(basis)",
        mean_notch="avg(IF(basis IS NULL, NULL, notch))",
    )
    return derive_columns(mean_notches, proxy_notch="int(ceil(mean_notch))")
