"""Fact table for the credit-spread risk disclosure: pre-mitigation exposure by maturity, sector and credit quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ballast.codes import (
    FINANCIAL_PORTFOLIOS,
    IN_PART_B,
    OFF_BALANCE_PORTFOLIOS,
    SOVEREIGN_PORTFOLIOS,
)
from ballast.execution import apply_with_narrow_projection, split_codegen_stage
from ballast.exposures.fact import FACT_KEY
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    literal,
    map_values,
    is_in,
)
from ballast.operators.joins import (
    DEFAULT_LOOKUP_STRATEGY,
    LookupStrategy,
    NarrowLookupStrategy,
)
from ballast.operators.ranking import first_row_per_key, min_by_key

INVESTMENT_GRADE = ("AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-")
CENTRAL_BANK_SUBTYPES = ("31", "32", "33")

# The facility usage codes of each disclosure sector.
SECTOR_USAGE_CODES = {
    "INDUSTRIAL": (
        "1010",
        "1020",
        "1040",
        "1050",
        "1060",
        "1070",
        "1100",
        "1110",
        "5000",
        "5100",
    ),
    "CONSUMER": ("1030", "1080", "1090", "4030"),
    "TECHNOLOGY": ("4010", "4011", "4012"),
    "UTILITIES": (
        "3000",
        "3010",
        "3011",
        "3012",
        "3020",
        "3030",
        "4000",
        "4020",
        "5500",
        "8552",
    ),
}

# Excludes the sentinel values that source systems use for a missing facility or date.
_HAS_VALID_FACILITY_MATURITY = """
    facility_id <> '##########' AND year(facility_maturity) > 1960 AND year(facility_maturity) <> 9999
"""

# Residual maturity assigned to items treated as perpetual.
PERPETUAL_YEARS = 20


def compute_pre_mitigation_exposure(fact_df: DataFrame) -> DataFrame:
    """Return consolidated rows with their ``side``, ``origin`` and ``exposure`` before credit-risk mitigation.

    The warehouse repeats that exposure on every slice of an account, so slices are deduplicated to the first one.
    Mortgage slices and manual rows hold their own share of the exposure and are all retained.
    """
    is_off_balance = is_in("portfolio", OFF_BALANCE_PORTFOLIOS)
    classified_df = derive_columns(
        fact_df.where("consolidated"),
        side=first_match(
            [(f"NOT {IN_PART_B}", "ON"), (is_off_balance, "OFF")],
            otherwise="'DERIVATIVE'",
        ),
        origin=first_match(
            [("source <> 'SYSTEM'", "MANUAL"), ("orig_portfolio = 'IX'", "MORTGAGE")],
            "'SYSTEM'",
        ),
    )
    # Adding row_id to the deduplication key ensures mortgage and manual rows are never dropped.
    exempt_row_id = "IF(origin = 'SYSTEM', NULL, row_id)"
    deduplicated_df = first_row_per_key(
        classified_df,
        ["account_id", "orig_portfolio", "side", exempt_row_id, "source", "slot"],
        "row_id",
    )
    exposure = "CASE side WHEN 'ON' THEN orig_amount WHEN 'OFF' THEN orig_amount * ccf / 100 END"
    return derive_columns(deduplicated_df, exposure=exposure)


def resolve_maturity(
    df: DataFrame,
    details_df: DataFrame,
    loans_df: DataFrame,
    lookups: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Set ``maturity`` to the latest of the account, facility, branch deal and card maturities.

    ``maturity_source`` records which one was used, with ties broken in that order. An existing ``maturity`` column is
    treated as the branch deal maturity.
    """
    accounts_df = min_by_key(
        details_df,
        ["account_id", "orig_portfolio"],
        "detail_id",
        account_maturity="maturity",
    )
    facilities_df = min_by_key(
        details_df.where(_HAS_VALID_FACILITY_MATURITY),
        ["facility_id"],
        "detail_id",
        facility_maturity="facility_maturity",
    )
    cards_df = min_by_key(
        loans_df.where("book = 'RETAIL' AND maturity IS NOT NULL"),
        ["account_no"],
        "loan_id",
        card_maturity="maturity",
    )
    joined_df = (
        derive_columns(
            df, branch_maturity="maturity" if "maturity" in df.columns else "date(NULL)"
        )
        .transform(lookups.add, accounts_df, ["account_id", "orig_portfolio"])
        .transform(lookups.add, facilities_df, "facility_id")
        .transform(lookups.add, cards_df, {"deal_ref": "account_no"})
    )
    source_by_column = {
        f"{source.lower()}_maturity": source
        for source in ("ACCOUNT", "FACILITY", "BRANCH", "CARD")
    }
    maturity_df = derive_columns(
        joined_df, maturity=f"greatest({', '.join(source_by_column)})"
    )
    return derive_columns(
        maturity_df,
        maturity_source=first_match(
            (f"{column} = maturity", source)
            for column, source in source_by_column.items()
        ),
    )


def assign_sector_and_quality(rated_df: DataFrame) -> DataFrame:
    """Add the disclosure ``sector`` and credit ``quality``: investment grade (IG) or high yield/not rated (HY_NR)."""
    counterparty_rules = (
        (is_in("customer_subtype", CENTRAL_BANK_SUBTYPES), "FINANCIAL"),
        (is_in("orig_portfolio", FINANCIAL_PORTFOLIOS), "FINANCIAL"),
        (is_in("orig_portfolio", SOVEREIGN_PORTFOLIOS), "SOVEREIGN"),
    )
    return derive_columns(
        rated_df,
        sector=first_match(
            counterparty_rules,
            map_values("usage_code", SECTOR_USAGE_CODES, otherwise="'OTHER'"),
        ),
        quality=f"IF({is_in('symbol', INVESTMENT_GRADE)}, 'IG', 'HY_NR')",
    )


def compute_residual_maturity(df: DataFrame, as_of_date: date) -> DataFrame:
    """Add the residual maturity in ``years`` and the ``rule`` applied. Expired and undated items use fallback rules."""
    rules = (
        ("startswith(source_app, 'NOSTRO') OR facility_type = 'NOSTRO'", "NOSTRO"),
        (f"maturity >= {literal(as_of_date)}", "UNEXPIRED"),
        ("year(maturity) <> 1900 AND exposure > 0 AND exposure <= 50", "REMNANT"),
        ("maturity IS NULL AND exposure > 0 AND exposure <= 500", "OVERDRAFT"),
        ("maturity IS NULL AND orig_portfolio = 'X19d'", "FIXED_ASSET"),
    )
    years = f"""CASE
        WHEN rule = 'UNEXPIRED' THEN datediff(maturity, {literal(as_of_date)}) / 365
        WHEN rule IN ('REMNANT', 'FIXED_ASSET') THEN {PERPETUAL_YEARS}
        ELSE 0
    END"""
    return derive_columns(
        derive_columns(df, rule=first_match(rules, otherwise="'ON_DEMAND'")),
        years=years,
    )


def spread_risk_fact(
    fact_df: DataFrame, details_df: DataFrame, loans_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Build the pre-mitigation exposure fact with maturity, sector and credit quality.

    Deduplication and the maturity lookups each run on a narrow projection. The remaining columns are shuffled once on
    the fact key, or not at all if the fact is already partitioned by it.
    """
    lookups = NarrowLookupStrategy(fact_df, FACT_KEY)

    def deduplicate_and_resolve_maturity(df: DataFrame) -> DataFrame:
        return resolve_maturity(
            compute_pre_mitigation_exposure(df), details_df, loans_df, lookups
        )

    input_columns = (
        "consolidated account_id orig_portfolio portfolio orig_amount ccf".split()
    )
    maturity_df = apply_with_narrow_projection(
        fact_df.where("consolidated"),
        deduplicate_and_resolve_maturity,
        FACT_KEY,
        input_columns,
        updates=["maturity"],
    )
    return compute_residual_maturity(
        assign_sector_and_quality(split_codegen_stage(maturity_df)), as_of_date
    )
