"""Stress unsecured personal loans: apply an interest rate shock, migrate delinquency buckets and compute allowances."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from ballast.codes import CCF_MULTIPLIER
from ballast.functions.draws import uniform_draw
from ballast.functions.expressions import (
    bucket_ranges,
    derive_columns,
    first_match,
    literal,
    recode,
)
from ballast.operators.ranking import rank_in_group
from ballast.operators.reshape import unpivot_groups
from ballast.stress.methods import UNCOVERED_NPL_WEIGHT
from ballast.stress.parameters import BASE, SCENARIOS, ParameterCell
from ballast.stress.segments import get_row_key_columns, build_side_book

# Debt-service ratio (DSR) multiplier for an interest rate rise, fallbacks for missing ratios, and band boundaries.
DSR_SHOCK = 1.3703
ASSUMED_CREDIT_LINE_DSR = 60
ASSUMED_DSR = 70
DSR_BANDS = (30, 50, 70)

Quotas = Mapping[tuple[int, str], Mapping[str, float]]

# (DSR band, current bucket) -> {target bucket: cumulative percentage of loans}.
MIGRATION_QUOTAS: Quotas = {
    (1, "M0"): {"M0": 97.1, "M1": 99.6, "M3": 99.8, "M4": 100},
    (1, "M1"): {"M1": 90.9, "M2": 100},
    (2, "M0"): {"M0": 95.6, "M1": 99.3, "M2": 99.5, "M3": 99.9, "M5": 100},
    (2, "M1"): {"M1": 96.8, "M2": 100},
    (2, "M2"): {"M2": 80, "M3": 100},
    (3, "M0"): {"M0": 98, "M1": 99.5, "M2": 99.8, "M3": 99.9, "M4": 100},
    (3, "M1"): {"M1": 92.7, "M2": 97.6, "M3": 100},
    (4, "M0"): {"M0": 99.2, "M1": 99.8, "M6": 100},
}
MIGRATION_SEED = 12353546

# The book has only a few strata, so each is ranked in this many ranges of the random draw to avoid skew.
SAMPLING_CHUNKS = 4096

# All stress scenarios use each bucket's severe default rate. Buckets beyond M3 have a 100% default rate.
_DEFAULT_RATES = {
    "M0": ("UNSECURED", "NPL_00DPD", "severe"),
    "M1": ("UNSECURED", "NPL_30DPD", "severe"),
    "M2": ("UNSECURED", "NPL_60DPD", "severe"),
    "M3": ("UNSECURED", "NPL_90DPD", "severe"),
}
_GROWTH = {scenario: ("ALL", "LOAN_GROWTH", scenario) for scenario in SCENARIOS}
RATE_CELLS = (*_DEFAULT_RATES.values(), *_GROWTH.values())

UNSECURED_MEASURES = ("crm", "crm_npl", "ca", "ead", "stressed_rwa", "rwa_npl")


def build_unsecured_book(exposures: DataFrame, loan_fact: DataFrame) -> DataFrame:
    """Return unsecured personal loan exposures joined with their loan attributes and ``dsr``."""
    return build_side_book(exposures, loan_fact.where("unsecured"), "dsr")


def stress_debt_service(book: DataFrame, shock: float = DSR_SHOCK) -> DataFrame:
    """Add ``stressed_dsr``, its ``band``, and an ``assumed`` flag for rows whose ratio was imputed."""
    dsr_expr = f"coalesce(dsr, IF(product = 'CREDIT_LINE', {ASSUMED_CREDIT_LINE_DSR}, {ASSUMED_DSR}))"
    shocked_df = derive_columns(
        book, assumed="dsr IS NULL", stressed_dsr=f"{dsr_expr} * {literal(shock)}"
    )
    return derive_columns(
        shocked_df,
        band=bucket_ranges(
            "stressed_dsr", DSR_BANDS, range(1, len(DSR_BANDS) + 2), inclusive=True
        ),
    )


def _quota_bucket_expr(targets: Mapping[str, float]) -> str:
    """Build SQL for the first bucket whose cumulative quota covers the row's rank, using exact integer arithmetic."""
    cumulative_shares = {
        target: Fraction(str(bound)) / 100 for target, bound in targets.items()
    }
    return first_match(
        (f"position * {share.denominator} <= group_size * {share.numerator}", target)
        for target, share in cumulative_shares.items()
    )


def migrate_delinquency(
    banded_df: DataFrame, quotas: Quotas = MIGRATION_QUOTAS, seed: int = MIGRATION_SEED
) -> DataFrame:
    """Add ``new_bucket`` by ranking eligible rows randomly within each band and bucket, then assigning by quota.

    The last row of a stratum ranks at 100%, so it always gets the worst bucket, even in a single-row stratum.
    """
    strata = {
        f"band = {band} AND bucket = {literal(bucket)}": targets
        for (band, bucket), targets in quotas.items()
    }
    can_migrate = f"eligible AND ({' OR '.join(strata)})"
    key_cols = get_row_key_columns(banded_df)
    candidates_df = derive_columns(
        banded_df.where(can_migrate), _draw=uniform_draw(seed, *key_cols)
    )
    ranked_df = rank_in_group(
        candidates_df,
        ["band", "bucket"],
        ", ".join(["_draw", *key_cols]),
        f"int(_draw * {SAMPLING_CHUNKS})",
    )
    when_clauses = " ".join(
        f"WHEN {stratum} THEN {_quota_bucket_expr(targets)}"
        for stratum, targets in strata.items()
    )
    migrated_df = derive_columns(ranked_df, new_bucket=f"CASE {when_clauses} END").drop(
        "_draw", "position", "group_size"
    )
    return migrated_df.unionByName(
        derive_columns(
            banded_df.where(f"({can_migrate}) IS NOT TRUE"), new_bucket="bucket"
        )
    )


def stress_unsecured(
    book: DataFrame,
    rates: Mapping[ParameterCell, float | None],
    bucket_col: str = "bucket",
) -> DataFrame:
    """Return one row per slice and scenario, writing off defaults in full through ``ca``, the collective allowance.

    ``rates`` holds the values of ``RATE_CELLS``, and ``bucket_col`` determines each row's default rate. Base scenario
    rows and loans that are already past due keep their actual values. ``ca_unmigrated`` is the allowance at the
    default rate of the row's pre-migration bucket.
    """
    default_rates = {name: rates[cell] for name, cell in _DEFAULT_RATES.items()}
    with_rates_df = derive_columns(
        book,
        _rate=recode(bucket_col, default_rates, otherwise="1D"),
        _conversion=CCF_MULTIPLIER,
    )
    scenarios = (
        {
            "scenario": literal(scenario),
            "_grown": f"amount * (1 + {literal(rates[cell])})",
        }
        for scenario, cell in _GROWTH.items()
    )
    use_actuals = f"scenario = '{BASE}' OR portfolio = 'XI'"
    scenario_df = derive_columns(
        unpivot_groups(with_rates_df, ["*"], scenarios),
        crm=f"IF({use_actuals}, amount, _grown * (1 - _rate))",
        crm_npl=f"IF({use_actuals}, NULL, _grown * _rate)",
    )
    return derive_columns(
        derive_columns(scenario_df, ca="crm_npl * _conversion"),
        ead=f"IF({use_actuals}, amount, crm + crm_npl - ca) * _conversion",
        stressed_rwa=f"IF({use_actuals}, rwa, crm * _conversion * rw / 100)",
        rwa_npl=f"(crm_npl - ca) * {UNCOVERED_NPL_WEIGHT} * _conversion",
        ca_unmigrated=f"IF({use_actuals}, NULL, _grown * {recode('bucket', default_rates, otherwise='1D')} * _conversion)",
    ).drop("_rate", "_conversion", "_grown")
