"""Catalogue of batch jobs with their entry points, output tables and upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from ballast.batch import Batch, raw_table
from ballast.counterparties import jobs as counterparties
from ballast.disclosure import jobs as disclosure
from ballast.exposures import jobs as exposures
from ballast.exposures.intake import get_intake_table_names, take_in_sheets
from ballast.loans import jobs as loans
from ballast.monitoring import census
from ballast.sources.store import exported
from ballast.stress import jobs as stress
from ballast.stress.programmes import BRANCH, ICAAP, RP, RST, ST, Programme

SNAPSHOT = "input_snapshot"


@dataclass(frozen=True)
class Job:
    """A unit of work for one month. The first of its ``outputs`` is the primary output.

    ``watches`` lists optional external tables that no job writes but that make this job stale when they change.
    """

    run: Callable[[Batch], object]
    outputs: tuple[str, ...]
    needs: tuple[str, ...] = ()
    watches: tuple[str, ...] = ()


def _job(run: Callable[[Batch], object], *outputs: str, after: str = SNAPSHOT) -> Job:
    return Job(run, outputs, tuple(after.split()))


def _with_exported_tables(*tables: str) -> tuple[str, ...]:
    return (*tables, *map(exported, tables))


def _programme_jobs(name: str, programme: Programme) -> dict[str, Job]:
    """Return the mart and reporting jobs for a stress programme."""
    tables = stress.ProgrammeTables.of(programme)
    return {
        f"{name}_mart": _job(
            partial(stress.build_stress_mart, programme=programme),
            tables.mart,
            tables.missing_parameters,
            *([] if programme.reverse else [tables.unstressed]),
            after="tagged_fact" if programme.reverse else "exposure_fact loan_fact",
        ),
        f"{name}_reports": _job(
            partial(stress.report_programme, programme=programme),
            *_with_exported_tables(
                tables.summary,
                tables.cross_summary,
                tables.headline_totals,
                tables.npl_rwa_grid,
            ),
            after=f"{name}_mart",
        ),
    }


_EXPOSURE_JOBS = {
    SNAPSHOT: Job(
        exposures.snapshot_inputs,
        (
            exposures.RAW_EXPOSURES,
            *map(raw_table, exposures.UNDATED_INPUTS),
            exposures.UNUSABLE_SHEETS,
        ),
    ),
    "sheet_intake": _job(take_in_sheets, *get_intake_table_names()),
    "branch_sheets": _job(
        exposures.import_branch_sheets, *exposures.BRANCH_TABLES.values()
    ),
    "duplicate_slices": _job(
        exposures.list_duplicate_slices, exposures.DUPLICATE_SLICES
    ),
    "exposure_fact": _job(exposures.build_exposure_fact, exposures.EXPOSURE_FACT),
    "on_balance_report": _job(
        exposures.report_on_balance, exposures.ON_BALANCE_REPORT, after="exposure_fact"
    ),
    "off_balance_report": _job(
        exposures.report_off_balance,
        exposures.OFF_BALANCE_REPORT,
        after="exposure_fact",
    ),
    "derivative_report": _job(
        exposures.report_derivatives, exposures.DERIVATIVE_REPORT, after="exposure_fact"
    ),
    "adjustment_bridge": _job(
        exposures.report_adjustment_bridge,
        exposures.ADJUSTMENT_BRIDGE,
        after="exposure_fact",
    ),
    "exposure_listing": _job(
        exposures.export_listing, exported(exposures.LISTING), after="exposure_fact"
    ),
    "adjusted_history": _job(
        exposures.build_adjusted_history, exposures.ADJUSTED_HISTORY
    ),
    "adjustment_rule_usage": _job(
        exposures.report_rule_usage,
        *_with_exported_tables(exposures.RULE_USAGE),
        after="adjusted_history",
    ),
    "rule_hook_effects": _job(
        exposures.report_hook_effects, *_with_exported_tables(exposures.HOOK_EFFECTS)
    ),
    "census": _job(
        census.report_census,
        *_with_exported_tables(census.CENSUS),
        census.CENSUS_BITMAPS,
    ),
}

_LOAN_JOBS = {
    "loan_fact": Job(
        loans.build_loan_fact,
        (loans.LOAN_FACT,),
        (SNAPSHOT,),
        watches=(loans.DSR_CORRECTIONS,),
    ),
    "npl_ratios": _job(loans.build_npl_ratios, loans.NPL_RATIOS, after="loan_fact"),
    "npl_collateral_report": _job(
        loans.report_npl_collateral,
        *_with_exported_tables(loans.NPL_COLLATERAL_REPORT),
        after="loan_fact",
    ),
    "loan_book_reconciliation": _job(
        loans.reconcile_books,
        loans.RECONCILIATION,
        loans.BREAKS,
        after="exposure_fact loan_fact",
    ),
    "renumbered_accounts": _job(
        loans.renumber_accounts,
        loans.RENUMBERED_LOANS,
        loans.RENUMBERED_ENTRIES,
        loans.CYCLIC_REMAPS,
    ),
}

_STRESS_JOBS = {
    **_programme_jobs("stress_test", ST),
    **_programme_jobs("capital_assessment", ICAAP),
    **_programme_jobs("branch_stress", BRANCH),
    "unsecured_book_mart": _job(
        stress.build_unsecured_mart,
        stress.UNSECURED_MART,
        after="exposure_fact loan_fact",
    ),
    "unsecured_book_summary": _job(
        stress.report_unsecured_book,
        *_with_exported_tables(stress.UNSECURED_SUMMARY),
        after="unsecured_book_mart",
    ),
    "taxi_book_mart": _job(
        stress.build_taxi_mart, stress.TAXI_MART, after="exposure_fact loan_fact"
    ),
    "taxi_book_summary": _job(
        stress.report_taxi_book,
        *_with_exported_tables(stress.TAXI_SUMMARY),
        after="taxi_book_mart",
    ),
    "allowance_shortfall": _job(
        stress.report_allowance_shortfall,
        *_with_exported_tables(stress.ALLOWANCE_SHORTFALL),
        after="stress_test_mart unsecured_book_mart",
    ),
    "tagged_fact": _job(
        stress.build_tagged_fact, stress.TAGGED_FACT, after="exposure_fact"
    ),
    "tagged_fact_review": _job(
        stress.review_tagged_fact,
        stress.MISSING_ACCOUNTS,
        stress.CONCENTRATION_CONTROLS,
        exported(stress.TAGGED_FACT),
        after="tagged_fact",
    ),
    **_programme_jobs("reverse_stress", RST),
    **_programme_jobs("rp_stress", RP),
    "securities_stress_extract": _job(
        stress.export_securities,
        *_with_exported_tables(stress.SECURITIES_EXTRACT),
        after="tagged_fact",
    ),
    "bank_downgrade_report": _job(
        counterparties.report_bank_downgrades,
        *_with_exported_tables(counterparties.DOWNGRADE_REPORT),
        counterparties.COUNTERPARTY_BASE,
        counterparties.DOWNGRADE_MART,
    ),
}

_DISCLOSURE_JOBS = {
    "cva_disclosure": _job(
        disclosure.build_cva_disclosure,
        disclosure.CVA_DISCLOSURE,
        disclosure.CVA_ACCOUNTS,
    ),
    "cva_reconciliation": _job(
        disclosure.reconcile_cva, disclosure.CVA_RECONCILIATION, after="cva_disclosure"
    ),
    # Depends on loan_fact, which snapshots the loans used to derive card maturities.
    "spread_risk_fact": _job(
        disclosure.build_spread_risk_fact,
        disclosure.SPREAD_RISK_FACT,
        after="exposure_fact loan_fact",
    ),
    "spread_risk_by_sector": _job(
        disclosure.report_by_sector,
        *_with_exported_tables(disclosure.SECTOR_REPORT),
        after="spread_risk_fact",
    ),
    "spread_risk_by_weight_and_currency": _job(
        disclosure.report_by_weight_and_currency,
        *_with_exported_tables(
            disclosure.WEIGHT_AND_CURRENCY_REPORT, disclosure.NONCREDIT_ASSETS
        ),
        after="spread_risk_fact",
    ),
    "long_maturity_extract": _job(
        disclosure.export_long_maturities,
        *_with_exported_tables(disclosure.LONG_MATURITIES),
        after="spread_risk_fact",
    ),
    "debt_securities_extract": _job(
        disclosure.export_debt_securities,
        *_with_exported_tables(disclosure.DEBT_SECURITIES),
        disclosure.DEBT_SECURITY_TOTALS,
        after="spread_risk_fact",
    ),
    "debt_securities_gaps": _job(
        disclosure.list_missed_debt_securities,
        disclosure.MISSED_DEBT_SECURITIES,
        after="spread_risk_fact",
    ),
}

JOBS = _EXPOSURE_JOBS | _LOAN_JOBS | _STRESS_JOBS | _DISCLOSURE_JOBS

# Jobs required at every month end. All other jobs run on demand.
MONTH_END_JOBS = (
    "exposure_fact",
    "loan_fact",
    "npl_ratios",
    "stress_test_mart",
    "bank_downgrade_report",
    "cva_disclosure",
    "spread_risk_fact",
)
