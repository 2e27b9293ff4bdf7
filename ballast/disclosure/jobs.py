"""Jobs that build the disclosures and their review extracts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.batch import Batch
from ballast.disclosure import cva, securities, spread_risk, tables
from ballast.execution import run_concurrently, materialize
from ballast.exposures.fact import FACT_KEY
from ballast.exposures.jobs import EXPOSURE_FACT, build_exposure_fact, exposure_fact
from ballast.operators.joins import NarrowLookupStrategy
from ballast.sources.csv_files import sort_report_within_partitions
from ballast.sources.store import COMPRESSION

log = logging.getLogger(__name__)

CVA_ACCOUNTS = "fact/cva_accounts"
CVA_DISCLOSURE = "mart/cva_disclosure"
CVA_RECONCILIATION = "report/cva_reconciliation"
SPREAD_RISK_FACT = "fact/spread_risk"
SECTOR_REPORT = "report/spread_risk_by_sector"
WEIGHT_AND_CURRENCY_REPORT = "report/spread_risk_by_weight_and_currency"
NONCREDIT_ASSETS = "report/noncredit_assets"
LONG_MATURITIES = "report/long_maturities"
DEBT_SECURITIES = "report/debt_securities"
DEBT_SECURITY_TOTALS = "report/debt_security_totals"
MISSED_DEBT_SECURITIES = "exception/debt_securities"


def _build_cva_accounts(batch: Batch) -> DataFrame:
    return cva.cva_accounts(batch["exposure_details"], batch["side_lists"])


def build_cva_disclosure(batch: Batch) -> DataFrame:
    """Write the derivative accounts and the CVA disclosure aggregated from them."""
    return batch.write(
        CVA_DISCLOSURE,
        cva.cva_disclosure(batch.write(CVA_ACCOUNTS, _build_cva_accounts(batch))),
    )


def reconcile_cva(batch: Batch) -> DataFrame:
    """Write the reconciliation against the finance total. A mismatch logs a warning but does not fail the job."""
    accounts_df = batch.stored_or(CVA_ACCOUNTS, _build_cva_accounts)
    reconciliation_df = cva.cva_reconciliation(
        accounts_df, batch["exposure_details"], batch["side_lists"]
    )
    stored_df = batch.write(CVA_RECONCILIATION, reconciliation_df)
    totals = stored_df.first()
    if totals.difference != 0:
        log.warning(
            "CVA exposure for %s: computed %s, reported %s",
            batch.month,
            totals.computed,
            totals.reported,
        )
    return stored_df


def _derive_fact(batch: Batch, fact: DataFrame) -> DataFrame:
    partitioned_df = batch.store.by_row_key(EXPOSURE_FACT, batch.month) or fact
    return spread_risk.spread_risk_fact(
        partitioned_df, batch["exposure_details"], batch["loans"], batch.month
    )


def build_spread_risk_fact(batch: Batch) -> DataFrame:
    """Build and write the month's disclosure fact from the exposure fact, which is written first if missing."""
    return batch.write(
        SPREAD_RISK_FACT,
        _derive_fact(batch, batch.stored_or(EXPOSURE_FACT, build_exposure_fact)),
    )


def spread_risk_fact(batch: Batch) -> DataFrame:
    """Read the month's disclosure fact for reporting, or derive it from the exposure fact if it is not stored."""
    return batch.stored_or(
        SPREAD_RISK_FACT, lambda _: _derive_fact(batch, exposure_fact(batch))
    )


def _publish_table(batch: Batch, name: str, table: DataFrame) -> DataFrame:
    stored_df = batch.write(name, table)
    batch.export(
        name, sort_report_within_partitions(tables.pivot_maturity_bands(stored_df))
    )
    return stored_df


def report_by_sector(batch: Batch) -> DataFrame:
    """Write and export the disclosure tables by credit quality and sector."""
    cells_df = tables.aggregate_sheet_cells(
        spread_risk_fact(batch), batch["side_lists"], ["quality", "sector"]
    )
    return _publish_table(batch, SECTOR_REPORT, tables.summarize_by_sector(cells_df))


def report_by_weight_and_currency(batch: Batch) -> tuple[DataFrame, DataFrame]:
    """Write and export the disclosure tables by risk weight and currency, and the non-credit assets table."""
    group_cols = ["currency", "orig_portfolio", "orig_rw"]
    cells_df = materialize(
        tables.aggregate_sheet_cells(
            spread_risk_fact(batch), batch["side_lists"], group_cols
        ),
        "cells",
    )
    weight_and_currency_df, noncredit_df = run_concurrently(
        batch.spark,
        lambda: _publish_table(
            batch,
            WEIGHT_AND_CURRENCY_REPORT,
            tables.summarize_by_weight_and_currency(cells_df),
        ),
        lambda: _publish_table(
            batch, NONCREDIT_ASSETS, tables.summarize_noncredit_by_portfolio(cells_df)
        ),
    )
    return weight_and_currency_df, noncredit_df


def export_long_maturities(batch: Batch) -> DataFrame:
    """Write and export the exposures in the longest maturity band, for review."""
    return batch.publish(
        LONG_MATURITIES, tables.long_maturity_extract(spread_risk_fact(batch))
    )


def _load_security_candidates(batch: Batch, without: Sequence[str] = ()) -> DataFrame:
    """Load the disclosure fact's candidate debt securities, joining ledger accounts and the bond list in one shuffle."""
    if batch.store.has(SPREAD_RISK_FACT, batch.month):
        scan_df = fact_df = spread_risk_fact(batch)
    else:
        scan_df = exposure_fact(batch)
        fact_df = _derive_fact(batch, scan_df)
    lookup_strategy = NarrowLookupStrategy(scan_df, FACT_KEY)
    enriched_df = securities.with_ledger_accounts(
        fact_df, batch["exposure_details"], lookup_strategy
    )
    candidates_df = securities.filter_security_candidates(
        securities.flag_bonds(enriched_df, batch["side_lists"], lookup_strategy)
    )
    return materialize(candidates_df.drop(*without), "ledger", COMPRESSION)


def export_debt_securities(batch: Batch) -> tuple[DataFrame, DataFrame]:
    """Write the debt securities and export them partitioned by selection; return them and their control totals."""
    selected_df = securities.select_debt_securities(
        _load_security_candidates(batch), batch["side_lists"]
    )
    stored_df = batch.write(DEBT_SECURITIES, selected_df)
    _, totals_df = run_concurrently(
        batch.spark,
        lambda: batch.export(DEBT_SECURITIES, stored_df, partition_by=["selection"]),
        lambda: batch.write(
            DEBT_SECURITY_TOTALS, securities.compute_selection_totals(stored_df)
        ),
    )
    return stored_df, totals_df


def list_missed_debt_securities(batch: Batch) -> DataFrame:
    """Write an exception table of the likely debt securities that no selection matched."""
    candidates_df = _load_security_candidates(batch, without=securities.DETAIL_COLUMNS)
    selected_df = securities.select_debt_securities(candidates_df, batch["side_lists"])
    return batch.write(
        MISSED_DEBT_SECURITIES,
        securities.find_missed_debt_securities(candidates_df, selected_df),
    )
