"""Jobs that build and reconcile the loan fact table, remap account keys and report on non-performing loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.batch import IS_INDUSTRY_LIST, Batch
from ballast.execution import run_concurrently
from ballast.exposures.jobs import EXPOSURE_FACT, load_control_total_rows
from ballast.loans import debt_service, fact
from ballast.loans.reconciliation import reconcile
from ballast.operators.remaps import remap_keys, resolve_remaps

DSR_SHEETS = "raw/dsr_sheets"
DSR_CORRECTIONS = "raw/dsr_corrections"
LOAN_FACT = "fact/loans"
NPL_RATIOS = "mart/npl_ratios"
NPL_COLLATERAL_REPORT = "report/npl_collateral"
RECONCILIATION = "mart/loan_reconciliation"
BREAKS = "exception/loan_breaks"
RENUMBERED_LOANS = "mart/renumbered_loans"
RENUMBERED_ENTRIES = "mart/renumbered_industry_list"
CYCLIC_REMAPS = "exception/endless_remaps"


def _sheet_corrections(batch: Batch) -> DataFrame:
    return debt_service.import_corrections(batch["sheet_rows"])


def import_dsr_sheets(batch: Batch) -> DataFrame:
    """Write the debt-service corrections from the month's sheets to a typed table."""
    return batch.write(DSR_SHEETS, _sheet_corrections(batch))


def import_dsr_corrections(batch: Batch, csv_path: str) -> DataFrame:
    """Import corrections from CSV files to supplement the sheet corrections, overwriting any previous import."""
    return batch.write(
        DSR_CORRECTIONS, debt_service.import_corrections_csv(batch.spark, csv_path)
    )


def _derive_fact(batch: Batch) -> DataFrame:
    corrections = _sheet_corrections(batch)
    if batch.store.has(DSR_CORRECTIONS, batch.month):
        corrections = debt_service.union_corrections(
            corrections, batch.store.read(DSR_CORRECTIONS, batch.month)
        )
    lookups = batch["applications"], batch["side_lists"], batch["collateral"]
    return fact.loan_fact(batch["loans"], corrections, *lookups, batch.remaps)


def build_loan_fact(batch: Batch) -> DataFrame:
    """Snapshot the undated loans and applications inputs, then build and write the month's loan fact table."""
    batch.freeze("loans", "applications")
    return batch.write_fact(LOAN_FACT, _derive_fact(batch), "loan_id")


def loan_fact(batch: Batch) -> DataFrame:
    """Read the month's loan fact table for downstream jobs, or derive it from the inputs if it is not stored."""
    return batch.stored_or(LOAN_FACT, _derive_fact)


def loans_by_account(batch: Batch) -> DataFrame:
    """Return the loan fact table for joins on account, preferring the bucketed table, which omits the null account."""
    bucketed = batch.store.bucketed(LOAN_FACT, batch.month)
    return bucketed.buckets if bucketed else loan_fact(batch)


def build_npl_ratios(batch: Batch) -> DataFrame:
    """Write the month's non-performing loan ratios, partitioned by unit mapping."""
    return batch.write(
        NPL_RATIOS, fact.npl_ratios(loan_fact(batch)), partition_by=["mapping"]
    )


def report_npl_collateral(batch: Batch) -> DataFrame:
    """Write and export the report of collateral held against non-performing and performing loans."""
    return batch.publish(
        NPL_COLLATERAL_REPORT,
        fact.npl_collateral_report(loan_fact(batch), batch["side_lists"]),
    )


def reconcile_books(batch: Batch) -> DataFrame:
    """Write the per-account reconciliation of the loan and exposure fact tables, and record breaks as exceptions."""
    exposures = batch.store.bucketed(EXPOSURE_FACT, batch.month)
    loans = loans_by_account(batch)
    reconciled = (
        exposures.by_key(loans, reconcile)
        if exposures
        else reconcile(load_control_total_rows(batch), loans)
    )
    stored = batch.write(RECONCILIATION, reconciled)
    batch.write(BREAKS, stored.where("status <> 'AGREED'"))
    return stored


def renumber_accounts(
    batch: Batch, remaps: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write and return the loans and the industry list with both their original and remapped account keys.

    ``remaps`` has the same schema as the ``key_remaps`` table, which is the default. Keys whose remap chain contains a
    cycle are left unchanged and recorded as exceptions.
    """
    resolved = resolve_remaps(
        batch["key_remaps"] if remaps is None else remaps, order="line_no"
    )
    industry_list = batch.corrected("side_lists").where(IS_INDUSTRY_LIST)
    loans, entries, _ = run_concurrently(
        batch.spark,
        lambda: batch.write(
            RENUMBERED_LOANS, remap_keys(batch["loans"], "account_no", resolved)
        ),
        lambda: batch.write(
            RENUMBERED_ENTRIES, remap_keys(industry_list, "account_id", resolved)
        ),
        lambda: batch.write(
            CYCLIC_REMAPS, resolved.where("status = 'CYCLE'").select("old_key")
        ),
    )
    return loans, entries
