"""Jobs for the bank-counterparty stress test, from warehouse slices to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.batch import Batch
from ballast.counterparties import downgrade
from ballast.exposures.jobs import load_month_slices

COUNTERPARTY_BASE = "fact/bank_counterparties"
DOWNGRADE_MART = "mart/bank_downgrade"
DOWNGRADE_REPORT = "report/bank_downgrade"


def bank_counterparties(batch: Batch) -> DataFrame:
    """Return the month's slices that have a financial counterparty, with their ratings."""
    return downgrade.bank_counterparties(
        load_month_slices(batch), batch["ratings"], batch["side_lists"], batch.scale
    )


def report_bank_downgrades(batch: Batch) -> DataFrame:
    """Write the counterparty base table and the row-level losses, then write and export the report."""
    counterparties_df = batch.write(COUNTERPARTY_BASE, bank_counterparties(batch))
    losses_df = batch.write(
        DOWNGRADE_MART, downgrade.compute_downgrade_loss(counterparties_df, batch.scale)
    )
    return batch.publish(
        DOWNGRADE_REPORT,
        downgrade.build_downgrade_report(losses_df, batch["side_lists"]),
    )
