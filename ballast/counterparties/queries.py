"""Predefined counterparty queries over a directory of input tables. Any writes go to a scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.counterparties import downgrade, jobs
from ballast.functions.expressions import select_columns


def bank_counterparties(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the parent bank's exposure slices to banks and securities firms, with their ratings."""
    counterparties_df = jobs.bank_counterparties(Batch.scratch(spark, data_dir, month))
    return select_columns(
        counterparties_df, "row_id category eliminated placeholder unrated notch symbol"
    )


def downgrade_loss(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each bank exposure's expected loss and risk-weighted amount, before and after downgrades."""
    batch = Batch.scratch(spark, data_dir, month)
    losses_df = downgrade.compute_downgrade_loss(
        jobs.bank_counterparties(batch), batch.scale
    )
    return select_columns(losses_df, "row_id scenario notch el stressed_rwa")


def bank_downgrade_report(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return downgrade losses by borrower group, by rated status, and for banks under review."""
    return jobs.report_bank_downgrades(Batch.scratch(spark, data_dir, month))
