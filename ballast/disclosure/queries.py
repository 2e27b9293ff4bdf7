"""Predefined disclosure queries over a directory of input tables. Any writes go to a scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.disclosure import jobs, spread_risk, tables
from ballast.exposures.jobs import (
    build_exposure_fact,
    load_month_slices,
    load_rated_slices,
)
from ballast.exposures.scope import assign_reporting_scope
from ballast.functions.expressions import derive_columns, select_columns


def _load_pre_mitigation_exposure(batch: Batch) -> DataFrame:
    slices_df = derive_columns(
        assign_reporting_scope(load_month_slices(batch)), source="'SYSTEM'", slot="0"
    )
    return spread_risk.compute_pre_mitigation_exposure(slices_df)


def _load_exposure_maturities(batch: Batch) -> DataFrame:
    return spread_risk.resolve_maturity(
        _load_pre_mitigation_exposure(batch), batch["exposure_details"], batch["loans"]
    )


def cva_disclosure(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return derivative exposure subject to credit valuation adjustment, by rated and unrated counterparties."""
    return jobs.build_cva_disclosure(Batch.scratch(spark, data_dir, month))


def cva_reconciliation(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Reconcile the disclosed derivative exposure against the total reported by finance."""
    return jobs.reconcile_cva(Batch.scratch(spark, data_dir, month))


def pre_mitigation_exposure(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the warehouse exposures as they were before being split by collateral."""
    exposures_df = _load_pre_mitigation_exposure(Batch.scratch(spark, data_dir, month))
    return select_columns(
        exposures_df, "row_id account_id orig_portfolio side origin exposure"
    )


def resolve_maturity(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each warehouse exposure's final maturity and its source."""
    return select_columns(
        _load_exposure_maturities(Batch.scratch(spark, data_dir, month)),
        "row_id maturity maturity_source",
    )


def residual_maturity(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each warehouse exposure's residual maturity in years and the rule that determined it."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        spread_risk.compute_residual_maturity(
            _load_exposure_maturities(batch), batch.month
        ),
        "row_id rule years",
    )


def sector_and_quality(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each slice's disclosure sector and credit quality."""
    rated_df = load_rated_slices(Batch.scratch(spark, data_dir, month))
    return select_columns(
        spread_risk.assign_sector_and_quality(rated_df), "row_id sector quality"
    )


def spread_risk_fact(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the disclosure fact: pre-mitigation exposure with maturity, sector and credit quality."""
    batch = Batch.scratch(spark, data_dir, month)
    build_exposure_fact(batch)
    columns = "source row_id slot side origin exposure maturity maturity_source sector quality years rule"
    return select_columns(jobs.build_spread_risk_fact(batch), columns)


def spread_risk_by_sector(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return exposure by credit quality, sector and maturity band."""
    return jobs.report_by_sector(Batch.scratch(spark, data_dir, month))


def spread_risk_by_weight_and_currency(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return exposure per maturity band, broken down by risk-weight band and separately by currency."""
    weight_and_currency_df, _ = jobs.report_by_weight_and_currency(
        Batch.scratch(spark, data_dir, month)
    )
    return weight_and_currency_df


def noncredit_assets(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the disclosed assets that carry no credit risk, by portfolio, risk weight and maturity band."""
    batch = Batch.scratch(spark, data_dir, month)
    cells_df = tables.aggregate_sheet_cells(
        jobs.spread_risk_fact(batch), batch["side_lists"], ["orig_portfolio", "orig_rw"]
    )
    return tables.summarize_noncredit_by_portfolio(cells_df)


def long_maturity_extract(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the exposures with a residual maturity of 20 years or more."""
    return jobs.export_long_maturities(Batch.scratch(spark, data_dir, month))


def debt_securities_extract(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the debt securities, with one row per matching selection."""
    selected_df, _ = jobs.export_debt_securities(Batch.scratch(spark, data_dir, month))
    return select_columns(
        selected_df,
        "selection source row_id slot ledger_account account_id orig_portfolio quality sector years exposure",
    )


def debt_securities_totals(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the control totals for each selection of debt securities."""
    _, totals_df = jobs.export_debt_securities(Batch.scratch(spark, data_dir, month))
    return totals_df


def debt_securities_gaps(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the likely debt securities that no selection matched."""
    return jobs.list_missed_debt_securities(Batch.scratch(spark, data_dir, month))
