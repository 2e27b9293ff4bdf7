"""Predefined loan queries over a directory of input tables. Queries that write output use a scratch store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.execution import run_concurrently
from ballast.exposures.jobs import build_exposure_fact
from ballast.functions.expressions import select_columns
from ballast.loans import books, debt_service, jobs


def dsr_sheet_import(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the manual debt-service corrections as a typed table."""
    return jobs.import_dsr_sheets(Batch.scratch(spark, data_dir, month))


def classify_wholesale_loans(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each wholesale loan's class and business unit."""
    batch = Batch.scratch(spark, data_dir, month)
    wholesale = books.classify_wholesale(batch["loans"], batch["side_lists"])
    return select_columns(wholesale, "loan_id account_id loan_class unit unit_group")


def classify_retail_loans(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each retail loan's account key, product group and flags."""
    batch = Batch.scratch(spark, data_dir, month)
    retail = books.classify_retail(batch["loans"])
    return select_columns(
        retail, "loan_id account_id deleted unit_group unsecured exclusion"
    )


def attach_debt_service(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each retail loan's debt-service ratio, tenor and grade."""
    batch = Batch.scratch(spark, data_dir, month)
    retail = batch["loans"].where("book = 'RETAIL'")
    corrections = debt_service.import_corrections(batch["sheet_rows"])
    with_debt_service = debt_service.attach_debt_service(
        retail, corrections, batch["applications"]
    )
    return select_columns(with_debt_service, "loan_id application_id dsr tenor grade")


def loan_fact(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Build the month's loan fact table, with one row per account."""
    return select_columns(
        jobs.build_loan_fact(Batch.scratch(spark, data_dir, month)),
        "account_id loan_id retail unit_group loan_class classified live principal dsr allocated_all allocated_deposit",
    )


def npl_ratios(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each business unit's non-performing loan ratio."""
    ratios = jobs.build_npl_ratios(Batch.scratch(spark, data_dir, month))
    return select_columns(
        ratios, "mapping population unit_group npl_amount principal npl_ratio"
    )


def npl_collateral_report(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return principal and collateral totals for non-performing and performing loans."""
    return jobs.report_npl_collateral(Batch.scratch(spark, data_dir, month))


def loan_book_reconciliation(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Build bucketed loan and exposure fact tables and reconcile them by account."""
    batch = replace(
        Batch.scratch(spark, data_dir, month),
        buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    run_concurrently(
        spark, lambda: build_exposure_fact(batch), lambda: jobs.build_loan_fact(batch)
    )
    return jobs.reconcile_books(batch)
