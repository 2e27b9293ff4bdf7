"""Predefined monitoring queries over a directory of input tables."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.exposures.jobs import load_month_slices
from ballast.exposures.scope import assign_reporting_scope
from ballast.functions.months import previous_month_end
from ballast.monitoring import breakeven, census, concentration, movement


def month_on_month_movement(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compare each account across two consecutive snapshots, using the month names as column suffixes."""
    prior, current = (
        calendar.Month(day.month).name.lower()
        for day in (previous_month_end(month), month)
    )
    batch = Batch.scratch(spark, data_dir, month)
    return movement.month_on_month(batch["exposures"], month, (prior, current))


def distinct_obligor_estimates(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Estimate the number of distinct customers and accounts in each month's exposures."""
    batch = Batch.scratch(spark, data_dir, month)
    return movement.distinct_obligors(batch["exposures"])


def group_concentration_ranking(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Rank all borrower groups by consolidated exposure."""
    return concentration.rank_obligors(
        assign_reporting_scope(load_month_slices(Batch.scratch(spark, data_dir, month)))
    )


def guarantee_groups(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Find the groups of customers connected by company guarantees."""
    batch = Batch.scratch(spark, data_dir, month)
    return concentration.guarantee_groups(load_month_slices(batch), batch["collateral"])


def mortgage_breakeven_shock(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute the property price declines that would leave given shares of each entity's mortgages uncovered."""
    batch = Batch.scratch(spark, data_dir, month)
    return breakeven.breakeven_shock(load_month_slices(batch), batch["collateral"])


def counterparty_census(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return exact counts of external customers and accounts by month, entity and asset class, with all subtotals."""
    batch = Batch.scratch(spark, data_dir, month)
    census.write_monthly_bitmaps(batch.store, batch["exposures"])
    return census.census(batch.store)
