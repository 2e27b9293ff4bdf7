"""Predefined exposure queries over a directory of input tables. Queries that write use a scratch store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.execution import run_concurrently
from ballast.exposures import (
    classification,
    collateral,
    controls,
    corrections,
    fact,
    feeds,
    intake,
    jobs,
    publication,
    ratings,
    restatements,
    rule_sheet,
    scope,
    slices,
)
from ballast.functions.expressions import derive_columns, select_columns
from ballast.functions.months import previous_month_end
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize
from ballast.sources import schemas


def warehouse_month_extract(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Extract two consecutive months and return the snapshot totals by month and entity.

    Each month is first extracted as of the end of its load window. Both are then extracted again, but only the
    reporting month is overwritten, so it picks up its late-arriving rows while the closed month is unchanged.
    """
    current_batch = Batch.scratch(spark, data_dir, month)
    closed_batch = replace(current_batch, month=previous_month_end(month))

    def extract_at_cutoff(batch: Batch) -> bool:
        return jobs.extract_month(
            batch,
            datetime.combine(
                batch.month + timedelta(slices.LOAD_WINDOW_DAYS + 1), time()
            ),
        )

    run_concurrently(
        spark,
        partial(extract_at_cutoff, closed_batch),
        partial(extract_at_cutoff, current_batch),
    )
    jobs.extract_month(closed_batch)
    jobs.extract_month(replace(current_batch, replace=True))
    history = current_batch.store.read_history(jobs.RAW_EXPOSURES, schemas.EXPOSURES)
    return summarize(
        history, ["report_month", "entity"], ["amount", "rwa"], row_count="count(*)"
    )


def exposure_fact(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Build the month's exposure fact table from all sources, with scope, rating, asset class and business unit."""
    return select_columns(
        jobs.build_exposure_fact(Batch.scratch(spark, data_dir, month)),
        """source row_id slot account_id portfolio amount rw rwa adjustment consolidated solo
        notch asset_class unit allocated""",
    )


def branch_sheet_import(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Parse the branch spreadsheets into typed deal rows, using each file's own header."""
    return reduce(
        DataFrame.unionByName,
        jobs.import_branch_sheets(Batch.scratch(spark, data_dir, month)),
    )


def normalize_branch_feeds(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Convert the branch deals to exposure rows."""
    batch = Batch.scratch(spark, data_dir, month)
    return feeds.branch_exposures(feeds.import_branch_sheets(batch["sheet_rows"]))


def derivative_adjustments(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Parse the derivative sheets into exposure rows."""
    batch = Batch.scratch(spark, data_dir, month)
    return feeds.parse_derivative_exposures(batch["sheet_rows"])


def ledger_adjustments(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Parse the ledger sheets into exposure rows."""
    batch = Batch.scratch(spark, data_dir, month)
    return feeds.parse_ledger_exposures(batch["sheet_rows"]).drop(
        "ledger_item", "ledger_nature"
    )


def reclassify_exposures(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Apply the standing corrections, and any dated corrections with a hook, to every warehouse slice."""
    batch = Batch.scratch(spark, data_dir, month)
    hook_corrections = (
        correction
        for correction in batch.corrections.get("exposures", ())
        if correction.hook
    )
    corrected = corrections.reclassify(
        batch["exposures"], [*corrections.STANDING_CORRECTIONS, *hook_corrections]
    )
    return select_columns(
        corrected,
        "row_id orig_portfolio portfolio short_term orig_rw rw rwa adjustment",
    )


def apply_adjustment_rules(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Apply only the effective-dated rule sheet to the month's slices, and append the rows it inserts."""
    batch = Batch.scratch(spark, data_dir, month)
    rules = batch["adjustment_rules"]
    unadjusted = derive_columns(
        jobs.load_month_slices(batch), deleted="false", adjustment="string(NULL)"
    )
    sources = {
        "SYSTEM": rule_sheet.apply_update_rules(unadjusted, rules, batch.month),
        "RULE": rule_sheet.build_inserted_rows(rules, batch.month),
    }
    return select_columns(
        union_tagged(sources, "source"),
        "source row_id entity source_app portfolio rw amount rwa deleted adjustment",
    )


def split_guaranteed(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the month's slices with guaranteed loans split into tranches."""
    batch = Batch.scratch(spark, data_dir, month)
    with_tranches = restatements.split_guaranteed(
        jobs.load_month_slices(batch), batch["sheet_rows"]
    )
    return select_columns(
        with_tranches, "row_id tranche account_id portfolio ccf rw amount rwa deleted"
    )


def restate_off_balance(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Merge restated off-balance values into the month's slices."""
    batch = Batch.scratch(spark, data_dir, month)
    restated = restatements.restate_off_balance(
        jobs.load_month_slices(batch), batch["sheet_rows"]
    )
    return select_columns(
        restated, "row_id restated account_id portfolio rw amount rwa deleted"
    )


def account_coverage(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute the position, collateral value and uncovered amount per account."""
    batch = Batch.scratch(spark, data_dir, month)
    return collateral.compute_account_coverage(batch["collateral"])


def collateral_by_type(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Sum each account's collateral value, overall and by type."""
    batch = Batch.scratch(spark, data_dir, month)
    return collateral.sum_collateral_by_type(batch["collateral"])


def attach_attributes(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Look up the ledger attributes for each of the month's slices."""
    batch = Batch.scratch(spark, data_dir, month)
    enriched = slices.attach_attributes(
        jobs.load_month_slices(batch), batch["exposure_details"]
    )
    return select_columns(
        enriched, "row_id matched ledger_account cost_centre elimination_level"
    )


def attach_guarantors(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Look up the guarantors and issuing bank for each of the month's slices."""
    batch = Batch.scratch(spark, data_dir, month)
    with_bank = collateral.attach_issuing_bank(
        jobs.load_month_slices(batch), batch["side_lists"]
    )
    enriched = collateral.attach_guarantors(with_bank, batch["collateral"])
    return select_columns(
        enriched, "row_id guarantor_id guarantor_name issuing_bank_id"
    )


def reporting_scope(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Assign exclusion flags and reporting levels to every warehouse slice."""
    batch = Batch.scratch(spark, data_dir, month)
    scoped = scope.assign_reporting_scope(batch["exposures"])
    return select_columns(
        scoped, "row_id deleted elim_combined elim_consolidated consolidated solo"
    )


def select_rating(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Select the applicable rating for each bond and issuer."""
    batch = Batch.scratch(spark, data_dir, month)
    return ratings.select_rating(batch["ratings"], batch.scale)


def assign_ratings(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the rating and its source for each of the month's slices."""
    return select_columns(
        jobs.load_rated_slices(Batch.scratch(spark, data_dir, month)),
        "row_id notch basis proxy symbol",
    )


def proxy_notch_calibration(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Estimate proxy notches for unrated banks from the month's rated banks."""
    return ratings.calibrate_proxies(
        jobs.load_rated_slices(Batch.scratch(spark, data_dir, month))
    )


def assign_asset_class(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Assign a regulatory asset class to every warehouse slice."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        classification.assign_asset_class(batch["exposures"]),
        "row_id known asset_class",
    )


def assign_business_unit(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Assign a business unit to every warehouse slice."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        classification.assign_business_unit(batch["exposures"], batch["side_lists"]),
        "row_id unit",
    )


def allocate_original_exposure(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Allocate each account's pre-mitigation exposure across its slices."""
    flagged = scope.flag_exclusions(
        jobs.load_month_slices(Batch.scratch(spark, data_dir, month))
    )
    return select_columns(
        fact.allocate_original_exposure(flagged), "row_id slices allocated"
    )


def duplicate_slices(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Find slices with a duplicate key within a month, across the full warehouse history."""
    batch = Batch.scratch(spark, data_dir, month)
    duplicates = jobs.list_duplicate_slices(batch, batch["exposures"])
    return select_columns(duplicates, "row_id report_month account_id copies copy_no")


def on_balance_report(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute on-balance control totals by line of the capital return."""
    return jobs.report_on_balance(Batch.scratch(spark, data_dir, month))


def return_line_breakdown(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Break down two lines of the capital return to explain a discrepancy."""
    return controls.build_return_line_breakdown(
        jobs.load_control_total_rows(Batch.scratch(spark, data_dir, month))
    )


def off_balance_report(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute off-balance control totals."""
    return jobs.report_off_balance(Batch.scratch(spark, data_dir, month))


def derivative_report(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute derivative control totals."""
    return jobs.report_derivatives(Batch.scratch(spark, data_dir, month))


def adjustment_bridge(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Report each portfolio's movements from corrections, manual sources, deletions and eliminations."""
    return jobs.report_adjustment_bridge(Batch.scratch(spark, data_dir, month))


def exposure_control_totals(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute exact control totals by entity and portfolio for every month in the warehouse."""
    return publication.compute_monthly_totals(
        Batch.scratch(spark, data_dir, month)["exposures"]
    )


def sheet_line_verdicts(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each spreadsheet line's validation status: heading, accepted, or its rejection reason."""
    return select_columns(
        intake.take_in_sheets(Batch.scratch(spark, data_dir, month)),
        "row_id file_id line_no feed verdict",
    )


def adjust_exposure_history(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return every warehouse slice adjusted by its own month's corrections and rules, with an audit trail."""
    return select_columns(
        jobs.build_adjusted_history(Batch.scratch(spark, data_dir, month)),
        "row_id report_month orig_portfolio portfolio short_term orig_rw rw rwa deleted trail",
    )


def adjustment_rule_usage(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Count the slices each rule matched in every month it was in effect."""
    return jobs.report_rule_usage(Batch.scratch(spark, data_dir, month))


def rule_hook_effects(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Report how each portfolio's consolidated totals change if rules run at their hooks instead of last."""
    return jobs.report_hook_effects(Batch.scratch(spark, data_dir, month))


def exposure_listing(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Sort and number consolidated exposures by portfolio, descending risk weight, customer and descending amount."""
    return jobs.export_listing(Batch.scratch(spark, data_dir, month))


def largest_exposures_page(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the second 250-row page of consolidated exposures, sorted by descending risk-weighted amount."""
    return jobs.export_listing(
        Batch.scratch(spark, data_dir, month),
        ["round(rwa) DESC"],
        offset=250,
        limit=250,
    )
