"""Jobs that extract warehouse data, build the exposure fact table and validate it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ballast.batch import Batch, raw_table
from ballast.execution import run_concurrently, materialize, repartition_small_scan
from ballast.exposures import (
    controls,
    fact,
    feeds,
    history,
    ratings,
    rule_order,
    slices,
)
from ballast.exposures.corrections import STANDING_CORRECTIONS
from ballast.exposures.publication import PUBLISHED_EXPOSURES
from ballast.functions.expressions import literal
from ballast.operators.listing import sort_for_write, sort_rows
from ballast.operators.rules import Correction, read_corrections_by_row
from ballast.sources.buckets import BucketedTable
from ballast.sources.inputs import filter_to_month

log = logging.getLogger(__name__)

# Inputs that only reflect the state as of their delivery date. The loan fact snapshots its own two.
UNDATED_INPUTS = (
    "exposure_details",
    "collateral",
    "ratings",
    "side_lists",
    "sheet_rows",
    "master_scale",
)

RAW_EXPOSURES = raw_table("exposures")
EXPOSURE_FACT = "fact/exposures"
DUPLICATE_SLICES = "exception/duplicate_slices"
UNUSABLE_SHEETS = "exception/unusable_sheets"
ADJUSTMENT_BRIDGE = "report/adjustment_bridge"
ON_BALANCE_REPORT = "report/on_balance"
OFF_BALANCE_REPORT = "report/off_balance"
DERIVATIVE_REPORT = "report/derivatives"
ADJUSTED_HISTORY = "fact/adjusted_history"
RULE_USAGE = "report/rule_usage"
HOOK_EFFECTS = "report/rule_hook_effects"
LISTING = "report/exposure_listing"
BRANCH_TABLES = {
    feed: f"raw/branch_{feed.lower()}" for feed in feeds.BRANCH_HEADER_LINES
}

LISTING_COLUMNS = ("portfolio", "rw", "customer_name", "account_id", "amount", "rwa")
LISTING_ORDER = ("portfolio", "rw DESC", "customer_name", "round(amount, 2) DESC")


def extract_month(batch: Batch, loaded_before: datetime | None = None) -> bool:
    """Snapshot the month's warehouse slices, optionally only those loaded before a cut-off.

    A published month is read from the published table, so a rejected delivery never reaches the fact tables. An
    existing snapshot is overwritten only if ``batch.replace`` is set. Returns whether the month was written.
    """
    if batch.store.has(PUBLISHED_EXPOSURES, batch.month):
        df = batch.store.read(PUBLISHED_EXPOSURES, batch.month)
    else:
        df = batch.inputs.slices(batch.month)
    if loaded_before:
        df = df.where(f"loaded_at < {literal(loaded_before)}")
    return batch.store.write_once(
        RAW_EXPOSURES, batch.month, repartition_small_scan(df, "row_id"), batch.replace
    )


def snapshot_inputs(batch: Batch) -> None:
    """Extract the month and snapshot the undated inputs, so that every job and rerun reads the same data.

    Spreadsheets with a misplaced header would silently produce no rows, so they are written to an exception table.
    """
    undated_inputs = *UNDATED_INPUTS, *filter(
        batch.inputs.has, ["key_remaps", "rule_hooks"]
    )
    run_concurrently(
        batch.spark,
        partial(extract_month, batch),
        partial(batch.freeze, *undated_inputs),
    )
    if unusable_count := batch.write(
        UNUSABLE_SHEETS, feeds.unusable_sheets(batch["sheet_rows"])
    ).count():
        log.warning(
            "%d spreadsheets have no usable header; see %s",
            unusable_count,
            UNUSABLE_SHEETS,
        )


def load_month_slices(batch: Batch) -> DataFrame:
    """Load the month's slices from the snapshot if one exists, otherwise from the warehouse."""
    return filter_to_month(batch["exposures"], batch.month)


def load_rated_slices(batch: Batch, subset: DataFrame | None = None) -> DataFrame:
    """Return the month's unadjusted slices, or the given ``subset``, with ratings assigned."""
    return ratings.assign_ratings(
        subset or load_month_slices(batch),
        batch["collateral"],
        batch["ratings"],
        batch["side_lists"],
        batch.scale,
    )


def import_branch_sheets(batch: Batch) -> list[DataFrame]:
    """Write one typed table per branch feed."""
    deals = feeds.import_branch_sheets(batch["sheet_rows"])
    writes = (
        partial(batch.write, table, deals.where(f"feed = '{feed}'"))
        for feed, table in BRANCH_TABLES.items()
    )
    return run_concurrently(batch.spark, *writes)


def list_duplicate_slices(
    batch: Batch, exposures: DataFrame | None = None
) -> DataFrame:
    """Write the duplicate slices in ``exposures`` (by default, the month's snapshot) to an exception table."""
    return batch.write(
        DUPLICATE_SLICES, slices.duplicate_slices(exposures or load_month_slices(batch))
    )


def _load_warehouse_snapshot(batch: Batch) -> DataFrame:
    return filter_to_month(batch.uncorrected("exposures"), batch.month)


def _get_corrections(batch: Batch) -> list[Correction]:
    """Return the standing and dated corrections for the fact table.

    Dated corrections run at their hook or after the standing ones, and are recorded in the same way.
    """
    return [*STANDING_CORRECTIONS, *batch.corrections.get("exposures", ())]


def _resolve_rule_hooks(
    batch: Batch, rule_hooks: Mapping[str, str] | None
) -> Mapping[str, str]:
    return next(
        hooks
        for hooks in (rule_hooks, batch.rule_hooks, history.RULE_HOOKS)
        if hooks is not None
    )


def _load_unioned_rows(batch: Batch, spread: bool = False) -> DataFrame:
    warehouse = (
        repartition_small_scan(_load_warehouse_snapshot(batch), "row_id")
        if spread
        else _load_warehouse_snapshot(batch)
    )
    sheets = batch["sheet_rows"], batch["adjustment_rules"]
    return fact.union_sources(
        warehouse, *sheets, batch.month, _get_corrections(batch), batch.rule_hooks
    )


def _derive_fact(batch: Batch, whole: bool) -> DataFrame:
    unioned = _load_unioned_rows(batch, spread=True)
    lookups = batch["collateral"], batch["ratings"], batch["side_lists"], batch.scale
    return fact.exposure_fact(unioned, *lookups, whole=whole)


def build_exposure_fact(batch: Batch) -> DataFrame:
    """Build and write the month's exposure fact table."""
    df = _derive_fact(batch, whole=True)
    return batch.write_fact(
        EXPOSURE_FACT,
        df,
        "row_id",
        accounts=_load_warehouse_snapshot(batch),
        key=fact.FACT_KEY,
    )


def exposure_fact(batch: Batch, whole: bool = False) -> DataFrame:
    """Load the month's exposure fact table for downstream jobs, deriving it from the inputs if it is not stored.

    A derived table includes the original exposure allocation only if ``whole`` is set, for jobs that write it in full.
    """
    return batch.stored_or(EXPOSURE_FACT, partial(_derive_fact, whole=whole))


def load_exposures_by_account(
    batch: Batch, whole: bool = False
) -> DataFrame | BucketedTable:
    """Load the fact table for a join on account: the bucketed table if one exists, otherwise ``exposure_fact``."""
    return batch.store.bucketed(EXPOSURE_FACT, batch.month) or exposure_fact(
        batch, whole
    )


def load_control_total_rows(batch: Batch) -> DataFrame:
    """Load the input rows for control totals. Ratings are not needed, so they are not derived."""
    return batch.stored_or(EXPOSURE_FACT, _load_unioned_rows)


def report_on_balance(batch: Batch) -> DataFrame:
    """Write the on-balance control totals."""
    return batch.write(
        ON_BALANCE_REPORT, controls.on_balance_report(load_control_total_rows(batch))
    )


def report_off_balance(batch: Batch) -> DataFrame:
    """Write the off-balance control totals."""
    return batch.write(
        OFF_BALANCE_REPORT, controls.off_balance_report(load_control_total_rows(batch))
    )


def report_derivatives(batch: Batch) -> DataFrame:
    """Write the derivative control totals."""
    return batch.write(
        DERIVATIVE_REPORT, controls.derivative_report(load_control_total_rows(batch))
    )


def report_adjustment_bridge(batch: Batch) -> DataFrame:
    """Write the bridge that reconciles the month's warehouse data to the consolidated return."""
    return batch.write(
        ADJUSTMENT_BRIDGE, controls.adjustment_bridge(load_control_total_rows(batch))
    )


def build_adjusted_history(
    batch: Batch, rule_hooks: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply each month's rules and corrections to the warehouse history and write it partitioned by ``slice_month``.

    Hooks come from ``rule_hooks``, falling back to ``batch.rule_hooks`` and then ``history.RULE_HOOKS``.
    """
    rule_hooks = _resolve_rule_hooks(batch, rule_hooks)
    corrections = list(STANDING_CORRECTIONS)
    if batch.inputs.has("corrections"):
        corrections += read_corrections_by_row(
            batch.inputs["corrections"], "exposures", "report_month"
        )
    warehouse = repartition_small_scan(batch.inputs["exposures"], "row_id")
    adjusted = history.adjust_history(
        warehouse, batch["adjustment_rules"], rule_hooks, corrections
    )
    stored = batch.write(
        ADJUSTED_HISTORY,
        adjusted.withColumnRenamed("report_month", "slice_month"),
        ["slice_month"],
    )
    return stored.withColumnRenamed("slice_month", "report_month")


def report_rule_usage(batch: Batch) -> DataFrame:
    """Write and export the number of slices each rule matched per month in the adjusted history."""
    stored = batch.stored_or(ADJUSTED_HISTORY, build_adjusted_history)
    adjusted = stored.withColumnRenamed("slice_month", "report_month")
    return batch.publish(
        RULE_USAGE, history.rule_usage(adjusted, batch["adjustment_rules"])
    )


def report_hook_effects(
    batch: Batch, rule_hooks: Mapping[str, str] | None = None
) -> DataFrame:
    """Write and export the effect of running the month's rules at their hooks.

    Hooks are resolved as in ``build_adjusted_history``.
    """
    warehouse = repartition_small_scan(_load_warehouse_snapshot(batch), "row_id")
    hooks = _resolve_rule_hooks(batch, rule_hooks)
    effects = rule_order.compute_hook_effects(
        warehouse,
        batch["adjustment_rules"],
        batch.month,
        hooks,
        _get_corrections(batch),
    )
    return batch.publish(HOOK_EFFECTS, effects)


def export_listing(
    batch: Batch,
    by: Sequence[str] = LISTING_ORDER,
    offset: int = 0,
    limit: int | None = None,
    columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Export the consolidated fact rows, or one page of them, as CSV files ordered by ``position``.

    ``by`` lists sort keys over the selected ``columns``, as in ``sort_rows``. The fact table's key breaks ties.
    """
    key = ("source", "row_id", "slot")
    columns = [name for name in columns if name not in key]
    df = exposure_fact(batch).where("consolidated").select(*key, *columns)
    if not batch.store.has(EXPOSURE_FACT, batch.month):
        df = materialize(df, "listed")
    listing = sort_rows(df, [*by, *key], offset, limit).select(
        *key, "position", *columns
    )
    batch.export(LISTING, sort_for_write(listing))
    return listing
