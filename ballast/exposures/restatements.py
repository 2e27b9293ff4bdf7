"""Apply guarantee and restatement sheets to warehouse slices. Superseded slices are kept and flagged ``deleted``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.codes import CCF_MULTIPLIER
from ballast.functions.expressions import derive_columns
from ballast.operators.joins import lookup
from ballast.operators.ranking import first_row_per_key
from ballast.operators.reshape import union_tagged, unpivot_groups
from ballast.sources.sheets import parse_fixed_layout

GUARANTEE_KEY = {"account_id": "text", "orig_portfolio": "text", "orig_rw": "number"}
TRANCHE_COLUMNS = {
    "portfolio": "text",
    "ccf": "number",
    "rw": "number",
    "amount": "number",
}
TRANCHES = (1, 2, 3)

RESTATEMENT_KEY = {
    "account_id": "text",
    "portfolio": "text",
    "ccf": "number",
    "orig_rw": "number",
    "rw": "number",
}
RESTATEMENT_COLUMNS = {"new_amount": "number", "new_rw": "number"}


def _mark_superseded(
    slices: DataFrame, sheet_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all slices with a ``deleted`` flag, and each matched key's first slice joined to its first sheet row."""
    superseded_keys = derive_columns(sheet_df.select(*key).distinct(), deleted="true")
    flagged_df = derive_columns(
        lookup(slices, superseded_keys, key), deleted="deleted IS NOT NULL"
    )
    deduped_sheet = first_row_per_key(sheet_df, key, "row_id").drop("row_id")
    templates = first_row_per_key(
        lookup(slices, deduped_sheet, key, how="inner"), key, "row_id"
    )
    return flagged_df, derive_columns(templates, deleted="false")


def split_guaranteed(slices: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Replace loans under a guarantee scheme with one row per ``tranche``; warehouse slices have tranche 0."""
    column_types = GUARANTEE_KEY | {
        f"{name}_{n}": dtype
        for n in TRANCHES
        for name, dtype in TRANCHE_COLUMNS.items()
    }
    flagged_df, templates = _mark_superseded(
        slices,
        parse_fixed_layout(sheet_rows, "GUARANTEE", column_types),
        list(GUARANTEE_KEY),
    )
    tranches = unpivot_groups(
        templates,
        [name for name in flagged_df.columns if name not in TRANCHE_COLUMNS],
        (
            {"tranche": str(n)} | {name: f"{name}_{n}" for name in TRANCHE_COLUMNS}
            for n in TRANCHES
        ),
    )
    weighted_df = derive_columns(
        tranches.where("amount IS NOT NULL"),
        rwa=f"amount * rw / 100 * {CCF_MULTIPLIER}",
    )
    return derive_columns(flagged_df, tranche="0").unionByName(weighted_df)


def restate_off_balance(slices: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Replace matching off-balance slices with one ``restated`` row per key, using the new amount and risk weight."""
    sheet_df = parse_fixed_layout(
        sheet_rows, "RESTATEMENT", RESTATEMENT_KEY | RESTATEMENT_COLUMNS
    )
    flagged_df, templates = _mark_superseded(slices, sheet_df, list(RESTATEMENT_KEY))
    restated_df = derive_columns(
        templates,
        amount="new_amount",
        rw="coalesce(new_rw, rw)",
        rwa="new_amount * coalesce(new_rw, rw) * ccf / 10000",
    )
    return union_tagged(
        {False: flagged_df, True: restated_df.drop(*RESTATEMENT_COLUMNS)}, "restated"
    )
