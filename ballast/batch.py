"""The batch context passed to every job: input tables, output store and reporting month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ballast.execution import run_concurrently
from ballast.functions.months import month_end
from ballast.operators.remaps import remap_keys, resolve_remaps
from ballast.operators.rules import (
    Correction,
    apply_in_order,
    read_corrections,
    read_rule_hooks,
)
from ballast.session import create_scratch_dir
from ballast.sources import schemas
from ballast.sources.buckets import BucketLayout
from ballast.sources.csv_files import sort_report_within_partitions
from ballast.sources.inputs import Inputs
from ballast.sources.master_scale import MasterScale
from ballast.sources.store import Store

log = logging.getLogger(__name__)

# Default reporting month for the predefined queries.
DEFAULT_MONTH = date(2014, 6, 30)

# Matches the manually entered side-list entries, whose keys go stale when account IDs are remapped.
IS_INDUSTRY_LIST = "list_name <=> 'INDUSTRY'"


def raw_table(name: str) -> str:
    """Return the name of the store table that holds an input table's monthly snapshots."""
    return f"raw/{name}"


@dataclass(frozen=True)
class Batch:
    """Execution context for one reporting month.

    ``month`` may be any day of the month and is normalised to the month end. ``replace`` overwrites the raw
    snapshots, which are otherwise immutable. If ``buckets`` is set, the exposure and loan facts are bucketed by
    account into that many buckets, which costs one shuffle per fact and avoids one in every downstream job.
    """

    inputs: Inputs
    store: Store
    month: date
    replace: bool = False
    buckets: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "month", month_end(self.month))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str,
        month: date,
        replace: bool = False,
    ) -> Batch:
        """Create a batch that reads input tables from ``data_dir`` and writes under ``store_dir``."""
        return cls(Inputs(spark, data_dir), Store(spark, store_dir), month, replace)

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
    ) -> Batch:
        """Create a batch for ad-hoc runs, with an empty temporary store that lasts until the application ends."""
        return cls.open(spark, data_dir, create_scratch_dir(spark, "store"), month)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def __getitem__(self, name: str) -> DataFrame:
        """Return this month's input table with its dated corrections and any account ID remapping applied."""
        df = self.corrected(name)
        if name == "side_lists" and self.remaps is not None:
            remapped_df = remap_keys(
                df.where(IS_INDUSTRY_LIST), "account_id", self.remaps
            )
            return df.where(f"NOT {IS_INDUSTRY_LIST}").union(
                remapped_df.select(*df.columns)
            )
        return df

    def has(self, name: str) -> bool:
        """Return whether a table exists in the current inputs or has a snapshot for this month."""
        return self.inputs.has(name) or self.store.has(raw_table(name), self.month)

    def corrected(self, name: str) -> DataFrame:
        """Return this month's input table, applying only those of its dated corrections that have no hook."""
        df = self.uncorrected(name)
        corrections = [rule for rule in self.corrections.get(name, ()) if not rule.hook]
        return (
            apply_in_order(df, corrections, "_reason").drop("_reason")
            if corrections
            else df
        )

    def uncorrected(self, name: str) -> DataFrame:
        """Return this month's snapshot of an input table, falling back to the current input."""
        if self.store.has(raw_table(name), self.month):
            return self.store.read(raw_table(name), self.month, schemas.TABLES[name])
        return self.inputs[name]

    @cached_property
    def corrections(self) -> dict[str, list[Correction]]:
        """The dated corrections in effect this month, keyed by target input table."""
        by_table = (
            read_corrections(self.inputs["corrections"], self.month)
            if self.inputs.has("corrections")
            else {}
        )
        if unknown_tables := by_table.keys() - schemas.TABLES.keys():
            raise ValueError(
                f"Corrections target unknown tables: {', '.join(sorted(map(str, unknown_tables)))}"
            )
        if any(
            rule.hook
            for name in by_table.keys() - {"exposures"}
            for rule in by_table[name]
        ):
            raise ValueError("Only corrections of the exposures can name a hook")
        return by_table

    @cached_property
    def remaps(self) -> DataFrame | None:
        """The account ID remappings with chains resolved, or None if none were provided."""
        return (
            resolve_remaps(self["key_remaps"], order="line_no")
            if self.has("key_remaps")
            else None
        )

    @cached_property
    def rule_hooks(self) -> dict[str, str] | None:
        """The hook of each adjustment rule that runs between the standing corrections, or None if not provided."""
        return read_rule_hooks(self["rule_hooks"]) if self.has("rule_hooks") else None

    @cached_property
    def scale(self) -> MasterScale:
        """The month's master rating scale, cached on first access."""
        return MasterScale.read(self["master_scale"])

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Overwrite this month of ``table`` and return the stored rows. ``options`` are Parquet writer options."""
        return self.store.write(table, self.month, df, partition_by, **options)

    def write_fact(
        self,
        table: str,
        df: DataFrame,
        position_col: str,
        accounts: DataFrame | None = None,
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``write``, but bucket by account if ``buckets`` is set. ``position_col`` is a row-number column.

        If account IDs repeat, pass as ``accounts`` a table that is cheap to scan and has roughly the same accounts.
        Without account bucketing, a fact that is partitioned by its unique ``key`` is stored with that partitioning.
        """
        if not self.buckets:
            return (
                self.store.write_by_row_key(table, self.month, df, key)
                if key
                else self.write(table, df)
            )
        bucket_spec = "account_id", self.buckets
        layout = (
            BucketLayout(*bucket_spec)
            if accounts is None
            else BucketLayout.suiting(accounts, *bucket_spec)
        )
        return self.store.write_in_buckets(table, self.month, df, layout, position_col)

    def freeze(self, *names: str) -> None:
        """Snapshot undated input tables for this month so that reruns read the same data."""

        def write_snapshot(name: str) -> None:
            self.store.write_once(
                raw_table(name), self.month, self.inputs[name], self.replace
            )

        run_concurrently(self.spark, *(partial(write_snapshot, name) for name in names))

    def export(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        """Overwrite this month's CSV export of ``table``."""
        self.store.export(table, self.month, df, partition_by, compression)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Write this month of ``table``, export the stored rows as CSV, and return them."""
        stored_df = self.write(table, df)
        self.export(table, sort_report_within_partitions(stored_df))
        return stored_df

    def stored_or(self, table: str, build: Callable[[Batch], DataFrame]) -> DataFrame:
        """Read this month of ``table`` from the store, or derive it with ``build`` if it has not been written."""
        if self.store.has(table, self.month):
            return self.store.read(table, self.month)
        log.info(
            "%s is not stored for %s; deriving it from the inputs", table, self.month
        )
        return build(self)
