"""Monthly tables that are published only if their rows reconcile with their control totals.

A delivery is staged with its totals and validated during the write, so an accepted delivery is read only once. Its
rows and totals then replace the stored month in a single move. A rejected or interrupted delivery leaves the stored
month unchanged. Rejected deliveries are quarantined under ``<table>/_refused`` with their differences.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, literal
from ballast.operators.exact_totals import ControlTotals
from ballast.sources import files
from ballast.sources.store import COMPRESSION, Store

log = logging.getLogger(__name__)

# Subdirectories of each month, ignored when its data is read.
TOTALS = "_controls/totals"
DIFFERENCES = "_controls/differences"


@dataclass(frozen=True)
class CheckedTable:
    """A ``table`` in a store, with the ``controls`` that each month must satisfy."""

    store: Store
    table: str
    controls: ControlTotals

    def deliver(
        self,
        month: date,
        df: DataFrame,
        delivery_id: int,
        totals: DataFrame | None = None,
    ) -> bool:
        """Validate and publish ``df`` for the month under ``delivery_id``. Return whether it was published.

        The rows must match the sender's ``totals`` if given, or the stored totals otherwise. A month can therefore be
        redelivered at any time, but restated only with new totals. A first delivery without totals computes its own.
        """
        if totals is None:
            totals = (
                self.totals(month)
                if self.store.has(self.table, month)
                else self.controls.totals(df)
            )
        measures = self.controls.stated(totals)
        staging_dir = self.store.staging_folder(self.table, month)
        delivery_totals = derive_columns(
            totals.select(*self.controls.keys, *measures), delivery=literal(delivery_id)
        )

        observed_rows, row_checksums = self.controls.sealed(
            df, {name: self.controls.figures[name] for name in measures}
        )
        observed_totals, total_checksums = self.controls.sealed(
            delivery_totals, dict(zip(measures, measures))
        )
        observed_rows.write.parquet(staging_dir, compression=COMPRESSION)
        observed_totals.write.parquet(f"{staging_dir}/{TOTALS}")

        checksums_match = (
            row_checksums.get == total_checksums.get
            and None not in row_checksums.get.values()
        )
        if not checksums_match and (
            mismatch_count := self._record_differences(staging_dir, delivery_id)
        ):
            log.warning(
                "Refused delivery %d of %s for %s: %d totals differ",
                delivery_id,
                self.table,
                month,
                mismatch_count,
            )
            files.archive_path(self.store.spark, staging_dir, self._refused(month))
            return False
        self.store.promote(self.table, month, staging_dir)
        log.info("Published delivery %d of %s for %s", delivery_id, self.table, month)
        return True

    def totals(self, month: date) -> DataFrame:
        """Read the month's stored control totals, including their ``delivery`` ID."""
        return self.store.spark.read.parquet(
            f"{self.store.folder(self.table, month)}/{TOTALS}"
        )

    def audit(self, month: date) -> DataFrame:
        """Return the differences between a stored month's rows and totals. Empty unless its files were modified."""
        return self._differences(self.store.folder(self.table, month))

    def refusals(self, month: date) -> DataFrame | None:
        """Return the differences for each rejected ``delivery`` of the month, or None if none was rejected."""
        paths = files.matching(
            self.store.spark, self._refused(month), f"*/{DIFFERENCES}"
        )
        return self.store.spark.read.parquet(*paths) if paths else None

    def _refused(self, month: date) -> str:
        return self.store.path(f"{self.table}/_refused", month)

    def _differences(self, data_dir: str) -> DataFrame:
        df, totals = (
            self.store.spark.read.parquet(path)
            for path in (data_dir, f"{data_dir}/{TOTALS}")
        )
        return self.controls.differences(totals, self.controls.totals(df))

    def _record_differences(self, staging_dir: str, delivery_id: int) -> int:
        """Reconcile the staged rows with their totals by group, write the differences and return their count."""
        derive_columns(
            self._differences(staging_dir), delivery=literal(delivery_id)
        ).write.parquet(f"{staging_dir}/{DIFFERENCES}")
        return self.store.spark.read.parquet(f"{staging_dir}/{DIFFERENCES}").count()
