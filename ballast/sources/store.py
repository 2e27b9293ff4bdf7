"""Parquet result tables, partitioned by month as ``<root>/<layer>/<table>/report_month=<date>``.

Each partition is a separate Spark write, so overwriting one never affects another. A partition is visible only
once Spark has committed it with a ``_SUCCESS`` marker.

The store never deletes data. An overwrite goes to a staging directory and is promoted only when complete. The old
partition is archived under ``<table>/_replaced``, which table readers skip, until a retention policy removes it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.functions.months import month_end
from ballast.operators.reshape import union_tagged
from ballast.sources import files
from ballast.sources.buckets import (
    BucketedTable,
    BucketLayout,
    read_by_row_key,
    write_bucketed,
    write_by_row_key,
)
from ballast.sources.csv_files import export_csv

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
SUCCESS_MARKER = "_SUCCESS"


def month_of_folder(path: str) -> date:
    """Parse the month from a partition path such as ``.../report_month=2014-06-30/...``."""
    return date.fromisoformat(path.rsplit("report_month=", 1)[1].split("/")[0])


def exported(table: str) -> str:
    """Return the location of a table's CSV export: the same table name in the ``export`` layer."""
    return f"export/{table.partition('/')[2]}"


def no_dictionary_encoding_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding, for ``columns`` that repeat only in adjacent rows.

    Compression already removes such repeats, but not the dictionary indices that would replace them.
    """
    return {f"parquet.enable.dictionary#{name}": "false" for name in columns}


class Store:
    """Monthly tables and exports under ``root``. Table names are prefixed with their layer, as in ``fact/loans``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written: dict[str, StructType] = {}

    def path(self, table: str, month: date) -> str:
        """Return the partition path for a table and month."""
        return f"{self.root}/{table}/report_month={month_end(month)}"

    def _replaced(self, table: str, month: date) -> str:
        return self.path(f"{table}/_replaced", month)

    def _committed(self, table: str, month: date) -> str | None:
        """Return the committed path, if any, falling back to the latest archive if a promotion stopped midway."""
        path = self.path(table, month)
        if files.exists(self.spark, f"{path}/{SUCCESS_MARKER}"):
            return path
        if not files.matching(
            self.spark, self.path(f"{table}/_incoming", month), f"*/{SUCCESS_MARKER}"
        ):
            return None
        markers = files.matching(
            self.spark, self._replaced(table, month), f"*/{SUCCESS_MARKER}"
        )
        return max(markers).removesuffix(f"/{SUCCESS_MARKER}") if markers else None

    def _put(self, table: str, month: date, write_fn: Callable[[str], None]) -> str:
        """Write the partition with ``write_fn``, via staging if it already exists, and return its path."""
        path = self.path(table, month)
        if not files.exists(self.spark, path):
            write_fn(path)
            return path
        staging_path = self.staging_folder(table, month)
        write_fn(staging_path)
        return self.promote(table, month, staging_path)

    def staging_folder(self, table: str, month: date) -> str:
        """Return a unique staging path for the partition, hidden from readers until it is promoted."""
        return f"{self.path(f'{table}/_incoming', month)}/{uuid.uuid4().hex}"

    def promote(self, table: str, month: date, staging_path: str) -> str:
        """Archive the old partition, replace it with a fully written staging directory, and return the final path."""
        path = self.path(table, month)
        self._written.pop(path, None)
        files.archive_path(self.spark, path, self._replaced(table, month))
        files.move(self.spark, staging_path, path)
        return path

    def folder(self, table: str, month: date) -> str:
        """Return the path of the committed partition, or raise ``FileNotFoundError`` if there is none."""
        path = self._committed(table, month)
        if path is None:
            raise FileNotFoundError(
                f"{table} is not stored for {month_end(month)} under {self.root}"
            )
        return path

    def stored_at(self, table: str, month: date) -> int | None:
        """Return the partition's commit time in epoch milliseconds, or None if it is missing or uncommitted."""
        path = self._committed(table, month)
        return path and files.get_modification_time(
            self.spark, f"{path}/{SUCCESS_MARKER}"
        )

    def has(self, table: str, month: date) -> bool:
        """Return whether the month has a committed partition."""
        return self._committed(table, month) is not None

    def months(self, table: str) -> list[date]:
        """List a table's committed months, oldest first."""
        paths = files.matching(
            self.spark,
            f"{self.root}/{table}",
            "{report_month=*,_incoming/report_month=*}",
        )
        return sorted(
            month
            for month in set(map(month_of_folder, paths))
            if self.has(table, month)
        )

    def write(
        self,
        table: str,
        month: date,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Overwrite the month's partition with ``df`` and read it back. ``options`` go to the Parquet writer."""
        write_fn = partial(
            df.write.options(**options).parquet,
            partitionBy=list(partition_by) or None,
            compression=COMPRESSION,
        )
        path = self._put(table, month, write_fn)
        self._written[path] = df.schema
        log.info("Wrote %s for %s", table, month)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_in_buckets(
        self,
        table: str,
        month: date,
        df: DataFrame,
        layout: BucketLayout,
        spread_by: str,
    ) -> DataFrame:
        """Like ``write``, but bucketed and sorted. Unbucketed rows are distributed by the ``spread_by`` column."""
        staging_path = self.staging_folder(table, month)
        write_bucketed(df, staging_path, layout, spread_by, COMPRESSION)
        path = self.promote(table, month, staging_path)
        log.info("Wrote %s for %s in %d buckets", table, month, layout.buckets)
        return BucketedTable(self.spark, path).rows

    def bucketed(self, table: str, month: date) -> BucketedTable | None:
        """Return the partition as a bucketed table, or None if it is missing or not bucketed."""
        path = self._committed(table, month)
        return BucketedTable.at(self.spark, path) if path else None

    def write_by_row_key(
        self, table: str, month: date, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Like ``write``, but with rows distributed across files by their unique ``key``."""
        path = self._put(
            table,
            month,
            partial(write_by_row_key, df, key=key, compression=COMPRESSION),
        )
        self._written[path] = df.schema
        log.info("Wrote %s for %s", table, month)
        return self.read(table, month)

    def by_row_key(self, table: str, month: date) -> DataFrame | None:
        """Read the partition for a join on its unique key; return None if it is missing or not written by that key."""
        path = self._committed(table, month)
        return read_by_row_key(self.spark, path) if path else None

    def write_once(
        self, table: str, month: date, df: DataFrame, replace: bool = False
    ) -> bool:
        """Write the partition if it is not yet committed or ``replace`` is set. Return whether it was written."""
        if not replace and self.has(table, month):
            log.warning("%s is already stored for %s; skipped", table, month)
            return False
        self.write(table, month, df)
        return True

    def read(
        self, table: str, month: date, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the committed partition for one month."""
        path = self.folder(table, month)
        if bucketed := BucketedTable.at(self.spark, path):
            return bucketed.rows
        schema = schema or self._written.get(path)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def read_history(self, table: str, schema: str) -> DataFrame:
        """Union all committed partitions of a table, adding a ``report_month`` column."""
        dfs_by_month = {
            month: self.read(table, month, schema) for month in self.months(table)
        }
        if not dfs_by_month:
            raise FileNotFoundError(f"{table} has no stored month under {self.root}")
        return union_tagged(dfs_by_month, "report_month")

    def export(
        self,
        table: str,
        month: date,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        """Export ``df`` as CSV, overwriting the table's existing export for the month."""
        self._put(
            exported(table),
            month,
            partial(export_csv, df, partition_by=partition_by, compression=compression),
        )
        log.info("Exported %s for %s", table, month)
