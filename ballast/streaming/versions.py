"""Versioned tables for streaming output, with one Parquet directory per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballast.functions.expressions import literal_table
from ballast.sources import files
from ballast.sources.store import COMPRESSION, SUCCESS_MARKER

# Compaction is not worthwhile below MIN_DELTAS; MAX_DELTAS caps the number of deltas a reader has to open.
MIN_DELTAS, MAX_DELTAS = 4, 256


class VersionedTable:
    """A table stored as ``<root>/version=<n>`` directories. Readers see only versions that Spark has committed.

    A version is immutable once a later one exists, so readers are isolated from the running stream.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def size(self, versions: list[int]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum(files.size(self.spark, self.path(version)) for version in versions)

    def numbers(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        markers = files.matching(self.spark, self.root, f"version=*/{SUCCESS_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def read(self, versions: list[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = f"{self.schema}, version bigint"
        if not versions:
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*map(self.path, versions))
        )

    def latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(self.numbers()[-1:]).drop("version")

    def publish(self, df: DataFrame, version: int) -> None:
        """Write ``version``, archiving any interrupted attempt. An already committed version is left unchanged."""
        if files.exists(self.spark, f"{self.path(version)}/{SUCCESS_MARKER}"):
            # A replayed micro-batch must still be executed so that the state store is updated.
            df.write.format("noop").mode("append").save()
            return
        files.archive_path(self.spark, self.path(version), f"{self.root}/_stopped")
        df.write.parquet(self.path(version), compression=COMPRESSION)


class MergeOnReadTable:
    """A keyed table stored as a snapshot plus subsequent deltas, which are merged at read time.

    Each micro-batch writes only its own rows. Deltas are compacted into a new snapshot once they reach the size of the
    current one, which bounds write amplification. ``merge_fn`` reduces rows with a ``version`` column to one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.snapshots = VersionedTable(spark, f"{root}/snapshots", schema)
        self.deltas = VersionedTable(spark, f"{root}/deltas", schema)
        self.merge = merge_fn

    def _live(self) -> tuple[list[int], list[int]]:
        snapshot_versions = self.snapshots.numbers()[-1:]
        return snapshot_versions, [
            version
            for version in self.deltas.numbers()
            if version > max(snapshot_versions, default=-1)
        ]

    def read(self) -> DataFrame:
        """Read the table as of the latest committed delta."""
        snapshot_versions, delta_versions = self._live()
        return self.merge(
            self.snapshots.read(snapshot_versions).unionByName(
                self.deltas.read(delta_versions)
            )
        ).drop("version")

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a delta and compact if needed. Replaying a micro-batch is idempotent."""
        self.deltas.publish(changes, batch_id)
        snapshot_versions, delta_versions = self._live()
        if len(delta_versions) < MIN_DELTAS:
            return
        if len(delta_versions) >= MAX_DELTAS or self.deltas.size(
            delta_versions
        ) >= self.snapshots.size(snapshot_versions):
            self.snapshots.publish(self.read(), delta_versions[-1])

    def superseded(self, keep: int = 2) -> list[str]:
        """List the paths that a retention policy can delete while leaving the latest ``keep`` snapshots readable."""
        snapshot_versions = self.snapshots.numbers()
        if not 0 < keep <= len(snapshot_versions):
            return []
        expired_delta_versions = (
            version
            for version in self.deltas.numbers()
            if version <= snapshot_versions[-keep]
        )
        return [
            *map(self.snapshots.path, snapshot_versions[:-keep]),
            *map(self.deltas.path, expired_delta_versions),
        ]
