"""Tables bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

A bucket is read by one task and cannot be split. Rows with a null key or a skewed key (one with more rows than an
average bucket) are therefore stored separately and distributed across all files. The two groups are the partitions
``in_bucket=true`` and ``in_bucket=false`` of one Parquet table, which any reader can load in full. Tables bucketed by
a unique key do not need this split.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from ballast.execution import estimate_partition_count
from ballast.functions.expressions import derive_columns, literal, is_in
from ballast.operators.joins import lookup
from ballast.sources import files

LAYOUT_FILE = "_buckets.json"
ROW_KEY_FILE = "_row_key.json"


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec: a string or integer ``key``, the number of ``buckets`` and the skewed (``crowded``) keys to skip."""

    key: str
    buckets: int
    crowded: tuple[str | int, ...] = ()

    @classmethod
    def suiting(cls, rows: DataFrame, key: str, num_buckets: int) -> BucketLayout:
        """Infer a layout from the key distribution of ``rows``. Fewer than ``num_buckets`` keys can be skewed."""
        key_counts = rows.where(f"{key} IS NOT NULL").groupBy(key).count()
        skewed_key_counts = key_counts.where(
            f"count > {max(rows.count() // num_buckets, 1)}"
        ).collect()
        return cls(
            key, num_buckets, tuple(sorted(row[key] for row in skewed_key_counts))
        )

    @property
    def is_crowded(self) -> str:
        return is_in(self.key, self.crowded)

    @property
    def in_bucket(self) -> str:
        return f"{self.key} IS NOT NULL AND NOT {self.is_crowded}"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
    table_name = f"ballast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, layout: BucketLayout, salt_column: str, compression: str
) -> None:
    """Write a new directory with one sorted file per bucket, distributing overflow rows by ``salt_column``."""
    spark, key = df.sparkSession, layout.key
    # Repartitioning and bucketing use the same hash, so each task writes exactly one bucket.
    shuffle_key = expr(
        f"IF(in_bucket, {key}, CAST(hash({salt_column}) AS {dict(df.dtypes)[key]}))"
    )
    writer = (
        derive_columns(df, in_bucket=layout.in_bucket)
        .repartition(layout.buckets, shuffle_key)
        .write.partitionBy("in_bucket")
    )
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(layout.buckets, key).sortBy(key).option(
            "compression", compression
        )
        writer.saveAsTable(table_name, "parquet", path=path)
    metadata = {
        "key": key,
        "buckets": layout.buckets,
        "crowded": layout.crowded,
        "schema": df.schema.jsonValue(),
    }
    files.write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps(metadata))


def write_by_row_key(
    df: DataFrame, path: str, key: Sequence[str], compression: str
) -> None:
    """Write a new directory bucketed by a unique ``key``.

    The bucket count is estimated from the size of ``df``, which must be cheap to count.
    """
    spark = df.sparkSession
    num_buckets = estimate_partition_count(df)
    # Spark skips this shuffle if the data already has this partitioning.
    writer = (
        df.repartition(num_buckets, *key)
        .write.bucketBy(num_buckets, *key)
        .option("compression", compression)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)
    metadata = {
        "key": key,
        "buckets": num_buckets,
        "columns": df.schema.toNullable().toDDL(),
    }
    files.write_text(spark, f"{path}/{ROW_KEY_FILE}", json.dumps(metadata))


def read_by_row_key(spark: SparkSession, path: str) -> DataFrame | None:
    """Read ``write_by_row_key`` output for shuffle-free joins on its key. Return None for any other directory."""
    if not files.exists(spark, f"{path}/{ROW_KEY_FILE}"):
        return None
    metadata = json.loads(files.read_text(spark, f"{path}/{ROW_KEY_FILE}"))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({metadata["columns"]}) USING parquet
            CLUSTERED BY ({", ".join(metadata["key"])}) INTO {metadata["buckets"]} BUCKETS LOCATION {literal(path)}"""
        )
        return spark.table(table_name)


class BucketedTable:
    """A table written by ``write_bucketed``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        metadata = json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}"))
        self.spark, self.path = spark, path
        self.layout = BucketLayout(
            metadata["key"], metadata["buckets"], tuple(metadata["crowded"])
        )
        self.columns = StructType.fromJson(metadata["schema"]).toNullable().toDDL()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BucketedTable | None:
        """Return the table at ``path``, or None if it is not bucketed."""
        return (
            cls(spark, path) if files.exists(spark, f"{path}/{LAYOUT_FILE}") else None
        )

    def _read(self, condition: str) -> DataFrame:
        df = self.spark.read.schema(f"{self.columns}, in_bucket boolean").parquet(
            self.path
        )
        return df.where(condition).drop("in_bucket")

    @property
    def rows(self) -> DataFrame:
        """All rows, read without bucketing metadata."""
        return self._read("true")

    @property
    def overflow(self) -> DataFrame:
        """The rows with a null or skewed key."""
        return self._read("NOT in_bucket")

    @cached_property
    def buckets(self) -> DataFrame:
        """The bucketed rows, which Spark recognizes as partitioned by the key. Includes every key that occurs once."""
        key = self.layout.key
        location = literal(f"{self.path}/in_bucket=true")
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.columns}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.layout.buckets} BUCKETS LOCATION {location}"""
            )
            return self.spark.table(table_name)

    def enrich(self, table: DataFrame) -> DataFrame:
        """Left join a ``table`` with one row per key, like ``lookup``, without shuffling this table.

        ``table`` also avoids a shuffle if it has the same bucketing. Only its rows for skewed keys are broadcast.
        """
        key = self.layout.key
        skewed_lookup = broadcast(table.where(self.layout.is_crowded))
        joined = self.buckets.join(table, key, "left").unionByName(
            self.overflow.join(skewed_lookup, key, "left")
        )
        return joined.select(*dict.fromkeys([*self.buckets.columns, *table.columns]))

    def by_key(
        self, table: DataFrame, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``transform(rows, table)`` for a transform that handles keys independently and ignores null keys.

        Only skewed keys go through the transform's shuffles, where Spark can partially aggregate or split them.
        """
        skewed_result = transform(
            self.overflow.where(self.layout.is_crowded),
            table.where(self.layout.is_crowded),
        )
        return transform(self.buckets, table.where(self.layout.in_bucket)).unionByName(
            skewed_result
        )


def enrich(rows: DataFrame | BucketedTable, table: DataFrame, key: str) -> DataFrame:
    """Left join a ``table`` with one row per ``key``, using a bucketed join if ``rows`` is bucketed by that key."""
    if isinstance(rows, DataFrame):
        return lookup(rows, table, key)
    return (
        rows.enrich(table) if rows.layout.key == key else lookup(rows.rows, table, key)
    )
