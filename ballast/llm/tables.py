"""Shared operator helpers for handling input DataFrames and running NumPy code over them in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from ballast.execution import add_package_to_worker_path, materialize

# Small enough for a block's working arrays to roughly fit in the CPU cache.
BLOCK_SIZE = 2**20
# Fixed cost added to each row's content size, which also bounds the number of rows per block.
ROW_OVERHEAD = 256
# Batches sent to Python are held off-heap in several copies, so Spark's default size is too large for text data.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def utf8(name: str) -> Column:
    """Return a text column as non-null UTF-8 bytes, aliased to ``text``."""
    return text_or_empty(name).cast("binary").alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, even when prefixed."""
    while any(existing.lower().endswith(name.lower()) for existing in df.columns):
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimiser from inlining it into downstream projections and filters."""
    return df.withColumn(name, explode(array(value)))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash (truncated SHA-256), wide enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(value, 256), 1, 32))


def select_utf8_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the id as ``doc_id`` and the text, as non-null UTF-8 bytes, as ``text``."""
    return documents.select(column(id_column).alias("doc_id"), utf8(text_column))


def row_identity(id_column: str, text_column: str) -> Column:
    """Build a non-null struct join key of ``doc_id`` and ``text_hash``, which distinguishes texts that share an id."""
    return struct(
        column(id_column).alias("doc_id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Like ``select_utf8_texts``, but use the ``row_identity`` key as ``doc_id``."""
    return documents.select(
        row_identity(id_column, text_column).alias("doc_id"), utf8(text_column)
    )


def materialize_with_row_ids(df: DataFrame, name: str, purpose: str) -> DataFrame:
    """Add a unique row id and materialise the result to shared storage so that the ids are stable."""
    return materialize(df.withColumn(name, monotonically_increasing_id()), purpose)


def derive_schema(df: DataFrame, columns: str, extra_ddl: str) -> StructType:
    """Build a nullable schema from the space-separated ``columns`` of ``df``, then the fields in ``extra_ddl``."""
    return StructType(
        [*df.select(*columns.split()).schema, *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def _prepare_python_tasks(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size, unless the session already sets it."""
    add_package_to_worker_path(spark)
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], content: str | None, block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_sizes = np.full(len(batch), ROW_OVERHEAD)
        if content:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[content].type)
                else pc.binary_length
            )
            row_sizes += length_func(batch[content]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // block_size))
            + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields dictionaries of columns in ``schema`` order."""
    _prepare_python_tasks(df.sparkSession)
    return df.mapInArrow(lambda batches: map(pa.record_batch, func(batches)), schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: StructType | str,
    content: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows.

    Each block holds at most ``block_size`` bytes or elements of the ``content`` column, plus one row. ``func`` yields
    dictionaries of columns in ``schema`` order.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches, content, block_size):
            yield from map(pa.record_batch, func(block))

    _prepare_python_tasks(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: StructType | str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _prepare_python_tasks(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: pa.table(func(group)), schema)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table, np.ndarray], dict],
    schema: StructType | str,
    content: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Like ``map_groups``, but batch small groups to reduce per-call overhead. ``key`` must be a struct of numbers.

    ``func`` receives about one block of complete groups, along with their offsets. ``tasks`` caps the number of tasks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for block in _split_into_blocks(batches, content, BLOCK_SIZE):
            rows = pa.Table.from_batches([*pending_group, block])
            key_changed = np.any(
                [np.diff(field.to_numpy()) for field in rows[key].flatten()], axis=0
            )
            group_starts = np.flatnonzero(np.append(True, key_changed))
            if group_starts[-1]:
                yield from pa.table(
                    func(rows.slice(0, group_starts[-1]), group_starts)
                ).to_batches()
            pending_group = rows.slice(group_starts[-1]).to_batches()
        if pending_group:
            rows = pa.Table.from_batches(pending_group)
            yield from pa.table(func(rows, np.array([0, len(rows)]))).to_batches()

    _prepare_python_tasks(df.sparkSession)
    partitioned_df = (
        df.repartition(key).coalesce(tasks) if tasks else df.repartition(key)
    )
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )
