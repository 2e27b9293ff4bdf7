"""Execution and performance helpers that do not affect a job's results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ballast.session import create_scratch_dir

# Typical size of a Parquet row group, the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 * 2**20
# Below this size, running a single task is faster than shuffling.
SMALL_SCAN_BYTES = 2 * 2**20
# Number of wide fact rows (about 1 KB each) that can be sorted without spilling.
ROWS_PER_PARTITION = 2**17


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage in a way that survives executor loss."""
    path = f"{create_scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps of a job concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure, so no write is left running in the background.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' ``PYTHONPATH``, in case the package is not installed."""
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, project_root])


def _estimate_scan_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` if it has too few row groups to use all cores. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        SMALL_SCAN_BYTES < _estimate_scan_bytes(df) < num_cores * ROW_GROUP_BYTES / 2
        and len(df.inputFiles()) < num_cores / 2
    )
    return df.repartition(num_cores, key) if needs_repartition else df


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count based on row count, with at least one per core. ``df`` should be cheap to count."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_PARTITION),
    )


def apply_with_packed_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_columns: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` with all columns except ``input_columns`` temporarily packed into one struct.

    Returns the same rows as ``transform(df)``. A join copies a struct as one block of bytes, which is much faster than
    copying column by column.
    """
    packed_columns = ", ".join(name for name in df.columns if name not in input_columns)
    result_df = transform(
        df.selectExpr(*input_columns, f"struct({packed_columns}) AS _packed")
    ).selectExpr("* EXCEPT (_packed)", "_packed.*")
    return result_df.selectExpr(*dict.fromkeys([*df.columns, *result_df.columns]))


def apply_with_narrow_projection(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    input_columns: Sequence[str],
    updates: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to a narrow projection of ``df`` and join the result back on ``key``.

    Returns the same rows as ``transform(df)``, but shuffles the wide rows only once regardless of the number of joins.
    The transform sees only the unique, non-null ``key``, the ``input_columns`` and the columns it ``updates``. It may
    drop rows and add columns, which follow those of ``df``. ``df`` is read twice, so it should be materialized.
    """
    result_df = transform(df.selectExpr(*key, *input_columns, *updates)).drop(
        *input_columns
    )
    return (
        df.drop(*updates)
        .join(result_df, list(key))
        .selectExpr(*dict.fromkeys([*df.columns, *result_df.columns]))
    )


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Force downstream operators to be compiled into a separate Java method.

    Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods above 8,000 bytes, a
    limit that chained transformations on a wide table soon exceed. A generator that emits one empty row starts a new
    method, which halves the runtime.
    """
    return df.selectExpr("*", "inline(array(struct()))")
