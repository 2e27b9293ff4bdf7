"""Read and write monthly snapshot history, partitioned as ``<folder>/report_month=<date>``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.functions.expressions import literal_table
from ballast.functions.months import month_end
from ballast.sources import files
from ballast.sources.store import COMPRESSION, month_of_folder


def write_snapshots(
    df: DataFrame, root: str, partition_by: Sequence[str], spread_by: str
) -> None:
    """Write ``df`` partitioned by ``partition_by`` and ``report_month``, overwriting only the partitions it contains.

    Range partitioning writes a small month as one file and splits a large one by ``spread_by``. As in ``Store``,
    overwritten partitions are archived under ``_replaced`` once the new ones are fully written.
    """
    spark = df.sparkSession
    partition_cols = [*partition_by, "report_month"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging_dir = f"_incoming/{uuid.uuid4().hex}"
    output_path = f"{root}/{staging_dir}" if files.exists(spark, root) else root
    df.repartitionByRange(num_partitions, *partition_cols, spread_by).write.parquet(
        output_path, partitionBy=partition_cols, compression=COMPRESSION
    )
    for staging_path in files.matching(
        spark, f"{root}/{staging_dir}", "/".join(f"{name}=*" for name in partition_cols)
    ):
        partition_dir = staging_path.partition(f"{staging_dir}/")[2]
        files.archive_path(
            spark, f"{root}/{partition_dir}", f"{root}/_replaced/{partition_dir}"
        )
        files.move(spark, staging_path, f"{root}/{partition_dir}")


def read_month_range(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    start_month: date,
    end_month: date,
    schema: str,
) -> DataFrame:
    """Read the snapshots from ``start_month`` to ``end_month`` inclusive, with a ``report_month`` column.

    ``folders`` are relative to ``root``. Each month is read from the first folder that contains it.
    """
    path_by_month: dict[date, str] = {}
    for folder in folders:
        for path in files.matching(spark, f"{root}/{folder}", "report_month=*"):
            path_by_month.setdefault(month_of_folder(path), path)
    paths = [
        path
        for month, path in path_by_month.items()
        if month_end(start_month) <= month <= month_end(end_month)
    ]
    read_schema = f"{schema}, report_month date"
    if not paths:
        return literal_table(spark, [], read_schema)
    return spark.read.schema(read_schema).option("basePath", root).parquet(*paths)
