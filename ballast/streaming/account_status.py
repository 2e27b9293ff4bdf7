"""Maintain the latest state of every card and loan account by upserting monthly records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ballast.operators.ranking import first_row_per_key, hash_prefixed_keys
from ballast.sources import schemas
from ballast.streaming.versions import MergeOnReadTable

INPUT_SCHEMA = schemas.PERFORMANCE


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per account regardless of arrival order, so late and duplicate records are safe."""
    return first_row_per_key(
        records,
        hash_prefixed_keys(["account_no"]),
        "month_end DESC, loaded_at DESC, record_id DESC",
    )


def account_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the merge-on-read account table for the stream under ``folder``."""
    return MergeOnReadTable(spark, f"{folder}/accounts", INPUT_SCHEMA, newest_records)


def track_account_status(performance: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream that upserts accounts under ``folder``, writing only each micro-batch's latest records."""
    table = account_table(performance.sparkSession, folder)
    return performance.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(
        lambda records, batch_id: table.update(newest_records(records), batch_id)
    )


def read_current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per account, as of the latest micro-batch."""
    return account_table(spark, folder).read()
