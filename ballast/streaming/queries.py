"""Predefined streaming queries. Each replays an input table through its stream and returns the published output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.functions.expressions import select_columns
from ballast.session import create_scratch_dir
from ballast.streaming import account_status, control_totals, first_default
from ballast.streaming.landing import read_landing_stream, replay_table


def _replay(
    df: DataFrame,
    schema: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> str:
    spark = df.sparkSession
    folder = create_scratch_dir(spark, "stream")
    landing_dir = f"{folder}/landing"
    replay_table(
        df.to(StructType.fromDDL(schema)),
        landing_dir,
        lambda: build_writer(read_landing_stream(spark, landing_dir, schema), folder),
    )
    return folder


def stream_control_totals(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Replay all exposure slices and return the monthly control totals."""
    batch = Batch.scratch(spark, data_dir, month)
    exposures = batch["exposures"]
    folder = _replay(
        exposures, control_totals.INPUT_SCHEMA, control_totals.track_control_totals
    )
    return control_totals.read_current_totals(spark, folder)


def stream_account_status_upsert(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Replay all performance records and return the latest state of each account."""
    batch = Batch.scratch(spark, data_dir, month)
    performance = batch["performance"]
    folder = _replay(
        performance, account_status.INPUT_SCHEMA, account_status.track_account_status
    )
    columns = "account_no record_id application_id month_end block_code cycles_due days_delinquent balance"
    return select_columns(account_status.read_current_accounts(spark, folder), columns)


def stream_first_default(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Replay all performance records and return milestones for applications ever delinquent or in default."""
    batch = Batch.scratch(spark, data_dir, month)
    performance = batch["performance"]
    folder = _replay(
        performance, first_default.INPUT_SCHEMA, first_default.track_first_defaults
    )
    return first_default.read_current_defaults(spark, folder)
