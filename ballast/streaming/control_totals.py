"""Monthly control totals, updated incrementally as the warehouse feed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ballast.exposures.slices import LOAD_WINDOW_DAYS
from ballast.functions.expressions import derive_columns
from ballast.functions.months import month_end_expr
from ballast.operators.exact_totals import repeatable_sums
from ballast.operators.totals import summarize
from ballast.streaming.versions import VersionedTable

# The exposure columns that the stream reads.
INPUT_SCHEMA = """
    as_of timestamp_ntz, loaded_at timestamp_ntz, entity string, portfolio string, amount double, rwa double
"""
_OUTPUT_SCHEMA = """
    report_month date, entity string, portfolio string, row_count bigint, late_rows bigint, amount double, rwa double
"""


def control_totals(exposures: DataFrame) -> DataFrame:
    """Aggregate row counts, late-row counts and sums by month, entity and portfolio, for batch or streaming input.

    The sums are exact, so they do not depend on arrival order or micro-batch boundaries.
    """
    return summarize(
        derive_columns(exposures, report_month=month_end_expr("as_of")),
        ["report_month", "entity", "portfolio"],
        row_count="count(*)",
        late_rows=f"count_if(datediff(CAST(loaded_at AS DATE), report_month) > {LOAD_WINDOW_DAYS})",
        **repeatable_sums(["amount", "rwa"]),
    )


def _get_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/totals", _OUTPUT_SCHEMA)


def track_control_totals(exposures: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream that publishes all totals under ``folder`` after each micro-batch.

    There is no watermark because a slice may arrive weeks late and must still be counted. State is one row per group.
    """
    totals_table = _get_totals_table(exposures.sparkSession, folder)
    return (
        control_totals(exposures)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(totals_table.publish)
    )


def read_current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published totals."""
    return _get_totals_table(spark, folder).latest()
