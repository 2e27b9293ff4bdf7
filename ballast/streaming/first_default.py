"""Track each application's first default and second delinquent month as performance records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ballast.functions.expressions import derive_columns
from ballast.operators.ranking import max_by_key
from ballast.operators.totals import summarize
from ballast.scorecard.panel import BAD, IS_LATE
from ballast.session import apply_stream_settings
from ballast.streaming.versions import MergeOnReadTable

# The performance columns that the stream reads.
INPUT_SCHEMA = """
    application_id string, month_end date, loaded_at timestamp_ntz,
    block_code string, cycles_due int, days_delinquent int, balance double
"""
_MILESTONES = ("first_month", "first_bad", "second_late")
_OUTPUT_SCHEMA = (
    "application_id string, first_month date, first_bad date, second_late date"
)

# The sighting column packs an observation into one bigint: months since year 0 in the high bits and the
# micro-batch timestamp in milliseconds in the low bits.
_MONTH_BITS, _TIME_BITS = 17, 44
_NOW_MILLIS = "unix_millis(current_timestamp())"


def _decode_month_expr(packed_expr: str) -> str:
    return f"shiftright({packed_expr}, {_TIME_BITS})"


def compute_milestone_updates(performance: DataFrame) -> DataFrame:
    """Compute milestones for applications that were ever delinquent or in default.

    Batch input returns all such applications; streaming input returns only those that changed.

    State per application is a fixed number of earliest observations. These are unaffected by arrival order or
    duplicates, so a late-arriving record simply corrects the result. A result has changed if a month it depends on
    was first seen in the current micro-batch. Spark replays a micro-batch with its original timestamp.
    """
    observations = derive_columns(
        performance.where("application_id IS NOT NULL"),
        sighting=f"shiftleft(12L * year(month_end) + month(month_end) - 1, {_TIME_BITS}) + {_NOW_MILLIS}",
    )
    # Distinct months differ in at least one bit, so the minimums per (bit, value) include the two earliest months.
    min_delinquency_exprs = (
        f"min(IF({IS_LATE} AND getbit(sighting, {_TIME_BITS + bit}) = {value}, sighting, NULL))"
        for bit in range(_MONTH_BITS)
        for value in (0, 1)
    )
    state = summarize(
        observations,
        ["application_id"],
        first_month="min(sighting)",
        first_bad=f"min(IF({BAD}, sighting, NULL))",
        late=f"array({', '.join(min_delinquency_exprs)})",
    )
    delinquent_or_defaulted = derive_columns(state, first_late="array_min(late)").where(
        "coalesce(first_bad, first_late) IS NOT NULL"
    )
    milestones = derive_columns(
        delinquent_or_defaulted,
        second_late=f"array_min(filter(late, s -> {_decode_month_expr('s')} > {_decode_month_expr('first_late')}))",
    )
    # A single delinquent month counts as a change only if it is what qualifies the application for the output.
    tracked_exprs = (
        *_MILESTONES,
        "IF(second_late IS NULL AND first_bad IS NOT NULL, NULL, first_late)",
    )
    updates = milestones.where(
        " OR ".join(
            f"{expr} % {2**_TIME_BITS} = {_NOW_MILLIS}" for expr in tracked_exprs
        )
    )
    date_exprs = (
        f"add_months(DATE '0000-01-31', int({_decode_month_expr(name)})) AS {name}"
        for name in _MILESTONES
    )
    return updates.selectExpr("application_id", *date_exprs)


def milestone_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the milestone table under ``folder``. Each delta holds the applications changed by one micro-batch."""

    def get_latest_milestones(df: DataFrame) -> DataFrame:
        return max_by_key(
            df, ["application_id"], "version", **{name: name for name in _MILESTONES}
        )

    return MergeOnReadTable(
        spark, f"{folder}/milestones", _OUTPUT_SCHEMA, get_latest_milestones
    )


def track_first_defaults(performance: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream that publishes the changed applications under ``folder`` after each micro-batch."""
    apply_stream_settings(performance.sparkSession)
    return (
        compute_milestone_updates(performance)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(milestone_table(performance.sparkSession, folder).update)
    )


def read_current_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published milestones for each application."""
    return milestone_table(spark, folder).read()
