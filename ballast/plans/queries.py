"""The month-end run as a predefined query over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.functions.expressions import recode
from ballast.operators.reshape import union_tagged
from ballast.plans.catalogue import JOBS, MONTH_END_JOBS
from ballast.plans.month_end import run_month


def month_end_run(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Run the month end in two attempts: the first stops after the fact tables, and the second resumes from the store.

    Returns one row per job, with the ``attempt`` that wrote its primary output and that output's row count.
    """
    batch = Batch.scratch(spark, data_dir, month)
    runs = [run_month(batch, ["exposure_fact", "loan_fact"]), run_month(batch)]
    attempt_by_job = {
        name: attempt for attempt, job_names in enumerate(runs, 1) for name in job_names
    }
    counts = {
        name: batch.store.read(JOBS[name].outputs[0], month).selectExpr(
            "count(*) AS row_count"
        )
        for name in MONTH_END_JOBS
    }
    return union_tagged(counts, "job").selectExpr(
        "job", f"{recode('job', attempt_by_job)} AS attempt", "row_count"
    )
