"""Predefined scorecard queries over a directory of input tables. Queries that write output use a scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.functions.expressions import select_columns
from ballast.scorecard import analysis, applications, history, jobs, panel, sample

_FEATURES = """stated_age education marital residence employment occupation job_code campaign bureau_score
    proven_income dti debt_ratio limit_ratio"""


def _label_with_full_history(batch: Batch) -> DataFrame:
    factors = applications.application_factors(
        batch["applications"], batch["side_lists"]
    )
    return sample.label_sample(
        factors, panel.compute_outcomes(panel.performance_panel(batch["performance"]))
    )


def performance_history_load(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return monthly performance totals, reading each month from the highest-priority store that contains it."""
    return history.monthly_totals(
        jobs.load_history(Batch.scratch(spark, data_dir, month))
    )


def harmonize_applications(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return applications from both origination systems with standardized codes."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        applications.harmonize(batch["applications"], batch["side_lists"]),
        """form_id result reasons age residence employment marital education
        supplementary vip blacklist fraud public_count""",
    )


def debt_to_income(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each applicant's monthly debt and debt-to-income ratio."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        applications.debt_to_income(batch["applications"]), "form_id payment debt dti"
    )


def application_exclusions(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the policy code, if any, that excludes each application from scorecard samples."""
    factors = jobs.application_factors(Batch.scratch(spark, data_dir, month))
    return factors.selectExpr("form_id", "policy_exclusion AS exclusion")


def performance_panel(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return one row per application and month, with its performance flags."""
    return select_columns(
        jobs.build_panel(Batch.scratch(spark, data_dir, month)),
        """application_id report_month record_id month_on_book bad indeterminate exclusion
        cycles_due days_delinquent balance""",
    )


def repeated_performance_months(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the performance records that share an application and month, before the panel deduplicates them."""
    batch = Batch.scratch(spark, data_dir, month)
    duplicates = panel.find_duplicate_months(batch["performance"])
    return select_columns(
        duplicates, "application_id report_month record_id account_no store copies"
    )


def performance_wide(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each application's monthly days delinquent and balance over the performance window, in wide format."""
    batch = Batch.scratch(spark, data_dir, month)
    trajectories = jobs.build_wide_tables(
        batch, panel.performance_panel(batch["performance"])
    )
    return panel.pivot_trajectories(
        trajectories,
        ["days", "balance"],
        range(1, sample.SampleDesign.performance_months + 1),
    )


def performance_outcomes(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each application form's performance outcomes, plus histories with no matching form."""
    batch = Batch.scratch(spark, data_dir, month)
    return select_columns(
        panel.join_outcomes(
            batch["applications"], panel.performance_panel(batch["performance"])
        ),
        "form_id application_id presence first_bad first_indeterminate second_late last_month exclusion opened closed",
    )


def label_sample(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the sampled applications with their outcome labels and any exclusion code."""
    labelled = _label_with_full_history(Batch.scratch(spark, data_dir, month))
    return select_columns(
        labelled, "form_id application_id received result bad indeterminate exclusion"
    )


def sample_frequencies(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Count the sampled applications by exclusion and outcome."""
    return sample.sample_frequencies(
        _label_with_full_history(Batch.scratch(spark, data_dir, month))
    )


def scorecard_features(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the predictors for the sampled applications."""
    numbered_predictors = jobs.build_predictors(Batch.scratch(spark, data_dir, month))
    return numbered_predictors.selectExpr(
        "form_id",
        *(f"{sample.NUMBERED_NAMES[name]} AS {name}" for name in _FEATURES.split()),
    )


def scorecard_sample(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the accepted personal loans with their outcome and predictors."""
    accepted = jobs.build_sample(Batch.scratch(spark, data_dir, month))
    return select_columns(accepted, f"form_id application_id received bad {_FEATURES}")


def sample_bad_rate(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the size and bad rate of the accepted sample."""
    return sample.bad_rate(
        sample.accepted_sample(
            jobs.labelled_sample(Batch.scratch(spark, data_dir, month))
        )
    )


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return month-over-month roll rates between delinquency states."""
    batch = Batch.scratch(spark, data_dir, month)
    return analysis.roll_rates(panel.performance_panel(batch["performance"]))


def vintage_bad_rates(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return cumulative bad rates by booking quarter and month on book."""
    batch = Batch.scratch(spark, data_dir, month)
    return analysis.vintage_bad_rates(panel.performance_panel(batch["performance"]))


def characteristic_analysis(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the weight of evidence and information value of the predictors on the accepted sample."""
    labelled = jobs.labelled_sample(Batch.scratch(spark, data_dir, month))
    return analysis.characteristic_analysis(sample.accepted_sample(labelled))


def scorecard_fit(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each accepted application's probability of default from a scorecard fitted with the last year held out."""
    return jobs.fit_scorecard(Batch.scratch(spark, data_dir, month))


def reject_inference(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return approval and bad rates at each cut-off after refitting the scorecard to include declined applicants."""
    return jobs.infer_rejects(Batch.scratch(spark, data_dir, month))


def default_episodes(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each default episode with its cure status, exposure at default and realized credit conversion factor."""
    return jobs.build_default_history(Batch.scratch(spark, data_dir, month))


def population_stability(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the population drift of each later quarter's applicants relative to the scorecard's sample window."""
    return jobs.report_stability(Batch.scratch(spark, data_dir, month))


def pd_modelling_table(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return booked accounts' performing months, with trailing 12-month features and the forward 12-month outcome."""
    return jobs.build_modelling_table(Batch.scratch(spark, data_dir, month))
