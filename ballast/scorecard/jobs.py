"""Jobs that build the performance panel and the scorecard sample, and fit the scorecard."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ballast.batch import Batch
from ballast.execution import run_concurrently, materialize
from ballast.functions.expressions import (
    derive_columns,
    literal,
    literal_table,
    select_columns,
)
from ballast.operators.reshape import pivot_sequence
from ballast.scorecard import (
    analysis,
    applications,
    behaviour,
    episodes,
    history,
    model,
    panel,
    rejects,
    sample,
)
from ballast.scorecard.model import Scorecard
from ballast.scorecard.sample import SampleDesign

log = logging.getLogger(__name__)

PERFORMANCE_STORES = "raw/performance"
APPLICATION_FACTORS = "fact/application_factors"
PANEL = "fact/performance_panel"
SAMPLE_PANEL = "fact/sample_panel"
REPEATED_MONTHS = "exception/repeated_performance_months"
DEFAULT_HISTORY = "fact/default_episodes"
MODELLING_TABLE = "mart/pd_modelling"
TRAJECTORIES = "mart/performance_trajectories"
WIDE_TABLES = {
    measure: f"mart/performance_wide/measure={measure}"
    for measure in panel.WIDE_MEASURES
}
PREDICTOR_TABLE = "mart/scorecard_predictors"
PREDICTOR_NAMES = "mart/scorecard_predictor_names"
LABELLED_SAMPLE = "mart/labelled_sample"
SAMPLE_DESIGN = "mart/sample_design"
ACCEPTED_SAMPLE = "mart/accepted_sample"
BAD_RATE = "report/sample_bad_rate"
SCORECARD = "model/scorecard"
SCORES = "mart/scorecard_scores"
DISCRIMINATION = "report/scorecard_discrimination"
ALL_APPLICANT_SCORECARD = "model/all_applicant_scorecard"
STABILITY = "report/population_stability"
CUT_OFFS = "report/scorecard_cut_offs"

# Applications received on or after this date are held out for out-of-time validation.
HOLDOUT_START_DATE = date(2010, 9, 1)

# Maximum number of months per wide-table row (30 years).
BLOCK_MONTHS = 360


def load_history(
    batch: Batch, history_range: history.HistoryRange = history.HistoryRange()
) -> DataFrame:
    """Write the input performance records to their stores, then read back the requested range."""
    root = f"{batch.store.root}/{PERFORMANCE_STORES}"
    history.write_stores(batch["performance"], root)
    return history.read_stores(batch.spark, root, history_range)


def build_panel(batch: Batch) -> DataFrame:
    """Write the panel of all input records, plus an exception table of duplicate application-month records."""
    stored_panel, _ = run_concurrently(
        batch.spark,
        lambda: batch.write(PANEL, panel.performance_panel(batch["performance"])),
        lambda: batch.write(
            REPEATED_MONTHS, panel.find_duplicate_months(batch["performance"])
        ),
    )
    return stored_panel


def build_wide_tables(
    batch: Batch, monthly_panel: DataFrame, block_months: int = BLOCK_MONTHS
) -> DataFrame:
    """Write one wide table per measure, with a column for each month on book present in the data.

    Histories longer than ``block_months`` span multiple rows, with month columns offset by ``months_before``.
    The panel is aggregated only once, into trajectories that are written and returned.
    """
    trajectories = batch.write(TRAJECTORIES, panel.build_trajectories(monthly_panel))
    blocks = panel.split_into_blocks(trajectories, block_months)
    months = sorted(
        month for (month,) in blocks.selectExpr("explode(steps)").distinct().collect()
    )

    def write_wide_table(measure: str) -> None:
        wide_table = pivot_sequence(
            blocks, ["application_id", "last_month", "months_before"], [measure], months
        )
        batch.write(WIDE_TABLES[measure], wide_table)

    run_concurrently(
        batch.spark, *(partial(write_wide_table, measure) for measure in WIDE_TABLES)
    )
    return trajectories


def _get_full_panel(batch: Batch) -> DataFrame:
    return batch.stored_or(
        PANEL, lambda _: panel.performance_panel(batch["performance"])
    )


def build_default_history(batch: Batch) -> DataFrame:
    """Write the panel's default episodes for exposure and loss modelling."""
    return batch.write(
        DEFAULT_HISTORY, episodes.default_episodes(_get_full_panel(batch))
    )


def build_modelling_table(batch: Batch) -> DataFrame:
    """Write the PD modelling table: performing months with their behavioural features and outcome."""
    return batch.write(
        MODELLING_TABLE, behaviour.modelling_table(_get_full_panel(batch))
    )


def application_factors(batch: Batch) -> DataFrame:
    """Return the harmonized applications with their debt metrics and policy exclusion."""
    return applications.application_factors(batch["applications"], batch["side_lists"])


def build_predictors(batch: Batch, design: SampleDesign = SampleDesign()) -> DataFrame:
    """Write the sample's predictors with numbered column names, plus a mapping table to the original names."""
    features = sample.scorecard_features(
        sample.filter_to_sample_window(application_factors(batch), design)
    )
    numbered_predictors = features.selectExpr(
        "form_id",
        *(f"{name} AS {alias}" for name, alias in sample.NUMBERED_NAMES.items()),
    )
    mapping_rows = [
        {"numbered": alias, "predictor": name}
        for name, alias in sample.NUMBERED_NAMES.items()
    ]
    stored_predictors, _ = run_concurrently(
        batch.spark,
        lambda: batch.write(PREDICTOR_TABLE, numbered_predictors),
        lambda: batch.write(
            PREDICTOR_NAMES,
            literal_table(
                batch.spark, mapping_rows, "numbered string, predictor string"
            ),
        ),
    )
    return stored_predictors


def _build_sample_panel(batch: Batch, design: SampleDesign) -> DataFrame:
    return panel.performance_panel(
        history.select_history(batch["performance"], design.history)
    )


def _build_labelled_features(
    factors: DataFrame, sample_panel: DataFrame, design: SampleDesign
) -> DataFrame:
    return sample.scorecard_features(
        sample.label_sample(factors, panel.compute_outcomes(sample_panel), design)
    )


def build_sample(batch: Batch, design: SampleDesign = SampleDesign()) -> DataFrame:
    """Write the factors, panel, labelled and accepted samples, design and bad rate. Return the accepted sample."""
    factors, sample_panel = run_concurrently(
        batch.spark,
        lambda: batch.write(APPLICATION_FACTORS, application_factors(batch)),
        lambda: batch.write(SAMPLE_PANEL, _build_sample_panel(batch, design)),
    )
    accepted = sample.accepted_sample(
        batch.write(
            LABELLED_SAMPLE, _build_labelled_features(factors, sample_panel, design)
        )
    )
    stored_sample, *_ = run_concurrently(
        batch.spark,
        lambda: batch.write(ACCEPTED_SAMPLE, accepted),
        lambda: batch.write(
            SAMPLE_DESIGN,
            literal_table(batch.spark, [{"design": repr(design)}], "design string"),
        ),
        lambda: batch.write(BAD_RATE, sample.bad_rate(accepted)),
    )
    return stored_sample


def _read_stored_design(batch: Batch) -> str | None:
    """Return the stored sample's design, or None if either table is missing or the design is stale.

    The design is written after the sample, so a design older than the sample indicates an interrupted run.
    """
    sample_written_at, design_written_at = (
        batch.store.stored_at(table, batch.month)
        for table in (LABELLED_SAMPLE, SAMPLE_DESIGN)
    )
    if (
        sample_written_at is None
        or design_written_at is None
        or design_written_at < sample_written_at
    ):
        return None
    return batch.store.read(SAMPLE_DESIGN, batch.month).first().design


def labelled_sample(batch: Batch, design: SampleDesign = SampleDesign()) -> DataFrame:
    """Return the stored labelled sample if it matches ``design``; otherwise recompute it from the inputs."""
    if _read_stored_design(batch) == repr(design):
        return batch.store.read(LABELLED_SAMPLE, batch.month)
    log.info(
        "No sample of this design is stored for %s; deriving it from the inputs",
        batch.month,
    )
    return _build_labelled_features(
        application_factors(batch), _build_sample_panel(batch, design), design
    )


def report_stability(batch: Batch, design: SampleDesign = SampleDesign()) -> DataFrame:
    """Write the population stability report comparing each later quarter's applicants with the sample window."""
    features = sample.scorecard_features(
        sample.select_sample_and_later_quarters(application_factors(batch), design)
    )
    return batch.write(STABILITY, analysis.population_stability(features))


def _save_and_reload_scorecard(
    batch: Batch, table: str, scorecard: Scorecard
) -> Scorecard:
    """Save the scorecard and reload it, so scores always come from the stored, auditable model."""
    return Scorecard.from_table(batch.write(table, scorecard.to_table(batch.spark)))


def fit_scorecard(
    batch: Batch,
    design: SampleDesign = SampleDesign(),
    holdout_start_date: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save the scorecard, then write the accepted applications' scores and the discrimination metrics."""
    accepted = sample.accepted_sample(labelled_sample(batch, design))
    accepted = materialize(
        derive_columns(accepted, holdout=f"received >= {literal(holdout_start_date)}"),
        "sample",
    )
    scorecard = _save_and_reload_scorecard(
        batch, SCORECARD, model.fit_scorecard(accepted.where("NOT holdout"))
    )
    scores = batch.write(
        SCORES, select_columns(scorecard.score(accepted), "form_id holdout bad pd")
    )
    batch.write(
        DISCRIMINATION, model.compute_discrimination_metrics(scores, ["holdout"])
    )
    return scores


def infer_rejects(
    batch: Batch,
    design: SampleDesign = SampleDesign(),
    odds_factor: float = rejects.REJECT_ODDS_FACTOR,
) -> DataFrame:
    """Refit the scorecard on accepted and declined applicants, save it, and write the cut-off table."""
    columns = (
        "form_id",
        "application_id",
        "received",
        "result",
        "exclusion",
        "bad",
        *sample.PREDICTORS,
    )
    labelled = materialize(
        labelled_sample(batch, design).selectExpr(*columns), "sample"
    )
    applicants = rejects.build_through_the_door_population(
        labelled, model.fit_scorecard(sample.accepted_sample(labelled)), odds_factor
    )
    scorecard = _save_and_reload_scorecard(
        batch,
        ALL_APPLICANT_SCORECARD,
        model.fit_scorecard(rejects.build_augmented_training_set(applicants), "weight"),
    )
    return batch.write(
        CUT_OFFS, rejects.build_cut_off_table(scorecard.score(applicants))
    )
