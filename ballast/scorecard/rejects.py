"""Reject inference by fuzzy augmentation, and the resulting cut-off analysis.

A scorecard trained only on accepted loans has selection bias because it omits declined applicants. Each declined
applicant is added to the sample twice, as a good and as a bad, weighted by the accepts-only model's probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, literal
from ballast.operators.reshape import union_tagged, unpivot_groups
from ballast.operators.totals import summarize
from ballast.scorecard.model import Scorecard
from ballast.scorecard.sample import NOT_BOOKED, PREDICTORS, accepted_sample

# Multiplier on declined applicants' default odds, since underwriters had information the predictors do not capture.
REJECT_ODDS_FACTOR = 2.0

# Score scaling: 600 points at good-to-bad odds of 50:1, with 20 points to double the odds (PDO).
BASE_SCORE = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE = 20
SCORE_RANGE = (300, 900)
SCORE_BAND_WIDTH = 10


def build_through_the_door_population(
    labelled: DataFrame,
    accepted_model: Scorecard,
    odds_factor: float = REJECT_ODDS_FACTOR,
) -> DataFrame:
    """Union accepted and ``declined`` applicants, with an observed or inferred default probability in ``bad_chance``.

    Policy declines are excluded because their decision does not depend on the score.
    """
    declined = accepted_model.score(
        labelled.where(f"exclusion = {NOT_BOOKED} AND result = 'D'")
    )
    scaled_pd = f"pd * {literal(odds_factor)}"
    populations = {
        False: accepted_sample(labelled).selectExpr(
            "form_id", *PREDICTORS, "double(bad) AS bad_chance"
        ),
        True: declined.selectExpr(
            "form_id",
            *PREDICTORS,
            f"{scaled_pd} / ({scaled_pd} + 1 - pd) AS bad_chance",
        ),
    }
    return union_tagged(populations, "declined")


def build_augmented_training_set(applicants: DataFrame) -> DataFrame:
    """Expand applicants into training rows with a ``bad`` label and ``weight``; each applicant's weights sum to 1."""
    outcomes = [
        {"bad": "true", "weight": "bad_chance"},
        {"bad": "false", "weight": "1 - bad_chance"},
    ]
    return unpivot_groups(applicants, PREDICTORS, outcomes).where("weight > 0")


def build_cut_off_table(scored: DataFrame) -> DataFrame:
    """Compute the approval rate and expected bad rate from approving all applicants at or above each ``cut_off``.

    ``swap_in`` counts declined applicants who would be approved and ``swap_out`` accepted ones who would not.
    ``recommended`` flags the lowest cut-off whose expected bad rate does not exceed that of the current portfolio.
    """
    min_score, max_score = SCORE_RANGE
    odds = "greatest(1 - pd, 1e-12) / greatest(pd, 1e-12)"
    score = f"greatest(least({BASE_SCORE} + {POINTS_TO_DOUBLE} * log2({odds} / {BASE_ODDS}), {max_score}), {min_score})"
    # The score range bounds the number of bands, so the unpartitioned windows below process only a few dozen rows.
    bands = summarize(
        derive_columns(
            scored, cut_off=f"int({score} / {SCORE_BAND_WIDTH}) * {SCORE_BAND_WIDTH}"
        ),
        ["cut_off"],
        applicants="count(*)",
        declined="count_if(declined)",
        expected_bads="sum(bad_chance)",
        booked_bads="sum(IF(declined, 0, bad_chance))",
    )
    cumulative_window = "OVER (ORDER BY cut_off DESC)"
    cut_off_metrics = derive_columns(
        bands,
        approval_rate=f"sum(applicants) {cumulative_window} / sum(applicants) OVER ()",
        expected_bad_rate=f"sum(expected_bads) {cumulative_window} / sum(applicants) {cumulative_window}",
        current_bad_rate="try_divide(sum(booked_bads) OVER (), sum(applicants - declined) OVER ())",
        swap_in=f"sum(declined) {cumulative_window}",
        swap_out=f"sum(applicants - declined) OVER () - sum(applicants - declined) {cumulative_window}",
    )
    recommended_cut_off = (
        "min(IF(expected_bad_rate <= current_bad_rate, cut_off, NULL)) OVER ()"
    )
    return derive_columns(
        cut_off_metrics, recommended=f"cut_off <=> {recommended_cut_off}"
    ).drop("booked_bads")
