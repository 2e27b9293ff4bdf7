from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from ballast.batch import Batch
from ballast.functions.draws import uniform_draw
from ballast.functions.expressions import derive_columns
from ballast.scorecard import (
    analysis,
    applications,
    behaviour,
    history,
    jobs,
    model,
    panel,
    queries,
    rejects,
    sample,
)
from tests.support import create_dataframe, table, values


def area_under_curve(risk_scores, is_bad):
    """Compute ROC AUC as the fraction of bad/good pairs in which the bad has the higher risk score; ties count as 0.5."""
    score_diffs = np.subtract.outer(
        np.asarray(risk_scores)[is_bad], np.asarray(risk_scores)[~is_bad]
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


@pytest.fixture(scope="module")
def applicants(spark):
    """Return synthetic applicants whose default risk depends only on bureau score and marital status."""
    noise_exprs = {
        name: f"int({uniform_draw(n, 'id')} * 50)"
        for n, name in enumerate(sample.PREDICTORS)
    }
    category_exprs = {
        name: f"string({noise_exprs[name]} % 3)"
        for name in sample.CATEGORICAL_PREDICTORS
    }
    predictors_df = derive_columns(
        spark.range(0, 4000, 1, 2),
        **(noise_exprs | category_exprs | {"dti": "double(NULL)"}),
    )
    pd_expr = "1 / (1 + exp(bureau_score / 15 - IF(marital = '0', 1, 0)))"
    return derive_columns(
        predictors_df,
        form_id="id",
        chance=pd_expr,
        bad=f"{uniform_draw(99, 'id')} < {pd_expr}",
    )


def test_debt_to_income_uses_limit_for_highly_utilized_credit(spark):
    base_application = {
        "revolving_limit": 10_000.0,
        "instalments": 1000.0,
        "housing": 5000.0,
        "new_limit": 20_000.0,
    }
    applications_df = table(
        spark,
        "applications",
        base_application | {"revolving_used": 9000.0, "proven_income": 24_000.0},
        base_application | {"revolving_used": 11_000.0, "proven_income": 0.0},
        {},
    )
    expected = [(400, 7200, 30), (440, 7240, None), (None, None, None)]
    assert (
        values(
            applications.debt_to_income(applications_df),
            "payment debt dti",
            by="form_id",
        )
        == expected
    )


def test_decline_requires_reason_and_first_matching_policy_sets_exclusion(spark):
    adult = {
        "received": date(2010, 1, 1),
        "birth": date(1992, 12, 31),
        "stated_age": 18,
        "income_type": "T1",
    }
    old_decline = adult | {"origin": "OLD", "decision": "DECLI", "recommendation": "D"}
    new_decline = adult | {"origin": "NEW", "decision": "D"}
    records = (
        old_decline | {"application_id": "A"},
        old_decline,
        new_decline | {"decline_codes": "00 36"},
        new_decline | {"staff_no": " 7", "vip": "Y"},
    )
    reasons = (
        {"list_name": "REASONS", "application_id": "A", "source": "D", "code": code}
        for code in ("13", " 02", "")
    )
    factors_df = applications.application_factors(
        table(spark, "applications", *records), table(spark, "side_lists", *reasons)
    )
    expected = [
        ("D", "02 13", 280),
        ("C", None, None),
        ("C", "00 36", 340),
        ("C", None, 121),
    ]
    assert (
        values(factors_df, "result reasons policy_exclusion", by="form_id") == expected
    )


def test_outcomes_count_calendar_months_across_a_gap(spark):
    days_by_month = {1: 0, 2: 60, 3: 0, 5: 90}
    records = [
        {"application_id": "A", "month_end": date(2010, m, 28), "days_delinquent": d}
        for m, d in days_by_month.items()
    ]
    excluded_duplicate = records[0] | {"supplementary": True, "days_delinquent": 120}
    panel_df = panel.performance_panel(
        table(spark, "performance", excluded_duplicate, *records)
    )
    assert values(
        panel.compute_outcomes(panel_df),
        "first_indeterminate first_bad second_late exclusion",
    ) == [(2, 5, 5, None)]


def test_history_from_stores_matches_history_from_single_table(spark, tmp_path):
    record_specs = [
        ("CARD", "ARCHIVE", 1),
        ("CARD", "LIVE", 1),
        ("LOAN", "LIVE", 1),
        ("CARD", "LIVE", 2),
        ("CARD", "LIVE", 9),
    ]
    records = (
        {"kind": k, "store": s, "month_end": date(2012, m, 15)}
        for k, s, m in [*record_specs, ("LOAN", "TAPE", 2)]
    )
    performance_df = table(spark, "performance", *records)
    history.write_stores(performance_df, str(tmp_path))
    columns = "record_id kind store report_month"
    stored_rows = values(history.read_stores(spark, str(tmp_path)), columns)
    assert [row[0] for row in stored_rows] == [1, 3, 4]
    assert stored_rows == values(history.select_history(performance_df), columns)


def test_wide_tables_cover_every_measure_and_month(spark, tmp_path):
    records = (
        {
            "application_id": "A",
            "month_end": date(year, 1, 31),
            "cycles_due": year - 2005,
        }
        for year in (2009, 2011)
    )
    batch = Batch.open(spark, "unused", str(tmp_path), date(2012, 8, 31))
    jobs.build_wide_tables(
        batch, panel.performance_panel(table(spark, "performance", *records))
    )
    wide_tables = {
        measure: batch.store.read(name, batch.month)
        for measure, name in jobs.WIDE_TABLES.items()
    }
    assert set(wide_tables) == {
        "cycles",
        "days",
        "balance",
        "limit",
        "bad",
        "indeterminate",
    }
    assert values(wide_tables["bad"], "last_month bad_1 bad_25") == [(25, False, True)]


def test_wide_tables_split_long_history_across_rows(spark, tmp_path):
    records = (
        {
            "application_id": "A",
            "month_end": date(1900 + n // 12, 1 + n % 12, 28),
            "cycles_due": n + 1,
        }
        for n in range(1_210)
    )
    batch = Batch.open(spark, "unused", str(tmp_path), date(2012, 8, 31))
    jobs.build_wide_tables(
        batch,
        panel.performance_panel(table(spark, "performance", *records)),
        block_months=24,
    )
    wide_df = batch.store.read(jobs.WIDE_TABLES["cycles"], batch.month)
    rows = values(wide_df, "months_before last_month cycles_1 cycles_24")
    assert (
        len(rows) == 51
        and rows[1] == (24, 1_210, 25, 48)
        and rows[-1] == (1_200, 1_210, 1_201, None)
    )


def test_scorecard_includes_large_magnitude_predictor(applicants):
    scorecard = model.fit_scorecard(
        derive_columns(applicants, bureau_score="(bureau_score + 100) * 1000")
    )
    (term,) = (term for term in scorecard.terms if term.predictor == "bureau_score")
    assert term.centre > 100_000 and term.coefficient < -0.15


def test_equal_values_share_a_quantile_bin(spark):
    ages = [30] * 6 + [40, 50, 60, 70, None]
    applications_df = create_dataframe(
        spark, "bad boolean, age int", [(age == 70, age) for age in ages]
    )
    bins_df = analysis.characteristic_analysis(
        applications_df, categorical=[], numeric=["age"]
    )
    assert values(bins_df, "bin goods bads") == [
        (None, 1, 0),
        ("1", 6, 0),
        ("4", 2, 0),
        ("5", 1, 1),
    ]


def test_scorecard_identifies_true_predictors_and_scores_missing_or_unseen_values(
    spark, applicants
):
    scorecard = model.fit_scorecard(applicants.where("id < 3000"))
    strong_predictors = {
        term.predictor
        for term in scorecard.terms
        if term.predictor and abs(term.coefficient) > 0.15
    }
    assert strong_predictors == {"bureau_score", "marital"}

    restored_scorecard = model.Scorecard.from_table(scorecard.to_table(spark))
    assert set(restored_scorecard.terms) == set(scorecard.terms)
    holdout_pdf = restored_scorecard.score(applicants.where("id >= 3000")).toPandas()
    assert (
        area_under_curve(holdout_pdf.pd, holdout_pdf.bad)
        > area_under_curve(holdout_pdf.chance, holdout_pdf.bad) - 0.02
    )

    edge_cases_df = derive_columns(
        applicants.limit(2),
        bureau_score="IF(id = 0, NULL, double('nan'))",
        marital="'unseen'",
    )
    assert all(
        0 < pd < 1 for pd in values(restored_scorecard.score(edge_cases_df), "pd")
    )


def test_fit_is_robust_to_sentinel_values_and_repartitioning(applicants):
    dirty_df = derive_columns(
        applicants, bureau_score="IF(id % 100 = 0, 999999999, bureau_score)"
    )
    scores_pdf = (
        model.fit_scorecard(dirty_df).score(applicants).orderBy("id").toPandas()
    )
    assert (
        area_under_curve(scores_pdf.pd, scores_pdf.bad)
        > area_under_curve(scores_pdf.chance, scores_pdf.bad) - 0.02
    )
    refit_scores_df = model.fit_scorecard(dirty_df.repartition(3)).score(applicants)
    assert values(refit_scores_df, "pd", by="id") == approx(
        list(scores_pdf.pd), abs=1e-9
    )


@pytest.mark.parametrize(("training", "pd"), [("bad", 1), ("NOT bad", 0), ("false", 0)])
def test_score_falls_back_to_bad_rate_for_single_class_or_empty_training_set(
    applicants, training, pd
):
    assert values(
        model.fit_scorecard(applicants.where(training)).score(applicants.limit(1)), "pd"
    ) == [pd]


def test_discrimination_metrics_match_pairwise_auc(applicants):
    scores_df = derive_columns(applicants, pd="round(chance, 2)", part="'all'")
    scores_pdf = scores_df.toPandas()
    metrics = model.compute_discrimination_metrics(scores_df, ["part"]).first()
    assert metrics.auc == approx(area_under_curve(scores_pdf.pd, scores_pdf.bad))
    assert (metrics.forms, metrics.bad_rate) == (
        len(scores_pdf),
        approx(scores_pdf.bad.mean()),
    )


def test_stored_scorecard_is_calibrated_and_generalizes_to_holdout_year(
    spark, data_root
):
    batch = Batch.scratch(spark, str(data_root / "sf0.1"))
    scores_df = jobs.fit_scorecard(batch).join(
        batch.inputs["applications"].select("form_id", "bureau_score"), "form_id"
    )
    scores_pdf = scores_df.toPandas()
    training_pdf = scores_pdf[~scores_pdf.holdout]
    holdout_pdf = scores_pdf[scores_pdf.holdout]
    assert training_pdf.pd.mean() == approx(training_pdf.bad.mean(), abs=0.005)
    bureau_auc = area_under_curve(
        -holdout_pdf.bureau_score.fillna(training_pdf.bureau_score.mean()),
        holdout_pdf.bad,
    )
    assert area_under_curve(holdout_pdf.pd, holdout_pdf.bad) >= bureau_auc - 0.02
    reported_auc = dict(
        values(batch.store.read(jobs.DISCRIMINATION, batch.month), "holdout auc")
    )
    assert reported_auc[True] == approx(
        area_under_curve(holdout_pdf.pd, holdout_pdf.bad), abs=0.002
    )


def test_reject_inference_scales_bad_odds_and_excludes_policy_declines(applicants):
    labelled_df = derive_columns(
        applicants.where("id < 4"),
        application_id="string(id)",
        received="date(NULL)",
        bad="id = 0",
        result="get(array('A', 'D', 'D', 'C'), int(id))",
        exclusion=f"get(array(NULL, {sample.NOT_BOOKED}, {sample.POLICY}, {sample.NOT_BOOKED}), int(id))",
    )
    even_odds_scorecard = model.Scorecard((model.Term(coefficient=0.0),))
    population_df = rejects.build_through_the_door_population(
        labelled_df, even_odds_scorecard, odds_factor=3.0
    )
    assert values(population_df, "form_id declined bad_chance") == [
        (0, False, 1),
        (1, True, 0.75),
    ]
    assert values(
        rejects.build_augmented_training_set(population_df), "bad weight"
    ) == [(False, 0.25), (True, 0.75), (True, 1)]


def test_cut_offs_trade_approvals_against_bad_rate(spark, rough_data):
    bands = queries.reject_inference(spark, rough_data).orderBy("cut_off").collect()
    lowest_band = bands[0]
    assert (lowest_band.approval_rate, lowest_band.swap_out) == (1, 0)
    assert lowest_band.swap_in == sum(band.declined for band in bands) > 0
    assert lowest_band.expected_bad_rate == approx(
        sum(b.expected_bads for b in bands) / sum(b.applicants for b in bands)
    )
    assert all(
        lower.approval_rate > higher.approval_rate for lower, higher in pairwise(bands)
    )
    acceptable_cut_offs = [
        band.cut_off
        for band in bands
        if band.expected_bad_rate <= band.current_bad_rate
    ]
    assert [band.cut_off for band in bands if band.recommended] == acceptable_cut_offs[
        :1
    ]


def test_modelling_table_uses_twelve_calendar_month_lookback_and_outcome_windows(spark):
    def make_record(application_id, year, month, cycles_due, balance):
        key_fields = {
            "application_id": application_id,
            "month_end": date(year, month, 28),
        }
        return key_fields | {"cycles_due": cycles_due, "balance": balance}

    records = [
        make_record("a", 2009, 1, 1, 10.0),
        make_record("a", 2009, 2, 0, 20.0),
        make_record("a", 2010, 1, None, 60.0),
    ]
    records += [
        make_record("a", 2010, 2, 5, None),
        make_record("a", 2010, 3, 6, 99.0),
        make_record("a", 2010, 4, 0, 3.0),
    ]
    panel_df = panel.performance_panel(
        table(spark, "performance", *records, make_record("b", 2009, 1, None, None))
    )
    columns = "months_seen late_months worst_cycles mean_balance months_to_default default_balance outcome"
    assert values(
        behaviour.modelling_table(panel_df), columns, by="application_id report_month"
    ) == [
        (1, 1, 1, 10, None, None, "GOOD"),
        (2, 1, 1, 15, 12, None, "BAD"),
        (2, 0, 0, 40, 1, None, "BAD"),
        (4, 2, 6, 54, None, None, "CENSORED"),
        (1, 0, None, None, None, None, "CENSORED"),
    ]
