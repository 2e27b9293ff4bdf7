"""Worked examples of each stress method. All parameter values are synthetic."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pytest import approx
from ballast.functions.expressions import derive_columns
from ballast.stress import queries, taxi, unsecured
from ballast.stress.engine import RateCard, apply_stress
from ballast.stress.parameters import fetch_parameter_values, scenario_parameters
from ballast.stress.programmes import BRANCH, RST, ST
from tests.support import create_arrow_table, table, values

REPORTING_DATE = date(2014, 6, 30)

ROW = """
    n int, segment string, source string, unit string, portfolio string, collateral_id string, short_term boolean,
    notch int, amount double, orig_amount double, rw double, rwa double, ccf double, cmv double,
    orig_ltv double, current_ltv double, current_exposure double, potential_exposure double
"""
PROPERTY_SHOCK = {"HOME.PROPERTY_PRICE_YOY": -0.2, "HOME.PROPERTY_COLL_HAIRCUT": 0.25}


def sheet(spark, programme, parameters):
    """Build a stress parameter DataFrame. A scalar applies to every scenario; a tuple is ``(base, stressed)``."""
    records = []
    for name, value in parameters.items():
        base_value, stressed_value = (
            value if isinstance(value, tuple) else (value, value)
        )
        record = dict(zip(("segment", "kind"), name.split("."))) | {
            "programme": programme,
            "effective_to": REPORTING_DATE,
        }
        records.append(
            record
            | {
                "base": base_value,
                "mild": stressed_value,
                "medium": stressed_value,
                "severe": stressed_value,
            }
        )
    return table(spark, "stress_parameters", *records)


def stressed(spark, programme, segment, parameters, *rows, scale=None):
    """Apply the stress programme and return one dict per input row, mapping each scenario to its result."""
    records = [
        {"n": n, "segment": segment, "source": "SYSTEM", "unit": "CORP"} | row
        for n, row in enumerate(rows)
    ]
    rate_card = RateCard.read(
        programme.only(segment),
        sheet(spark, programme.sheet, parameters),
        REPORTING_DATE,
    )
    results = apply_stress(
        spark.createDataFrame(create_arrow_table(ROW, records)), rate_card, scale
    ).collect()
    return [
        {row.scenario: row for row in results if row.n == n} for n in range(len(rows))
    ]


def figures(row, columns):
    return [row[column] for column in columns.split()]


def test_uses_last_effective_parameter_row_across_spelling_variants(spark):
    record = {
        "programme": "ST",
        "segment": "All",
        "kind": "LOAN_GOWTH",
        "effective_to": REPORTING_DATE,
        "base": 1.0,
        "mild": 1.0,
    }
    records = (
        record,
        record
        | {
            "segment": "ALL",
            "kind": "LOAN_GROWTH",
            "base": 2.0,
            "mild": None,
        },
        record | {"effective_to": None},
    )
    resolved_df = scenario_parameters(
        table(spark, "stress_parameters", *records), REPORTING_DATE
    ).where("scenario IN ('base', 'mild')")
    assert values(resolved_df, "kind scenario value") == [
        ("LOAN_GROWTH", "base", 2),
        ("LOAN_GROWTH", "mild", None),
    ]


def test_loan_npl_split_uses_business_unit_rates(spark):
    rates = {
        "ALL.LOAN_GROWTH": 0.1,
        "INTL.NPL": 0.04,
        "INTL.NPLBASE": (0.01, None),
        "INTL.NPLCOV": 0.5,
        "INTL.LGD": 0.5,
    }
    loan = {"amount": 1000.0, "rw": 100.0, "rwa": 1000.0, "unit": "BRANCH"}
    branch_result, head_office_result = stressed(
        spark,
        ST,
        "LOANS",
        rates | PROPERTY_SHOCK,
        loan,
        loan | {"unit": "HEADOFFICE", "rw": 0.0},
    )
    assert figures(branch_result["mild"], "crm crm_npl ia rwa_npl ead_npl") == approx(
        [1045, 55, 19.25, 45.375, 35.75]
    )
    assert figures(branch_result["base"], "crm ead stressed_rwa crm_npl") == approx(
        [1100, 1100, 1100, None]
    )
    assert figures(head_office_result["severe"], "crm ead stressed_rwa ia") == [
        1000,
        None,
        1000,
        None,
    ]

    (branch_programme_result,) = stressed(
        spark, BRANCH, "LOANS", rates | PROPERTY_SHOCK, loan
    )
    assert (
        branch_programme_result["base"] == branch_result["base"]
        and branch_programme_result["mild"].crm is None
    )


def test_rate_card_reports_missing_parameters(spark):
    rate_card = RateCard.read(
        ST.only("DERIVATIVE"),
        sheet(spark, "ST", {"DERIV.NPL": (0.0, None)}),
        REPORTING_DATE,
    )
    assert ("DERIV", "NPL", "mild") in rate_card.missing and (
        "DERIV",
        "CURR_EXP_MULTIPLIER",
        "severe",
    ) in rate_card.missing
    assert ("DERIV", "NPL", "base") not in rate_card.missing


def test_mortgage_collateral_coverage_uses_stressed_ltv(spark):
    rates = {
        "ALL.LOAN_GROWTH": 0.0,
        "MORTGAGE.NPL": 0.05,
        "MORTGAGE.NPLBASE": 0.0,
        "MORTGAGE.LGD": 0.5,
    }
    loan = {"amount": 800.0, "rw": 35.0}
    with_market_value, with_original_ltv, without_valuation = stressed(
        spark,
        ST,
        "MORTGAGE",
        rates | PROPERTY_SHOCK,
        loan | {"cmv": 1000.0},
        loan | {"cmv": 0.0, "orig_ltv": 40.0},
        loan,
    )
    assert figures(
        with_market_value["mild"], "secured stressed_rwa ia rwa_npl ead_npl"
    ) == approx([30, 266, 5, 37.5, 35])
    assert (with_original_ltv["base"].ltv, with_original_ltv["mild"].clean) == approx(
        (40, 0)
    )
    assert figures(without_valuation["mild"], "ltv secured clean") == approx(
        [None, 0, 40]
    )


@pytest.mark.parametrize(
    ("programme", "segment", "expected"),
    [
        (ST, "MORTGAGE", [110, 100, 50]),
        (RST, "MORTGAGE", [110, 110, 55]),
        (RST, "OTHER", [None, 110, 55]),
    ],
)
def test_consolidation_entries_skip_npl_split(spark, programme, segment, expected):
    growth_rates = {
        f"{rate_segment}.LOAN_GROWTH": 0.1 for rate_segment in ("ALL", segment)
    }
    (result,) = stressed(
        spark,
        programme,
        segment,
        growth_rates,
        {"unit": "CONSOL", "amount": 100.0, "rwa": 50.0},
    )
    assert figures(result["severe"], "crm ead stressed_rwa crm_npl") == approx(
        [*expected, None]
    )


def test_derivative_exposure_increase_is_fully_allocated_to_unsecured_slice(spark):
    deal = {"portfolio": "B10", "orig_amount": 100.0, "current_exposure": 100.0}
    secured_slices = (
        deal | {"amount": amount, "collateral_id": "C"} for amount in (20.0, 10.0)
    )
    slices = (
        deal | {"amount": 70.0},
        *secured_slices,
        deal | {"amount": 100.0, "source": "DERIVATIVE"},
    )
    results = stressed(
        spark,
        ST,
        "DERIVATIVE",
        {"DERIV.CURR_EXP_MULTIPLIER": 2.5, "DERIV.NPL": 0.0},
        *slices,
    )
    assert [result["mild"].crm for result in results] == [220, 20, 10, 100]


def test_downgrades_accumulate_up_to_worst_notch_and_never_lower_risk_weight(
    spark, scale
):
    claim = {"portfolio": "IV", "amount": 100.0, "rw": 20.0}
    claims = (
        claim | {"notch": 2},
        claim | {"notch": 11, "rw": 150.0},
        claim,
        claim | {"notch": 2, "unit": "CONSOL"},
    )
    results = stressed(
        spark, ST, "BANK", {"FI.NOTCH": (1.0, 2.5), "FI.LGD": 0.5}, *claims, scale=scale
    )
    assert figures(results[0]["base"], "stressed_notch stressed_rw el") == approx(
        [3, 20, 1.5]
    )
    expected = [[5, 50], [12, 150], [None, 20], [3, 20]]
    assert [
        figures(result["mild"], "stressed_notch stressed_rw") for result in results
    ] == expected


def test_unsecured_defaults_are_written_off_in_full(spark):
    loans_df = derive_columns(
        spark.range(2), bucket="IF(id = 0, 'M0', NULL)", portfolio="'VIIIa'"
    )
    loans_df = derive_columns(
        loans_df, amount="1000D", rw="75D", rwa="750D", ccf="double(NULL)"
    )
    parameters_df = sheet(
        spark, "ST", {"ALL.LOAN_GROWTH": 0.0, "UNSECURED.NPL_00DPD": 0.1}
    )
    rates = fetch_parameter_values(
        parameters_df, "ST", REPORTING_DATE, unsecured.RATE_CELLS
    )
    mild_df = unsecured.stress_unsecured(loans_df, rates).where("scenario = 'mild'")
    current_bucket, null_bucket = values(
        mild_df, "crm ca stressed_rwa rwa_npl ead", by="id"
    )
    assert current_bucket == approx((900, 100, 675, 0, 900)) and null_bucket == (
        0,
        1000,
        0,
        0,
        0,
    )


def test_delinquency_migration_meets_exact_quotas_regardless_of_input_order(spark):
    loans_df = spark.range(1013).selectExpr(
        "id AS row_id",
        "IF(id < 1000, 1, 2) AS band",
        "CASE WHEN id < 1000 THEN 'M0' WHEN id < 1011 THEN 'M2' WHEN id = 1011 THEN 'M1' END AS bucket",
        "id <> 1010 AS eligible",
    )

    def collect_transitions(df, **options):
        return values(
            unsecured.migrate_delinquency(df, **options),
            "bucket new_bucket",
            by="row_id",
        )

    baseline = collect_transitions(loans_df)
    expected_m0_counts = {
        ("M0", "M0"): 971,
        ("M0", "M1"): 25,
        ("M0", "M3"): 2,
        ("M0", "M4"): 2,
    }
    assert Counter(baseline) == expected_m0_counts | {
        ("M2", "M2"): 9,
        ("M2", "M3"): 2,
        ("M1", "M2"): 1,
        (None, None): 1,
    }
    assert baseline[1010] == ("M2", "M2")
    assert collect_transitions(loans_df.repartition(5)) == baseline
    reseeded = collect_transitions(loans_df, seed=1)
    assert reseeded != baseline and Counter(reseeded) == Counter(baseline)


def test_about_a_quarter_of_at_risk_taxi_loans_default(spark):
    licence_expr = """named_struct(
        'licence_id', 'L', 'borrower_type', IF(id < 2000, 'OWNER', 'INVESTOR'),
        'dsr_mild', 0.69D, 'dsr_medium', 0.7D, 'dsr_severe', 1D, 'unsecured_20', 10D, 'unsecured_50', 40D
    )"""
    loans_df = derive_columns(
        spark.range(3000),
        row_id="id",
        amount="100D",
        rw="75D",
        rwa="75D",
        licence=licence_expr,
    )
    outcome_counts = Counter(
        values(taxi.stress_taxi(loans_df), "scenario at_risk defaulted stressed_rwa")
    )
    assert (
        outcome_counts["base", False, False, 75]
        == outcome_counts["mild", False, False, 75]
        == 3000
    )
    for scenario, at_risk_count, defaulted_rwa in (
        ("medium", 2000, 135),
        ("severe", 3000, 90),
    ):
        default_count = outcome_counts[scenario, True, True, defaulted_rwa]
        assert (
            default_count + outcome_counts[scenario, True, False, 75] == at_risk_count
        )
        assert abs(default_count - at_risk_count / 4) <= 2 * math.sqrt(at_risk_count)
