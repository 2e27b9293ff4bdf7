"""Test business rules and reports against manually calculated expected values."""

import math
from datetime import date, datetime

import pytest

from ballast.counterparties.downgrade import build_downgrade_report
from ballast.disclosure import cva, securities
from ballast.exposures import controls
from ballast.exposures.classification import assign_business_unit
from ballast.exposures.collateral import attach_guarantors
from ballast.exposures.fact import union_sources
from ballast.exposures.scope import assign_reporting_scope
from ballast.functions.expressions import derive_columns
from ballast.loans.fact import npl_collateral_report
from ballast.monitoring.concentration import rank_obligors
from ballast.monitoring.movement import month_on_month
from ballast.scorecard import analysis, sample
from ballast.scorecard.episodes import default_episodes
from ballast.scorecard.panel import performance_panel
from ballast.stress import reports, segments
from ballast.stress.methods import MEASURES, NPL_RWA_PARTS
from tests.support import create_arrow_table, create_dataframe, table, values

REPORTING_DATE = date(2014, 6, 30)


def rows(spark, table_name, columns, *records):
    """Build an input table from tuples of values for the given space-separated subset of columns."""
    return table(
        spark,
        table_name,
        *(dict(zip(columns.split(), record, strict=True)) for record in records),
    )


def mart(spark, *records):
    """Build a stress mart whose rows default to the mild scenario with consolidated, solo and eligible set."""
    measure_columns = (
        "amount",
        "rwa",
        "actual_ead",
        "allowance",
        "ca",
        "ca_unmigrated",
        *MEASURES,
        *NPL_RWA_PARTS,
    )
    schema = "scenario string, segment string, asset_class string, unit string, loan_id long, consolidated boolean, "
    schema += "solo boolean, eligible boolean, " + ", ".join(
        f"{name} double" for name in measure_columns
    )
    defaults = {
        "scenario": "mild",
        "consolidated": True,
        "solo": True,
        "eligible": True,
    }
    return spark.createDataFrame(
        create_arrow_table(schema, (defaults | record for record in records)), schema
    )


def history(spark, **cycles_by_application):
    """Build a monthly card performance panel starting in January 2010.

    Each character is one month: a digit gives the cycles due (5 counts as bad) and a space marks a missing month.
    """
    records = (
        (
            application_id,
            "CARD",
            date(2010 + month // 12, 1 + month % 12, 28),
            int(cycles),
            10.0 * (month + 1),
            210.0,
        )
        for application_id, monthly_cycles in cycles_by_application.items()
        for month, cycles in enumerate(monthly_cycles)
        if cycles != " "
    )
    columns = "application_id kind month_end cycles_due balance credit_limit"
    return performance_panel(rows(spark, "performance", columns, *records))


def test_assigns_business_units(spark):
    cases = {
        ("FINANCE", "B10", "listed", "CORP", "LOAN", None): "REALEST",
        ("FINANCE", "B10", None, "CORP", "LOAN", None): "TREASURY",
        ("FINANCE", "VI", None, "CORP", "LOAN", None): "RETAIL",
        ("PARENT", "VI", None, "WORKOUT", "LOAN", "CORPORATE"): "CORP",
        ("PARENT", "B1", None, "RETAIL", "LOAN", "SMALLBIZ"): "SMALLBIZ",
        ("PARENT", "VI", None, "RETAIL", "LOAN", "SMALLBIZ"): "RETAIL",
        ("PARENT", "VI", None, "CORP", "OVERSEAS", None): "INTL",
        ("MAINLAND", "VI", None, None, "CARD", None): "MAINLAND",
        ("PARENT", "VI", None, None, None, "INDIVIDUAL"): "CONSOL",
        ("PARENT", "VI", None, None, "LOAN", None): "CORP",
    }
    exposures_df = rows(
        spark,
        "exposures",
        "entity portfolio facility_id source_unit source_app counterparty_type",
        *cases,
    )
    side_lists_df = rows(
        spark,
        "side_lists",
        "list_name facility_id",
        *2 * [("REALEST", "listed")],
        ("REALEST", None),
    )
    assert values(
        assign_business_unit(exposures_df, side_lists_df), "unit", by="row_id"
    ) == list(cases.values())


def test_attaches_deduplicated_guarantors(spark):
    exposures_df = rows(
        spark,
        "exposures",
        "collateral_id collateral_rec",
        ("c", None),
        ("c", 2),
        (None, None),
    )
    records = (
        ("c", "g1", " Ann ", "Lee"),
        ("c", "g1", "Ann", " Lee"),
        ("c", "g2", "", None),
        (None, "g3", "No", "One"),
    )
    collateral_df = rows(
        spark, "collateral", "collateral_id guarantor_id name_1 name_2", *records
    )
    assert values(
        attach_guarantors(exposures_df, collateral_df),
        "row_id guarantor_id guarantor_name",
    ) == [
        (1, "g1", "Ann Lee"),
        (1, "g2", None),
        (2, None, None),
        (3, None, None),
    ]


@pytest.fixture(scope="module")
def controlled(spark):
    records = [
        ("PARENT", "B1", 50.0, None, 1.0),
        ("FINANCE", "B1", 20.0, None, 2.0),
        ("PARENT", "B2", 50.0, None, 4.0),
    ]
    records += [
        ("PARENT", "B10", None, "1 YEAR", 8.0),
        ("FINANCE", "B18", None, "1 YEAR", 16.0),
    ]
    records += [
        ("MAINLAND", "B10", None, "1 YEAR", 32.0),
        ("PARENT", "VI", None, None, 64.0),
    ]
    scoped_df = assign_reporting_scope(
        rows(spark, "exposures", "entity portfolio ccf tenor amount", *records)
    )
    scope_overrides = {
        name: f"{name} AND amount <> 4" for name in ("consolidated", "solo")
    }
    return derive_columns(
        scoped_df,
        source="'SYSTEM'",
        adjustment="string(NULL)",
        deleted="deleted OR amount = 4",
        **scope_overrides,
    )


def test_off_balance_report_includes_deleted_rows_only_at_detail_grain(controlled):
    assert values(
        controls.off_balance_report(controlled),
        "level grain portfolio ccf deleted amount",
    ) == [
        ("CONSOLIDATED", "DETAIL", "B1", 20, False, 2),
        ("CONSOLIDATED", "DETAIL", "B1", 50, False, 1),
        ("CONSOLIDATED", "DETAIL", "B2", 50, True, 4),
        ("CONSOLIDATED", "PORTFOLIO", "B1", None, None, 3),
        ("CONSOLIDATED", "TOTAL", None, None, None, 3),
        ("SOLO", "DETAIL", "B1", 50, False, 1),
        ("SOLO", "DETAIL", "B2", 50, True, 4),
        ("SOLO", "PORTFOLIO", "B1", None, None, 1),
        ("SOLO", "TOTAL", None, None, None, 1),
    ]


def test_derivative_totals(controlled):
    assert values(
        controls.derivative_report(controlled).where("grain <> 'DETAIL'"),
        "level grain tenor amount",
    ) == [
        ("CONSOLIDATED", "BOOK", None, 91),
        ("CONSOLIDATED", "DERIVATIVES", None, 24),
        ("CONSOLIDATED", "TENOR", None, 16),
        ("CONSOLIDATED", "TENOR", "1 YEAR", 8),
        ("SOLO", "BOOK", None, 73),
        ("SOLO", "DERIVATIVES", None, 8),
        ("SOLO", "TENOR", "1 YEAR", 8),
    ]


def test_adjustment_bridge_tracks_card_reclassification_unnamed_rule_and_deletion(
    spark,
):
    exposures_df = rows(
        spark,
        "exposures",
        "entity source_app portfolio amount rwa",
        ("PARENT", "CARD", "DUMMY", 200, 200),
    )
    rules = [
        ("U", "VIIIa", "VI", 50.0, None),
        ("D", "VI", None, None, None),
        ("I", None, "VI", 20.0, 5.0),
    ]
    columns = "entity effective_to mode when_portfolio set_portfolio set_rw amount"
    rules_df = rows(
        spark,
        "adjustment_rules",
        columns,
        *(("PARENT", REPORTING_DATE, *rule) for rule in rules),
    )
    bridge_df = controls.adjustment_bridge(
        union_sources(
            exposures_df, table(spark, "sheet_rows"), rules_df, REPORTING_DATE
        )
    )
    assert values(bridge_df, "step portfolio rows_in rows_out rwa_in rwa_out") == [
        ("ADJUSTED", "VI", 1, 0, 100, 0),
        ("ADJUSTED", "VIIIa", 0, 1, 0, 150),
        ("DELETED", "VI", 0, 1, 0, 100),
        ("RECLASSIFIED", "DUMMY", 0, 1, 0, 200),
        ("RECLASSIFIED", "VIIIa", 1, 0, 150, 0),
        ("RULE", "VI", 1, 0, 1, 0),
        ("WAREHOUSE", "DUMMY", 1, 0, 200, 0),
    ]


def test_npl_collateral_report_aggregates_overlapping_populations(spark):
    schema = "customer_id string, retail boolean, unit string, classified boolean, live boolean, principal double"
    loans = [("own", False, "CORP", True, True, 1), ("x", False, "CORP", True, True, 2)]
    loans += [
        ("y", True, "FINANCE", True, True, 4),
        ("y", True, "MAINLAND", True, True, 8),
    ]
    loans += [
        ("y", True, None, True, True, 16),
        ("y", True, None, False, True, 32),
        ("y", True, None, True, False, 64),
    ]
    fact_df = derive_columns(
        create_dataframe(spark, schema, loans),
        unit_group="unit",
        allocated_all="principal / 2",
        allocated_deposit="1D",
    )
    report_df = npl_collateral_report(
        fact_df, rows(spark, "side_lists", "list_name customer_id", ("GROUP", "own"))
    )
    assert values(
        report_df.where("classified AND is_total"),
        "population principal allocated_all allocated_deposit",
    ) == [
        ("RETAIL", 28, 14, 3),
        ("RETAIL_HOME", 20, 10, 2),
        ("RETAIL_PARENT", 16, 8, 1),
        ("WHOLESALE", 3, 1.5, 2),
        ("WHOLESALE_EXTERNAL", 2, 1, 1),
    ]


def test_assigns_reverse_stress_segments(spark):
    cases = {
        ("IX", "PARENT", True, "MORTGAGE", None, False): "MORTGAGE",
        ("IX", "MAINLAND", False, "MORTGAGE", None, False): "OTHER",
        ("IV", "PARENT", True, "BANK", None, False): "PROPERTY",
        ("V", "PARENT", False, "SECURITIES", "M1", False): "BANK",
        ("B10", "PARENT", False, "DERIVATIVE", "M1", False): "DERIVATIVE",
        ("XI", "PARENT", False, "PASTDUE", "M1", False): "MAINLAND",
        ("XI", "PARENT", False, "PASTDUE", "M1", True): "PASTDUE",
    }
    schema = "orig_portfolio string, entity string, property boolean, asset_class string, mainland_code string"
    segmented_df = segments.segment_reverse(
        create_dataframe(spark, f"{schema}, debt_security boolean", cases)
    )
    assert {row[:-1]: row.segment for row in segmented_df.collect()} == cases


def test_cross_summary_and_headline_totals(spark):
    mortgage = {"segment": "MORTGAGE", "asset_class": "M"}
    stressed_df = mart(
        spark,
        mortgage
        | {"unit": "A", "amount": 1, "stressed_rwa": 7, "rwa_npl": 2, "clean": 3},
        mortgage | {"unit": "B", "amount": 2, "stressed_rwa": 20, "solo": False},
        {
            "segment": "DERIVATIVE",
            "asset_class": None,
            "unit": "A",
            "amount": 4,
            "crm": 5,
            "crm_npl": 1,
        },
    )
    assert values(
        reports.cross_summary(stressed_df).where("level = 'SOLO'"),
        "grain asset_class unit amount",
    ) == [
        ("CELL", None, "A", 4),
        ("CELL", "M", "A", 1),
        ("CLASS", None, None, 4),
        ("CLASS", "M", None, 1),
        ("TOTAL", None, None, 5),
        ("UNIT", None, "A", 5),
    ]
    totals = values(
        reports.headline_totals(stressed_df),
        "level mortgage_rwa secured clean derivative_amount",
    )
    assert totals == [("CONSOLIDATED", 29, None, 3, 6), ("SOLO", 9, None, 3, 6)]


def test_allowance_shortfall_counts_actual_allowance_once_per_loan(spark):
    mortgage = {
        "segment": "MORTGAGE",
        "loan_id": 1,
        "allowance": 30,
        "unit": "RETAIL",
        "ia": 25,
    }
    out_of_scope = (
        mortgage | {"solo": False},
        mortgage | {"scenario": "base"},
        mortgage | {"segment": "LOANS"},
    )
    mortgages_df = mart(
        spark,
        mortgage,
        mortgage,
        mortgage | {"unit": "retail", "ia": None},
        *out_of_scope,
    )
    unsecured_df = mart(
        spark,
        {"unit": "RETAIL", "ca": 9, "ca_unmigrated": 4},
        {"eligible": False, "ca": 99},
    )
    columns = (
        "book unit row_count slice_allowance actual_allowance ca_unmigrated shortfall"
    )
    assert values(reports.allowance_shortfall(mortgages_df, unsecured_df), columns) == [
        ("MORTGAGE", None, 3, 90, 30, None, 20),
        ("MORTGAGE", "OTHER", 1, 30, 10, None, -10),
        ("MORTGAGE", "RETAIL", 2, 60, 20, None, 30),
        ("UNSECURED", None, 1, None, None, 4, 9),
        ("UNSECURED", "RETAIL", 1, None, None, 4, 9),
    ]


def test_npl_rwa_grid_groups_unknown_units_as_other(spark):
    rwa_by_unit = {"CORP": 1, "corp": 2, None: 4, "TREASURY": 8}
    stressed_df = mart(
        spark,
        *(
            {"unit": unit, "rwa_npl_clean": rwa, "consolidated": rwa < 8}
            for unit, rwa in rwa_by_unit.items()
        ),
    )
    assert values(
        reports.npl_rwa_grid(stressed_df), "measure corp treasury other total"
    ) == [
        ("rwa_npl", None, None, None, None),
        ("rwa_npl_clean", 1, None, 6, 7),
        ("rwa_npl_secured", None, None, None, None),
        ("stressed_rwa", None, None, None, None),
    ]


def test_downgrade_report_includes_totals_for_populated_and_empty_sections(spark):
    schema = "customer_id string, obligor string, unrated boolean, scenario string, amount double, el double"
    records = [
        ("a", "G", False, "current", 10, 1),
        ("a", "G", False, "shift", 10, 3),
        ("b", "G", True, "current", 5, 2),
    ]
    report_df = build_downgrade_report(
        derive_columns(create_dataframe(spark, schema, records), stressed_rwa="amount"),
        table(spark, "side_lists"),
    )
    assert values(report_df, "section label amount el_current el_shift el_floor") == [
        ("GROUP", None, 15, 3, 3, 0),
        ("GROUP", "G", 15, 3, 3, 0),
        ("RATING", None, 15, 3, 3, 0),
        ("RATING", "RATED", 10, 1, 3, 0),
        ("RATING", "UNRATED", 5, 2, 0, 0),
        ("REVIEW", None, 0, 0, 0, 0),
    ]


def test_cva_reconciliation(spark):
    deals = (
        ("1", "x", "Y", 3, 10.0),
        ("1", "x", "Y", 3, 99.0),
        ("2", None, "N", 4, 5.0),
        ("3", "own", "Y", 2, 7.0),
    )
    details_df = rows(
        spark,
        "exposure_details",
        "account_id counterparty_id rated elimination_level cva_ead",
        *deals,
    )
    entries = ("GROUP", "own", None), ("REPORTED_CVA", None, 15.00012)
    side_lists_df = rows(
        spark, "side_lists", "list_name customer_id on_balance", *entries
    )
    reconciled_df = cva.cva_reconciliation(
        cva.cva_accounts(details_df, side_lists_df), details_df, side_lists_df
    )
    assert values(reconciled_df, "counterparties computed difference") == [
        (2, 15, 0.0001)
    ]


def test_selects_debt_securities_by_deal_and_reports_unmatched(spark):
    records = [
        ("a", "GL103", "d1", None),
        ("b", None, "d1", "AFS"),
        ("c", "GL105", "d2", None),
    ]
    records += [
        ("d", "GL101", "d2", None),
        ("e", None, None, "AFS_BOND"),
        ("f", None, None, "AFS"),
    ]
    exposures_df = rows(
        spark, "exposures", "account_id team deal_ref product", *records
    )
    fact_df = derive_columns(
        exposures_df,
        ledger_account="team",
        source="'SYSTEM'",
        slot="0",
        exposure="2.5D",
    )
    bonds_df = rows(spark, "side_lists", "list_name account_id", ("BONDS", "f"))
    selected_df = securities.select_debt_securities(fact_df, bonds_df)
    assert values(selected_df, "account_id selection") == [
        ("a", 3),
        ("b", 3),
        ("c", 5),
        ("d", 1),
        ("f", 8),
    ]
    assert values(
        securities.find_missed_debt_securities(fact_df, selected_df), "account_id"
    ) == ["e"]


def test_sample_labels(spark):
    schema = "application_id string, received date, result string, policy_exclusion int"
    in_window_date = date(2008, 1, 1)
    applications = [
        ("a", in_window_date, "D", 7),
        ("b", in_window_date, "D", None),
        *((app_id, in_window_date, "A", None) for app_id in "cdefg"),
    ]
    factors_df = derive_columns(
        create_dataframe(
            spark, schema, [*applications, ("h", date(2011, 9, 1), "A", None)]
        ),
        product="'PL'",
    )
    outcomes = (
        ("d", 12, 3, 1),
        ("e", 13, 3, 1),
        ("f", 13, 12, None),
        ("g", None, 13, None),
    )
    outcomes_df = create_dataframe(
        spark,
        "application_id string, first_bad int, first_indeterminate int, exclusion int",
        outcomes,
    )
    labels = values(
        sample.label_sample(factors_df, outcomes_df),
        "bad exclusion",
        by="application_id",
    )
    assert labels == [
        (False, 2),
        (False, 3),
        (False, 4),
        (True, None),
        (False, 5),
        (False, 6),
        (False, None),
    ]


def test_scorecard_features_compute_ratios_and_group_codes(spark):
    columns = "instalments other_income proven_income housing revolving_limit requested job_code campaign"
    records = (70, 10, 50, 20, 30, 120, "1B2", " X9"), (5, 10, 50, 0, 0, 9, "1B3", "")
    applications_df = rows(spark, "applications", columns, *records)
    features = values(
        sample.scorecard_features(applications_df),
        "debt_ratio limit_ratio job_code campaign",
        by="form_id",
    )
    assert features == [(2, 0.25, "1B2", "X"), (None, None, "1", None)]


def test_roll_rates_skip_missing_months_and_vintage_bad_rates_are_cumulative(spark):
    panel_df = history(spark, A="017", B="00 5", C="0")
    assert values(analysis.roll_rates(panel_df), "from_state to_state moves rate") == [
        (0, 0, 1, 0.5),
        (0, 1, 1, 0.5),
        (1, 5, 1, 1),
    ]
    vintage_curve = values(
        analysis.vintage_bad_rates(panel_df), "month_on_book observed bad_rate"
    )
    assert vintage_curve == [(1, 3, 0), (2, 2, 0), (3, 2, 1 / 3), (4, 1, 2 / 3)]


def test_default_is_cured_only_after_three_consecutive_performing_months(spark):
    episodes_df = default_episodes(
        history(spark, A="0050050 000005 0", B="5", C="0000")
    )
    assert values(
        episodes_df,
        "application_id episode cured bad_months ead end_balance prior_balance ccf",
    ) == [
        ("A", 1, True, 2, 30, 110, 10, 10),
        ("A", 2, False, 1, 140, 160, 120, 100 * 20 / 90),
        ("B", 1, False, 1, 10, 10, None, None),
    ]


def test_population_stability_uses_baseline_bins(spark):
    quarter = date(2012, 1, 1)
    applications_df = create_dataframe(
        spark,
        "quarter date, age int",
        [(None, 20), (None, 40), (quarter, 40), (quarter, 90)],
    )
    report_rows = (
        analysis.population_stability(applications_df, categorical=[], numeric=["age"])
        .orderBy("bin")
        .collect()
    )
    assert [(row.bin, row.expected, row.actual) for row in report_rows] == [
        ("1", 1, 0),
        ("3", 1, 1),
        ("5", 0, 1),
    ]
    assert [row.psi for row in report_rows] == pytest.approx(3 * [math.log(3)])


def test_ranks_obligors_with_cumulative_share(spark):
    records = (
        ("G", "x", 30.0),
        ("G", "y", 20.0),
        (None, "b", 25.0),
        (None, "a", 25.0),
        (None, "c", -5.0),
    )
    ranked_df = rank_obligors(
        assign_reporting_scope(
            rows(spark, "exposures", "group_name customer_name amount", *records)
        )
    )
    assert values(ranked_df, "position obligor cumulative_share") == [
        (1, "G", 0.5),
        (2, "a", 0.75),
        (3, "b", 1),
    ]


def test_month_on_month_rwa_movement(spark):
    records = [
        ("kept", 5, 10.0),
        ("kept", 6, 4.0),
        ("kept", 6, 9.0),
        ("gone", 5, 7.0),
        ("new", 6, 2.0),
        ("new", 4, 1.0),
    ]
    exposures_df = rows(
        spark,
        "exposures",
        "account_id as_of rwa",
        *(
            (account_id, datetime(2014, month, 30), rwa)
            for account_id, month, rwa in records
        ),
    )
    movements = values(
        month_on_month(exposures_df, REPORTING_DATE), "account_id status rwa_change"
    )
    assert movements == [("gone", "CLOSED", -7), ("kept", "KEPT", 3), ("new", "NEW", 2)]
