from datetime import date, datetime

import pytest

from ballast.batch import Batch
from ballast.exposures import (
    classification,
    collateral,
    controls,
    corrections,
    fact,
    feeds,
    jobs,
    ratings,
)
from ballast.exposures.restatements import restate_off_balance, split_guaranteed
from ballast.exposures.rule_sheet import RULES_PER_PASS, apply_update_rules
from ballast.exposures.scope import GroupNamePatterns, assign_reporting_scope
from ballast.functions.expressions import derive_columns
from ballast.sources import schemas
from tests.support import (
    create_arrow_table,
    create_dataframe,
    numbered,
    table,
    values,
    write_table,
)

REPORTING_DATE = date(2014, 6, 30)


def sheet(spark, feed, first_line_no, *lines):
    rows = (
        {"file_id": 1, "feed": feed, "line_no": n, "cells": list(cells)}
        for n, cells in enumerate(lines, first_line_no)
    )
    return table(spark, "sheet_rows", *rows)


def adjusted(spark, exposure_rows, *rules):
    rules_df = table(
        spark,
        "adjustment_rules",
        *(
            {"entity": "PARENT", "mode": "U", "effective_to": REPORTING_DATE} | r
            for r in rules
        ),
    )
    df = table(
        spark,
        "exposures",
        *({"entity": "PARENT", "amount": 1000.0} | row for row in exposure_rows),
    )
    return apply_update_rules(
        derive_columns(df, deleted="false", adjustment="'earlier'"),
        rules_df,
        REPORTING_DATE,
    )


def test_corrections_apply_sequentially_and_preserve_warehouse_values(spark):
    card = {
        "entity": "PARENT",
        "source_app": "CARD",
        "portfolio": "DUMMY",
        "rw": 100.0,
        "amount": 200.0,
    }
    bank = {
        "portfolio": "IV",
        "orig_portfolio": "VI",
        "short_term": True,
        "rw": 100.0,
        "orig_rw": 100.0,
        "amount": 200.0,
    }
    rows = [
        card,
        card | {"product": "HOMEPLAN"},
        bank | {"entity": "PARENT"},
        bank | {"entity": "FINANCE"},
        bank,
    ]
    corrected_df = corrections.reclassify(table(spark, "exposures", *rows))
    assert values(
        corrected_df,
        "adjustment portfolio orig_rw rw rwa warehouse_portfolio",
        by="row_id",
    ) == [
        ("5", "VIIIa", 75, 75, 150, "DUMMY"),
        ("6", "IX", 35, 35, 70, "DUMMY"),
        ("8", "IV", 100, 50, 100, "IV"),
        ("8.1", "IV", 50, 50, 100, "IV"),
        (None, "IV", 100, 100, None, "IV"),
    ]


def test_update_rules_apply_sequentially_and_match_soft_deleted_rows(spark):
    result_df = adjusted(
        spark,
        [
            {"portfolio": "VI", "ccf": 20.0},
            {"portfolio": "IX", "rwa": 1.0},
            {"portfolio": "VI", "entity": "FINANCE"},
        ],
        {"rule_id": "move", "when_portfolio": "VI", "set_portfolio": "B2"},
        {"rule_id": "drop", "when_portfolio": "B2", "mode": "D"},
        {"rule_id": "weigh", "when_portfolio": "B2", "set_rw": 50.0},
        {"rule_id": "expired", "set_rw": 0.0, "effective_to": date(2014, 6, 29)},
    )
    assert values(result_df, "portfolio rwa deleted adjustment", by="row_id") == [
        ("B2", 100, True, "weigh"),
        ("IX", 1, False, "earlier"),
        ("VI", None, False, "earlier"),
    ]


def test_update_rules_chain_across_passes(spark):
    num_rules = RULES_PER_PASS + 20
    rules = (
        {"rule_id": str(n), "when_rw": n - 1.0, "set_rw": float(n)}
        for n in range(1, num_rules + 1)
    )
    result_df = adjusted(spark, [{"rw": 0.0}], *rules).where("rw > 0 AND NOT deleted")
    assert values(result_df, "rw adjustment") == [(num_rules, str(num_rules))]


def test_split_portfolio_code(spark):
    codes = [
        "IV_Y_20",
        "VI_100",
        "Ib_Securities_0",
        "IV_RP_Y",
        "20e_20",
        "100",
        "IV_YES_2x",
    ]
    parsed_df = feeds.split_portfolio_code(
        create_dataframe(spark, "n int, code string", enumerate(codes))
    )
    assert values(parsed_df, "portfolio short_term related_party coded_rw", by="n") == [
        ("IV", True, False, 20),
        ("VI", False, False, 100),
        ("Ib", False, False, 0),
        ("IV", True, True, None),
        ("20e", False, False, 20),
        ("100", False, False, None),
        ("IV", False, False, None),
    ]


def test_derivative_labels_are_forward_filled_within_each_block(spark):
    empty_cells = [None] * 3
    sheet_df = sheet(
        spark,
        "DERIVATIVE",
        9,
        ["11a", "a heading"],
        [None, "unlabelled", "1"],
        [
            "10b",
            None,
            None,
            None,
            None,
            None,
            *empty_cells,
            "B18",
            "repo",
            "9",
            "4",
            "3",
            "2",
        ],
        [" ", "swap", "100", "2", None, "1"],
        ["B12 5 YEAR", "forward", "n/a", "(1)", "4"],
    )
    parsed_df = feeds.parse_derivative_exposures(sheet_df, chunk_rows=2)
    assert values(
        parsed_df, "customer_name slot portfolio tenor notional amount", by="row_id"
    ) == [
        ("unlabelled", 1, "B", None, 1000, None),
        ("repo", 2, "B18", None, 4000, 3000),
        ("swap", 1, "B10", "5 YEARS", 100_000, 2000),
        ("forward", 1, "B12", "5 YEARS", None, 3000),
    ]


def test_ledger_columns_are_unpivoted_and_scaled_by_unit(spark):
    sheet_df = sheet(
        spark,
        "LEDGER",
        5,
        [
            "Office item",
            "Nature",
            "Code",
            "RW",
            " OFFICE West",
            "Total",
            "Finance",
            "Consol. Adj",
        ],
        ["1", "Cash", "Ia_0", "20", "2", "99", "5", "0"],
        [None, "a total", "Ia_0", "20", "7"],
    )
    assert values(
        feeds.parse_ledger_exposures(sheet_df), "slot level entity amount rwa"
    ) == [
        (5, "COMBINED", "PARENT", 2000, 400),
        (7, "FINANCE", "FINANCE", 5, 0),
        (8, "CONSOLIDATION", "PARENT", 0, 0),
    ]


def test_guarantee_replaces_all_matching_exposures_with_one_set_of_tranches(spark):
    loan = {"account_id": "A", "orig_portfolio": "VI", "orig_rw": 100.0}
    guarantee_row = [
        "A",
        "VI",
        "100",
        "B1",
        "50",
        "20",
        "800",
        "VI",
        None,
        "100",
        "200",
        "VI",
        None,
        "100",
        None,
    ]
    split_df = split_guaranteed(
        table(spark, "exposures", loan, loan, {}),
        sheet(spark, "GUARANTEE", 2, guarantee_row, guarantee_row),
    )
    assert values(split_df, "row_id tranche rwa deleted") == [
        (1, 0, None, True),
        (1, 1, 80, False),
        (1, 2, 200, False),
        (2, 0, None, True),
        (3, 0, None, False),
    ]


def test_restatement_preserves_risk_weight_unless_overridden(spark):
    exposure = {
        "account_id": "A",
        "portfolio": "B2",
        "ccf": 50.0,
        "orig_rw": 100.0,
        "rw": 20.0,
        "amount": 1.0,
    }
    sheet_df = sheet(
        spark, "RESTATEMENT", 2, ["A", "B2", "50", "100", "20.00", "3,000"]
    )
    restated_df = restate_off_balance(table(spark, "exposures", exposure), sheet_df)
    assert values(restated_df, "restated amount rwa deleted") == [
        (False, 1, None, True),
        (True, 3000, 300, False),
    ]


def test_intercompany_exposures_are_eliminated_per_reporting_level(spark):
    patterns = GroupNamePatterns(
        any_member=("ACME",), parent=("ACME BANK",), subsidiaries=("ACME LEASING",)
    )
    exposures_df = table(
        spark,
        "exposures",
        {
            "entity": "PARENT",
            "portfolio": "VI",
            "customer_name": "ACME BANK, QUAY OFFICE",
        },
        {"entity": "PARENT", "portfolio": "IV_Y", "customer_name": "ACME LEASING"},
        {"entity": "FINANCE", "portfolio": "IV", "customer_name": "acme"},
        {"entity": "MAINLAND", "portfolio": "B17"},
        {"entity": "PARENT"},
    )
    expected = [
        (False, False),
        (False, True),
        (True, False),
        (False, False),
        (True, True),
    ]
    assert (
        values(
            assign_reporting_scope(exposures_df, patterns),
            "consolidated solo",
            by="row_id",
        )
        == expected
    )


def test_collateral_sums_are_floored_by_type(spark):
    collateral_df = table(
        spark,
        "collateral",
        {"collateral_type": "PROPERTY", "allocated_cmv": 10.0, "residual_cmv": -4.0},
        {"collateral_type": "PREMISES", "allocated_cmv": 5.0},
        {"collateral_type": "DEPOSIT", "allocated_cmv": -3.0},
    )
    assert values(
        collateral.sum_collateral_by_type(collateral_df),
        "cmv_all cmv_property cmv_deposit cmv_govt",
    ) == [(12, 15, 0, 0)]
    assert values(
        collateral.compute_account_coverage(collateral_df), "cmv uncovered"
    ) == [(8, None)]


def test_select_rating_uses_second_best_distinct_notch(spark, scale):
    by_bond = {
        "one": ["N4"],
        "three": ["N7", "N3", "N5"],
        "tie": ["N3", "N3", "N5"],
        "expected": ["N2e", "??"],
    }
    rows = [
        {"subject_id": bond, "agency": "A", "symbol": s}
        for bond, symbols in by_bond.items()
        for s in symbols
    ]
    rows += [
        {"subject_id": "dash", "agency": "B", "symbol": "-"},
        {"subject_id": "wide", "agency": "C", "symbol": "WIDE"},
    ]
    selected_df = ratings.select_rating(
        table(spark, "ratings", *(row | {"kind": "BOND"} for row in rows)), scale
    )
    assert dict(values(selected_df, "subject_id notch")) == {
        "one": 4,
        "three": 5,
        "tie": 5,
        "expected": 2,
        "wide": 1,
    }


def test_rating_waterfall_cap_and_proxy(spark, scale):
    issuer_symbols = {"customer": "N6", "guarantor": "N7", "bank": "N8"}
    issuer_defaults = {"kind": "ISSUER", "currency_group": "LOC", "agency": "A"}
    ratings_df = table(
        spark,
        "ratings",
        {"subject_id": "bond", "kind": "BOND", "agency": "A", "symbol": "N5"},
        *(
            issuer_defaults | {"subject_id": name, "symbol": symbol}
            for name, symbol in issuer_symbols.items()
        ),
    )
    exposures_df = table(
        spark,
        "exposures",
        {"account_id": "bond", "customer_id": "customer"},
        {
            "customer_id": "customer",
            "collateral_id": "C",
            "currency": "XHD",
            "country": "XH",
        },
        {"collateral_id": "C"},
        {"entity": "MAINLAND", "customer_name": "A BANK "},
        {"customer_id": "customer", "currency": "XHD", "country": "QU"},
        {"customer_id": "customer", "portfolio": "IV", "rw": 20.0},
        {"portfolio": "V", "rw": 20.0, "short_term": True},
    )
    guarantees_df = table(
        spark,
        "collateral",
        *({"collateral_id": "C", "guarantor_id": g} for g in ("z", "guarantor", None)),
    )
    banks_df = table(
        spark,
        "side_lists",
        {"list_name": "BANKNAME", "customer_name": " A BANK", "customer_id": "bank"},
    )
    rated_df = ratings.assign_ratings(
        exposures_df, guarantees_df, ratings_df, banks_df, scale
    )
    assert values(rated_df, "symbol basis proxy", by="row_id") == [
        ("N5", "BOND", None),
        ("N6", "CUSTOMER", None),
        ("N7", "GUARANTOR", None),
        ("N8", "BANK", None),
        (None, None, None),
        ("N4", "CUSTOMER", "CAP"),
        ("N8", None, "RW"),
    ]


def test_commitments_are_classified_by_credit_protection_then_counterparty(spark):
    exposures_df = table(
        spark,
        "exposures",
        {"portfolio": "IX", "collateral_type": "DEPOSIT"},
        {"portfolio": "B1", "collateral_type": "DEPOSIT", "counterparty_type": "BANK"},
        {"portfolio": "B13", "counterparty_type": "BANK"},
        {"entity": "MAINLAND"},
        {"entity": "MAINLAND", "rw": 150.0, "counterparty_type": "BROKER"},
        {"portfolio": "IX "},
    )
    asset_classes = values(
        classification.assign_asset_class(exposures_df), "asset_class", by="row_id"
    )
    assert asset_classes == ["MORTGAGE", "CASH", "BANK", "RETAIL", None, "SUNDRY"]


def test_original_exposure_is_allocated_across_active_rows(spark):
    exposure = {"account_id": "A", "portfolio": "VI", "orig_amount": 900.0}
    null_account = exposure | {"account_id": None}
    df = derive_columns(
        table(spark, "exposures", *[exposure] * 4, null_account, null_account),
        deleted="row_id = 4",
    )
    assert values(fact.allocate_original_exposure(df), "allocated", by="row_id") == [
        300,
        300,
        300,
        300,
        900,
        900,
    ]


def test_regulatory_return_uses_published_line_numbers():
    line_filters = controls.get_return_line_filters()
    assert list(line_filters) == [*range(1, 44), *range(49, 72)]
    assert line_filters[54] == "portfolio = 'IX' AND rw = 35"


def test_historical_fact_applies_effective_dated_corrections_without_manual_feeds(
    spark, tmp_path
):
    loan = {
        "entity": "PARENT",
        "portfolio": "VI",
        "amount": 100.0,
        "rw": 100.0,
        "rwa": 100.0,
    }
    rule = {
        "reason": "watch",
        "effective_to": REPORTING_DATE,
        "condition": "amount > 50",
        "assignments": {"portfolio": "'XI'"},
    }
    inputs = {
        "exposures": [
            loan | {"as_of": datetime(2013, 12, 31)},
            loan | {"as_of": datetime(2014, 6, 30)},
        ],
        "corrections": [rule | {"target": "exposures"}],
    }
    for name in (
        "exposures",
        "corrections",
        "collateral",
        "ratings",
        "side_lists",
        "master_scale",
    ):
        write_table(
            tmp_path,
            name,
            create_arrow_table(
                schemas.TABLES[name], numbered(name, inputs.get(name, []))
            ),
        )
    batch = Batch.open(spark, str(tmp_path), str(tmp_path / "store"), date(2013, 12, 1))
    fact_df = jobs.build_exposure_fact(batch)
    assert values(fact_df, "row_id adjustment asset_class warehouse_portfolio") == [
        (1, "watch", "PASTDUE", "VI")
    ]
    assert batch.store.months(jobs.EXPOSURE_FACT) == [date(2013, 12, 31)]
    assert values(
        jobs.report_on_balance(batch).where("level = 'SOLO'"), "line amount"
    ) == [
        (0, 100),
        (66, pytest.approx(0.1)),
    ]
