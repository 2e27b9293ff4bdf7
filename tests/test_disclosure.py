from datetime import date

from pytest import approx

from ballast.counterparties import downgrade
from ballast.disclosure import cva, spread_risk, tables
from ballast.functions.expressions import derive_columns
from tests.support import create_dataframe, table, values

REPORTING_DATE = date(2014, 6, 30)


def test_downgrade_scenarios_for_rated_and_unrated_banks(spark, scale):
    base_exposure = {
        "entity": "PARENT",
        "orig_portfolio": "IV",
        "customer_id": "bank",
        "amount": 1000.0,
        "ccf": 50.0,
        "rwa": 1.0,
    }
    slices_df = table(
        spark,
        "exposures",
        base_exposure | {"portfolio": "B1", "rw": 50.0},
        base_exposure | {"portfolio": "B9d", "rw": 35.0},
        base_exposure | {"customer_id": "*"},
    )
    banks_df = downgrade.bank_counterparties(
        slices_df, table(spark, "ratings"), table(spark, "side_lists"), scale
    )
    assert values(
        downgrade.compute_downgrade_loss(banks_df, scale),
        "row_id scenario notch el stressed_rwa",
    ) == [
        (1, "current", 10, approx(22.5), 1),
        (1, "floor", 11, approx(24.75), 500),
        (1, "shift", 12, approx(27), 500),
        (2, "current", None, None, 1),
        (2, "floor", 11, approx(49.5), 1000),
        (2, "shift", None, None, 350),
    ]


def test_later_rated_list_takes_precedence_even_when_null(spark):
    details_df = table(
        spark,
        "exposure_details",
        *({"account_id": a, "rated": "N", "cva_ead": 10.0} for a in "ABCA")
    )
    entries = ("A", "S1", "Y"), ("B", "S2", None), ("B", "S1", "Y")
    rated_flags = (
        {"list_name": "RATED", "account_id": account, "source": source, "code": code}
        for account, source, code in entries
    )
    disclosure_df = cva.cva_disclosure(
        cva.cva_accounts(details_df, table(spark, "side_lists", *rated_flags))
    )
    assert values(disclosure_df, "is_total rated accounts ead") == [
        (False, "N", 1, 10),
        (False, "Y", 1, 10),
        (True, None, 2, 20),
    ]


def test_deduplicates_only_non_mortgage_system_slices(spark):
    portfolios = ["VI", "VI", "IX", "IX", "B1", "B10", "VI", "VI"]
    slices = (
        {"portfolio": p, "orig_portfolio": p, "orig_amount": 10.0, "ccf": 20.0}
        for p in portfolios
    )
    fact_df = derive_columns(
        table(spark, "exposures", *slices),
        source="IF(row_id > 6, 'LEDGER', 'SYSTEM')",
        slot="0",
        consolidated="true",
    )
    exposures = values(
        spread_risk.compute_pre_mitigation_exposure(fact_df), "row_id exposure"
    )
    assert exposures == [(1, 10), (3, 10), (4, 10), (5, 2), (6, None), (7, 10), (8, 10)]


def test_resolve_maturity_ignores_placeholders_and_prefers_account_on_ties(spark):
    maturity = date(2020, 1, 1)
    details_df = table(
        spark,
        "exposure_details",
        {"facility_id": "F", "facility_maturity": date(9999, 12, 31)},
        {
            "account_id": "A",
            "orig_portfolio": "VI",
            "maturity": maturity,
            "facility_id": "F",
            "facility_maturity": maturity,
        },
        {"facility_id": "##########", "facility_maturity": maturity},
    )
    slice_with_both_keys = {
        "account_id": "A",
        "orig_portfolio": "VI",
        "facility_id": "F",
    }
    slices_df = table(
        spark,
        "exposures",
        slice_with_both_keys,
        {"facility_id": "F"},
        {"facility_id": "##########"},
    )
    resolved_df = spread_risk.resolve_maturity(
        slices_df, details_df, table(spark, "loans")
    )
    assert values(resolved_df, "maturity maturity_source", by="row_id") == [
        (maturity, "ACCOUNT"),
        (maturity, "FACILITY"),
        (None, None),
    ]


def test_residual_maturity_fallbacks(spark):
    cases = {
        ("NOSTRO_X", "VI", date(2030, 1, 1), 1.0): ("NOSTRO", 0),
        (None, "VI", date(2015, 6, 30), 1.0): ("UNEXPIRED", 1),
        (None, "VI", date(2014, 6, 29), 50.0): ("REMNANT", 20),
        (None, "VI", date(1900, 1, 1), 50.0): ("ON_DEMAND", 0),
        (None, "X19d", None, 500.0): ("OVERDRAFT", 0),
        (None, "X19d", None, 501.0): ("FIXED_ASSET", 20),
    }
    schema = "n int, facility_type string, source_app string, orig_portfolio string, maturity date, exposure double"
    df = create_dataframe(
        spark, schema, [(n, None, *case) for n, case in enumerate(cases)]
    )
    assert values(
        spread_risk.compute_residual_maturity(df, REPORTING_DATE), "rule years", by="n"
    ) == list(cases.values())


def test_rounding_adds_half_and_truncates_toward_zero(spark):
    amounts_df = create_dataframe(
        spark, "n int, x double", enumerate([2.5, -1.7, None, 1e30])
    )
    assert values(
        derive_columns(amounts_df, x=tables.round_to_whole_units("x")), "x", by="n"
    ) == [3, -1, 0, 1e30]


def test_maturity_pivot_fills_zeros_and_includes_totals(spark):
    amounts_df = create_dataframe(
        spark,
        "sheet string, quality string, sector string, band int, amount double",
        [
            ("ON", "IG", "OTHER", 1, 5.0),
            ("ON", "IG", "OTHER", 3, 7.0),
            ("ON", "HY_NR", "OTHER", 3, 1.0),
        ],
    )
    assert values(
        tables.pivot_maturity_bands(tables.summarize_by_sector(amounts_df)),
        "is_total quality band_1 band_2 band_3 total",
    ) == [
        (False, "HY_NR", 0, 0, 1, 1),
        (False, "IG", 5, 0, 7, 12),
        (True, None, 5, 0, 8, 13),
    ]
