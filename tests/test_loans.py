from datetime import date

from ballast.loans import books, debt_service, fact
from tests.support import create_dataframe, table, values

CORRECTIONS_SCHEMA = "row_id long, account_no string, application_id string, entered date, dsr double, tenor int, grade string"


def test_customer_watchlist_entry_is_ignored_without_loan_class(spark):
    loans_df = table(
        spark,
        "loans",
        {
            "book": "DOMESTIC",
            "customer_id": "classed",
            "account_no": "A",
            "loan_class": "LL",
        },
        {"book": "DOMESTIC", "customer_id": "unclassed", "account_no": "A"},
        {"book": "MAINLAND", "unit": "EAST", "loan_class": "LL"},
    )
    watchlist = (
        {"customer_id": "classed", "code": "SS", "unit": "WORKOUT"},
        {"customer_id": "unclassed", "unit": "MIDCORP"},
        {"account_id": "A", "code": "SM", "unit": "WEST"},
        {"account_id": "A", "code": "DF"},
    )
    classified_df = books.classify_wholesale(
        loans_df,
        table(
            spark,
            "side_lists",
            *(entry | {"list_name": "WATCH"} for entry in watchlist)
        ),
    )
    assert values(classified_df, "loan_class unit_group", by="loan_id") == [
        ("SS", "CORP"),
        ("SM", "INTL"),
        (None, "MAINLAND"),
    ]


def test_classify_retail_derives_account_id_and_uses_last_matching_deletion_reason(
    spark,
):
    loan = {"book": "RETAIL", "account_no": "1", "on_balance": True, "principal": 5.0}
    loans_df = table(
        spark,
        "loans",
        loan | {"source_app": "CARD"},
        loan
        | {"source_app": "TRADE", "product_type": "COLLECTION A", "principal": None},
        loan | {"product": "MARGIN", "on_balance": None},
    )
    expected = [("44001", None), (None, "1.1"), ("1", "1.3")]
    assert (
        values(books.classify_retail(loans_df), "account_id deleted", by="loan_id")
        == expected
    )


def test_credit_line_application_overrides_with_nulls_but_corrections_ignore_nulls(
    spark,
):
    loans_df = table(
        spark,
        "loans",
        *({"account_no": acct, "application_id": "first"} for acct in ("1", "22", "3"))
    )
    applications_df = table(
        spark,
        "applications",
        {"application_id": "first", "dsr_text": " 40.5 ", "tenor": 12},
        {"application_id": "other", "dsr_text": "45%", "tenor": 24},
        {"product": "CL", "linked_account": "2-2", "tenor": 6},
        {"product": "CL", "linked_account": "2 2", "updated": date(2010, 1, 1)},
    )
    corrections = [
        (1, "3", "other", date(2014, 2, 1), 55.0, None, None),
        (2, "3", None, date(2014, 1, 1), 1.0, 1, None),
    ]
    result_df = debt_service.attach_debt_service(
        loans_df,
        create_dataframe(spark, CORRECTIONS_SCHEMA, corrections),
        applications_df,
    )
    assert values(result_df, "dsr tenor", by="loan_id") == [
        (40.5, 12),
        (None, None),
        (55.0, 24),
    ]


def test_corrections_from_csv_files_are_numbered_in_file_order(spark, tmp_path):
    # The accounts and malformed cell values are synthetic test data.
    header = "Account,Application,Entered,DSR,Tenor,Grade\n"
    (tmp_path / "a.csv").write_text(
        header + 'A1,na,41361,"1,250.5",12,B\nNote: keyed by hand,,41361\n'
    )
    (tmp_path / "b.csv").write_text(
        header
        + " A2 ,P2,2014-06-01,#REF!,x,C,extra\nA3,,1900-01-01,5\n,P4,2014-06-01\nA5,,41362\n"
    )
    corrections_df = debt_service.import_corrections_csv(spark, str(tmp_path))
    assert values(
        corrections_df, "row_id account_no application_id entered dsr tenor grade"
    ) == [
        (2, "A1", None, date(2013, 3, 28), 1250.5, 12, "B"),
        (5, "A2", "P2", date(2014, 6, 1), None, None, "C"),
        (8, "A5", None, date(2013, 3, 29), None, None, None),
    ]


def test_old_mapping_merges_real_estate_into_corporate(spark):
    accounts_df = create_dataframe(
        spark,
        "retail boolean, unit_group string, classified boolean, live boolean, principal double",
        [
            (False, "CORP", False, True, 75.0),
            (False, "REALEST", True, True, 25.0),
            (False, "INTL", True, True, None),
            (True, "CARD", True, False, 1000.0),
        ],
    )
    assert values(
        fact.npl_ratios(accounts_df),
        "mapping population unit_group npl_amount npl_ratio",
    ) == [
        ("NEW", "ALL", None, 25, 0.25),
        ("NEW", "WHOLESALE", "CORP", 0, 0),
        ("NEW", "WHOLESALE", "INTL", None, None),
        ("NEW", "WHOLESALE", "REALEST", 25, 1),
        ("OLD", "ALL", None, 25, 0.25),
        ("OLD", "WHOLESALE", "CORP", 25, 0.25),
        ("OLD", "WHOLESALE", "INTL", None, None),
    ]
