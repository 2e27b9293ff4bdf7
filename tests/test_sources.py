from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ballast import execution, session
from ballast.batch import Batch
from ballast.exposures import feeds
from ballast.loans.queries import classify_retail_loans
from ballast.sources import files, schemas, sheets, snapshots
from ballast.sources.csv_files import read_csv
from ballast.sources.inputs import Inputs
from ballast.sources.store import Store, exported
from tests.support import (
    create_arrow_table,
    get_final_plan,
    create_dataframe,
    table,
    values,
    write_table,
)

MAY, JUNE = date(2014, 5, 31), date(2014, 6, 30)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_write_once_skips_or_replaces_only_the_target_month(spark, store, caplog):
    assert store.write_once("raw/t", MAY, spark.range(1))
    assert store.write_once("raw/t", date(2014, 6, 3), spark.range(2))
    assert not store.write_once("raw/t", MAY, spark.range(5, 6))
    assert "already stored" in caplog.text
    assert store.write_once("raw/t", JUNE, spark.range(7, 8), replace=True)
    assert values(store.read_history("raw/t", "id bigint"), "report_month id") == [
        (MAY, 0),
        (JUNE, 7),
    ]


def test_failed_write_is_not_committed(spark, store):
    failing_df = spark.range(0, 4, 1, 1).selectExpr(
        "IF(id = 3, raise_error('stopped'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.write("raw/t", JUNE, failing_df)
    assert not store.has("raw/t", JUNE) and store.months("raw/t") == []
    with pytest.raises(FileNotFoundError):
        store.read("raw/t", JUNE)
    assert store.write_once("raw/t", JUNE, spark.range(1))


def test_failed_overwrite_leaves_existing_partition_readable(spark, store):
    store.write("raw/t", JUNE, spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.write(
            "raw/t",
            JUNE,
            spark.range(1).selectExpr("IF(id = 0, raise_error('stopped'), id) AS id"),
        )
    assert values(store.read("raw/t", JUNE), "id") == [0]


def test_overwrite_interrupted_between_moves_loses_no_data(spark, store, monkeypatch):
    original_move = files.move

    def fail_on_incoming_move(session, path, new_path):
        if "_incoming" in path:
            raise OSError("stopped")
        original_move(session, path, new_path)

    store.write("raw/t", JUNE, spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_incoming_move)
        store.write("raw/t", JUNE, spark.range(1, 2))
    assert values(store.read_history("raw/t", "id bigint"), "report_month id") == [
        (JUNE, 0)
    ]
    store.write("raw/t", JUNE, spark.range(2, 3))
    assert values(spark.read.parquet(f"{store.root}/raw/t"), "id") == [2]


def test_input_snapshot_is_overwritten_only_in_replace_mode(spark, tmp_path):
    def ingest_rating(symbol, month=JUNE, replace=False):
        write_table(
            tmp_path,
            "ratings",
            create_arrow_table(schemas.RATINGS, [{"symbol": symbol}]),
        )
        batch = Batch.open(
            spark, str(tmp_path), str(tmp_path / "store"), month, replace
        )
        batch.freeze("ratings")
        return values(batch["ratings"], "symbol")

    assert ingest_rating("AA") == ["AA"]
    assert ingest_rating("BB") == ["AA"]
    assert ingest_rating("BB", month=MAY) == ["BB"]
    assert ingest_rating("CC", replace=True) == ["CC"]


@pytest.fixture
def corrected_batch(spark, tmp_path):
    """Return a factory for a batch with one account on two side lists and one effective-dated correction."""

    def open_batch(target, assignments):
        correction = {
            "line_no": 1,
            "target": target,
            "effective_to": JUNE,
            "condition": "list_name = 'INDUSTRY'",
        }
        entries = [
            {"list_name": name, "account_id": "123"}
            for name in ("INDUSTRY", "MAINLAND")
        ]
        write_table(
            tmp_path,
            "corrections",
            create_arrow_table(
                schemas.CORRECTIONS, [correction | {"assignments": assignments}]
            ),
        )
        write_table(
            tmp_path, "side_lists", create_arrow_table(schemas.SIDE_LISTS, entries)
        )
        return Batch.open(spark, str(tmp_path), str(tmp_path / "store"), JUNE)

    return open_batch


def test_correction_remaps_keys_without_modifying_snapshot(corrected_batch):
    batch = corrected_batch("side_lists", {"account_id": "'07' || account_id"})
    batch.freeze("side_lists")
    assert values(batch["side_lists"], "account_id") == ["07123", "123"]
    assert values(batch.uncorrected("side_lists"), "account_id") == ["123", "123"]


def test_predefined_queries_apply_long_correction_chain_in_order(spark, tmp_path):
    scope = {"target": "loans", "effective_to": JUNE}
    corrections = (
        scope
        | {
            "line_no": n,
            "condition": f"account_no = '{n}'",
            "assignments": {"account_no": f"'{n + 1}'"},
        }
        for n in reversed(range(150))
    )
    write_table(
        tmp_path, "corrections", create_arrow_table(schemas.CORRECTIONS, corrections)
    )
    write_table(
        tmp_path,
        "loans",
        create_arrow_table(
            schemas.LOANS, [{"loan_id": 1, "book": "RETAIL", "account_no": "0"}]
        ),
    )
    assert values(classify_retail_loans(spark, str(tmp_path)), "account_id") == ["150"]


@pytest.mark.parametrize(
    ("target", "column"), [("side_list", "account_id"), ("side_lists", "acount_id")]
)
def test_rejects_correction_with_unknown_table_or_column(
    corrected_batch, target, column
):
    with pytest.raises(ValueError, match="unknown"):
        corrected_batch(target, {column: "NULL"})["side_lists"]


def test_inputs_read_valid_csv_and_reject_malformed_or_missing_tables(spark, tmp_path):
    header = "notch,symbol_a,symbol_b,symbol_c,pd,rw_long,rw_short\n"
    (tmp_path / "master_scale.csv").write_text(header + "1,AAA,,,0.01,20,20\n")
    inputs = Inputs(spark, str(tmp_path))
    assert values(inputs["master_scale"], "notch symbol_b pd") == [(1, None, 0.01)]
    (tmp_path / "master_scale.csv").write_text(header + "1,AAA,,,1%,20,20\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        inputs["master_scale"].collect()
    with pytest.raises(FileNotFoundError, match="ratings"):
        inputs["ratings"]


def test_csv_spreadsheets_load_as_sheet_rows(spark, tmp_path):
    csv_contents = {
        "LOAN/b.csv": "later,file\n",
        "LOAN/a.csv": 'Title,\n,\n"two\nlines",x\n',
        "BILL/c.csv": "bill,\n",
    }
    for name, text in csv_contents.items():
        path = tmp_path / "sheet_rows.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    sheet_df = Inputs(spark, str(tmp_path))["sheet_rows"].selectExpr(
        "*", "cells[0] AS first"
    )
    assert values(sheet_df, "row_id file_id feed line_no first") == [
        (1, 1, "BILL", 1, "bill"),
        (2, 2, "LOAN", 1, "Title"),
        (3, 2, "LOAN", 2, None),
        (4, 2, "LOAN", 3, "two\nlines"),
        (5, 3, "LOAN", 1, "later"),
    ]


def test_loads_wide_ledgers_and_blank_lines_and_reports_missing_headers(
    spark, tmp_path
):
    def build_ledger_csv(preamble, num_offices):
        header = ",".join(
            [
                "Item",
                "Nature",
                "Code",
                "RW",
                *(f"Office {n}" for n in range(num_offices)),
            ]
        )
        return (
            preamble
            + header
            + "\r\n"
            + 2 * f'"Cash, ""petty""","",VI_100,100{num_offices * ",1"}\r\n'
        )

    ledger_dir = tmp_path / "sheet_rows.csv" / "LEDGER"
    ledger_dir.mkdir(parents=True)
    csv_contents = [
        build_ledger_csv("\ufeffTitle\n,\n,\n,\n", 300),
        build_ledger_csv('5" binder\n\n\r\n\n', 3),
        build_ledger_csv("Title\n", 3),
        "",
    ]
    for index, text in enumerate(csv_contents):
        (ledger_dir / f"{index}.csv").write_bytes(text.encode())
    sheet_df = Inputs(spark, str(tmp_path))["sheet_rows"]
    assert feeds.parse_ledger_exposures(sheet_df).count() == 2 * 300 + 2 * 3
    assert values(
        sheet_df.where("row_id = 1 OR file_id = 2 AND line_no IN (2, 7)"),
        "cells",
        by="row_id",
    ) == [
        ["Title"],
        [None],
        ['Cash, "petty"', "", "VI_100", "100", "1", "1", "1"],
    ]
    assert values(feeds.unusable_sheets(sheet_df), "feed file_id lines") == [
        ("LEDGER", 3, 4)
    ]


def test_export_overwrites_previous_output_and_round_trips_names(spark, store):
    # These customer names are fictitious.
    names = [
        'SMITH, "JONES" & CO',
        "two\nlines",
        "dos\r\nlines",
        " padded ",
        "銀行 Ünïon",
        "back\\slash\\",
        "",
        None,
    ]
    schema = "id int, name string, loaded timestamp_ntz"
    rows = [
        (n, name, datetime(2014, 6, 30, 1, 2, 3, 456789))
        for n, name in enumerate([*names, "x" * 5000])
    ]
    store.export(
        "report/names", JUNE, create_dataframe(spark, schema, [(99, "old", None)])
    )
    store.export("report/names", JUNE, create_dataframe(spark, schema, rows))
    assert (
        values(
            read_csv(spark, store.path(exported("report/names"), JUNE), schema),
            "id name loaded",
        )
        == rows
    )


def test_month_filter_is_pushed_down_to_scan(spark, tiny_data):
    plan = get_final_plan(Inputs(spark, tiny_data).slices(JUNE).select("row_id"))
    assert "GreaterThanOrEqual(as_of,2014-06-01" in plan
    assert "ReadSchema: struct<row_id:bigint,as_of:timestamp_ntz>" in plan


def test_each_file_is_parsed_with_its_own_header(spark):
    def make_sheet_row(file_id, line_no, *cells):
        return {
            "file_id": file_id,
            "feed": "F",
            "line_no": line_no,
            "cells": list(cells),
        }

    sheet_df = table(
        spark,
        "sheet_rows",
        make_sheet_row(1, 1, "Deal No.", "a title"),
        make_sheet_row(1, 2, None, "DEAL_NO", "Amount (1)", "amount"),
        make_sheet_row(1, 3, "x", " d1 ", "1,000", "2"),
        make_sheet_row(2, 2, "AMOUNT", "Remarks", "Deal\nNo."),
        make_sheet_row(2, 3, "(5)"),
        make_sheet_row(3, 2, "Remarks"),
        make_sheet_row(3, 3, "nothing named"),
        make_sheet_row(4, 3, "no header"),
    )
    typed_df = sheets.promote_header(
        sheet_df, {"F": 2}, {"deal_no": "text", "amount": "number"}
    )
    assert values(typed_df, "row_id deal_no amount") == [
        (3, "d1", 1000.0),
        (5, None, -5.0),
        (7, None, None),
    ]


def test_read_month_range_prefers_first_directory_and_prunes_other_months(
    spark, tmp_path
):
    april = date(2014, 4, 30)
    records = [(1, "old", april), (2, "old", MAY), (3, "new", MAY), (4, "new", JUNE)]
    snapshots.write_snapshots(
        create_dataframe(spark, "id int, store string, report_month date", records),
        str(tmp_path),
        ["store"],
        "id",
    )
    snapshots_df = snapshots.read_month_range(
        spark,
        str(tmp_path),
        ["store=old", "store=new"],
        MAY,
        JUNE,
        "id int, store string",
    )
    assert values(snapshots_df, "id store report_month") == [
        (2, "old", MAY),
        (4, "new", JUNE),
    ]
    assert len(snapshots_df.inputFiles()) == 2


def test_write_snapshots_overwrites_only_partitions_in_input(spark, tmp_path):
    root = str(tmp_path / "stores")
    schema = "id int, store string, report_month date"
    for records in ([(1, "live", MAY), (2, "live", JUNE)], [(3, "live", JUNE)]):
        snapshots.write_snapshots(
            create_dataframe(spark, schema, records), root, ["store"], "id"
        )
    assert values(spark.read.parquet(root), "id report_month") == [(1, MAY), (3, JUNE)]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    materialized_df = execution.materialize(spark.range(3), "test")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(shared_dir)
        for uri in materialized_df.inputFiles()
    )


def test_shared_directory_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
