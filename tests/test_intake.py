"""Test that ingestion accounts for every line of a source file. The test files are deliberately malformed."""

import csv
import io
import random
from datetime import date

from ballast import cli
from ballast.batch import Batch
from ballast.exposures.intake import get_intake_table_names
from ballast.loans.debt_service import import_corrections
from ballast.sources.csv_files import read_ragged_csv
from ballast.sources.intake import read_feed
from ballast.sources.store import Store
from tests.support import values

REPORTING_DATE = date(2014, 6, 30)

SHEETS = {
    "DSR/a.csv": (
        'Account,Form,Entered,\n1,"x, ""y""\nz é",41820,,  \n2,,41820,1,200\n Note: late\n\n3,,1900-01-01\n4,,soon\n'
    ),
    "LOAN/b.csv": "Title\n\n\nCODE,Currency:\nVI_100,USD\nVI_100,\n",
    "MM/c.csv": "too\nshort\n",
}


def run_intake(spark, tmp_path, *cli_args, table="sheet_rows"):
    batch_args = ["--inputs", "unused", "--store", str(tmp_path), "--month", "2014-06"]
    cli.main(["intake", *cli_args, "--table", table, *batch_args])
    return (
        Store(spark, str(tmp_path)).read(name, REPORTING_DATE)
        for name in get_intake_table_names(table)
    )


def test_sheet_intake_quarantines_invalid_rows_with_raw_cells_and_reconciles_counts(
    spark, tmp_path
):
    for name, text in SHEETS.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    counts_df, accepted_df, rejected_df = run_intake(
        spark, tmp_path, str(tmp_path / "in"), "--adopt"
    )
    assert values(counts_df, "feed lines headings accepted rejected") == [
        ("DSR", 7, 1, 1, 5),
        ("LOAN", 6, 4, 1, 1),
        ("MM", 2, 0, 0, 2),
    ]
    assert values(accepted_df, "cells", by="feed") == [
        ["1", 'x, "y"\nz é', "41820", None, "  "],
        ["VI_100", "USD"],
    ]
    expected_reasons = (
        "EXTRA_CELLS FOOTNOTE NO_KEY BAD_DATE BAD_DATE NO_KEY NO_HEADER NO_HEADER"
    )
    assert values(rejected_df, "verdict", by="row_id") == expected_reasons.split()
    assert values(rejected_df.where("verdict = 'EXTRA_CELLS'"), "line_no cells") == [
        (3, ["2", None, "41820", "1", "200"])
    ]
    sheet_df = Batch.open(spark, "unused", str(tmp_path), REPORTING_DATE)["sheet_rows"]
    assert (
        values(import_corrections(sheet_df), "account_no") == ["1"]
        and sheet_df.count() == 7
    )


def test_read_feed_preserves_raw_cells_that_do_not_match_schema(spark, tmp_path):
    lines = [
        "key,amount,note",
        'a, 1.5 ,"two\nlines"',
        "b,1,200,slipped",
        ",2,x",
        "d,lots,x",
        "e",
        "f,na,x,,",
    ]
    (tmp_path / "feed.csv").write_text("\r\n".join(lines))
    validated_df = read_feed(
        spark, str(tmp_path), "key string, amount double, note string", ["key"], ["na"]
    )
    assert values(validated_df, "key amount verdict") == [
        (None, 2, "NO_KEY"),
        ("a", 1.5, "ACCEPTED"),
        ("b", 1, "EXTRA_CELLS"),
        ("d", None, "BAD_VALUE"),
        ("e", None, "ACCEPTED"),
        ("f", None, "ACCEPTED"),
    ]
    assert values(validated_df.where("key IN ('b', 'd')"), "cells") == [
        ["b", "1", "200", "slipped"],
        ["d", "lots", "x"],
    ]


def test_read_feed_preserves_extra_cells_when_file_exceeds_read_buffer(spark, tmp_path):
    lines = (f"{n},{'x' * 200}{',extra' * (n % 2)}\n" for n in range(12_000))
    (tmp_path / "feed.csv").write_text("".join(["key,note\n", *lines]))
    rejected_df = read_feed(spark, str(tmp_path), "key int, note string").where(
        "verdict = 'EXTRA_CELLS'"
    )
    assert values(rejected_df, "cells", by="key") == [
        [str(n), "x" * 200, "extra"] for n in range(1, 12_000, 2)
    ]


def test_manual_table_intake_reports_all_rejected_rows(spark, tmp_path):
    (tmp_path / "remaps.csv").write_text(
        "line_no,old_key,new_key\n1,a,b\ntwo,c,d\n,e,f\n"
    )
    counts_df, accepted_df, rejected_df = run_intake(
        spark, tmp_path, str(tmp_path / "remaps.csv"), table="key_remaps"
    )
    assert values(counts_df, "lines accepted rejected") == [(3, 1, 2)] and values(
        accepted_df, "line_no"
    ) == [1]
    assert values(rejected_df, "file_line old_key verdict") == [
        (3, "c", "BAD_VALUE"),
        (4, "e", "NO_KEY"),
    ]


def test_read_feed_line_numbering_handles_blank_lines_and_multiline_cells(
    spark, tmp_path
):
    (tmp_path / "feed.csv").write_bytes(b'\nkey,note\n1,"a\r\nb"\n\nx,""\n')
    validated_df = read_feed(spark, str(tmp_path), "key int, note string")
    assert values(validated_df, "file_line cells verdict") == [
        (3, ["1", "a\r\nb"], "ACCEPTED"),
        (5, ["x", ""], "BAD_VALUE"),
    ]


def test_read_ragged_csv_matches_sequential_reader_across_partition_boundaries(
    spark, tmp_path, configure
):
    rng = random.Random(0)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "é", "ab "]
    file_contents = ["".join(rng.choices(tokens, k=1_500)) + 'x"\n' for _ in range(3)]
    file_contents += ['a,"' + "many blocks\n" * 200 + '",b\nlast', "\n\n", ""]
    expected = [
        list(csv.reader(io.StringIO(text, newline=""))) for text in file_contents
    ]
    file_contents += ['\ufeff"a\nb",c\n1,"never closed\n' + '2,""\n' * 300]
    expected += [[["a\nb", "c"], ["1", '"never closed'], *[["2", ""]] * 300]]
    for file_index, text in enumerate(file_contents):
        (tmp_path / str(file_index)).write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": "257"})
    assert (
        spark.read.text(str(tmp_path / "0"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 8
    )
    actual = values(read_ragged_csv(spark, str(tmp_path)), "file line_no cells")
    assert [
        (int(file[-1]), line_no, [cell or "" for cell in cells])
        for file, line_no, cells in actual
    ] == [
        (file_index, line_no, cells or [""])
        for file_index, records in enumerate(expected)
        for line_no, cells in enumerate(records, 1)
    ]
