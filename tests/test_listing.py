import csv
import random
from datetime import date
from pathlib import Path

import pytest

from ballast import cli
from ballast.exposures import jobs
from ballast.functions.expressions import derive_columns
from ballast.operators import listing
from ballast.operators.listing import sort_rows
from ballast.sources.store import Store, exported
from tests.support import create_dataframe, values

ORDER = ["code", "weight DESC", "name asc", "id DESC"]
SIZE = 20_000


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """Return a DataFrame with many tied and null sort keys, and the expected id order computed in Python."""
    rng = random.Random(4)
    choices = (
        [None, "IV", "IV", "IX", "Ia"],
        [None, 0.0, -0.0, 20.0, -5.0],
        [None, "", " a", "B", "a", "é", "￿", "🙂"],
    )
    rows = [(*map(rng.choice, choices), n) for n in range(SIZE)]
    path = str(tmp_path_factory.mktemp("book") / "rows")
    create_dataframe(
        spark, "code string, weight double, name string, id long", rows
    ).repartition(3).write.parquet(path)
    for col_index, descending in ((3, True), (2, False), (1, True), (0, False)):
        rows.sort(
            key=lambda row: (row[col_index] is not None, row[col_index]),
            reverse=descending,
        )
    return spark.read.parquet(path), [row[3] for row in rows]


@pytest.mark.parametrize(
    ("offset", "limit"),
    [(0, None), (0, 5), (SIZE - 7, None), (SIZE + 1, 3), (9, 0), (9, 15_000)],
)
def test_pagination_matches_full_sort(book, configure, offset, limit):
    df, sorted_ids = book
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    page_df = sort_rows(df, ORDER, offset, limit, sample_rows=2_000)
    assert page_df.columns == [*df.columns, "position"]
    assert (
        values(page_df, "position id")
        == list(enumerate(sorted_ids, 1))[offset:][:limit]
    )


def test_large_offset_sorts_only_rows_near_requested_page(book, monkeypatch):
    (input_df, sorted_ids), row_counts, number_rows = book, [], listing.number_rows
    monkeypatch.setattr(
        listing,
        "number_rows",
        lambda df, *args: row_counts.append(df.count()) or number_rows(df, *args),
    )
    page_df = sort_rows(input_df, ORDER, offset=13_000, limit=25, sample_rows=600)
    assert (
        values(page_df, "position id") == list(enumerate(sorted_ids, 1))[13_000:13_025]
    )
    assert row_counts[0] <= 650


def test_pagination_is_correct_with_skewed_sample(book, monkeypatch):
    input_df, sorted_ids = book
    monkeypatch.setattr(
        type(input_df), "sample", lambda df, *_, **__: df.where("_sort_0 IS NULL")
    )
    assert (
        values(
            sort_rows(input_df, ORDER, 13_000, 5, sample_rows=600), "id", by="position"
        )
        == sorted_ids[13_000:13_005]
    )


def test_pagination_is_correct_with_tied_sort_keys(book):
    df, _ = book
    sorted_codes = sorted(values(df, "code"), key=lambda code: code or "")
    assert (
        values(sort_rows(df, ["code"], 9_000, 3, sample_rows=600), "code")
        == sorted_codes[9_000:9_003]
    )


def test_export_writes_page_in_order_and_overwrites_previous_export(
    spark, tmp_path, configure
):
    store = Store(spark, str(tmp_path))
    month_end = date(2014, 6, 30)
    columns = {
        "source": "'SYSTEM'",
        "slot": "0",
        "consolidated": "row_id < 900",
        "rwa": "row_id % 10",
    }
    store.write(
        jobs.EXPOSURE_FACT,
        month_end,
        derive_columns(spark.range(1_000).toDF("row_id"), **columns),
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    command = [
        "listing",
        "--inputs",
        "unused",
        "--store",
        str(tmp_path),
        "--month",
        "2014-06",
        "--columns",
        "rwa",
    ]
    cli.main([*command, "--by", "rwa"])
    cli.main([*command, "--by", "rwa DESC", "--offset", "100", "--limit", "500"])
    part_files = sorted(
        Path(store.path(exported(jobs.LISTING), month_end)).glob("*.csv")
    )
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    expected = list(enumerate(sorted(range(900), key=lambda n: -(n % 10)), 1))[100:600]
    assert (
        len(part_files) > 1
        and [(int(row["position"]), int(row["row_id"])) for row in rows] == expected
    )
