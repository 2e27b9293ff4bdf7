from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ballast.sources import schemas
from ballast.streaming import account_status, control_totals, first_default
from ballast.streaming.landing import (
    run_available_now,
    split_into_deliveries,
    read_landing_stream,
)
from ballast.streaming.versions import MIN_DELTAS, VersionedTable
from tests.support import table, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands records, restarts the stream from its checkpoint and processes all available data."""

    def ingest_records(track, table_name, *records):
        landing_dir = str(tmp_path / "landing")
        if records:
            table(spark, table_name, *records).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
        run_available_now(
            track(
                read_landing_stream(spark, landing_dir, schemas.TABLES[table_name]),
                str(tmp_path),
            )
        )

    return ingest_records


def record(month, **fields):
    return {
        "application_id": "A",
        "account_no": "1",
        "month_end": date(2010, month, 31),
    } | fields


def test_running_totals_preserve_cent_precision_across_restarts(
    spark, tmp_path, deliver
):
    for amounts in ([9e15, 0.01], [-9e15, 0.02]):
        exposures = (
            {"as_of": datetime(2014, 6, 30), "amount": amount} for amount in amounts
        )
        deliver(control_totals.track_control_totals, "exposures", *exposures)
    assert values(
        control_totals.read_current_totals(spark, str(tmp_path)), "row_count amount rwa"
    ) == [(4, 0.03, None)]


def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, tmp_path, deliver, monkeypatch
):
    on_time_record = {
        "entity": "E",
        "as_of": datetime(2014, 6, 30),
        "loaded_at": datetime(2014, 7, 2, 23),
        "amount": 1.0,
    }
    track = control_totals.track_control_totals
    original_publish = VersionedTable.publish

    def publish_then_crash(versioned_table, totals_df, batch_id):
        original_publish(versioned_table, totals_df, batch_id)
        raise OSError("lost before the checkpoint")

    deliver(track, "exposures", on_time_record)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "publish", publish_then_crash)
        deliver(
            track, "exposures", on_time_record | {"loaded_at": datetime(2014, 7, 3)}
        )
    deliver(track, "exposures")
    assert values(
        control_totals.read_current_totals(spark, str(tmp_path)),
        "row_count late_rows amount",
    ) == [(2, 1, 2)]


def test_late_record_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    track = account_status.track_account_status
    deliver(
        track,
        "performance",
        record(3, balance=3.0),
        record(1, account_no="2", balance=1.0),
    )
    deliver(
        track,
        "performance",
        record(1, balance=1.0),
        record(3, account_no="2"),
        record(1, account_no="3", balance=7.0),
    )
    accounts_df = account_status.read_current_accounts(spark, str(tmp_path))
    expected = [("1", 3), ("2", None), ("3", 7)]
    assert values(accounts_df, "account_no balance") == expected
    assert (
        values(
            account_status.newest_records(accounts_df.union(accounts_df)),
            "account_no balance",
        )
        == expected
    )


def test_late_records_update_milestones_and_only_changes_are_published(
    spark, tmp_path, deliver
):
    track = first_default.track_first_defaults
    output_dir = str(tmp_path)
    unchanged_record = record(5, application_id="B", block_code="O")
    deliver(
        track,
        "performance",
        record(5, days_delinquent=90),
        record(5, cycles_due=4),
        unchanged_record,
    )
    assert values(
        first_default.read_current_defaults(spark, output_dir), "second_late"
    ) == [None, None]
    deliver(
        track,
        "performance",
        record(3, cycles_due=4),
        record(1),
        unchanged_record,
        record(1, application_id="good"),
    )
    assert values(
        first_default.milestone_table(spark, output_dir).deltas.latest(),
        "application_id",
    ) == ["A"]
    assert list(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    ), "The state should be kept in RocksDB"
    may = date(2010, 5, 31)
    milestones = values(
        first_default.read_current_defaults(spark, output_dir),
        "application_id first_month first_bad second_late",
    )
    assert milestones == [("A", date(2010, 1, 31), may, may), ("B", may, may, None)]


@pytest.mark.parametrize(
    ("track", "open_table"),
    [
        (account_status.track_account_status, account_status.account_table),
        (first_default.track_first_defaults, first_default.milestone_table),
    ],
)
def test_small_batch_does_not_read_history_and_replay_is_idempotent(
    spark, tmp_path, deliver, monkeypatch, track, open_table
):
    def make_delinquent_record(month, key):
        return record(month, application_id=key, account_no=key, days_delinquent=90)

    def crash_after(step):
        def run_then_crash(*args):
            step(*args)
            raise OSError("lost before the checkpoint")

        return run_then_crash

    deliver(track, "performance", *(make_delinquent_record(3, key) for key in "ABC"))
    with monkeypatch.context() as read_patch:
        read_patch.delattr(VersionedTable, "read")
        for step, records in (
            (lambda *_: None, [make_delinquent_record(5, "A")]),
            (VersionedTable.publish, []),
        ):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "publish", crash_after(step))
                deliver(track, "performance", *records)
        deliver(track, "performance")
    output_table = open_table(spark, str(tmp_path))
    assert (output_table.deltas.numbers(), output_table.snapshots.numbers()) == (
        [0, 1],
        [],
    )
    assert values(output_table.deltas.latest(), "application_id") == ["A"]
    assert values(output_table.read(), "application_id") == ["A", "B", "C"]


def test_compacts_deltas_and_lists_superseded_paths(spark, tmp_path):
    account_table = account_status.account_table(spark, str(tmp_path))
    for batch_id in range(MIN_DELTAS + 1):
        update = record(1, account_no=str(batch_id % 2), record_id=batch_id)
        account_table.update(table(spark, "performance", update), batch_id)
    assert account_table.snapshots.numbers() == [MIN_DELTAS - 1]
    assert values(account_table.read(), "record_id") == [MIN_DELTAS - 1, MIN_DELTAS]
    assert account_table.superseded(keep=1) == [
        account_table.deltas.path(version) for version in range(MIN_DELTAS)
    ]
    assert account_table.superseded(keep=2) == []


def test_deliveries_contain_each_row_once_in_arrival_order(spark):
    df = table(
        spark,
        "performance",
        *({"loaded_at": datetime(2010, 1, 10 - n)} for n in range(9)),
        {}
    )
    assert [
        values(delivery_df, "record_id") for delivery_df in split_into_deliveries(df)
    ] == [[7, 8, 9], [4, 5, 6], [1, 2, 3, 10]]
