from dataclasses import replace
from datetime import date, datetime

import pytest

from ballast import cli
from ballast.batch import Batch
from ballast.exposures.jobs import DUPLICATE_SLICES
from ballast.functions.months import previous_month_end
from ballast.loans.jobs import DSR_CORRECTIONS, LOAN_FACT
from ballast.scorecard import jobs as scorecard
from ballast.scorecard.history import HistoryRange
from ballast.scorecard.sample import SampleDesign
from ballast.sources.store import Store
from ballast.streaming.control_totals import read_current_totals
from tests.support import run_sql, table, values


def test_month_defaults_to_previous_month_end():
    args = ["run", "--inputs", "in", "--store", "out"]
    assert cli.build_parser().parse_args(args).month == previous_month_end(date.today())
    assert cli.build_parser().parse_args([*args, "--month", "2012-02"]).month == date(
        2012, 2, 29
    )


@pytest.mark.parametrize("wrong", [["--month", "June"], ["no_such_job"]])
def test_rejects_invalid_arguments_before_spark_starts(wrong):
    with pytest.raises(SystemExit):
        cli.main(["run", "--inputs", "in", "--store", "out", *wrong])


@pytest.mark.parametrize("listing", ["jobs", "queries"])
def test_lists_jobs_and_queries(listing, capsys):
    cli.main([listing])
    assert "stress_test_mart" in capsys.readouterr().out


def test_query_filters_by_month_and_writes_full_result(spark, tiny_data, tmp_path):
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "query",
            "attach_attributes",
            "--inputs",
            tiny_data,
            "--month",
            "2014-05",
            "--out",
            output_path,
        ]
    )
    expected = run_sql(
        tiny_data, "SELECT row_id FROM exposures WHERE month(as_of) = 5 ORDER BY 1"
    )
    assert (
        values(spark.read.parquet(output_path), "row_id")
        == expected["row_id"].to_pylist()
    )


def test_import_dsr_invalidates_loan_fact_and_preserves_existing_corrections(
    spark, tiny_data, tmp_path
):
    retail_account_sql = "SELECT max(account_no) AS account_no FROM loans WHERE book = 'RETAIL' AND source_app = 'LOAN'"
    (account,) = run_sql(tiny_data, retail_account_sql)["account_no"].to_pylist()
    (tmp_path / "dsr.csv").write_text(
        f"Account,Application,Entered,DSR\n{account},,2014-06-01,12.25\n"
    )
    common_args = [
        "--inputs",
        tiny_data,
        "--store",
        str(tmp_path),
        "--month",
        "2014-06",
    ]
    store = Store(spark, str(tmp_path))
    june = date(2014, 6, 30)
    cli.main(["run", "loan_fact", *common_args])
    original_dsr = dict(values(store.read(LOAN_FACT, june), "account_id dsr"))
    cli.main(["import-dsr", str(tmp_path / "dsr.csv"), *common_args])
    cli.main(["run", "loan_fact", *common_args])
    assert store.read(DSR_CORRECTIONS, june).count() == 1
    assert dict(
        values(store.read(LOAN_FACT, june), "account_id dsr")
    ) == original_dsr | {account: 12.25}


def test_duplicate_slices_rerun_outputs_only_requested_month(
    spark, data_root, tmp_path
):
    common_args = [
        "--inputs",
        str(data_root / "sf0.01"),
        "--store",
        str(tmp_path),
        "--month",
        "2014-05",
    ]
    cli.main(["rerun", "duplicate_slices", *common_args])
    may = date(2014, 5, 31)
    assert set(
        values(Store(spark, str(tmp_path)).read(DUPLICATE_SLICES, may), "report_month")
    ) == {may}


def test_scorecard_sample_respects_options(spark, tiny_data, tmp_path):
    common_args = [
        "--inputs",
        tiny_data,
        "--store",
        str(tmp_path),
        "--month",
        "2010-12",
    ]
    cli.main(
        [
            "scorecard",
            "predictors",
            "sample",
            *common_args,
            "--received-after",
            "2007-01-01",
        ]
    )
    store = Store(spark, str(tmp_path))
    end_month = date(2010, 12, 31)
    assert min(
        values(store.read(scorecard.LABELLED_SAMPLE, end_month), "received")
    ) > date(2007, 1, 1)
    assert (
        max(values(store.read(scorecard.SAMPLE_PANEL, end_month), "report_month"))
        == end_month
    )
    assert values(store.read(scorecard.BAD_RATE, end_month), "forms") == [
        store.read(scorecard.ACCEPTED_SAMPLE, end_month).count()
    ]
    predictor_columns = values(
        store.read(scorecard.PREDICTOR_NAMES, end_month), "numbered"
    )
    assert store.read(scorecard.PREDICTOR_TABLE, end_month).columns == [
        "form_id",
        *predictor_columns,
    ]

    batch = Batch.open(spark, tiny_data, str(tmp_path), end_month)
    stored_design = SampleDesign(
        received_after=date(2007, 1, 1), history=HistoryRange(last=end_month)
    )
    assert all(
        scorecard.LABELLED_SAMPLE in path
        for path in scorecard.labelled_sample(batch, stored_design).inputFiles()
    )
    assert set(
        values(
            scorecard.labelled_sample(batch, replace(stored_design, product="TL")),
            "product",
        )
    ) == {"TL"}


def test_stream_processes_backlog_in_bounded_micro_batches(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "live")
    slices_df = table(
        spark,
        "exposures",
        *[{"entity": "E", "loaded_at": datetime(2014, 7, 1), "amount": 2.0}] * 2,
    )
    slices_df.repartitionByRange(2, "row_id").write.parquet(landing_dir)
    cli.main(
        [
            "stream",
            "control_totals",
            "--landing",
            landing_dir,
            "--folder",
            output_dir,
            "--max-bytes",
            "1",
        ]
    )
    assert values(
        read_current_totals(spark, output_dir),
        "report_month row_count late_rows amount",
    ) == [(None, 2, 0, 4)]
    assert len(list((tmp_path / "live" / "totals").iterdir())) == 2
