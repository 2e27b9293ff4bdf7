from dataclasses import replace
from datetime import date

import pytest

from ballast import cli, specifications
from ballast.batch import Batch
from ballast.plans.catalogue import JOBS, Job
from ballast.plans.month_end import run_month, resolve_dependencies
from ballast.sources.csv_files import read_csv
from ballast.sources.store import exported
from ballast.stress import jobs as stress
from ballast.stress.programmes import ST
from tests.support import assert_same_rows, run_sql

REPORTING_DATE = date(2014, 6, 30)


@pytest.fixture
def batch(spark, tmp_path):
    return Batch.open(spark, "unused", str(tmp_path), REPORTING_DATE)


@pytest.fixture
def broken():
    """Return the set of tables whose writes should fail. Tests add to it to inject failures."""
    return set()


@pytest.fixture
def jobs(broken):
    def make_job(*output_tables, dependencies=()):
        def run(batch):
            for table in output_tables:
                if table in broken:
                    raise OSError(table)
                batch.write(table, batch.spark.range(0, 1, 1, 1))

        return Job(run, output_tables, dependencies)

    return {
        "fact": make_job("fact/a"),
        "mart": make_job("mart/a", "mart/b", dependencies=("fact",)),
        "other": make_job("mart/c"),
    }


def test_resolve_dependencies_returns_topological_order():
    order = resolve_dependencies(["rp_stress_mart", "npl_ratios"])
    assert order == [
        "input_snapshot",
        "exposure_fact",
        "tagged_fact",
        "rp_stress_mart",
        "loan_fact",
        "npl_ratios",
    ]


def test_restart_reruns_only_incomplete_job(batch, jobs, broken):
    broken.add("mart/b")
    with pytest.raises(OSError):
        run_month(batch, jobs, jobs)
    broken.clear()
    assert run_month(batch, jobs, jobs) == ["mart"]
    assert run_month(batch, jobs, jobs) == []


def test_failed_rebuild_invalidates_stale_mart(batch, jobs, broken):
    run_month(batch, jobs, jobs)
    broken.add("mart/a")
    with pytest.raises(OSError):
        run_month(replace(batch, replace=True), jobs, jobs)
    broken.clear()
    assert run_month(batch, jobs, jobs) == ["mart"]


@pytest.fixture(scope="module")
def closed_month(spark, tiny_data, tmp_path_factory):
    """Run all jobs through the CLI and return a batch backed by the populated store."""
    store_path = str(tmp_path_factory.mktemp("store"))
    cli.main(
        [
            "run",
            "--all",
            "--inputs",
            tiny_data,
            "--store",
            store_path,
            "--month",
            "2014-06",
        ]
    )
    return Batch.open(spark, tiny_data, store_path, REPORTING_DATE)


def test_all_jobs_write_declared_outputs(closed_month):
    assert run_month(closed_month, JOBS) == []


@pytest.mark.parametrize(
    "job",
    [
        "on_balance_report",
        "npl_ratios",
        "reverse_stress_mart",
        "spread_risk_by_sector",
        "debt_securities_extract",
    ],
)
def test_job_output_from_stored_facts_matches_sql_specification(
    closed_month, tiny_data, job
):
    expected = run_sql(tiny_data, specifications.render_sql(job))
    assert_same_rows(
        closed_month.store.read(JOBS[job].outputs[0], REPORTING_DATE)
        .select(*expected.column_names)
        .toArrow(),
        expected,
    )


def test_stress_mart_includes_loan_attributes_and_reports_exceptions(closed_month):
    tables = stress.ProgrammeTables.of(ST)
    mart_df = closed_month.store.read(tables.mart, REPORTING_DATE)
    assert not mart_df.where("loan_class IS NOT NULL AND dsr IS NOT NULL").isEmpty()
    exceptions_df = closed_month.store.read(tables.unstressed, REPORTING_DATE)
    assert 4 * exceptions_df.count() == mart_df.where("asset_class IS NULL").count()
    assert closed_month.store.read(tables.missing_parameters, REPORTING_DATE).isEmpty()


def test_tagged_fact_round_trips_through_csv_export(spark, closed_month):
    stored_df = closed_month.store.read(stress.TAGGED_FACT, REPORTING_DATE)
    export_df = read_csv(
        spark,
        closed_month.store.path(exported(stress.TAGGED_FACT), REPORTING_DATE),
        stored_df.schema,
    )
    assert_same_rows(export_df.toArrow(), stored_df.toArrow())


@pytest.mark.parametrize(
    ("flag", "side_mart"),
    [("unsecured", stress.UNSECURED_MART), ("taxi", stress.TAXI_MART)],
)
def test_sub_portfolio_marts_reconcile_with_stress_mart(closed_month, flag, side_mart):
    columns = "source row_id slot scenario amount rwa days_past_due allowance unit_group exclusion loan_deleted".split()
    expected = (
        closed_month.store.read(stress.ProgrammeTables.of(ST).mart, REPORTING_DATE)
        .where(flag)
        .select(*columns)
        .toArrow()
    )
    assert expected.num_rows
    assert_same_rows(
        closed_month.store.read(side_mart, REPORTING_DATE).select(*columns).toArrow(),
        expected,
    )
