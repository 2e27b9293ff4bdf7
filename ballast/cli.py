"""Command-line interface, run with ``python -m ballast <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from ballast.batch import Batch
from ballast.exposures import intake, publication
from ballast.exposures.jobs import LISTING_COLUMNS, LISTING_ORDER, export_listing
from ballast.functions.months import month_end, previous_month_end
from ballast.loans.jobs import import_dsr_corrections
from ballast.plans.catalogue import JOBS, MONTH_END_JOBS
from ballast.plans.month_end import run_month, resolve_dependencies
from ballast.queries import all_queries
from ballast.scorecard import jobs as scorecard
from ballast.scorecard.sample import SampleDesign
from ballast.session import build_session
from ballast.sources import schemas
from ballast.sources.csv_files import read_sheet_lines
from ballast.streaming import account_status, control_totals, first_default
from ballast.streaming.landing import run_available_now, read_landing_stream

SCORECARD_STEPS = (
    "history",
    "panel",
    "defaults",
    "behaviour",
    "predictors",
    "sample",
    "fit",
    "rejects",
    "stability",
)

# Tables that can be ingested from CSV: spreadsheet rows and any table without nested columns.
CSV_TABLES = (
    "sheet_rows",
    *(name for name, schema in schemas.TABLES.items() if "<" not in schema),
)

STREAMS = {
    "control_totals": (
        control_totals.track_control_totals,
        control_totals.INPUT_SCHEMA,
    ),
    "account_status": (
        account_status.track_account_status,
        account_status.INPUT_SCHEMA,
    ),
    "first_default": (first_default.track_first_defaults, first_default.INPUT_SCHEMA),
}


def _parse_month(text: str) -> date:
    try:
        return month_end(date.fromisoformat(f"{text}-01"))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month such as 2014-06"
        ) from None


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _open_batch(args: argparse.Namespace) -> Batch:
    return replace(
        Batch.open(_get_session(args), args.inputs, args.store, args.month),
        buckets=args.buckets,
    )


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(
            f"{'*' if name in MONTH_END_JOBS else ' '} {name:36}{job.outputs[0]:46}{' '.join(job.needs)}"
        )


def _run_jobs(args: argparse.Namespace) -> None:
    run_month(
        replace(_open_batch(args), replace=args.replace),
        JOBS if args.all else args.jobs or MONTH_END_JOBS,
    )


def _rerun_jobs(args: argparse.Namespace) -> None:
    batch = _open_batch(args)
    for name in resolve_dependencies(args.jobs):
        if name in args.jobs:
            JOBS[name].run(batch)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.query]
    options = (
        {"month": args.month} if "month" in inspect.signature(query).parameters else {}
    )
    result_df = query(_get_session(args), args.inputs, **options)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows, truncate=40)


def _import_dsr(args: argparse.Namespace) -> None:
    import_dsr_corrections(_open_batch(args), args.csv)


def _intake(args: argparse.Namespace) -> None:
    batch = _open_batch(args)
    if args.table == "sheet_rows":
        validated_df = intake.take_in_sheets(
            batch, read_sheet_lines(batch.spark, args.csv)
        )
    else:
        validated_df = intake.ingest_table(batch, args.table, args.csv)
    if args.adopt:
        intake.adopt(batch, args.table, validated_df)
    counts_table, _, _ = intake.get_intake_table_names(args.table)
    batch.store.read(counts_table, batch.month).orderBy(
        "rejected", ascending=False
    ).show(truncate=False)


def _publish(args: argparse.Namespace) -> None:
    batch = _open_batch(args)
    totals_df = batch.spark.read.parquet(args.totals) if args.totals else None
    months = None if args.all_months else [batch.month]
    outcomes = publication.publish_months(
        batch.store, batch.inputs["exposures"], args.delivery, totals_df, months
    )
    rejected_months = [month for month, published in outcomes.items() if not published]
    for month in rejected_months:
        differences_df = publication.open_published_exposures(batch.store).refusals(
            month
        )
        differences_df.where(f"delivery = {args.delivery}").show(truncate=False)
    if rejected_months:
        raise SystemExit(
            f"Refused: {', '.join(f'{month:%Y-%m}' for month in rejected_months)}"
        )


def _export_listing(args: argparse.Namespace) -> None:
    export_listing(_open_batch(args), args.by, args.offset, args.limit, args.columns)


def _run_scorecard(args: argparse.Namespace) -> None:
    batch = _open_batch(args)
    history = replace(SampleDesign().history, last=batch.month)
    design = SampleDesign(
        args.product,
        args.received_after,
        args.received_before,
        args.performance_months,
        history,
    )
    steps = {
        "history": lambda: scorecard.load_history(batch, history),
        "panel": lambda: scorecard.build_wide_tables(
            batch, scorecard.build_panel(batch)
        ),
        "defaults": lambda: scorecard.build_default_history(batch),
        "behaviour": lambda: scorecard.build_modelling_table(batch),
        "predictors": lambda: scorecard.build_predictors(batch, design),
        "sample": lambda: scorecard.build_sample(batch, design),
        "fit": lambda: scorecard.fit_scorecard(batch, design, args.holdout_from),
        "rejects": lambda: scorecard.infer_rejects(batch, design),
        "stability": lambda: scorecard.report_stability(batch, design),
    }
    for step in args.steps:
        steps[step]()


def _run_stream(args: argparse.Namespace) -> None:
    build_writer, schema = STREAMS[args.stream]
    writer = build_writer(
        read_landing_stream(_get_session(args), args.landing, schema, args.max_bytes),
        args.folder,
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    month_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    month_options.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    month_options.add_argument(
        "--month",
        type=_parse_month,
        default=previous_month_end(date.today()),
        help="yyyy-mm; default: the last",
    )
    batch_options = argparse.ArgumentParser(add_help=False, parents=[month_options])
    batch_options.add_argument(
        "--store", required=True, help="folder that results are kept in"
    )
    batch_options.add_argument(
        "--buckets", type=int, help="store new facts in this many buckets by account"
    )

    parser = argparse.ArgumentParser(
        prog="ballast", description="Credit-risk marts and stress tests on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    commands.add_parser(
        "jobs", help="list the jobs; * marks those of the month end"
    ).set_defaults(handle=_list_jobs)

    run_parser = commands.add_parser(
        "run",
        parents=[batch_options],
        help="run jobs and those they need, skipping finished ones",
    )
    run_parser.add_argument(
        "jobs",
        nargs="*",
        choices=JOBS,
        metavar="job",
        help="default: the month-end jobs",
    )
    run_parser.add_argument("--all", action="store_true", help="run every job")
    run_parser.add_argument(
        "--replace",
        action="store_true",
        help="rebuild the month, raw snapshots included",
    )
    run_parser.set_defaults(handle=_run_jobs)

    rerun_parser = commands.add_parser(
        "rerun",
        parents=[batch_options],
        help="run just these jobs again, as after a change of rules",
    )
    rerun_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    rerun_parser.set_defaults(handle=_rerun_jobs)

    commands.add_parser("queries", help="list the ready-made queries").set_defaults(
        handle=_list_queries
    )

    query_parser = commands.add_parser(
        "query",
        parents=[month_options],
        help="answer one query from the inputs, without a store",
    )
    query_parser.add_argument("query", choices=all_queries(), metavar="query")
    query_parser.add_argument(
        "--out",
        help="a new folder for the whole result as Parquet; default: print some rows",
    )
    query_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to print"
    )
    query_parser.set_defaults(handle=_run_query)

    dsr_parser = commands.add_parser(
        "import-dsr",
        parents=[batch_options],
        help="add debt-service corrections from CSV files",
    )
    dsr_parser.add_argument("csv", help="a headed CSV file, or a folder of them")
    dsr_parser.set_defaults(handle=_import_dsr)

    intake_parser = commands.add_parser(
        "intake",
        parents=[batch_options],
        help="judge every line of CSV files; set bad ones aside",
    )
    intake_parser.add_argument(
        "csv",
        help="a folder with a subfolder of sheets per feed, or the headed files of --table",
    )
    intake_parser.add_argument(
        "--table", choices=CSV_TABLES, default="sheet_rows", metavar="table"
    )
    intake_parser.add_argument(
        "--adopt",
        action="store_true",
        help="have the month's jobs read the lines not rejected",
    )
    intake_parser.set_defaults(handle=_intake)

    publish_parser = commands.add_parser(
        "publish",
        parents=[batch_options],
        help="publish exposures that meet their control totals",
    )
    publish_parser.add_argument(
        "--delivery", type=int, required=True, help="the number of this delivery"
    )
    publish_parser.add_argument(
        "--totals",
        help="the sender's totals as Parquet; default: those of the stored month",
    )
    publish_parser.add_argument(
        "--all-months", action="store_true", help="offer every month, not only --month"
    )
    publish_parser.set_defaults(handle=_publish)

    listing_parser = commands.add_parser(
        "listing",
        parents=[batch_options],
        help="export the consolidated fact, sorted and numbered",
    )
    listing_parser.add_argument(
        "--columns",
        nargs="+",
        default=LISTING_COLUMNS,
        help="the fact's columns to list",
    )
    listing_parser.add_argument(
        "--by",
        nargs="+",
        default=LISTING_ORDER,
        help="sort keys among those, such as 'rw DESC'",
    )
    listing_parser.add_argument(
        "--offset", type=int, default=0, help="how many rows to skip"
    )
    listing_parser.add_argument(
        "--limit", type=int, help="how many rows to take; default: all"
    )
    listing_parser.set_defaults(handle=_export_listing)

    scorecard_parser = commands.add_parser(
        "scorecard",
        parents=[batch_options],
        help="develop a scorecard on history up to --month",
    )
    scorecard_parser.add_argument("steps", nargs="+", choices=SCORECARD_STEPS)
    scorecard_parser.add_argument("--product", default=SampleDesign.product)
    scorecard_parser.add_argument(
        "--received-after", type=date.fromisoformat, default=SampleDesign.received_after
    )
    scorecard_parser.add_argument(
        "--received-before",
        type=date.fromisoformat,
        default=SampleDesign.received_before,
    )
    scorecard_parser.add_argument(
        "--performance-months", type=int, default=SampleDesign.performance_months
    )
    scorecard_parser.add_argument(
        "--holdout-from", type=date.fromisoformat, default=scorecard.HOLDOUT_START_DATE
    )
    scorecard_parser.set_defaults(handle=_run_scorecard)

    stream_parser = commands.add_parser(
        "stream", parents=[session_options], help="follow a landing folder"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder that Parquet files arrive in"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder of the stream's checkpoint and results"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, as in '5 minutes'; default: catch up and stop",
    )
    stream_parser.add_argument("--max-bytes", type=int, help="largest micro-batch")
    stream_parser.set_defaults(handle=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ballast").setLevel(logging.INFO)
    args.handle(args)
