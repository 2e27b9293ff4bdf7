"""Jobs that ingest the month's spreadsheets and manually maintained tables, and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ballast.batch import Batch, raw_table
from ballast.execution import run_concurrently, materialize
from ballast.exposures.feeds import (
    BRANCH_HEADER_LINES,
    DERIVATIVE_BLOCKS,
    DERIVATIVE_FIRST_LINE,
    LEDGER_HEADER_LINE,
)
from ballast.sources import schemas
from ballast.sources.intake import (
    IS_ACCEPTED,
    IS_REJECTED,
    FeedLayout,
    validate_lines,
    count_lines_by_file,
    read_feed,
)

# Feeds not listed here default to a header on the first line and a key in the first cell.
FEED_LAYOUTS = {
    **{
        feed: FeedLayout(line, required=(("currency",), ("code",)))
        for feed, line in BRANCH_HEADER_LINES.items()
    },
    # Require the item and its code.
    "LEDGER": FeedLayout(LEDGER_HEADER_LINE, required=((1,), (3,))),
    # Require a counterparty in at least one block.
    "DERIVATIVE": FeedLayout(
        DERIVATIVE_FIRST_LINE - 1,
        (tuple(start + 1 for start in DERIVATIVE_BLOCKS.values()),),
    ),
    # Require the account and validate the entry date of its correction.
    "DSR": FeedLayout(dates=(3,)),
}


def get_intake_table_names(table_name: str = "sheet_rows") -> tuple[str, str, str]:
    """Return the output table names for an input table's per-file counts, accepted lines and rejected lines."""
    return (
        f"report/{table_name}_intake",
        f"raw/accepted_{table_name}",
        f"exception/rejected_{table_name}",
    )


def _write_intake_tables(
    batch: Batch,
    table_name: str,
    validated: DataFrame,
    file_keys: Sequence[str],
    folders: Sequence[str] = (),
) -> None:
    counts_table, accepted_table, rejected_table = get_intake_table_names(table_name)
    run_concurrently(
        batch.spark,
        lambda: batch.publish(counts_table, count_lines_by_file(validated, file_keys)),
        lambda: batch.write(
            accepted_table, validated.where(IS_ACCEPTED).drop("verdict"), folders
        ),
        lambda: batch.write(rejected_table, validated.where(IS_REJECTED)),
    )


def take_in_sheets(batch: Batch, lines: DataFrame | None = None) -> DataFrame:
    """Validate spreadsheet ``lines`` (by default, the batch's ``sheet_rows``) and return them with a ``verdict``.

    Writes the accepted lines partitioned by feed, the rejected lines with all their cells, and the counts per file.
    """
    validated = materialize(
        validate_lines(batch["sheet_rows"] if lines is None else lines, FEED_LAYOUTS),
        "verdicts",
    )
    _write_intake_tables(
        batch, "sheet_rows", validated, ["feed", "file_id"], folders=["feed"]
    )
    return validated


def ingest_table(batch: Batch, table_name: str, path: str) -> DataFrame:
    """Validate and ingest an input table's CSV files, as ``take_in_sheets`` does for spreadsheets.

    Files must have a header, and the first column is required. Other jobs fail on the first invalid line of such a
    file; this one reports them all.
    """
    validated = read_feed(
        batch.spark,
        path,
        schemas.TABLES[table_name],
        required=schemas.TABLES[table_name].split()[:1],
    )
    _write_intake_tables(batch, table_name, validated, ["file"])
    return validated


def adopt(batch: Batch, table_name: str, validated: DataFrame) -> None:
    """Write the non-rejected lines of ``validated`` as the month's snapshot of the input table ``table_name``.

    Derivative sheets are not filtered, since any of their lines may hold the label of the section below it.
    """
    is_exempt = "feed = 'DERIVATIVE'" if table_name == "sheet_rows" else "false"
    columns = StructType.fromDDL(schemas.TABLES[table_name]).names
    batch.write(
        raw_table(table_name),
        validated.where(f"NOT ({IS_REJECTED}) OR {is_exempt}").select(*columns),
    )
