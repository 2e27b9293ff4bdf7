"""Validate incoming files, classifying every line as a heading, accepted, or rejected with a reason."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.execution import materialize
from ballast.functions.cells import calendar_date, text
from ballast.functions.expressions import derive_columns, first_match, literal, recode
from ballast.operators.joins import lookup
from ballast.operators.ranking import min_by_key
from ballast.operators.totals import summarize
from ballast.sources.csv_files import split_cells
from ballast.sources.csv_records import read_records
from ballast.sources.sheets import NORMALIZED_HEADERS, cell

IS_ACCEPTED = "verdict = 'ACCEPTED'"
IS_REJECTED = "verdict NOT IN ('ACCEPTED', 'HEADING')"

FOOTNOTE_MARK = "Note:"
# Sentinel value that spreadsheets export for an empty date cell.
EMPTY_DATE = "DATE '1900-01-01'"

# Spark's parser keeps the raw text of records with too few or too many cells. The null marker never occurs in a cell.
_CSV_PARSE_OPTIONS = {
    "escape": '"',
    "nullValue": "\0",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_uneven",
}


@dataclass(frozen=True)
class FeedLayout:
    """A feed's header position and the validation rules for its data lines.

    Cells are referenced by 1-based position or by header name. Each entry in ``required`` is a group of cells, at
    least one of which must be non-empty. Each cell in ``dates`` must contain a valid date.
    """

    header_line: int = 1
    required: tuple[tuple[int | str, ...], ...] = ((1,),)
    dates: tuple[int | str, ...] = ()

    def verdict(self) -> str:
        """Build the SQL expression for a line's validation status from its ``cells`` and the header ``titles``."""
        missing_key_checks = (
            f"coalesce({', '.join(map(_cell_text_expr, group))}) IS NULL"
            for group in self.required
        )
        invalid_date_checks = (
            f"coalesce({calendar_date(_cell_text_expr(column))}, {EMPTY_DATE}) = {EMPTY_DATE}"
            for column in self.dates
        )
        validation_rules = (
            ("titles IS NULL", "NO_HEADER"),
            (f"line_no <= {self.header_line}", "HEADING"),
            (_has_extra_cells("size(titles)"), "EXTRA_CELLS"),
            (f"startswith({_cell_text_expr(1)}, {literal(FOOTNOTE_MARK)})", "FOOTNOTE"),
            (_any_of(missing_key_checks), "NO_KEY"),
            (_any_of(invalid_date_checks), "BAD_DATE"),
        )
        return first_match(validation_rules, otherwise="'ACCEPTED'")


def _cell_text_expr(at: int | str) -> str:
    if isinstance(at, str):
        at = f"int(array_position(titles, {literal(re.sub('[^a-z]', '', at.lower()))}))"
    return text(cell(at))


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _has_extra_cells(num_columns: str) -> str:
    return f"trim(array_join(slice(cells, {num_columns} + 1, size(cells)), '')) <> ''"


def validate_lines(
    sheet_rows: DataFrame,
    layouts: Mapping[str, FeedLayout],
    default: FeedLayout = FeedLayout(),
) -> DataFrame:
    """Validate each spreadsheet line against its feed's layout, setting ``verdict`` to the first matching status:

    - ``NO_HEADER``: the file has no header line. If it has duplicates, the one with the lowest ``row_id`` is used.
    - ``HEADING``: the header, or a line above it.
    - ``EXTRA_CELLS``: there are values beyond the last header column, so the columns are probably misaligned.
    - ``FOOTNOTE``, ``NO_KEY``, ``BAD_DATE``: a footnote, an empty required cell, or a missing or invalid date.
    - ``ACCEPTED``.
    """
    header_line = recode(
        "feed",
        {feed: layout.header_line for feed, layout in layouts.items()},
        str(default.header_line),
    )
    headers = min_by_key(
        sheet_rows.where(f"line_no = {header_line}"),
        ["file_id", "feed"],
        "row_id",
        titles=NORMALIZED_HEADERS,
    )
    verdict_expr = default.verdict()
    for feed, layout in layouts.items():
        verdict_expr = f"IF(feed = {literal(feed)}, {layout.verdict()}, {verdict_expr})"
    return derive_columns(
        lookup(sheet_rows, headers, ["file_id", "feed"]), verdict=verdict_expr
    ).drop("titles")


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Sequence[str] = (),
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read and validate CSV files of any size, each with a header row.

    Returns ``file``, ``file_line``, ``cells``, ``verdict`` and the ``schema`` columns for every record. Columns are
    matched by position and trimmed. Empty cells, ``null_values`` and cells missing from short records become null.
    The verdict is ``EXTRA_CELLS``, ``NO_KEY`` if a ``required`` cell is null, ``BAD_VALUE`` if a cell cannot be cast to
    its column's type, or ``ACCEPTED`` otherwise. Empty lines count towards line numbers but are not returned.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    string_schema = ", ".join(f"{name} string" for name in [*column_types, "_uneven"])
    records = materialize(read_records(spark, path).where("text <> ''"), "records")
    data_records = lookup(
        records, summarize(records, ["file"], header="min(line_no)"), "file"
    ).where("line_no > header")
    options_sql = ", ".join(
        f"{literal(name)}, {literal(value)}"
        for name, value in _CSV_PARSE_OPTIONS.items()
    )
    parse_expr = (
        f"inline(array(from_csv(text, {literal(string_schema)}, map({options_sql}))))"
    )
    cleaned = derive_columns(
        data_records.selectExpr("file", "line_no AS file_line", parse_expr),
        cells=f"IF(_uneven IS NULL, array({', '.join(column_types)}), {split_cells('_uneven')})",
        **{name: text(name, null_values) for name in column_types},
    )
    cast_exprs = {
        name: f"try_cast({name} AS {dtype})" for name, dtype in column_types.items()
    }
    validation_rules = (
        (_has_extra_cells(str(len(column_types))), "EXTRA_CELLS"),
        (_any_of(f"{name} IS NULL" for name in required), "NO_KEY"),
        (
            _any_of(
                f"{name} IS NOT NULL AND {expr} IS NULL"
                for name, expr in cast_exprs.items()
            ),
            "BAD_VALUE",
        ),
    )
    validated = derive_columns(
        cleaned,
        verdict=first_match(validation_rules, otherwise="'ACCEPTED'"),
        **cast_exprs,
    )
    return materialize(
        validated.select("file", "file_line", "cells", "verdict", *column_types), "feed"
    )


def count_lines_by_file(validated: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Count each file's total ``lines``, broken down into ``headings``, ``accepted`` and ``rejected``."""
    return summarize(
        validated,
        file_keys,
        lines="count(*)",
        headings="count_if(verdict = 'HEADING')",
        accepted=f"count_if({IS_ACCEPTED})",
        rejected=f"count_if({IS_REJECTED})",
    )
