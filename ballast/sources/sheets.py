"""Parse raw spreadsheet rows (arrays of string cells) into typed columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ballast.functions.cells import coerce_columns
from ballast.functions.expressions import literal, is_in, recode
from ballast.operators.joins import lookup
from ballast.operators.ranking import min_by_key

# Header cells, lowercased and stripped of everything but letters.
NORMALIZED_HEADERS = (
    "transform(cells, title -> regexp_replace(lower(title), '[^a-z]', ''))"
)


def cell(position: int | str) -> str:
    """Return SQL for the cell at a 1-based position; it yields null if the row is too short or the position is 0."""
    return f"get(cells, {position} - 1)"


def parse_fixed_layout(
    sheet_rows: DataFrame,
    feed: str,
    column_types: Mapping[str, str],
    null_values: Iterable[str] = (),
) -> DataFrame:
    """Parse a feed's rows, skipping the one-line header and mapping cells to ``column_types`` by position."""
    data_rows = sheet_rows.where(f"feed = {literal(feed)} AND line_no > 1")
    cell_exprs = [
        f"{cell(position)} AS {name}" for position, name in enumerate(column_types, 1)
    ]
    return coerce_columns(
        data_rows.selectExpr("row_id", *cell_exprs), column_types, null_values
    )


def select_data_lines(
    sheet_rows: DataFrame, header_lines: Mapping[str, int], /, **header_exprs: str
) -> DataFrame:
    """Return the rows below each file's header, adding ``header_exprs`` evaluated once on the header's ``cells``.

    ``header_lines`` maps each feed to its header line number. A file without that line produces no rows.
    """
    feed_rows = sheet_rows.where(is_in("feed", header_lines))
    header_line_expr = recode("feed", header_lines)
    header_rows = feed_rows.where(
        f"{is_in('line_no', set(header_lines.values()))} AND line_no = {header_line_expr}"
    )
    headers = min_by_key(header_rows, ["file_id", "feed"], "row_id", **header_exprs)
    return lookup(
        feed_rows.where(f"line_no > {header_line_expr}"),
        headers,
        ["file_id", "feed"],
        how="inner",
    )


def promote_header(
    sheet_rows: DataFrame,
    header_lines: Mapping[str, int],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Parse rows into typed columns by header name, allowing column order and formatting to vary between files.

    Header cells are matched to ``column_types`` on letters only, ignoring case.
    The leftmost match is used, and a column with no matching header is null.
    """
    normalized_names = ", ".join(
        literal(re.sub("[^a-z]", "", name.lower())) for name in column_types
    )
    positions_expr = f"transform(array({normalized_names}), name -> int(array_position({NORMALIZED_HEADERS}, name)))"
    data_rows = select_data_lines(sheet_rows, header_lines, positions=positions_expr)
    cell_exprs = [
        f"{cell(f'positions[{index}]')} AS {name}"
        for index, name in enumerate(column_types)
    ]
    return coerce_columns(
        data_rows.selectExpr("row_id", "feed", *cell_exprs), column_types
    )
