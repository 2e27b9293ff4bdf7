"""Read and write CSV files with headers in a spreadsheet-compatible dialect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, literal
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize
from ballast.sources.csv_records import QUOTED_PATTERN, read_records

_CELL_PATTERN = rf"(?:{QUOTED_PATTERN})?+[^,\r\n]*+"

# Escape quotes by doubling them and preserve whitespace, so that any name survives a round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sort_report_within_partitions(report: DataFrame) -> DataFrame:
    """Sort each partition by the dimension (non-double) columns, which precede the measures, without a shuffle."""
    return report.sortWithinPartitions(
        *(name for name, dtype in report.dtypes if dtype != "double")
    )


def export_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write a new directory of CSV files, each with a header row."""
    df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
        path, compression=compression
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files with headers by column position. Short rows are padded with nulls; extra cells are ignored."""
    # Use a null marker that never occurs, so unquoted empty cells are null and quoted ones remain empty strings.
    return (
        spark.read.schema(schema)
        .options(**(CSV_OPTIONS | options), multiLine="true", nullValue="\0")
        .csv(path)
    )


def split_cells(line: str) -> str:
    """Build a SQL expression that splits a CSV line into cells. Empty cells are null unless quoted."""
    quoted_pattern = literal('^"((?:[^"]++|"")*+)"')
    unquote_expr = f"""replace(regexp_extract(cell, {quoted_pattern}), '""', '"') || regexp_replace(cell, {quoted_pattern}, '')"""
    return f"""transform(
        regexp_extract_all({line} || ',', {literal(f"({_CELL_PATTERN}),")}),
        cell -> IF(startswith(cell, '"'), {unquote_expr}, nullif(cell, ''))
    )"""


def read_ragged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, ``line_no`` and ``cells`` of every line under ``path``, including empty lines."""
    lines = read_records(spark, path).selectExpr(
        "file", "int(line_no) AS line_no", f"{split_cells('text')} AS cells"
    )
    return materialize(lines, "sheets")


def read_sheet_lines(
    spark: SparkSession, path: str, feed: str | None = None
) -> DataFrame:
    """Read spreadsheet CSV exports, including title and header rows, into the ``sheet_rows`` schema.

    ``feed`` defaults to the name of each file's parent directory. ``row_id`` is consecutive across files in path
    order. Every line keeps all of its cells, and empty lines are counted because headers are located by line number.
    Spark's CSV reader supports neither.
    """
    lines = read_ragged_csv(spark, path)
    file_offsets = derive_columns(
        summarize(lines, ["file"], length="count(*)"),
        file_id="bigint(row_number() OVER (ORDER BY file))",
        lines_before="sum(length) OVER (ORDER BY file) - length",
    )
    return lookup(lines, file_offsets, "file").selectExpr(
        "lines_before + line_no AS row_id",
        "file_id",
        f"coalesce({literal(feed)}, split_part(file, '/', -2)) AS feed",
        "line_no",
        "cells",
    )
