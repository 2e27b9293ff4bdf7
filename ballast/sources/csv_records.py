"""Split CSV files into numbered records, processing large files in parallel.

A line break ends a record only outside quotes, and a task that starts mid-file does not know its initial quote state.
Each block is therefore first scanned for both possible states. A one-row summary per block then resolves the block's
actual start state and the number of records that precede it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, holds, literal
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# A cell may start with a quoted section, which can contain commas, line breaks and doubled quotes.
_UNCLOSED_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
QUOTED_PATTERN = f'{_UNCLOSED_QUOTE_PATTERN}"'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A\uFEFF?+(?:(?:{QUOTED_PATTERN}|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTE_PATTERN}\z'
)
_LINE_BREAK_PATTERN = r"(?:\r\n|\r|\n)"

_BLOCK_WINDOW = "PARTITION BY file, block ORDER BY place"
_FILE_WINDOW = "PARTITION BY file ORDER BY block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, 1-based ``line_no`` and ``text`` of every record under ``path``, including empty ones.

    Records end at CR, LF or CRLF. Unclosed quotes and quotes in the middle of a cell are treated as literal text.
    """
    lines = _read_text_lines(spark, path)
    with_state = _propagate_quote_state(
        lookup(
            lines, _compute_block_start_states(lines), ["file", "block"], how="inner"
        ),
        _BLOCK_WINDOW,
    )
    numbered = derive_columns(
        derive_columns(
            with_state, is_open="IF(starts_inside, from_inside, from_outside)"
        ),
        line_no=f"records_before + count_if(NOT is_open) OVER ({_BLOCK_WINDOW} {_PRECEDING_ROWS_FRAME}) + 1",
        is_part=f"is_open OR coalesce(lag(is_open) OVER ({_BLOCK_WINDOW}), starts_inside)",
    )
    parts_expr = "sort_array(collect_list(struct(block, place, text))).text"
    multiline_records = summarize(
        numbered.where("is_part"),
        ["file", "line_no"],
        text=f"array_join({parts_expr}, '')",
    )
    records = (
        numbered.where("NOT is_part")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return derive_columns(
        records,
        text=f"regexp_replace(text, {literal(rf'\A\uFEFF|{_LINE_BREAK_PATTERN}\z')}, '')",
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read physical lines, keeping their line terminators.

    ``from_outside`` and ``from_inside`` indicate whether a line ends inside quotes, given each start state.
    """
    raw_lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        f"explode(regexp_extract_all(value || chr(10), {literal(rf'[^\r\n]*+{_LINE_BREAK_PATTERN}')}, 0)) AS text",
    )
    flagged_lines = derive_columns(
        raw_lines,
        place="monotonically_increasing_id()",
        may_close="""contains(replace(text, '""', ''), '"')""",
        from_outside=f"text RLIKE {literal(_ENDS_IN_QUOTES_PATTERN)}",
        from_inside=f"""('"' || text) RLIKE {literal(_ENDS_IN_QUOTES_PATTERN)}""",
    )
    lines = materialize(flagged_lines, "text-lines")
    last_quotes = summarize(
        lines.where("may_close"), ["file"], last_quote="max(struct(block, place))"
    )
    has_later_quote = holds("struct(block, place) < last_quote")
    return derive_columns(
        lookup(lines, last_quotes, "file"),
        from_outside=f"from_outside AND {has_later_quote}",
        from_inside=f"from_inside AND {has_later_quote}",
    )


def _propagate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Accumulate ``from_outside`` and ``from_inside`` from the start of the window through each row.

    A transition preserves, toggles or overwrites the state, so only the last overwrite and later toggles matter.
    """
    with_flips = derive_columns(
        transitions, flips=f"count_if(from_outside AND NOT from_inside) OVER ({window})"
    )
    last_overwrite_expr = f"last(IF(from_outside = from_inside, int(from_outside) - flips, NULL), true) OVER ({window})"
    return derive_columns(
        derive_columns(with_flips, setting=last_overwrite_expr),
        from_outside="(coalesce(setting, 0) + flips) % 2 = 1",
        from_inside="(coalesce(setting, 1) + flips) % 2 = 1",
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``starts_inside``) and completed-record offset (``records_before``)."""
    blocks = summarize(
        _propagate_quote_state(lines, _BLOCK_WINDOW),
        ["file", "block"],
        ends_if_outside="count_if(NOT from_outside)",
        ends_if_inside="count_if(NOT from_inside)",
        from_outside="max_by(from_outside, place)",
        from_inside="max_by(from_inside, place)",
    )
    start_states = derive_columns(
        _propagate_quote_state(blocks, _FILE_WINDOW),
        starts_inside=f"lag(from_outside, 1, false) OVER ({_FILE_WINDOW})",
    )
    offset_expr = f"sum(IF(starts_inside, ends_if_inside, ends_if_outside)) OVER ({_FILE_WINDOW} {_PRECEDING_ROWS_FRAME})"
    return start_states.selectExpr(
        "file",
        "block",
        "starts_inside",
        f"coalesce({offset_expr}, 0) AS records_before",
    )
