"""Parse manually entered text into typed values. Unparseable cells become null instead of failing the job.

Each parser takes a SQL string expression that has already been cleaned by ``text``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, map_values, is_in

_UNSIGNED_PATTERN = r"[0-9]+(\.[0-9]+)?"

# Epoch for spreadsheet serial dates.
_SERIAL_EPOCH = "DATE '1899-12-30'"


def _full_match(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A(?:{pattern})\z'"


def text(cell: str, null_values: Iterable[str] = ()) -> str:
    """Trim surrounding spaces, returning null if the result is empty or in ``null_values``."""
    return f"IF({is_in(f'trim({cell})', ('', *null_values))}, NULL, trim({cell}))"


def number(cell: str) -> str:
    """Parse a number in accounting format: ``1,200.50``, ``-75`` or ``(75.00)``."""
    is_valid = _full_match(
        f"replace({cell}, ',', '')", rf"-?{_UNSIGNED_PATTERN}|\({_UNSIGNED_PATTERN}\)"
    )
    return f"IF({is_valid}, try_cast(translate({cell}, '(),', '-') AS DOUBLE), NULL)"


def parse_unsigned_number(cell: str) -> str:
    """Parse an unsigned number with an optional fractional part."""
    return (
        f"IF({_full_match(cell, _UNSIGNED_PATTERN)}, try_cast({cell} AS DOUBLE), NULL)"
    )


def whole_number(cell: str, max_digits: int = 4) -> str:
    """Parse an unsigned integer of up to ``max_digits`` digits."""
    return f"IF({_full_match(cell, f'[0-9]{{1,{max_digits}}}')}, try_cast({cell} AS INT), NULL)"


def calendar_date(cell: str) -> str:
    """Parse a valid ``yyyy-mm-dd`` date or a spreadsheet serial date of up to five digits."""
    return f"""CASE
        WHEN {_full_match(cell, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')} THEN try_cast({cell} AS DATE)
        ELSE date_add({_SERIAL_EPOCH}, {whole_number(cell, 5)})
    END"""


def yes_no(cell: str) -> str:
    """Parse ``Y`` or ``1`` as true and ``N`` or ``0`` as false."""
    return map_values(cell, {True: ("Y", "1"), False: ("N", "0")})


CELL_PARSERS: Mapping[str, Callable[[str], str]] = {
    "text": str,
    "number": number,
    "integer": whole_number,
    "date": calendar_date,
    "flag": yes_no,
}


def coerce_columns(
    df: DataFrame, column_types: Mapping[str, str], null_values: Iterable[str] = ()
) -> DataFrame:
    """Clean and parse string columns, moving them to the end. ``column_types`` maps each to a ``CELL_PARSERS`` key."""
    null_values = tuple(null_values)
    fields = ", ".join(f"'{name}', {text(name, null_values)}" for name in column_types)
    # A generator evaluates the cleanup once; a plain projection would repeat it at every downstream reference.
    cleaned_df = df.selectExpr(
        f"* EXCEPT ({', '.join(column_types)})",
        f"inline(array(named_struct({fields})))",
    )
    return derive_columns(
        cleaned_df,
        **{name: CELL_PARSERS[dtype](name) for name, dtype in column_types.items()},
    )
