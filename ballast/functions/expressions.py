"""Build Spark SQL expressions from code lists and rule tables.

Business rules are kept as SQL strings so that risk analysts can read them and they can be loaded from a table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input row."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Select the columns in a whitespace-separated list, in the given order."""
    return df.selectExpr(*columns.split())


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: Any) -> str:
    """Format a Python value as a SQL literal. Floats are typed as doubles and strings are escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value).lower()
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def literal_struct_array(records: Sequence[Mapping[str, Any]], schema: str) -> str:
    """A constant array of structs, with ``fields`` as in ``"code string, weight double"``."""
    return f"from_json({literal(json.dumps(records))}, 'array<struct<{schema}>>', map('mode', 'FAILFAST'))"


def literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small constant DataFrame that can be read without a Python worker."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline({literal_struct_array(records, schema)})"
    )


def is_in(value: str, codes: Iterable[Any]) -> str:
    """Test whether ``value`` is in ``codes``. Evaluates to null for a null value and to false for an empty list."""
    in_list = ", ".join(literal(code) for code in codes)
    return f"({value} IN ({in_list}))" if in_list else "false"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Test whether ``text`` contains any of ``substrings``."""
    return (
        "("
        + (
            " OR ".join(
                f"contains({text}, {literal(substring)})" for substring in substrings
            )
            or "false"
        )
        + ")"
    )


def holds(condition: str) -> str:
    """Coalesce a null condition to false."""
    return f"coalesce({condition}, false)"


def first_match(rules: Iterable[tuple[str, Any]], otherwise: str = "NULL") -> str:
    """Select the label of the first matching ``(condition, label)``, defaulting to the expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def last_match(rules: Sequence[tuple[str, Any]], otherwise: str = "NULL") -> str:
    """Select the label of the last matching ``(condition, label)``, defaulting to the expression ``otherwise``."""
    return first_match(reversed(rules), otherwise)


def map_values(
    value: str, codes_by_label: Mapping[Any, Iterable[Any]], otherwise: str = "NULL"
) -> str:
    """Map codes to labels, many-to-one. Pass ``value`` as ``otherwise`` to preserve unmapped codes."""
    return first_match(
        ((is_in(value, codes), label) for label, codes in codes_by_label.items()),
        otherwise,
    )


def recode(value: str, mapping: Mapping[Any, Any], otherwise: str = "NULL") -> str:
    """Map old codes to new codes, one-to-one."""
    return first_match(
        ((f"{value} = {literal(old)}", new) for old, new in mapping.items()), otherwise
    )


def bucket_ranges(
    value: str, bounds: Sequence[float], labels: Sequence[Any], *, inclusive: bool
) -> str:
    """Bucket ``value`` by ascending upper ``bounds``; the last label is the overflow bucket.

    If ``inclusive`` is true, a value equal to a bound falls in the lower bucket. Nulls are preserved.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("Give one label more than there are bounds")
    operator = "<=" if inclusive else "<"
    predicates = [f"{value} {operator} {literal(bound)}" for bound in bounds] + [
        f"{value} IS NOT NULL"
    ]
    return first_match(zip(predicates, labels))


def sum_non_null(*terms: str) -> str:
    """Sum the non-null terms. The result is null only if all terms are null."""
    total = " + ".join(f"coalesce({term}, 0)" for term in terms)
    return f"IF(coalesce({', '.join(terms)}) IS NULL, NULL, {total})"


def is_blank(text: str) -> str:
    """Test whether ``text`` is null, empty or only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def truncate(value: str) -> str:
    """Truncate a double of any magnitude toward zero."""
    return f"(({value}) - ({value}) % 1)"
