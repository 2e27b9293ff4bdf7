"""Aggregations, subtotals, frequency tables and crosstabs for reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from ballast.functions.expressions import (
    derive_columns,
    literal,
    to_named_columns,
    is_in,
)
from ballast.operators.reshape import route


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
    /,
    **aggregates: str,
) -> DataFrame:
    """Group by ``keys``, computing the named ``aggregates`` and summing each of ``measures`` under its own name."""
    return df.groupBy(*keys).agg(
        *to_named_columns(**aggregates, **{name: f"sum({name})" for name in measures})
    )


def conditional_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    cases: Mapping[str, str],
) -> DataFrame:
    """Sum each measure over the rows matching each case in a single pass, as ``<measure>_<case>`` columns."""
    sum_exprs = {
        f"{name}_{case}": f"sum(IF({condition}, {measure}, NULL))"
        for case, condition in cases.items()
        for name, measure in measures.items()
    }
    return summarize(df, keys, **sum_exprs)


def concat_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Concatenate each key's sorted non-null values of ``column`` with spaces, keeping duplicates.

    Duplicates are counted first, so each group collects one entry per distinct value regardless of its row count.
    """
    counts = summarize(
        df.where(f"{column} IS NOT NULL"), [*keys, column], times="int(count(*))"
    )
    sorted_runs = f"sort_array(collect_list(struct({column} AS code, {column} || repeat(' ' || {column}, times - 1) AS run)))"
    return summarize(counts, keys, **{column: f"array_join({sorted_runs}.run, ' ')"})


def subtotals(
    cells: DataFrame,
    keys: Sequence[str],
    grains: Mapping[Any, Sequence[str]],
    measures: Sequence[str],
    label: str = "grain",
    only: Mapping[Any, str] | None = None,
    **aggregates: str,
) -> DataFrame:
    """Aggregate like ``summarize`` at multiple grains (grouping sets) within ``keys``, identified by column ``label``.

    Grouping columns outside a row's grain are null. ``only`` maps a grain to a filter on its input rows.
    Each input row is replicated once per grain, so pass pre-aggregated data rather than the fact table.
    """
    expanded = route(
        cells, label, {grain: (only or {}).get(grain, "true") for grain in grains}
    )
    grouping_exprs = {
        name: f"IF({is_in(label, [grain for grain, grain_cols in grains.items() if name in grain_cols])}, {name}, NULL)"
        for name in chain.from_iterable(grains.values())
    }
    return summarize(
        derive_columns(expanded, **grouping_exprs),
        [*keys, label, *grouping_exprs],
        measures,
        **aggregates,
    )


def frequency(
    df: DataFrame, group_cols: Sequence[str], category_cols: Sequence[str]
) -> DataFrame:
    """Count ``rows`` for each combination of values in low-cardinality columns, including nulls.

    ``share`` is the fraction of all rows, and ``share_within`` the fraction of rows with the same ``group_cols``.
    """
    return derive_columns(
        summarize(df, [*group_cols, *category_cols], rows="count(*)"),
        share="rows / sum(rows) OVER ()",
        share_within=f"rows / sum(rows) OVER (PARTITION BY {', '.join(group_cols)})",
    )


def crosstab(
    cells: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Mapping[str, Any],
    measure: str,
) -> DataFrame:
    """Pivot on ``pivot_col``, summing ``measure`` into one column per entry in ``pivot_values``. Empty cells are 0."""
    sum_exprs = {
        name: f"sum(IF({pivot_col} <=> {literal(value)}, {measure}, 0))"
        for name, value in pivot_values.items()
    }
    return summarize(
        cells,
        keys,
        **{name: f"coalesce({total}, 0)" for name, total in sum_exprs.items()},
    )
