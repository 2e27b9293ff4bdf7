"""Operators for pivoting, unpivoting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, literal, to_named_columns


def route(df: DataFrame, label_col: str, conditions: Mapping[Any, str]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in ``label_col``."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return df.selectExpr("*", f"explode(array({labels})) AS {label_col}").where(
        f"{label_col} IS NOT NULL"
    )


def unpivot_groups(
    df: DataFrame, id_cols: Sequence[str], groups: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot to one row per input row and group. All groups must define the same columns in the same order."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in group.items())
        for group in groups
    )
    return df.selectExpr(
        *id_cols,
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))",
    )


def collect_sequence(
    df: DataFrame, key: str, step: str, measures: Mapping[str, str]
) -> DataFrame:
    """Collect each key's observed ``steps`` and one array per measure, where element ``n`` holds step ``n``.

    Steps are 1-based and must be unique within a key. Missing steps are null.
    """
    fields = ", ".join(f"'{name}', {measure}" for name, measure in measures.items())
    by_step = df.groupBy(key).agg(
        *to_named_columns(
            by_step=f"map_from_entries(collect_list(({step}, named_struct({fields}))))"
        )
    )
    dense = by_step.selectExpr(
        key,
        "map_keys(by_step) AS steps",
        "transform(sequence(1, array_max(map_keys(by_step))), n -> by_step[n]) AS dense",
    )
    return dense.selectExpr(
        key, "steps", *(f"dense.{name} AS {name}" for name in measures)
    )


def pivot_sequence(
    sequences: DataFrame,
    id_cols: Sequence[str],
    measures: Iterable[str],
    steps: Sequence[int],
) -> DataFrame:
    """Pivot collected sequences into a ``<measure>_<n>`` column for each ``n`` in ``steps``."""
    return sequences.selectExpr(
        *id_cols,
        *(f"get({name}, {n - 1}) AS {name}_{n}" for name in measures for n in steps),
    )


def union_tagged(sources: Mapping[Any, DataFrame | None], tag_col: str) -> DataFrame:
    """Union sources by column name, recording each row's source in ``tag_col``. ``None`` sources are skipped."""
    tagged_dfs = [
        derive_columns(df, **{tag_col: literal(name)})
        for name, df in sources.items()
        if df is not None
    ]
    if not tagged_dfs:
        raise ValueError("At least one feed must be present")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
