"""Ranking, deduplication and cumulative operators that avoid sending a whole group to one task.

A plain window sorts each group in a single task. The cumulative operators here split each group into ordered
chunks, process the chunks in parallel, and propagate state between them with one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, to_named_columns
from ballast.operators.joins import lookup

# Small enough for chunks to spread evenly over tasks, large enough to leave few summary rows.
CHUNK_ROWS = 4_096


def min_by_key(
    df: DataFrame, keys: Sequence[str], order: str, /, **values: str
) -> DataFrame:
    """Return the ``values`` of the row with the lowest ``order`` for each key, including null values.

    ``order`` must be unique within a key; use ``struct(...)`` for multiple columns, in which case nulls sort first.
    """
    return df.groupBy(*keys).agg(
        *to_named_columns(
            **{name: f"min_by({value}, {order})" for name, value in values.items()}
        )
    )


def max_by_key(
    df: DataFrame, keys: Sequence[str], order: str, /, **values: str
) -> DataFrame:
    """Return the ``values`` of the row with the highest ``order`` for each key. See ``min_by_key``."""
    return df.groupBy(*keys).agg(
        *to_named_columns(
            **{name: f"max_by({value}, {order})" for name, value in values.items()}
        )
    )


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the SQL ``order``. Null is treated as a regular key value.

    Spark plans this as a group limit on both sides of the shuffle, so each map task sends one row per key.
    """
    ranked = derive_columns(
        df,
        _place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})",
    )
    return ranked.where("_place = 1").drop("_place")


def hash_prefixed_keys(keys: Sequence[str]) -> list[str]:
    """Prepend a hash to ``keys``. Grouping is unchanged, but sorting is faster when IDs share a common prefix."""
    return [f"xxhash64({', '.join(keys)})", *keys]


def position_chunk(position: str, chunk_rows: int = CHUNK_ROWS) -> str:
    """Return a SQL expression that derives a chunk ID from a sequential row number."""
    return f"{position} DIV {chunk_rows}"


def with_range_chunks(
    df: DataFrame, *order: Column | str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add a ``chunk`` ID that ascends with ``order``, for data with no natural chunk key. ``order`` must be unique.

    Range boundaries are sampled, so the result is materialized to keep them stable across later reads.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        derive_columns(
            sorted_df, chunk=position_chunk("monotonically_increasing_id()", chunk_rows)
        ),
        "ranges",
    )


def _window_spec(keys: Sequence[str], order_and_frame: str = "") -> str:
    return f"({'PARTITION BY ' + ', '.join(keys) if keys else ''} {order_and_frame})"


def _preceding_chunks_window(keys: Sequence[str]) -> str:
    return _window_spec(
        keys, "ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def _running_chunk_window(keys: Sequence[str], order: str) -> str:
    return _window_spec([*keys, "_chunk"], f"ORDER BY {order} ROWS UNBOUNDED PRECEDING")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk_expr: str,
    weights: Mapping[str, str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each weight.

    ``chunk_expr`` must be non-decreasing in ``order``. Weights must not be null.
    """
    chunked = derive_columns(df, _chunk=chunk_expr)
    chunk_key = [*keys, "_chunk"]
    chunk_sums = chunked.groupBy(*chunk_key).agg(
        *to_named_columns(**{f"_{name}": f"sum({w})" for name, w in weights.items()})
    )
    offsets = derive_columns(
        chunk_sums,
        **{
            f"total_{name}": f"sum(_{name}) OVER {_window_spec(keys)}"
            for name in weights
        },
        **{
            f"_{name}": f"coalesce(sum(_{name}) OVER {_preceding_chunks_window(keys)}, 0)"
            for name in weights
        },
    )
    joined = lookup(chunked, offsets, chunk_key, null_safe=chunk_key, how="inner")
    window = _running_chunk_window(keys, order)
    running_exprs = {
        f"running_{name}": f"_{name} + sum({w}) OVER {window}"
        for name, w in weights.items()
    }
    return derive_columns(joined, **running_exprs).drop(
        "_chunk", *(f"_{name}" for name in weights)
    )


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: str, chunk_expr: str
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    ranked = running_totals(df, keys, order, chunk_expr, {"rows": "1"})
    return ranked.withColumnsRenamed(
        {"running_rows": "position", "total_rows": "group_size"}
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return all rows with duplicate keys, adding the count ``copies`` and rank ``copy_no`` by the unique ``position``.

    Counting key hashes first filters out unique rows cheaply; only the remaining rows are ranked, on their full key.
    """
    hashed = derive_columns(df, _hash=f"xxhash64({', '.join(keys)})")
    candidates = lookup(
        hashed,
        hashed.groupBy("_hash").count().where("count > 1"),
        "_hash",
        how="left_semi",
    )
    ranked = rank_in_group(
        with_range_chunks(candidates, "_hash", position),
        ["_hash", *keys],
        position,
        "chunk",
    )
    duplicates = ranked.where("group_size > 1").drop("_hash", "chunk")
    return duplicates.withColumnsRenamed(
        {"group_size": "copies", "position": "copy_no"}
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: str,
    chunk_expr: str,
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value in the same group."""
    chunked = derive_columns(df, _chunk=chunk_expr)
    chunk_key = [*keys, "_chunk"]
    carry_cols = {name: f"_carried_{name}" for name in columns}
    last_values = {
        carry_col: f"max_by({name}, IF({name} IS NULL, NULL, struct({order})))"
        for name, carry_col in carry_cols.items()
    }
    preceding_values = derive_columns(
        chunked.groupBy(*chunk_key).agg(*to_named_columns(**last_values)),
        **{
            carry_col: f"last({carry_col}, true) OVER {_preceding_chunks_window(keys)}"
            for carry_col in carry_cols.values()
        },
    )
    window = _running_chunk_window(keys, order)
    fill_exprs = {
        name: f"coalesce(last({name}, true) OVER {window}, {carry_col})"
        for name, carry_col in carry_cols.items()
    }
    joined = lookup(chunked, preceding_values, chunk_key, null_safe=chunk_key)
    return derive_columns(joined, **fill_exprs).drop("_chunk", *carry_cols.values())
