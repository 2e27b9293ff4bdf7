"""Global row numbering, and offset/limit pagination without a full sort.

Spark's built-in ``offset`` sends every row before the range through a single task. Here, two pivots that bracket the
range are chosen from a sample, a count gives their exact ranks, and only the rows between them are kept (Floyd and
Rivest, "Expected time bounds for selection", 1975). Each iteration keeps the range plus about 1/30 of the rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    expr,
    lit,
    struct,
    when,
)

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns

# Target number of sort keys sampled per pruning iteration; at most twice as many are collected.
SAMPLE_ROWS = 16_384
# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the bits above.
_ROW_INDEX_BITS = 33
_SORT_KEY_PATTERN = re.compile(r"(?is)(?P<value>.+?)(\s+asc|(?P<falling>\s+desc))?")


def number_rows(df: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Materialize ``df`` and assign consecutive row numbers in partition order, without shuffling the rows."""
    materialized = materialize(
        derive_columns(df, **{name: "monotonically_increasing_id()"}), "numbered"
    )
    partition_id = f"int(shiftright({name}, {_ROW_INDEX_BITS}))"
    sizes = dict(materialized.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=first
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return derive_columns(
        materialized, **{name: f"{offset_expr} + ({name} & {2**_ROW_INDEX_BITS - 1})"}
    )


class _SortOrder:
    """Parsed sort keys such as ``"rw DESC"``, each evaluated once into a temporary column."""

    def __init__(self, by: Sequence[str]) -> None:
        keys = {
            f"_sort_{index}": _SORT_KEY_PATTERN.fullmatch(key.strip())
            for index, key in enumerate(by)
        }
        self.values = {name: key["value"] for name, key in keys.items()}
        self.descending = {name for name, key in keys.items() if key["falling"]}
        self.columns = [
            (desc_nulls_last if name in self.descending else asc_nulls_first)(name)
            for name in keys
        ]

    def sides(self, rows: DataFrame, mark: Row) -> tuple[Column, Column]:
        """Return comparable sort key structs for a row and the pivot ``mark``; descending keys swap operands."""
        pairs = {
            name: (col(name), lit(mark[name]).cast(rows.schema[name].dataType))
            for name in self.values
        }
        row_key, pivot_key = (
            struct(
                *(
                    pair[is_pivot != (name in self.descending)].alias(name)
                    for name, pair in pairs.items()
                )
            )
            for is_pivot in (False, True)
        )
        return row_key, pivot_key


def sort_rows(
    df: DataFrame,
    by: Sequence[str],
    offset: int = 0,
    limit: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``limit`` sorted rows (default: all) after skipping ``offset``, each with its global ``position``.

    Each of ``by`` is a scalar SQL expression, optionally followed by ``ASC`` or ``DESC``. Null sorts lowest and NaN
    highest. End with a unique key, otherwise the order of ties is non-deterministic. ``df`` is scanned several
    times, so it should be materialized. ``sample_rows`` affects performance only, not the result.
    """
    if not by or offset < 0 or (limit or 0) < 0:
        raise ValueError("Give at least one sort key, and no negative offset or limit")
    order = _SortOrder(by)
    rows = derive_columns(df, **order.values)
    skipped = 0
    position_filter = "true"
    if offset or limit is not None:
        size = rows.count()
        page = range(size)[offset:][:limit]
        rows, skipped = (
            _prune_to_range(rows, order, size, page, sample_rows)
            if page
            else (rows.limit(0), 0)
        )
        position_filter = f"position > {page.start} AND position <= {page.stop}"
    sorted_df = (
        rows.repartitionByRange(*order.columns)
        .sortWithinPartitions(*order.columns)
        .drop(*order.values)
    )
    return number_rows(sorted_df, "position", skipped + 1).where(position_filter)


def _prune_to_range(
    rows: DataFrame, order: _SortOrder, size: int, page: range, sample_rows: int
) -> tuple[DataFrame, int]:
    """Return a small contiguous superset of the rows in ``page``, and the number of rows that precede it."""
    skipped = 0
    while size > 2 * len(page) + sample_rows:
        sample_df = rows.select(*order.values).sample(sample_rows / size, seed=size)
        sample = sample_df.orderBy(*order.columns).take(2 * sample_rows)
        # A row's rank in a sample of size n has a standard deviation of at most sqrt(n) / 2.
        margin = 2 * math.sqrt(len(sample)) + 1
        scale = len(sample) / size
        low = int((page.start - skipped) * scale - margin)
        high = int((page.stop - skipped) * scale + margin)
        bucket = lit(1)
        if high < len(sample):
            row_key, pivot_key = order.sides(rows, sample[high])
            bucket = when(row_key > pivot_key, 2).otherwise(bucket)
        if low > 0:
            row_key, pivot_key = order.sides(rows, sample[low])
            bucket = when(row_key < pivot_key, 0).otherwise(bucket)

        counts = dict(
            rows.select(bucket.alias("part")).groupBy("part").count().collect()
        )
        bounds = list(
            accumulate((counts.get(index, 0) for index in range(3)), initial=skipped)
        )
        overlapping = [
            index
            for index in range(3)
            if bounds[index] < page.stop and bounds[index + 1] > page.start
        ]
        remaining = bounds[overlapping[-1] + 1] - bounds[overlapping[0]]
        if remaining == size:
            break
        rows = materialize(rows.where(bucket.isin(overlapping)), "narrowed")
        skipped = bounds[overlapping[0]]
        size = remaining
    return rows, skipped


def sort_for_write(df: DataFrame) -> DataFrame:
    """Range-partition and sort ``df`` so that its output files, read in name order, are sorted by ``position``."""
    return df.repartitionByRange("position").sortWithinPartitions("position")
