"""Exact distinct counts that can be stored and merged.

Values are dictionary-encoded as dense codes, and each group stores one bit per code, in buckets of 32,768 codes.
Rollups union the bitmaps bucket by bucket, so even the grand total is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import subtotals, summarize


def to_bitmaps(encoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``code`` values into one ``bitmap`` per combination of ``keys`` and ``bucket``."""
    bucketed = derive_columns(encoded, bucket="bitmap_bucket_number(code)")
    return summarize(
        bucketed,
        [*keys, "bucket"],
        bitmap="bitmap_construct_agg(bitmap_bit_position(code))",
    )


def count_members(
    bitmaps: DataFrame,
    keys: Sequence[str],
    grains: Mapping[str, Sequence[str]],
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Count distinct ``members`` per group at each ``grain`` within ``keys``, in the output format of ``subtotals``.

    ``newcomers`` counts members absent from the same group in ``earlier``, whose bitmaps must use the same dictionary.
    """

    def cardinality(condition: str) -> str:
        return f"bitmap_count(bitmap_or_agg(IF({condition}, bitmap, NULL)))"

    combined = union_tagged({True: bitmaps, False: earlier}, "_now")
    bucket_counts = subtotals(
        combined,
        [*keys, "bucket"],
        grains,
        [],
        members=cardinality("_now"),
        newcomers=f"{cardinality('true')} - {cardinality('NOT _now')}",
    )
    group_keys = [
        name
        for name in bucket_counts.columns
        if name not in ("bucket", "members", "newcomers")
    ]
    return summarize(bucket_counts, group_keys, ["members", "newcomers"]).where(
        "members > 0"
    )
