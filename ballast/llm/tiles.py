"""Partition the pairwise comparisons within arbitrarily large groups into tiles that each fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize


def into_tiles(
    members: DataFrame, keys: Sequence[str], capacity: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Replicate each ``node`` to every ``tile`` that needs it, flagged as ``on_left``, ``on_right`` or both.

    ``members`` has the grouping ``keys``, a ``node``, its ``load`` and a ``guest`` flag. Within a group, hosts
    (non-guests) are compared with each other and with guests; guest-guest pairs are skipped. Hosts and guests are
    hash-partitioned separately into slices with a load of about ``capacity``. A tile is a pair of slices, so each
    comparison falls in exactly one tile. The ``tile`` struct includes ``keys``; ``carry`` columns are passed through.
    """
    slice_counts_df = summarize(
        members,
        keys,
        host_slices=f"least(count_if(NOT guest), ceil(sum(IF(guest, 0, load)) / {capacity}))",
        guest_slices=f"least(count_if(guest), ceil(sum(IF(guest, load, 0)) / {capacity}))",
        has_pairs="count(*) > 1 AND NOT bool_and(guest)",
    )
    sliced_df = derive_columns(
        lookup(members, slice_counts_df.where("has_pairs"), keys, how="inner"),
        own="IF(guest, host_slices, 0) + pmod(xxhash64(node), IF(guest, guest_slices, host_slices))",
    )
    paired_df = sliced_df.selectExpr(
        "*",
        "explode(sequence(0, host_slices + IF(guest, 0, guest_slices) - 1)) AS other",
    )
    return paired_df.selectExpr(
        f"struct({', '.join(keys)}, least(own, other) AS low, greatest(own, other) AS high) AS tile",
        "node",
        *carry,
        "own <= other AS on_left",
        "own >= other AS on_right",
    )
