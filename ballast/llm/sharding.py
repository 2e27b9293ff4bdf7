"""Assign records to weighted shards by rendezvous hashing, using only Spark SQL.

Each shard gets a hash score for the record's key, and the record goes to the shard with the lowest score. A score
depends only on the key and that shard, so adding a shard or raising its weight only moves records into it, and removing
a shard only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    expr,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ballast.functions.expressions import literal_struct_array
from ballast.llm.tables import column, unique_column_name

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

# Total number of hash ranges used for row numbering across all shards, with a minimum of one per shard.
SLOT_RANGES = 2**14


def _shard_weights(shards: Shards) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )
    return {shard: weight for shard, weight in weights.items() if weight}


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for ``key``. Keys are distributed in proportion to shard weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated as a regular key.
    Ties go to the lower shard id.
    """
    shard_entries = [
        {"shard": shard, "weight": weight}
        for shard, weight in _shard_weights(shards).items()
    ]

    def score_shard(entry: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), key.cast("string"), entry["shard"]), 12
        )
        score = -log((hash_bits + 0.5) / 2**52) / entry["weight"]
        return struct(score, entry["shard"].alias("shard"))

    return array_min(
        transform(
            expr(literal_struct_array(shard_entries, "shard int, weight double")),
            score_shard,
        )
    )["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    shards: Shards,
    order_by: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, each row's shard and its consecutive 0-based position within it.

    Slots are ordered by a hash of the entire row, regardless of size, so each shard is in pseudorandom order. Duplicate
    rows get adjacent slots. Null and empty keys are treated as regular keys, and empty input yields no rows.

    To avoid skew, no task numbers an entire shard or all rows of a hot key. Rows are numbered within hash ranges and
    offset by the row count of all earlier ranges. Pass a unique column as ``order_by`` to hash only that column, so
    the counting pass reads less data.
    """
    order_column, range_column, offset_column = (
        unique_column_name(records, name) for name in ("_order", "_range", "_before")
    )
    ranges_per_shard = max(1, SLOT_RANGES // len(_shard_weights(shards)))
    data_columns = [
        column(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    hash_columns = [column(order_by)] if order_by else data_columns
    row_hash = xxhash64(*(value.cast("string") for value in hash_columns), lit(seed))
    sharded = records.withColumns(
        {
            "shard": rendezvous_shard(column(key), shards, seed),
            order_column: row_hash,
            range_column: shiftright(
                (shiftright(row_hash, 32) + 2**31) * ranges_per_shard, 32
            ),
        }
    )
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy(range_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_counts = sharded.groupBy("shard", range_column).count()
    offsets = range_counts.select(
        "shard",
        range_column,
        (F.sum("count").over(cumulative_window) - col("count")).alias(offset_column),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_column).orderBy(order_column)
    )
    numbered = sharded.join(
        broadcast(offsets), ["shard", range_column], "left"
    ).withColumn("slot", col(offset_column) + row_number - 1)
    return numbered.select(*data_columns, "shard", "slot")


def plan_shard_moves(
    records: DataFrame, key: str, old_shards: Shards, new_shards: Shards, seed: int = 0
) -> DataFrame:
    """Return rows that change shard between two layouts, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    layouts = {"from_shard": old_shards, "to_shard": new_shards}
    assigned = records.withColumns(
        {
            name: rendezvous_shard(column(key), shards, seed)
            for name, shards in layouts.items()
        }
    )
    return assigned.where("from_shard <> to_shard")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
