"""Count the keys in texts (words, shingles, byte sequences) and sum per-key values for each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballast.llm.arrays import to_list_array, lengths_to_offsets
from ballast.llm.tables import map_blocks, derive_schema, materialize_with_row_ids
from ballast.operators.totals import summarize

# Keys repeat within a block, so larger blocks shuffle fewer partial counts.
COUNT_BLOCK_SIZE = 2**21
# A key is frequent if it accounts for at least 1/N of all occurrences, so there are at most N frequent keys.
MAX_FREQUENT_KEYS = 2**21


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], pa.Array], key_type: str
) -> DataFrame:
    """Count the ``occurrences`` of each ``key`` from ``extract_keys``, pre-aggregating per block before the shuffle."""

    def count_block(block: pa.RecordBatch) -> Iterator[dict]:
        keys, occurrences = pc.value_counts(extract_keys(block["text"])).flatten()
        yield {"key": keys, "occurrences": occurrences}

    partial_counts = map_blocks(
        texts.select("text"),
        count_block,
        f"key {key_type}, occurrences long",
        block_size=COUNT_BLOCK_SIZE,
    )
    return summarize(partial_counts, ["key"], occurrences="sum(occurrences)")


def filter_frequent_keys(counts: DataFrame, total: int, max_keys: int) -> DataFrame:
    """Filter ``counts`` to the keys that account for at least ``1 / max_keys`` of the ``total`` occurrences."""
    return counts.where(f"occurrences >= {-(-total // max_keys)}")


def sum_per_text(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    frequent_keys: DataFrame,
    join_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each text's ``doc_id``, ``n_keys`` and the sum of each ``frequent_keys`` value column over its keys.

    ``extract_keys`` returns a block's keys and the key count per text, which must be at least one. ``frequent_keys``
    is a bounded lookup table that is broadcast, so hot keys never enter a shuffle and cause skew. All other keys go
    through ``join_values``, which adds the same value columns to rows with a ``key`` by joining the full table.
    """
    value_columns = [name for name in frequent_keys.columns if name != "key"]
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        frequent_keys.toArrow().combine_chunks()
    )

    def sum_frequent_values(block: pa.RecordBatch) -> Iterator[dict]:
        keys, lengths = extract_keys(block["text"])
        offsets = lengths_to_offsets(lengths)
        lookup_indices = (
            pc.index_in(keys, broadcast_table.value["key"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        sums = {
            name: np.add.reduceat(
                np.append(broadcast_table.value[name].to_numpy(), 0)[lookup_indices],
                offsets[:-1],
            )
            for name in value_columns
        }
        rare_keys = to_list_array(
            keys.take(rare_indices), np.diff(np.searchsorted(rare_indices, offsets))
        )
        yield {"doc_id": block["doc_id"], "n_keys": lengths, **sums, "rare": rare_keys}

    types = dict(frequent_keys.dtypes)
    fields = ", ".join(
        [
            "n_keys long",
            *(f"{name} {types[name]}" for name in value_columns),
            f"rare array<{types['key']}>",
        ]
    )
    frequent_sums = map_blocks(
        texts,
        sum_frequent_values,
        derive_schema(texts, "doc_id", fields),
        block_size=COUNT_BLOCK_SIZE,
    )
    partial_sums = materialize_with_row_ids(frequent_sums, "row", "partial-sums")
    rare_values = join_values(partial_sums.selectExpr("row", "explode(rare) AS key"))
    rare_sums = summarize(
        rare_values,
        ["row"],
        **{f"rare_{name}": f"sum({name})" for name in value_columns},
    )
    total_exprs = (
        f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_columns
    )
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "n_keys", *total_exprs
    )
