"""Joins from a large, possibly skewed table to lookup tables.

Lookup tables grow with the portfolio, so nothing here forces a broadcast: Spark broadcasts a side it has
measured to be small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ballast.execution import estimate_partition_count, split_codegen_stage
from ballast.functions.expressions import derive_columns, literal

Keys = str | Sequence[str] | Mapping[str, str]

# Row-number columns of the large tables. A matching column is used only if it is a bigint.
LOAD_POSITION_COLUMNS = ("row_id", "loan_id", "form_id")


def _key_pairs(on: Keys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _null_salted_hash(df: DataFrame, key: str) -> str:
    """Build SQL that hashes ``key``, salting null keys with the load position column if there is one."""
    salt_column = next(
        (name for name in LOAD_POSITION_COLUMNS if (name, "bigint") in df.dtypes), None
    )
    return (
        f"IF({key} IS NULL, xxhash64({salt_column}), xxhash64({key}))"
        if salt_column
        else f"xxhash64({key})"
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    *,
    null_safe: Collection[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df``; duplicate keys in ``lookup_df`` duplicate the row.

    ``on`` lists shared join keys, most selective first, or maps columns of ``df`` to those of
    ``lookup_df``. Null matches null only in the ``null_safe`` columns.

    The join condition starts with a hash of the first key. Spark splits a skewed partition only when both sides
    come directly from a shuffle, and a table just grouped by the unhashed key would not be shuffled again.
    The hash also gives the sort a selective prefix when IDs share their leading characters, and distributes
    rows with a null key, often the majority, across all tasks.
    """
    key_pairs = _key_pairs(on)
    first_key = next(iter(key_pairs))
    if (
        df.schema[first_key].dataType.simpleString()
        != lookup_df.schema[key_pairs[first_key]].dataType.simpleString()
    ):
        raise TypeError(
            f"{first_key} and {key_pairs[first_key]} must have the same type"
        )
    key_hash = (
        f"xxhash64({first_key})"
        if first_key in null_safe or how == "inner"
        else _null_salted_hash(df, first_key)
    )
    conditions = [f"{key_hash} = xxhash64(_key_{first_key})"]
    conditions += [
        f"{name} {'<=>' if name in null_safe else '='} _key_{name}"
        for name in key_pairs
    ]
    renamed = lookup_df.withColumnsRenamed(
        {right_key: f"_key_{left_key}" for left_key, right_key in key_pairs.items()}
    )
    return df.join(renamed, expr(" AND ".join(conditions)), how).drop(
        *(f"_key_{name}" for name in key_pairs)
    )


class LookupStrategy:
    """Join strategy for a series of lookups. In this default implementation, each lookup shuffles the rows."""

    def add(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        *,
        null_safe: Collection[str] = (),
        **derived_keys: str,
    ) -> DataFrame:
        """Apply ``lookup`` to a ``lookup_df`` with one row per key. ``derived_keys`` is SQL for computed join keys."""
        return lookup(
            derive_columns(df, **derived_keys), lookup_df, on, null_safe=null_safe
        ).drop(*derived_keys)

    def split(self, df: DataFrame) -> DataFrame:
        """Insert a codegen stage boundary between the preceding and subsequent lookups."""
        return split_codegen_stage(df)


DEFAULT_LOOKUP_STRATEGY = LookupStrategy()


@dataclass(frozen=True)
class NarrowLookupStrategy(LookupStrategy):
    """Join strategy that shuffles and sorts the rows once for all lookups, by their unique, non-null ``key``.

    Each lookup reads only that key and its own join columns from ``stored``, which must be cheap to scan and contain
    every row with those columns unchanged. Only the matches are joined back to the full rows.
    """

    stored: DataFrame
    key: Sequence[str]

    @cached_property
    def _partitions(self) -> int:
        return estimate_partition_count(self.stored)

    def add(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        *,
        null_safe: Collection[str] = (),
        **derived_keys: str,
    ) -> DataFrame:
        probes = derive_columns(self.stored, **derived_keys).select(
            *self.key, *_key_pairs(on)
        )
        joined = lookup(probes, lookup_df, on, null_safe=null_safe, how="inner")
        added_columns = joined.columns[len(probes.columns) :]
        # Group by the key so that Spark can eliminate the join when the caller reads none of its columns.
        grouped = joined.repartition(self._partitions, *self.key).groupBy(*self.key)
        matches = grouped.agg(*(F.max(name).alias(name) for name in added_columns))
        return df.join(matches.hint("merge"), list(self.key), "left").selectExpr(
            *df.columns, *added_columns
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged: sort-merge joins already compile separately, and a split would force a re-sort."""
        return df


def flag_listed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag: str,
    strategy: LookupStrategy = DEFAULT_LOOKUP_STRATEGY,
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``key`` occurs at least once in ``lookup_df``. Null keys never match."""
    flagged_keys = lookup_df.select(key).distinct().selectExpr(key, f"true AS {flag}")
    return derive_columns(
        strategy.add(df, flagged_keys, key), **{flag: f"{flag} IS NOT NULL"}
    )


def anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return lookup(
        df, other.select(*keys).distinct(), keys, null_safe=null_safe, how="left_anti"
    )


def overlay(
    df: DataFrame, updates: DataFrame, key: str, *, skip_nulls: bool = False
) -> DataFrame:
    """Overwrite columns of ``df`` with those of ``updates``, which must have one row per ``key``.

    Nulls in a matching row also overwrite existing values, unless ``skip_nulls`` is set.
    """
    aliases = {name: f"_patch_{name}" for name in updates.columns if name != key}
    joined = lookup(
        df, derive_columns(updates.withColumnsRenamed(aliases), _patched="true"), key
    )
    template = "coalesce({new}, {old})" if skip_nulls else "IF(_patched, {new}, {old})"
    values = {old: template.format(old=old, new=new) for old, new in aliases.items()}
    return derive_columns(joined, **values).drop("_patched", *aliases.values())


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    indicator: str,
    labels: tuple[str, str, str],
) -> DataFrame:
    """Full outer join ``left`` to ``right``, which must have one row per ``key``.

    The ``indicator`` column holds one of ``labels``, given in the order both, left only, right only. Spark cannot split
    skewed partitions in a full outer join, so this unions a left join with the unmatched rows of ``right``.
    """
    both, left_only, right_only = map(literal, labels)
    joined = lookup(left, derive_columns(right, **{indicator: both}), key)
    unmatched = derive_columns(
        right.join(left.select(key).distinct(), key, "left_anti"),
        **{indicator: right_only},
    )
    return derive_columns(
        joined, **{indicator: f"coalesce({indicator}, {left_only})"}
    ).unionByName(unmatched, allowMissingColumns=True)


def collect_settings(df: DataFrame, table_name: str, max_rows: int) -> list[Row]:
    """Collect a manually maintained settings table to the driver, raising if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{table_name} has more than {max_rows} rows")
    return rows
