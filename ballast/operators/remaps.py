"""Key remapping through an old-to-new mapping table, following chains of any length.

Chains are resolved by pointer doubling: each iteration points a key at its target's target, so a chain of n remaps
needs about log2(n) self-joins of the remap table. The table being remapped is then joined only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, to_named_columns
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize


def resolve_remaps(
    remaps: DataFrame, old: str = "old_key", new: str = "new_key", order: str = "0"
) -> DataFrame:
    """Return one row per remapped ``old_key`` with its final ``new_key``, the number of ``hops`` and a ``status``.

    The status is ``REMAPPED``, or ``CYCLE`` if the key is in or leads into a cycle; such keys are unchanged and have
    null hops. Self-mappings and remaps with a null old or new key are ignored. If a key still has multiple remaps, the
    lowest by the SQL ``order`` is used, with ties broken by the lowest new key.
    """
    edges = remaps.where(f"{old} <> {new}").selectExpr(
        f"{old} AS old_key", f"{new} AS new_key", f"{order} AS place"
    )
    deduplicated = summarize(
        edges, ["old_key"], new_key="min(struct(place, new_key)).new_key"
    )
    pending = materialize(
        derive_columns(deduplicated, hops="1L", ended="false"), "remaps"
    )
    resolved_dfs = []
    while True:
        observation = Observation()
        updated = _jump(pending, reduce(DataFrame.unionByName, resolved_dfs, pending))
        updated = materialize(
            updated.observe(
                observation, *to_named_columns(keys="count(*)", ended="count_if(ended)")
            ),
            "remaps",
        )
        resolved_dfs.append(updated.where("ended"))
        pending = updated.where("NOT ended")
        # The pending key closest to a terminal key always resolves. If none did, all remaining chains lead to cycles.
        if observation.get["ended"] in (0, observation.get["keys"]):
            break
    resolved = reduce(DataFrame.unionByName, resolved_dfs)
    cyclic = pending.selectExpr(
        "old_key", "old_key AS new_key", "int(NULL) AS hops", "'CYCLE' AS status"
    )
    return cyclic.union(
        resolved.selectExpr("old_key", "new_key", "int(hops)", "'REMAPPED'")
    )


def _jump(pending: DataFrame, known: DataFrame) -> DataFrame:
    """Point each pending key at its target's target, setting ``ended`` if the target is resolved or has no remap."""
    targets = known.selectExpr("old_key", "struct(new_key, hops, ended) AS target")
    return lookup(pending, targets, {"new_key": "old_key"}).selectExpr(
        "old_key",
        "coalesce(target.new_key, new_key) AS new_key",
        "hops + coalesce(target.hops, 0) AS hops",
        "coalesce(target.ended, true) AS ended",
    )


def remap_keys(rows: DataFrame, key: str, resolved: DataFrame) -> DataFrame:
    """Replace ``key`` using the ``resolved`` remaps, adding ``old_<key>``, ``remap_hops`` and ``remap_status``.

    Unmapped and null keys get status ``KEPT`` with 0 hops. Rows that map to the same key are not merged.
    """
    joined = lookup(
        rows,
        resolved.selectExpr("old_key", "struct(new_key, hops, status) AS _remap"),
        {key: "old_key"},
    )
    return derive_columns(
        joined,
        **{f"old_{key}": key, key: f"coalesce(_remap.new_key, {key})"},
        remap_hops="IF(_remap IS NULL, 0, _remap.hops)",
        remap_status="coalesce(_remap.status, 'KEPT')",
    ).drop("_remap")
