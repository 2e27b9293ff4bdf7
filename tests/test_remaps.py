import random
from datetime import date

from ballast.batch import Batch
from ballast.loans import jobs
from ballast.operators import remaps
from ballast.operators.remaps import remap_keys, resolve_remaps
from ballast.sources import schemas
from tests.support import (
    create_arrow_table,
    create_dataframe,
    numbered,
    values,
    write_table,
)

SCHEMA = "line_no long, old_key string, new_key string"


def resolve_remap_chains(remap_rows, keys):
    """Follow each key's remap chain and yield its resolved key, hop count and status."""
    old_to_new = {}
    for _, old, new in sorted(remap_rows):
        if None not in (old, new) and old != new:
            old_to_new.setdefault(old, new)
    for key in keys:
        current, visited = key, set()
        while current in old_to_new and current not in visited:
            visited.add(current)
            current = old_to_new[current]
        yield (
            (key, None, "CYCLE")
            if current in visited
            else (current, len(visited), "REMAPPED" if visited else "KEPT")
        )


def test_large_remap_uses_single_join_and_matches_python_reference(
    spark, configure, monkeypatch
):
    rng = random.Random(3)
    keys = [None, *map(str, range(90_000))]
    remap_rows = [
        (n, rng.choice(keys), rng.choice(keys) if n % 3 else "7")
        for n in range(100_000)
    ]
    remap_rows += [
        (-1, "1", "1"),
        (-2, "2", "3"),
        (-3, "3", "4"),
        (-4, "4", "2"),
        (-5, "5", "4"),
        (-6, "6", None),
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    accounts_df = create_dataframe(
        spark, "row_id long, account string", enumerate([*keys, "5", None])
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow"):
            patch.setattr(type(accounts_df), action, None)
        remapped_df = remap_keys(
            accounts_df,
            "account",
            resolve_remaps(
                create_dataframe(spark, SCHEMA, remap_rows), order="line_no"
            ),
        )
    assert (
        remapped_df._jdf.queryExecution().executedPlan().toString().count("Join") == 1
    )
    actual = remapped_df.toArrow().sort_by("row_id").to_pydict()
    assert actual["old_account"] == [*keys, "5", None] and set(
        actual["remap_status"]
    ) == {"KEPT", "REMAPPED", "CYCLE"}
    actual_rows = zip(actual["account"], actual["remap_hops"], actual["remap_status"])
    assert list(actual_rows) == list(
        resolve_remap_chains(remap_rows, actual["old_account"])
    )


def test_chain_resolves_in_logarithmic_passes_and_longer_cycle_adds_one_pass(
    spark, monkeypatch
):
    jump_calls, original_jump = [], remaps._jump
    monkeypatch.setattr(
        remaps, "_jump", lambda *args: jump_calls.append(1) or original_jump(*args)
    )
    chain_df = spark.range(100).selectExpr("id AS old", "id + 1 AS new")
    cycle_df = spark.range(4_096).selectExpr("-1 - id", "-1 - (id + 1) % 4096")
    resolved_df = resolve_remaps(chain_df.union(cycle_df), "old", "new")
    assert values(resolved_df, "old_key new_key hops") == [
        (n, n, None) for n in range(-4_096, 0)
    ] + [(n, 100, 100 - n) for n in range(100)]
    assert len(jump_calls) == 8


def test_empty_remap_table_leaves_keys_unchanged(spark):
    result_df = remap_keys(
        create_dataframe(spark, "key string", [("a",)]),
        "key",
        resolve_remaps(create_dataframe(spark, SCHEMA, [])),
    )
    assert values(result_df, "key remap_hops remap_status") == [("a", 0, "KEPT")]


def test_input_remaps_apply_to_loan_fact_and_industry_list_and_cycles_are_reported(
    spark, tmp_path
):
    tables = {
        "key_remaps": [
            {"old_key": old, "new_key": new} for old, new in ("ab", "bc", "xy", "yx")
        ],
        "side_lists": [
            {"list_name": name, "account_id": "a"} for name in ("INDUSTRY", "WATCH")
        ],
        "loans": [
            {"book": "RETAIL", "source_app": "CARD", "account_no": key} for key in "bx"
        ],
        "collateral": [
            {"entity": "PARENT", "account_id": "4400c", "allocated_cmv": 9.0}
        ],
        "applications": [],
    }
    for name, records in tables.items():
        write_table(
            tmp_path,
            name,
            create_arrow_table(schemas.TABLES[name], numbered(name, records)),
        )
    batch = Batch.open(spark, str(tmp_path), str(tmp_path / "store"), date(2014, 6, 30))
    assert values(batch["side_lists"], "list_name account_id") == [
        ("INDUSTRY", "c"),
        ("WATCH", "a"),
    ]
    assert values(jobs.loan_fact(batch), "account_id allocated_all") == [
        ("4400c", 9),
        ("4400x", None),
    ]
    loans_df, industry_list_df = jobs.renumber_accounts(batch)
    assert values(loans_df, "old_account_no account_no remap_status") == [
        ("b", "c", "REMAPPED"),
        ("x", "x", "CYCLE"),
    ]
    assert values(industry_list_df, "old_account_id account_id remap_hops") == [
        ("a", "c", 2)
    ]
    assert values(batch.store.read(jobs.CYCLIC_REMAPS, batch.month), "old_key") == [
        "x",
        "y",
    ]
