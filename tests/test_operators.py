import random
from collections import Counter
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import asc, desc

from ballast.functions.expressions import derive_columns
from ballast.operators import graph, joins, ranking, reshape, rules, totals
from tests.support import get_final_plan, create_dataframe, table, values


@pytest.fixture
def rows(spark):
    return create_dataframe(
        spark,
        "id int, key string, value string",
        [(1, "a", "old"), (2, "b", "old"), (3, None, "old")],
    )


def test_lookup_matches_null_keys_only_when_null_safe(spark, rows):
    lookup_df = create_dataframe(
        spark, "key string, name string", [("a", "A"), (None, "none")]
    )
    assert values(joins.lookup(rows, lookup_df, "key"), "name", by="id") == [
        "A",
        None,
        None,
    ]
    assert values(
        joins.lookup(rows, lookup_df, "key", null_safe=["key"]), "name", by="id"
    ) == ["A", None, "none"]


def test_lookup_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError, match="same type"):
        joins.lookup(rows, spark.range(3), "id")


def test_flag_listed_and_anti_join_handle_duplicate_and_null_keys(spark, rows):
    keys_df = create_dataframe(spark, "key string", [("a",), ("a",), (None,)])
    assert values(
        joins.flag_listed(rows, keys_df, "key", "listed"), "listed", by="id"
    ) == [True, False, False]
    assert values(joins.anti_join(rows, keys_df, ["key"], null_safe=["key"]), "id") == [
        2
    ]


def test_overlay_writes_nulls_unless_skip_nulls_is_set(spark, rows):
    updates_df = create_dataframe(
        spark, "key string, value string", [("a", "new"), ("b", None)]
    )
    assert values(joins.overlay(rows, updates_df, "key"), "value", by="id") == [
        "new",
        None,
        "old",
    ]
    assert values(
        joins.overlay(rows, updates_df, "key", skip_nulls=True), "value", by="id"
    ) == ["new", "old", "old"]


def test_full_outer_join_keeps_unmatched_rows_from_both_sides(spark, rows):
    joined_df = joins.full_outer_join(
        rows,
        create_dataframe(spark, "key string", [("a",), ("z",)]),
        "key",
        "side",
        ("both", "L", "R"),
    )
    assert values(joined_df, "key side") == [
        (None, "L"),
        ("a", "both"),
        ("b", "L"),
        ("z", "R"),
    ]


def test_collect_settings_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        joins.collect_settings(spark.range(3), "The sheet", 2)


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = derive_columns(
        spark.range(0, 30_000, 1, 8),
        key="IF(id % 3 = 0, 'hot', string(id))",
        payload="md5(string(id))",
    )
    counts_df = totals.summarize(fact_df, ["key"], size="count(*)")
    assert "skew=true" in get_final_plan(
        joins.lookup(fact_df, counts_df, "key").selectExpr("max(payload)", "sum(size)")
    )


def test_lookup_distributes_null_keys_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact_df = spark.range(4000).selectExpr(
        "id AS row_id", "IF(id < 10, 'a', NULL) AS key"
    )
    joined_df = joins.lookup(
        fact_df,
        create_dataframe(
            spark, "key string, name string", [("a", "A"), (None, "none")]
        ),
        "key",
    )
    partition_assignments = values(
        derive_columns(joined_df, task="spark_partition_id()"), "task name"
    )
    assert Counter(name for _, name in partition_assignments) == {"A": 10, None: 3990}
    assert (
        max(Counter(partition_id for partition_id, _ in partition_assignments).values())
        < 1200
    )


def test_first_row_per_key_applies_group_limit_before_shuffle(spark):
    first_rows_df = ranking.first_row_per_key(
        derive_columns(spark.range(0, 99, 1, 3), key="id % 2"), ["key"], "id DESC"
    )
    assert values(first_rows_df, "id") == [97, 98]
    post_shuffle, pre_shuffle = get_final_plan(first_rows_df).split("Exchange")
    assert (
        "WindowGroupLimit" in pre_shuffle
        and "Partial" in pre_shuffle
        and "Final" in post_shuffle
    )


def test_min_by_key_preserves_nulls_in_selected_row(spark):
    df = create_dataframe(
        spark,
        "key string, id int, code string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")],
    )
    assert values(ranking.min_by_key(df, ["key"], "id", code="code"), "key code") == [
        (None, "y"),
        ("a", None),
    ]


def test_running_totals_carry_across_chunks(spark):
    rng = random.Random(1)
    records = [
        (n, rng.choice(["hot", "hot", "cold", None]), rng.randint(-5, 9))
        for n in range(-40, 160)
    ]
    result_df = ranking.running_totals(
        create_dataframe(spark, "id int, key string, x int", records),
        ["key"],
        "id",
        ranking.position_chunk("id", 7),
        {"x": "x"},
    )
    expected = []
    for key in ("hot", "cold", None):
        group = [(n, x) for n, k, x in records if k == key]
        sums = list(accumulate(x for _, x in group))
        expected += [
            (n, running_total, sums[-1]) for (n, _), running_total in zip(group, sums)
        ]
    assert values(result_df, "id running_x total_x") == sorted(expected)


def test_range_chunks_split_tied_values(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunked_df = ranking.with_range_chunks(
        derive_columns(spark.range(400), x="IF(id < 300, 5, id)"), desc("x"), asc("id")
    )
    ranked_rows = values(
        ranking.rank_in_group(chunked_df, [], "x DESC, id", "chunk"),
        "position id chunk",
    )
    assert [row[:2] for row in ranked_rows] == list(
        enumerate([*range(399, 299, -1), *range(300)], 1)
    )
    assert max(Counter(chunk for *_, chunk in ranked_rows).values()) < 150


def test_find_duplicate_rows_numbers_all_duplicates_across_chunks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_dataframe(
        spark,
        "id int, key string",
        [(9, "a"), (1, "a"), (5, "a"), (2, "b"), (3, None), (8, None)],
    )
    duplicates_df = ranking.find_duplicate_rows(df, ["key"], "id")
    assert values(duplicates_df, "id copies copy_no") == [
        (1, 3, 1),
        (3, 2, 1),
        (5, 3, 2),
        (8, 2, 2),
        (9, 3, 3),
    ]


def test_forward_fill_crosses_empty_chunks_but_not_files(spark):
    labels = {(1, 2): "first", (1, 3): "second", (1, 14): "third", (2, 9): "other"}
    lines = [
        (file, line, labels.get((file, line))) for file in (1, 2) for line in range(16)
    ]
    filled_df = ranking.forward_fill(
        create_dataframe(spark, "file int, line int, label string", lines),
        ["label"],
        ["file"],
        "line",
        "line DIV 4",
    )
    expected = (
        [None] * 2
        + ["first"]
        + ["second"] * 11
        + ["third"] * 2
        + [None] * 9
        + ["other"] * 7
    )
    assert values(filled_df, "label", by="file line") == expected


def test_subtotals_distinguish_null_group_from_grand_total(spark):
    df = create_dataframe(
        spark, "unit string, amount int", [("a", 1), (None, 2), ("b", None)]
    )
    report_df = totals.subtotals(df, [], {"UNIT": ["unit"], "TOTAL": []}, ["amount"])
    expected = [
        ("TOTAL", None, 3),
        ("UNIT", None, 2),
        ("UNIT", "a", 1),
        ("UNIT", "b", None),
    ]
    assert values(report_df, "grain unit amount") == expected


def test_concat_group_sorts_and_keeps_duplicates(spark):
    codes_df = create_dataframe(
        spark,
        "key int, code string",
        [(1, "13"), (1, "02"), (1, "13"), (1, None), (2, None)],
    )
    assert values(totals.concat_group(codes_df, ["key"], "code"), "key code") == [
        (1, "02 13 13")
    ]


def test_pivot_returns_null_for_missing_steps(spark):
    long_df = create_dataframe(
        spark, "key int, step int, x int", [(1, 1, 10), (1, 3, 30), (1, 9, 90)]
    )
    wide_df = reshape.pivot_sequence(
        reshape.collect_sequence(long_df, "key", "step", {"x": "x"}),
        ["key"],
        ["x"],
        [2, 3, 12],
    )
    assert wide_df.first().asDict() == {"key": 1, "x_2": None, "x_3": 30, "x_12": None}


def test_union_skips_missing_feeds_and_fills_missing_columns_with_null(spark, rows):
    union_df = reshape.union_tagged(
        {"full": rows.where("id = 1"), "absent": None, "bare": rows.select("id")},
        "feed",
    )
    assert values(union_df.where("id = 1"), "feed key") == [
        ("bare", None),
        ("full", "a"),
    ]


def test_effective_dated_corrections_apply_in_line_order(spark, rows):
    as_of = date(2014, 6, 30)
    next_day = date(2014, 7, 1)

    def make_correction(line_no, reason, condition, assignments, start=None, end=as_of):
        scope = {"target": "rows", "effective_from": start, "effective_to": end}
        return {
            "line_no": line_no,
            "reason": reason,
            "condition": condition,
            "assignments": assignments,
        } | scope

    corrections_df = table(
        spark,
        "corrections",
        make_correction(
            2, "follows", "key = 'old'", {"value": "value || '!'"}, start=as_of
        ),
        make_correction(1, "swaps", "key = 'a'", {"key": "value", "value": "key"}),
        make_correction(
            3, "future", "true", {"value": "'no'"}, start=next_day, end=next_day
        ),
        make_correction(4, "no end", "true", {"value": "'no'"}, end=None),
    )
    corrected_df = rules.apply_in_order(
        rows, rules.read_corrections(corrections_df, as_of)["rows"], "reason"
    )
    expected = [("old", "a!", "follows"), ("b", "old", None), (None, "old", None)]
    assert values(corrected_df, "key value reason", by="id") == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [f"c{n:02}" for n in range(24)]
    random.Random(3).shuffle(chain)
    spokes = [f"h{n:02}" for n in range(30)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "é"),
        ("é", "x"),
        ("y", "x"),
    ]
    edges += [("alone", "alone"), ("half", None)]
    # A small block size forces distributed passes, simulating a graph too large for a single task.
    components_df = graph.connected_components(
        create_dataframe(spark, "a string, b string", edges), "a", "b", block_edges=3
    )
    expected = (
        dict.fromkeys(chain, "c00")
        | dict.fromkeys([*spokes, "hub"], "h00")
        | dict.fromkeys("xyé", "x")
    )
    assert values(components_df, "node component") == sorted(expected.items())


def test_connected_components_of_random_graph_match_python_reference(spark):
    rng = random.Random(11)
    edges = [tuple(rng.sample(range(600), 2)) for _ in range(400)]
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = graph.connected_components(
        create_dataframe(spark, "a int, b int", edges), "a", "b", block_edges=100
    )
    assert values(components_df, "node component") == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )


def test_single_block_graph_takes_one_pass_regardless_of_partition_count(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(
        graph, "_large_star", lambda edges: pytest.fail("A second pass began")
    )
    components_df = graph.connected_components(
        create_dataframe(spark, "a int, b int", pairwise(range(200))), "a", "b"
    )
    assert values(components_df, "node component") == [(node, 0) for node in range(200)]
