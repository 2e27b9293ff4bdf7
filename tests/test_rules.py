"""Test correction scheduling, rule hooks and effective-dated rules evaluated as of each row's date."""

import random
from datetime import date, datetime, timedelta

import pytest

from ballast.batch import Batch
from ballast.exposures import controls, jobs
from ballast.exposures.corrections import reclassify
from ballast.exposures.fact import union_sources
from ballast.exposures.history import adjust_history
from ballast.exposures.queries import reclassify_exposures
from ballast.exposures.rule_sheet import apply_update_rules
from ballast.functions.expressions import derive_columns, select_columns
from ballast.operators import rules
from ballast.operators.intervals import join_effective
from ballast.operators.rules import (
    Correction,
    Hook,
    apply_in_order,
    apply_with_hooks,
    plan_passes,
)
from ballast.operators.totals import summarize
from ballast.sources import schemas
from ballast.sources.inputs import Inputs, filter_to_month
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    numbered,
    table,
    values,
    write_table,
)

MAY, JUNE = date(2014, 5, 31), date(2014, 6, 30)


def test_plan_passes_groups_corrections_by_column_dependencies():
    corrections = [
        Correction("writes b", "a = 1", {"b": "1"}),
        Correction("writes b too", "a = 2", {"b": "2"}),
        Correction("reads b", "`B` > 0", {"c": "d"}),
        Correction("must not overtake the reader of d", "true", {"d": "0"}),
        Correction("on its own", "a = 3", {"ab": "ab + 1"}),
        Correction("reads everything", "hash(*) = 0", {"a": "0"}),
    ]
    assert [
        rule_pass.waves
        for rule_pass in plan_passes(corrections, ["a", "b", "c", "d", "ab"])
    ] == [[[0, 1, 4], [2, 3], [5]]]


def test_independent_corrections_run_in_one_step_without_materializing(
    spark, monkeypatch
):
    monkeypatch.setattr(rules, "materialize", None)
    corrections = [
        Correction(f"fix {n}", f"id % 150 = {n % 150}", {"rw": str(n)})
        for n in range(200)
    ]
    corrected_df = apply_in_order(
        derive_columns(spark.range(300), rw="-1"), corrections, "reason"
    )
    last_applied = [n + 150 if n < 50 else n for n in range(150)]
    assert values(corrected_df, "rw reason", by="id") == 2 * [
        (n, f"fix {n}") for n in last_applied
    ]
    assert get_final_plan(corrected_df).count("Generate") == 1


def test_random_multi_pass_corrections_match_python_reference(spark, monkeypatch):
    monkeypatch.setattr(rules, "WAVES_PER_PASS", 6)
    rng = random.Random(5)
    columns = [f"c{n}" for n in range(12)]
    rows = [{name: rng.randrange(3) for name in columns} for _ in range(200)]
    corrections = [
        Correction(
            str(n),
            f"{rng.choice(columns)} == {n % 3}",
            {rng.choice(columns): f"({rng.choice(columns)} + 1) % 3"},
        )
        for n in range(60)
    ]
    schema = ", ".join(f"{name} int" for name in ["id", *columns])
    input_df = create_dataframe(
        spark, schema, ((n, *row.values()) for n, row in enumerate(rows))
    )
    corrected_df = apply_with_hooks(input_df, corrections, {}, "trail", trail=True)
    for row in rows:
        audit_trail = []
        for correction in corrections:
            if eval(correction.condition, {}, row):
                row |= {
                    name: eval(expr, {}, row)
                    for name, expr in correction.values.items()
                }
                audit_trail.append(correction.reason)
        row["trail"] = " ".join(audit_trail)
    assert values(corrected_df, " ".join([*columns, "trail"]), by="id") == [
        tuple(row.values()) for row in rows
    ]


def test_corrections_run_at_hooks_and_conditional_hooks_apply_only_to_matching_rows(
    spark,
):
    hooks = {"open": Hook("double"), "gated": Hook("double", within="n > 1")}
    corrections = [
        Correction("at gated", "true", {"n": "n + 100"}, hook="gated"),
        Correction("double", "n < 3", {"n": "2 * n"}),
        Correction("negate", "true", {"n": "-n"}),
        Correction("at open", "n = 3", {"n": "30"}, hook="open"),
    ]
    corrected_df = apply_with_hooks(
        spark.range(1, 4).toDF("n"), corrections, hooks, "trail", trail=True
    )
    assert corrected_df.columns == ["n", "trail"]
    expected = [
        (-104, "double at gated negate"),
        (-30, "at open negate"),
        (-2, "double negate"),
    ]
    assert values(corrected_df, "n trail") == expected
    with pytest.raises(ValueError, match="unknown hooks: gated"):
        apply_with_hooks(corrected_df, corrections, {"open": hooks["open"]}, "trail")


def test_hooked_rule_feeds_next_built_in_correction_only_in_effective_months(spark):
    def make_exposures(**columns):
        return (
            {"entity": "PARENT", "as_of": as_of, "amount": 100.0} | columns
            for as_of in timestamps
        )

    def make_rule(rule_id, start, end, **columns):
        return {
            "rule_id": rule_id,
            "entity": "PARENT",
            "effective_from": start,
            "effective_to": end,
        } | columns

    timestamps = datetime(2014, 5, 2), datetime(2014, 6, 2), None
    bank_fields = {"portfolio": "IV", "short_term": True, "rw": 50.0}
    exposures = (
        *make_exposures(source_app="CARD"),
        *make_exposures(orig_portfolio="IV", **bank_fields),
        *make_exposures(orig_portfolio="VI", **bank_fields),
    )
    rule_rows = make_rule("27", None, MAY, mode="D"), make_rule(
        "22", JUNE, JUNE, mode="U", when_app="CARD", set_portfolio="DUMMY"
    )
    adjusted_df = adjust_history(
        table(spark, "exposures", *exposures),
        table(spark, "adjustment_rules", *rule_rows),
    )
    assert values(adjusted_df, "trail", by="row_id") == [
        None,
        "R2 5",
        None,
        "8 R1",
        "8",
        "8",
        "8",
        "8",
        "8",
    ]
    assert values(
        adjusted_df.where("deleted OR rwa = 75"), "row_id warehouse_rw rw"
    ) == [(2, None, 75), (4, 50, 20)]


def test_history_without_hooks_matches_monthly_runs_and_avoids_joins(spark, rough_data):
    inputs = Inputs(spark, rough_data)
    columns = "row_id orig_portfolio portfolio short_term orig_rw rw rwa deleted"
    history_df = adjust_history(
        inputs["exposures"], inputs["adjustment_rules"], rule_hooks={}
    )
    for month in (MAY, JUNE):
        corrected_df = derive_columns(reclassify(inputs.slices(month)), deleted="false")
        monthly_df = apply_update_rules(corrected_df, inputs["adjustment_rules"], month)
        assert_same_rows(
            select_columns(filter_to_month(history_df, month), columns).toArrow(),
            select_columns(monthly_df, columns).toArrow(),
        )
    plan = history_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_effective_dated_correction_runs_at_hook_in_monthly_fact_and_history(
    spark, tmp_path
):
    hooked_correction = {
        "target": "exposures",
        "reason": "early",
        "condition": "true",
        "hook": "after_overseas",
    }
    effective_dates = {"effective_from": JUNE, "effective_to": JUNE}
    tables = {
        "exposures": [
            {"entity": "PARENT", "source_app": "CARD", "as_of": datetime(2014, n, 9)}
            for n in (5, 6)
        ],
        "corrections": [
            hooked_correction
            | effective_dates
            | {"assignments": {"portfolio": "'DUMMY'"}}
        ],
    }
    for name, records in tables.items():
        write_table(
            tmp_path,
            name,
            create_arrow_table(schemas.TABLES[name], numbered(name, records)),
        )
    batch = Batch.scratch(spark, str(tmp_path), JUNE)
    assert values(batch["exposures"], "portfolio") == [None, None]
    assert values(reclassify_exposures(spark, str(tmp_path)), "adjustment") == [
        "5",
        "5",
    ]
    assert values(jobs.load_control_total_rows(batch), "portfolio adjustment") == [
        ("VIIIa", "5")
    ]
    assert values(jobs.build_adjusted_history(batch), "report_month trail") == [
        (MAY, None),
        (JUNE, "early 5"),
    ]


@pytest.fixture
def hooked_batch(spark, tmp_path):
    """Return a batch with hooked rules, one card exposure and two bank claims.

    A rule updates the card so that a later correction matches it. One bank claim matches a delete rule.
    """
    base_exposure = {"entity": "PARENT", "as_of": datetime(2014, 6, 9), "amount": 100.0}
    max_date = date(9999, 12, 31)
    bank_exposure = base_exposure | {
        "portfolio": "IV",
        "short_term": True,
        "rw": 50.0,
        "rwa": 50.0,
    }
    base_rule = {"entity": "PARENT", "effective_to": max_date}
    tables = {
        "exposures": [
            base_exposure
            | {"source_app": "CARD", "portfolio": "VI", "rw": 100.0, "rwa": 100.0},
            bank_exposure | {"orig_portfolio": "IV"},
            bank_exposure | {"orig_portfolio": "VI"},
        ],
        "adjustment_rules": [
            base_rule
            | {"rule_id": "late", "mode": "U", "when_rw": 20.0, "set_rw": 10.0},
            base_rule
            | {
                "rule_id": "cards",
                "mode": "U",
                "when_app": "CARD",
                "set_portfolio": "DUMMY",
            },
            base_rule | {"rule_id": "banks", "mode": "D", "when_portfolio": "IV"},
        ],
        "rule_hooks": [
            {"rule_id": "cards", "hook": "after_overseas"},
            {"rule_id": "banks", "hook": "short_term_banks"},
        ],
    }
    for name, records in tables.items():
        write_table(
            tmp_path,
            name,
            create_arrow_table(schemas.TABLES[name], numbered(name, records)),
        )
    return Batch.scratch(spark, str(tmp_path), JUNE)


def test_monthly_fact_matches_history_with_configured_hooks(hooked_batch):
    fact_df = jobs.load_control_total_rows(hooked_batch)
    columns = "row_id portfolio rwa deleted"
    expected = [(1, "VIIIa", 75, False), (2, "IV", 10, True), (3, "IV", 10, False)]
    assert (
        values(fact_df, columns)
        == values(jobs.build_adjusted_history(hooked_batch), columns)
        == expected
    )
    assert values(fact_df, "adjustment adjusted", by="row_id") == [
        ("5", False),
        ("late", True),
        ("late", True),
    ]
    inputs = (
        hooked_batch[name] for name in ("exposures", "sheet_rows", "adjustment_rules")
    )
    assert fact_df.dtypes == union_sources(*inputs, JUNE).dtypes


def test_adjustment_bridge_reconciles_with_hooked_rules(hooked_batch):
    bridge_df = controls.adjustment_bridge(jobs.load_control_total_rows(hooked_batch))
    closing_totals_df = summarize(
        bridge_df,
        ["portfolio"],
        rows="sum(rows_in - rows_out)",
        rwa="sum(rwa_in - rwa_out)",
    )
    assert values(closing_totals_df, "portfolio rows rwa") == [
        ("IV", 1, 10),
        ("VI", 0, 0),
        ("VIIIa", 1, 75),
    ]


def test_hook_effects_are_compared_with_running_all_rules_last(hooked_batch):
    effects = values(
        jobs.report_hook_effects(hooked_batch),
        "portfolio slices_last slices_hooked rwa_change",
    )
    assert effects == [("DUMMY", 1, 0, -100), ("IV", 0, 1, 10), ("VIIIa", 0, 1, 75)]
    with pytest.raises(ValueError, match="unknown hooks: nowhere"):
        jobs.report_hook_effects(hooked_batch, {"cards": "nowhere"})


def test_read_rule_hooks_deduplicates_and_rejects_conflicts(spark):
    hook_rows = [("a", "first"), ("a", "first"), ("b", None), (None, "first")]
    assert rules.read_rule_hooks(
        create_dataframe(spark, schemas.RULE_HOOKS, hook_rows)
    ) == {"a": "first"}
    with pytest.raises(ValueError, match="Rule a is placed at both first and second"):
        rules.read_rule_hooks(
            create_dataframe(spark, schemas.RULE_HOOKS, [*hook_rows, ("a", "second")])
        )


def test_read_corrections_enforces_limit_on_active_corrections_only(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_CORRECTIONS", 2)
    corrections_df = table(
        spark,
        "corrections",
        *({"target": "loans", "effective_to": end} for end in (JUNE, MAY, JUNE)),
    )
    assert [
        correction.reason
        for correction in rules.read_corrections(corrections_df, JUNE)["loans"]
    ] == ["line 1", "line 3"]
    with pytest.raises(ValueError, match="The sheet of corrections"):
        rules.read_corrections(corrections_df, MAY)


@pytest.mark.parametrize("on", [[], ["unit"]])
def test_interval_join_matches_python_reference_and_avoids_nested_loop_join(
    spark, configure, on
):
    rng = random.Random(2)

    def generate_date():
        regular_date = JUNE + timedelta(
            rng.choice([3, 40, 2_000, 60_000]) * rng.randrange(-6, 7)
        )
        return rng.choices(
            [regular_date, None, date(1600, 1, 1), date(9999, 12, 31)], [12, 1, 1, 1]
        )[0]

    rows = [(n, rng.choice(["a", "a", "b", None]), generate_date()) for n in range(300)]
    intervals = [
        (n, rng.choice(["a", "b", None]), generate_date(), generate_date())
        for n in range(80)
    ]
    intervals_df = create_dataframe(
        spark,
        "line int, unit string, effective_from date, effective_to date",
        intervals,
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = join_effective(
        create_dataframe(spark, "id int, unit string, day date", rows),
        intervals_df if on else intervals_df.drop("unit"),
        "day",
        on,
        "left",
    )

    def find_matches(unit, day):
        active = (
            interval
            for interval in intervals
            if day and interval[3] and (interval[2] or day) <= day <= interval[3]
        )
        return [
            interval[0] for interval in active if not on or unit and interval[1] == unit
        ]

    assert values(joined_df, "id line") == [
        (n, line_no) for n, *row in rows for line_no in find_matches(*row) or [None]
    ]
    assert "NestedLoop" not in get_final_plan(
        joined_df
    ) and "Cartesian" not in get_final_plan(joined_df)
