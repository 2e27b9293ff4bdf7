"""Tests for exact sums and for validating monthly data against control totals before publishing."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from ballast import cli
from ballast.batch import Batch
from ballast.exposures import controls, jobs, publication
from ballast.functions.expressions import derive_columns
from ballast.loans.fact import npl_ratios
from ballast.operators.exact_totals import (
    FRACTION_BITS,
    ControlTotals,
    fixed_point,
    limb_sums,
    repeatable_sums,
)
from ballast.operators.totals import summarize
from ballast.sources import schemas
from ballast.sources.deliveries import CheckedTable
from ballast.sources.store import Store
from ballast.stress.methods import MEASURES, NPL_RWA_PARTS
from ballast.stress.reports import (
    ACTUAL_MEASURES,
    cross_summary,
    headline_totals,
    npl_rwa_grid,
)
from tests.support import create_arrow_table, create_dataframe, values, write_table

REPORTING_DATE = date(2014, 6, 30)
SCHEMA = "unit string, code string, amount double"
CONTROLS = ControlTotals(("unit", "code"), ("amount",))
ROWS = [
    ("a", None, 0.1),
    ("a", None, 0.2),
    (None, "a", 5.0),
    ("b", "x", None),
    ("b", "y", float("nan")),
]


def test_fixed_point_uses_shortest_decimal_representation_at_any_magnitude(spark):
    rng = random.Random(0)
    numbers = [
        0.00005,
        -0.00005,
        2.00015,
        1.005,
        -0.0,
        2.82879384806159e17,
        2.0**53,
        2.0**64,
        99999999999999983616.0,
    ]
    numbers += [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-6, 21) for _ in range(20_000)
    ]
    numbers += [
        float(f"{rng.randrange(10**9)}.{rng.randrange(10**4):04}5")
        for _ in range(2_000)
    ]
    fixed_point_df = derive_columns(
        create_dataframe(spark, "n int, x double", enumerate(numbers)),
        x=fixed_point("x"),
    )
    assert values(fixed_point_df, "x", by="n") == [
        Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in numbers
    ]


def binary_total(numbers):
    return float(
        Fraction(
            sum(round(Fraction(x) * 2**FRACTION_BITS) for x in numbers),
            2**FRACTION_BITS,
        )
    )


def test_limb_sums_match_fractions_at_any_magnitude_and_when_large_values_cancel(spark):
    rng = random.Random(3)
    groups = [
        [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-14, exponent_limit)
            for _ in range(200)
        ]
        for exponent_limit in range(-13, 21)
    ]
    groups += [
        [9e19, 0.1, -9e19],
        [2.0**-41, 3 * 2.0**-41],
        [2.0**28, 2.0**5, -(2.0**-18)] * 3,
        [5e-324, -0.0],
    ]
    df = create_dataframe(
        spark,
        "n int, x double",
        ((n, x) for n, group in enumerate(groups) for x in group),
    )
    for num_partitions in (1, 7):
        sums_df = summarize(df.repartition(num_partitions), ["n"], **limb_sums(["x"]))
        assert values(sums_df, "x", by="n") == list(map(binary_total, groups))


@pytest.mark.parametrize(
    ("exact_sums", "tenths"),
    [(repeatable_sums, 0.3), (limb_sums, binary_total([0.1, 0.2]))],
)
def test_invalid_values_are_counted_by_control_totals_and_propagate_to_exact_sums(
    spark, exact_sums, tenths
):
    df = create_dataframe(
        spark,
        SCHEMA,
        [*ROWS, ("c", "x", 1e20), ("c", "x", 1.0), ("c", "y", float("-inf"))],
    )
    assert values(
        CONTROLS.totals(df), "row_count invalid amount amount_count", by="unit code"
    ) == [
        (1, 0, 5, 1),
        (2, 0, Decimal("0.3"), 2),
        (1, 0, None, 0),
        (1, 1, None, 0),
        (2, 1, 1, 1),
        (1, 1, None, 0),
    ]
    sums = values(
        summarize(df, ["unit", "code"], **exact_sums(["amount"])),
        "amount",
        by="unit code",
    )
    assert list(map(repr, sums)) == [
        "5.0",
        repr(tenths),
        "None",
        "nan",
        "1e+20",
        "-inf",
    ]


@pytest.mark.parametrize("exact_sums", [repeatable_sums, limb_sums])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_overflow_raises_instead_of_returning_null(
    spark, configure, ansi, exact_sums
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="exact total overflowed"):
        summarize(
            derive_columns(spark.range(1_100_000), amount="9.9e19"),
            [],
            **exact_sums(["amount"]),
        ).collect()


def test_on_balance_totals_are_exact_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [
        round(rng.uniform(-1, 3) * 10 ** rng.randrange(12), 2) for _ in range(3_000)
    ]
    df = create_dataframe(
        spark,
        "amount double, rw double",
        ((amount, rng.choice([20.0, 100.0])) for amount in amounts),
    )
    constant_columns = {
        "portfolio": "'VI'",
        "short_term": "false",
        "consolidated": "true",
        "solo": "false",
    }
    fact_df = derive_columns(
        df, orig_amount="amount", rwa="amount * rw / 100", **constant_columns
    )
    reports = [
        values(
            controls.on_balance_report(fact_df.repartition(num_partitions)),
            "line amount rwa",
        )
        for num_partitions in (1, 3, 7)
    ]
    assert reports[0] == reports[1] == reports[2]
    assert reports[0][0][:2] == (
        controls.TOTAL_LINE,
        float(sum(Fraction(repr(amount)) for amount in amounts)),
    )


def test_headline_totals_and_npl_ratios_are_independent_of_partitioning(spark):
    rng = random.Random(2)
    amounts = [
        round(rng.uniform(-1, 3) * 10 ** rng.randrange(12), 2) for _ in range(3_000)
    ]
    df = create_dataframe(spark, "n int, x double", enumerate(amounts))
    measures = dict.fromkeys(
        ["stressed_rwa", "ead", "ia", "secured", "clean", "crm", "crm_npl", "rwa_npl"],
        "x",
    )
    mart_df = derive_columns(
        df, scenario="'mild'", segment="IF(n % 3 = 0, 'MORTGAGE', 'BANK')", **measures
    )
    mart_df = derive_columns(mart_df, consolidated="true", solo="false")
    loans_df = derive_columns(
        df,
        principal="x",
        classified="n % 3 = 0",
        live="true",
        retail="true",
        unit_group="string(NULL)",
    )
    total, subtotal = (
        float(sum(Fraction(repr(amount)) for amount in group))
        for group in (amounts, amounts[::3])
    )
    for num_partitions in (1, 3, 7):
        assert values(
            headline_totals(mart_df.repartition(num_partitions)), "mortgage_ead clean"
        ) == [(subtotal, total)]
        ratios = values(
            npl_ratios(loans_df.repartition(num_partitions)),
            "npl_amount principal npl_ratio",
        )
        assert set(ratios) == {(subtotal, total, subtotal / total)}


def test_stress_summary_cells_and_totals_are_independent_of_partitioning(spark):
    rng = random.Random(4)
    amounts = [rng.uniform(-1, 3) * 10 ** rng.randrange(12) for _ in range(3_000)]
    mart_df = derive_columns(
        create_dataframe(spark, "n int, x double", enumerate(amounts)),
        **dict.fromkeys(
            [*ACTUAL_MEASURES, "actual_ead", *MEASURES, *NPL_RWA_PARTS], "x"
        ),
        scenario="'mild'",
        asset_class="string(n % 3)",
        unit="'OTHER'",
        consolidated="true",
        solo="false",
    )
    class_totals = [binary_total(amounts[start::3]) for start in range(3)]
    for num_partitions in (1, 3, 7):
        summary_df = cross_summary(mart_df.repartition(num_partitions)).where(
            "unit IS NULL"
        )
        assert values(summary_df, "ead", by="asset_class") == [
            binary_total(class_totals),
            *class_totals,
        ]
        pivot_df = npl_rwa_grid(mart_df.repartition(num_partitions)).where(
            "measure = 'rwa_npl'"
        )
        assert values(pivot_df, "other total", by="asset_class") == list(
            zip(class_totals, class_totals)
        )


@pytest.fixture
def checked(spark, tmp_path):
    table = CheckedTable(Store(spark, str(tmp_path)), "published/rows", CONTROLS)
    assert table.deliver(REPORTING_DATE, create_dataframe(spark, SCHEMA, ROWS), 1)
    return table


def test_matching_delivery_is_published_without_second_scan(
    spark, checked, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(ControlTotals, "totals", None)
        assert checked.deliver(
            REPORTING_DATE,
            create_dataframe(spark, SCHEMA, reversed(ROWS)).repartition(3),
            2,
        )
    assert values(checked.totals(REPORTING_DATE), "delivery row_count") == [
        (2, 1),
        (2, 1),
        (2, 1),
        (2, 2),
    ]
    assert checked.store.read(checked.table, REPORTING_DATE).columns == [
        "unit",
        "code",
        "amount",
    ]
    assert (
        checked.audit(REPORTING_DATE).isEmpty()
        and checked.refusals(REPORTING_DATE) is None
    )


def test_rejected_and_failed_deliveries_leave_partition_unchanged(spark, checked):
    stored_at = checked.store.stored_at(checked.table, REPORTING_DATE)
    cent = Decimal("0.01")
    mismatched_rows = [("a", None, 0.11), ROWS[1], (None, "a", 4.99), *ROWS[3:]]
    assert not checked.deliver(
        REPORTING_DATE, create_dataframe(spark, SCHEMA, mismatched_rows), 2
    )
    assert values(
        checked.refusals(REPORTING_DATE), "delivery unit figure difference"
    ) == [
        (2, None, "amount", -cent),
        (2, "a", "amount", cent),
    ]
    assert not checked.deliver(
        REPORTING_DATE,
        create_dataframe(spark, SCHEMA, [*ROWS[:3], ("b", "x", 0.0), ROWS[4]]),
        3,
    )
    assert not checked.deliver(REPORTING_DATE, create_dataframe(spark, SCHEMA, []), 4)
    failing_df = derive_columns(
        create_dataframe(spark, SCHEMA, ROWS).repartition(1),
        amount="double(raise_error('lost'))",
    )
    with pytest.raises(Exception, match="lost"):
        checked.deliver(REPORTING_DATE, failing_df, 5)
    assert checked.store.stored_at(checked.table, REPORTING_DATE) == stored_at
    assert values(
        checked.refusals(REPORTING_DATE).select("delivery").distinct(), "delivery"
    ) == [2, 3, 4]


def test_new_control_totals_allow_restatement_and_rejected_first_delivery_is_not_published(
    spark, checked
):
    df = create_dataframe(spark, SCHEMA, ROWS[:1])
    may = date(2014, 5, 31)
    assert not checked.deliver(
        may,
        df,
        2,
        create_dataframe(
            spark, "unit string, code string, row_count long", [("a", None, 2)]
        ),
    )
    assert checked.deliver(
        REPORTING_DATE, df, 2, create_dataframe(spark, SCHEMA, ROWS[:1])
    )
    assert (
        checked.store.months(checked.table) == [REPORTING_DATE]
        and checked.store.read(checked.table, REPORTING_DATE).count() == 1
    )


def test_cli_exits_on_rejected_delivery_and_excludes_it_from_monthly_snapshot(
    spark, tmp_path, capsys
):
    def publish(delivery_id, amount):
        record = {
            "row_id": 1,
            "entity": "PARENT",
            "as_of": datetime(2014, 6, 30),
            "amount": amount,
        }
        write_table(
            tmp_path, "exposures", create_arrow_table(schemas.EXPOSURES, [record])
        )
        common_args = ["--inputs", str(tmp_path), "--store", str(tmp_path)]
        cli.main(["publish", "--delivery", delivery_id, "--all-months", *common_args])

    publish("7", 10.0)
    with pytest.raises(SystemExit, match="Refused: 2014-06"):
        publish("8", 10.01)
    assert "0.0100" in capsys.readouterr().out
    assert values(
        publication.recompute_published_totals(Store(spark, str(tmp_path))),
        "delivery amount",
    ) == [(7, 10)]
    batch = Batch.open(spark, str(tmp_path), str(tmp_path), REPORTING_DATE)
    assert jobs.extract_month(batch) and values(
        jobs.load_month_slices(batch), "amount"
    ) == [10]
