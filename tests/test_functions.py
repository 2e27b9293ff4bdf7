import re
from datetime import date, datetime
from itertools import product

import pytest

from ballast.functions import cells, expressions, months
from ballast.functions.draws import uniform_draw
from ballast.functions.expressions import derive_columns
from tests.support import create_dataframe, values


def evaluate_expression(spark, data_type, inputs, expression):
    df = create_dataframe(spark, f"n int, x {data_type}", enumerate(inputs))
    return values(derive_columns(df, result=expression), "result", by="n")


def coerce_strings(spark, cell_type, inputs, null_values=()):
    df = cells.coerce_columns(
        create_dataframe(spark, "n int, x string", enumerate(inputs)),
        {"x": cell_type},
        null_values,
    )
    return dict(zip(inputs, values(df, "x", by="n")))


# The malformed cell values below are synthetic test data.
def test_parses_accounting_numbers(spark):
    valid = {
        "1,200.50": 1200.5,
        " 76 ": 76.0,
        "-3": -3.0,
        "(75.00)": -75.0,
        "(1,000)": -1000.0,
        "0": 0.0,
    }
    invalid = [
        "",
        None,
        "n/a",
        "#REF!",
        "1e3",
        ".5",
        "5.",
        "+5",
        "(-5)",
        "(5",
        "1 000",
        "5\n",
        "\t5",
        "NaN",
        "٣",
    ]
    assert coerce_strings(spark, "number", [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_number_coercion_matches_reference_parser_on_short_strings(spark):
    def parse_number(cell):
        cleaned = cell.strip(" ").replace(",", "")
        sign, digits = (
            (-1, cleaned[1:-1]) if cleaned[:1] + cleaned[-1:] == "()" else (1, cleaned)
        )
        is_valid = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", digits) and not (
            sign < 0 and digits.startswith("-")
        )
        return sign * float(digits) if is_valid else None

    inputs = [
        "".join(characters)
        for length in range(5)
        for characters in product("07,.-() ", repeat=length)
    ]
    assert coerce_strings(spark, "number", inputs) == {
        text: parse_number(text) for text in inputs
    }


def test_parses_iso_and_spreadsheet_serial_dates(spark):
    valid = {
        "32874": date(1990, 1, 1),
        "41361": date(2013, 3, 28),
        "0": date(1899, 12, 30),
    }
    valid["2012-02-29"] = date(2012, 2, 29)
    invalid = [
        "2013-02-29",
        "2014-6-30",
        "2014-06-30 12:00",
        "123456",
        "0000-01-01",
        "-1",
        "30/06/2014",
        None,
    ]
    assert coerce_strings(spark, "date", [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_coerces_text_flags_and_integers(spark):
    assert coerce_strings(spark, "text", [" a b ", "  ", "na", "NA"], ["na"]) == {
        " a b ": "a b",
        "  ": None,
        "na": None,
        "NA": "NA",
    }
    assert list(coerce_strings(spark, "flag", ["Y", "1", "N", "0", "y"]).values()) == [
        True,
        True,
        False,
        False,
        None,
    ]
    assert list(
        coerce_strings(spark, "integer", ["0012", "12345", "1.0", "-1"]).values()
    ) == [12, None, None, None]


def test_literals_round_trip_through_sql_parser(spark):
    constants = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "銀行",
        0.1,
        -2,
        True,
        float("inf"),
        None,
    ]
    constants += [date(2014, 6, 30), datetime(2014, 6, 30, 23, 59, 59, 5)]
    assert (
        list(spark.range(1).selectExpr(*map(expressions.literal, constants)).first())
        == constants
    )


def test_literal_table_handles_special_characters_and_empty_input(spark):
    records = [{"name": 'a "b" \\ c\'s', "weight": 1e-7}, {"name": None}]
    rows = expressions.literal_table(
        spark, records, "name string, weight double"
    ).collect()
    assert [tuple(row) for row in rows] == [('a "b" \\ c\'s', 1e-7), (None, None)]
    assert expressions.literal_table(spark, [], "name string").collect() == []


def test_first_and_last_match(spark):
    rules = [("x > 0", "positive"), ("x > 10", "large")]
    expr = f"array({expressions.first_match(rules)}, {expressions.last_match(rules, otherwise='string(x)')})"
    assert evaluate_expression(spark, "int", [20, -1, None], expr) == [
        ["positive", "large"],
        [None, "-1"],
        [None, None],
    ]


@pytest.mark.parametrize(
    ("inclusive", "bands"), [(True, [1, 1, 2, 3, None]), (False, [1, 2, 3, 3, None])]
)
def test_bucket_boundaries(spark, inclusive, bands):
    bucket_expr = expressions.bucket_ranges("x", [1, 5], [1, 2, 3], inclusive=inclusive)
    assert (
        evaluate_expression(spark, "double", [-1.0, 1.0, 5.0, 5.1, None], bucket_expr)
        == bands
    )


def test_sum_non_null_returns_null_only_when_all_terms_are_null(spark):
    pairs = [[1.0, 2.0], [None, 2.0], [None, None]]
    assert evaluate_expression(
        spark, "array<double>", pairs, expressions.sum_non_null("x[0]", "-x[1]")
    ) == [-1.0, -2.0, None]


def test_month_range_is_inclusive_and_time_zone_independent(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Hong_Kong"})
    timestamps = [
        datetime(2014, 5, 31, 23, 59, 59),
        datetime(2014, 6, 1),
        datetime(2014, 6, 30, 23, 59),
        datetime(2014, 7, 1),
    ]
    is_in_june = months.in_month_range("x", date(2014, 6, 15), date(2014, 6, 15))
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, is_in_june) == [
        False,
        True,
        True,
        False,
    ]


def test_calendar_differences_count_boundaries(spark):
    start = "DATE '2013-12-31'"
    diff_expr = (
        f"array({months.month_diff('x', start)}, {months.year_diff('x', start)})"
    )
    assert evaluate_expression(
        spark, "date", [date(2014, 1, 1), date(2013, 12, 1)], diff_expr
    ) == [[1, 1], [0, 0]]
    assert months.previous_month_end(date(2012, 3, 31)) == date(2012, 2, 29)


def test_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    df = derive_columns(
        spark.range(20_000), a=uniform_draw(1, "id"), b=uniform_draw(2, "id")
    )
    low, high, q1_fraction, correlation = df.selectExpr(
        "min(a)", "max(a)", "avg(int(a < 0.25))", "corr(a, b)"
    ).first()
    assert 0 <= low and high < 1
    assert q1_fraction == pytest.approx(0.25, abs=0.01)
    assert abs(correlation) < 0.03
