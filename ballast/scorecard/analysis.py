"""Scorecard development and monitoring analyses: roll rates, vintages, weight of evidence and population stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, literal, select_columns
from ballast.operators.ranking import running_totals, with_range_chunks
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import frequency, summarize
from ballast.scorecard.sample import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

WORST_STATE = 5
NUMERIC_BINS = 5


def roll_rates(panel: DataFrame) -> DataFrame:
    """Compute transition rates between delinquency states (cycles due) across consecutive calendar months."""
    states = derive_columns(
        panel.where("cycles_due IS NOT NULL"),
        to_state=f"least(greatest(cycles_due, 0), {WORST_STATE})",
    )
    window = "OVER (PARTITION BY application_id ORDER BY month_on_book)"
    transitions = derive_columns(
        states,
        from_state=f"IF(lag(month_on_book) {window} = month_on_book - 1, lag(to_state) {window}, NULL)",
    )
    counts = frequency(
        transitions.where("from_state IS NOT NULL"), ["from_state"], ["to_state"]
    )
    return counts.selectExpr(
        "from_state", "to_state", "rows AS moves", "share_within AS rate"
    )


def vintage_bad_rates(panel: DataFrame) -> DataFrame:
    """Compute the cumulative bad rate of each booking quarter by month on book.

    Each application contributes up to two events (first bad month, last observed month) instead of one row per month.
    """
    applications = summarize(
        panel,
        ["application_id"],
        vintage="trunc(min(report_month), 'quarter')",
        last_month="max(month_on_book)",
        first_bad="min(IF(bad, month_on_book, NULL))",
    )
    events = unpivot_groups(
        applications,
        ["vintage"],
        [
            {"month": "last_month", "ended": "1", "went_bad": "0"},
            {"month": "first_bad", "ended": "0", "went_bad": "1"},
        ],
    )
    monthly_events = summarize(
        events.where("month IS NOT NULL"), ["vintage", "month"], ["ended", "went_bad"]
    )
    curves = summarize(
        monthly_events,
        ["vintage"],
        longest="max(month)",
        events="map_from_entries(collect_list((month, (ended, went_bad))))",
    )
    months = curves.selectExpr(
        "vintage", "events", "explode(sequence(1, longest)) AS month_on_book"
    )
    ended_count, bad_count = (
        f"coalesce(events[month_on_book].{name}, 0)" for name in ("ended", "went_bad")
    )
    counts = derive_columns(
        months,
        applications=f"sum({ended_count}) OVER (PARTITION BY vintage)",
        observed=f"sum({ended_count}) OVER (PARTITION BY vintage ORDER BY month_on_book DESC)",
        bads=f"sum({bad_count}) OVER (PARTITION BY vintage ORDER BY month_on_book)",
    )
    return derive_columns(counts, bad_rate="bads / applications").drop("events")


def _unpivot_predictors(
    applications: DataFrame,
    id_col: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per application and ``predictor``, with a categorical ``code`` or a numeric ``value``."""
    return unpivot_groups(
        applications,
        [id_col],
        [
            {"predictor": literal(name), "code": name, "value": "double(NULL)"}
            for name in categorical
        ]
        + [
            {
                "predictor": literal(name),
                "code": "string(NULL)",
                "value": f"double({name})",
            }
            for name in numeric
        ],
    )


def characteristic_analysis(
    sample: DataFrame,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    numeric: Sequence[str] = NUMERIC_PREDICTORS,
    bins: int = NUMERIC_BINS,
) -> DataFrame:
    """Compute the weight of evidence and information value of each predictor's bins.

    Each category gets its own bin. Numeric values use exact quantile bins that never split ties, and nulls get a
    separate bin.
    """
    observations = _unpivot_predictors(sample, "bad", categorical, numeric)
    value_counts = summarize(
        observations,
        ["predictor", "code", "value"],
        goods="count_if(NOT bad)",
        bads="count_if(bad)",
    )
    cumulative = running_totals(
        with_range_chunks(value_counts, col("predictor"), col("value"), col("code")),
        ["predictor"],
        "value, code",
        "chunk",
        {
            "rows": "IF(value IS NULL, 0, goods + bads)",
            "goods": "goods",
            "bads": "bads",
        },
    )
    quantile = f"string(1 + {bins} * (running_rows - goods - bads) DIV total_rows)"
    # Smooth each count by adding 0.5, so that a bin with no goods or no bads has a finite weight of evidence.
    shares = summarize(
        derive_columns(cumulative, bin=f"IF(value IS NULL, code, {quantile})"),
        ["predictor", "bin"],
        ["goods", "bads"],
        good_share="try_divide(sum(goods) + 0.5D, max(total_goods))",
        bad_share="try_divide(sum(bads) + 0.5D, max(total_bads))",
    )
    woe_df = derive_columns(
        derive_columns(shares, woe="ln(good_share / bad_share)"),
        information="(good_share - bad_share) * woe",
    )
    return select_columns(woe_df, "predictor bin goods bads woe information")


def population_stability(
    applications: DataFrame,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    numeric: Sequence[str] = NUMERIC_PREDICTORS,
    bins: int = NUMERIC_BINS,
) -> DataFrame:
    """Compute the population stability index (``psi``) per ``quarter`` and predictor, with each bin's contribution.

    Applications with a null quarter form the baseline, whose exact quantiles define the numeric bins for all quarters.
    As a rule of thumb, an index above 0.25 calls for a refit.
    """
    observations = _unpivot_predictors(applications, "quarter", categorical, numeric)
    value_counts = summarize(
        observations, ["predictor", "code", "value", "quarter"], forms="count(*)"
    )
    # The baseline sorts last among ties, so only strictly smaller baseline values precede each row.
    weighted = derive_columns(
        value_counts, baseline="IF(quarter IS NULL AND value IS NOT NULL, forms, 0)"
    )
    order = ("value", "baseline", "code", "quarter")
    chunked = with_range_chunks(weighted, "predictor", *order)
    cumulative = running_totals(
        chunked, ["predictor"], ", ".join(order), "chunk", {"rows": "baseline"}
    )
    quantile = f"string(least(1 + {bins} * (running_rows - baseline) DIV greatest(total_rows, 1), {bins}))"
    binned = derive_columns(cumulative, bin=f"IF(value IS NULL, code, {quantile})")
    bin_counts = materialize(
        summarize(binned, ["quarter", "predictor", "bin"], ["forms"]), "stability"
    )

    recent = bin_counts.where("quarter IS NOT NULL").withColumnRenamed(
        "forms", "actual"
    )
    baseline = bin_counts.where("quarter IS NULL").selectExpr(
        "predictor", "bin", "forms AS expected"
    )
    baseline_by_quarter = baseline.join(
        recent.select("quarter", "predictor").distinct(), "predictor"
    )
    counts = summarize(
        recent.unionByName(baseline_by_quarter, allowMissingColumns=True),
        ["quarter", "predictor", "bin"],
        **{name: f"coalesce(sum({name}), 0)" for name in ("expected", "actual")},
    )
    window = "OVER (PARTITION BY quarter, predictor)"
    expected_share, actual_share = (
        f"try_divide({name} + 0.5D, sum({name}) {window})"
        for name in ("expected", "actual")
    )
    contributions = derive_columns(
        counts,
        contribution=f"({actual_share} - {expected_share}) * ln({actual_share} / {expected_share})",
    )
    return derive_columns(contributions, psi=f"sum(contribution) {window}")
