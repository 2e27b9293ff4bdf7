"""A logistic regression application scorecard, stored as a table of terms for scoring in Spark SQL.

The model uses L1 (lasso) regularization with a penalty that decreases with sample size. On small samples, only
significant predictors are selected alongside the bureau score; on large samples, the penalty is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from ballast.functions.expressions import derive_columns, literal, literal_table
from ballast.operators.joins import collect_settings
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import summarize
from ballast.scorecard.sample import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    RATIO_PREDICTORS,
)

# Amounts and ratios are long-tailed, so they are log-transformed.
LOG_SCALED_PREDICTORS = ("proven_income", *RATIO_PREDICTORS)
# Numeric predictors are clipped at this many standard deviations from their median.
Z_SCORE_CLIP = 3
# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
NORMAL_P5_P95_RANGE = 3.29
# Values are rounded to this many significant digits, regardless of magnitude, before computing quantiles.
QUANTILE_ROUNDING_DIGITS = 4
# Minimum share of the sample for a category to get its own term. This bounds the model size.
MIN_CATEGORY_SHARE = 0.05
# Minimum z-score of a predictor's effect for it to enter the model.
MIN_ENTRY_Z_SCORE = 2.0
# The bureau score is known to rank risk, so only this fraction of the penalty applies to it.
ANCHOR, ANCHOR_PENALTY = "bureau_score", 0.1

MAX_TERMS = 1_000
_TERM_SCHEMA = "predictor string, code string, logarithmic boolean, centre double, spread double, coefficient double"


def _scale_expr(predictor: str, log_scale: bool) -> str:
    value = f"IF(abs(double({predictor})) < double('inf'), double({predictor}), NULL)"
    return f"signum({value}) * log1p(abs({value}))" if log_scale else value


@dataclass(frozen=True)
class Term:
    """One term of the log-odds: a standardized numeric predictor, an indicator for ``code``, or the intercept."""

    predictor: str | None = None
    code: str | None = None
    logarithmic: bool = False
    centre: float = 0.0
    spread: float = 1.0
    coefficient: float = 0.0

    def feature(self) -> str:
        """Return the SQL expression for this term's feature value.

        The value is never null: missing numeric values are imputed with the median, and unseen categories get
        an indicator of 0.
        """
        if self.predictor is None:
            return "1D"
        if self.code is not None:
            return self._standardised(
                f"IF({self.predictor} = {literal(self.code)}, 1, 0)"
            )
        z_score = self._standardised(_scale_expr(self.predictor, self.logarithmic))
        return (
            f"greatest(least(coalesce({z_score}, 0), {Z_SCORE_CLIP}), -{Z_SCORE_CLIP})"
        )

    def _standardised(self, value: str) -> str:
        return f"({value} - {literal(self.centre)}) / {literal(self.spread)}"


@dataclass(frozen=True)
class Scorecard:
    """A fitted model that predicts an application's probability of default."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Scorecard:
        rows = collect_settings(table, "The scorecard", MAX_TERMS)
        rows.sort(key=lambda row: (row.predictor or "", row.code or ""))
        return cls(tuple(Term(**row.asDict()) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return literal_table(spark, [asdict(term) for term in self.terms], _TERM_SCHEMA)

    def score(self, applications: DataFrame) -> DataFrame:
        """Add ``pd``, the predicted probability of default."""
        log_odds = " + ".join(
            f"{literal(term.coefficient)} * {term.feature()}" for term in self.terms
        )
        return derive_columns(applications, pd=f"1 / (1 + exp(-({log_odds})))")


def _quantiles_expr(predictor: str) -> str:
    """Return a SQL expression for the predictor's 5th, 50th and 95th percentiles.

    Exact percentiles make the result independent of partitioning. Values are rounded first to bound cardinality.
    """
    value = _scale_expr(predictor, predictor in LOG_SCALED_PREDICTORS)
    rounding_step = f"power(10, floor(log10(greatest(abs({value}), 1e-300))) - {QUANTILE_ROUNDING_DIGITS - 1})"
    return f"percentile(rint({value} / {rounding_step}) * {rounding_step}, array(0.05, 0.5, 0.95))"


def _build_numeric_terms(stats: Row, predictors: Sequence[str]) -> list[Term]:
    """Build terms centred and scaled by quantiles, which are robust to sentinel values such as an age of 999."""
    quantiles = {name: stats[name] for name in predictors if stats[name]}
    return [
        Term(
            name,
            None,
            name in LOG_SCALED_PREDICTORS,
            centre=median,
            spread=(p95 - p5) / NORMAL_P5_P95_RANGE,
        )
        for name, (p5, median, p95) in quantiles.items()
        if p95 > p5
    ]


def _build_categorical_terms(training_set: DataFrame, row_count: int) -> list[Term]:
    categories = unpivot_groups(
        training_set,
        [],
        ({"predictor": literal(name), "code": name} for name in CATEGORICAL_PREDICTORS),
    )
    shares = summarize(
        categories.where("code IS NOT NULL"),
        ["predictor", "code"],
        share=f"count(*) / {row_count}",
    )
    frequent_categories = sorted(
        shares.where(f"share >= {MIN_CATEGORY_SHARE} AND share < 1").collect()
    )
    return [
        Term(name, code, False, share, math.sqrt(share * (1 - share)))
        for name, code, share in frequent_categories
    ]


def fit_scorecard(training_set: DataFrame, weight_expr: str = "1D") -> Scorecard:
    """Fit a scorecard that predicts ``bad``.

    Unless both classes are present, the model is intercept-only and predicts the bad rate, or 0 for empty input.
    """
    numeric_predictors = (*NUMERIC_PREDICTORS, *RATIO_PREDICTORS)
    stats = summarize(
        training_set,
        [],
        rows="count(*)",
        mass=f"coalesce(sum({weight_expr}), 0)",
        bad_mass=f"coalesce(sum(IF(bad, {weight_expr}, 0)), 0)",
        **{name: _quantiles_expr(name) for name in numeric_predictors},
    ).first()
    if stats.bad_mass in (0, stats.mass):
        return Scorecard((Term(coefficient=math.inf if stats.bad_mass else -math.inf),))

    bad_rate = stats.bad_mass / stats.mass
    terms = _build_numeric_terms(stats, numeric_predictors) + _build_categorical_terms(
        training_set, stats.rows
    )
    if not terms:
        return Scorecard((Term(coefficient=math.log(bad_rate / (1 - bad_rate))),))

    # Scaling a feature up shrinks its coefficient, which reduces its effective L1 penalty.
    scale_factors = [
        1 / ANCHOR_PENALTY if term.predictor == ANCHOR else 1.0 for term in terms
    ]
    features = ", ".join(
        f"{term.feature()} * {literal(factor)}"
        for term, factor in zip(terms, scale_factors)
    )
    examples = training_set.select(
        array_to_vector(expr(f"array({features})")).alias("features"),
        expr("double(bad) AS label"),
        expr(f"{weight_expr} AS weight"),
    )
    penalty = MIN_ENTRY_Z_SCORE * math.sqrt(bad_rate * (1 - bad_rate) / stats.mass)
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, weightCol="weight"
    )
    model = lasso.fit(examples)
    selected_terms = (
        replace(term, coefficient=float(coefficient) * factor)
        for term, coefficient, factor in zip(
            terms, model.coefficients.toArray(), scale_factors
        )
        if coefficient
    )
    return Scorecard((Term(coefficient=model.intercept), *selected_terms))


def compute_discrimination_metrics(
    scored: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the count, bad rate, mean ``pd``, ROC AUC, Gini and Kolmogorov-Smirnov statistic per group.

    Rows are ranked by ``pd`` rounded to four decimals, so each group's curve has at most 10,001 points.
    """
    pd_bins = summarize(
        derive_columns(scored, step="round(pd, 4)"),
        [*group_columns, "step"],
        ["pd"],
        goods="count_if(NOT bad)",
        bads="count_if(bad)",
    )
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    shares = derive_columns(
        pd_bins,
        goods_share=f"try_divide(goods, sum(goods) OVER ({partition_clause}))",
        bads_share=f"try_divide(bads, sum(bads) OVER ({partition_clause}))",
    )
    cumulative_shares = derive_columns(
        shares,
        goods_below=f"sum(goods_share) OVER ({partition_clause} ORDER BY step)",
        bads_below=f"sum(bads_share) OVER ({partition_clause} ORDER BY step)",
    )
    metrics = summarize(
        cumulative_shares,
        group_columns,
        forms="sum(goods + bads)",
        bad_rate="sum(bads) / sum(goods + bads)",
        mean_pd="sum(pd) / sum(goods + bads)",
        auc="sum(bads_share * (goods_below - goods_share / 2))",
        ks="max(abs(goods_below - bads_below))",
    )
    return derive_columns(metrics, gini="2 * auc - 1")
