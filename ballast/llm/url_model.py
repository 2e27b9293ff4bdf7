"""URL classifier based on the likelihood ratio of two byte-level language models, in pure Spark SQL.

Accepted and rejected URLs each get a variable-order Markov model over their UTF-8 bytes, with Witten-Bell smoothing.
N-grams below a minimum relative frequency in their class are pruned and back off to shorter contexts. Every substring
of a retained n-gram is also retained, so the log-likelihood is a sum of one weight per n-gram. The two models can
therefore be merged into one table of weight differences, and scoring takes a single join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, exp, lit

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.tables import fingerprint, unique_column_name, text_or_empty
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# URL boundary markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256
# Examples are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5
# Calibration bins log ratios in steps of 1/64. They lie within a few hundred of zero, which bounds the rows collected.
CALIBRATION_GRID = 64
MAX_WEIGHTS = 4_000_000


@dataclass(frozen=True)
class UrlModel:
    """N-gram weights (``gram``, ``weight``) and the logistic calibration that maps log ratios to probabilities."""

    weights: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        rejected: Column,
        url_column: str = "url",
        order: int = 5,
        min_share: float = 1e-5,
    ) -> UrlModel:
        """Fit the model on rows where ``rejected`` is not null, deduplicating URLs within each class.

        N-grams have up to ``order`` bytes. Each class retains at most 1 / ``min_share`` n-grams per length, which
        bounds the table broadcast during scoring. A class with no examples gets a uniform distribution over bytes.
        If either class has no held-out examples, the uncalibrated log ratio is used as the log-odds.
        """
        if order < 1 or min_share * MAX_WEIGHTS < 2 * order:
            raise ValueError(
                f"order must be positive, and 2 * order / min_share at most {MAX_WEIGHTS}"
            )
        labelled = (
            examples.select(
                _add_boundary_markers(url_column).alias("url"),
                rejected.alias("rejected"),
            )
            .dropna()
            .distinct()
        )
        labelled = materialize(
            derive_columns(
                labelled, held_out=f"pmod(xxhash64(url), {CALIBRATION_FOLDS}) = 0"
            ),
            "urls",
        )
        counts = materialize(
            _count_ngrams(labelled.where("NOT held_out"), order), "url-grams"
        )
        weights = materialize(_compute_ngram_weights(counts, min_share), "url-weights")
        held_out = labelled.where("held_out").withColumn("key", fingerprint(col("url")))
        ratios = _log_ratios(held_out, ["key", "rejected"], weights, order)
        ratio_bin = F.round(col("log_ratio") * CALIBRATION_GRID) / CALIBRATION_GRID
        return cls(
            weights,
            order,
            *_platt_scaling(
                sorted(ratios.groupBy(ratio_bin, "rejected").count().collect())
            ),
        )

    def score(self, df: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``log_ratio`` and ``reject_probability``, replacing any columns of those names.

        The ratio is the log-likelihood as a rejected URL less that as an accepted one, per byte, the end included.
        A null URL is empty. Each distinct URL is scored once.
        """
        key_column = unique_column_name(df, "_url")
        ratio_column = unique_column_name(df, "_ratio")
        urls = (
            df.select(_add_boundary_markers(url_column).alias("url"))
            .distinct()
            .withColumn(key_column, fingerprint(col("url")))
        )
        ratios = _log_ratios(
            urls, [key_column], self.weights, self.order
        ).withColumnRenamed("log_ratio", ratio_column)
        scored = lookup(
            df.withColumn(key_column, fingerprint(_add_boundary_markers(url_column))),
            ratios,
            key_column,
        )
        probability = 1 / (1 + exp(-self.slope * col(ratio_column) - self.intercept))
        return scored.withColumns(
            {"log_ratio": col(ratio_column), "reject_probability": probability}
        ).drop(key_column, ratio_column)


def _add_boundary_markers(url_column: str) -> Column:
    return concat(lit(START), text_or_empty(url_column).cast("binary"), lit(END))


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the longest n-gram ending at each predicted byte, then propagate those counts to its suffixes."""
    longest_ngrams = labelled.selectExpr(
        "*", "explode(sequence(2, length(url))) AS last"
    ).selectExpr(
        "rejected",
        f"substring(url, greatest(last - {order - 1}, 1), least(last, {order})) AS gram",
    )
    counts = summarize(longest_ngrams, ["rejected", "gram"], seen="count(*)")
    suffixes = counts.selectExpr("*", "explode(sequence(1, length(gram))) AS first")
    return summarize(
        derive_columns(suffixes, gram="substring(gram, first)"),
        ["rejected", "gram"],
        seen="sum(seen)",
    )


def _compute_ngram_weights(counts: DataFrame, min_share: float) -> DataFrame:
    """Convert P(byte | context) = own + backoff * P(byte | shorter context) into additive log weights.

    Each occurrence of a context adds its log backoff weight, and each retained n-gram adds its gain over backing off.
    """
    counts = derive_columns(counts, context="substring(gram, 1, length(gram) - 1)")
    totals = summarize(
        counts.where("length(gram) = 1"), ["rejected"], total="sum(seen)"
    )
    context_window = "OVER (PARTITION BY rejected, context)"
    probabilities = derive_columns(
        counts.join(broadcast(totals), "rejected"),
        own=f"IF(seen >= total * {min_share!r}D, seen, 0) / sum(seen + 1) {context_window}",
        backoff=f"sum(IF(seen >= total * {min_share!r}D, 1, seen + 1)) {context_window} / sum(seen + 1) {context_window}",
    )
    frequent_ngrams = probabilities.where("own > 0")
    suffixes = frequent_ngrams.selectExpr(
        "rejected", "gram AS whole", "explode(sequence(1, length(gram))) AS first"
    )
    backoff_chains = summarize(
        derive_columns(suffixes, gram="substring(whole, first)").join(
            broadcast(frequent_ngrams), ["rejected", "gram"]
        ),
        ["rejected", "whole"],
        steps="array_sort(collect_list(struct(length(gram), own, backoff)))",
    )
    lower_order_prob = f"aggregate(slice(steps, 1, size(steps) - 1), 1D / {ALPHABET_SIZE}, (p, step) -> step.own + step.backoff * p)"
    ngram_weights = derive_columns(
        backoff_chains, last="element_at(steps, -1)"
    ).selectExpr(
        "rejected",
        "whole AS gram",
        f"log1p(last.own / (last.backoff * {lower_order_prob})) AS weight",
    )
    backoff_weights = summarize(
        frequent_ngrams, ["rejected", "context"], weight="ln(min(backoff))"
    ).withColumnRenamed("context", "gram")
    return summarize(
        ngram_weights.unionByName(backoff_weights),
        ["gram"],
        weight="sum(IF(rejected, weight, -weight))",
    )


def _log_ratios(
    urls: DataFrame, keys: Sequence[str], weights: DataFrame, order: int
) -> DataFrame:
    """Sum each distinct URL's n-gram weights, normalised by length. The empty context counts once per predicted byte."""
    # Repartition explicitly, or Spark would coalesce by pre-explode size. The aggregation reuses this shuffle.
    urls = urls.repartition(
        int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    starts = urls.selectExpr(
        *keys,
        "url",
        "length(url) - 1 AS predicted",
        "explode(sequence(1, length(url))) AS first",
    )
    spans = starts.selectExpr(
        "*",
        f"explode(sequence(int(first = 1), least({order}, predicted + 2 - first))) AS size",
    )
    weighted = derive_columns(spans, gram="substring(url, first, size)").join(
        broadcast(weights), "gram", "left"
    )
    return summarize(weighted, keys, log_ratio="coalesce(sum(weight / predicted), 0)")


def _platt_scaling(histogram: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit a logistic curve to ``(ratio, rejected, count)`` bins by Newton's method and return its slope and intercept.

    Targets are smoothed as in Platt (1999), which keeps the coefficients finite when the classes are separable.
    """
    class_counts = {
        label: sum(count for _, rejected, count in histogram if rejected == label)
        for label in (False, True)
    }
    if not all(class_counts.values()):
        return 1.0, 0.0
    targets = {
        False: 1 / (class_counts[False] + 2),
        True: 1 - 1 / (class_counts[True] + 2),
    }
    slope = intercept = 0.0
    for _ in range(100):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = 1e-6
        for ratio, rejected, count in histogram:
            probability = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            residual = count * (targets[rejected] - probability)
            variance = count * probability * (1 - probability)
            grad_slope = grad_slope + residual * ratio
            grad_intercept = grad_intercept + residual
            hess_slope = hess_slope + variance * ratio**2
            hess_intercept = hess_intercept + variance
            hess_cross += variance * ratio
        determinant = hess_slope * hess_intercept - hess_cross**2
        if determinant <= 0:
            break
        slope += (
            (hess_intercept * grad_slope - hess_cross * grad_intercept)
            / determinant
            / 2
        )
        intercept += (
            (hess_slope * grad_intercept - hess_cross * grad_slope) / determinant / 2
        )
    return slope, intercept
