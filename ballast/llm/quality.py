"""A rule-ensemble quality classifier over text statistics. Scoring runs in Spark without Python UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ballast.llm.rule_ensemble import RuleEnsemble, RuleSearchConfig
from ballast.llm.tables import (
    column,
    with_column_once,
    unique_column_name,
    text_or_empty,
)
from ballast.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 20_000


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = MAX_TRAINING_ROWS,
    search: RuleSearchConfig = RuleSearchConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble to documents labelled 1 (good) or 0. Features are derived from the text only.

    At most ``training_rows`` rows are sampled, by lowest id hash, and only their statistics are collected to the
    driver. Other label values, null ids and labels without a matching document are ignored. Labels are deduplicated,
    and a document with both labels counts towards both classes.
    """
    texts = documents.select(
        column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        column(id_column).alias("doc_id"),
        column(label_column).cast("double").alias("label"),
    )
    sample_order = xxhash64("doc_id"), col("label")
    valid_labels = (
        doc_labels.where("label IN (0, 1)")
        .distinct()
        .join(texts, "doc_id", "left_semi")
    )
    labelled = texts.join(
        broadcast(valid_labels.orderBy(*sample_order).limit(training_rows)), "doc_id"
    )
    doc_stats = labelled.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    sample = (
        doc_stats.orderBy(*sample_order, "statistics")
        .limit(training_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[1:]}
    return RuleEnsemble.fit(features, sample["label"].to_numpy(), search)


def score_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    to: str = "score",
) -> DataFrame:
    """Add or replace column ``to`` with the probability that each full text is good. Requires no shuffle.

    Null text is scored as empty text, whose statistics are all zero. Identical texts get the same score, and empty
    input yields no rows.
    """
    stats_column = unique_column_name(documents, f"_{to}_statistics")
    with_stats = with_column_once(
        documents, stats_column, text_statistics(text_or_empty(text_column))
    )
    return with_stats.withColumn(to, model.probability(column(stats_column))).drop(
        stats_column
    )
