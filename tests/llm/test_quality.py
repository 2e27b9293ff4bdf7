import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, struct

from ballast.llm.quality import fit_quality, score_quality
from ballast.llm.queries import quality_scores, read_table, training_labels
from ballast.llm.rule_ensemble import RuleEnsemble, lasso_logistic
from ballast.llm.text_statistics import text_statistics
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import get_final_plan, create_dataframe, values

LABEL_SCHEMA = "doc_id long, quality int"


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(500), rng.random((500, 30)) < 0.4])
    labels = (design[:, 1] + design[:, 2] + rng.normal(0, 0.5, 500) > 1).astype(float)
    weights = lasso_logistic(design, labels, 0.02)
    gradient = (labels - 1 / (1 + np.exp(-design @ weights))) @ design / 500
    active_set = np.flatnonzero(weights)[1:]
    assert {1, 2} <= set(active_set) and len(active_set) < 8
    assert gradient[[0, *active_set]] == pytest.approx(
        [0, *0.02 * np.sign(weights[active_set])], abs=1e-4
    )
    assert np.abs(gradient[weights == 0]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_and_compiles_to_spark(spark):
    features = np.random.default_rng(1).random((900, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 1] <= 0.6)
    model = RuleEnsemble.fit(
        dict(zip("xyz", features[:600].T)), labels[:600].astype(float)
    )
    assert len(model.weights) < 15 and " and " in str(model)
    held_out = create_dataframe(
        spark, "n int, x double, y double, z double", zip(range(300), *features[600:].T)
    )
    scores = values(
        held_out.withColumn("p", model.probability(struct(*"xyz"))), "p", by="n"
    )
    assert np.mean((np.array(scores) > 0.5) == labels[600:]) > 0.97


def test_text_statistics_match_worked_example(spark):
    text = lit("Go go, go!\n#1 go\n\n#1 go")
    stats = spark.range(1).select(text_statistics(text).alias("s")).first().s
    assert (stats.words, stats.word_length, stats.word_variety) == (7, 16 / 7, 5 / 7)
    assert (stats.distinct_line_share, stats.capital_share, stats.symbols_per_word) == (
        2 / 3,
        1 / 16,
        2 / 7,
    )


def test_word_variety_and_doubled_word_share_are_length_invariant(spark):
    docs = documents(spark, ["a a b c d " * 10, "a a b c d " * 1_000])
    stats = docs.select(text_statistics(col("text")).alias("s")).select("s.*")
    assert values(stats, "word_variety doubled_word_share") == 2 * [(4 / 50, 1 / 5)]


def test_fit_ignores_invalid_and_duplicate_labels_and_edge_case_texts_are_scored(spark):
    docs = with_clashing_columns(
        documents(spark, [(prose if n % 2 else junk)(30 + n, n) for n in range(60)])
    )
    labels = [(n, n % 2) for n in range(60)]
    model = fit_quality(
        docs, create_dataframe(spark, LABEL_SCHEMA, labels), training_rows=50
    )
    dirty_labels = create_dataframe(
        spark,
        LABEL_SCHEMA,
        labels[::-1] + labels[:9] + [(None, 1), (3, None), (4, 7), (999, 0)],
    )
    assert (
        fit_quality(
            docs.repartition(3), with_clashing_columns(dirty_labels), training_rows=50
        )
        == model
    )

    texts = [
        prose(60, 99),
        prose(2_000, 97),
        junk(60, 99),
        junk(200_000, 98),
        *EDGE_CASE_TEXTS,
    ]
    scored = score_quality(with_clashing_columns(documents(spark, texts)), model)
    good, long_good, bad, long_bad, null, empty, *others = values(
        scored, "score", by="doc_id"
    )
    assert min(good, long_good) > 0.9 and max(bad, long_bad) < 0.1
    assert null == empty and all(0 < score < 1 for score in others)
    plan = get_final_plan(scored.where("score > 0.3"))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("aggregate(") == 1
    )


def test_model_fit_on_empty_input_predicts_probability_one_half(spark):
    model = fit_quality(documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, []))
    assert values(score_quality(documents(spark, ["any"]), model), "score") == [0.5]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_query_has_high_per_class_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = predictions.groupBy("quality").agg(
        expr("avg(int(predicted = quality)) AS recall")
    )
    assert min(values(recalls, "recall")) >= 0.9


def test_query_matches_row_by_row_rule_evaluation(spark, tiny_data):
    docs = read_table(spark, tiny_data, "documents")
    model = fit_quality(docs, training_labels(spark, tiny_data))
    expected = []
    for doc_id, stats in values(
        docs.withColumn("statistics", text_statistics(col("text"))), "doc_id statistics"
    ):
        matched_rules = (
            rule
            for rule in model.weights
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        )
        score = 1 / (
            1
            + math.exp(
                -model.intercept - sum(model.weights[rule] for rule in matched_rules)
            )
        )
        expected.append(
            (
                doc_id,
                zlib.crc32(b"%d" % doc_id) % 5 == 0,
                pytest.approx(score),
                int(score >= 0.3),
            )
        )
    assert (
        model.weights
        and values(quality_scores(spark, tiny_data), "doc_id held_out score predicted")
        == expected
    )
