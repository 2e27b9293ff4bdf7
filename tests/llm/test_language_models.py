import math
from collections import Counter

import numpy as np
import pytest

from ballast.llm.context_tree import ContextTree, SubtreePartitioning
from ballast.llm.queries import language_model_scores
from ballast.llm.statements import WORD_BASELINE_SCORES
from ballast.llm.word_baseline import WordBaseline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

TRAINING_TEXTS = ["abab abab Abba", "abab abab Abba", "cabbage é", None, "b" * 60]


def bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes reversed, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events, depth):
    """Compute the context tree weighting (CTW) probability of (context, bit) events using sequential KT estimates."""
    estimate, bit_counts = 1.0, Counter()
    for _, bit in events:
        estimate *= (bit_counts[bit] + 0.5) / (bit_counts.total() + 1)
        bit_counts[bit] += 1
    if not depth:
        return estimate
    branches = (
        [(c[1:], bit) for c, bit in events if c[0] == byte]
        for byte in {c[0] for c, _ in events}
    )
    return (
        estimate
        + math.prod(weighted_probability(branch, depth - 1) for branch in branches)
    ) / 2


def reference_code_length(text, training_texts, depth):
    history = [
        event
        for example in training_texts
        for event in bits_with_context(example, depth)
    ]
    bits = 0.0
    for (node, context, bit), count in Counter(bits_with_context(text, depth)).items():
        node_events = [(c, b) for n, c, b in history if n == node]
        probability = weighted_probability(
            [*node_events, (context, bit)], depth
        ) / weighted_probability(node_events, depth)
        bits -= count * math.log2(probability)
    return bits


@pytest.mark.parametrize(
    ("depth", "common", "most_heavy"), [(2, 1, 4_096), (4, 60, 4_096), (3, 60, 15)]
)
def test_code_lengths_match_reference_for_any_subtree_partitioning(
    spark, depth, common, most_heavy
):
    texts = [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, "abba " * 3_000]
    tree = ContextTree.fit(
        with_clashing_columns(documents(spark, TRAINING_TEXTS)),
        depth=depth,
        most_heavy=most_heavy,
    )
    assert bool(tree.grouping.heavy) == (depth > 2)
    docs = documents(spark, texts)
    scored = values(
        tree.score(with_clashing_columns(docs.union(docs)), common=common),
        "doc_id n_bytes bits",
    )
    expected = [
        (
            n,
            len((text or "").encode()) + 1,
            reference_code_length(text, TRAINING_TEXTS, depth),
        )
        for n, text in enumerate(texts)
    ]
    np.testing.assert_allclose(scored, sorted(2 * expected), rtol=1e-8)


def test_to_score_texts_do_not_affect_fit_and_reuse_precomputed_weights(
    spark, monkeypatch
):
    docs_to_score = documents(spark, EDGE_CASE_TEXTS)
    tree = ContextTree.fit(
        documents(spark, TRAINING_TEXTS), most_heavy=15, to_score=docs_to_score
    )
    monkeypatch.setattr(SubtreePartitioning, "map", None)
    expected = [
        reference_code_length(text, TRAINING_TEXTS, 4) for text in EDGE_CASE_TEXTS
    ]
    np.testing.assert_allclose(
        values(tree.score(docs_to_score, common=60), "bits", by="doc_id"),
        expected,
        rtol=1e-8,
    )


def test_untrained_tree_scores_eight_bits_per_byte_for_any_text_length(spark):
    tree = ContextTree.fit(documents(spark, []))
    assert values(
        tree.score(documents(spark, [None, "é" * 1_500_000])), "bits_per_byte"
    ) == pytest.approx([8, 8])
    assert tree.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "training", [[], [*TRAINING_TEXTS, *EDGE_CASE_TEXTS[:6], prose(200, 1), "y" * 99]]
)
def test_word_baseline_matches_reference_unigram_model(spark, training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    texts = [*EDGE_CASE_TEXTS, prose(300, 1), "ABAB " + "y" * 99]
    scored = WordBaseline.fit(documents(spark, training)).score(
        documents(spark, texts), common=100
    )
    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for tokens in map(tokenize, texts)
    ]
    np.testing.assert_allclose(
        values(scored, "n_tokens n_known log10_probability", by="doc_id"),
        expected,
        rtol=1e-9,
    )


def test_query_matches_baseline_sql_and_compresses_held_out_texts(spark, tiny_data):
    scored = language_model_scores(spark, tiny_data).toArrow()
    assert_same_rows(
        scored.drop_columns(["score", "bits_per_byte"]),
        query_corpus(tiny_data, WORD_BASELINE_SCORES),
    )
    assert np.median(scored.filter(scored["held_out"])["bits_per_byte"]) < 3
