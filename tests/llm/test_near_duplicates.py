import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ballast.llm import near_duplicates, queries
from ballast.llm.bag_minhash import Bags, compute_signatures
from ballast.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ballast.llm.tiles import into_tiles
from tests.llm.samples import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    components,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import get_final_plan, create_dataframe, values


def make_bags(*weights):
    entries = [
        (element * 7_919_000_003, weight)
        for bag in weights
        for element, weight in bag.items()
    ]
    elements, counts = zip(*entries)
    return Bags(
        np.array(elements, np.uint64),
        np.array(counts),
        np.array([len(bag) for bag in weights]),
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 10}),
        ({1: 3, 2: 20, 3: 5}, {1: 7, 2: 13, 4: 2}),
        ({1: 1_000_000, 2: 5}, {1: 700_001}),
        (dict.fromkeys(range(1, 900), 1), dict.fromkeys(range(100, 1_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    num_slots = 10_000
    expected = weighted_jaccard(Counter(left), Counter(right))
    left_sig, right_sig = compute_signatures(make_bags(left, right), num_slots)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        expected, abs=4 * np.sqrt(expected * (1 - expected) / num_slots)
    )


def test_union_signature_is_elementwise_minimum():
    left = Counter({1: 37, 2: 1, 3: 6})
    right = Counter({1: 5, 3: 7, 4: 1_000})
    left_sig, right_sig, union_sig = compute_signatures(
        make_bags(left, right, left | right), 125
    )
    assert np.array_equal(union_sig, np.minimum(left_sig, right_sig))
    assert np.array_equal(left_sig, compute_signatures(make_bags(left), 125)[0])


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for position, word in zip(
        random.Random(seed).sample(range(len(edited)), num_edits),
        words(num_edits, -seed),
    ):
        edited[position] = word
    return edited


def brute_force_duplicate_classes(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    bags = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    return components(
        len(texts),
        [(a, b) for a, b in pairs if weighted_jaccard(bags[a], bags[b]) >= 0.8],
    )


def test_clusters_match_brute_force_near_threshold_with_small_tiles(spark):
    chain = [words(120, 1)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, 100 + step))
    borderline = [
        apply_random_edits(words(150, 2), 1 + n % 4, 200 + n) for n in range(50)
    ]
    shared_prefix = [words(80, 3) + words(4 + n, 300 + n) for n in range(20)]
    at_threshold = [words(14, 4), words(12, 4), words(15, 5), words(12, 5)]
    repetitive = [words(6, 6) * repeats for repeats in (10, 11, 30, 40_000, 41_000)]
    texts = [
        *map(" ".join, chain + borderline + shared_prefix + at_threshold + repetitive),
        *EDGE_CASE_TEXTS,
        "X",
        "x y",
    ]
    random.Random(0).shuffle(texts)
    texts += texts[:5] * 3
    clusters = cluster_near_duplicates(
        with_clashing_columns(documents(spark, texts)), LshConfig(tile_bytes=30_000)
    )
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(brute_force_duplicate_classes(texts))
    ]
    assert values(clusters, "doc_id class_id kept") == expected


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = " ".join(words(90, 1))
    other_text = " ".join(words(90, 2))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other_text),
        (None, "alone"),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(create_dataframe(spark, "doc_id long, text string", rows))
    )
    assert deduplicated.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    expected = [(3, text + " more"), (3, other_text), (None, "alone"), (9, None)]
    assert Counter(values(deduplicated, "doc_id text")) == Counter(expected)
    passthrough_plan, tie_break_plan = get_final_plan(deduplicated).split(
        "ArrowEvalPython"
    )[:2]
    assert "Exchange" not in passthrough_plan and "Exchange" in tie_break_plan


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_templated_pages_skip_pairwise_comparison_without_missing_duplicates(
    spark, tmp_path, monkeypatch
):
    template = words(300, 1)
    pages = [template + words(55, 1_000 + n) for n in range(200)]
    pages += [
        apply_random_edits(pages[0], 2, 7),
        template + words(30, 2),
        template + words(40, 3),
        template[:250],
    ]
    texts = [" ".join(page) for page in pages]
    tiling_inputs = []
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def spy_into_tiles(members, *args, **kwargs):
        tiling_inputs.append(members)
        return into_tiles(members, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "into_tiles", spy_into_tiles)
    class_ids = values(
        queries.near_duplicates(spark, str(tmp_path)), "class_id", by="doc_id"
    )
    assert class_ids == brute_force_duplicate_classes(texts) and class_ids[200:] == [
        0,
        201,
        201,
        203,
    ]
    for members in tiling_inputs:
        non_guest_counts = members.where("NOT guest").groupBy("bucket", "band").count()
        assert (
            max(values(non_guest_counts, "count"))
            <= near_duplicates.LARGE_BUCKET_THRESHOLD
        )
    assert (
        max(values(tiling_inputs[-1].groupBy("bucket", "band").count(), "count")) > 100
    )
