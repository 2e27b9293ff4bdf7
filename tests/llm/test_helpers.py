from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from ballast.llm.sieve import BloomFilter
from ballast.llm.tiles import into_tiles
from ballast.llm.words import SPLIT_AT_WHITESPACE, Words
from tests.support import create_dataframe


@given(
    st.lists(st.text("aAb\0 \n", max_size=60).map(str.encode), min_size=1),
    st.integers(1, 3),
)
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes, _ = Words(texts, SPLIT_AT_WHITESPACE).shingles(width)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select(xxhash64("id")).toArrow()[0].to_numpy()
    matched_indices = BloomFilter(spark.range(5_000), xxhash64("id")).passes(keys)
    assert (
        np.array_equal(matched_indices[:5_000], np.arange(5_000))
        and len(matched_indices) < 5_050
    )


def test_each_pair_with_a_non_guest_appears_in_exactly_one_bounded_tile(spark):
    members = [("hot", node, 1, node >= 30) for node in range(200)] + [
        ("lone", 1, 1, False),
        ("guests", 1, 1, True),
    ]
    tiles = into_tiles(
        create_dataframe(
            spark, "name string, node long, load long, guest boolean", members
        ),
        ["name"],
        10,
    )
    left, right = defaultdict(list), defaultdict(list)
    for row in tiles.collect():
        left[row.tile] += [row.node] * row.on_left
        right[row.tile] += [row.node] * row.on_right
    pairs_by_tile = (
        combinations(left[t], 2) if t.low == t.high else product(left[t], right[t])
        for t in left
    )
    pair_counts = Counter(
        tuple(sorted(pair)) for tile_pairs in pairs_by_tile for pair in tile_pairs
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(200), 2) if pair[0] < 30
    )
    assert max(map(len, [*left.values(), *right.values()])) < 25
