import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size, split

from ballast.llm.prefix_trie import PrefixTrie, digest_turns
from ballast.llm.queries import conversation_trie
from tests.llm.samples import (
    TRIE_COLUMNS,
    group_turns_by_conversation,
    brute_force_trie,
    with_clashing_columns,
)
from tests.support import create_dataframe, values

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def make_random_conversations(count, seed):
    """Generate conversations from few distinct turns so they share long prefixes. Every third one is identical."""
    rng, rows = random.Random(seed), []
    for conv_index in range(count):
        conv_rng = random.Random(0) if conv_index % 3 == 0 else rng
        for turn in range(conv_rng.randrange(1, 10)):
            rows.append(
                (
                    7 * conv_index - 50,
                    3 * turn,
                    "user",
                    conv_rng.choices(["hi", "yes 🙂", ""], [8, 2, 1])[0],
                )
            )
    rng.shuffle(rows)
    return rows


def test_trie_matches_worked_example(spark):
    rows = [
        (1, 0, "user", "Hello"),
        (1, 1, "bot", "Hi"),
        (2, 0, "user", "Hello"),
        (3, 0, "user", "Hello"),
    ]
    rows += [(3, 1, "bot", "Hi"), (3, 2, "user", "Bye"), (4, 0, "bot", "Hello")]
    trie = PrefixTrie.of(create_dataframe(spark, SCHEMA, rows))
    assert values(
        trie.nodes,
        "depth conv_id parent_conv_id n_convs n_children n_leaves saved_tokens",
    ) == [
        (0, 1, None, 4, 2, 2, 12),
        (1, 1, 1, 3, 1, 1, 12),
        (1, 4, 1, 1, 0, 1, 0),
        (2, 1, 1, 2, 1, 1, 2),
        (3, 3, 1, 1, 0, 1, 0),
    ]
    assert values(trie.ends, "depth conv_id ended") == [
        (1, 1, [2]),
        (1, 4, [4]),
        (2, 1, [1]),
        (3, 3, [3]),
    ]


@pytest.mark.parametrize(
    ("band_turns", "chunk_rows"), [(512, 4_096), (512, 1), (4, 7), (3, 4_096)]
)
def test_trie_matches_brute_force_for_any_band_and_chunk_size(
    spark, band_turns, chunk_rows
):
    rows = make_random_conversations(200, band_turns + chunk_rows)
    trie = PrefixTrie.of_turns(
        digest_turns(create_dataframe(spark, SCHEMA, rows)), band_turns, chunk_rows
    )
    assert values(trie.with_end_digests(), TRIE_COLUMNS) == brute_force_trie(
        group_turns_by_conversation(rows)
    )
    assert max(map(len, values(trie.ends, "ended"))) <= chunk_rows


def test_trie_handles_nulls_ties_duplicates_and_long_inputs(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, None, None),
        (1, 5, "a", "bc"),
        (2, -9, "", ""),
        (2, 2**40, "ab", "c"),
        (3, 0, "z", "tie"),
    ]
    rows += [
        (3, 0, "a", "tie"),
        (3, 0, "a", "tie"),
        (4, 0, "u", long_text),
        (5, 0, "u", long_text),
        (6, 0, "u", long_text + "!"),
    ]
    rows += [
        (conv_id, 11 * turn, "u", "again")
        for conv_id, num_turns in ((7, 1_100), (8, 1_024))
        for turn in range(num_turns)
    ]
    conversations = with_clashing_columns(
        create_dataframe(spark, SCHEMA, [*rows, (None, 0, "u", "lost")])
    )
    assert values(
        PrefixTrie.of(conversations).with_end_digests(), TRIE_COLUMNS
    ) == brute_force_trie(group_turns_by_conversation(rows))


def test_trie_supports_custom_token_counter(spark):
    conversations = create_dataframe(
        spark,
        SCHEMA,
        [(conv_id, 0, "user", "three short words") for conv_id in range(5)],
    )
    trie = PrefixTrie.of_turns(
        digest_turns(conversations, lambda text: size(split(text, " ")))
    )
    assert values(trie.nodes, "saved_tokens") == [12, 12]


def test_empty_input_produces_no_nodes(spark):
    assert (
        PrefixTrie.of(create_dataframe(spark, SCHEMA, [])).with_end_digests().isEmpty()
    )


def test_query_matches_brute_force_trie(spark, tiny_data):
    rows = zip(
        *pq.read_table(f"{tiny_data}/conversations.parquet").to_pydict().values()
    )
    assert values(
        conversation_trie(spark, tiny_data), TRIE_COLUMNS
    ) == brute_force_trie(group_turns_by_conversation(rows))
