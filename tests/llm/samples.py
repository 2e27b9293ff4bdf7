"""Small test corpora and helpers. All text in this directory is synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  Leading and trailing  ",
    "NUL\x00and\x1cother\x7fcontrols\x0b\x0c",
    "ÉCOLE école\u00a0Straße İstanbul 日本語のテキスト 🙂🙂 e\u0301",
    "it's 1,234.5 and they'll go\n\n\nnext\u2028line",
]

# Column names that collide with the operators' output or temporary columns, or that need quoting.
CLASHING_COLUMNS = """
    Score key node row fingerprint count n_words class_id shard slot host rule _order _range _before _url _ratio
    _address _fingerprint _place _key__url_ _document _quality _score_statistics capture original is_full a.b
    vector permutation tile rank depth step path chunk alignment row_id
""".split()

TRIE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_dataframe(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("mine"))
        | {"row_id": expr("map('not', 'hashable')")}
    )


def words(count: int, seed: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words of 2 to 20 characters."""
    rng = random.Random(seed)
    return [
        f"w{n:x}" * (1 + n % 3)
        for n in (rng.randrange(vocab_size) for _ in range(count))
    ]


def prose(count: int, seed: int) -> str:
    """Generate ``count`` random words, grouped into nine-word sentences."""
    tokens = words(count, seed, 3_000)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: all uppercase, symbol-heavy, or a single repeated word."""
    tokens = prose(count, seed).split()
    variants = (
        [f"{word.upper()}!!" for word in tokens],
        [f"{word}###" for word in tokens],
        tokens[:1] * count,
    )
    return " ".join(variants[seed % 3])


def components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the lowest node id in each node's connected component."""
    component_ids = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((component_ids[left], component_ids[right]))
        component_ids = [low if root == high else root for root in component_ids]
    return component_ids


def group_turns_by_conversation(
    rows: Iterable[tuple],
) -> dict[int, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` turns per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected ``TRIE_COLUMNS`` row for each distinct conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = sum(saved_tokens for _, saved_tokens in child_stats) + (
            (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, saved_tokens))
    return sorted(nodes)


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
