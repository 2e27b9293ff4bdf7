import re

import pytest

from ballast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from ballast.llm.queries import benchmark_contamination
from ballast.llm.statements import BENCHMARK_CONTAMINATION
from tests.llm.samples import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe, values

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_window_matches(text, items, config):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        window_size = min(len(item_words), config.window)
        shingle_size = min(window_size, config.shingle)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(doc_words) - window_size + 1):
                n_matches = sum(
                    doc_words[doc_start + i :][:shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in offsets
                )
                if n_matches / len(offsets) >= config.containment:
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window=8, shingle=2, containment=0.7)]
)
def test_hits_match_brute_force_window_search(spark, matching):
    passage = words(14, 1)
    items = [(n, " ".join(words(12, n, 2))) for n in range(3)]
    items += [
        (10, " ".join(passage)),
        (9, " ".join(passage[2:13])),
        (9, "Short, item"),
        (11, "école\u00a0Straße"),
    ]
    items += [
        (None, "nameless"),
        (12, None),
        (13, " ?! "),
        (14, "a " * 10),
        (15, " ".join(words(7, 2))),
    ]
    texts = [" ".join(words(120, 50 + n, 2)) for n in range(6)] + EDGE_CASE_TEXTS
    texts += [
        ", ".join(passage).upper(),
        " ".join(passage[:9]),
        " ".join(passage[9:]),
        " ".join(passage[:10]),
    ]
    texts += [
        " ".join(passage[:5] + ["other"] + passage[6:]),
        "a " * 9,
        "a " * 25,
        "short-item short item nameless",
    ]
    texts += ["x " + " ".join(words(7, 2)), " ".join(words(6, 2))]
    benchmark = with_clashing_columns(
        create_dataframe(spark, ITEM_SCHEMA, items + items[:1])
    )
    result_df = find_contamination(
        with_clashing_columns(documents(spark, texts)), benchmark, matching
    )
    for row, text in zip(result_df.orderBy("doc_id").collect(), texts, strict=True):
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_window_matches(
            text, items, matching
        )
        assert row.n_hit == len(hit_positions)


def test_checks_duplicate_ids_independently_and_scans_long_texts_in_full(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, "the secret"),
        (None, "fine"),
        (None, "the secret"),
        (2, "a " * 700_000),
    ]
    rows += [(3, "a " * 700_000 + "the secret"), (4, None)]
    docs = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", rows)
    )
    clean_df = drop_contaminated(
        docs, create_dataframe(spark, ITEM_SCHEMA, [(1, "The secret")])
    )
    assert clean_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert values(clean_df, "doc_id") == [None, 1, 1, 2, 4]


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        create_dataframe(spark, "doc_id long, text string", 2 * [(1, "a b")]),
        create_dataframe(spark, ITEM_SCHEMA, []),
    )
    assert values(result_df, "n_words n_hit item_ids") == 2 * [(2, 0, [])]
    assert find_contamination(
        documents(spark, []), create_dataframe(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = query_corpus(data_dir, BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir).toArrow(), expected)
