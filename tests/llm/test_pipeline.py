from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from ballast.llm.bpe import ByteLevelBpe
from ballast.llm.queries import BYTE_PAIR_FILE, tokenizer_file
from tests.llm.samples import junk, prose, with_clashing_columns
from tests.support import create_arrow_table, create_dataframe, values, write_table

BENCHMARK_ITEM = prose(18, 301)
GOOD = [(n, prose(100 + n, n)) for n in range(30)]
BAD = [(n, junk(n, n)) for n in range(100, 130)]
BLANK_ROWS = [(n, None if n % 2 else "") for n in range(140, 150)]
NULL_ID_ROW = (None, prose(110, 200))
LONG_CONTAMINATED_ROW = (300, f"{prose(18_000, 300)} {BENCHMARK_ITEM}")
EDGE_CASE_ROWS = [*GOOD, *BAD, *BLANK_ROWS, GOOD[0], NULL_ID_ROW, LONG_CONTAMINATED_ROW]


def deliver(data_dir, documents, labels, benchmark_items):
    tables = {
        "documents": (
            "doc_id long, text string, _quality string",
            ("doc_id", "text"),
            documents,
        ),
        "labels": ("doc_id long, quality int", ("doc_id", "quality"), labels),
        "benchmark": (
            "item_id long, text string",
            ("item_id", "text"),
            benchmark_items,
        ),
    }
    for name, (schema, populated_columns, rows) in tables.items():
        write_table(
            data_dir,
            name,
            create_arrow_table(
                schema, (dict(zip(populated_columns, row)) for row in rows)
            ),
        )
    return str(data_dir)


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Return an edge-case DataFrame with clashing column names and a function that runs a named stage on it."""
    labels = (
        [(n, 1) for n, _ in GOOD]
        + [(n, 0) for n, _ in BAD + BLANK_ROWS]
        + [(None, 1), (0, None), (300, 1)]
    )
    data_dir = deliver(
        tmp_path, [], labels, [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None)]
    )
    docs = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    )
    return docs, lambda stage: dict(corpus_pipeline.STAGES)[stage](
        spark, docs, data_dir
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", BAD + BLANK_ROWS),
        ("near_dedup", [GOOD[0], *BLANK_ROWS[1:]]),
        ("decontamination", [LONG_CONTAMINATED_ROW]),
    ],
)
def test_filter_stage_drops_only_expected_rows_and_preserves_columns(
    on_odd_rows, stage, dropped
):
    docs, run_stage = on_odd_rows
    filtered = run_stage(stage)
    rows = filtered.collect()
    assert filtered.dtypes == docs.dtypes
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS) - Counter(
        dropped
    )
    assert {value for row in rows for value in row[2:-1]} == {"mine"}
    assert all(row.row_id == {"not": "hashable"} for row in rows)


def test_bpe_stage_encodes_edge_case_rows_losslessly(on_odd_rows):
    _, run_stage = on_odd_rows
    expected = Counter(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter(values(run_stage("bpe"), "doc_id decoded_sha256")) == expected


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, prose(100 + n, n)) for n in range(40)]
    low_quality = [(n, junk(n, n)) for n in range(100, 140)] + [
        (n, None if n % 2 else "") for n in range(140, 150)
    ]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " Again."), clean[2]]
    contaminated = [(300, f"{prose(63, 300)} {prose(18, 301)} {prose(45, 302)}")]
    labels = [(n, 1) for n, _ in clean[5:]] + [(n, 0) for n, _ in low_quality[5:]]
    data_dir = deliver(
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, prose(18, 301))],
    )
    encoded = corpus_pipeline.run(spark, data_dir).toArrow().sort_by("doc_id")
    texts = ByteLevelBpe.from_file(tokenizer_file(BYTE_PAIR_FILE)).decode(
        pa.concat_arrays(encoded["ids"].chunks)
    )
    assert list(zip(encoded["doc_id"].to_pylist(), texts.to_pylist())) == clean


def test_cli_writes_empty_table_for_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([deliver(tmp_path, [], [], []), str(tmp_path / "tokens")])
    assert spark.read.parquet(str(tmp_path / "tokens")).isEmpty()
