import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ballast.llm.diagonals import find_shared_token_ends
from ballast.llm.queries import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    token_alignments,
    tokenizer_file,
)
from ballast.llm.token_alignment import (
    AlignmentGroups,
    TokenizerPair,
    align_tokens,
    describe_groups,
    unpack_groups,
)
from ballast.llm.token_links import count_links, link_support
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import create_dataframe, values

RESULT_COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"
SPECIAL_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "marked ▁ space",
    " ",
    "two  spaces \n\n x ",
    "it 's",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_files(
        tokenizer_file(BYTE_PAIR_FILE), tokenizer_file(SENTENCEPIECE_FILE)
    )


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that tokenizes with both libraries and splits at shared token end offsets."""
    bpe_tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_PAIR_FILE)))
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_FILE))
    )
    bpe_tokenizer.encode_special_tokens = True

    def get_token_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_token_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_boundaries, b_boundaries = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (encoded.tokens, map(get_token_bytes, b_ids))
        )
        a_ids = encoded.ids
        spans = pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
        return [
            (
                a_ids[a_boundaries[start] : a_boundaries[end]],
                b_ids[b_boundaries[start] : b_boundaries[end]],
            )
            for start, end in spans
        ]

    return align_text


def format_alignment_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def compute_expected_results(doc_ids, groups_by_doc):
    links_by_doc = [Counter() for _ in groups_by_doc]
    for doc_links, groups in zip(links_by_doc, groups_by_doc):
        for a_counts, b_counts in (map(Counter, group) for group in groups):
            doc_links.update(
                {
                    (a_id, b_id): a_counts[a_id] * b_counts[b_id]
                    for a_id in a_counts
                    for b_id in b_counts
                }
            )
    doc_freqs = Counter(pair for doc_links in links_by_doc for pair in doc_links)
    max_doc_freqs = Counter()
    for (a_id, _), count in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                link_count
                for pair, link_count in doc_links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(link_count * doc_freqs[pair] for pair, link_count in doc_links.items()),
            (
                sha256(format_alignment_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups, doc_links in zip(doc_ids, groups_by_doc, links_by_doc)
    ]


@pytest.mark.parametrize("irregular", [0, 0.002, 0.3, 1])
def test_find_shared_token_ends_matches_set_intersection(irregular):
    rng = random.Random(1)
    segment_offsets = [0, 1, 1, 40, 3_000, 9_000]
    sides_by_end = {
        end: rng.choice("ab") if rng.random() < irregular else "ab"
        for end in range(1, 9_000)
    }
    sides_by_end |= dict.fromkeys(segment_offsets[1:], "ab")
    a_ends, b_ends = (
        np.array([end for end, sides in sides_by_end.items() if side in sides])
        for side in "ab"
    )
    masks = find_shared_token_ends(
        a_ends,
        b_ends,
        *(np.searchsorted(ends, segment_offsets, "right") for ends in (a_ends, b_ends)),
    )
    assert np.array_equal(masks[0], np.isin(a_ends, b_ends)) and np.array_equal(
        masks[1], np.isin(b_ends, a_ends)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t's.ab1é ▁日"), min_size=1, max_size=5))
def test_alignment_matches_reference_for_arbitrary_unicode(pair, plain_groups, texts):
    serialized = AlignmentGroups(pair.align(pa.array(texts))).spellings()
    assert [text.tobytes().decode() for text in serialized] == [
        format_alignment_groups(plain_groups(text)) for text in texts
    ]


@pytest.mark.parametrize("common", [1, 300, 2**20])
def test_groups_and_link_sums_match_reference_for_any_broadcast_size(
    spark, pair, plain_groups, common
):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TEXTS,
        *(prose(80, seed % 4) for seed in range(6)),
        "x" + "=" * 3_000,
        "a" * 2_001,
    ]
    expected_groups = [plain_groups(text) for text in texts]
    aligned_df = align_tokens(with_clashing_columns(documents(spark, texts)), pair)
    result_df = describe_groups(aligned_df).join(
        link_support(aligned_df, count_links(aligned_df), common), "doc_id"
    )
    assert values(result_df, RESULT_COLUMNS) == compute_expected_results(
        range(len(texts)), expected_groups
    )
    assert [
        [tuple(group) for group in doc_groups]
        for doc_groups in values(unpack_groups(aligned_df), "groups", by="doc_id")
    ] == expected_groups


def test_query_handles_duplicates_null_ids_and_over_a_billion_links(
    spark, plain_groups, tmp_path
):
    long_group_text = next(
        text
        for text in ("ab" * 200, "na" * 200, "th" * 200, "er" * 200)
        if len(plain_groups(text)) < 5
    )
    rows = [(None, "same text"), (1, "same text"), (1, "same text"), (1, None)]
    rows += [(2, long_group_text * 200), (3, prose(90_000, 1))]
    create_dataframe(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = compute_expected_results(
        [doc_id for doc_id, _ in rows], [plain_groups(text) for _, text in rows]
    )
    assert Counter(
        values(token_alignments(spark, str(tmp_path)), RESULT_COLUMNS)
    ) == Counter(expected)
    assert expected[4][4] > 10**9


def test_query_matches_reference(spark, plain_groups, tiny_data):
    docs_table = pq.read_table(f"{tiny_data}/documents.parquet").sort_by("doc_id")
    expected = compute_expected_results(
        docs_table["doc_id"].to_pylist(),
        [plain_groups(text) for text in docs_table["text"].to_pylist()],
    )
    assert values(token_alignments(spark, tiny_data), RESULT_COLUMNS) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignments(spark, str(tmp_path)).isEmpty()
