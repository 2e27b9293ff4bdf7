import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballast.llm.bpe import ByteLevelBpe, decode, encode
from ballast.llm.merge_tree import EMPTY_SLOT, MergeTable
from ballast.llm.queries import (
    BYTE_PAIR_FILE,
    byte_pair_digests,
    read_table,
    tokenizer_file,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import create_dataframe, values


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe.from_file(tokenizer_file(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BYTE_PAIR_FILE)))


def encode_with_library(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def naive_bpe_merge(symbols, merges):
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        symbols = (*symbols[:index], merges[rank][2], *symbols[index + 2 :])
    return symbols


@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=90).map(tuple), max_size=8
    )
)
@settings(deadline=None, database=None)
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    merges = [(2, 0, 4), (0, 0, 2), (0, 1, 3), (2, 2, 5), (1, 3, 6), (4, 6, 7)]
    pieces = [*pieces, (0,) * 63, (0,) * 64, (0, 1, 0) * 43]
    symbols = np.concatenate(pieces)
    MergeTable(merges).merge(symbols, np.array([len(piece) for piece in pieces]))
    assert symbols[symbols != EMPTY_SLOT].tolist() == [
        s for piece in pieces for s in naive_bpe_merge(piece, merges)
    ]


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x85",
    "'s",
    "'",
    "the",
    "é",
    "7",
    "!",
    "<|endoftext|>",
    "<|",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_encode_matches_library_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_letter_and_digit_classes_match_library_unicode_version(tokenizer, library):
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in range(0xE000, 0x40000, 37))
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encodes_edge_case_long_and_duplicate_rows(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "a" * 20_001, prose(500, 1) * 1_200]
    docs = documents(spark, texts)
    encoded_df = encode(
        with_clashing_columns(docs.union(docs.where("doc_id = 0"))),
        tokenizer,
        round_trip=True,
    )
    actual = encoded_df.toArrow().sort_by("doc_id")
    assert actual["ids"].to_pylist() == encode_with_library(library, [None, *texts])
    assert actual["decoded"].to_pylist() == [text or "" for text in [None, *texts]]


def test_decode_matches_library_for_invalid_bytes_and_unknown_ids(
    spark, tokenizer, library
):
    id_lists = [None, [], [162, 50256, 64], [64, None, 99_999, -1, 65]]
    decoded_df = decode(
        create_dataframe(spark, "doc_id long, ids array<int>", enumerate(id_lists)),
        tokenizer,
    )
    assert values(decoded_df, "text", by="doc_id") == [
        "",
        "",
        library.decode(id_lists[2], skip_special_tokens=False),
        "ab",
    ]


def test_encode_handles_invalid_utf8_and_empty_tables(spark, tokenizer):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert values(encode(invalid_df, tokenizer, round_trip=True), "decoded") == [
        "a\ufffd"
    ]
    assert encode(documents(spark, []), tokenizer).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.from_file(tokenizer_file("word_bpe_49k.json"))


def test_query_digests_match_library(spark, tiny_data, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = values(read_table(spark, tiny_data, "documents"), "text", by="doc_id")
    encoded = zip(texts, encode_with_library(library, texts))
    expected = [
        (len(ids), digest(",".join(map(str, ids))), digest(text))
        for text, ids in encoded
    ]
    assert (
        values(
            byte_pair_digests(spark, tiny_data),
            "n_tokens ids_sha256 decoded_sha256",
            by="doc_id",
        )
        == expected
    )
