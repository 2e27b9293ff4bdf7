import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ballast.llm.queries import (
    SENTENCEPIECE_FILE,
    read_table,
    token_counts,
    tokenizer_file,
)
from ballast.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import values


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file(SENTENCEPIECE_FILE))


def count_reference_tokens(vocabulary, texts):
    reserved_tokens = [
        (token, 0.0) for token in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    return [
        len(tokenizer.encode(vocabulary.normalize(text or "")).ids) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -2.0, "cd": -1.0, "abc": -1.0}
    assert UnigramVocabulary(scores, normalize=str).count("abcd") == 3
    assert UnigramVocabulary(scores | {"abc": -0.5}, normalize=str).count("abcd") == 2


def test_unknown_characters_are_merged_or_use_byte_fallback():
    assert UnigramVocabulary({"a": -1.0}, normalize=str).count("aé日aé") == 4
    assert (
        UnigramVocabulary({"a": -1.0}, byte_fallback=True, normalize=str).count(
            "aé日aé"
        )
        == 9
    )


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé日 ", max_size=20), max_size=10),
)
@settings(deadline=None, database=None, max_examples=300)
def test_counts_match_reference_with_tied_scores(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert [vocabulary.count(text) for text in texts] == count_reference_tokens(
        vocabulary, texts
    )


def test_count_tokens_handles_edge_cases_long_texts_and_duplicates(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "ab" * 30_000, prose(500, 1) * 300]
    docs_df = documents(spark, texts)
    counts_df = count_tokens(with_clashing_columns(docs_df.union(docs_df)), vocabulary)
    assert values(counts_df, "doc_id n_tokens") == sorted(
        2 * list(enumerate(count_reference_tokens(vocabulary, texts)))
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_query_matches_reference(spark, tiny_data, vocabulary):
    texts = values(read_table(spark, tiny_data, "documents"), "text", by="doc_id")
    assert values(
        token_counts(spark, tiny_data), "n_tokens", by="doc_id"
    ) == count_reference_tokens(vocabulary, texts)
