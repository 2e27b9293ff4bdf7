"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.frequencies import (
    MAX_FREQUENT_KEYS,
    filter_frequent_keys,
    count_keys,
    sum_per_text,
)
from ballast.llm.tables import utf8, select_utf8_texts
from ballast.operators.joins import lookup

# End-of-text token. This byte never occurs in valid UTF-8, so it cannot collide with a word.
END = b"\xff"
# Longer words are joined instead of broadcast, which bounds the broadcast in bytes as well as in rows.
MAX_COMMON_WORD_LENGTH = 32


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.binary()), END, b" "
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(terminated_texts))
    )
    return tokens.flatten().view(pa.binary()), tokens.value_lengths().to_numpy().astype(
        np.int64
    )


@dataclass(frozen=True)
class WordBaseline:
    """Unigram token counts. Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> WordBaseline:
        """Count tokens across all rows, including duplicates. Null texts are treated as empty."""
        texts = documents.select(utf8(text_column))
        counts = materialize(
            count_keys(texts, lambda batch: _tokenize(batch)[0], "binary"),
            "word-counts",
        )
        return cls(
            counts,
            *counts.selectExpr("coalesce(sum(occurrences), 0)", "count(*)").first(),
        )

    def score(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        common: int = MAX_FREQUENT_KEYS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``log10_probability`` for each input row.

        A token with count c has probability (c + 1) / (tokens + distinct tokens + 1). ``common`` limits the number
        of words that are broadcast and does not affect the result.

        Null, empty and blank texts contain only the end token, and long texts are not truncated. Null and duplicate
        IDs are preserved, other columns are ignored, and empty input returns no rows.
        """

        def score_tokens(counts: DataFrame) -> DataFrame:
            return derive_columns(
                counts,
                n_known="bigint(occurrences IS NOT NULL)",
                log10_probability=f"log10((coalesce(occurrences, 0) + 1) / {self.tokens + self.distinct_tokens + 1})",
            ).drop("occurrences")

        frequent = filter_frequent_keys(self.counts, self.tokens, common).where(
            f"length(key) <= {MAX_COMMON_WORD_LENGTH}"
        )
        texts = select_utf8_texts(documents, id_column, text_column)
        scores = sum_per_text(
            texts,
            _tokenize,
            score_tokens(frequent),
            lambda rare: score_tokens(lookup(rare, self.counts, "key")),
        )
        return scores.withColumnRenamed("n_keys", "n_tokens")
