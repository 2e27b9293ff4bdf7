"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. The Viterbi pass stores
only the best score and its token count at each position, so it needs no lattice or backtracking.

Segmentation follows the unigram encoder of the tokenizers library:

- Ties are broken in favour of the path with the longest last piece.
- An out-of-vocabulary character may be treated as unknown, scoring ten less than the lowest piece score.
- With byte fallback, an unknown character counts as one token per UTF-8 byte. Otherwise, a run of them counts as one.

Scores are accumulated in double precision and reset for each word, so a word's count is independent of its position.
SentencePiece uses the same rules in single precision, so it differs where rounding turns unequal scores into a tie.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ballast.llm.tables import map_blocks, derive_schema, select_utf8_texts

UNKNOWN_PENALTY = 10.0
# Marker that represents a space in vocabulary pieces.
SPACE_MARK = "▁"
WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
# Limits for each Python worker's token count cache: number of entries, and word length in characters.
MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_LENGTH = 32


def mark_spaces(text: str) -> str:
    """Apply minimal normalisation: replace spaces with ``SPACE_MARK`` and prepend one to non-empty text."""
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


class _TokenCountCache(dict):
    """A cache of per-word token counts, populated on first access and cleared entirely when full."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


class UnigramVocabulary:
    """Unigram pieces with their ``scores``, and the normalisation function applied before segmentation."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = mark_spaces,
    ) -> None:
        if not scores or "" in scores:
            raise ValueError("A vocabulary needs pieces, and none may be empty")
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.normalize = normalize
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.keeps_to_words = SPACE_MARK in scores and all(
            map(WORD_PATTERN.fullmatch, scores)
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the pieces, scores and normalisation of a SentencePiece model. The file is only needed on the driver.

        Unigram segmentation is always used. A BPE model also loads, but the segmentation will differ from that of its
        own encoder.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model.normalize)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _word_counts(self) -> _TokenCountCache:
        return _TokenCountCache(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of ``text``."""
        normalized = self.normalize(text)
        return sum(
            map(
                self._word_counts.__getitem__,
                (
                    WORD_PATTERN.findall(normalized)
                    if self.keeps_to_words
                    else [normalized]
                ),
            )
        )

    def _viterbi(self, word: str) -> int:
        """Return the number of tokens on the best path through ``word``.

        Matches with the same end position arrive longest first, with the unknown (length 0) last. Ties keep the first.
        """
        matches = self._automaton.iter(word)
        if not self.alphabet.issuperset(word):
            unknown_matches = (
                (i, (0, self.unknown_score))
                for i, char in enumerate(word)
                if char not in self.alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Index -1, the last element of each array, holds the state at the start of the word.
        best_scores = array("d", [-math.inf]) * (len(word) + 1)
        token_counts = array("q", [0]) * (len(word) + 1)
        best_scores[-1], last_unknown = 0.0, None
        for end, (length, score) in matches:
            prev_end = end - (length or 1)
            if (path_score := best_scores[prev_end] + score) > best_scores[end]:
                best_scores[end] = path_score
                if length:
                    token_counts[end] = token_counts[prev_end] + 1
                else:
                    increment = (
                        len(word[end].encode())
                        if self.byte_fallback
                        else last_unknown != prev_end
                    )
                    token_counts[end], last_unknown = (
                        token_counts[prev_end] + increment,
                        end,
                    )
        return token_counts[len(word) - 1]


def count_tokens(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``n_tokens`` of the full text for each input row, without a shuffle.

    Null or empty text has zero tokens, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate ids are
    preserved, other columns are dropped, and empty input produces no rows.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = select_utf8_texts(documents, id_column, text_column)

    def count_block_tokens(block: pa.RecordBatch) -> Iterator[dict]:
        counts = [
            broadcast_vocab.value.count(text.decode(errors="replace"))
            for text in block["text"].to_pylist()
        ]
        yield {"doc_id": block["doc_id"], "n_tokens": pa.array(counts, pa.int64())}

    return map_blocks(
        texts_df, count_block_tokens, derive_schema(texts_df, "doc_id", "n_tokens long")
    )
