"""Align two tokenizations of the same text, as needed for cross-tokenizer model distillation.

A text is split into groups at the token end offsets shared by both sides. An ``alignment`` is packed as little-endian
32-bit integers, group by group: the side A ids, then the bitwise complements of the side B ids. Alignment needs no
shuffle, and each distinct word in a block is encoded and aligned only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from ballast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_text_bytes,
    to_binary_array,
    ranges,
)
from ballast.llm.bpe import ByteLevelBpe
from ballast.llm.diagonals import find_shared_token_ends
from ballast.llm.tables import column, map_blocks, derive_schema, text_or_empty

CODE_DTYPE = np.dtype("<i4")
SPACE_MARK = "▁"
# Number of words per lane in the run-skipping search for shared token ends.
LANE_WORDS = 32
# Larger blocks benefit more from word deduplication.
TEXT_BLOCK, ALIGNMENT_BLOCK = 2**22, 2**21


class TokenizerPair:
    """A byte-level BPE tokenizer (side A) and a SentencePiece tokenizer (side B).

    Each text is prefixed with a space for side A; side B adds its own.
    """

    def __init__(self, a: ByteLevelBpe, b: SentencePieceProcessor) -> None:
        self.a, self.b = a, b
        pieces = [
            b.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(b.get_piece_size())
        ]
        piece_bytes = (
            bytes.fromhex(piece[3:5]) if b.is_byte(i) else piece.encode()
            for i, piece in enumerate(pieces)
        )
        self.b_tokens = pa.array(piece_bytes, pa.binary())
        spans_words = any(re.search("[^ ] ", piece) for piece in pieces) or any(
            " " in token for token in a.added
        )
        self.words_stand_alone = not spans_words

    @classmethod
    def from_files(
        cls, byte_level_file: str | Path, sentencepiece_file: str | Path
    ) -> TokenizerPair:
        """Load both tokenizers, treating special tokens as plain text. The files are only needed on the driver."""
        return cls(
            ByteLevelBpe.from_file(byte_level_file, special_tokens=False),
            SentencePieceProcessor(model_file=str(sentencepiece_file)),
        )

    def align(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed alignment, empty if either side does not decode to the space-prefixed text."""
        words = self._words(pc.binary_join_element_wise(" ", texts, ""))
        dict_encoded = words.flatten().dictionary_encode()
        word_alignments = self._align_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, word_alignments), b""
        ).fill_null(b"")

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split before each single space followed by a visible ASCII character, unless a token could span words."""
        data, offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.words_stand_alone:
            is_boundary[1:-2] = (
                (data[:-2] != 0x20)
                & (data[1:-1] == 0x20)
                & (data[2:] > 0x20)
                & (data[2:] < 0x7F)
            )
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(data, splits).view(pa.string()),
            np.diff(np.searchsorted(splits, offsets)),
        )

    def _align_words(self, words: pa.Array) -> pa.Array:
        """Return the packed alignment of each space-prefixed word, or null if either side fails to round-trip it."""
        a = self.a.encode(words)
        unprefixed_words = pc.utf8_slice_codeunits(words, 1).to_numpy(False).tolist()
        b = pa.array(
            self.b.encode(unprefixed_words, num_threads=1), pa.list_(pa.int32())
        )
        is_lossless = _decodes_to_words(a, self.a.tokens, words) & _decodes_to_words(
            b, self.b_tokens, words
        )
        (a_ids, a_word_offsets), (b_ids, b_word_offsets) = (
            _flatten_ids(side.filter(is_lossless)) for side in (a, b)
        )

        lane_offsets = np.append(
            np.arange(0, len(a_word_offsets) - 1, LANE_WORDS), len(a_word_offsets) - 1
        )
        token_ends = _token_end_offsets(a_ids, self.a.tokens), _token_end_offsets(
            b_ids, self.b_tokens
        )
        shared_ends = find_shared_token_ends(
            *token_ends, a_word_offsets[lane_offsets], b_word_offsets[lane_offsets]
        )
        a_group_offsets, b_group_offsets = (
            np.append(0, np.flatnonzero(side) + 1) for side in shared_ends
        )
        codes = np.empty(len(a_ids) + len(b_ids), CODE_DTYPE)
        codes[
            ranges(
                a_group_offsets[:-1] + b_group_offsets[:-1], np.diff(a_group_offsets)
            )
        ] = a_ids
        codes[
            ranges(a_group_offsets[1:] + b_group_offsets[:-1], np.diff(b_group_offsets))
        ] = ~b_ids
        packed = to_binary_array(
            codes, (a_word_offsets + b_word_offsets) * CODE_DTYPE.itemsize
        )
        return packed.take(pa.array(np.cumsum(is_lossless) - 1, mask=~is_lossless))


def _decodes_to_words(
    ids: pa.ListArray, tokens: pa.Array, words: pa.Array
) -> np.ndarray:
    decoded = pc.binary_join(
        to_list_array(tokens.take(ids.flatten()), ids.value_lengths().to_numpy()), b""
    )
    return pc.equal(decoded, words.view(pa.binary())).to_numpy(False)


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().to_numpy(), lengths_to_offsets(ids.value_lengths().to_numpy())


def _token_end_offsets(ids: np.ndarray, tokens: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(tokens).to_numpy()[ids])


class AlignmentGroups:
    """A flattened view of the groups in a batch of alignments.

    ``ids`` holds alternating runs of side A and side B tokens, and ``runs`` holds their offsets: side A of group ``g``
    starts at ``runs[2 * g]``. Text ``t`` has the groups from ``texts[t]`` up to, but excluding, ``texts[t + 1]``.
    """

    def __init__(self, alignments: pa.Array) -> None:
        data, offsets = flatten_text_bytes(alignments.fill_null(b""))
        codes = data.view(CODE_DTYPE)
        self.on_b = codes < 0
        self.ids = np.where(self.on_b, ~codes, codes)
        self.runs = np.flatnonzero(np.diff(self.on_b, prepend=True, append=False))
        self.a_sizes, self.b_sizes = np.diff(self.runs).reshape(-1, 2).T
        self.texts = np.searchsorted(self.runs, offsets // CODE_DTYPE.itemsize) // 2

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-group ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.texts])

    def spellings(self) -> Iterator[np.ndarray]:
        """Serialise each text's groups to bytes in the format ``a1,a2|b1;a3|b2,b3``."""
        indices = 3 * self.ids
        indices[self.runs[1::2] - 1] += 1
        indices[self.runs[2::2] - 1] += 2
        data, offsets = flatten_text_bytes(
            _id_string_table(int(self.ids.max(initial=0)).bit_length()).take(indices)
        )
        return (
            data[start:stop][:-1]
            for start, stop in pairwise(offsets[self.runs[2 * self.texts]])
        )


@lru_cache(maxsize=4)
def _id_string_table(bits: int) -> pa.Array:
    return pa.array(
        f"{token_id}{separator}" for token_id in range(2**bits) for separator in ",|;"
    )


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the packed ``alignment`` of the full, untruncated text for each input row.

    The alignment is empty if the text is null or empty, or if either side cannot round-trip it (e.g. it contains
    U+2581). Invalid UTF-8 is replaced with U+FFFD. Null and duplicate ids are preserved, other columns are dropped,
    and empty input produces no rows.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(tokenizers)
    texts_df = documents.select(
        column(id_column).alias("doc_id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )

    def align_block(block: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "doc_id": block["doc_id"],
            "alignment": broadcast_tokenizers.value.align(block["text"]),
        }

    return map_blocks(
        texts_df,
        align_block,
        derive_schema(texts_df, "doc_id", "alignment binary"),
        block_size=TEXT_BLOCK,
    )


def unpack_groups(aligned_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ordered ``groups``, each with the ``a`` and ``b`` ids that cover the same bytes."""

    def unpack_block(block: pa.RecordBatch) -> Iterator[dict]:
        groups = AlignmentGroups(block["alignment"])
        sides = to_list_array(groups.ids[~groups.on_b], groups.a_sizes), to_list_array(
            groups.ids[groups.on_b], groups.b_sizes
        )
        group_lists = to_list_array(
            pa.StructArray.from_arrays(sides, ["a", "b"]), np.diff(groups.texts)
        )
        yield {"doc_id": block["doc_id"], "groups": group_lists}

    schema = derive_schema(
        aligned_df, "doc_id", "groups array<struct<a: array<int>, b: array<int>>>"
    )
    return map_blocks(
        aligned_df.select("doc_id", "alignment"),
        unpack_block,
        schema,
        "alignment",
        ALIGNMENT_BLOCK,
    )


def describe_groups(aligned_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups_sha256`` (empty if there are no tokens)."""

    def describe_block(block: pa.RecordBatch) -> Iterator[dict]:
        groups = AlignmentGroups(block["alignment"])
        yield {
            "doc_id": block["doc_id"],
            "n_a": groups.per_text(groups.a_sizes),
            "n_b": groups.per_text(groups.b_sizes),
            "n_groups": np.diff(groups.texts),
            "groups_sha256": [
                sha256(text).hexdigest() if len(text) else ""
                for text in groups.spellings()
            ],
        }

    schema = derive_schema(
        aligned_df, "doc_id", "n_a long, n_b long, n_groups long, groups_sha256 string"
    )
    return map_blocks(
        aligned_df.select("doc_id", "alignment"),
        describe_block,
        schema,
        "alignment",
        ALIGNMENT_BLOCK,
    )
