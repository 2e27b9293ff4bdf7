"""Byte-level byte-pair encoding (BPE) and decoding. Neither requires a shuffle."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ballast.llm.arrays import to_list_array, flatten_text_bytes
from ballast.llm.merge_tree import EMPTY_SLOT, MergeTable
from ballast.llm.tables import column, map_blocks, derive_schema, text_or_empty

# Byte-level pre-tokenization regex. Merges never cross a pre-token boundary.
PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
SURROGATE_START = 0xD800
# Vocabulary files map these bytes to themselves and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Pre-tokens are deduplicated per block before merging, so larger blocks reduce the total merge work.
ENCODE_BLOCK_SIZE = 2**22


@cache
def _compile_pretokenize_pattern() -> re.Pattern[str]:
    """Compile the regex with the character classes of ``tokenizers``, since they vary by Unicode version."""
    chunks = [
        "".join(map(chr, range(i, i + 0x800)))
        for i in range(0, sys.maxunicode, 0x800)
        if i != SURROGATE_START
    ]

    def expand_class(character_class: str) -> str:
        matcher = Split(Regex(f"{character_class}+"), "removed", invert=True)
        runs = (run for chunk in chunks for run, _ in matcher.pre_tokenize_str(chunk))
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    return re.compile(
        PRETOKENIZE_TEMPLATE.format(
            **{
                name: expand_class(pattern)
                for name, pattern in CHARACTER_CLASSES.items()
            }
        )
    )


class ByteLevelBpe:
    """Byte-level BPE tokenizer defined by token ids, merges in rank order, and added tokens matched verbatim."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[str, int] | None = None,
    ) -> None:
        self.added = dict(added_tokens or {})
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        )
        tokens = {token_id: token for token, token_id in ids.items()}
        tokens |= {token_id: token.encode() for token, token_id in self.added.items()}
        # Append an empty token as the fallback for out-of-vocabulary ids.
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.piece_pattern = _compile_pretokenize_pattern()

    @classmethod
    def from_file(cls, path: str | Path, special_tokens: bool = True) -> ByteLevelBpe:
        """Load a ``tokenizers`` JSON file, ignoring truncation, padding and post-processing.

        The file only needs to exist on the calling machine. Unsupported settings that would change the ids raise
        ``ValueError``. If ``special_tokens`` is false, special token strings are encoded as plain text.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported = [
            model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(key)
                for token in added_tokens
                for key in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {
                token["content"]: token["id"]
                for token in added_tokens
                if special_tokens or not token.get("special")
            },
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, splitting each distinct word once and merging each distinct pre-token once."""
        words = (
            _words(texts)
            if all(" " not in token for token in self.added)
            else to_list_array(texts, np.ones(len(texts)))
        )
        distinct_words = words.flatten().dictionary_encode()
        pretokens = pa.array(
            map(self._pieces, distinct_words.dictionary.to_numpy(False)),
            pa.list_(pa.string()),
        )
        distinct_pretokens = pretokens.flatten().dictionary_encode()
        word_ids = _concat_ids_by_row(
            self._merge(distinct_pretokens.dictionary).take(distinct_pretokens.indices),
            pretokens,
        )
        return _concat_ids_by_row(word_ids.take(distinct_words.indices), words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        tokens = self.tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, word: str) -> list[str]:
        pretokenize = self.piece_pattern.findall
        parts = self.added_pattern.split(word)
        if len(parts) == 1:
            return pretokenize(word)
        return [
            pretoken
            for part in parts
            for pretoken in ([part] if part in self.added else pretokenize(part))
        ]

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(pretokens)
        symbols = self.byte_ids[data]
        self.merges.merge(symbols, np.diff(offsets))
        for idx in pc.indices_nonzero(
            pc.is_in(pretokens, pa.array(self.added.keys(), pa.string()))
        ).to_pylist():
            symbols[offsets[idx] : offsets[idx + 1]] = EMPTY_SLOT
            symbols[offsets[idx]] = self.added[pretokens[idx].as_py()]
        nonempty_idx = np.flatnonzero(symbols != EMPTY_SLOT)
        return to_list_array(
            symbols[nonempty_idx], np.diff(np.searchsorted(nonempty_idx, offsets))
        )


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space adjacent to a visible ASCII character, which is always a pre-token boundary."""
    data, text_offsets = flatten_text_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return to_list_array(words, np.diff(np.searchsorted(word_offsets, text_offsets)))


def _concat_ids_by_row(ids: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Concatenate ``ids``, which has one list per element of ``parts``, into one list per row of ``parts``."""
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def encode(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and, if ``round_trip`` is set, the ``decoded`` text.

    Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. An added token, such as the end-of-text
    marker, maps to its own id wherever it appears. Null and duplicate document ids are preserved, and other columns
    are ignored. Texts are never truncated, and empty input returns no rows.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    texts = documents.select(
        column(id_column).alias("doc_id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )

    def encode_block(block: pa.RecordBatch) -> Iterator[dict]:
        ids = broadcast_tokenizer.value.encode(block["text"])
        yield {"doc_id": block["doc_id"], "ids": ids} | (
            {"decoded": broadcast_tokenizer.value.decode(ids)} if round_trip else {}
        )

    schema = derive_schema(
        texts,
        "doc_id",
        "ids array<int>, decoded string" if round_trip else "ids array<int>",
    )
    return map_blocks(texts, encode_block, schema, block_size=ENCODE_BLOCK_SIZE)


def decode(
    df: DataFrame,
    tokenizer: ByteLevelBpe,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, including added tokens, and return ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    encoded = df.select(
        column(id_column).alias("doc_id"),
        column(ids_column).cast("array<long>").alias("ids"),
    )

    def decode_block(block: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "doc_id": block["doc_id"],
            "text": broadcast_tokenizer.value.decode(block["ids"]),
        }

    return map_blocks(
        encoded,
        decode_block,
        derive_schema(encoded, "doc_id", "text string"),
        content="ids",
    )
