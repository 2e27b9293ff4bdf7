"""Word tokenisation and 64-bit shingle (word n-gram) hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ballast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64_windows,
    ranges,
    mix64,
)

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
SPLIT_AT_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """The words of a batch of UTF-8 texts, stored in one contiguous buffer.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        word_offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks. Most words fit in a single chunk."""
        windows = sliding_uint64_windows(self.data)

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(starts + 8 - stops, 0)
            return mix64(windows[starts] << excess_bits.view(np.uint64))

        lengths = self.stops - self.starts
        hashes = hash_chunks(self.starts, self.stops) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        chunk_idx = ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            mix64(
                hash_chunks(self.starts[word_idx] + 8 * chunk_idx, self.stops[word_idx])
                + chunk_idx.view(np.uint64)
            ),
        )
        return hashes

    def span(self, start: int, stop: int) -> bytes:
        """Return the words from ``start`` to ``stop`` (exclusive), joined by single spaces."""
        return b" ".join(self.data[self.starts[start] : self.stops[stop - 1]].split())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles within each text, and the shingle count per text."""
        shingle_hashes = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += self.hashes[offset : offset + len(shingle_hashes)]
        counts = np.maximum(self.counts - width + 1, 0)
        return mix64(shingle_hashes[ranges(self.first, counts)]), counts

    def whole(self, text_idx: np.ndarray) -> np.ndarray:
        """Hash each short text selected by ``text_idx`` as a single shingle of all its words."""
        shingle_hashes = np.zeros(len(text_idx), np.uint64)
        for offset in range(self.counts[text_idx].max(initial=0)):
            has_word = self.counts[text_idx] > offset
            shingle_hashes[has_word] = (
                shingle_hashes[has_word] * GOLDEN_GAMMA
                + self.hashes[self.first[text_idx[has_word]] + offset]
            )
        return mix64(shingle_hashes)
