"""A Bloom filter of bounded size, which lets a scan skip rows that a later join would drop anyway."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ballast.execution import add_package_to_worker_path
from ballast.operators.totals import summarize

# Caps the filter at 32 MB. Beyond about 30 million keys, the only cost is a higher false positive rate.
MAX_WORDS = 2**22
# Each key sets three bits of one 64-bit word. The low hash bits select the word, and these shifts select the bits.
BIT_SHIFTS = (40, 48, 56)


class BloomFilter:
    """A Bloom filter over the 64-bit hashes ``keys`` in ``df``, with no false negatives and few false positives."""

    def __init__(self, df: DataFrame, keys: Column) -> None:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in BIT_SHIFTS
        )
        key_masks = df.select(keys.alias("key")).selectExpr(
            f"key & {MAX_WORDS - 1} AS word", f"{mask} AS bits"
        )
        word_masks = summarize(key_masks, ["word"], bits="bit_or(bits)").toArrow()
        words = np.zeros(min(MAX_WORDS, 4 << len(word_masks).bit_length()), np.int64)
        np.bitwise_or.at(
            words,
            word_masks["word"].to_numpy() % len(words),
            word_masks["bits"].to_numpy(),
        )
        self._words = df.sparkSession.sparkContext.broadcast(words)
        add_package_to_worker_path(df.sparkSession)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit ``keys`` that may be in the set."""
        words = self._words.value
        probed_words = words[keys & (len(words) - 1)]
        indices = np.flatnonzero(probed_words)
        for shift in BIT_SHIFTS:
            indices = indices[
                probed_words[indices] >> (keys[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    def may_hold(self, keys: Column) -> Column:
        """Test whether each key of a non-null column may be in the set. Only the keys are sent to Python workers."""

        def might_contain(batch: pa.Array) -> pa.Array:
            matches = np.zeros(len(batch), bool)
            matches[self.passes(batch.to_numpy())] = True
            return pa.array(matches)

        return arrow_udf(might_contain, "boolean")(keys)
