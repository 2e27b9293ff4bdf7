"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A passage is a window of consecutive words from a benchmark item, represented as its shingles and their offsets. A
document span matches a passage if enough of those shingles occur at the same offsets. If up to m may be missing, one
of any m + 1 must be present, so only the m + 1 that are rarest in the corpus (the prefix) need to be joined.

1. Scan the corpus to count occurrences of the benchmark's shingles.
2. Scan it again to emit occurrences of prefix shingles with their surrounding words. Full texts are never shuffled.
3. Join these to the prefixes, apply length and position filters, and verify the candidates word by word.

Both scans use a Bloom filter of bounded size. The benchmark itself is never broadcast and may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.arrays import lengths_to_offsets
from ballast.llm.frequencies import count_keys
from ballast.llm.sieve import BloomFilter
from ballast.llm.tables import (
    select_keyed_texts,
    map_blocks,
    row_identity,
    derive_schema,
    unique_column_name,
    select_utf8_texts,
)
from ballast.llm.words import SPLIT_AT_PUNCTUATION, Words
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# Emit probes in bounded batches, since a document may consist entirely of benchmark text.
PROBES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MatchConfig:
    """Passage and shingle lengths in words, and the fraction of a passage's shingles that must match by offset.

    A ``containment`` of 1 finds exactly the verbatim occurrences. Lower values also match passages with replaced words.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "Shingles must fit into the window, and containment lie above 0 and at most at 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find benchmark matches in each row, returning ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than the window yields one passage, and an item with no words
    yields none. ``spans`` holds the merged matching ranges as zero-based word positions with an exclusive ``stop``;
    ``n_hit`` is the number of words they cover.

    Null text has no words. Duplicate item ids are listed once, and items with a null id contribute to ``spans`` but
    not to ``item_ids``. Null and duplicate document ids are preserved, and each row gets its own result. Other columns
    are ignored. Texts are never truncated. An empty benchmark produces no matches.
    """
    word_counts, matches, items = _find_passages(
        select_keyed_texts(documents, id_column, text_column), benchmark, config
    )
    matched_items = summarize(
        lookup(
            matches.select("doc_id", "passage").distinct(),
            items,
            "passage",
            how="inner",
        ),
        ["doc_id"],
        item_ids="array_sort(collect_set(item_id))",
    )
    return lookup(
        word_counts, _merge_spans(matches).join(matched_items, "doc_id"), "doc_id"
    ).selectExpr(
        "doc_id.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    _, matches, _ = _find_passages(
        select_keyed_texts(documents, id_column, text_column), benchmark, config
    )
    join_key = unique_column_name(documents, "_document")
    contaminated_keys = materialize(
        matches.select(col("doc_id").alias(join_key)).distinct(), "contaminated"
    )
    keyed = documents.withColumn(join_key, row_identity(id_column, text_column))
    return lookup(keyed, contaminated_keys, join_key, how="left_anti").drop(join_key)


def _find_passages(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, ...]:
    """Return per-row word counts, passage matches, and the passage-to-item mapping."""
    passages = materialize(
        _extract_passages(select_utf8_texts(benchmark, "item_id", "text"), config),
        "passages",
    )
    shingles = (
        passages.drop("item_id")
        .distinct()
        .selectExpr("*", "posexplode(shingles) AS (offset, key)")
    )
    widths = [width for (width,) in passages.select("width").distinct().collect()]
    counts = _count_corpus_shingles(
        texts, widths, BloomFilter(passages, explode("shingles"))
    )
    ranked = derive_columns(
        lookup(shingles, counts, "key"),
        needed=f"int(ceil(size(shingles) * {config.containment}D - 1e-9))",
        rarity="row_number() OVER (PARTITION BY passage ORDER BY occurrences NULLS FIRST, key, offset)",
    )
    prefix_shingles = ranked.where(
        "rarity <= size(shingles) - needed + 1 AND occurrences > 0"
    )
    prefixes = materialize(
        prefix_shingles.select("key", "passage", "offset", "length", "width", "needed"),
        "prefixes",
    )
    probes = materialize(
        _probe_prefix_shingles(
            texts, widths, BloomFilter(prefixes, col("key")), config
        ),
        "probes",
    )
    candidates = lookup(probes.where("key IS NOT NULL"), prefixes, "key", how="inner")
    word_counts = probes.where("key IS NULL").select("doc_id", "n_words")
    return (
        word_counts,
        _verify_candidates(candidates),
        passages.select("passage", "item_id"),
    )


def _extract_passages(items: DataFrame, config: MatchConfig) -> DataFrame:
    def extract_from_block(block: pa.RecordBatch) -> Iterator[dict]:
        words = Words(block["text"].to_pylist(), SPLIT_AT_PUNCTUATION)
        for width in range(1, config.shingle + 1):
            hashes, counts = words.shingles(width)
            hash_offsets = lengths_to_offsets(counts)
            rows = []
            for item_idx in np.flatnonzero(
                np.minimum(words.counts, config.shingle) == width
            ):
                length = min(words.counts[item_idx], config.window)
                for start in range(words.counts[item_idx] - length + 1):
                    word_idx = words.first[item_idx] + start
                    shingle_idx = hash_offsets[item_idx] + start
                    passage_hashes = hashes[
                        shingle_idx : shingle_idx + length - width + 1
                    ].view(np.int64)
                    rows.append(
                        (
                            item_idx,
                            words.span(word_idx, word_idx + length),
                            length,
                            width,
                            passage_hashes,
                        )
                    )
            if rows:
                item_idx, *passage_columns = map(pa.array, zip(*rows))
                names = "item_id", "passage", "length", "width", "shingles"
                yield dict(
                    zip(names, [block["doc_id"].take(item_idx), *passage_columns])
                )

    fields = "passage binary, length long, width long, shingles array<long>"
    return map_blocks(
        items,
        extract_from_block,
        derive_schema(items.toDF("item_id", "text"), "item_id", fields),
        block_size=2**18,
    )


def _count_corpus_shingles(
    texts: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter
) -> DataFrame:
    def extract_keys(block: pa.Array) -> pa.Array:
        words = Words(block.to_pylist(), SPLIT_AT_PUNCTUATION)
        hashes = (words.shingles(width)[0].view(np.int64) for width in widths)
        return pa.chunked_array(
            [keys[bloom_filter.passes(keys)] for keys in hashes], pa.int64()
        )

    return count_keys(texts, extract_keys, "long")


def _probe_prefix_shingles(
    texts: DataFrame,
    widths: Sequence[int],
    bloom_filter: BloomFilter,
    config: MatchConfig,
) -> DataFrame:
    """Emit one null-key row per document, plus one row per candidate prefix shingle with its surrounding words."""

    def probe_block(block: pa.RecordBatch) -> Iterator[dict]:
        words = Words(block["text"].to_pylist(), SPLIT_AT_PUNCTUATION)
        null_columns = dict.fromkeys(
            ("key", "position", "context_start"), pa.nulls(len(block), pa.int64())
        )
        null_columns["context"] = pa.nulls(len(block), pa.binary())
        yield {"doc_id": block["doc_id"], "n_words": words.counts, **null_columns}
        for width in widths:
            hashes, counts = words.shingles(width)
            keys = hashes.view(np.int64)
            offsets = lengths_to_offsets(counts)
            candidate_idx = bloom_filter.passes(keys)
            context_size = config.window - width if width == config.shingle else 0
            for shingle_idx in np.split(
                candidate_idx,
                range(PROBES_PER_BATCH, len(candidate_idx), PROBES_PER_BATCH),
            ):
                doc_idx = np.searchsorted(offsets, shingle_idx, side="right") - 1
                position = shingle_idx - offsets[doc_idx]
                doc_start = words.first[doc_idx]
                start = np.maximum(position - context_size, 0)
                stop = np.minimum(
                    position + width + context_size, words.counts[doc_idx]
                )
                yield {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "n_words": words.counts[doc_idx],
                    "key": keys[shingle_idx],
                    "position": position,
                    "context_start": start,
                    "context": pa.array(
                        map(words.span, doc_start + start, doc_start + stop),
                        pa.binary(),
                    ),
                }

    fields = "n_words long, key long, position long, context_start long, context binary"
    return map_blocks(texts, probe_block, derive_schema(texts, "doc_id", fields))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window lies within the document and has enough shingles that match word for word."""
    aligned = derive_columns(
        candidates, start="position - offset", stop="position - offset + length"
    )
    in_bounds = aligned.where(
        "n_words >= length AND start >= context_start AND stop <= n_words"
    )
    doc_words = "slice(split(string(context), ' '), int(start - context_start + 1), int(length))"
    passage_words = "split(string(passage), ' ')"
    with_words = in_bounds.selectExpr(
        "*", f"inline(array(struct({doc_words} AS found, {passage_words} AS sought)))"
    )
    is_shingle_match = (
        "at -> slice(found, at, int(width)) = slice(sought, at, int(width))"
    )
    meets_threshold = f"size(filter(sequence(1, int(length - width + 1)), {is_shingle_match})) >= needed"
    return with_words.where(meets_threshold).select(
        "doc_id", "passage", "start", "stop"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = (
        "PARTITION BY doc_id ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    intervals = matches.select("doc_id", "start", "stop").distinct()
    with_start_flag = derive_columns(
        intervals,
        opens=f"int(start > coalesce(max(stop) OVER ({window_spec} 1 PRECEDING), -1))",
    )
    with_span_id = derive_columns(
        with_start_flag, span=f"sum(opens) OVER ({window_spec} CURRENT ROW)"
    )
    spans = summarize(
        with_span_id, ["doc_id", "span"], start="min(start)", stop="max(stop)"
    )
    return summarize(
        spans,
        ["doc_id"],
        n_hit="sum(stop - start)",
        spans="sort_array(collect_list((start, stop)))",
    )
