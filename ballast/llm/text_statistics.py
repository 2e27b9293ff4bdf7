"""Language-agnostic statistics that measure how closely a text resembles prose, computed entirely in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
)

from ballast.llm.tables import let

# Lexical diversity is measured in windows of this many words, so that it does not decrease with text length.
WINDOW_WORDS = 50


def _count(text: Column, character_class: str) -> Column:
    """Count the characters in ``character_class`` by removing them, which is much cheaper than extracting matches."""
    return length(text) - length(regexp_replace(text, character_class + "+", ""))


def _text_counts(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        window_starts = sequence(lit(1), size(words) + 1, lit(WINDOW_WORDS))
        windowed_distinct_count = aggregate(
            window_starts,
            lit(0),
            lambda acc, i: acc + size(array_distinct(F.slice(words, i, WINDOW_WORDS))),
        )
        return struct(
            parts["characters"].alias("characters"),
            (parts["characters"] - parts["spaces"]).alias("visible"),
            size(words).alias("words"),
            size(array_distinct(words)).alias("distinct_words"),
            windowed_distinct_count.alias("varied_words"),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))).alias(
                "doubled_words"
            ),
            size(lines).alias("lines"),
            size(array_distinct(lines)).alias("distinct_lines"),
            _count(marks, r"\p{Lu}").alias("capitals"),
            _count(marks, "[0-9]").alias("digits"),
            _count(marks, "[.,;:。、，]").alias("pauses"),
            _count(marks, "[!?]").alias("exclamations"),
            _count(marks, r"[#$%&*+/<=>@\[\\\]^_`{|}~]").alias("symbols"),
        )

    def extract_parts(tokens: Column) -> Column:
        return struct(
            length(text).alias("characters"),
            (size(tokens) - 1).alias("spaces"),
            array_remove(tokens, "").alias("words"),
            array_remove(split(text, "\n"), "").alias("lines"),
            # Lowercase letters and spaces make up most of a text, so strip them before counting the other classes.
            regexp_replace(text, r"[a-z ]+", "").alias("marks"),
        )

    return let(let(split(text, r"\s"), extract_parts), compute_counts)


def text_statistics(text: Column) -> Column:
    """Compute statistics for a non-null ``text`` as a struct of finite doubles. Ratios over a zero count are zero."""

    def compute_metrics(counts: Column) -> Column:
        def ratio(numerator: str, denominator: str) -> Column:
            return counts[numerator] / greatest(counts[denominator], lit(1))

        metrics = {
            "words": counts["words"].cast("double"),
            "word_length": ratio("visible", "words"),
            "line_words": ratio("words", "lines"),
            "visible_share": ratio("visible", "characters"),
            "word_variety": ratio("varied_words", "words"),
            "doubled_word_share": ratio("doubled_words", "words"),
            # The Heaps' law exponent, which captures repetition at any distance.
            "vocabulary_growth": log(counts["distinct_words"] + 1)
            / log(counts["words"] + 2),
            "distinct_line_share": ratio("distinct_lines", "lines"),
            "capital_share": ratio("capitals", "visible"),
            "digit_share": ratio("digits", "visible"),
            "pauses_per_word": ratio("pauses", "words"),
            "exclamations_per_word": ratio("exclamations", "words"),
            "symbols_per_word": ratio("symbols", "words"),
        }
        return struct(*(value.alias(name) for name, value in metrics.items()))

    return let(_text_counts(text), compute_metrics)
