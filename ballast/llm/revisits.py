"""Reconstruct full responses for a crawl's "not modified" records.

A crawler that revalidates a page it already has gets a 304 with no body. The page at that time is the latest prior
full response for the same canonical URL, provided the validators match, with its headers updated from the 304
(RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only keys and dates, and is range-partitioned so that a heavily captured URL can span chunks.
Payloads are shuffled only once, when joined to the revisits that need them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    split,
    transform,
    when,
)

from ballast.llm.tables import let, materialize_with_row_ids
from ballast.llm.warc import canonical_url, header
from ballast.operators.joins import lookup
from ballast.operators.ranking import forward_fill, with_range_chunks

# Headers that a 304 may update. Excludes hop-by-hop headers and those that describe the stored payload.
REFRESHABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

IS_FULL_RESPONSE = """
    lower(warc_type) = 'response' AND status IN (200, 203) AND truncated IS NULL AND payload IS NOT NULL
"""
IS_NOT_MODIFIED = """
    lower(warc_type) = 'revisit' AND contains(profile, 'server-not-modified')
    OR lower(warc_type) IN ('revisit', 'response') AND status = 304
"""


def resolve_revisits(
    records: DataFrame, refreshable: Collection[str] = REFRESHABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified record with its restored response. ``records`` is ``parse_records`` output.

    The columns are ``record_id``, ``target_uri``, ``canonical_url``, ``warc_date``, ``outcome``, the ``original_id``
    and ``original_date`` of the latest strictly earlier full response and, if that response is accepted, the restored
    ``status``, ``headers`` and ``payload``. The outcome is one of:

    - ``etag`` or ``last_modified``: accepted because that validator matches. ETags take precedence if both sides have
      one; a strong ETag in the revisit must match exactly, and a weak one may differ by the ``W/`` prefix.
    - ``unvalidated``: accepted without validation because the revisit has no validator.
    - ``validator_mismatch``: rejected, with no fallback to an older response.
    - ``no_original``: the archive has no earlier full response, or the revisit has no usable URL or date.

    Partial, truncated and error responses are never used as originals. Ties on date go to the highest record id.
    Duplicate revisits produce duplicate rows; duplicate responses do not. Other columns are ignored, and empty input
    yields no rows.

    Records with a null type are skipped, as are responses with a null URL, date, status or payload. Either status or
    profile is enough to identify a revisit. Null headers are treated as empty, and null record ids are preserved.
    Payloads are restored unchanged, including empty and very large ones.
    """
    relevant = records.where(f"{IS_FULL_RESPONSE} OR {IS_NOT_MODIFIED}").select(
        *"record_id target_uri warc_date status headers payload".split(),
        canonical_url(col("target_uri")).alias("canonical_url"),
        expr(f"({IS_FULL_RESPONSE}) IS TRUE AS is_full"),
    )
    captures = materialize_with_row_ids(relevant, "capture", "captures")
    originals = captures.where("is_full").selectExpr(
        "capture AS original",
        "record_id AS original_id",
        "warc_date AS original_date",
        "status",
        "headers AS stored_headers",
        "payload",
    )
    revisits = captures.where("NOT is_full").drop("status", "payload")
    revisits = revisits.join(_match_latest_prior_response(captures), "capture", "left")
    # Unmatched revisits use their own id as the join key, which matches nothing and avoids null-key skew.
    joined = lookup(
        revisits.withColumn("original", coalesce("original", "capture")),
        originals,
        "original",
    )
    is_accepted = col("outcome").isin("etag", "last_modified", "unvalidated")
    merged_headers = _refresh_headers(
        col("stored_headers"), col("headers"), refreshable
    )
    return joined.withColumn(
        "outcome", _revalidation_outcome(col("stored_headers"), col("headers"))
    ).select(
        *"record_id target_uri canonical_url warc_date outcome original_id original_date".split(),
        when(is_accepted, col("status")).alias("status"),
        when(is_accepted, merged_headers).alias("headers"),
        when(is_accepted, col("payload")).alias("payload"),
    )


def _match_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``capture`` to its ``original``.

    Revisits sort first on equal dates, so they only match strictly earlier responses.
    """
    timeline = captures.where(
        "canonical_url IS NOT NULL AND warc_date IS NOT NULL"
    ).selectExpr(
        "xxhash64(canonical_url) AS url_hash",
        *"canonical_url warc_date is_full record_id capture".split(),
        "IF(is_full, capture, NULL) AS original",
    )
    sort_columns = ["warc_date", "is_full", "record_id", "capture"]
    chunked = with_range_chunks(timeline, "url_hash", "canonical_url", *sort_columns)
    filled = forward_fill(
        chunked,
        ["original"],
        ["url_hash", "canonical_url"],
        ", ".join(sort_columns),
        "chunk",
    )
    return filled.where("NOT is_full").select("capture", "original")


def _revalidation_outcome(old_headers: Column, new_headers: Column) -> Column:
    def compare_validators(validators: Column) -> Column:
        old_etag, new_etag, old_date, new_date = (
            validators[index] for index in range(4)
        )
        etag_matches = (new_etag == old_etag) | (
            new_etag == concat(lit("W/"), old_etag)
        )
        return (
            when(col("original_date").isNull(), "no_original")
            .when(etag_matches, "etag")
            .when(etag_matches.isNull() & (new_date == old_date), "last_modified")
            .when(new_etag.isNull() & new_date.isNull(), "unvalidated")
            .otherwise("validator_mismatch")
        )

    return let(
        array(
            *(
                header(headers, name)
                for name in ("ETag", "Last-Modified")
                for headers in (old_headers, new_headers)
            )
        ),
        compare_validators,
    )


def _refresh_headers(
    old_headers: Column, new_headers: Column, refreshable: Collection[str]
) -> Column:
    """Update the stored headers, replacing all entries of each refreshable header that the revisit sends."""
    old_headers, new_headers = (
        coalesce(headers, array()) for headers in (old_headers, new_headers)
    )
    hop_by_hop = split(
        lower(coalesce(header(new_headers, "Connection"), lit(""))), r"\s*,\s*"
    )
    allowed = array_except(
        lit([name.lower() for name in refreshable]).cast("array<string>"), hop_by_hop
    )

    def merge(names: Column) -> Column:
        def is_replaced(entry: Column) -> Column:
            return array_contains(names, lower(entry["name"])).eqNullSafe(True)

        return concat(
            F.filter(old_headers, lambda entry: ~is_replaced(entry)),
            F.filter(new_headers, is_replaced),
        )

    return let(
        array_intersect(
            allowed, transform(new_headers, lambda entry: lower(entry["name"]))
        ),
        merge,
    )
