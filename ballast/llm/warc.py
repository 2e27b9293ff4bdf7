"""Web archive (WARC) record parsing, HTTP header extraction and URL canonicalisation in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
    zeroifnull,
)

from ballast.llm.tables import column, with_column_once, let

# Maps output column names to the WARC header fields extracted as strings.
WARC_FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
}
# Captures the scheme, user, host, port, path and query of an absolute URL.
URL_PATTERN = r"(?s)^([A-Za-z][\w+.-]*+)://([^/?#@]*+@)?([^/?#]*?)(?::(\d*+))?(/[^?#]*+)?(?:\?([^#]*+))?(?:#.*+)?\z"
DEFAULT_PORTS = {"http": "80", "https": "443"}
TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    return get(
        F.filter(headers, lambda entry: lower(entry["name"]) == name.lower()), 0
    )["value"]


def _split_head_and_body(message: Column) -> Column:
    """Split a message at its first empty line into a struct of ``head``, with header lines unfolded, and ``body``.

    Bare LF line endings are accepted because some servers send them. The body is null if there is no empty line.
    """

    def split_at(position: Column) -> Column:
        head = substr(message, lit(1), coalesce(position - 1, length(message))).cast(
            "string"
        )
        body = substr(
            message,
            position
            + when(substr(message, position + 1, lit(1)) == lit(b"\r"), 3).otherwise(2),
        )
        return struct(
            regexp_replace(head, r"\r?\n[ \t]+", " ").alias("head"), body.alias("body")
        )

    return let(
        nullifzero(regexp_instr(decode(message, "ISO-8859-1"), lit(r"\n\r?\n"))),
        split_at,
    )


def parse_records(raw_records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse one WARC record per row, as returned by ``read_archives``, into the columns ``resolve_revisits`` expects.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``profile``, ``truncated`` and ``warc_date``, plus the HTTP
    response's ``status``, ``headers`` (ordered name/value pairs) and raw ``payload``. Missing or malformed fields are
    null, and no rows are dropped. A content block shorter than its declared length is marked as truncated.
    """
    warc = with_column_once(
        raw_records, "_warc", _split_head_and_body(column(record_column).cast("binary"))
    ).select("_warc.*")

    def extract_field(name: str) -> Column:
        return nullif(
            trim(regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)), lit("")
        )

    fields = warc.select(
        *(extract_field(name).alias(alias) for alias, name in WARC_FIELDS.items()),
        extract_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        coalesce(extract_field("Content-Length").try_cast("int"), length("body")).alias(
            "declared"
        ),
        "body",
    )
    http = with_column_once(
        fields, "http", _split_head_and_body(substr("body", lit(1), "declared"))
    )
    header_lines = regexp_extract_all("http.head", lit(r"\n([^\r\n:]+:[^\r\n]*)"))
    is_response = col("http.head").startswith("HTTP/")

    def parse_header_line(line: Column) -> Column:
        name, value = (btrim(split(line, ":", 2)[i], lit(" \t")) for i in (0, 1))
        return struct(name.alias("name"), value.alias("value"))

    truncation_reason = when(
        zeroifnull(length("body")) < col("declared"), "unspecified"
    )
    return http.withColumn(
        "truncated", coalesce("truncated", truncation_reason)
    ).select(
        *WARC_FIELDS,
        "warc_date",
        regexp_extract("http.head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        when(is_response, transform(header_lines, parse_header_line)).alias("headers"),
        when(is_response, col("http.body")).alias("payload"),
    )


def _normalize_percent_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_token(token: Column) -> Column:
        decoded = decode(unhex(substring(token, 2, 2)), "ISO-8859-1")
        normalized = when(decoded.rlike("[A-Za-z0-9._~-]"), decoded).otherwise(
            upper(token)
        )
        return when(token.rlike(r"^%\p{XDigit}{2}"), normalized).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"%\p{XDigit}{2}|%|[^%]+"), 0)
    return when(
        text.contains("%"), array_join(transform(tokens, normalize_token), "")
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null unless it is an absolute URL with a host.

    Lowercases the scheme and host, and normalises percent escapes and dot segments per RFC 3986. Removes the default
    port, the fragment and tracking parameters, and sorts the remaining query parameters.
    """

    def build_url(parts: Column) -> Column:
        scheme, user, host, port, path, query = (parts[i] for i in range(6))
        scheme = lower(scheme)
        host = rtrim(lower(host), lit("."))
        is_default_port = concat_ws(":", scheme, port).isin(
            [":".join(pair) for pair in DEFAULT_PORTS.items()]
        ) | (port == "")
        parameters = F.filter(
            split(_normalize_percent_escapes(query), "&"),
            lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN),
        )
        authority = concat(user, concat_ws(":", host, when(~is_default_port, port)))
        base_url = concat(
            scheme,
            lit("://"),
            authority,
            let(_normalize_percent_escapes(path), _remove_dot_segments),
        )
        sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
        return when(host != "", concat_ws("?", base_url, sorted_query))

    # WARC 1.0 writers wrap the URL in angle brackets.
    trimmed_url = btrim(url, lit(" <>"))
    return let(
        array(
            *(regexp_extract(trimmed_url, URL_PATTERN, group) for group in range(1, 7))
        ),
        build_url,
    )
