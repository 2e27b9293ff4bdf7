"""All crawl records in this file are synthetic test data."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import col, map_from_entries

from ballast.llm.archives import read_archives, split_archives
from ballast.llm.revisits import resolve_revisits
from ballast.llm.warc import canonical_url, parse_records
from tests.llm.samples import with_clashing_columns
from tests.support import create_dataframe, values


def record(
    record_id, url, hour, *headers, status=304, body=b"", fields=(), newline="\r\n"
):
    http_block = (
        newline.join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"warc-target-uri: {url}",
        f"WARC-Date: {'never' if hour is None else (datetime(2024, 1, 1) + timedelta(hours=hour)).isoformat()}Z",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block + b"\r\n\r\n"


def parse_test_records(spark, *records):
    return parse_records(
        with_clashing_columns(create_dataframe(spark, "record binary", zip(records)))
    )


def test_canonical_urls(spark):
    cases = {
        "<HTTP://Site.TEST.:80>": "http://site.test/",
        "https://site.test:80/a/./b/../%7euser/%2f%zz": "https://site.test:80/a/~user/%2F%zz",
        "https://site.test/?b=2&utm_source=x&a=1#top": "https://site.test/?a=1&b=2",
        "https://Me@[::1]:443/../a/b/..?": "https://Me@[::1]/a/",
        "http://site.test/.well-known//A": "http://site.test/.well-known//A",
        "http:///path": None,
        "dns:site.test": None,
        None: None,
    }
    urls = create_dataframe(spark, "n int, url string", enumerate(cases)).withColumn(
        "url", canonical_url(col("url"))
    )
    assert values(urls, "url", by="n") == list(cases.values())


def test_parser_preserves_binary_payloads_and_handles_malformed_records(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    full_record = record(
        "a", "u", 0, "X-Long: é", "\tfolded: yes", status=200, body=body
    )
    rows = (
        parse_test_records(
            spark, None, b"", b"\xff garbage", full_record, full_record[:-99]
        )
        .orderBy("record_id", "truncated")
        .collect()
    )
    assert all(value is None for row in rows[:3] for value in row)
    assert (rows[3].status, rows[3].headers, rows[3].payload) == (
        200,
        [("X-Long", "é folded: yes")],
        body,
    )
    assert [row.truncated for row in rows[3:]] == [None, "unspecified"]


def test_resolve_revisits_assigns_outcomes_and_merges_headers(spark):
    url = "http://site.test/"
    last_modified = "Last-Modified: Monday"
    stored_headers = (
        'ETag: "2"',
        last_modified,
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
        "Age: 1",
    )
    revisit_headers = (
        'etag: "2"',
        "Content-Length: 0",
        "vary: c",
        "Set-Cookie: x",
        "Age: 9",
        "Connection: close, Age",
    )
    records = parse_test_records(
        spark,
        record("old", url, 1, 'ETag: "1"', status=200, body=b"old"),
        record("lower", url, 3, 'ETag: "0"', status=200, body=b"tie"),
        *2
        * [
            record(
                "new",
                "HTTP://SITE.test:80",
                3,
                *stored_headers,
                status=200,
                body=b"new",
            )
        ],
        record("part", url, 4, status=206, body=b"n"),
        record("cut", url, 4, status=200, body=b"n", fields=["WARC-Truncated: length"]),
        record("r1", url, 0, 'ETag: "1"'),
        record("r2", url, 3, 'ETag: "1"'),
        record("r3", url + "#part", 5, *revisit_headers),
        *2 * [record("r4", url, 5, 'ETag: W/"2"')],
        record("r5", url, 5, 'ETag: "1"', last_modified),
        record("r6", url, 5, last_modified),
        record("r7", url, 5),
        record("r8", url, None),
        record("r9", "", 5),
        None,
    )
    rows = (
        resolve_revisits(with_clashing_columns(records)).orderBy("record_id").collect()
    )
    assert [(row.outcome, row.original_id, row.payload) for row in rows] == [
        ("no_original", None, None),
        ("etag", "old", b"old"),
        *3 * [("etag", "new", b"new")],
        ("validator_mismatch", "new", None),
        ("last_modified", "new", b"new"),
        ("unvalidated", "new", b"new"),
        *2 * [("no_original", None, None)],
    ]
    merged_headers = [": ".join(entry) for entry in rows[2].headers]
    assert merged_headers == [
        last_modified,
        "Content-Length: 3",
        "Age: 1",
        'etag: "2"',
        "vary: c",
    ]


def test_null_in_response_or_revisit_column_has_defined_outcome(spark):
    def make_capture(url, hour, status):
        return {
            "record_id": f"{url}#{hour}",
            "warc_type": "revisit" if status == 304 else "response",
            "target_uri": url,
            "profile": "server-not-modified" if status == 304 else None,
            "truncated": None,
            "warc_date": datetime(2024, 1, 1, hour),
            "status": status,
            "headers": [
                {"name": "ETag", "value": "1"},
                {"name": None, "value": None},
                None,
            ],
            "payload": b"",
        }

    # Expected outcomes per column: (null in the response, null in the revisit). None means no output row.
    outcomes = {
        "record_id": ("etag", "etag"),
        "warc_type": ("no_original", None),
        "target_uri": ("no_original", "no_original"),
        "profile": ("etag", "etag"),
        "warc_date": ("no_original", "no_original"),
        "status": ("no_original", "etag"),
        "headers": ("validator_mismatch", "unvalidated"),
        "payload": ("no_original", "etag"),
    }
    rows, expected = [], []
    for column, outcomes_by_side in outcomes.items():
        for side, outcome in enumerate(outcomes_by_side):
            url = f"http://site.test/{column}/{side}"
            pair = [make_capture(url, 1, 200), make_capture(url, 2, 304)]
            pair[side][column] = None
            rows += [tuple(capture.values()) for capture in pair]
            if outcome:
                expected.append(
                    (
                        pair[1]["record_id"],
                        outcome,
                        b"" if outcome in ("etag", "unvalidated") else None,
                    )
                )
    resolved = resolve_revisits(
        create_dataframe(
            spark, parse_test_records(spark).schema.toNullable().toDDL(), rows
        )
    )
    assert Counter(values(resolved, "record_id outcome payload")) == Counter(expected)


def test_skewed_url_is_resolved_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    response_hours = [3, 4, *random.Random(0).sample(range(300, 400), 5)]
    records = (
        record(
            hour,
            "http://hot.test/",
            hour,
            status=200 if hour in response_hours else 304,
        )
        for hour in range(400)
    )
    resolved = resolve_revisits(parse_test_records(spark, *records)).selectExpr(
        "int(record_id) at", "int(original_id) source"
    )
    expected = [
        (hour, max((h for h in response_hours if h < hour), default=None))
        for hour in range(400)
        if hour not in response_hours
    ]
    assert values(resolved, "at source") == expected


def test_empty_archive_has_no_revisits(spark):
    assert resolve_revisits(parse_test_records(spark)).isEmpty()


def test_parser_accepts_bare_lf_and_returns_null_payload_for_unterminated_headers(
    spark,
):
    bare_lf = record(
        "a",
        "u",
        0,
        'ETag: "1"',
        "X: y",
        " z",
        status=200,
        body=b"hello\r\n\r\n\n\n",
        newline="\n",
    )
    unterminated = record("b", "u", 0, 'ETag: "1"', status=200, body=b"hello").replace(
        b"\r\n\r\nhello", b"\r\nhello\r\n"
    )
    assert values(
        parse_test_records(spark, bare_lf, unterminated), "record_id headers payload"
    ) == [
        ("a", [("ETag", '"1"'), ("X", "y z")], b"hello\r\n\r\n\n\n"),
        ("b", [("ETag", '"1"')], None),
    ]


def test_archive_corruption_is_reported_and_isolated_to_affected_records(spark):
    first = record("first", "u", 0)
    last = record("last", "u", 1, status=200, body=random.Random(0).randbytes(2**22))
    nested = record("nested", "u", 0, status=200, body=b"\r\n\r\n" + first)
    files = {
        "a": nested
        + b"stray\nlines\n"
        + first.replace(b"Content-Length", b"Size")
        + last[:-9],
        "b": gzip.compress(first)
        + gzip.compress(nested)[:-8]
        + bytes(8)
        + gzip.compress(last, 1),
        "c": gzip.compress(first) + gzip.compress(last, 1)[:-999],
        "d": None,
        "e": b"",
    }
    records = split_archives(
        with_clashing_columns(
            create_dataframe(spark, "name string, content binary", files.items())
        ),
        "name",
    )
    assert values(records, "file problem record", by="file place") == [
        ("a", None, nested[:-4]),
        ("a", "not_warc", None),
        ("a", "no_length", None),
        ("a", "cut_short", last[:-9]),
        ("b", None, first[:-4]),
        ("b", "corrupt_gzip", None),
        ("b", None, last[:-4]),
        ("c", None, first[:-4]),
        ("c", "corrupt_gzip", None),
    ]


def test_random_crawl_histories_match_brute_force_for_plain_and_gzipped_files(
    spark, tmp_path
):
    rng, visits, records = random.Random(9), [], []
    header_choices = {
        "ETag": ['"1"', '"2"', 'W/"1"'],
        "Last-Modified": ["Mon", "Tue"],
        "Age": "12",
        "Server": "st",
    }
    for n in range(600):
        headers = {
            name: rng.choice(options)
            for name, options in header_choices.items()
            if rng.random() < 0.6
        }
        record_id, url = f"{n:03}", f"http://site.test/{n % 40}"
        hour, status = rng.randrange(9), rng.choice([200, 304, 404])
        visits.append((hour, record_id, url, status, headers))
        header_lines = map(": ".join, headers.items())
        body = record_id.encode() * (status != 304)
        records.append(
            record(
                record_id,
                url,
                hour,
                *header_lines,
                status=status,
                body=body,
                newline=rng.choice(["\n", "\r\n"]),
            )
        )
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::3]))
    (tmp_path / "by_record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::3]))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[2::3])))

    def resolve_brute_force(hour, record_id, url, _, revisit_headers):
        earlier_responses = [
            visit for visit in visits if visit[0] < hour and visit[2:4] == (url, 200)
        ]
        if not earlier_responses:
            return record_id, "no_original", None, None
        _, original_id, _, _, stored_headers = max(earlier_responses)
        if "ETag" in revisit_headers and "ETag" in stored_headers:
            outcome = (
                revisit_headers["ETag"]
                in (stored_headers["ETag"], "W/" + stored_headers["ETag"])
                and "etag"
            )
        elif "Last-Modified" in revisit_headers:
            outcome = (
                revisit_headers["Last-Modified"] == stored_headers.get("Last-Modified")
                and "last_modified"
            )
        else:
            outcome = "ETag" not in revisit_headers and "unvalidated"
        if not outcome:
            return record_id, "validator_mismatch", None, None
        return (
            record_id,
            outcome,
            stored_headers
            | {
                key: revisit_headers[key] for key in revisit_headers.keys() - {"Server"}
            },
            original_id.encode(),
        )

    resolved = resolve_revisits(parse_records(read_archives(spark, str(tmp_path))))
    with_header_map = resolved.withColumn("headers", map_from_entries("headers"))
    actual = values(
        with_header_map, "record_id outcome headers payload", by="record_id"
    )
    assert (
        actual == [resolve_brute_force(*visit) for visit in visits if visit[3] == 304]
        and len({row[1] for row in actual}) == 5
    )
