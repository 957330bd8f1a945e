"""Tests for WARC parsing and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
from random import Random

from pyspark.sql.functions import lit

from rungwise.llm.revisits import resolve_revisits
from rungwise.llm.urls import canonical_url
from rungwise.llm.warc import parse_records
from tests.support import make_df, values

URL = "http://site.example/page"
PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def make_record(record_id, warc_type, second, url, fields, status, headers, payload):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: 2024-03-31T02:00:{second:02}Z",
        f"WARC-Target-URI: <{url}>",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, second, *headers, url=URL, status=200, fields=(), payload=None
):
    payload = record_id.encode() if payload is None else payload
    return make_record(
        record_id, "response", second, url, fields, status, headers, payload
    )


def make_revisit(record_id, second, *headers, url=URL, fields=(PROFILE_HEADER,)):
    return make_record(record_id, "revisit", second, url, fields, 304, headers, b"")


def parse_raw_records(spark, records):
    return parse_records(make_df(spark, "record binary, head int", zip(records)))


def test_canonical_url_normalizes_equivalent_urls(spark):
    cases = {
        "HTTP://user@Site.Example.:80": "http://site.example/",
        "https://site.example:443/a/./b/../C#top": "https://site.example/a/C",
        "https://site.example:80/a//b/..": "https://site.example:80/a//",
        "http://site.example/%7euser%2f%zz%41%": "http://site.example/~user%2F%zzA%",
        "http://site.example/?b=2&utm_source=x&&a=1": "http://site.example/?a=1&b=2",
        "http://[::1]:8080/../x?gclid": "http://[::1]:8080/x",
        "/relative": None,
        "": None,
        None: None,
    }
    assert {url: canonical_url(url) for url in cases} == cases


def test_parsing_preserves_payload_bytes_and_returns_nulls_for_corrupt_records(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nend"
    record = make_response("a", 1, "X-Note: one\r\n\ttwo: é", payload=payload)
    rows = parse_raw_records(
        spark, [record, record[:-100], b"\xff junk", b"", None]
    ).collect()
    assert rows[0].payload == payload and rows[0].headers == [("X-Note", "one two: é")]
    assert [(row.status, row.truncated) for row in rows[:2]] == [
        (200, False),
        (200, True),
    ]
    assert [(row.warc_type, row.date, row.status) for row in rows[2:]] == [
        (None, None, None)
    ] * 3


def test_gzipped_file_is_read_up_to_truncation(spark):
    records = [
        make_response("a", 1, payload=b"\nWARC/1.1\n"),
        make_revisit("b", 2),
        make_response("c", 3),
    ]
    gzipped = b"".join(map(gzip.compress, records))
    record_ids = [
        row.record_id
        for row in parse_raw_records(spark, [gzipped, gzipped[:-30]]).collect()
    ]
    assert record_ids == ["a", "b", "c", "a", "b", None]


def test_validators_and_dates_determine_revisit_outcome(spark):
    records = [
        make_revisit("too early", 1, 'ETag: "1"'),
        make_response("first", 1, 'ETag: "1"', LAST_MODIFIED_HEADER),
        make_response("first", 1, 'ETag: "1"', LAST_MODIFIED_HEADER),
        make_response("error", 2, status=503),
        make_response("cut off", 2, 'ETag: "1"', fields=["WARC-Truncated: length"]),
        make_revisit("strong", 3, 'etag: "1"', url="HTTP://SITE.example:80/page#x"),
        make_revisit("weak", 3, 'ETag: W/"1"'),
        make_revisit("by date", 3, LAST_MODIFIED_HEADER),
        make_revisit("by date", 3, LAST_MODIFIED_HEADER),
        make_revisit("other tag", 3, 'ETag: "2"', LAST_MODIFIED_HEADER),
        make_revisit("bare", 3),
        make_revisit("no url", 3, 'ETag: "1"', url=""),
        make_revisit("no date", 99, 'ETag: "1"'),
        make_revisit("other profile", 3, 'ETag: "1"', fields=[]),
        make_response("tie a", 4, 'ETag: "3"'),
        make_response("tie b", 4, 'ETag: W/"3"', payload=b""),
        make_revisit("weak on weak", 5, 'ETag: W/"3"'),
        make_revisit("strong on weak", 5, 'ETag: "3"'),
    ]
    colliding_columns = {
        name: lit(1) for name in ("digest", "stored", "outcome", "capture")
    }
    resolved_df = resolve_revisits(
        parse_raw_records(spark, records).withColumns(colliding_columns)
    )
    assert values(resolved_df, "record_id", "outcome", "original_id", "payload") == [
        ("bare", "unverified", "first", None),
        ("by date", "resolved", "first", b"first"),
        ("by date", "resolved", "first", b"first"),
        ("no date", "no_original", None, None),
        ("no url", "no_original", None, None),
        ("other tag", "changed", "first", None),
        ("strong", "resolved", "first", b"first"),
        ("strong on weak", "changed", "tie b", None),
        ("too early", "no_original", None, None),
        ("weak", "resolved", "first", b"first"),
        ("weak on weak", "resolved", "tie b", b""),
    ]


def test_only_permitted_headers_are_updated(spark):
    old_headers = [
        'ETag: "1"',
        "Content-Length: 1",
        "Link: a",
        "Link: b",
        "X-Hop: old",
        "Server: s",
    ]
    new_headers = ['ETag: "1"', "Content-Length: 0", "LINK: c", "link: d"]
    new_headers += ["Connection: a, X-Hop", "X-Hop: new"]
    resolved_df = resolve_revisits(
        parse_raw_records(
            spark,
            [make_response("a", 1, *old_headers), make_revisit("b", 2, *new_headers)],
        )
    )
    assert [": ".join(field) for field in resolved_df.first().headers] == [
        "Content-Length: 1",
        "X-Hop: old",
        "Server: s",
        'ETag: "1"',
        "LINK: c",
        "link: d",
    ]


def test_hot_url_is_resolved_across_slices(spark, at_scale):
    seconds = sorted(Random(1).sample(range(1, 60), 4))
    records = [
        make_response(f"{second}", second, LAST_MODIFIED_HEADER) for second in seconds
    ]
    records += [
        make_revisit(f"{n:03}", n // 3, LAST_MODIFIED_HEADER) for n in range(180)
    ]
    expected_seconds = [
        max((s for s in seconds if s < n // 3), default=None) for n in range(180)
    ]
    assert values(
        resolve_revisits(parse_raw_records(spark, records)), "record_id", "payload"
    ) == [
        (f"{n:03}", second and b"%d" % second)
        for n, second in enumerate(expected_seconds)
    ]


def test_empty_crawl_has_no_revisits(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
