"""Tests that synthetic, deliberately corrupt WARC records do not exhaust task resources."""

import gzip
import tracemalloc

from rungwise.llm.warc import read_records


def test_overstated_content_length_in_gzipped_record_does_not_preallocate_memory():
    content = gzip.compress(b"WARC/1.1\r\nContent-Length: 2000000000\r\n\r\nshort")
    tracemalloc.start()
    try:
        (record,) = read_records(content)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record["truncated"] and record["payload"] == b"short"
    assert peak_bytes < 32 << 20


def test_header_folded_over_many_lines_is_fully_parsed():
    num_folds = 300_000
    block = (
        b"HTTP/1.1 200 OK\r\nLink: a\r\n"
        + b"\tmore\r\n" * num_folds
        + b"Age: 1\r\n\r\nbody"
    )
    (record,) = read_records(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s" % (len(block), block)
    )
    assert record["headers"] == [("Link", "a" + " more" * num_folds), ("Age", "1")]
    assert record["payload"] == b"body" and not record["truncated"]
