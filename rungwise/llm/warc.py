"""Parse WARC records and their HTTP responses into DataFrame columns."""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rungwise.llm.arrays import limit_arrow_batch_size
from rungwise.llm.urls import canonical_url

RECORD_SCHEMA = """
    record_id string, warc_type string, profile string, url string, canonical_url string,
    date timestamp, truncated boolean,
    status int, headers array<struct<name string, value string>>, payload binary"""

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})\b")
_LENGTH = re.compile("[0-9]{1,10}")
_GZIP_MAGIC = b"\x1f\x8b"
# Target size of each output batch, and the estimated overhead per record.
_BATCH_BYTES = 8 << 20
_BYTES_BESIDE_PAYLOAD = 2048


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (name, value) header pairs up to the next empty line, joining folded lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1].append(line.strip())
        elif ":" in line:
            fields.append([part.strip() for part in line.split(":", 1)])
    return [(name, " ".join(lines)) for name, *lines in fields]


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an incorrect length cannot over-allocate memory."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def _read_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after the WARC version line."""
    fields = {name.lower(): value for name, value in _read_fields(stream)}
    length = _LENGTH.fullmatch(fields.get("content-length", ""))
    block = _read_block(stream, int(length[0]) if length else 0)
    url = fields.get("warc-target-uri", "").strip("<>") or None
    record = {
        "record_id": fields.get("warc-record-id"),
        "warc_type": fields.get("warc-type", "").lower() or None,
        "profile": fields.get("warc-profile"),
        "url": url,
        "canonical_url": canonical_url(url),
        "date": _parse_timestamp(fields.get("warc-date", "")),
        "truncated": "warc-truncated" in fields
        or not length
        or len(block) < int(length[0]),
        "payload": block,
    }
    message = BytesIO(block)
    if status := _STATUS_LINE.match(message.readline()):
        record.update(
            status=int(status[1]), headers=_read_fields(message), payload=message.read()
        )
    return record


def read_records(content: bytes) -> Iterator[dict]:
    """Yield the WARC records in one binary value. See :func:`parse_records` for details."""
    stream, is_valid = BytesIO(content), False
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
                is_valid = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        is_valid = False
    if not is_valid:
        yield {}


def parse_records(df: DataFrame, content_col: str = "record") -> DataFrame:
    """Parse a binary column into one ``RECORD_SCHEMA`` row per WARC record.

    Each value may be a single record or a whole file from Spark's ``binaryFile`` source, plain or
    gzipped. Missing or malformed fields are null. A record is ``truncated`` if it has a
    WARC-Truncated header, has no valid Content-Length, or is shorter than declared. An all-null row
    is emitted for a value with no records, and where a gzip stream is corrupt or ends early.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for value in (value for batch in batches for value in batch[0]):
            for record in read_records(value.as_py() or b""):
                records.append(record)
                buffered_bytes += (
                    len(record.get("payload", b"")) + _BYTES_BESIDE_PAYLOAD
                )
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.select(content_col).mapInArrow(parse_warc, schema)
