"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Executors read files in parallel, scanning each sequentially with one record in memory at a time.
Writes go through Spark's commit protocol, so a failed or retried task leaves no partial or
duplicate file.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chopcast.llm.text import map_slices
from chopcast.operators.joins import lookup_join
from chopcast.shipping import ship_package
from chopcast.sources import files

RECORDS_PER_FILE = 10_000
MAX_RECORD_BYTES = 1 << 30
# Spark loads files up to this size fully into memory. Tasks stream larger ones.
WHOLE_FILE_BYTES = 128 << 20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 10_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised for an invalid record. The message is the code reported in the ``error`` column."""


def write_archives(
    pages: DataFrame, directory: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``directory``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is the ``response``, and
    the others are ``revisit`` records that refer to it. Rows with the same id and payload are
    written the same way. A page without an id is never referenced, and a missing URL is written as
    ``about:blank``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = [
        F.col("payload"),
        F.col("page_id"),
        F.make_valid_utf8("url"),
        F.col("original"),
    ]
    members = map_slices(partial(_compress_records, date), "binary", *fields)
    (
        lookup_join(records, originals, ["digest"], "left")
        .select(members.cast("string"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(directory, compression="none", lineSep="\0")
    )
    for path in files.glob_paths(spark, f"{directory}/part-*.txt"):
        files.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession,
    directory: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``directory`` as one ``RECORD_SCHEMA`` row per gzip member.

    ``payload`` is the record block without any HTTP header. A revisit record has no payload, and
    reports the size and digest of the payload it refers to. Digests are returned as declared,
    without the algorithm prefix, and default to the base32 SHA-1.

    A corrupt member never fails the job or causes later records to be skipped. It produces a row
    with its ``file``, its ``offset`` and an ``error`` of ``bad_gzip``, ``truncated``,
    ``too_large``, ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``.
    """
    ship_package(spark)
    files.require_path(spark, directory, "folder of archives")
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(directory)
    )
    is_small = F.col("length") <= whole_file_bytes
    small_files = binary_files.where(is_small)
    large_files = binary_files.where(~is_small)
    archives = small_files.select("path", "content").unionByName(
        large_files.select("path"), True
    )
    return archives.mapInArrow(
        partial(_read_files, max_record_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``; null for other ids."""
    return F.regexp_extract(record_id, r"\A<urn:page:(-?\d+):", 1).try_cast("bigint")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _sha1_base32(content: bytes) -> str:
    return _encode_base32(hashlib.sha1(content).digest())


def _build_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_record(
    date: str,
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
) -> bytes:
    digest = _sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{original_id}:{digest}>"
        fields["WARC-Profile"] = _REVISIT_PROFILE
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def _compress_records(date: str, *columns: pa.Array) -> pa.Array:
    """Gzip each record, omitting the last byte, which the text writer adds as its line separator.

    That byte is the most significant byte of the uncompressed size, so it is 0 below 16 MiB. A
    larger record is followed by an empty gzip member, which readers skip.
    """
    members = []
    for row in zip(*(column.tolist() for column in columns)):
        member = gzip.compress(_build_record(date, *row), compresslevel=6, mtime=0)
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        members.append(member[:-1])
    return pa.array(members, pa.binary())


def _read_files(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].tolist(), batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_file(path)
            ) as file:
                for record in read_records(file, max_record_bytes):
                    rows.append({"file": path, **record})
                    buffered_bytes += len(record.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_file(path: str) -> BinaryIO:
    if path.startswith("file:"):
        file_system = LocalFileSystem()
        location = path.removeprefix("file:")
    else:
        file_system, location = FileSystem.from_uri(
            quote(re.sub(r"\As3a:", "s3:", path), ":/@")
        )
    return io.BufferedReader(file_system.open_input_file(location), _BATCH_BYTES)


def read_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield the verified records of one archive, and an ``error`` entry per corrupt member."""
    offset = 0
    while _seek_and_check_data(file, offset):
        try:
            content = _inflate_member(file, max_record_bytes)
        except CorruptRecordError as error:
            yield {"offset": offset, "error": str(error)}
            offset = _find_next_member(file, offset + 1)
            continue
        try:
            if content:
                yield {"offset": offset, **_parse_record(content)}
        except CorruptRecordError as error:
            yield {"offset": offset, "error": str(error)}
        offset = file.tell()


def _seek_and_check_data(file: BinaryIO, offset: int) -> bool:
    """Seek to ``offset`` and return whether any data remains."""
    file.seek(offset)
    has_more = bool(file.read(1))
    file.seek(offset)
    return has_more


def _inflate_member(file: BinaryIO, max_bytes: int) -> bytes:
    """Decompress the gzip member at the current position in chunks, then seek to its end."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    size = 0
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        if not chunk:
            raise CorruptRecordError("truncated")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("bad_gzip") from error
        size += len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("too_large")
    file.seek(file.tell() - len(decompressor.unused_data))
    return b"".join(parts)


def _find_next_member(file: BinaryIO, offset: int) -> int:
    """Return the position of the next gzip header at or after ``offset``, or of EOF if none."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        if _GZIP_MAGIC in chunk:
            return offset + chunk.index(_GZIP_MAGIC)
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lowercase name, and the body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None


def _verify_digest(
    content: bytes, declared_digest: str | None, error_code: str
) -> None:
    """Verify a base32 or hex digest such as ``sha1:...``. Unknown algorithms are skipped."""
    label, _, value = (declared_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value.upper().rstrip("=") not in (
            _encode_base32(digest),
            digest.hex().upper(),
        ):
            raise CorruptRecordError(error_code)


def _parse_record(content: bytes) -> dict:
    fields, body = _split_header(content)
    length = _parse_content_length(fields)
    if not content.startswith(b"WARC/") or length is None:
        raise CorruptRecordError("bad_header")
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("bad_length")
    block = body[:length]
    _verify_digest(block, fields.get("warc-block-digest"), "bad_block_digest")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)
    declared_digest = fields.get("warc-payload-digest")
    digest = declared_digest and declared_digest.rpartition(":")[2]
    if fields.get("warc-type") == "revisit":
        size = _parse_content_length(http_headers)
        payload = None
    else:
        _verify_digest(payload, declared_digest, "bad_payload_digest")
        size = len(payload)
        digest = digest or _sha1_base32(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }
