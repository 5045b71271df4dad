import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chopcast.llm import warc
from chopcast.session import create_small_df
from tests.support import assert_rows_equal

FIXED_TIMESTAMP = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)


def make_pages(spark, rows):
    pages = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return pages.withColumns(
        dict.fromkeys(["digest", "payload", "original"], F.lit("mine"))
    )


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_gzip_member(block, *headers, length=None):
    length = len(block) if length is None else length
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"content-length: {length}",
        *headers,
        "",
        "",
    ]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n")


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    # Includes synthetic payloads and a URL that mimic WARC record framing.
    framing_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08\x00é😀"
    large_payload = "long " * 3_500_000
    rows = [
        (3, "a", "x"),
        (-2, "b", "x"),
        (None, "c", "x"),
        (4, None, None),
        (5, "d\r\ne f", ""),
    ]
    rows += [
        (6, "g", framing_payload),
        (6, "g", framing_payload),
        (7, "h", large_payload),
        (None, "i", "alone"),
    ]
    output_dir = str(tmp_path / "odd name%20")
    warc.write_archives(make_pages(spark, rows), output_dir, FIXED_TIMESTAMP)

    def make_expected_row(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type = "response" if refers_to is None else "revisit"
        payload_md5 = hashlib.md5(payload).hexdigest() if refers_to is None else None
        return (
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            sha1_base32(payload),
            payload_md5,
        )

    for whole_file_bytes in (warc.WHOLE_FILE_BYTES, 0):
        records = warc.read_archives(
            spark, output_dir, whole_file_bytes=whole_file_bytes
        ).select(
            warc.parse_page_id("record_id").alias("page_id"),
            "url",
            "record_type",
            warc.parse_page_id("refers_to").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
            F.md5("payload"),
        )
        assert_rows_equal(
            records,
            [
                make_expected_row(-2, "b", "x"),
                make_expected_row(3, "a", "x", -2),
                make_expected_row(None, "c", "x", -2),
                make_expected_row(4, "about:blank", ""),
                make_expected_row(5, "d%0D%0Ae%20f", "", 4),
                *[make_expected_row(6, "g", framing_payload)] * 2,
                make_expected_row(7, "h", large_payload),
                make_expected_row(None, "i", "alone"),
            ],
        )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_pages(spark, [(1, "", "é"), (2, "", "é"), (3, "", "e"), (4, "", "e")])
    warc.write_archives(pages, f"{tmp_path}/out", FIXED_TIMESTAMP, min_revisit_bytes=2)
    revisits = warc.read_archives(spark, f"{tmp_path}/out").where(
        "record_type = 'revisit'"
    )
    assert_rows_equal(revisits.select(warc.parse_page_id("record_id")), [(2,)])


def test_empty_input_writes_no_records_and_overwrite_fails(spark, tmp_path):
    warc.write_archives(make_pages(spark, []), f"{tmp_path}/out", FIXED_TIMESTAMP)
    assert warc.read_archives(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(AnalysisException):
        warc.write_archives(make_pages(spark, []), f"{tmp_path}/out", FIXED_TIMESTAMP)


# The corrupt records are synthetic.
@pytest.mark.parametrize(
    ("error", "damaged"),
    [
        ("bad_gzip", b"junk" * 9000),
        ("bad_gzip", make_gzip_member(b"checksum")[:-8] + bytes(8)),
        ("too_large", make_gzip_member(bytes(300_000))),
        ("bad_header", gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n")),
        ("bad_header", make_gzip_member(b"", length="-1")),
        ("bad_length", make_gzip_member(b"12345", length=4)),
        ("bad_length", make_gzip_member(b"12345", length=50)),
        (
            "bad_block_digest",
            make_gzip_member(b"a", f"WARC-Block-Digest: sha1:{sha1_base32(b'b')}"),
        ),
        (
            "bad_payload_digest",
            make_gzip_member(b"a", "WARC-Payload-Digest: sha256:00"),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_records_without_losing_valid_ones(error, damaged):
    payload = random.Random(8).randbytes(100_000)
    valid_member = make_gzip_member(
        payload,
        f"WARC-Payload-Digest:\r\n SHA-256:{hashlib.sha256(payload).hexdigest()}",
    )
    archive = io.BytesIO(valid_member + damaged + valid_member + valid_member[:50])
    records = list(warc.read_records(archive, max_record_bytes=200_000))
    assert [record.get("error") for record in records] == [
        None,
        error,
        None,
        "truncated",
    ]
    assert records[2]["offset"] == len(valid_member + damaged)
    assert records[0]["payload"] == records[2]["payload"] == payload
