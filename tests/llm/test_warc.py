"""Test WARC round trips and the handling of deliberately corrupted archives. All pages are synthetic."""

import base64
import hashlib
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from wardlake.llm.reports import archived_pages
from wardlake.llm.warc import read_archives, write_archives
from wardlake.llm.warc_format import ArchiveError, Record, format_record

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"hello")
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    url = F.when(F.col("page_id") % 2 == 0, "http://example.org/é\r\nWARC-Type: forged")
    return (
        documents(spark, rows)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
        .withColumn("url", url)
    )


def expected_records(rows, min_revisit_bytes=0):
    for page_id, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_response = canonical_id == page_id or len(payload) < min_revisit_bytes
        yield page_id, len(payload), digest, *(
            ("response", None, payload)
            if is_response
            else ("revisit", canonical_id, None)
        )


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_edge_case_rows_round_trip(spark, tmp_path, as_if_large, min_revisit_bytes):
    rows = make_edge_case_rows() + [(50, "a\r\n\r\nWARC/1.1\r\n\r\n")]
    rows += [(100 + i, "<p>hot page</p>") for i in range(60)]
    write_archives(
        pages(spark, rows), str(tmp_path / "a 100% crawl"), min_revisit_bytes
    )
    records_df = read_archives(spark, str(tmp_path))
    assert to_row_multiset(records_df, *SUMMARY_COLUMNS, "payload") == Counter(
        expected_records(rows, min_revisit_bytes)
    )
    assert set(to_row_multiset(records_df, "url")) == {
        ("about:blank",),
        ("http://example.org/%C3%A9%0D%0AWARC-Type:%20forged",),
    }


def test_files_roll_over_and_support_random_access_by_offset(spark, tmp_path):
    body = generate_text(0, 1000)
    rows = [(page_id, f"<html>{page_id} {body}</html>") for page_id in range(500)]
    files = write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path / "out"), archive_megabytes=1
    ).collect()
    assert len(files) > 1 and read_archives(spark, str(tmp_path)).count() == len(rows)

    archive_path = tmp_path / "out" / min(files).file
    content = archive_path.read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + length]))
    )
    for offset, payload in to_row_multiset(
        read_archives(spark, str(archive_path)), "offset", "payload"
    ):
        assert (
            decompressor.decompressobj()
            .decompress(content[offset:])
            .endswith(payload + b"\r\n\r\n")
        )


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "version"),
        (b"WARC-Date:", b"WARC Date", "malformed"),
        (b"WARC-Date", b"Other", "lacks warc-date"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: five", "not an integer"),
        (b"hello\r\n\r\n", b"hello....", "Content-Length"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_rejects_invalid_record(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        Record.parse(RECORD.replace(old, new))


def test_handles_alternative_layouts_and_corrupt_files(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    dictionary = zstandard.train_dictionary(
        1000, [format_record(HEADERS, b"%d" % i) for i in range(200)]
    )
    dict_compressed_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(
        RECORD
    )
    archives = {
        "plain-dictionary": (
            make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
            + dict_compressed_frame,
            "+",
        ),
        "extension": (frame + make_skippable_frame(0x184D2A50, b"index") + frame, "++"),
        "lost-dictionary": (dict_compressed_frame, "-"),
        "late-dictionary": (
            frame + make_skippable_frame(0x184D2A5D, dictionary.as_bytes()),
            "+-",
        ),
        "cut-short": (frame + frame[:-3], "+-"),
        "cut-dictionary": (
            make_skippable_frame(0x184D2A5D, dictionary.as_bytes())[:50],
            "-",
        ),
        "two-in-one-frame": (zstandard.compress(RECORD * 2) + frame, "-+"),
        "too-large": (zstandard.compress(format_record(HEADERS, bytes(10**6))), "-"),
    }
    for name, (content, _) in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = (
        read_archives(spark, str(tmp_path), strict=False, max_record_bytes=10**5)
        .orderBy("offset")
        .collect()
    )
    for name, (_, expected) in archives.items():
        assert (
            "".join(
                "-" if row.error else "+" for row in rows if f"/{name}." in row.archive
            )
            == expected
        ), name
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_archives(spark, str(tmp_path / "cut-short.warc.zst")).collect()


def test_report_matches_reference(spark, medium_dir):
    expected = expected_records(stored_rows(medium_dir, "pages", "page_id", "html"))
    assert to_row_multiset(archived_pages(spark, medium_dir)) == Counter(
        record[:-1] for record in expected
    )
