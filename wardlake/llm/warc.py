"""Write web pages to Zstandard-compressed WARC archives and read them back, using streaming I/O in each task."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import folders
from wardlake.llm.batches import (
    Batches,
    Columns,
    ddl_to_arrow_schema,
    map_texts,
    to_utf8_bytes,
)
from wardlake.llm.corpus import checkpoint_to_storage, text_or_empty
from wardlake.llm.files import open_file, write_file_atomically
from wardlake.llm.warc_format import (
    ArchiveError,
    FrameReader,
    Record,
    compress_records,
    format_record,
    sha1_digest,
)
from wardlake.operators.skew import skew_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = (
    "archive string, offset long, record_type string, record_id string, url string, date string, page_id long,"
    " refers_to long, payload_digest string, payload_bytes long, payload binary, error string"
)

_BATCH_BYTES = 1 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_megabytes: int = 512,
    dictionary_bytes: int = 64 << 10,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory; return ``file`` and ``n_bytes``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is stored as a response and the rest as revisits
    of it. Rows tied for the lowest id are all responses. A row with a null id becomes a revisit of a page with an id
    where possible, and is never referenced itself. A null URL is written as ``about:blank``. Each archive holds about
    ``archive_megabytes`` of uncompressed payload.
    """
    spark = pages.sparkSession
    if folders.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    folders.create(spark, output_dir)
    output_dir = folders.qualified(spark, output_dir)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def format_batch(batch: pa.RecordBatch) -> list[bytes]:
        metadata = batch.drop_columns("text").to_pylist()
        return [
            _format_page_record(page, payload, date)
            for page, payload in zip(metadata, to_utf8_bytes(batch["text"]))
        ]

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for file_index, first_records in enumerate(map(format_batch, batches)):
            remaining_records = chain.from_iterable(
                map(format_batch, islice(batches, archive_megabytes - 1))
            )
            name = f"{TaskContext.get().partitionId():06}-{file_index:04}.warc.zst"
            size = write_file_atomically(
                output_dir,
                name,
                compress_records(
                    chain(first_records, remaining_records),
                    first_records,
                    dictionary_bytes,
                ),
            )
            yield {"file": [name], "n_bytes": [size]}

    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    df = df.withColumn("content", F.sha2("text", 256))
    candidates = checkpoint_to_storage(
        df.filter(F.octet_length("text") >= min_revisit_bytes).select(
            "content", "page_id"
        )
    )
    originals = candidates.groupBy("content").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("copies")
    )
    with_original_id = skew_join(
        df,
        checkpoint_to_storage(originals.filter("copies > 1").drop("copies")),
        "content",
        sized_by=candidates,
    )
    # A deterministic order lets a retried task write identical files and gives each record a unique row number.
    ordered = with_original_id.sortWithinPartitions("page_id", "content", "url")
    numbered = ordered.withColumn("row", F.monotonically_increasing_id())
    return checkpoint_to_storage(
        map_texts(numbered, write_partition, "file string, n_bytes long", _BATCH_BYTES)
    )


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the records of all ``.warc.zst`` files under ``path`` into a DataFrame with schema ``RECORD_COLUMNS``.

    ``payload_digest`` (without the algorithm prefix) and ``payload_bytes`` describe the full payload, even for revisit
    records, whose ``payload`` is null. ``page_id`` and ``refers_to`` are null for archives written by other tools.

    Corrupt data fails the read. With ``strict=False`` it produces a row with only ``archive``, ``offset`` and ``error``
    set. Reading then continues past an invalid record, but the rest of a file is skipped after an undecodable frame.
    """
    schema = ddl_to_arrow_schema(RECORD_COLUMNS)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in _read_archive_rows(archive_path, max_record_bytes):
                if strict and "error" in row:
                    raise ArchiveError(
                        f"{archive_path} at byte {row['offset']}: {row['error']}"
                    )
                rows.append({"archive": archive_path, **row})
                buffered_bytes += len(row.get("payload") or b"") + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark lists the files and balances them across tasks by size. Omitting the content column avoids loading them.
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, RECORD_COLUMNS)


def _format_page_record(page: dict, payload: bytes, date: str) -> bytes:
    def make_record_id(*parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr((date, page['content'], *parts))).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    http_headers = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            make_record_id(page["page_id"], page["row"])
            if is_revisit
            else make_record_id(page["page_id"])
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not is_revisit:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
        "Refers-To-Page-ID": page["original_id"],
    }
    return format_record(headers | revisit_headers, http_headers)


def _read_archive_rows(archive_path: str, max_record_bytes: int) -> Iterator[dict]:
    with open_file(archive_path) as file:
        reader = FrameReader(io.BufferedReader(file, _BATCH_BYTES), max_record_bytes)
        try:
            for content in reader:
                try:
                    yield {
                        "offset": reader.offset,
                        **_record_to_row(Record.parse(content)),
                    }
                except ArchiveError as error:
                    yield {"offset": reader.offset, "error": str(error)}
        except ArchiveError as error:
            yield {"offset": reader.offset, "error": str(error)}


def _record_to_row(record: Record) -> dict:
    headers, (http_headers, payload) = record.headers, record.message()
    size = len(payload)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
    digest = headers.get("warc-payload-digest") or (
        None if payload is None else sha1_digest(payload)
    )
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "page_id": record.number("page-id"),
        "refers_to": record.number("refers-to-page-id"),
        "payload_digest": digest and digest.rpartition(":")[2],
        "payload_bytes": size,
        "payload": payload,
    }
