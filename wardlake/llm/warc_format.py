"""WARC record serialization and the Zstandard framing of ``.warc.zst`` files, per the IIPC specification.

If a file uses a compression dictionary, it is stored in a leading skippable frame. Each record is compressed in its
own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_HEADER, _HEADER_BYTES = "<II", 8
_BLANK_LINE = b"\r\n\r\n"
_HEADER_LINE = re.compile(r"([!-9;-~]+):(.*)")
_READ_BYTES = 8 << 10


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A WARC record: its headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> Record:
        """Parse the single record in a frame, validating its version, headers, length and digests."""
        raw_headers, _, body = content.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        if version not in ("WARC/1.0", "WARC/1.1"):
            raise ArchiveError("the record does not begin with a WARC version")
        fields = [_HEADER_LINE.fullmatch(line) for line in lines]
        if not all(fields):
            raise ArchiveError("a header line is malformed")
        record = cls(
            {field[1].lower(): field[2].strip() for field in fields},
            body[: -len(_BLANK_LINE)],
        )
        if missing := [
            name for name in MANDATORY_HEADERS if not record.headers.get(name)
        ]:
            raise ArchiveError(f"the record lacks {', '.join(missing)}")
        if not body.endswith(_BLANK_LINE) or record.number("content-length") != len(
            record.block
        ):
            raise ArchiveError("the block does not end where its Content-Length says")
        record._verify("warc-block-digest", record.block)
        if (
            record.headers["warc-type"] != "revisit"
            and "warc-truncated" not in record.headers
        ):
            record._verify("warc-payload-digest", record.message()[1])
        return record

    def message(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP headers (empty if there are none) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b"", self.block
        http_headers, _, payload = self.block.partition(_BLANK_LINE)
        return http_headers, payload

    def number(self, name: str) -> int | None:
        """Return a header's value as an integer, or None if the header is absent."""
        value = self.headers.get(name)
        if value is not None and not (
            re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        ):
            raise ArchiveError(f"{name} is not an integer")
        return None if value is None else int(value)

    def _verify(self, name: str, content: bytes) -> None:
        algorithm, _, expected = self.headers.get(name, "").partition(":")
        if algorithm.lower() in ("sha1", "sha256"):
            digest = hashlib.new(algorithm.lower(), content).digest()
            if expected.upper().rstrip("=") not in (
                base64.b32encode(digest).decode().rstrip("="),
                digest.hex().upper(),
            ):
                raise ArchiveError(f"the content does not match its {name}")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers whose value is None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def compress_records(
    records: Iterable[bytes], samples: list[bytes], dictionary_bytes: int
) -> Iterator[bytes]:
    """Yield a file's compressed frames, using a dictionary trained on ``samples`` if there are enough of them."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=512, d=8, f=18, split_point=1.0
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield struct.pack(
            _HEADER, DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


class FrameReader:
    """Decompresses a seekable file one frame at a time. ``offset`` is the byte offset of the current frame."""

    def __init__(self, file: BinaryIO, max_record_bytes: int):
        self._file = file
        self._max_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        file_size = self._file.seek(0, 2)
        while self.offset < file_size:
            self._file.seek(self.offset)
            magic, length = struct.unpack(
                _HEADER, self._file.read(_HEADER_BYTES).ljust(_HEADER_BYTES, b"\xff")
            )
            if magic in _SKIPPABLE_MAGICS:
                end = self.offset + _HEADER_BYTES + length
                if end > file_size:
                    raise ArchiveError("the file ends inside a skippable frame")
                if magic == DICTIONARY_MAGIC:
                    self._load_dictionary(length)
            else:
                content, end = self._decode(self.offset)
                yield content
            self.offset = end

    def _load_dictionary(self, length: int) -> None:
        if self.offset or length > self._max_bytes:
            raise ArchiveError("a dictionary is too large or is not the first frame")
        dict_data = self._file.read(length)
        if dict_data.startswith(zstandard.FRAME_HEADER):
            dict_data, _ = self._decode(_HEADER_BYTES)
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dict_data)
        )

    def _decode(self, start: int) -> tuple[bytes, int]:
        """Decompress the frame at offset ``start`` and return its content and end offset."""
        self._file.seek(start)
        content = bytearray()
        try:
            decoder = self._decompressor.decompressobj()
            while not decoder.eof:
                compressed = self._file.read(_READ_BYTES)
                if not compressed:
                    raise ArchiveError("the file ends inside a frame")
                content += decoder.decompress(compressed)
                if len(content) > self._max_bytes:
                    raise ArchiveError(
                        f"a frame holds more than {self._max_bytes} bytes"
                    )
        except zstandard.ZstdError as error:
            raise ArchiveError(f"a frame cannot be decoded: {error}") from error
        return bytes(content), self._file.tell() - len(decoder.unused_data)
