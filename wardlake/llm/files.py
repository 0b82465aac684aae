"""Reading and writing binary files on shared storage from inside tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs


def write_file_atomically(folder: str, name: str, parts: Iterable[bytes]) -> int:
    """Write a file that appears under its name only once it is whole, and return its size.

    A task that runs again writes the same name, so neither a lost executor nor a speculative attempt leaves a half or
    a double. At worst a hidden draft stays behind.
    """
    file_system, path = _resolve_location(folder)
    file_system.create_dir(path)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        size = sum(map(stream.write, parts))
    file_system.move(draft, f"{path}/{name}")
    return size


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_location(location)
    return file_system.open_input_file(path)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location in the form in which Hadoop writes it."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
