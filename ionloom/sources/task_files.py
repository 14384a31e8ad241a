"""Executor-side file access by URI, for mounted disks, HDFS and the object stores supported by PyArrow."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_URI_PATTERN = re.compile(r"(?:(\w+):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 1 << 16


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to a PyArrow file system and a path within it."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), os.path.abspath(path)
    file_system, root = FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host or ''}/"
    )
    return file_system, root.rstrip("/") + path


def is_reachable(uri: str) -> bool:
    try:
        resolve_filesystem(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def is_local_path(uri: str) -> bool:
    return isinstance(resolve_filesystem(uri)[0], LocalFileSystem)


def first_line(uri: str) -> str:
    """Return the first line of a plain or gzipped (`*.gz`) text file without reading the whole file."""
    file_system, path = resolve_filesystem(uri)
    buffer = b""
    with file_system.open_input_stream(
        path, compression="gzip" if path.endswith(".gz") else None
    ) as stream:
        while (
            b"\n" not in buffer
            and b"\r" not in buffer
            and (chunk := stream.read(_CHUNK_BYTES))
        ):
            buffer += chunk
    return re.split(rb"[\r\n]", buffer, maxsplit=1)[0].decode("utf-8-sig")


def read_file_bytes(uri: str, max_bytes: int) -> bytearray:
    """Read a whole file into memory. Raises if it is larger than `max_bytes`."""
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        if file.size() > max_bytes:
            raise ValueError(
                f"{uri} has more than {max_bytes} bytes; put it on a file system that executors mount"
            )
        content = bytearray(file.size())
        file.readinto(content)
    return content


@contextmanager
def drafted(uri: str) -> Iterator[tuple[FileSystem, str]]:
    """Yield a hidden temporary path and move it to `uri` on success, so a failed task leaves no partial file there."""
    file_system, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    yield file_system, temp_path
    file_system.move(temp_path, path)


def copy_file(source: str, target: str) -> None:
    source_fs, source_path = resolve_filesystem(source)
    with drafted(target) as (target_fs, temp_path), target_fs.open_output_stream(
        temp_path
    ) as output_stream:
        with source_fs.open_input_stream(source_path, compression=None) as input_stream:
            shutil.copyfileobj(input_stream, output_stream, 64 * _CHUNK_BYTES)
