"""Byte stream I/O on shared storage, for tasks that process whole files."""

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 2**20

# Hadoop URI scheme -> Arrow URI scheme, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Characters that could allow path traversal, hide a file from Spark, or be parsed as a glob.
_UNSAFE_IN_NAME = re.compile(r"^[._]|[\x00-\x1f%/\\:*?\[\]{}]")

# File systems allow 255 bytes in a name, and Hadoop's checksum files add a few.
_MAX_NAME_BYTES = 240

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(path)
    scheme, authority, uri_path = uri_match.groups(default="")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, root = _connections[root_uri]
    return file_system, root.rstrip("/") + uri_path


def child_path(folder: str, name: str) -> str:
    """Build a path under `folder` from an untrusted name, percent-encoding unsafe characters.

    Names that exceed the length limit are shortened by replacing the middle with a hash.
    """
    safe_name = _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if len(safe_name.encode()) > _MAX_NAME_BYTES:
        safe_name = f"{safe_name[:20]}~{hashlib.sha256(safe_name.encode()).hexdigest()}~{safe_name[-20:]}"
    return f"{folder}/{safe_name}"


def original_name(path: str) -> str:
    """Decode the name passed to `child_path`. Shortened names cannot be recovered."""
    return unquote(path.rpartition("/")[2])


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_arrow_path(path)
    return file_system.open_input_file(fs_path)


def make_folder(folder: str) -> None:
    file_system, fs_path = resolve_arrow_path(folder)
    file_system.create_dir(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is committed to `path` atomically, so task retries are safe."""
    file_system, fs_path = resolve_arrow_path(path)
    staging_dir = f"{fs_path.rpartition('/')[0]}/_incomplete"
    file_system.create_dir(staging_dir)
    staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    file_system.move(staging_path, fs_path)
