"""Files that tasks write and map in a folder that all executors share."""

from __future__ import annotations

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def write_file(uri: str, content: bytes) -> None:
    """Write to a unique temporary file and rename it, so concurrent task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def memory_map_file(uri: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped from a mounted directory or read from remote storage."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return source.read_buffer()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path (not percent-encoded)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
