"""Storage for downloads too large to inline in a row. Tasks stream them to shared storage; rows hold the path."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

LARGE_FILE_TYPE = "struct<path: string, size_bytes: bigint, sha256: string>"
NULL_LARGE_FILE_SQL = f"CAST(NULL AS {LARGE_FILE_TYPE}) AS large_file"


def store_large_file(folder: str, chunks: Iterable[bytes]) -> dict:
    """Write chunks to a new file and return its path, size and SHA-256 checksum.

    Each attempt uses a unique file name, so a task retry never overwrites a file that is being read.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    size_bytes = 0
    digest = hashlib.sha256()
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_output_stream(fs_path) as stream:
        for chunk in chunks:
            size_bytes += stream.write(chunk)
            digest.update(chunk)
    return {"path": path, "size_bytes": size_bytes, "sha256": digest.hexdigest()}


def open_large_file(path: str) -> BinaryIO:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
