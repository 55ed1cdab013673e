"""List, read and write raw files from within Spark tasks using PyArrow filesystems.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and do not
support byte-range reads. All paths are full URIs, as returned by ``Folder.uri``.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

# A byte range within a file.
Span = Mapping[str, str | int]
SPAN = "struct<path: string, start: bigint, size: bigint>"


def span(path: str, start: int, size: int) -> Span:
    """Build a byte range that matches the ``SPAN`` schema."""
    return {"path": path, "start": start, "size": size}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, treating Hadoop's ``s3a`` and ``s3n`` as ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def entries(uri: str) -> Iterator[tuple[str, str, bool, int | None, int | None]]:
    """Yield ``(uri, name, is_file, size, mtime_ns)`` for a file or each entry in a directory."""
    filesystem, path = resolve_filesystem(uri)
    path_info = filesystem.get_file_info(path)
    for entry in (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path))
    ):
        entry_uri = uri if path_info.is_file else f"{uri}/{quote(entry.base_name)}"
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield entry_uri, entry.base_name, entry.is_file, entry.size, entry.mtime_ns


def read_spans(spans: Iterable[Span]) -> bytes:
    """Read and concatenate the given byte ranges.

    Raises ``ValueError`` if a file is missing or truncated, or permission is denied. Other errors
    may be transient, so they propagate for Spark to retry.
    """
    chunks = []
    for byte_range in spans:
        filesystem, path = resolve_filesystem(byte_range["path"])
        try:
            with filesystem.open_input_file(path) as file:
                chunks.append(file.read_at(byte_range["size"], byte_range["start"]))
        except (FileNotFoundError, PermissionError) as error:
            raise ValueError(f"the file cannot be opened: {error}") from error
        if len(chunks[-1]) < byte_range["size"]:
            raise ValueError("the file has shrunk since it was listed")
    return b"".join(chunks)


def write_unique_file(folder: str, chunks: Iterable[bytes]) -> Span:
    """Write a file with a unique name so that concurrent task attempts cannot collide."""
    uri = f"{folder}/{uuid4().hex}"
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path, None, buffer_size=1024**2) as file:
        return span(uri, 0, sum(map(file.write, chunks)))
