"""Writing and reading the WARC files of a shard inside a task, through PyArrow's file systems."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa

from cupel.llm import arrays, warc_format
from cupel.llm.arrays import Batches
from cupel.storage.task_files import resolve_filesystem

MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "shard": pa.int32(),
        "serial": pa.int32(),
        "records": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)

_BUFFER_BYTES = 1024**2
_CAPTURES_PER_BATCH = 128


class Target(NamedTuple):
    """The URI of an archive's folder, its date, and the size at which its files roll over."""

    folder: str
    date: str
    max_file_bytes: int


def write_shards(batches: Batches, target: Target) -> Batches:
    """Write sorted rows of ``shard`` and ``member``, and describe each file once it is in place."""
    rows = (
        row
        for batch in arrays.slice_batches(batches, "member")
        for row in zip(batch["shard"].to_pylist(), batch["member"].to_pylist())
    )
    for shard, records in groupby(rows, itemgetter(0)):
        numbered = _assign_file_serials(map(itemgetter(1), records), shard, target)
        for serial, members in groupby(numbered, itemgetter(0)):
            described = _write_file(
                map(itemgetter(1), members), shard, serial, target.folder
            )
            yield pa.record_batch(
                [[value] for value in described], schema=MANIFEST_SCHEMA
            )


def read_files(batches: Batches, folder: str) -> Batches:
    """The captures in the files that these manifest rows describe."""
    files, path = resolve_filesystem(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        name = entry["file_name"]
        if files.get_file_info(f"{path}/{name}").size != entry["size_bytes"]:
            raise ValueError(
                f"{name} is missing, or has another size than the manifest says"
            )
        with files.open_input_stream(f"{path}/{name}", None, _BUFFER_BYTES) as stream:
            for captures in batched(
                warc_format.read_captures(stream), _CAPTURES_PER_BATCH
            ):
                columns = [*map(list, zip(*captures)), [name] * len(captures)]
                yield pa.record_batch(columns, schema=CAPTURE_SCHEMA)


def _format_file_prefix(shard: int, serial: int) -> str:
    return f"pages-{shard:05d}-{serial:05d}"


def _assign_file_serials(
    members: Iterable[bytes], shard: int, target: Target
) -> Iterator[tuple[int, bytes]]:
    """Each member with its file's number. Only a file of one page can exceed the limit."""
    serial, room = -1, 0
    for member in members:
        if len(member) > room:
            serial += 1
            info = warc_format.build_warcinfo_record(
                _format_file_prefix(shard, serial), target.date
            )
            room = target.max_file_bytes - len(info)
            yield serial, info
        room -= len(member)
        yield serial, member


def _write_file(
    members: Iterable[bytes], shard: int, serial: int, folder: str
) -> tuple:
    """The final name holds the content's digest, so rival attempts can only agree on it."""
    files, path = resolve_filesystem(folder)
    files.create_dir(path)
    draft = f"{path}/{_format_file_prefix(shard, serial)}-{uuid4().hex}.open"
    digest, size, count = hashlib.sha256(), 0, 0
    with files.open_output_stream(draft, None, _BUFFER_BYTES) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            size, count = size + len(member), count + 1
    name = f"{_format_file_prefix(shard, serial)}-{digest.hexdigest()[:16]}.warc.gz"
    if files.get_file_info(f"{path}/{name}").is_file:
        files.delete_file(draft)
    else:
        files.move(draft, f"{path}/{name}")
    return name, shard, serial, count - 1, size, digest.hexdigest()
