"""Decode a single uploaded file into blocks of records. Runs on executors."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, islice
from typing import NamedTuple

from cupel.sources.csv_file import csv_header, csv_rows
from cupel.sources.workbook import sheet_header, sheet_rows
from cupel.storage.task_files import SPAN, Span, read_spans, write_unique_file

INGESTED = "ingested"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"
DEFERRED = "deferred"

# Strings that spreadsheet and DataFrame tools use to represent missing values.
NULL_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

RECORDS_PER_BLOCK = 64

# Unsplittable input (a workbook or a single CSV record) above this size is reported as unreadable.
MAX_UNSPLIT_BYTES = 2**31 - 1

_MAX_RECORDS_IN_MEMORY = 50_000

Row = list[str | None]

BLOCK_SCHEMA = f"""status string, problem string, digest string, header array<string>, row_count bigint,
    first_row_no bigint, records array<array<string>>, spans array<{SPAN}>"""


class Block(NamedTuple):
    """A row matching ``BLOCK_SCHEMA``."""

    status: str
    problem: str | None = None
    digest: str | None = None
    header: Sequence[str] = ()
    row_count: int = 0
    first_row_no: int = 1
    records: Sequence[Row] = ()
    spans: Sequence[Span] | None = None


class Reader(NamedTuple):
    """Format-specific functions to parse rows and build a header from the first row and max width."""

    rows: Callable[[bytes], Iterator[Row]]
    header: Callable[[Row, int], list[str]]

    def checked_header(self, first_row: Row | None, widest: int) -> list[str]:
        """Return the header. Raises ``ValueError`` if it is missing or does not fit the records."""
        if not widest:
            raise ValueError("the file has no header")
        return self.header(first_row, widest)


READERS = {
    ".csv": Reader(csv_rows, csv_header),
    ".xlsx": Reader(sheet_rows, sheet_header),
}


def file_blocks(
    read_as: str,
    content: bytes | None,
    spans: Sequence[Span] | None,
    with_records: bool,
    large_bytes: int,
    spill_folder: str,
) -> Iterable[Block]:
    """Decode a file, given as inline ``content`` or byte-range ``spans``, into one or more blocks.

    The whole file is validated before any record is emitted. A CSV file larger than ``large_bytes``
    produces a single deferred block, with ``first_row_no`` 0, whose spans point to its content.
    """
    if read_as not in READERS:
        return [Block(UNSUPPORTED, f"the name ends in none of {', '.join(READERS)}")]
    size = sum(span["size"] for span in spans) if spans else len(content or b"")
    if read_as == ".csv" and size > large_bytes:
        spans = spans or [write_unique_file(spill_folder, [content])]
        return [Block(DEFERRED, first_row_no=0, spans=spans)]
    try:
        content = read_bounded_bytes(spans, "the workbook") if spans else content or b""
        header, row_count, rows = read_table(READERS[read_as], content)
    except ValueError as error:
        return [Block(UNREADABLE, str(error))]
    first_block = Block(
        INGESTED, None, hashlib.sha256(content).hexdigest(), header, row_count
    )
    return (
        build_blocks(first_block, rows) if with_records and row_count else [first_block]
    )


def read_bounded_bytes(spans: Sequence[Span], description: str) -> bytes:
    """Read spans into memory. Raises ``ValueError`` if they exceed ``MAX_UNSPLIT_BYTES``."""
    if sum(span["size"] for span in spans) > MAX_UNSPLIT_BYTES:
        raise ValueError(f"{description} has more than {MAX_UNSPLIT_BYTES} bytes")
    return read_spans(spans)


def read_table(reader: Reader, content: bytes) -> tuple[list[str], int, Iterator[Row]]:
    """Return the header, record count and records. A file too large to buffer is parsed twice."""
    rows = reader.rows(content)
    buffered = list(islice(rows, _MAX_RECORDS_IN_MEMORY))
    first_row, count, max_width = measure(chain(buffered, rows))
    header = reader.checked_header(first_row, max_width)
    return (
        header,
        count - 1,
        islice(buffered if count == len(buffered) else reader.rows(content), 1, None),
    )


def measure(rows: Iterator[Row]) -> tuple[Row | None, int, int]:
    """Return the first row, the row count and the maximum row width."""
    first_row, count, max_width = None, 0, 0
    for count, row in enumerate(rows, start=1):
        first_row = row if count == 1 else first_row
        max_width = max(max_width, len(row))
    return first_row, count, max_width


def build_blocks(first_block: Block, rows: Iterable[Row]) -> Iterator[Block]:
    """Batch rows, padded to the header width, into blocks copied and numbered from ``first_block``."""
    width = len(first_block.header)
    for block_index, batch in enumerate(batched(rows, RECORDS_PER_BLOCK)):
        records = [
            [None if cell in NULL_TOKENS else cell for cell in row]
            + [None] * (width - len(row))
            for row in batch
        ]
        first_row_no = first_block.first_row_no + block_index * RECORDS_PER_BLOCK
        yield first_block._replace(first_row_no=first_row_no, records=records)
