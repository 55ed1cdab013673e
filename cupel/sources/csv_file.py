"""Parse the bytes of a single CSV file into records. Runs on executors."""

import csv
import io
from collections.abc import Iterator
from itertools import chain

UNCLOSED_QUOTE_ERROR = "the file ends inside quotes"

_MAX_FIELD_SIZE = 2**31 - 1

# Appended after the last line to detect an unclosed quote, which would consume it as field content.
# It cannot collide with real data because valid UTF-8 cannot contain a lone surrogate.
_SENTINEL_RECORD = [chr(0xDFFF)] * 2


def csv_rows(content: bytes, starts_file: bool = True) -> Iterator[list[str]]:
    """Yield the fields of each record, including the header. Empty lines are skipped.

    Raises ``ValueError`` on reaching invalid UTF-8, or if the input ends inside a quoted field.
    """
    csv.field_size_limit(_MAX_FIELD_SIZE)
    encoding = "utf-8-sig" if starts_file else "utf-8"
    lines = io.TextIOWrapper(io.BytesIO(content), encoding=encoding, newline="")
    try:
        for fields in filter(
            None, csv.reader(chain(lines, [",".join(_SENTINEL_RECORD)]))
        ):
            if fields == _SENTINEL_RECORD:
                return
            yield fields
    except UnicodeDecodeError as error:
        raise ValueError("the file is not UTF-8") from error
    raise ValueError(UNCLOSED_QUOTE_ERROR)


def csv_header(first_row: list[str], widest: int) -> list[str]:
    """Return the first row as the header. Raises ``ValueError`` if any record has more fields."""
    if widest > len(first_row):
        raise ValueError(
            f"a record has {widest} fields, but the header has {len(first_row)}"
        )
    return first_row
