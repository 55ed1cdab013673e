"""Find record boundaries in a CSV chunk without reading the preceding chunks.

Whether a line break ends a record depends on all earlier quotes. However, the parser has only a few
possible states at the start of a chunk, so the chunk is scanned for each of them. Chaining these
transitions gives the actual state at every chunk. Runs on executors.
"""

import re
from functools import cache
from typing import NamedTuple

# The shortest prefix that produces each parser state. Byte 0xFF never occurs in UTF-8 and marks
# the start of the file. The next two states represent a partially read byte-order mark.
_STATE_PREFIXES = (b"\xff", b"\xff\xef", b"\xff\xef\xbb", b",", b"x", b',"', b',""')
FILE_START, _, _, FIELD_START, IN_FIELD, IN_QUOTES, AFTER_QUOTE = range(
    len(_STATE_PREFIXES)
)

# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_FIELD_START_PATTERN = rb"(?:(?<=[,\r\n\xff])|(?<=\xff\xef\xbb\xbf))"
_QUOTED_FIELD_PATTERN = rb'%b"(?:[^"]++|"")*+"' % _FIELD_START_PATTERN
_LITERAL_QUOTE_PATTERN = rb'(?!%b)"' % _FIELD_START_PATTERN
_RECORD_PATTERN = re.compile(
    rb'(?:[^"\r\n]++|%b|%b)*+[\r\n]' % (_QUOTED_FIELD_PATTERN, _LITERAL_QUOTE_PATTERN)
)
_UNAMBIGUOUS_PREFIX_PATTERN = re.compile(
    rb'(?:[^"]++|%b(?!\Z)|%b)*+' % (_QUOTED_FIELD_PATTERN, _LITERAL_QUOTE_PATTERN)
)


class ChunkTransition(NamedTuple):
    """The offset of a chunk's first record boundary, if any, and the parser state at its end."""

    cut: int | None
    state: int


def compute_transitions(chunk: bytes) -> list[ChunkTransition]:
    """Return the chunk's transition for each possible initial parser state."""
    end_state_from = cache(
        lambda offset: _state_after(_STATE_PREFIXES[FIELD_START] + chunk[offset:])
    )

    def scan_chunk(prefix: bytes) -> ChunkTransition:
        if record_match := _RECORD_PATTERN.match(prefix + chunk):
            boundary = record_match.end() - len(prefix)
            return ChunkTransition(boundary, end_state_from(boundary))
        return ChunkTransition(None, _state_after(prefix + chunk))

    return list(map(scan_chunk, _STATE_PREFIXES))


def _state_after(data: bytes) -> int:
    if data in _STATE_PREFIXES:
        return _STATE_PREFIXES.index(data)
    offset = _UNAMBIGUOUS_PREFIX_PATTERN.match(data).end()
    if offset < len(data):
        return (
            AFTER_QUOTE
            if re.compile(_QUOTED_FIELD_PATTERN).fullmatch(data, offset)
            else IN_QUOTES
        )
    return (
        FIELD_START
        if re.compile(_FIELD_START_PATTERN).match(data, offset)
        else IN_FIELD
    )
