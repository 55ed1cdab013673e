"""Helpers for processing Arrow batches of text and ragged lists inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Working memory is a few dozen times the input size, so process text in slices of about this size.
SLICE_BYTES = 2 * 1024**2


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_bounds(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``values`` that hold at most ``limit`` bytes, excluding their last value.

    Workers are reused across tasks, so unused memory is released to the OS after the last slice.
    """
    slice_ids = sizes_to_offsets(byte_lengths(values))[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from starmap(slice, pairwise([*starts, len(values)]))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches to bound the byte size of ``column`` in each one."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch[column], limit)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = byte_lengths(words) > 0
    encoded = pc.dictionary_encode(words)
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into one list."""
    return as_lists(lists.offsets.to_numpy()[offsets], lists.values)


def as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each group of fixed-width values into one binary value."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> bytes:
    """Concatenate all string or binary values into one byte string."""
    return b"".join(values.cast(pa.binary()).to_pylist())


def append_columns[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, **columns: object
) -> Rows:
    """Return the batch or table with the given columns appended."""
    return type(rows).from_pydict(dict(zip(rows.column_names, rows.columns)) | columns)
