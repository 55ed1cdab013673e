"""Split a batch of texts into lines and passages, hash them, and remove duplicate ranges."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm import arrays

LINE, PARAGRAPH = r"\r\n?|\n", r"\n\s*\n"

_WORD = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class UnitRules:
    """Rules for splitting text into deduplication units.

    A *line* ends where ``separator`` matches, and every line containing a word is a unit. A line
    with fewer than ``min_line_words`` words is *short* and can repeat by chance, so it is
    deduplicated only if it occurs at least ``min_short_line_uses`` times in the corpus.

    A *passage* is a sliding window of ``passage_words`` consecutive words, used to detect text
    pasted into the middle of a line. ``None`` disables passage matching.
    """

    separator: str = LINE
    min_line_words: int = 3
    passage_words: int | None = 50
    min_short_line_uses: int = 10


class Units(NamedTuple):
    """Word ranges in a batch, each with its text index and a number ordering it within that text."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> "Units":
        """Return the units selected by an index array or boolean mask."""
        return Units(*(field[selection] for field in self))

    def listed_in(self, unit_numbers: pa.ListArray) -> np.ndarray:
        """Return a mask of the units whose number appears in the list for their text."""
        text_ids = arrays.offsets_to_group_ids(
            arrays.sizes_to_offsets(
                unit_numbers.value_lengths().fill_null(0).to_numpy()
            )
        )
        return np.isin(
            self.text << 32 | self.number,
            text_ids << 32 | unit_numbers.flatten().to_numpy(),
        )


class NormalisedTexts:
    """Texts represented as word hashes, ignoring case, whitespace and Unicode normalisation form."""

    def __init__(self, texts: pa.Array, rules: UnitRules) -> None:
        lines = pc.split_pattern_regex(texts, rules.separator)
        words = arrays.split_words(lines.flatten())
        normalised_words = pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKD"))
        self._rules = rules
        self._words = arrays.hash_strings(normalised_words)[words.codes]
        self._line_offsets = words.offsets
        self._offsets = words.offsets[lines.offsets.to_numpy()]
        self._text_of = arrays.offsets_to_group_ids(self._offsets)

    def stretches(self) -> tuple[Units, np.ndarray]:
        """Return the segments (runs of passage starts that share an *anchor*) and their anchors.

        A passage's anchor is the minimum hash over its half-length windows (Schleimer et al.,
        "Winnowing", SIGMOD 2003). Identical passages share an anchor, as do about a dozen
        adjacent passages.
        """
        passage_size = self._rules.passage_words
        if passage_size is None or len(self._words) < passage_size:
            return self._units(*np.empty((2, 0), np.int64)), np.empty(0, np.int64)
        half_size = (passage_size + 1) // 2
        prefix_sums = np.cumulative_sum(self._words, include_initial=True)
        anchors = _sliding_minimum(
            prefix_sums[half_size:] - prefix_sums[:-half_size],
            passage_size - half_size + 1,
        )
        starts = np.flatnonzero(
            self._text_of[: len(anchors)] == self._text_of[passage_size - 1 :]
        )
        run_starts = arrays.run_starts(anchors[starts], self._text_of[starts])
        lengths = np.diff(run_starts, append=len(starts))
        starts = starts[run_starts]
        return self._units(starts, starts + lengths), anchors[starts].view(np.int64)

    def candidates(self, unique_segments: pa.ListArray) -> Units:
        """Return all non-blank lines and the passages outside ``unique_segments``, by position."""
        starts = self._line_offsets[:-1]
        ends = self._line_offsets[1:]
        has_words = ends > starts
        lines = self._units(starts[has_words], ends[has_words])

        passage_size = self._rules.passage_words or 0
        segments, _ = self.stretches()
        lengths = segments.end - segments.start
        # A segment longer than a passage can contain a duplicate within itself.
        may_repeat = ~segments.listed_in(unique_segments) | (lengths > passage_size)
        starts = arrays.concat_ranges(segments.start[may_repeat], lengths[may_repeat])
        passages = self._units(starts, starts + passage_size, kind=1)

        units = Units(*map(np.concatenate, zip(lines, passages)))
        return units.take(np.argsort(units.start, kind="stable"))

    def is_short_line(self, units: Units) -> np.ndarray:
        """Return a mask of the units that are lines short enough to repeat by chance."""
        return (units.number % 2 == 0) & (
            units.end - units.start < self._rules.min_line_words
        )

    def digests(self, units: Units) -> np.ndarray:
        """Compute a 128-bit digest of each unit's words."""
        hash_bytes = memoryview(self._words.astype("<u8").tobytes())
        byte_ranges = zip((8 * units.start).tolist(), (8 * units.end).tolist())
        digest_bytes = b"".join(
            [
                xxhash.xxh3_128_digest(hash_bytes[start:end])
                for start, end in byte_ranges
            ]
        )
        return np.frombuffer(digest_bytes, "S16")

    def repeated_ranges(
        self, units: Units, keep_mask: np.ndarray
    ) -> list[list[tuple[int, int]]]:
        """For each text, return the merged word ranges of the units to remove.

        A duplicate that overlaps the first occurrence is skipped to keep that occurrence intact.
        """
        text_has_duplicates = np.isin(units.text, units.text[~keep_mask])
        units = units.take(text_has_duplicates)
        keep_mask = keep_mask[text_has_duplicates]
        digest_ids = np.unique_inverse(self.digests(units)).inverse_indices
        groups = np.unique_all(units.text << 32 | digest_ids)
        first_indices = groups.indices[groups.inverse_indices]
        duplicates = units.take(
            ~keep_mask
            & (~keep_mask[first_indices] | (units.start >= units.end[first_indices]))
        )

        running_max_end = np.maximum.accumulate(duplicates.end)
        after_gap = duplicates.start > np.append(-1, running_max_end)[:-1]
        run_starts = arrays.run_starts(duplicates.text, np.cumsum(after_gap))
        run_ends = np.append(run_starts, len(running_max_end))[1:] - 1
        ranges_by_text = [[] for _ in self._offsets[1:]]
        for text_id, start, end in zip(
            duplicates.text[run_starts],
            duplicates.start[run_starts],
            running_max_end[run_ends],
        ):
            ranges_by_text[text_id].append(
                (start - self._offsets[text_id], end - self._offsets[text_id])
            )
        return ranges_by_text

    def _units(self, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> Units:
        text_ids = self._text_of[starts]
        return Units(
            text_ids, 2 * (starts - self._offsets[text_ids]) + kind, starts, ends
        )


def remove_word_ranges(
    text: str, word_ranges: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the word ranges and return the remaining text and the removed code point spans.

    Whitespace on one side of each range is removed with it: the side with fewer line breaks, or
    the inner side if the range is at the start or end of the text.
    """
    word_spans = [word.span() for word in _WORD.finditer(text)]
    spans = []
    for start_word, end_word in word_ranges:
        start, end = word_spans[start_word][0], word_spans[end_word - 1][1]
        prev_end = word_spans[start_word - 1][1] if start_word else 0
        next_start = (
            word_spans[end_word][0] if end_word < len(word_spans) else len(text)
        )
        if not start_word or end_word == len(word_spans):
            spans.append((prev_end, next_start))
        elif text.count("\n", prev_end, start) < text.count("\n", end, next_start):
            spans.append((prev_end, end))
        else:
            spans.append((start, next_start))
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
