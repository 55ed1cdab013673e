"""Hashed word n-gram and skip-gram features for a batch of texts."""

import string
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm import arrays


class GramPattern(NamedTuple):
    """An n-gram's word offsets from its first word, and its minimum log-likelihood ratio.

    If ``stem_letters`` is set, words are truncated to that length and shorter words are skipped.
    """

    places: tuple[int, ...]
    least_evidence: float
    stem_letters: int = 0


# Unigrams, bigrams, and skip-grams that skip one or two words. Stems let inflected forms of a word
# share a feature. Word pairs are so numerous that some correlate with any labels by chance, so they
# need a higher log-likelihood ratio to pass feature selection.
PATTERNS = (
    GramPattern((0,), 3.5),
    GramPattern((0, 1), 14),
    GramPattern((0, 2), 14),
    GramPattern((0, 3), 14),
    GramPattern((0,), 5, stem_letters=5),
    GramPattern((0,), 5, stem_letters=7),
)

_PATTERN_BITS = np.uint32(0b111)
_MAX_REPEATS = 4
_USUAL_WORDS, _MOST_WORDS = 400, 4_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OUTER_PUNCTUATION = "¡¿«»‘’“”„…–—"


class Grams:
    """N-gram feature extractor for a batch of texts. Ignores case and punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        raw = texts.cast(pa.binary()).to_pylist()
        cleaned = pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in raw], pa.binary()
        )
        words = arrays.split_words(cleaned.view(pa.string()))
        self._spellings = pc.utf8_lower(
            pc.utf8_trim(words.distinct, _OUTER_PUNCTUATION)
        )
        self._codes = words.codes
        self._offsets = words.offsets

    def hashed(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and 32-bit hashes of the n-grams for each pattern.

        The low bits of each hash store the pattern index.
        """
        text_ids = arrays.offsets_to_group_ids(self._offsets)
        get_hashes = cache(self._word_hashes)
        for pattern_index, pattern in enumerate(PATTERNS):
            hashes = get_hashes(pattern.stem_letters)
            max_offset = pattern.places[-1]
            count = max(len(hashes) - max_offset, 0)
            combined = np.zeros(count, np.uint64)
            for offset in pattern.places:
                combined = (
                    combined ^ hashes[offset : offset + count]
                ) * _HASH_MULTIPLIER
            is_valid = (text_ids[:count] == text_ids[max_offset:]) & (combined != 0)
            high_bits = (combined[is_valid] >> np.uint64(32)).astype(np.uint32)
            yield text_ids[:count][is_valid], high_bits & ~_PATTERN_BITS | pattern_index

    def strengths(self, text_ids: np.ndarray, term_counts: np.ndarray) -> np.ndarray:
        """Return length-normalized, sublinear term frequency weights.

        Weights rise with frequency and fall with text length, since long texts match more words by
        chance. Both effects are capped, so padding a text cannot mask toxic content.
        """
        word_counts = np.minimum(np.diff(self._offsets), _MOST_WORDS)
        length_norm = (1 + word_counts / _USUAL_WORDS) ** -0.25
        return (1 + np.log(np.minimum(term_counts, _MAX_REPEATS))) * length_norm[
            text_ids
        ]

    def _word_hashes(self, stem_length: int) -> np.ndarray:
        """Hash each word or its stem. Words shorter than ``stem_length`` hash to zero."""
        if not stem_length:
            return arrays.hash_strings(self._spellings)[self._codes]
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(self._spellings, 0, stem_length)
        )
        is_full_length = pc.utf8_length(stems.dictionary).to_numpy() == stem_length
        return (arrays.hash_strings(stems.dictionary) * is_full_length)[stems.indices][
            self._codes
        ]


def least_evidence(features: np.ndarray) -> np.ndarray:
    """Return the minimum log-likelihood ratio required for each hashed n-gram."""
    return np.array([pattern.least_evidence for pattern in PATTERNS])[
        features & _PATTERN_BITS
    ]
