"""A byte-level BPE tokenizer split into separate steps, so Spark operations can run between them.

Merges never cross the boundary of a *pre-token*: a word, a digit or a run of punctuation. A text's
token ids are therefore the concatenated ids of its pre-tokens, and each distinct pre-token only
needs to be encoded once.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cupel.llm import arrays
from cupel.llm.arrays import EncodedWords

DEFAULT_FILE = "word_bpe_49k.json"

# Characters whose category and lowercase mapping are the same in every Unicode version.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_MARKS = '!"#$%&()*+,-./:;=?@^_`{|}~'
_PLAIN_WORD = f"^[{_LETTERS}]*[{re.escape(_MARKS)}]*$"

_WORDS_PER_CALL = 10_000


def default_path() -> str:
    """Return the default vocabulary path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Vocabulary:
    """A ``tokenizers`` file, loaded once and broadcast so that executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = Path(path or default_path()).read_text(encoding="utf-8")
        _check_supported(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.splitter = PreTokenizer(self.tokenizer)
        self.definition = spark.sparkContext.broadcast(definition)


class PreTokenizer:
    """Splits texts into normalised pre-tokens. A special token's string is its own pre-token."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        probe = f" {_LETTERS}{_MARKS}\t\n\v\f\r{_MARKS}  {_LETTERS} {' '.join(special_tokens)} "
        fast_result = self._split_by_word(pa.array([probe]))
        self._works_by_word = fast_result.distinct.take(
            fast_result.codes
        ).to_pylist() == self._cut(probe)

    def split(self, texts: pa.Array) -> EncodedWords:
        """Split each text into dictionary-encoded pre-tokens."""
        if self._works_by_word:
            return self._split_by_word(texts)
        pre_tokens = self._cut_each(texts)
        encoded = pc.dictionary_encode(pre_tokens.values)
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pre_tokens.offsets.to_numpy(),
        )

    def _split_by_word(self, texts: pa.Array) -> EncodedWords:
        """Split each distinct word once: a fast path for tokenizers that lowercase and drop whitespace.

        Most words are letters with optional trailing punctuation, which Arrow splits in bulk.
        """
        words = arrays.split_words(texts)
        is_plain = np.asarray(pc.match_substring_regex(words.distinct, _PLAIN_WORD))
        plain_ids = np.flatnonzero(is_plain)
        fallback_ids = np.flatnonzero(~is_plain)
        plain_words = words.distinct.take(plain_ids)
        fallback_parts = self._cut_each(words.distinct.take(fallback_ids))
        letters = pc.utf8_lower(pc.ascii_rtrim(plain_words, _MARKS))
        punctuation = pc.utf8_ltrim(plain_words, _LETTERS)
        parts = pa.concat_arrays(
            [letters, punctuation, fallback_parts.values.cast(letters.type)]
        )
        is_nonempty = arrays.byte_lengths(parts) > 0
        word_ids = np.concatenate(
            [plain_ids, plain_ids, fallback_ids[fallback_parts.value_parent_indices()]]
        )[is_nonempty]
        encoded = pc.dictionary_encode(parts.filter(is_nonempty))
        codes_per_word = arrays.as_lists(
            arrays.sizes_to_offsets(np.bincount(word_ids, minlength=len(is_plain))),
            encoded.indices.take(np.argsort(word_ids, kind="stable")),
        )
        codes_per_text = arrays.concat_lists(
            codes_per_word.take(words.codes), words.offsets
        )
        return EncodedWords(
            encoded.dictionary,
            codes_per_text.values.to_numpy(),
            codes_per_text.offsets.to_numpy(),
        )

    def _cut_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._cut, texts.to_pylist()), pa.list_(pa.string()))

    def _cut(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(part)
                continue
            part = self._normalizer.normalize_str(part) if self._normalizer else part
            pre_tokens += [
                part[start:end]
                for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(part)
            ]
        return pre_tokens


class Encoder:
    """Applies BPE merges to pre-tokens. Created inside a task from the broadcast definition."""

    def __init__(self, definition: str) -> None:
        self._model = Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.normalizer = None
        self._model.post_processor = None
        self._model.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(pre_tokens), _WORDS_PER_CALL):
            words = np.asarray(pre_tokens.slice(start, _WORDS_PER_CALL)).tolist()
            encoding = self._model.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            chunks.append(
                arrays.as_lists(
                    arrays.sizes_to_offsets(token_counts), np.int32(encoding.ids)
                )
            )
        return pa.concat_arrays(chunks)


def _check_supported(definition: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's ids depend on more than the pre-token itself."""
    pre_tokenizer_config = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config])[-1]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "the tokenizer must be byte-level, and must not add a leading space"
        )
    if definition["model"]["type"] != "BPE" or definition["model"]["dropout"]:
        raise ValueError("the tokenizer must be BPE without dropout")
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in definition["added_tokens"] for option in options):
        raise ValueError(f"added tokens must use none of the options {options}")
