"""Test that duplicate lines and passages are removed and their first occurrence is kept."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.llm.substring_dedup import remove_duplicate_spans
from cupel.llm.text_units import PARAGRAPH, UnitRules
from tests.comparing import assert_same_rows
from tests.llm import corpus

LINES_ONLY = UnitRules(min_line_words=2, passage_words=None)


def deduplicate_and_verify(spark, texts, rules=UnitRules(), **options) -> list[str]:
    """Return the deduplicated texts, asserting that ``removed_spans`` matches what was removed."""
    result_df = remove_duplicate_spans(
        corpus.create_documents_df(spark, enumerate(texts)), rules, **options
    )
    rows = sorted(result_df.collect())
    for text, row in zip(texts, rows, strict=True):
        removed_indices = {
            index for span in row.removed_spans for index in range(*span)
        }
        assert row.text == "".join(
            c for index, c in enumerate(text) if index not in removed_indices
        )
    return [row.text for row in rows]


def reference_substring_dedup(texts, rules):
    """For each text, yield the words not covered by any duplicate span."""
    first_occurrences = {}
    line_counts = Counter(
        tuple(line.split()) for t in texts for line in re.split(rules.separator, t)
    )
    for doc_id, text in enumerate(texts):
        words, spans = [], []
        for line in map(str.split, re.split(rules.separator, text)):
            is_frequent = line_counts[tuple(line)] >= rules.min_short_line_uses
            if line and (len(line) >= rules.min_line_words or is_frequent):
                spans.append((len(words), len(words) + len(line)))
            words += line
        window_size = rules.passage_words
        spans += [
            (start, start + window_size)
            for start in range(len(words) - window_size + 1)
        ]
        removed_indices = set()
        for start, end in sorted(spans):
            if (doc_id, start) >= first_occurrences.setdefault(
                tuple(words[start:end]), (doc_id, end)
            ):
                removed_indices.update(range(start, end))
        yield [word for index, word in enumerate(words) if index not in removed_indices]


@pytest.mark.parametrize("vocabulary", ["ab", "abcdef"])
def test_matches_brute_force_reference(spark, as_if_large, vocabulary):
    rng = random.Random(4)
    rules = UnitRules(min_line_words=3, passage_words=6)
    texts = [
        "".join(
            word + rng.choice("    \n") for word in rng.choices(vocabulary, k=length)
        )
        for length in [*range(60), 2_000]
    ] + ["z " * 40]
    texts += texts[::7] + texts[-1:]
    actual = [text.split() for text in deduplicate_and_verify(spark, texts, rules)]
    assert actual == list(reference_substring_dedup(texts, rules))


def test_line_matching_normalizes_case_whitespace_and_unicode(spark):
    texts = [
        "😀 own\nCafé  au lait\nhi",
        "hi\n😀\r\n CAFÉ au\tlait\nthe end",
        "café au lait",
    ]
    assert deduplicate_and_verify(spark, texts, LINES_ONLY) == [
        texts[0],
        "hi\n😀\r\n the end",
        "",
    ]


@pytest.mark.parametrize("length", [3, 9, 19])
def test_removes_second_occurrence_of_line_meeting_min_words(spark, length):
    line = corpus.generate_text(length, "shared")
    assert deduplicate_and_verify(spark, [f"one\n{line}", f"{line}\ntwo"]) == [
        f"one\n{line}",
        "two",
    ]


def test_removes_short_line_only_if_frequent(spark, as_if_large):
    texts = ["Menu\nfirst", *(f"own {n}\nmenu\nthank you" for n in range(9))]
    assert deduplicate_and_verify(spark, texts) == [
        texts[0],
        *(f"own {n}\nthank you" for n in range(9)),
    ]


def test_counts_short_lines_within_text_and_across_duplicate_texts(spark):
    texts = ["\n".join(["again"] * 30), *["not found"] * 12]
    assert deduplicate_and_verify(spark, texts) == ["again", "not found", *[""] * 11]


def test_duplicate_rows_do_not_inflate_short_line_frequency(spark):
    rows = [*[(1, "hello")] * 12, (2, "hello")]
    assert_same_rows(
        remove_duplicate_spans(corpus.create_documents_df(spark, rows)).drop(
            "removed_spans"
        ),
        rows,
    )


def test_removes_duplicate_passage_from_middle_of_line(spark):
    passage = corpus.generate_text(51, "shared")
    short_passage = corpus.generate_text(49, "too short")
    texts = [
        f"one {passage} two {short_passage}",
        f"three {passage} four {short_passage} five",
    ]
    assert deduplicate_and_verify(spark, texts) == [
        texts[0],
        f"three four {short_passage} five",
    ]


def test_deduplicates_by_paragraph(spark):
    rules = UnitRules(PARAGRAPH, min_line_words=1, passage_words=None)
    assert deduplicate_and_verify(spark, ["a\nb\n\nc", "a\n\nd\n \na b"], rules) == [
        "a\nb\n\nc",
        "a\n\nd",
    ]


def test_rank_takes_precedence_over_doc_id(spark):
    assert deduplicate_and_verify(
        spark, ["a b"] * 3, LINES_ONLY, rank=-F.col("doc_id")
    ) == ["", "", "a b"]


def test_edge_case_rows_without_duplicate_spans_are_unchanged(odd_docs):
    result_df = remove_duplicate_spans(odd_docs)
    assert result_df.columns == [*odd_docs.columns, "removed_spans"]
    expected = [(*row, "extra", []) for row in corpus.make_edge_case_rows()]
    assert_same_rows(
        result_df.select("doc_id", "text", "rank", "removed_spans"), expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_spans(no_docs).collect() == []
