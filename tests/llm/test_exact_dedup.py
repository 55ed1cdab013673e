"""Test tree-merge exact deduplication against a reference that groups by full text."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cupel.llm import digest_runs, exact_dedup
from cupel.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from tests.by_hand import group_by
from tests.comparing import assert_same_rows
from tests.llm import corpus

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows, ignore_case: bool, keep_largest: bool):
    def get_dedup_key(row):
        text = (row[1] or "").encode()
        return text.lower() if ignore_case else text

    for text, group_rows in group_by(rows, get_dedup_key).items():
        ids = [doc_id for doc_id, _ in group_rows]
        non_null_ids = [doc_id for doc_id in ids if doc_id is not None]
        keep_id = (max if keep_largest else min)(non_null_ids, default=None)
        for index, doc_id in enumerate(ids):
            is_kept = index == ids.index(keep_id)
            yield doc_id, keep_id, len(ids), is_kept, hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize("loose", [False, True])
def test_duplicate_groups_match_reference_on_edge_cases(odd_docs, loose):
    groups_df = find_duplicate_groups(
        odd_docs, ignore_ascii_case=loose, keep_largest_id=loose
    )
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS),
        reference_exact_dedup(corpus.make_edge_case_rows(), loose, loose),
    )


def test_case_folding_applies_only_to_ascii(spark):
    docs_df = corpus.create_documents_df(
        spark, enumerate(["Ab", "aB", "É", "é", "ab "])
    )
    deduped_df = drop_duplicates(docs_df, ignore_ascii_case=True)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3, 4]


def test_deep_merge_tree_handles_skewed_data(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (n, "hot" if n % 3 == 0 else str(rng.randrange(900))) for n in range(-600, 600)
    ]
    groups_df = find_duplicate_groups(
        corpus.create_documents_df(spark, rows), rows_per_leaf=15
    )
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS), reference_exact_dedup(rows, False, False)
    )


def test_equal_digests_with_different_verification_bytes_are_not_merged():
    # Simulate a hash collision: three equal digests, the last with a different text length.
    identities = [b"d" * 32 + bytes([length]) * 16 for length in (1, 1, 2)]
    table = pa.table(
        {"identity": identities, "rank": [8, 7, 6], "row": [0, 1, 2], "node": [0] * 3}
    )
    (duplicate_group,) = digest_runs.repeated_texts(
        digest_runs.build_initial_runs(table, 3)
    ).to_pylist()
    assert (duplicate_group["keep_rank"], duplicate_group["group_size"]) == (7, 2)


def test_text_comparison_detects_full_identity_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_identity", lambda: F.lit(b"x" * digest_runs.IDENTITY_BYTES)
    )
    with pytest.raises(ValueError, match="different texts"):
        find_duplicate_groups(corpus.create_documents_df(spark, [(1, "a"), (2, "b")]))


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduped_df = drop_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [
        row[:1]
        for row in reference_exact_dedup(corpus.make_edge_case_rows(), False, False)
        if row[3]
    ]
    assert_same_rows(deduped_df.select("doc_id"), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert find_duplicate_groups(no_docs).select(RESULT_COLUMNS).collect() == []
