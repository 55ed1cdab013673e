"""Test SimHash fingerprints and their connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm import hamming, simhash
from cupel.llm.bk_forest import Forest
from cupel.operators.components import find_connected_components
from tests.comparing import assert_same_rows
from tests.llm import corpus


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(flag << bit for bit, flag in enumerate(is_set)))


def components(fingerprints, radius: int = 3) -> list[set[int]]:
    groups: list[set[int]] = []
    for fingerprint in fingerprints:
        connected = [
            group
            for group in groups
            if any(hamming_distance(fingerprint, member) <= radius for member in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    return groups


def reference_simhash_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for component in components({fingerprint for _, fingerprint in doc_fingerprints}):
        members = [pair for pair in doc_fingerprints if pair[1] in component]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*pair, min_id) for pair in members)


@given(st.text() | st.text("aA É\n\v\xa0"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"a " * 200_000) == reference_simhash("a a a")


@given(st.sets(st.integers(-512, 511), min_size=1), st.integers(0, 4))
def test_bk_tree_finds_exactly_the_same_bucket_pairs_within_radius(values, radius):
    fingerprints = np.array(list(values))
    forest = Forest.from_bytes(Forest.grow(fingerprints % 2, fingerprints).to_bytes())
    actual = [
        pair
        for level in forest.search(fingerprints % 2, fingerprints, radius)
        for pair in zip(*level)
    ]
    expected = [
        (a, b)
        for a in values
        for b in values
        if a % 2 == b % 2 and hamming_distance(a, b) <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", [-1, 2**24])
def test_splitting_skewed_buckets_preserves_connectivity(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(5)
    centres = [0, -1, rng.getrandbits(63)]
    fingerprints = {
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        )
        for num_flips in rng.choices([2, 3, 4], k=700)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (node, min(group))
        for group in components(fingerprints)
        for node in group - {min(group)}
    ]
    assert_same_rows(
        find_connected_components(
            hamming.find_edges(fingerprints_df, 3, max_tree_nodes=48)
        ),
        expected,
    )


def test_components_match_reference_on_edge_cases_and_near_duplicates(spark):
    base_words = corpus.generate_words(600, "base")
    near_duplicates = [
        (200 + n, " ".join([*base_words[:n], "changed", *base_words[n + 1 :]]))
        for n in range(0, 600, 20)
    ]
    rows = corpus.make_edge_case_rows() + near_duplicates
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    expected = list(reference_simhash_dedup(rows))
    assert (
        len({fingerprint for _, fingerprint, min_id in expected if min_id == 200}) > 3
    )
    assert_same_rows(simhash.find_near_duplicate_groups(docs_df), expected)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    min_id_by_fingerprint = {fingerprint: min_id for _, fingerprint, min_id in expected}
    expected_ids = [
        (min_id_by_fingerprint[min(component)],)
        for component in components(min_id_by_fingerprint)
    ]
    assert_same_rows(deduped_df.select("doc_id"), expected_ids)


def test_empty_input_returns_no_components(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
