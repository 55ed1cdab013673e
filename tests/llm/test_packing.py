"""Test splitting documents into pieces and bin packing them into as few sequences as possible."""

import random
import struct
import zlib
from itertools import accumulate, batched, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import bins, packing
from tests.by_hand import group_by
from tests.comparing import assert_same_rows
from tests.llm import corpus


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Find the minimum bin count by brute force; next-fit is optimal for some item ordering."""

    def count_next_fit_bins(ordered_sizes: tuple[int, ...]) -> int:
        count, remaining = 0, 0
        for size in ordered_sizes:
            count, remaining = (
                (count, remaining - size)
                if size <= remaining
                else (count + 1, capacity - size)
            )
        return count

    return min(map(count_next_fit_bins, set(permutations(sizes))))


def count_gapless_sequences(packed_pieces: list, capacity: int) -> int:
    sequences = group_by(packed_pieces, lambda piece: piece.sequence_id)
    for pieces in sequences.values():
        offsets, lengths = zip(
            *sorted((piece.offset, piece.length) for piece in pieces)
        )
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_optimum_is_between_lower_bound_and_best_fit(sizes):
    bin_ids = bins.best_fit_decreasing(np.array(sizes), 20)
    assert np.bincount(bin_ids, sizes).max() <= 20
    assert (
        bins.lower_bound(np.array(sizes), 20)
        <= compute_min_bins(sizes, 20)
        <= bin_ids.max() + 1
    )


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    assert bins.best_fit_decreasing(np.array([12, 10, 9, 1]), 20).tolist() == [
        0,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("sizes", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4)]
)
def test_lower_bound_accounts_for_individual_item_sizes(sizes, bound):
    assert bins.lower_bound(np.array(sizes), 100) == bound


def test_every_token_is_packed_exactly_once(odd_docs, tokenizer):
    expected = []
    for doc_id, text in corpus.make_edge_case_rows():
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            packing.END_ID,
        ]
        for piece_index, piece in enumerate(batched(ids, 128)):
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append(
                (doc_id, piece_index, 128 * piece_index, len(piece), checksum)
            )
    pieces_df = packing.with_checksums(
        packing.tokenize_and_split(odd_docs, capacity=128)
    )
    packed_pieces = packing.pack(
        pieces_df, capacity=128, pieces_per_partition=100
    ).pieces.collect()
    assert_same_rows([piece[:5] for piece in packed_pieces], expected)
    assert count_gapless_sequences(packed_pieces, 128) < len(packed_pieces)


def test_document_at_exact_capacity_is_not_split(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "a " * 7), (2, "a " * 8)])
    pieces_df = packing.tokenize_and_split(docs_df, capacity=8).drop("packed_ids")
    assert_same_rows(pieces_df, [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)])


def test_repacking_closes_most_of_optimality_gap_regardless_of_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 101), k=3_000)
    pieces_df = create_pieces_df(spark, lengths)

    def run_packing(df, passes):
        return packing.pack(df, 100, pieces_per_partition=100, max_passes=passes)

    single_pass = run_packing(pieces_df, 1)
    multi_pass = run_packing(pieces_df, 4)
    counts = [
        count_gapless_sequences(result.pieces.collect(), 100)
        for result in (single_pass, multi_pass)
    ]
    bound = bins.lower_bound(np.array(lengths), 100)
    assert 0 <= counts[1] - bound < (counts[0] - bound) / 2
    assert sum(row.sequences for row in single_pass.certificates.collect()) == counts[0]
    assert multi_pass.certificates.filter("sequences < lower_bound").isEmpty()
    assert_same_rows(run_packing(pieces_df.repartition(5), 4).pieces, multi_pass.pieces)


def test_sequences_concatenate_their_pieces(spark, tokenizer):
    docs_df = corpus.create_documents_df(spark, [(1, "a b"), (2, "c d e"), (3, None)])
    packed_df = packing.pack(packing.tokenize_and_split(docs_df)).pieces
    (sequence,) = packing.sequences(packed_df).collect()
    a, b, c, d, e = tokenizer.encode("a b c d e").ids
    assert np.frombuffer(sequence.packed_ids, "<u4").tolist() == [
        c,
        d,
        e,
        1,
        a,
        b,
        1,
        1,
    ]
    assert (sequence.doc_ids, sequence.offsets) == ([2, 1, 3], [0, 4, 7])


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="between 0 and 10"):
        packing.pack(create_pieces_df(spark, [length]), capacity=10)


def test_empty_input_returns_no_sequences(no_docs):
    assert packing.pack(packing.tokenize_and_split(no_docs)).pieces.collect() == []
