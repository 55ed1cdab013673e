"""Test token counting and BPE against the ``tokenizers`` library."""

import json
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import arrays, bpe, word_table
from cupel.llm.token_counts import count_tokens
from cupel.llm.tokenizer import Encoder, PreTokenizer, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm import corpus

# Byte limits that broadcast no words, only the most frequent words, and all repeated words.
BROADCAST_LIMITS = [0, 500, word_table.BROADCAST_BYTES]

FRAGMENTS = st.sampled_from(
    [*"aZé ÉßÞ×'sdt.,!<>|1\n\t\x85\xa0́Σ", "<|endoftext|>", "'ll"]
)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def steps(tokenizer):
    return PreTokenizer(tokenizer), Encoder(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_encoding_distinct_words_equals_encoding_texts(tokenizer, steps, texts):
    pre_tokenizer, encoder = steps
    words = pre_tokenizer.split(pa.array(["skipped", *texts])[1:])
    ids = arrays.concat_lists(
        encoder.encode(words.distinct).take(words.codes), words.offsets
    )
    assert ids.to_pylist() == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("limit", BROADCAST_LIMITS)
def test_token_counts_are_independent_of_broadcast_limit(odd_docs, tokenizer, limit):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert_same_rows(count_tokens(odd_docs, broadcast_bytes=limit), expected)


@pytest.mark.parametrize("limit", BROADCAST_LIMITS)
def test_token_ids_are_independent_of_broadcast_limit(
    odd_docs, tokenizer, limit, as_if_large
):
    encoded = [
        (doc_id, encode_token_ids(tokenizer, text))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in encoded
    ]
    assert_same_rows(bpe.encode(odd_docs, broadcast_bytes=limit), expected)


def test_broadcast_word_table_respects_byte_limit(spark, odd_docs):
    texts_df = odd_docs.select("text").fillna("")
    table = word_table.build(
        texts_df, Vocabulary(spark), with_ids=True, broadcast_bytes=2_000
    )
    assert 0 < table.common.value.nbytes <= 2_000 < table.rare.count()


def test_decode_skips_null_and_unknown_ids_and_preserves_other_columns(
    spark, tokenizer, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    id_lists = [
        None,
        [],
        [None],
        [10**6],
        [320, None, 10**6, 49407],
        *[list(range(300, 340))] * 2,
    ]
    encoded_df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "ids array<int>, text string"
    )
    expected = [
        (
            tokenizer.decode(list(filter(None, ids or [])), skip_special_tokens=False),
            "extra",
        )
        for ids in id_lists
    ]
    extra_columns_df = encoded_df.selectExpr(
        "*", "'extra' AS row", "1 AS piece", "2 AS `a.b`"
    )
    assert_same_rows(bpe.decode(extra_columns_df).select("text", "row"), expected)
    assert_same_rows(bpe.decode(encoded_df), [row[:1] for row in expected])


def test_byte_level_bpe_round_trip_is_lossless(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(odd_docs, path).selectExpr(
        "doc_id", "ids AS kept_ids", "ids"
    )
    expected = [
        (doc_id, encode_token_ids(reference_tokenizer, text), text or "")
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert_same_rows(bpe.decode(encoded_df, path), expected)


def test_empty_input_returns_no_tokens(no_docs):
    assert count_tokens(no_docs).collect() == []
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_null_and_blank_texts_have_no_tokens(spark):
    docs_df = corpus.create_documents_df(spark, [(1, None), (2, " ")])
    assert_same_rows(count_tokens(docs_df), [(1, 0, 0), (2, 1, 0)])
    assert_same_rows(bpe.decode(bpe.encode(docs_df)), [(1, b"", ""), (2, b"", "")])


def test_rejects_tokenizer_with_bpe_dropout(spark, tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(spark, str(tmp_path / "random.json"))
