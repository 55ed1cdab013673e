"""Test the built-in corpus queries on sample data against DuckDB or the ``tokenizers`` library."""

import hashlib
import html
import re
import struct

import pyarrow.parquet as pq
import pytest

from cupel.llm import packing, queries
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_simhash import reference_simhash_dedup


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def ids(texts, tokenizer) -> dict[int, list[int]]:
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["nearest_vectors", "archived_pages", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_token_counts(spark, folder, texts, ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 2048)
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, folder), expected)


def test_round_trip_digests(spark, folder, ids, tokenizer):
    def compute_digests(token_ids):
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        return [hashlib.sha256(payload).hexdigest() for payload in payloads]

    expected = [
        (doc_id, len(token_ids), *compute_digests(token_ids))
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_packing_wastes_under_one_percent(spark, folder, ids):
    packed_pieces = queries.packed_pieces(spark, folder).collect()
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(piece.length for piece in packed_pieces) == total_tokens
    assert (
        count_gapless_sequences(packed_pieces, packing.CAPACITY)
        < 1.01 * total_tokens / packing.CAPACITY + 1
    )


def test_near_duplicates(spark, folder, texts):
    reference_rows = reference_simhash_dedup(texts.items())
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_rows
    ]
    assert_same_rows(queries.near_duplicates(spark, folder), expected)


def test_no_duplicate_passages_remain_across_documents(spark, folder, texts):
    rows = queries.documents_without_repeats(spark, folder).collect()
    doc_id_by_hash = {}
    assert len(rows) == len(texts)
    for row in rows:
        assert len(row.text) + row.removed_chars == len(texts[row.doc_id])
        words = row.text.split()
        for start in range(len(words) - 59):
            passage_hash = hash(tuple(words[start : start + 60]))
            assert doc_id_by_hash.setdefault(passage_hash, row.doc_id) == row.doc_id


def test_page_texts_match_article_content(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1|br)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, folder).drop("template_lines"), expected)
