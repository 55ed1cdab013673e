"""Test that each pipeline stage removes its injected bad data and preserves clean documents."""

import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.llm import packing
from cupel.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm import corpus

PASSAGE = corpus.generate_text(60, "passage")
LONG = corpus.generate_text(3_000, "long")
TOXIC_DOCS = {n: corpus.generate_toxic_text(80, n) for n in range(1_000, 1_060)}
CLEAN_DOCS = {n: corpus.generate_text(80, n) for n in range(1_060, 1_250)} | {
    2_001: LONG,
    2_002: f"{corpus.generate_text(70, 'first')} {PASSAGE}",
}
EXACT_COPY, NEAR_COPY, QUOTING = 999, 3_001, 3_002
INJECTED_DOCS = {
    EXACT_COPY: CLEAN_DOCS[1_100].replace("ka", "KA"),
    NEAR_COPY: f"{LONG} more",
    QUOTING: f"{PASSAGE} {corpus.generate_text(70, 'second')}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs_df = corpus.create_documents_df(
        spark, (TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items()
    )
    docs_df.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("bigint"),
        }
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in TOXIC_DOCS | CLEAN_DOCS]
    spark.createDataFrame(labels, "doc_id int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def run_stages(spark, docs_df, folder):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        yield docs_df


def test_each_stage_removes_its_injected_bad_data(spark, folder, tokenizer):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_dfs, packed_df = run_stages(spark, docs_df, folder)
    final_texts = CLEAN_DOCS | {QUOTING: corpus.generate_text(70, "second")}
    expected_by_stage = [
        CLEAN_DOCS | INJECTED_DOCS,
        CLEAN_DOCS | {n: INJECTED_DOCS[n] for n in (NEAR_COPY, QUOTING)},
        CLEAN_DOCS | {QUOTING: INJECTED_DOCS[QUOTING]},
        final_texts,
    ]
    for result_df, texts in zip(filtered_dfs, expected_by_stage, strict=True):
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            result_df, [(n, text, None, len(text)) for n, text in texts.items()]
        )
    token_counts = [
        (n, len(tokenizer.encode(text).ids) + 1) for n, text in final_texts.items()
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), token_counts)
    assert_same_rows(corpus_pipeline.run(spark, folder), packed_df)


def test_packed_output_contains_sequence_token_ids(spark, folder, tokenizer):
    rows = [
        (1, LONG),
        (2, PASSAGE),
        (2, PASSAGE),
        (2, "same id"),
        (None, "no id"),
        (3, None),
    ]
    packed_df = corpus_pipeline.pack_sequences(
        spark, corpus.create_documents_df(spark, rows), folder
    )
    sequences = {
        row.sequence_id: row.packed_ids
        for row in packing.sequences(packed_df).collect()
    }
    actual, expected = [], []
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        assert row.ids_crc32 == zlib.crc32(ids)
        actual.append((row.doc_id, row.start, struct.unpack(f"<{row.length}I", ids)))
    for doc_id, text in rows:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            packing.END_ID,
        )
        for start in range(0, len(ids), packing.CAPACITY):
            expected.append((doc_id, start, ids[start : start + packing.CAPACITY]))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_edge_case_rows_and_conflicting_columns(spark, folder, odd_docs):
    *filtered_dfs, packed_df = run_stages(spark, odd_docs, folder)
    assert all(result_df.dtypes == odd_docs.dtypes for result_df in filtered_dfs)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        filtered_dfs[-1].select("doc_id"),
    )


def test_handles_empty_input(spark, folder, no_docs):
    assert all(result_df.isEmpty() for result_df in run_stages(spark, no_docs, folder))
