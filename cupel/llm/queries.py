"""Queries that run the operators on a folder of corpus tables with production settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    packing,
    simhash,
    substring_dedup,
    token_counts,
    top_k,
    toxicity,
    warc,
)
from cupel.sources.feeds import read_feed
from cupel.storage.scratch import make_scratch_path

CONTEXT_TOKENS = 2048
NEIGHBOURS = 5
QUERY_EVERY = 50

# Use a fixed capture time because the pages have no timestamp.
CAPTURED_AT = datetime(2026, 1, 1)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = token_counts.count_tokens(read_feed(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length, and the number of template lines removed."""
    texts = html_extraction.extract_main_text(read_feed(spark, folder, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_lines")


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_feed(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.train(read_feed(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, and flag those in the 20% holdout set."""
    scores = toxicity.classify(
        read_feed(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    docs = read_feed(spark, folder, "documents").select("doc_id", "text")
    removed_chars = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return substring_dedup.remove_duplicate_spans(docs).withColumn(
        "removed_chars", F.expr(removed_chars)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for every 50th embedding."""
    vectors = top_k.quantize(read_feed(spark, folder, "embeddings"))
    return top_k.search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
        WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            list_inner_product(q.weights, c.weights)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_EVERY} = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= {NEIGHBOURS}
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = packing.tokenize_and_split(read_feed(spark, folder, "documents"))
    return packing.pack(packing.with_checksums(pieces)).pieces


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through a WARC archive that stores duplicates as revisit records."""
    path = make_scratch_path(spark, "archive")
    pages = read_feed(spark, folder, "pages")
    warc.write_warc_archive(pages, path, CAPTURED_AT)
    records = warc.read_warc_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), records AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM records
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    groups = simhash.find_near_duplicate_groups(read_feed(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the latest one (largest id) with the same text, ignoring ASCII case."""
    docs = read_feed(spark, folder, "documents")
    groups = exact_dedup.find_duplicate_groups(
        docs, ignore_ascii_case=True, keep_largest_id=True
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
    WITH texts AS (
        SELECT doc_id, translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY text)
"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode(read_feed(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "ids",
    )
    return (
        bpe.decode(encoded)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
