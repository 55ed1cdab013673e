"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last returns the retained documents with their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import exact_dedup, packing, queries, simhash, substring_dedup, toxicity
from cupel.sources.feeds import read_feed
from cupel.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled ones. No-op without labels."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the largest id. Null counts as empty."""
    return exact_dedup.drop_duplicates(
        docs, ignore_ascii_case=True, keep_largest_id=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each SimHash component. Texts without words form one component."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and spans, update ``n_chars``, and drop documents this empties."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned_df = substring_dedup.remove_duplicate_spans(nested_df).filter(
        "size(removed_spans) = 0 OR text <> ''"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.expr("if(size(removed_spans) = 0, row.n_chars, length(text))")
        row = row.withField("n_chars", length)
    return cleaned_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null text yields only the end-of-text token.

    Each chunk includes its ``packed_ids``, which ``packing.sequences`` concatenates.
    """
    packed_df = packing.pack_with_ids(packing.tokenize_and_split(docs))
    return packed_df.withColumn("ids_crc32", F.crc32("packed_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_feed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
