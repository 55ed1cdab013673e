"""Composite keys that identify documents even when their ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Never null. Rows with the same id and the same text share a key.
KEY_COLUMNS = ["_id", "_variant"]
KEY_SCHEMA = "_id bigint, _variant int"

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions for ``KEY_COLUMNS``. They sort by id, with nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("_id"),
        F.hash(doc_id.isNull(), text_or_empty()).alias("_variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``KEY_COLUMNS``, ``doc_id`` and ``text``, to avoid column name collisions."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(*key_columns(), doc_id, text_or_empty().alias("text"))


def filter_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each document key in ``keys_df``."""
    keyed_df = docs.select(*key_columns(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(KEY_COLUMNS).orderBy(KEY_COLUMNS)
    )
    matched_df = keyed_df.join(
        keys_df.select(KEY_COLUMNS), KEY_COLUMNS, "left_semi"
    ).withColumn("copy_no", row_number)
    return matched_df.filter("copy_no = 1").select("row.*")
