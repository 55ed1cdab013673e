"""Export queries that write files and return their contents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans.exports import ExportResult, export_table
from cupel.plans.silver_job import publish_silver
from cupel.queries import sql
from cupel.queries.common import new_store
from cupel.sources.feeds import read_feed
from cupel.storage.formats import CSV, JSON, PARQUET, read_files
from cupel.storage.scratch import make_scratch_path

_logger = logging.getLogger(__name__)


def export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the order lines as CSV, preserving quotes, padding and multi-line text."""
    return _export(spark, sf_dir, "bronze_orders", CSV).rows


EXPORT_CSV_SQL = f"""
SELECT _row_order, order_id, customer_id, nullif(name, '') AS name, store_id, product_id,
    nullif(category, '') AS category, nullif(amount, '') AS amount, {sql.nan_to_null("price")} AS price,
    quantity, nullif(order_date, '') AS order_date, nullif(phone, '') AS phone,
    nullif(email, '') AS email, nullif(note, '') AS note,
    nullif(_ingestion_timestamp, '') AS _ingestion_timestamp,
    nullif(_source_system, '') AS _source_system, nullif(source_file, '') AS source_file,
    nullif(layer, '') AS layer
FROM bronze_orders
"""


def export_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the receipts as JSON Lines, with explicit nulls and the sale timestamp as a string."""
    path, df = _export(spark, sf_dir, "silver_receipts", JSON)
    file_schema = df.withColumn("sale_date", F.col("sale_date").cast("string")).schema
    return read_files(spark, [path], file_schema, JSON)


EXPORT_JSON_SQL = f"""
SELECT * REPLACE ({sql.nan_to_null("amount")} AS amount, {sql.nan_to_null("quantity")} AS quantity,
    strftime(sale_date, '%Y-%m-%d %H:%M:%S') AS sale_date)
FROM silver_receipts
"""


def export_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the till totals as Parquet, preserving all types and values."""
    return _export(spark, sf_dir, "till_totals", PARQUET).rows


EXPORT_PARQUET_SQL = "SELECT * FROM till_totals"


def export_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the receipts with their splits and quality summary, and return the manifest."""
    return publish_silver(
        read_feed(spark, sf_dir, "silver_receipts"), new_store(spark, "silver")
    )


def _export(
    spark: SparkSession, folder: str, feed: str, file_format: str
) -> ExportResult:
    df = read_feed(spark, folder, feed)
    export = export_table(df, make_scratch_path(spark, "exports"), feed, file_format)
    _logger.info("Exported %s to %s", feed, export.path)
    return export
