"""Queries that read uploads and build and profile the Bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import any_layout, bronze_uploads, layouts
from cupel.plans import bronze_job
from cupel.queries.common import RUN_TIME, new_store, select_order_columns
from cupel.sources import uploads
from cupel.sources.feeds import read_feed


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every cell of each readable CSV upload and write a report of unreadable files."""
    return _scan_cells(spark, sf_dir, ".csv")


def excel_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every cell of each workbook's first sheet and write a report of unreadable files."""
    return _scan_cells(spark, sf_dir, ".xlsx")


def upload_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each uploaded column from all of its values."""
    return layouts.profile_upload_columns(_decode_blocks(spark, sf_dir))


def upload_column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview each uploaded column's inferred roles so misclassifications are caught early."""
    columns = layouts.profile_run_columns(
        _decode_blocks(spark, sf_dir), layouts.PER_UPLOAD
    )
    return columns.drop("inferred_type")


def upload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect added, removed or reordered columns in recurring files."""
    return bronze_uploads.detect_schema_drift(_decode_headers(spark, sf_dir))


def bronze_file_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each upload's rows and columns and whether it can be ingested."""
    return bronze_uploads.summarize_files(_decode_headers(spark, sf_dir))


def bronze_batch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file count, row count and merged column count for each upload batch."""
    return bronze_uploads.summarize_batches(_decode_headers(spark, sf_dir))


def silver_mixed_batch_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows each file would lose due to key columns from other files in its batch."""
    return any_layout.count_dropped_rows(_decode_blocks(spark, sf_dir))


def bronze_ingest_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all uploads into Bronze and return the records projected to the order columns."""
    with new_store(spark, "bronze-uploads").commit() as commit:
        return select_order_columns(
            bronze_job.write_uploads(commit, read_feed(spark, sf_dir, "uploads"))
        )


def bronze_stack_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the products, stores and till totals feeds and write them as one Bronze table."""
    feed_names = ("products", "stores", "till_totals")
    sources = [(f"{name}.csv", read_feed(spark, sf_dir, name)) for name in feed_names]
    with new_store(spark, "bronze-tables").commit() as commit:
        return bronze_job.write_tables(commit, sources, RUN_TIME)


BRONZE_STACK_TABLES_SQL = """
WITH stacked AS (
    SELECT *, 'products.csv' AS source_file FROM products
    UNION ALL BY NAME
    SELECT * REPLACE (code::VARCHAR AS code), 'stores.csv' AS source_file FROM stores
    UNION ALL BY NAME
    SELECT * REPLACE (cost::DOUBLE AS cost), 'till_totals.csv' AS source_file FROM till_totals)
SELECT _row_order, product_id, code, product_name, category, price, cost,
    '2026-01-01T00:00:00Z' AS _ingestion_timestamp, 'uploaded_files' AS _source_system,
    source_file, 'bronze' AS layer, store_id, store_name, district, phone, status AS status_raw,
    shift, close_date, sales, revenue, tips
FROM stacked
"""


def _decode_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.decode(read_feed(spark, folder, "uploads"))


def _decode_headers(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.decode(read_feed(spark, folder, "uploads"), with_records=False)


def _scan_cells(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    matching_uploads = read_feed(spark, folder, "uploads").filter(
        uploads.has_extension(extension)
    )
    with new_store(spark, "scan").commit() as commit:
        blocks = bronze_job.append_blocks(commit, matching_uploads)
        commit.replace(bronze_job.SKIPPED, uploads.get_skipped_files(blocks))
    return uploads.cells(blocks)
