"""Streaming jobs. Each query replays a feed in micro-batches and returns the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import INGESTED_AT, ROW_ORDER
from cupel.incremental import backfill
from cupel.layers.gold import DAILY_METRICS, LIFETIME_VALUE
from cupel.plans import bronze_job, silver_job
from cupel.queries import gold_tables, sql
from cupel.queries.common import new_store, select_order_columns
from cupel.sources.feeds import read_feed
from cupel.storage.store import TableStore
from cupel.streaming import bronze, gold, silver
from cupel.streaming.landing import StreamJob, replay


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of uploads, appending each record to Bronze exactly once."""
    store = _replay(spark, sf_dir, "uploads", bronze.ingest_uploads, order="upload_id")
    return select_order_columns(store.read(bronze_job.MERGED))


def stream_silver_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, validate and deduplicate a stream of order lines, quarantining dropped rows."""
    return _replay(spark, sf_dir, "bronze_orders", silver.clean_rows).read(
        silver_job.MERGED
    )


STREAM_SILVER_ORDERS_SQL = f"WITH {sql.UNFILLED_SILVER_ORDERS} SELECT * FROM silver"


def stream_customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid record for each customer from a stream of updates."""
    store = _replay(spark, sf_dir, "bronze_customers", silver.keep_latest_valid)
    return store.read(silver.LATEST_VALID).select(
        "customer_id", ROW_ORDER, "name", "phone", "email", "city", INGESTED_AT
    )


STREAM_CUSTOMER_UPSERT_SQL = f"""
SELECT DISTINCT ON (customer_id) customer_id, _row_order, {sql.normalize_text("name")} AS name, phone,
    email, city, _ingestion_timestamp
FROM bronze_customers WHERE customer_id IS NOT NULL AND coalesce({sql.CONTACT_VALIDATION_ERRORS}) IS NULL
ORDER BY _ingestion_timestamp DESC, _row_order
"""


def stream_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update daily metrics from a stream of receipts, including late-arriving ones."""
    return _replay(spark, sf_dir, "silver_receipts", gold.keep_daily_metrics).read(
        DAILY_METRICS
    )


STREAM_DAILY_METRICS_SQL = gold_tables.GOLD_DAILY_METRICS_SQL


def stream_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each customer's lifetime value from a stream of receipts."""
    return _replay(spark, sf_dir, "silver_receipts", gold.keep_lifetime_values).read(
        LIFETIME_VALUE
    )


STREAM_LIFETIME_VALUE_SQL = gold_tables.GOLD_LIFETIME_VALUE_SQL


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor each source system's valid share in four-week sliding windows; alert below 85%."""
    store = _replay(spark, sf_dir, "silver_receipts", gold.monitor_quality)
    return store.read(gold.QUALITY_MONITOR)


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.FACTS}
SELECT _source_system, day - back::INT AS window_start, count(*) AS total_records,
    count(*) FILTER (is_valid_record) AS valid_records, avg(is_valid_record::INT) AS valid_share,
    valid_records < 0.85 * total_records AS alert
FROM facts, range(28) AS days (back) WHERE isodow(day - back::INT) = 1 GROUP BY 1, 2
"""


def _replay(
    spark: SparkSession, folder: str, feed: str, job: StreamJob, order: str = ROW_ORDER
) -> TableStore:
    store = new_store(spark, f"stream-{feed}")
    replay(backfill.split_by_range(read_feed(spark, folder, feed), order), store, job)
    return store
