"""End-to-end queries across the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.layers import gold, layouts
from cupel.plans import silver_job
from cupel.plans.reconcile import reconcile
from cupel.plans.refine import refine_separately, refine_tables, refine_uploads
from cupel.plans.run_history import RUN_HISTORY
from cupel.plans.run_report import build_run_report
from cupel.queries import sql
from cupel.queries.common import RUN_TIME, new_store
from cupel.reports import bi
from cupel.roles import Roles
from cupel.sources.byte_blocks import assemble_files
from cupel.sources.feeds import ORDER_FILE_TYPES, read_feed
from cupel.storage.scratch import materialize
from cupel.storage.store import TableStore


def uploads_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run uploaded order files through all layers and return revenue and quality per customer."""
    return _refine_orders(
        read_feed(spark, sf_dir, "uploads"), new_store(spark, "order-uploads")
    )


def large_csv_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run very large order files through all layers, splitting each file across multiple tasks."""
    uploads = assemble_files(
        read_feed(spark, sf_dir, "large_csv_blocks"), read_as=".csv"
    )
    return _refine_orders(uploads, new_store(spark, "large-orders"))


def rerun_on_changed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun the pipeline as files are added and overwritten, and return the run history.

    The three runs share one store and process the uploads from before 2024, then all uploads,
    then only the latest upload per file name.
    """
    store = new_store(spark, "reruns")
    uploads = read_feed(spark, sf_dir, "uploads")
    latest_ids = uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
    latest = uploads.join(materialize(latest_ids, "last-ids"), "upload_id", "left_semi")
    for snapshot in (
        uploads.filter("batch_time < TIMESTAMP_NTZ '2024-01-01'"),
        uploads,
        latest,
    ):
        _refine_orders(snapshot, store)
    return store.read(RUN_HISTORY).selectExpr(
        "run_no",
        "files_added",
        "files_removed",
        "files_ingested",
        "bronze_rows",
        "total_records AS silver_rows",
        "rejected_rows",
        "valid_records",
        "coalesce(total_entities, 0) AS total_entities",
        "coalesce(total_revenue, 0D) AS total_revenue",
    )


def uploads_to_gold_guessed_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and summarize each upload independently, inferring its column types and roles."""
    store = new_store(spark, "each-upload")
    uploads = read_feed(spark, sf_dir, "uploads")
    refine_separately(uploads, store, layouts.PER_UPLOAD, summary_only=True)
    return store.read(gold.ENTITY_SUMMARY)


def mixed_batch_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union each batch of mixed-schema files, then clean and summarize it with inferred roles."""
    store = new_store(spark, "each-batch")
    uploads = read_feed(spark, sf_dir, "uploads")
    refine_separately(uploads, store, layouts.PER_BATCH, summary_only=True)
    return store.read(gold.ENTITY_SUMMARY)


def default_run_to_bi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each batch for dashboards using the default settings and return its KPIs."""
    store = new_store(spark, "default-run")
    refine_separately(read_feed(spark, sf_dir, "uploads"), store, run_time=RUN_TIME)
    return build_run_report(store)


def table_to_top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process a table that needs explicit column roles and return its top ten customers."""
    roles = Roles(
        keys=["o_orderkey"],
        order="o_orderkey",
        entity="o_custkey",
        amount="o_totalprice",
        date="o_orderdate",
    )
    store = new_store(spark, "order-table")
    refine_tables([("orders", read_feed(spark, sf_dir, "orders"))], store, roles)
    return bi.top_sales(store.read(gold.ENTITY_SUMMARY))


TABLE_TO_TOP_CUSTOMERS_SQL = f"""
WITH sales AS (
    SELECT coalesce(o_custkey::VARCHAR, 'UNKNOWN') AS entity_id,
        coalesce({sql.nan_to_null("o_totalprice")}, median({sql.nan_to_null("o_totalprice")}) OVER (), 0)
            AS value
    FROM orders)
SELECT {sql.rank("sum(value)", "entity_id")} AS rank, entity_id, sum(value) AS total_revenue,
    count(*) AS transaction_count, avg(value) AS average_transaction,
    avg((value >= 0)::INT) AS quality_score
FROM sales GROUP BY entity_id QUALIFY rank <= 10
"""


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build Silver and facts from the order lines, then reconcile counts and amounts per batch."""
    bronze = read_feed(spark, sf_dir, "bronze_orders")
    with new_store(spark, "reconciled").commit() as commit:
        cleaned = silver_job.write_silver(commit, bronze)
        facts = commit.replace(gold.FACTS, gold.build_facts(cleaned))
        return reconcile(
            commit, bronze, commit.read(silver_job.REJECTED), cleaned, facts, "amount"
        )


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.SILVER_ORDERS},
lines AS (
    SELECT _row_order, _ingestion_timestamp, {sql.HAS_ORDER_KEY} AS has_key,
        coalesce({sql.number("amount")}, 0) AS value
    FROM bronze_orders)
SELECT _ingestion_timestamp, count(*) AS bronze_rows,
    count(*) FILTER (NOT has_key) AS null_key_rows,
    count(*) FILTER (has_key AND valid IS NULL) AS duplicate_rows,
    count(*) FILTER (valid) AS valid_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    count(valid) AS fact_rows, sum(value) AS bronze_amount,
    coalesce(sum(value) FILTER (valid IS NULL), 0) AS rejected_amount,
    coalesce(sum(value) FILTER (valid IS NOT NULL), 0) AS gold_revenue
FROM lines LEFT JOIN (SELECT _row_order, is_valid_record AS valid FROM silver) USING (_row_order)
GROUP BY 1
"""


def _refine_orders(uploads: DataFrame, store: TableStore) -> DataFrame:
    refine_uploads(
        uploads, store, column_types=ORDER_FILE_TYPES, required_column="order_id"
    )
    return store.read(gold.ENTITY_SUMMARY).drop("layer", "timestamp")
