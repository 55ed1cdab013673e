"""Incrementally maintained tables. Each query backfills a new store in increments."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import INGESTED_AT, ROW_ORDER
from cupel.incremental import (
    backfill,
    bronze_load,
    current_records,
    daily,
    gold_refresh,
    history,
    replay,
    withdrawal,
)
from cupel.layers import gold
from cupel.operators.as_of import join_as_of
from cupel.plans.silver_job import write_silver
from cupel.queries import sql
from cupel.queries.common import new_store, build_receipt_facts
from cupel.reports.quality import find_low_quality_files
from cupel.sources.feeds import read_feed
from cupel.storage.parallel import run_concurrently


def bronze_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a growing set of uploads over several incremental runs and return the load ledger."""
    store = new_store(spark, "bronze-load")
    increments = backfill.split_by_range(
        read_feed(spark, sf_dir, "uploads"), "upload_id"
    )
    for cumulative_uploads in accumulate(increments, DataFrame.union):
        bronze_load.load_new_uploads(store, cumulative_uploads)
    return store.read(bronze_load.LEDGER).drop("digest")


def silver_upsert_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert batches of order lines into a table holding the latest version of each line."""
    store = new_store(spark, "current-orders")
    for increment in backfill.split_by_batch(read_feed(spark, sf_dir, "bronze_orders")):
        current_records.merge_batches(store, increment)
    return store.read(current_records.CURRENT_TABLE).select(
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        ROW_ORDER,
        "name",
        "amount",
        "order_date",
        INGESTED_AT,
        "first_ingested",
        "batch_count",
    )


SILVER_UPSERT_ORDERS_SQL = f"""
WITH {sql.UNFILLED_SILVER_ORDERS}
SELECT {sql.ORDER_KEY}, _row_order, name, amount, order_date, _ingestion_timestamp,
    min(_ingestion_timestamp) OVER line AS first_ingested, count(*) OVER line AS batch_count
FROM silver WINDOW line AS (PARTITION BY {sql.ORDER_KEY})
QUALIFY _ingestion_timestamp = max(_ingestion_timestamp) OVER line
"""


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batches of customer records into an SCD Type 2 dimension."""
    store = new_store(spark, "customer-history")
    for increment in backfill.split_by_batch(
        read_feed(spark, sf_dir, "bronze_customers")
    ):
        history.merge_batches(
            store, increment, "customer_id", ["name", "phone", "email", "city"]
        )
    return store.read(history.HISTORY_TABLE)


CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
    SELECT DISTINCT ON (customer_id, _ingestion_timestamp) customer_id,
        {sql.normalize_text("name")} AS name, phone, email, city, _ingestion_timestamp AS valid_from
    FROM bronze_customers WHERE customer_id IS NOT NULL ORDER BY _row_order),
changes AS (
    SELECT * FROM states
    QUALIFY [name, phone, email, city] IS DISTINCT FROM
        lag([name, phone, email, city]) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, (row_number() OVER timeline)::INT AS version_no, name, phone, email, city,
    valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
"""


def orders_with_customer_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order line to its customer record as of the line's ingestion time."""
    customers = read_feed(spark, sf_dir, "bronze_customers")
    versions = customers.select("customer_id", ROW_ORDER, INGESTED_AT, "city", "email")
    order_lines = read_feed(spark, sf_dir, "bronze_orders")
    return join_as_of(order_lines, versions, "customer_id").selectExpr(
        ROW_ORDER,
        "order_id",
        "customer_id",
        f"version.{ROW_ORDER} AS customer_row_order",
        f"version.{INGESTED_AT} AS customer_as_of",
        "version.city",
        "version.email",
    )


ORDERS_WITH_CUSTOMER_AS_OF_SQL = """
WITH versions AS (
    SELECT DISTINCT ON (customer_id, _ingestion_timestamp) * FROM bronze_customers
    ORDER BY _row_order)
SELECT line._row_order, order_id, line.customer_id, known._row_order AS customer_row_order,
    known._ingestion_timestamp AS customer_as_of, city, known.email
FROM bronze_orders line LEFT JOIN versions known
    ON known.customer_id = line.customer_id
    AND known._ingestion_timestamp <= line._ingestion_timestamp
QUALIFY row_number() OVER (PARTITION BY line._row_order ORDER BY customer_as_of DESC) = 1
"""


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert receipts into the fact table and incrementally refresh the entity summary."""
    store = new_store(spark, "gold-refresh")
    for increment in backfill.split_by_batch(
        read_feed(spark, sf_dir, "silver_receipts")
    ):
        gold_refresh.apply_increment(store, increment, "receipt_id")
    return store.read(gold.ENTITY_SUMMARY)


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.FACTS}
SELECT entity_id, {sql.ENTITY_MEASURES}
FROM (SELECT DISTINCT ON (receipt_id) * FROM facts ORDER BY _row_order DESC) GROUP BY 1
"""


def daily_metrics_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each date's restated metrics after every batch containing receipts for that date."""
    store = new_store(spark, "restatement")
    for increment in backfill.split_by_batch(
        read_feed(spark, sf_dir, "silver_receipts")
    ):
        daily.restate(store, increment)
    return store.read(daily.REVISIONS_TABLE).select(
        "metric_date",
        INGESTED_AT,
        "revision",
        "added_transactions",
        "added_revenue",
        "transaction_count",
        "daily_revenue",
        "daily_active_entities",
    )


DAILY_METRICS_RESTATEMENT_SQL = f"""
WITH {sql.FACTS},
revisions AS (SELECT DISTINCT day, _ingestion_timestamp AS batch FROM facts)
SELECT day AS metric_date, batch AS _ingestion_timestamp,
    count(DISTINCT facts._ingestion_timestamp)::INT AS revision,
    count(*) FILTER (facts._ingestion_timestamp = batch) AS added_transactions,
    sum(value) FILTER (facts._ingestion_timestamp = batch) AS added_revenue,
    count(*) AS transaction_count, sum(value) AS daily_revenue,
    count(DISTINCT entity_id) AS daily_active_entities
FROM revisions JOIN facts USING (day) WHERE facts._ingestion_timestamp <= batch GROUP BY 1, 2
"""


def gold_withdraw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all facts, withdraw files with under 80% valid rows, and report the daily impact."""
    facts = build_receipt_facts(spark, sf_dir)
    store = new_store(spark, "withdrawal")
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.replace(gold.FACTS, facts),
            lambda: commit.replace(
                gold.DAILY_METRICS, gold.compute_daily_metrics(facts)
            ),
        )
    withdrawal.withdraw_files(
        store, find_low_quality_files(facts, least_valid_percent=80)
    )
    return withdrawal.build_withdrawal_report(store)


GOLD_WITHDRAW_FILES_SQL = f"""
WITH {sql.FACTS},
triaged AS (
    SELECT *, 5 * sum(is_valid_record::INT) OVER file >= 4 * count(*) OVER file AS stays
    FROM facts WINDOW file AS (PARTITION BY source_file))
SELECT day AS metric_date, count(*) FILTER (NOT stays) AS withdrawn_transactions,
    count(*) FILTER (stays) AS transaction_count, sum(if(stays, value, 0)) AS daily_revenue,
    count(DISTINCT entity_id) FILTER (stays) AS daily_active_entities
FROM triaged WHERE day IS NOT NULL GROUP BY 1
"""


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess quarantined order lines, resolving missing customer IDs by email address."""
    store = new_store(spark, "replay")
    orders = read_feed(spark, sf_dir, "bronze_orders")
    with store.commit() as commit:
        commit.replace(gold.FACTS, gold.build_facts(write_silver(commit, orders)))
    customers = read_feed(spark, sf_dir, "bronze_customers")
    repair = partial(replay.fill_from_email, people=customers, key="customer_id")
    replay.replay_quarantine(store, orders, repair)
    return replay.build_replay_report(store).select(
        ROW_ORDER,
        "customer_id",
        "outcome",
        "kept_row_order",
        "name",
        "amount",
        "price",
        "quantity",
        "is_valid_record",
        "error_reason",
    )


QUARANTINE_REPLAY_SQL = f"""
WITH published AS (SELECT * FROM bronze_orders WHERE {sql.HAS_ORDER_KEY}),
owners AS (
    SELECT {sql.normalize_text("email")} AS address, min(customer_id) AS owner FROM bronze_customers
    WHERE {sql.is_email("email")} GROUP BY 1 HAVING count(DISTINCT customer_id) = 1),
repaired AS (
    SELECT line.* REPLACE (coalesce(customer_id, owner) AS customer_id) FROM bronze_orders line
    LEFT JOIN owners ON address = if({sql.is_email("email")}, {sql.normalize_text("email")}, NULL)
    WHERE NOT ({sql.HAS_ORDER_KEY})),
keyed AS (SELECT * FROM repaired WHERE {sql.HAS_ORDER_KEY}),
fills AS ({sql.ORDER_MEDIANS} FROM published), {sql.CHECKED_ORDERS},
holders AS (
    SELECT {sql.ORDER_KEY}, _ingestion_timestamp, min(_row_order) AS holder
    FROM published GROUP BY ALL),
placed AS (
    SELECT _row_order, coalesce(holder, kept_row_order) AS holder
    FROM checked LEFT JOIN holders USING ({sql.ORDER_KEY}, _ingestion_timestamp))
SELECT repaired._row_order, repaired.customer_id,
    CASE WHEN holder IS NULL THEN 'unresolved'
        WHEN holder = repaired._row_order THEN 'readmitted' ELSE 'duplicate' END AS outcome,
    nullif(holder, repaired._row_order) AS kept_row_order, checked.name, checked.amount,
    checked.price, checked.quantity, is_valid_record, error_reason
FROM repaired LEFT JOIN placed USING (_row_order)
LEFT JOIN checked ON checked._row_order = repaired._row_order AND checked._row_order = holder
"""
