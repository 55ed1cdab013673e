"""Gold tables built from the receipts, and the semantic model's measures over them."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import gold
from cupel.plans.gold_job import write_gold
from cupel.queries import sql
from cupel.queries.common import (
    RUN_TIME,
    new_store,
    build_receipt_facts,
    write_and_read_back,
)
from cupel.reports import entities
from cupel.reports.semantic import SemanticModel
from cupel.sources.feeds import read_feed


def gold_entity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Gold job on the receipts and return revenue and quality per customer."""
    with new_store(spark, "gold").commit() as commit:
        return write_gold(
            commit, read_feed(spark, sf_dir, "silver_receipts"), run_time=RUN_TIME
        )


GOLD_ENTITY_SUMMARY_SQL = f"""
WITH {sql.ENTITIES} SELECT *, 'gold' AS layer, TIMESTAMP '2026-01-01' AS timestamp FROM entities
"""


def gold_fact_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact table: one transaction per receipt, each with a stable ID."""
    return write_and_read_back(build_receipt_facts(spark, sf_dir), gold.FACTS)


GOLD_FACT_TRANSACTIONS_SQL = f"""
WITH {sql.FACTS}
SELECT _row_order, 'TXN_' || _ingestion_timestamp || '_' || _row_order AS transaction_id, entity_id,
    day AS transaction_date, value AS transaction_amount, is_valid_record,
    error_reason AS quality_flag, _ingestion_timestamp AS ingestion_timestamp, source_file
FROM facts
"""


def gold_dim_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the customer dimension: stable surrogate key, acquisition date and ingestion range."""
    totals = gold.aggregate_by_entity(build_receipt_facts(spark, sf_dir))
    return write_and_read_back(gold.build_entity_dimension(totals), gold.DIMENSION)


GOLD_DIM_ENTITIES_SQL = f"""
WITH {sql.FACTS}
SELECT entity_id, 'ENT_' || sha256(entity_id)[:32] AS entity_key, entity_id AS entity_name,
    {sql.parse_date_prefix("arg_min(_ingestion_timestamp, _row_order)")} AS entity_acquisition_date,
    count(*) AS total_records, min(_ingestion_timestamp) AS first_seen,
    max(_ingestion_timestamp) AS last_seen
FROM facts GROUP BY entity_id
"""


def gold_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily active customers, revenue and transactions, with a moving average of revenue."""
    return write_and_read_back(
        gold.compute_daily_metrics(build_receipt_facts(spark, sf_dir)),
        gold.DAILY_METRICS,
    )


GOLD_DAILY_METRICS_SQL = f"""
WITH {sql.FACTS}
SELECT day AS metric_date, count(DISTINCT entity_id) AS daily_active_entities,
    sum(value) AS daily_revenue, count(*) AS transaction_count,
    count(*) FILTER (is_valid_record) AS valid_records, avg(value) AS average_transaction_value,
    avg(sum(value)) OVER (ORDER BY day ROWS 6 PRECEDING) AS daily_revenue_7day_avg
FROM facts WHERE day IS NOT NULL GROUP BY day
"""


def gold_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each customer's lifetime value, tenure and estimated acquisition cost."""
    totals = gold.aggregate_by_entity(build_receipt_facts(spark, sf_dir))
    return write_and_read_back(gold.compute_lifetime_value(totals), gold.LIFETIME_VALUE)


GOLD_LIFETIME_VALUE_SQL = f"""
WITH {sql.ENTITIES}
SELECT entity_id, transaction_count AS total_transactions, total_revenue AS entity_lifetime_value,
    average_transaction AS average_transaction_value, first_seen AS first_transaction_date,
    last_seen AS last_transaction_date,
    coalesce(last_seen - first_seen, 0)::INT AS entity_tenure_days,
    total_revenue * 0.1 AS entity_acquisition_cost
FROM entities
"""


def gold_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute KPIs: total customers, revenue and transactions, plus averages across customers."""
    return gold.compute_kpis(gold.summarize_facts(build_receipt_facts(spark, sf_dir)))


GOLD_KPIS_SQL = f"""
WITH {sql.ENTITIES}
SELECT count(*) AS total_entities, sum(total_revenue) AS total_revenue,
    avg(average_transaction) AS average_transaction,
    sum(transaction_count)::BIGINT AS total_transactions,
    avg(quality_score) AS average_quality_score
FROM entities HAVING count(*) > 0
"""


def gold_valid_only_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's revenue, split by valid and invalid receipts."""
    return entities.revenue_by_validity(build_receipt_facts(spark, sf_dir))


GOLD_VALID_ONLY_SUMMARY_SQL = f"""
WITH {sql.FACTS}
SELECT entity_id, count(*) FILTER (is_valid_record) AS valid_count,
    sum(if(is_valid_record, value, 0)) AS valid_revenue,
    valid_revenue / nullif(valid_count, 0) AS average_valid_transaction,
    max(day) FILTER (is_valid_record) AS last_valid_date, count(*) - valid_count AS invalid_count,
    sum(if(is_valid_record, 0, value)) AS invalid_revenue
FROM facts GROUP BY 1
"""


def semantic_fact_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the Gold SQL views and return a cube of fact measures over entity and date."""
    model = SemanticModel.from_facts(build_receipt_facts(spark, sf_dir))
    model.register_views()
    return model.cube(gold.FACTS, {"entity_id": "entity", "transaction_date": "date"})


SEMANTIC_FACT_MEASURES_SQL = f"""
WITH {sql.FACTS}
SELECT grouped_by, if(grouped_by LIKE 'entity%', entity_id, NULL) AS entity_id,
    if(grouped_by LIKE '%date', day, NULL) AS transaction_date,
    sum(value) AS transaction_amount_sum, count(*) AS transaction_count,
    avg(value) AS average_transaction_amount
FROM facts, unnest(['none', 'entity', 'date', 'entity_date']) AS choices (grouped_by)
GROUP BY 1, 2, 3
"""


def semantic_entity_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and lifetime transaction totals by acquisition date."""
    model = SemanticModel.from_facts(build_receipt_facts(spark, sf_dir))
    return model.facts_by_entity(["entity_acquisition_date"])


SEMANTIC_ENTITY_MEASURES_SQL = f"""
WITH {sql.FACTS},
acquired AS (
    SELECT *, first(_ingestion_timestamp) OVER (PARTITION BY entity_id ORDER BY _row_order) AS batch
    FROM facts)
SELECT {sql.parse_date_prefix("batch")} AS entity_acquisition_date,
    count(DISTINCT entity_id) AS entity_count, count(*) AS transaction_count,
    sum(value) AS transaction_amount_sum
FROM acquired GROUP BY 1
"""


def semantic_daily_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum daily revenue and daily active customers by month, quarter and year."""
    return SemanticModel.from_facts(build_receipt_facts(spark, sf_dir)).days_by_period()


SEMANTIC_DAILY_MEASURES_SQL = f"""
WITH {sql.FACTS}
SELECT grain, period, sum(value) AS daily_revenue,
    count(DISTINCT (day, entity_id)) AS daily_active_entities, count(DISTINCT day) AS observed_days
FROM facts, {sql.periods("day")} WHERE day IS NOT NULL GROUP BY 1, 2
"""
