"""Reports for dashboard tools."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import gold
from cupel.plans.bundle import export_bundle
from cupel.queries import sql
from cupel.queries.common import new_store, build_receipt_facts, write_and_read_back
from cupel.queries.gold_tables import GOLD_FACT_TRANSACTIONS_SQL
from cupel.reports import bi, requests
from cupel.sources.feeds import read_feed


def bi_top_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return bi.run_report(bi.TOP_SALES, read_feed(spark, sf_dir, "silver_receipts"))


BI_TOP_SALES_SQL = f"""
WITH {sql.ENTITIES}
SELECT {sql.rank("total_revenue", "entity_id")} AS rank, * EXCLUDE (first_seen, last_seen)
FROM entities QUALIFY rank <= 10
"""


def bi_top_by_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by each metric, shuffling the entity summary only once."""
    summary = gold.summarize_facts(build_receipt_facts(spark, sf_dir))
    rankings = [
        bi.top_by_metric(summary, metric).selectExpr(f"'{metric}' AS metric", "*")
        for metric in bi.ENTITY_METRICS
    ]
    return reduce(DataFrame.union, rankings)


_RANKED_BY_EACH_METRIC = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, {sql.rank(metric, 'entity_id')} AS rank, * FROM entities"
    for metric in (
        "total_revenue",
        "transaction_count",
        "average_transaction",
        "quality_score",
    )
)

BI_TOP_BY_METRIC_SQL = f"""
WITH {sql.ENTITIES} SELECT * FROM ({_RANKED_BY_EACH_METRIC}) WHERE rank <= 10
"""


def bi_period_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and lifetime revenue by month, quarter and year of first sale."""
    return bi.cohort_summaries(gold.summarize_facts(build_receipt_facts(spark, sf_dir)))


BI_PERIOD_SUMMARY_SQL = f"""
WITH {sql.ENTITIES}
SELECT grain, period, sum(total_revenue) AS total_revenue, count(*) AS customer_count,
    avg(entities.total_revenue) AS avg_revenue_per_customer
FROM entities, {sql.periods("first_seen")} WHERE first_seen IS NOT NULL GROUP BY 1, 2
"""


def bi_source_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 source files by total sales."""
    return bi.run_report(
        bi.SOURCE_BREAKDOWN, read_feed(spark, sf_dir, "silver_receipts")
    )


BI_SOURCE_BREAKDOWN_SQL = f"""
WITH {sql.FACTS}
SELECT {sql.rank("sum(value)", "source_file")} AS rank, source_file AS product,
    sum(value) AS total_sales, count(*) AS transaction_count, avg(value) AS average_transaction,
    count(*) FILTER (is_valid_record) AS valid_records
FROM facts GROUP BY source_file QUALIFY rank <= 100
"""


def bi_sales_by_date_range(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = date(2024, 1, 1),
    end_date: date | None = date(2024, 3, 31),
) -> DataFrame:
    """Return the sales facts within a date range, defaulting to Q1 2024."""
    return bi.filter_sales_by_date(
        build_receipt_facts(spark, sf_dir), start_date, end_date
    )


BI_SALES_BY_DATE_RANGE_SQL = f"{GOLD_FACT_TRANSACTIONS_SQL} WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"


def bi_date_range_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute totals and distinct customer counts for each requested date range."""
    report_requests = read_feed(spark, sf_dir, "report_requests")
    return requests.date_range_totals(
        report_requests, build_receipt_facts(spark, sf_dir)
    )


BI_DATE_RANGE_TOTALS_SQL = f"""
WITH {sql.FACTS}
SELECT request_id, count(entity_id) AS transaction_count,
    count(*) FILTER (is_valid_record) AS valid_records,
    count(DISTINCT entity_id) AS active_entities, coalesce(sum(value), 0) AS total_revenue
FROM report_requests LEFT JOIN facts
    ON (start_date IS NULL OR day >= start_date) AND (end_date IS NULL OR day <= end_date)
WHERE query_type = 'date_range' GROUP BY 1
"""


def bi_named_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all named report requests and write the rejected requests to a table."""
    report_requests = read_feed(spark, sf_dir, "report_requests")
    write_and_read_back(
        requests.find_rejected_requests(report_requests), "refused_requests"
    )
    return requests.process_report_requests(
        report_requests, build_receipt_facts(spark, sf_dir)
    )


BI_NAMED_REPORTS_SQL = f"""
WITH {sql.ENTITIES},
answers AS (
    SELECT request_id, rank, query_type, entity_id AS label, total_revenue AS revenue,
        transaction_count AS item_count
    FROM report_requests asked JOIN ({_RANKED_BY_EACH_METRIC}) ranked ON ranked.metric = CASE
        WHEN query_type = 'top_sales' OR asked.metric IS NULL THEN 'total_revenue'
        WHEN asked.metric IN ('Total_Revenue', 'Transaction_Count', 'Average_Transaction',
            'Quality_Score') THEN lower(asked.metric) END
    WHERE query_type IN ('top_sales', 'top_customers') AND rank <= coalesce(top_n, 10)
    UNION ALL
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY cohorts.period))::INT,
        query_type, cohorts.period, total_revenue, customer_count
    FROM report_requests asked JOIN ({BI_PERIOD_SUMMARY_SQL}) cohorts
        ON grain = CASE coalesce(asked.period, 'month')
            WHEN 'month' THEN 'month' WHEN 'quarter' THEN 'quarter' ELSE 'year' END
    WHERE query_type = 'sales_by_period'
    UNION ALL
    SELECT request_id, rank, query_type, product, total_sales, transaction_count
    FROM report_requests, ({BI_SOURCE_BREAKDOWN_SQL}) WHERE query_type = 'product_breakdown')
SELECT *, revenue / item_count AS average_value FROM answers
"""


def bi_bundle_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export four Gold tables and four reports, and return the bundle's summary metrics."""
    summary = export_bundle(
        read_feed(spark, sf_dir, "silver_receipts"), new_store(spark, "bundle")
    )
    return summary.drop("export_date", "export_location", "exports")


BI_BUNDLE_EXPORT_SQL = f"""
WITH {sql.ENTITIES}
SELECT count(*) AS gold_rows, (SELECT count(*) FROM facts) AS fact_sales_rows,
    count(*) AS customers, (SELECT count(DISTINCT day) FROM facts) AS daily_metrics,
    least(count(*), 20) AS top_sales_count, least(count(*), 15) AS top_customers_count,
    coalesce(sum(total_revenue), 0) AS total_revenue, avg(average_transaction) AS avg_transaction,
    8 AS files_exported
FROM entities
"""
