"""Sales analytics by location, product and period, plus customer acquisition and retention."""

from pyspark.sql import DataFrame, SparkSession

from cupel.queries import sql
from cupel.queries.common import build_receipt_facts, write_and_read_back
from cupel.reports import entities, sales
from cupel.sources.feeds import read_feed

_FIRST_LISTINGS = f"""listed AS (
    SELECT DISTINCT ON (product_id) product_id, {sql.normalize_text("category")} AS category,
        {sql.normalize_text("product_name")} AS product_name
    FROM products ORDER BY _row_order)"""

_MONTHLY_FACTS = f"""{sql.FACTS},
monthly AS (
    SELECT entity_id, value, date_trunc('month', day) AS month,
        min(date_trunc('month', day)) OVER (PARTITION BY entity_id) AS first_month
    FROM facts WHERE day IS NOT NULL)"""


def sales_by_district_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by store district, product category and quarter."""
    return sales.by_district_and_category(
        build_receipt_facts(spark, sf_dir, "store_id", "product_id"),
        read_feed(spark, sf_dir, "stores"),
        read_feed(spark, sf_dir, "products"),
    )


SALES_BY_DISTRICT_CATEGORY_SQL = f"""
WITH {sql.FACTS}, {_FIRST_LISTINGS},
places AS (SELECT DISTINCT ON (store_id) store_id, district FROM stores ORDER BY _row_order)
SELECT coalesce(district, 'UNKNOWN') AS district, coalesce(category, 'UNKNOWN') AS category,
    year(day) || 'Q' || quarter(day) AS period, sum(value) AS total_revenue,
    count(*) AS transaction_count, count(DISTINCT product_id) AS product_count
FROM facts LEFT JOIN places USING (store_id) LEFT JOIN listed USING (product_id) GROUP BY 1, 2, 3
"""


def top_products_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue, with product names."""
    facts = build_receipt_facts(spark, sf_dir, "store_id", "product_id")
    return sales.top_products(facts, read_feed(spark, sf_dir, "products"))


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {sql.FACTS}, {_FIRST_LISTINGS}
SELECT store_id, {sql.rank("sum(value)", "product_id", within="store_id")} AS rank, product_id,
    product_name, sum(value) AS total_revenue, count(*) AS transaction_count
FROM facts LEFT JOIN listed USING (product_id)
GROUP BY store_id, product_id, product_name QUALIFY rank <= 10
"""


def store_calendar_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per store and its seven-day moving average."""
    return sales.store_calendar(build_receipt_facts(spark, sf_dir, "store_id"))


STORE_CALENDAR_MOVING_AVERAGE_SQL = f"""
WITH {sql.FACTS},
calendar AS (
    SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM facts GROUP BY 1)
SELECT store_id, day AS metric_date, coalesce(sum(value), 0) AS daily_revenue,
    count(value) AS transaction_count,
    avg(coalesce(sum(value), 0)) OVER (PARTITION BY store_id ORDER BY day ROWS 6 PRECEDING)
        AS revenue_7day_avg
FROM calendar LEFT JOIN facts USING (store_id, day) GROUP BY store_id, day
"""


def sales_by_calendar_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly revenue, active and new customers, growth and year-to-date revenue."""
    return sales.by_month(build_receipt_facts(spark, sf_dir))


SALES_BY_CALENDAR_MONTH_SQL = f"""
WITH {_MONTHLY_FACTS},
months AS (
    SELECT month, sum(value) AS total_revenue, count(*) AS transaction_count,
        count(DISTINCT entity_id) AS active_entities,
        count(DISTINCT entity_id) FILTER (month = first_month) AS new_entities
    FROM monthly GROUP BY 1)
SELECT strftime(this.month, '%Y-%m') AS period, this.* EXCLUDE (month),
    CASE WHEN round(earlier.total_revenue, 2) <> 0
        THEN this.total_revenue / earlier.total_revenue END AS growth_ratio,
    sum(this.total_revenue) OVER (PARTITION BY year(this.month) ORDER BY this.month)
        AS revenue_year_to_date
FROM months this LEFT JOIN months earlier ON earlier.month = this.month - INTERVAL 1 MONTH
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute customer retention and revenue over time for each monthly acquisition cohort."""
    return entities.retention(build_receipt_facts(spark, sf_dir))


COHORT_RETENTION_SQL = f"""
WITH {_MONTHLY_FACTS},
sizes AS (SELECT first_month, count(DISTINCT entity_id) AS cohort_size FROM monthly GROUP BY 1)
SELECT strftime(first_month, '%Y-%m') AS cohort,
    datediff('month', first_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT entity_id) AS active_entities, active_entities / cohort_size AS retention,
    sum(value) AS revenue
FROM monthly JOIN sizes USING (first_month) GROUP BY 1, 2, 3
"""


def entity_revenue_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by revenue, with the cumulative share of total revenue."""
    return entities.revenue_ranking(build_receipt_facts(spark, sf_dir))


ENTITY_REVENUE_RANKING_SQL = f"""
WITH {sql.ENTITIES},
whole AS (SELECT entity_id, round_even(round(total_revenue * 100, 4), 0) AS cents FROM entities)
SELECT entity_id, row_number() OVER best_first AS rank, cents / 100 AS total_revenue,
    sum(cents) OVER best_first / 100 AS cumulative_revenue,
    sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM whole WINDOW best_first AS (ORDER BY cents DESC, entity_id)
"""


def approx_active_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily distinct-count sketches and use them to estimate active customers per period."""
    sketches = entities.build_daily_sketches(build_receipt_facts(spark, sf_dir))
    return entities.estimate_active_entities(
        write_and_read_back(sketches, "daily_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per store and month, to expose skew."""
    return sales.amount_quantiles(read_feed(spark, sf_dir, "silver_receipts"))
