"""Data quality checks before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import (
    ERROR_REASON,
    INGESTED_AT,
    ROW_ORDER,
    SOURCE_FILE,
    SOURCE_SYSTEM,
)
from cupel.queries import sql
from cupel.queries.common import build_receipt_facts, write_and_read_back
from cupel.reports import identity, profiling, quality, repeats
from cupel.sources.feeds import read_feed


def source_file_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five order lines of each source file."""
    preview_columns = [ROW_ORDER, "order_id", "name", "amount", "order_date"]
    previews = profiling.preview_files(read_feed(spark, sf_dir, "bronze_orders"))
    return previews.select(SOURCE_FILE, INGESTED_AT, "preview_no", *preview_columns)


SOURCE_FILE_PREVIEW_SQL = """
SELECT source_file, _ingestion_timestamp,
    (row_number() OVER (PARTITION BY source_file, _ingestion_timestamp ORDER BY _row_order))::INT
        AS preview_no,
    _row_order, order_id, name, amount, order_date
FROM bronze_orders QUALIFY preview_no <= 5
"""


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, blank and distinct values in each order column, per source system."""
    return profiling.profile_columns(read_feed(spark, sf_dir, "bronze_orders"))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    [
        f"""SELECT _source_system, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS missing_count,
            count(*) FILTER ({sql.strip_whitespace(name)} = '') AS blank_count,
            count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length
        FROM bronze_orders GROUP BY 1"""
        for name in (
            "name",
            "category",
            "amount",
            "order_date",
            "phone",
            "email",
            "note",
        )
    ]
    + [
        f"""SELECT _source_system, '{name}', count(*), count(*) - count({sql.nan_to_null(name)}), 0,
            count(DISTINCT {name}) FILTER (NOT isnan({name}::DOUBLE)), NULL
        FROM bronze_orders GROUP BY 1"""
        for name in (
            "order_id",
            "customer_id",
            "store_id",
            "product_id",
            "price",
            "quantity",
        )
    ]
)


def bronze_batch_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag batches with an unusually low or high order line count for their source system."""
    return profiling.batch_volumes(read_feed(spark, sf_dir, "bronze_orders"))


BRONZE_BATCH_VOLUMES_SQL = """
SELECT _source_system, _ingestion_timestamp, count(*) AS row_count,
    median(count(*)::DOUBLE) OVER (
        PARTITION BY _source_system ORDER BY _ingestion_timestamp
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_row_count,
    CASE WHEN row_count < usual_row_count / 2 THEN 'drop'
        WHEN row_count <= usual_row_count * 2 THEN 'usual'
        WHEN row_count > usual_row_count * 2 THEN 'surge' END AS finding
FROM bronze_orders GROUP BY 1, 2
"""


def silver_lost_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order lines dropped by Silver deduplication that differ from the retained line."""
    return repeats.find_conflicting_duplicates(
        read_feed(spark, sf_dir, "bronze_orders")
    )


def _differing_columns_sql(columns: str) -> str:
    checks = [
        f"if(later.{c} IS DISTINCT FROM kept.{c}, '{c}', NULL)" for c in columns.split()
    ]
    return f"[name FOR name IN [{', '.join(checks)}] IF name IS NOT NULL]"


SILVER_LOST_CORRECTIONS_SQL = f"""
WITH kept AS (
    SELECT DISTINCT ON ({sql.ORDER_KEY}, _ingestion_timestamp) * FROM bronze_orders
    ORDER BY _row_order)
SELECT later._row_order, kept._row_order AS kept_row_order, _ingestion_timestamp, later.source_file,
    {_differing_columns_sql("name category amount price quantity order_date phone email note")}
        AS differing_columns
FROM bronze_orders later JOIN kept USING ({sql.ORDER_KEY}, _ingestion_timestamp)
WHERE differing_columns <> []
"""


def gold_double_counting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize re-sent receipts per batch and the revenue that Gold double-counts for them."""
    receipts = read_feed(spark, sf_dir, "silver_receipts")
    return repeats.summarize_double_counting(receipts, "receipt_id", "amount")


GOLD_DOUBLE_COUNTING_SQL = f"""
WITH {sql.FACTS}, kept AS (SELECT DISTINCT ON (receipt_id) * FROM facts ORDER BY _row_order)
SELECT later._source_system, later._ingestion_timestamp, count(*) AS resent_rows,
    count(*) FILTER (
        {_differing_columns_sql("customer_name store_id product_id amount quantity sale_date")} <> []
    ) AS changed_rows,
    sum(later.value) AS resent_revenue
FROM facts later JOIN kept USING (receipt_id) WHERE later._row_order > kept._row_order GROUP BY 1, 2
"""


def silver_date_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag unparseable order dates before Silver coerces them to null."""
    dates = read_feed(spark, sf_dir, "bronze_orders").select(ROW_ORDER, "order_date")
    return profiling.check_dates(dates, "order_date")


SILVER_DATE_RULE_SQL = f"""
SELECT _row_order, order_date, {sql.moment("order_date")} AS parsed_date,
    coalesce(order_date, '') = '' OR parsed_date IS NOT NULL AS is_valid_date
FROM bronze_orders
"""


def silver_coercion_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw amounts and dates that Silver cannot parse, so they can be fixed upstream."""
    return profiling.find_coercion_failures(read_feed(spark, sf_dir, "bronze_orders"))


SILVER_COERCION_LOSSES_SQL = " UNION ALL ".join(
    f"""SELECT _source_system, '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count,
        min(_row_order) AS first_row_order
    FROM bronze_orders WHERE {sql.strip_whitespace(name)} <> '' AND ({parse(name)}) IS NULL GROUP BY ALL"""
    for name, parse in (("amount", sql.number), ("order_date", sql.moment))
)


def orphan_reference_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer, store and product IDs on order lines with no match in the reference tables."""
    feeds = {
        "customer_id": "bronze_customers",
        "store_id": "stores",
        "product_id": "products",
    }
    reference_tables = {
        key: read_feed(spark, sf_dir, feed) for key, feed in feeds.items()
    }
    return profiling.find_orphan_keys(
        read_feed(spark, sf_dir, "bronze_orders"), reference_tables
    )


ORPHAN_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS missing_id, count(*) AS row_count,
        min(_row_order) AS first_row_order
    FROM bronze_orders ANTI JOIN {feed} USING ({name}) WHERE {name} IS NOT NULL GROUP BY ALL"""
    for name, feed in (
        ("customer_id", "bronze_customers"),
        ("store_id", "stores"),
        ("product_id", "products"),
    )
)


def quality_by_source_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source file's share of valid receipts and the number flagged by each rule."""
    return quality.file_scorecard(read_feed(spark, sf_dir, "silver_receipts"))


QUALITY_BY_SOURCE_FILE_SQL = """
SELECT _source_system, source_file, count(*) AS total_records,
    count(*) FILTER (is_valid_record) AS valid_records, avg(is_valid_record::INT) AS valid_share,
    count(*) FILTER (regexp_matches(error_reason, '(^|; )Imputed ')) AS imputed_records,
    count(*) FILTER (regexp_matches(error_reason, '(^|; )Negative ')) AS negative_records,
    count(*) FILTER ('Invalid phone format' IN split(error_reason, '; ')) AS bad_phone_records,
    count(*) FILTER ('Invalid email format' IN split(error_reason, '; ')) AS bad_email_records
FROM silver_receipts GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report ingestion lag and late-arriving receipts by source system and sale month."""
    return quality.late_arrivals(build_receipt_facts(spark, sf_dir, SOURCE_SYSTEM))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql.FACTS},
lags AS (SELECT *, {sql.parse_date_prefix("_ingestion_timestamp")} - day AS lag FROM facts)
SELECT _source_system, strftime(day, '%Y-%m') AS sale_month, count(*) AS row_count,
    count(*) FILTER (lag > 7) AS late_rows,
    coalesce(sum(value) FILTER (lag > 7), 0) AS late_revenue,
    median(lag::DOUBLE) AS median_lag_days, max(lag)::INT AS max_lag_days
FROM lags WHERE lag IS NOT NULL GROUP BY 1, 2
"""


def invalid_review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a sample of 20 invalid receipts per source system and reason for manual review."""
    sample = quality.sample_invalid_rows(read_feed(spark, sf_dir, "silver_receipts"))
    return write_and_read_back(sample, "review_sample").select(
        ROW_ORDER, "receipt_id", SOURCE_SYSTEM, ERROR_REASON, SOURCE_FILE, "group_size"
    )


def entity_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer names one edit apart, since such typos split a customer's revenue."""
    return identity.find_name_variants(
        read_feed(spark, sf_dir, "silver_receipts"), "customer_name"
    )


ENTITY_NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT {sql.normalize_text("customer_name")} AS name, count(*) AS n FROM silver_receipts
    GROUP BY 1 HAVING name <> ''),
cuts AS (
    SELECT name, n, name[:i - 1] AS head, name[i + skipped:] AS tail, skipped
    FROM names, generate_series(1, length(name) + 1) AS places (i), range(2) AS kinds (skipped))
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
FROM cuts a JOIN cuts b USING (head, tail) WHERE a.name < b.name
"""


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customer IDs that share a phone or email, directly or transitively."""
    return identity.find_identity_clusters(read_feed(spark, sf_dir, "bronze_customers"))


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, right(replace({sql.strip_whitespace("phone")}, '-', ''), 10) AS contact
    FROM bronze_customers WHERE {sql.is_phone("phone")} AND contact <> '0000000000'
    UNION
    SELECT customer_id, {sql.normalize_text("email")}
    FROM bronze_customers WHERE {sql.is_email("email")}),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM bronze_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT b, origin FROM reach JOIN links ON a = customer_id WHERE b > origin)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY 1
"""
