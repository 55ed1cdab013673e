"""Silver cleaning queries for each feed, and alternative imputation strategies."""

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import ROW_ORDER
from cupel.layers import silver
from cupel.operators.impute import impute_and_flag, impute_group_median
from cupel.plans import silver_job
from cupel.queries import sql
from cupel.queries.common import new_store, write_and_read_back
from cupel.roles import INFERRED_ROLES
from cupel.sources.feeds import read_feed


def silver_clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Silver job on the order lines and return the retained rows."""
    return _run_silver(spark, sf_dir, "bronze_orders")


SILVER_CLEAN_ORDERS_SQL = f"WITH {sql.SILVER_ORDERS} SELECT * FROM silver"


def silver_rejected_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the order lines that Silver drops, each with its rejection reason."""
    classified = silver.classify_rows(read_feed(spark, sf_dir, "bronze_orders"))
    return write_and_read_back(
        silver.select_rejected(classified), silver_job.REJECTED
    ).select(
        ROW_ORDER,
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        "name",
        "amount",
        "order_date",
        "_ingestion_timestamp",
        "source_file",
        "error_reason",
        "kept_row_order",
    )


SILVER_REJECTED_ORDERS_SQL = f"""
WITH {sql.SILVER_ORDERS}
SELECT _row_order, {sql.ORDER_KEY}, name, amount, order_date, _ingestion_timestamp, source_file,
    CASE WHEN order_id IS NULL THEN 'NULL in primary key ''order_id'''
        WHEN customer_id IS NULL THEN 'NULL in primary key ''customer_id'''
        WHEN store_id IS NULL THEN 'NULL in primary key ''store_id'''
        WHEN product_id IS NULL THEN 'NULL in primary key ''product_id'''
        ELSE concat_ws('; ', nullif(earned, ''), 'Duplicate record') END AS error_reason,
    kept_row_order
FROM bronze_orders
LEFT JOIN (SELECT _row_order, kept_row_order, error_reason AS earned FROM checked)
    USING (_row_order)
WHERE kept_row_order IS DISTINCT FROM _row_order
"""


def silver_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid and invalid order lines after cleaning and list the distinct quality issues."""
    return silver.summarize_quality(
        silver.clean(read_feed(spark, sf_dir, "bronze_orders"))
    )


SILVER_QUALITY_SUMMARY_SQL = f"""
WITH {sql.SILVER_ORDERS},
issues AS (
    SELECT error_reason, min(_row_order) AS seen FROM silver WHERE NOT is_valid_record GROUP BY 1)
SELECT count(*) AS total_records, count(*) FILTER (is_valid_record) AS valid_records,
    total_records - valid_records AS invalid_records,
    coalesce(round_even(10000 * valid_records / nullif(total_records, 0), 0) / 100, 0)
        AS valid_percentage,
    (SELECT coalesce(list(error_reason ORDER BY seen), []) FROM issues) AS quality_issues
FROM silver
"""


def silver_clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Silver job on the customer records and return the retained rows."""
    return _run_silver(spark, sf_dir, "bronze_customers")


SILVER_CLEAN_CUSTOMERS_SQL = f"""
SELECT * REPLACE (
        {sql.normalize_text("name")} AS name, {sql.moment("signup_date")} AS signup_date,
        'silver' AS layer),
    concat_ws('; ', {sql.CONTACT_VALIDATION_ERRORS}) = '' AS is_valid_record,
    concat_ws('; ', {sql.CONTACT_VALIDATION_ERRORS}) AS error_reason, 'validated' AS status
FROM bronze_customers WHERE customer_id IS NOT NULL
QUALIFY _row_order = min(_row_order) OVER (PARTITION BY customer_id, _ingestion_timestamp)
"""


def silver_keyless_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the till totals. They have no primary key, so no rows are dropped."""
    return silver.clean(read_feed(spark, sf_dir, "till_totals"))


SILVER_KEYLESS_TOTALS_SQL = f"""
WITH known AS (
    SELECT * REPLACE (
        {sql.nan_to_null("revenue")} AS revenue, {sql.nan_to_null("cost")} AS cost, {sql.nan_to_null("tips")} AS tips)
    FROM till_totals),
typed AS (
    SELECT shift, {sql.moment("close_date")} AS close_date, {sql.number("sales")} AS sales,
        coalesce(revenue, median(revenue) OVER (), 0) AS revenue,
        coalesce(cost, median(cost) OVER (), 0) AS cost,
        coalesce(tips, median(tips) OVER (), 0) AS tips, status AS status_raw,
        concat_ws('; ', CASE WHEN known.revenue IS NULL THEN 'Imputed revenue' END,
            CASE WHEN known.cost IS NULL THEN 'Imputed cost' END,
            CASE WHEN known.tips IS NULL THEN 'Imputed tips' END) AS notes
    FROM known)
SELECT * EXCLUDE (notes), revenue >= 0 AND coalesce(sales, 0) >= 0 AS is_valid_record,
    concat_ws('; ', nullif(notes, ''), CASE WHEN revenue < 0 THEN 'Negative revenue' END,
        CASE WHEN sales < 0 THEN 'Negative sales' END) AS error_reason,
    'validated' AS status, 'silver' AS layer, '' AS _source_system, '' AS _ingestion_timestamp
FROM typed
"""


def impute_price_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing prices with the per-product median, falling back to the overall median."""
    order_lines = read_feed(spark, sf_dir, "bronze_orders").select(
        ROW_ORDER, "product_id", "price"
    )
    return impute_group_median(order_lines, "price", "product_id", label="product")


IMPUTE_PRICE_BY_PRODUCT_SQL = f"""
WITH lines AS (SELECT _row_order, product_id, {sql.nan_to_null("price")} AS given FROM bronze_orders),
own AS (SELECT product_id, median(given) AS usual FROM lines GROUP BY 1)
SELECT _row_order, product_id, coalesce(given, usual, median(given) OVER (), 0) AS price,
    CASE WHEN given IS NULL THEN if(usual IS NULL, 'table', 'product') END AS imputed_from
FROM lines LEFT JOIN own USING (product_id)
"""


def approx_median_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute prices and quantities with approximate medians, for order lines with non-null keys."""
    order_lines = read_feed(spark, sf_dir, "bronze_orders")
    roles = INFERRED_ROLES.resolve(order_lines.schema)
    keyed_lines = order_lines.dropna(subset=roles.keys).select(
        ROW_ORDER, *roles.imputed
    )
    fill_values = silver.compute_fill_values(
        keyed_lines, roles.imputed, silver.CleaningOptions(approximate_medians=True)
    )
    return impute_and_flag(keyed_lines, fill_values)


def _run_silver(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    with new_store(spark, f"silver-{feed}").commit() as commit:
        return silver_job.write_silver(commit, read_feed(spark, folder, feed))
