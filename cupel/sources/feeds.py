"""Schemas and a reader for the retail source tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_LINEAGE_SCHEMA = "_ingestion_timestamp string, _source_system string, source_file string, layer string"

SCHEMAS = {
    "uploads": """upload_id bigint, batch_time timestamp_ntz, source_system string,
        file_name string, content binary""",
    "large_csv_blocks": """block_id bigint, file_id bigint, batch_time timestamp_ntz,
        source_system string, file_name string, content binary""",
    "bronze_orders": f"""_row_order bigint, order_id bigint, customer_id bigint, name string,
        store_id bigint, product_id bigint, category string, amount string, price double,
        quantity bigint, order_date string, phone string, email string, note string, {_LINEAGE_SCHEMA}""",
    "bronze_customers": f"""_row_order bigint, customer_id bigint, name string, phone string,
        email string, city string, signup_date string, {_LINEAGE_SCHEMA}""",
    "silver_receipts": f"""_row_order bigint, receipt_id bigint, customer_name string,
        store_id bigint, product_id bigint, amount double, quantity double,
        sale_date timestamp_ntz, {_LINEAGE_SCHEMA}, is_valid_record boolean, error_reason string,
        status string""",
    "till_totals": """shift string, close_date string, sales string, revenue double, cost bigint,
        tips double, status string""",
    "products": """_row_order bigint, product_id bigint, code string, product_name string,
        category string, price double, cost double""",
    "stores": """_row_order bigint, store_id bigint, code bigint, store_name string,
        district string, phone string, status string""",
    "report_requests": """request_id bigint, query_type string, top_n int, metric string,
        period string, start_date date, end_date date""",
}

# Column types of an uploaded order file. Amounts and dates remain strings until parsed in Silver.
ORDER_FILE_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "name": "string",
    "store_id": "bigint",
    "product_id": "bigint",
    "category": "string",
    "amount": "string",
    "price": "double",
    "quantity": "double",
    "order_date": "string",
    "phone": "string",
    "email": "string",
    "note": "string",
    "status_raw": "string",
}


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
