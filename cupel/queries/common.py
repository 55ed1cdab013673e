"""Shared helpers for the predefined queries."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import LINEAGE_COLUMNS
from cupel.layers import gold
from cupel.sources.feeds import ORDER_FILE_TYPES, read_feed
from cupel.storage.scratch import make_scratch_path
from cupel.storage.store import TableStore

# Fixed timestamp for results that include the run time, so that reruns are deterministic.
RUN_TIME = datetime(2026, 1, 1)

_logger = logging.getLogger(__name__)


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store in the shared scratch directory for a single query run."""
    store = TableStore(spark, make_scratch_path(spark, purpose))
    _logger.info("Tables of this run go to %s", store.root)
    return store


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as the only table in a new store and read it back."""
    with new_store(df.sparkSession, name).commit() as commit:
        return commit.replace(name, df)


def build_receipt_facts(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Build facts from the receipts: customer, sale date and amount, then any ``extra_columns``."""
    return gold.build_facts(
        read_feed(spark, folder, "silver_receipts"), keep=extra_columns
    )


def select_order_columns(bronze: DataFrame) -> DataFrame:
    """Select order and lineage columns from unioned uploads; missing order columns become null."""
    available = bronze.columns
    exprs = [
        name if name in available else f"string(NULL) AS {name}"
        for name in ORDER_FILE_TYPES
    ]
    return bronze.selectExpr("upload_id", "row_no", *exprs, *LINEAGE_COLUMNS)
