"""Bronze data profiling: previews, column statistics and values that cleaning would discard."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from cupel.columns import (
    METADATA_COLUMNS,
    INGESTED_AT,
    ROW_ORDER,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    column,
)
from cupel.functions.dates import parse_moment
from cupel.functions.numbers import nan_to_null
from cupel.functions.text import strip
from cupel.functions.validation import is_valid_date
from cupel.layers import silver
from cupel.operators.ranking import rank_top_n_per_group
from cupel.roles import INFERRED_ROLES, Roles

PREVIEW_ROWS = 5
BASELINE_BATCHES = 8
ANOMALY_FACTOR = 2.0


def preview(
    df: DataFrame, order_col: str = ROW_ORDER, length: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``length`` rows of an input or layer, ordered by ``order_col``."""
    return df.orderBy(column(order_col)).limit(length)


def preview_files(bronze_df: DataFrame, length: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``length`` rows per source file and batch, numbered in ``preview_no``."""
    return rank_top_n_per_group(
        bronze_df, [SOURCE_FILE, INGESTED_AT], [ROW_ORDER], length, "preview_no"
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Compute missing, blank and exact distinct counts per source system and business column.

    The table is scanned once and pre-aggregated by value before the statistics are computed.
    """
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
            _to_canonical_string(field).alias("value"),
        )
        for field in bronze_df.schema
        if field.name not in METADATA_COLUMNS
    ]
    is_blank = F.col("is_text") & (strip(F.col("value")) == "")
    return (
        bronze_df.select(SOURCE_SYSTEM, F.inline(F.array(*column_structs)))
        .groupBy(SOURCE_SYSTEM, "column_name", "is_text", "value")
        .count()
        .groupBy(SOURCE_SYSTEM, "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS missing_count"),
            F.sum(F.when(is_blank, F.col("count")).otherwise(0)).alias("blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) FILTER (WHERE is_text) AS max_length"),
        )
    )


def batch_volumes(bronze_df: DataFrame, factor: float = ANOMALY_FACTOR) -> DataFrame:
    """Compare each batch's row count with the median of its source system's previous eight batches.

    ``finding`` is ``drop`` or ``surge`` when they differ by more than a factor of ``factor``, which
    can indicate a truncated file or a stuck point-of-sale terminal. It is null for a source
    system's first batch. The window operates on one row per batch.
    """
    baseline_window = (
        Window.partitionBy(SOURCE_SYSTEM)
        .orderBy(INGESTED_AT)
        .rowsBetween(-BASELINE_BATCHES, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_row_count")
    finding = F.when(row_count * factor < baseline, "drop").when(
        row_count > baseline * factor, "surge"
    )
    return (
        bronze_df.groupBy(SOURCE_SYSTEM, INGESTED_AT)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "usual_row_count", F.percentile(row_count, 0.5).over(baseline_window)
        )
        .withColumn("finding", finding.when(baseline.isNotNull(), "usual"))
    )


def check_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``parsed_date`` and ``is_valid_date`` for a column of date strings."""
    raw_date = column(date_col)
    checks = {
        "parsed_date": parse_moment(raw_date),
        "is_valid_date": is_valid_date(raw_date),
    }
    return df.withColumns(checks)


def find_coercion_failures(
    bronze_df: DataFrame,
    roles: Roles = INFERRED_ROLES,
    options: silver.CleaningOptions = silver.DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the numeric and date strings that Silver would coerce to null, per source system."""
    roles = roles.resolve(bronze_df.schema)
    parsed = silver.standardize_columns(bronze_df.schema, roles, options)
    failure_exprs = {
        name: F.when(parsed[name].isNull() & (strip(column(name)) != ""), column(name))
        for name in (*roles.numeric, *roles.temporal)
        if isinstance(bronze_df.schema[name].dataType, StringType)
    }
    if not failure_exprs:
        raise ValueError(
            "the table has no text column that is read as a number or a date"
        )
    return _count_values(bronze_df, [SOURCE_SYSTEM], failure_exprs, "raw_value")


def find_orphan_keys(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign keys in ``df`` that are missing from their lookup table.

    ``lookups`` maps each key column to its lookup table. Keys are aggregated before the join, so
    each distinct key is looked up only once.
    """
    key_counts_df = _count_values(
        df, [], {name: column(name) for name in lookups}, "missing_id"
    )
    key_dfs = [
        lookup_df.select(F.lit(name), column(name))
        for name, lookup_df in lookups.items()
    ]
    join_keys = ["column_name", "missing_id"]
    known_keys_df = reduce(DataFrame.union, key_dfs).toDF(*join_keys).distinct()
    # Avoid an anti join, which the optimizer would push below the aggregation.
    joined_df = key_counts_df.join(
        known_keys_df.withColumn("is_listed", F.lit(True)), join_keys, "left"
    )
    return joined_df.filter("is_listed IS NULL").drop("is_listed")


def _count_values(
    df: DataFrame, group_cols: list[str], exprs: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Return the count and first row order of each non-null value of each named expression."""
    column_structs = [
        F.struct(F.lit(name).alias("column_name"), expr.alias(value_col))
        for name, expr in exprs.items()
    ]
    return (
        df.select(*group_cols, ROW_ORDER, F.inline(F.array(*column_structs)))
        .filter(F.isnotnull(value_col))
        .groupBy(*group_cols, "column_name", value_col)
        .agg(F.count("*").alias("row_count"), F.min(ROW_ORDER).alias("first_row_order"))
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to string, preserving equality. Adding zero normalizes -0.0 to 0.0."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = nan_to_null(value) + 0.0
    return value.cast("string")
