"""Duplicate reports: changes lost to deduplication and double counting across batches."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import (
    METADATA_COLUMNS,
    INGESTED_AT,
    KEPT_ROW_ORDER,
    ROW_ORDER,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    column,
)
from cupel.functions.numbers import as_number
from cupel.layers import silver
from cupel.operators.dedup import mark_duplicates
from cupel.operators.joins import lookup_join
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.scratch import materialize


def find_conflicting_duplicates(
    bronze_df: DataFrame, roles: Roles = INFERRED_ROLES
) -> DataFrame:
    """Return duplicates that Silver drops even though they differ from the retained row.

    ``differing_columns`` lists the columns that differ. Exact duplicates are harmless, but a
    conflicting duplicate may be a correction that never reaches Gold.
    """
    rejected_df = silver.select_rejected(
        silver.classify_rows(bronze_df, replace(roles, imputed=()))
    )
    return (
        _with_differing_columns(rejected_df, bronze_df)
        .filter("size(differing_columns) > 0")
        .select(
            ROW_ORDER, KEPT_ROW_ORDER, INGESTED_AT, SOURCE_FILE, "differing_columns"
        )
    )


def summarize_double_counting(
    silver_df: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Count rows with a previously seen ``key`` and sum their amounts, per source system and batch.

    Silver deduplicates only within a batch, so Gold double counts these rows.
    """
    marked_df = mark_duplicates(
        silver_df, [column(key)], eligible=column(key).isNotNull()
    )
    amount = as_number(column(amount_col), silver_df.schema[amount_col].dataType)
    return (
        _with_differing_columns(marked_df, silver_df)
        .groupBy(SOURCE_SYSTEM, INGESTED_AT)
        .agg(
            F.expr("count(*) AS resent_rows"),
            F.expr("count_if(size(differing_columns) > 0) AS changed_rows"),
            F.coalesce(F.sum(amount), F.lit(0)).alias("resent_revenue"),
        )
    )


def _with_differing_columns(marked_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each duplicate with the business columns that differ from its first occurrence."""
    duplicates_df = materialize(
        marked_df.filter(F.isnotnull(KEPT_ROW_ORDER)), "repeats"
    )
    business_cols = [name for name in source_df.columns if name not in METADATA_COLUMNS]
    retained_df = source_df.select(
        F.col(ROW_ORDER).alias(KEPT_ROW_ORDER),
        F.struct(*map(column, business_cols)).alias("_first"),
    ).join(duplicates_df.select(KEPT_ROW_ORDER).distinct(), KEPT_ROW_ORDER, "left_semi")
    diff_exprs = [
        F.when(~column(name).eqNullSafe(F.col("_first")[name]), name)
        for name in business_cols
    ]
    joined_df = lookup_join(
        duplicates_df, retained_df, [KEPT_ROW_ORDER], spread_by=ROW_ORDER
    )
    return joined_df.withColumn(
        "differing_columns", F.array_compact(F.array(*diff_exprs))
    )
