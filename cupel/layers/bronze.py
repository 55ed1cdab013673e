"""Bronze layer for already decoded tables: add lineage columns and union the tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.columns import (
    INGESTED_AT,
    LAYER,
    LINEAGE_COLUMNS,
    RAW_SUFFIX,
    ROW_ORDER,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    STATUS,
    column,
)
from cupel.functions.dates import format_batch_time, timestamp_literal
from cupel.operators.stacking import union_by_name
from cupel.storage.formats import empty_table

DEFAULT_SOURCE_SYSTEM = "uploaded_files"

Source = tuple[str, DataFrame]


def lineage_columns(
    batch_time: Column, source_system: Column, file_name: Column
) -> dict[str, Column]:
    """Return the lineage columns: ingestion time, source system, source file and layer."""
    return {
        INGESTED_AT: format_batch_time(batch_time),
        SOURCE_SYSTEM: F.coalesce(source_system, F.lit(DEFAULT_SOURCE_SYSTEM)),
        SOURCE_FILE: file_name,
        LAYER: F.lit("bronze"),
    }


def row_order(source_no: Column, position: Column, digits: int) -> Column:
    """Build a numeric sort key ordering by source, then position, which must fit in ``digits``."""
    source_offset = source_no.cast("decimal(19,0)") * F.expr(f"1e{digits}BD")
    return (source_offset + position).cast("decimal(38,0)")


def escape_reserved_names(names: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Append ``_raw`` to each reserved name until it no longer collides with any input name."""
    existing_names = {name.lower() for name in names}
    escaped_names = []
    for name in names:
        if name.lower() in reserved:
            while name.lower() in existing_names:
                name += RAW_SUFFIX
        escaped_names.append(name)
    return escaped_names


def rename_reserved_columns(df: DataFrame, reserved: Sequence[str]) -> DataFrame:
    """Rename the columns that would be overwritten by ``reserved`` ones to ``<name>_raw``."""
    names = escape_reserved_names(df.columns, reserved)
    return df if names == df.columns else df.toDF(*names)


def stamp(
    df: DataFrame,
    file_name: str,
    batch_time: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Add lineage columns, preserving all existing rows, columns and values."""
    lineage = lineage_columns(
        timestamp_literal(batch_time), F.lit(source_system), F.lit(file_name)
    )
    return rename_reserved_columns(df, (*LINEAGE_COLUMNS, STATUS)).withColumns(lineage)


def assign_row_order(sources: Sequence[Source], order: str = "") -> list[Source]:
    """Assign a global ``_row_order`` across all sources, which determines the first occurrence.

    Within a source, rows follow the ``order`` column, falling back to an existing ``_row_order``
    and then to Spark's read order. Read order is nondeterministic until the result is materialized.
    """
    ordered_sources = []
    for source_no, (name, df) in enumerate(sources):
        order_cols = [
            column(col_name)
            for col_name in (order, ROW_ORDER)
            if col_name in df.columns
        ]
        position = (
            order_cols[0].cast("bigint")
            if order_cols
            else F.monotonically_increasing_id()
        )
        if len(sources) > 1:
            position = row_order(F.lit(source_no), position, digits=20)
        ordered_sources.append((name, df.withColumn(ROW_ORDER, position)))
    return ordered_sources


def union_sources(spark: SparkSession, source_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union Bronze sources by name, or return an empty table of lineage columns if none exist."""
    if not source_dfs:
        return empty_table(
            spark, ", ".join(f"{name} string" for name in LINEAGE_COLUMNS)
        )
    return union_by_name(source_dfs)


def summarize_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    batch_time: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Return the row count, column count and column names of each Bronze source, even if empty."""
    summaries = [
        df.agg(
            F.lit(source_no).alias("source_no"),
            F.lit(name).alias("file_name"),
            F.count("*").alias("rows_ingested"),
            F.lit([col_name for col_name in df.columns if col_name != ROW_ORDER]).alias(
                "schema"
            ),
        )
        for source_no, (name, df) in enumerate(sources, start=1)
    ]
    summary_schema = (
        "source_no int, file_name string, rows_ingested bigint, schema array<string>"
    )
    return (
        union_by_name(summaries) if summaries else empty_table(spark, summary_schema)
    ).select(
        "source_no",
        "file_name",
        "rows_ingested",
        F.size("schema").alias("columns_ingested"),
        "schema",
        format_batch_time(timestamp_literal(batch_time)).alias("ingestion_timestamp"),
        F.lit(source_system).alias("source_system"),
    )


def summarize_batch(source_summary: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Roll up :func:`summarize_sources` into one row of file, row and unioned column counts."""
    column_count = len([name for name in bronze_df.columns if name != ROW_ORDER])
    return source_summary.selectExpr(
        "count(*) AS files_ingested",
        "coalesce(sum(rows_ingested), 0) AS rows_ingested",
        f"{column_count} AS columns_ingested",
    )
