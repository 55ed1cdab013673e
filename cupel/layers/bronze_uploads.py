"""Bronze layer for uploaded files: union decoded blocks by column name and summarize ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    RAW_SUFFIX,
    ROW_ORDER,
    SOURCE_COLUMNS,
    SOURCE_SYSTEM,
    STATUS,
)
from cupel.layers import bronze
from cupel.operators.ordered import with_previous
from cupel.sources import uploads
from cupel.sources.decoding import INGESTED

_RESERVED = ("upload_id", "row_no", ROW_ORDER, SOURCE_COLUMNS, *LINEAGE_COLUMNS, STATUS)


def normalized_header() -> Column:
    """Return a block's header in lowercase, with reserved names escaped.

    The ``_raw`` suffix is appended to a reserved name until it is unique within the file's header.
    """
    reserved_sql = ", ".join(f"'{name}'" for name in _RESERVED)
    candidates_sql = f"transform(sequence(1, size(header)), n -> lower(name) || repeat('{RAW_SUFFIX}', n))"
    first_unused_sql = (
        f"array_except({candidates_sql}, transform(header, other -> lower(other)))[0]"
    )
    normalized_sql = (
        f"if(lower(name) IN ({reserved_sql}), {first_unused_sql}, lower(name))"
    )
    return F.expr(f"transform(header, name -> {normalized_sql})")


def get_data_columns(bronze_df: DataFrame) -> list[str]:
    """Return the Bronze columns that come from the source files, excluding metadata columns."""
    return [name for name in bronze_df.columns if name not in _RESERVED]


def merge_header_names(
    blocks: DataFrame, existing_names: Sequence[str] = ()
) -> list[str]:
    """Return ``existing_names`` followed by new header names in ``blocks``, in first-seen order."""
    first_occurrences = (
        uploads.files(blocks)
        .select(
            "upload_id", F.posexplode(normalized_header()).alias("position", "name")
        )
        .groupBy("name")
        .agg(F.min(F.struct("upload_id", "position")).alias("first_seen"))
        .select("first_seen", "name")
    )
    return list(
        dict.fromkeys(
            [
                *existing_names,
                *(row.name for row in sorted(first_occurrences.collect())),
            ]
        )
    )


def union_uploads(blocks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per record, with string values for ``column_names`` and lineage columns.

    If a file has duplicate column names, the first is used. No shuffle is required.
    """
    positions = uploads.places(
        F.lit(list(column_names)).cast("array<string>"), normalized_header()
    )
    blocks_with_positions = blocks.withColumns(
        {"places": positions, **upload_lineage_columns()}
    ).withColumn(
        SOURCE_COLUMNS,
        F.expr("array_join(transform(places, place -> if(place < 0, '0', '1')), '')"),
    )
    data_cols = [
        F.expr(f"get(cells, places[{i}])").alias(name)
        for i, name in enumerate(column_names)
    ]
    return uploads.records(blocks_with_positions).select(
        "upload_id",
        "row_no",
        *data_cols,
        *LINEAGE_COLUMNS,
        record_order(),
        SOURCE_COLUMNS,
    )


def filter_by_source_column(bronze_df: DataFrame, column_name: str) -> DataFrame:
    """Return the records whose source file had ``column_name``, even if their value is null."""
    column_names = get_data_columns(bronze_df)
    if column_name not in column_names:
        return bronze_df.limit(0)
    return bronze_df.filter(
        F.substring(SOURCE_COLUMNS, column_names.index(column_name) + 1, 1) == "1"
    )


def collect_source_columns(bronze_df: DataFrame) -> list[str]:
    """Return the column names present in the source file of at least one record."""
    presence_flags = (
        bronze_df.select(SOURCE_COLUMNS)
        .distinct()
        .select(F.posexplode(F.split(SOURCE_COLUMNS, "")))
    )
    positions = {
        row.pos
        for row in presence_flags.filter("col = '1'").select("pos").distinct().collect()
    }
    return [
        name
        for position, name in enumerate(get_data_columns(bronze_df))
        if position in positions
    ]


def upload_lineage_columns() -> dict[str, Column]:
    """Build the lineage columns from the standard upload metadata."""
    return bronze.lineage_columns(
        F.col("batch_time"), F.col("source_system"), F.col("file_name")
    )


def record_order() -> Column:
    """Build a record's ``_row_order``, which sorts by upload, then by position in the file."""
    return bronze.row_order(F.col("upload_id"), F.col("row_no"), digits=12).alias(
        ROW_ORDER
    )


def extract_upload(blocks: DataFrame, upload_id: int) -> DataFrame:
    """Return a single upload with its original columns, followed by lineage and row order."""
    upload_blocks = blocks.filter(F.col("upload_id") == upload_id)
    header_row = uploads.get_readable_files(upload_blocks).select("header").first()
    if header_row is None:
        raise KeyError(f"upload {upload_id} is unknown or could not be read")
    column_names = bronze.escape_reserved_names(header_row.header, _RESERVED)
    data_cols = [
        F.expr(f"cells[{position}]").alias(name)
        for position, name in enumerate(column_names)
    ]
    records = uploads.records(upload_blocks.withColumns(upload_lineage_columns()))
    return records.select(*data_cols, *LINEAGE_COLUMNS, record_order())


def summarize_files(blocks: DataFrame) -> DataFrame:
    """Return each upload's ingestion status, row count and columns, including lineage columns."""
    lineage = upload_lineage_columns()
    header_with_lineage = F.concat("header", F.lit(list(LINEAGE_COLUMNS)))
    schema = F.when(F.col("status") == INGESTED, header_with_lineage).otherwise(
        F.col("header")
    )
    return uploads.files(blocks).select(
        "upload_id",
        "file_name",
        "status",
        F.col("row_count").alias("rows_ingested"),
        F.size(schema).alias("columns_ingested"),
        schema.alias("schema"),
        lineage[INGESTED_AT].alias("ingestion_timestamp"),
        lineage[SOURCE_SYSTEM].alias("source_system"),
    )


def summarize_batches(blocks: DataFrame) -> DataFrame:
    """Count the ingested files, skipped files, rows and unioned columns in each batch."""
    header_names = uploads.files(blocks).selectExpr(
        "*", "posexplode_outer(header) AS (position, name)"
    )
    once_per_file_filter = "FILTER (WHERE coalesce(position, 0) = 0)"
    return header_names.groupBy("batch_time").agg(
        F.expr(
            f"count_if(status = '{INGESTED}') {once_per_file_filter} AS files_ingested"
        ),
        F.expr(f"count_if(status <> '{INGESTED}') AS files_skipped"),
        F.expr(f"sum(row_count) {once_per_file_filter} AS rows_ingested"),
        F.expr(
            f"int(count(DISTINCT lower(name))) + {len(LINEAGE_COLUMNS)} AS columns_ingested"
        ),
    )


def detect_schema_drift(blocks: DataFrame) -> DataFrame:
    """Compare each readable upload's header with the previous one in the same feed.

    A feed is the set of uploads that share a source system and a case-insensitive file name.
    """
    headers = uploads.get_readable_files(blocks).select(
        "upload_id",
        "source_system",
        F.lower("file_name").alias("file_name"),
        F.array_distinct(uploads.lowercase_header()).alias("names"),
    )
    feed_keys = ["source_system", "file_name"]
    header_pairs = with_previous(
        headers, feed_keys, order=["upload_id"], values=["upload_id", "names"]
    )
    return header_pairs.filter("previous IS NOT NULL").selectExpr(
        "upload_id",
        "previous.upload_id AS previous_upload_id",
        "sort_array(array_except(names, previous.names)) AS added_columns",
        "sort_array(array_except(previous.names, names)) AS removed_columns",
        "array_intersect(names, previous.names) <> array_intersect(previous.names, names)"
        " AS reordered",
    )
