"""Infer the types and roles of uploaded columns for any number of files at once.

A *run* is the unit cleaned as one table: a single upload, or a batch of uploads unioned by name.
There may be millions of runs with different columns, so layouts are represented as table rows
rather than Spark schemas. The naming rules are defined in :mod:`cupel.roles`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel import roles
from cupel.functions.inference import compatible_type_mask, inferred_type
from cupel.functions.text import anchor_pattern
from cupel.sources.uploads import lowercase_header

PER_UPLOAD, PER_BATCH = "upload_id", "batch_time"


def profile_upload_columns(blocks: DataFrame) -> DataFrame:
    """Return the inferred type, null count and value count per column of each readable upload."""
    return (
        _infer_cell_types(
            blocks.selectExpr("*", "posexplode(header) AS (position, column_name)")
        )
        .groupBy("upload_id", "position", "column_name", "row_count")
        .agg(F.bit_and("fits").alias("fits"), F.count("fits").alias("value_count"))
        .select(
            "upload_id",
            F.expr("position + 1 AS column_no"),
            "column_name",
            inferred_type(F.col("column_name"), F.col("fits")).alias("inferred_type"),
            F.expr("row_count - value_count AS null_count"),
            "value_count",
        )
    )


def profile_batch_columns(blocks: DataFrame) -> DataFrame:
    """Return one row per column of each batch's merged schema, numbered in first-seen order."""
    block_columns = (
        blocks.withColumn("header", lowercase_header())
        .selectExpr("*", "posexplode(header) AS (position, column_name)")
        .filter("array_position(header, column_name) = position + 1")
    )
    first_seen_window = Window.partitionBy("batch_time").orderBy("first_seen")
    return (
        _infer_cell_types(block_columns)
        .groupBy("batch_time", "column_name", "position")
        .agg(F.bit_and("fits").alias("fits"), F.min("upload_id").alias("upload_id"))
        .groupBy("batch_time", "column_name")
        .agg(
            F.bit_and("fits").alias("fits"),
            F.expr("min((upload_id, position)) AS first_seen"),
        )
        .select(
            "batch_time",
            F.row_number().over(first_seen_window).alias("column_no"),
            "column_name",
            inferred_type(F.col("column_name"), F.col("fits")).alias("inferred_type"),
        )
    )


def profile_run_columns(blocks: DataFrame, run_col: str) -> DataFrame:
    """Infer the column types and roles of each run (``PER_UPLOAD`` or ``PER_BATCH``)."""
    if run_col not in (PER_UPLOAD, PER_BATCH):
        raise ValueError(
            f"runs are told apart by {PER_UPLOAD!r} or {PER_BATCH!r}, not {run_col!r}"
        )
    columns = (
        profile_upload_columns(blocks)
        if run_col == PER_UPLOAD
        else profile_batch_columns(blocks)
    )
    return with_roles(
        columns.select(run_col, "column_no", "column_name", "inferred_type"), run_col
    )


def is_key_name(name: Column) -> Column:
    """Check whether a column is a key based only on its name."""
    return _contains_any(name, [roles.KEY_FRAGMENT]) | (F.lower(name) == roles.KEY_NAME)


def with_roles(columns: DataFrame, run_col: str) -> DataFrame:
    """Add a flag for each role. Each window partition holds one row per column of a single run."""
    is_role_eligible = ~F.col("column_name").rlike(
        anchor_pattern(roles.ROLELESS_PATTERN)
    )
    name = F.col("role_name")
    column_no = F.col("column_no")
    run_window = Window.partitionBy(run_col)

    def find_first_match(fragments: Sequence[str]) -> Column:
        return F.min(F.when(_contains_any(name, fragments), column_no)).over(run_window)

    is_named_key = is_key_name(name)
    has_named_key = F.bool_or(is_named_key).over(run_window)
    is_key = F.when(has_named_key, is_named_key).otherwise(
        name == roles.FALLBACK_KEY_NAME
    )
    is_numeric_type = F.expr("inferred_type IN ('bigint', 'double')")
    first_eligible_column_no = F.min(F.when(is_role_eligible, column_no)).over(
        run_window
    )
    entity_column_no = F.coalesce(
        find_first_match(roles.ENTITY_FRAGMENTS),
        find_first_match([roles.KEY_FRAGMENT]),
        first_eligible_column_no,
    )
    columns_with_role_name = columns.withColumn(
        "role_name", F.when(is_role_eligible, F.col("column_name")).otherwise("")
    )
    return columns_with_role_name.withColumns(
        {
            "is_key": is_key,
            "is_imputed": is_numeric_type & ~is_key & is_role_eligible,
            "is_text": name.isin(*roles.TEXT_NAMES),
            "is_numeric": name.isin(*roles.NUMERIC_NAMES),
            "is_temporal": _contains_any(name, roles.DATE_FRAGMENTS) & ~is_numeric_type,
            "is_non_negative": name.isin(*roles.NON_NEGATIVE_NAMES),
            "is_contact": name.isin(roles.PHONE_NAME, roles.EMAIL_NAME),
            "is_entity": column_no.eqNullSafe(entity_column_no),
            "is_date": column_no.eqNullSafe(find_first_match(roles.DATE_FRAGMENTS)),
            "is_amount": column_no.eqNullSafe(find_first_match(roles.AMOUNT_FRAGMENTS)),
        }
    ).drop("role_name")


def _infer_cell_types(block_columns: DataFrame) -> DataFrame:
    """Add ``fits``, a bitmask of the types compatible with each cell.

    A file with no records still yields one row per column.
    """
    cells = block_columns.selectExpr("*", "explode_outer(records) AS record")
    return cells.withColumn("fits", compatible_type_mask(F.expr("record[position]")))


def _contains_any(name: Column, fragments: Sequence[str]) -> Column:
    return F.lower(name).rlike("|".join(fragments))
