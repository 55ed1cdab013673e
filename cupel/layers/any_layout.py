"""Silver and Gold transformations for uploads of any layout, processing all runs in one pass.

Applies the same rules as :mod:`cupel.layers.silver`, but each record is an array of ``cells``, and
each cell's role comes from the run's layout row (see :mod:`cupel.layers.layouts`).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel import roles
from cupel.columns import (
    ERROR_REASON,
    IS_VALID,
    KEPT_ROW_ORDER,
    LAYER,
    LINEAGE_COLUMNS,
    ROW_ORDER,
    STATUS,
)
from cupel.functions.dates import parse_moment
from cupel.functions.numbers import parse_number, format_double
from cupel.functions.text import normalize
from cupel.functions.validation import is_valid_email, is_valid_phone
from cupel.layers import layouts, silver
from cupel.layers.bronze_uploads import record_order, upload_lineage_columns
from cupel.layers.gold import UNKNOWN_ENTITY
from cupel.operators.dedup import find_duplicate_keys, join_duplicate_keys
from cupel.operators.joins import lookup_join
from cupel.operators.medians import compute_medians_from_counts, value_counts
from cupel.sources import uploads
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize

KEPT = "kept"
NULL_KEY = "null_key"
REPEAT = "repeat"

# Column roles that Gold and the reports use for kept records, regardless of the run's layout.
FACT_ROLES = roles.Roles(
    entity="entity_id", date="transaction_date", amount="transaction_amount"
)

# Most runs share a few layouts, so layout files compress better than usual by this factor.
_LAYOUT_PACKING = 50


class ClassificationResult(NamedTuple):
    """The classified ``records``, and each run's ``columns`` with types, roles and fill values."""

    records: DataFrame
    columns: DataFrame


def classify_records(blocks: DataFrame, run_col: str) -> ClassificationResult:
    """Assign each record an ``outcome``: ``kept``, ``null_key`` or ``repeat``.

    A record's ``cells`` are ordered by its run's ``column_no``. They hold cleaned values for kept
    records and raw values otherwise. Each record also includes its fact's entity, date and amount.

    Medians and duplicate keys are computed concurrently from only the cells they need, so each
    record is cleaned just once, when the output is built.
    """
    inferred_layouts = _build_run_layouts(
        layouts.profile_run_columns(blocks, run_col), run_col
    )
    records = _extract_records(blocks, inferred_layouts, run_col)
    dedup_key = [F.col(run_col), F.col("key")]
    has_key = F.expr("size(key) > 0 AND null_key IS NULL")
    layouts_with_fills, duplicate_keys = run_concurrently(
        blocks.sparkSession,
        lambda: _build_run_layouts(
            _with_fill_values(
                _explode_layout_columns(inferred_layouts, run_col), records, run_col
            ),
            run_col,
        ),
        lambda: materialize(
            find_duplicate_keys(records, dedup_key, has_key), "repeated-keys"
        ),
    )
    flagged_records = join_duplicate_keys(
        _clean_and_validate(_extract_records(blocks, layouts_with_fills, run_col)),
        duplicate_keys,
        dedup_key,
        has_key,
    )
    return ClassificationResult(
        _with_outcome(flagged_records),
        _explode_layout_columns(layouts_with_fills, run_col),
    )


def summarize_run_outcomes(classified_records: DataFrame, run_col: str) -> DataFrame:
    """Count each run's records by outcome and flag runs in which every row was dropped."""
    return classified_records.groupBy(run_col).agg(
        F.expr("count(*) AS rows_ingested"),
        F.expr(f"count_if(outcome = '{NULL_KEY}') AS null_key_rows"),
        F.expr(f"count_if(outcome = '{REPEAT}') AS duplicate_rows"),
        F.expr(f"count_if(outcome = '{KEPT}') AS silver_rows"),
        F.expr(f"count_if(outcome = '{KEPT}' AND {IS_VALID}) AS valid_rows"),
        F.expr(f"every(outcome <> '{KEPT}') AS lost_every_row"),
    )


def count_dropped_rows(blocks: DataFrame) -> DataFrame:
    """Count the rows dropped from each readable upload when its batch is cleaned as one table.

    Key columns depend only on header names, so no type inference is needed. If a file lacks one of
    its batch's key columns, all of its rows are dropped.
    """
    keyed_blocks = _join_runs(
        blocks.filter("size(header) > 0"), _infer_batch_keys(blocks), "batch_time"
    )
    keyed_blocks = keyed_blocks.withColumn(
        "places", uploads.places(F.col("key_columns"), uploads.lowercase_header())
    )

    def get_key_value(name: Column, position: Column) -> Column:
        cell = F.get("cells", position)
        should_normalize = (name == roles.FALLBACK_KEY_NAME) & cell.isNotNull()
        return F.when(should_normalize, normalize(cell)).otherwise(cell)

    # One row per upload and key. Deduplication keeps each key in the earliest upload that has it.
    key_counts = (
        uploads.records(
            keyed_blocks.filter(
                "size(key_columns) > 0 AND NOT array_contains(places, -1)"
            )
        )
        .filter("forall(places, place -> cells[place] IS NOT NULL)")
        .withColumn("key", F.zip_with("key_columns", "places", get_key_value))
        .groupBy("batch_time", "key", "upload_id")
        .count()
    )
    first_upload_per_key = key_counts.groupBy("batch_time", "key").agg(
        F.min("upload_id").alias("upload_id")
    )
    upload_counts = (
        key_counts.selectExpr("upload_id", "count AS keyed", "0L AS kept")
        .union(first_upload_per_key.selectExpr("upload_id", "0L", "1L"))
        .groupBy("upload_id")
        .agg(F.sum("keyed").alias("keyed"), F.sum("kept").alias("kept"))
    )
    default_count = F.expr("if(size(key_columns) = 0, row_count, 0)")
    return (
        uploads.files(keyed_blocks)
        .join(upload_counts, "upload_id", "left")
        .withColumns(
            {name: F.coalesce(name, default_count) for name in ("keyed", "kept")}
        )
        .selectExpr(
            "upload_id",
            "key_columns",
            "row_count AS rows_ingested",
            "row_count - keyed AS null_key_rows",
            "keyed - kept AS duplicate_rows",
            "kept AS silver_rows",
        )
    )


def _infer_batch_keys(blocks: DataFrame) -> DataFrame:
    name = F.col("name")
    header_names = uploads.files(blocks).withColumn(
        "name", F.explode(uploads.lowercase_header())
    )
    key_candidates = header_names.groupBy("batch_time").agg(
        F.collect_set(F.when(layouts.is_key_name(name), name)).alias("keys"),
        F.collect_set(F.when(name == roles.FALLBACK_KEY_NAME, name)).alias("fallback"),
    )
    return key_candidates.selectExpr(
        "batch_time", "if(size(keys) > 0, sort_array(keys), fallback) AS key_columns"
    )


def _join_runs(blocks: DataFrame, run_metadata: DataFrame, run_col: str) -> DataFrame:
    """Join each run's metadata row to its blocks. The join key may be heavily skewed."""
    blocks_with_id = blocks.withColumn("block", F.struct("upload_id", "first_row_no"))
    return lookup_join(
        blocks_with_id, run_metadata, [run_col], "block", packing=_LAYOUT_PACKING
    ).drop("block")


def _build_run_layouts(columns: DataFrame, run_col: str) -> DataFrame:
    """Materialize one row per run with its column ``layout`` and the columns for each role."""
    layout_entry = F.struct(
        F.expr("column_no - 1 AS place"), *columns.drop(run_col, "column_no").columns
    )
    names_to_validate = F.lit(
        [*roles.NON_NEGATIVE_NAMES, roles.PHONE_NAME, roles.EMAIL_NAME]
    )
    entries_by_rule = F.transform(
        names_to_validate,
        lambda name: F.filter("layout", lambda c: c.column_name == name),
    )
    run_layouts = columns.groupBy(run_col).agg(
        F.sort_array(F.collect_list(layout_entry)).alias("layout")
    )
    layouts_with_roles = run_layouts.withColumn(
        "checked", F.flatten(entries_by_rule)
    ).selectExpr(
        "*",
        "filter(layout, c -> c.is_key) AS keys",
        "filter(layout, c -> c.is_imputed) AS imputed",
        "get(filter(layout, c -> c.is_entity), 0) AS entity",
        "get(filter(layout, c -> c.is_date), 0).place AS date_place",
        "get(filter(layout, c -> c.is_amount), 0).place AS amount_place",
    )
    return materialize(layouts_with_roles, "layouts")


def _explode_layout_columns(run_layouts: DataFrame, run_col: str) -> DataFrame:
    entries = run_layouts.select(run_col, F.inline("layout"))
    return entries.select(
        run_col, F.expr("place + 1 AS column_no"), *entries.columns[2:]
    )


def _extract_records(
    blocks: DataFrame, run_layouts: DataFrame, run_col: str
) -> DataFrame:
    """Return records with their run's layout, aligned ``cells``, ``key`` and first ``null_key``."""
    blocks_with_layout = _join_runs(blocks, run_layouts, run_col).withColumns(
        upload_lineage_columns()
    )
    if run_col == layouts.PER_UPLOAD:
        positions = F.col("layout.place")
        cells = F.col("cells")
    else:
        positions = uploads.places(
            F.col("layout.column_name"), uploads.lowercase_header()
        )
        cells = F.expr("transform(places, place -> get(cells, place))")
    null_keys = F.expr("filter(keys, c -> get(cells, places[c.place]) IS NULL)")
    records = uploads.records(blocks_with_layout.withColumn("places", positions))
    records = records.withColumns(
        {"null_key": F.get(null_keys, 0).column_name, "cells": cells}
    )
    return records.withColumns(
        {"key": F.transform("keys", _text), ROW_ORDER: record_order()}
    )


def _with_fill_values(
    columns: DataFrame, records: DataFrame, run_col: str
) -> DataFrame:
    """Add ``fill_value`` for imputed columns with nulls: the median, or 0 if there are no values.

    Computed per run, excluding records with a null in any key column.
    """
    cells = (
        records.filter("null_key IS NULL")
        .selectExpr("*", "explode(imputed.place) AS place")
        .selectExpr(run_col, "place + 1 AS column_no", "cells[place] AS cell")
    )
    # Numbers too large to parse become NaN: excluded from the median, but not counted as null.
    value = F.when(
        F.isnotnull("cell"), F.coalesce(parse_number(F.col("cell")), F.lit(math.nan))
    )
    group_cols = [run_col, "column_no"]
    counts = value_counts(cells, group_cols, value)
    fill_values = (
        counts.filter("value IS NULL")
        .join(compute_medians_from_counts(counts, group_cols), group_cols, "left")
        .selectExpr(*group_cols, "coalesce(median, 0D) AS fill_value")
    )
    return columns.join(fill_values, group_cols, "left")


def _with_outcome(flagged_records: DataFrame) -> DataFrame:
    outcome = F.when(F.isnotnull("null_key"), NULL_KEY).when(
        F.isnotnull(KEPT_ROW_ORDER), REPEAT
    )
    duplicate_reason = F.when(F.isnotnull(KEPT_ROW_ORDER), silver.DUPLICATE)
    reason = F.coalesce(
        F.concat(F.lit(silver.NULL_KEY + "'"), "null_key", F.lit("'")),
        silver.join_reasons(F.col("notes"), F.col("faults"), duplicate_reason),
    )
    return flagged_records.withColumns(
        {"outcome": outcome.otherwise(KEPT), LAYER: F.lit("silver")}
    ).select(
        "upload_id",
        "batch_time",
        "row_no",
        ROW_ORDER,
        F.expr(f"if(outcome = '{KEPT}', cleaned, cells) AS cells"),
        "entity_id",
        "transaction_date",
        "transaction_amount",
        *LINEAGE_COLUMNS,
        F.expr(f"faults = '' AND null_key IS NULL AS {IS_VALID}"),
        reason.alias(ERROR_REASON),
        F.lit("validated").alias(STATUS),
        "outcome",
        KEPT_ROW_ORDER,
    )


def _clean_and_validate(records: DataFrame) -> DataFrame:
    """Clean and validate each record, and extract its entity, date and amount."""
    transaction_time = F.when(F.isnull("date_place"), F.col("batch_time")).otherwise(
        parse_moment(F.get("cells", "date_place"))
    )
    amount = F.expr("if(amount_place IS NULL, 1D, nvl(numbers[amount_place], 0D))")
    return records.withColumn(
        "numbers", F.transform("layout", _get_numeric_value)
    ).select(
        "upload_id",
        "batch_time",
        "row_no",
        ROW_ORDER,
        *LINEAGE_COLUMNS,
        "cells",
        "null_key",
        F.transform("layout", _clean_cell).alias("cleaned"),
        "key",
        _get_entity_id(F.col("entity")).alias("entity_id"),
        transaction_time.cast("date").alias("transaction_date"),
        amount.alias("transaction_amount"),
        F.array_join(
            F.transform("imputed", _imputation_reason), silver.REASON_SEPARATOR
        ).alias("notes"),
        F.array_join(
            F.transform("checked", _validation_error), silver.REASON_SEPARATOR
        ).alias("faults"),
    )


# Each helper below takes a layout entry and builds an expression for that column of the record.


def _get_cell(entry: Column) -> Column:
    return F.get("cells", entry.place)


def _text(entry: Column) -> Column:
    cell = _get_cell(entry)
    return F.when(entry.is_text, normalize(cell)).otherwise(cell)


def _get_entity_id(entry: Column) -> Column:
    """Return the entity ID. Imputation casts the whole column to double, so 12 and 12.0 match."""
    formatted_double = F.when(
        entry.fill_value.isNotNull(), format_double(F.get("numbers", entry.place))
    )
    return F.coalesce(formatted_double, _text(entry), F.lit(UNKNOWN_ENTITY))


def _get_numeric_value(entry: Column) -> Column:
    is_imputed_entity = entry.is_entity & entry.fill_value.isNotNull()
    cell = _get_cell(entry)
    should_parse = entry.is_numeric | entry.is_amount | is_imputed_entity
    return F.when(cell.isNull(), entry.fill_value).when(
        should_parse, parse_number(cell)
    )


def _clean_cell(entry: Column) -> Column:
    cell = _get_cell(entry)
    return (
        F.when(entry.is_text, normalize(cell))
        .when(
            entry.is_numeric | cell.isNull(),
            F.get("numbers", entry.place).cast("string"),
        )
        .when(entry.is_temporal, parse_moment(cell).cast("string"))
        .otherwise(cell)
    )


def _imputation_reason(entry: Column) -> Column:
    return F.when(
        _get_cell(entry).isNull(), F.concat(F.lit(silver.IMPUTED), entry.column_name)
    )


def _validation_error(entry: Column) -> Column:
    name, cell = entry.column_name, _get_cell(entry)
    return (
        F.when(
            name == roles.PHONE_NAME,
            F.when(~is_valid_phone(cell), silver.INVALID_PHONE),
        )
        .when(
            name == roles.EMAIL_NAME,
            F.when(~is_valid_email(cell), silver.INVALID_EMAIL),
        )
        .when(F.get("numbers", entry.place) < 0, F.concat(F.lit(silver.NEGATIVE), name))
    )
