"""Tests for the silver layer's cleaning rules and job. All names and contacts are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cupel.functions.dates import DAY_FIRST
from cupel.layers import silver
from cupel.plans import silver_job
from cupel.roles import Roles
from cupel.storage.formats import CSV, PARQUET
from tests.comparing import assert_same_rows
from tests.made_up import NAN

ALL_VALIDATION_ERRORS = "Negative amount; Invalid phone format; Invalid email format"


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (1, " Ann ", 10.0, "555-010-0001", "a@example.com", "2024-01-01"),
        (2, "BOB", None, "5550100002", None, "2024-01-02"),
        (3, "bob", -5.0, "12345", "bad", "not a date"),
        (None, "cy", 1000.0, None, None, "2024-01-03"),
        (1, "ann", 30.0, "+15550100001", "", "2024-01-04"),
        (4, None, 20.0, " ", "d@example.org", "10/1/2024"),
        (2, "Bob", -1.0, None, None, "2024-01-11"),
        (5, "ann", 40.0, None, None, "2024-02-01"),
    ]
    return spark.createDataFrame(
        [(row_order, *row) for row_order, row in enumerate(rows, start=1)],
        """_row_order bigint, id bigint, name string, amount double, phone string, email string,
        order_date string""",
    )


def test_rows_are_cleaned_and_flagged(dirty):
    cleaned_df = silver.clean(dirty)
    actual_df = cleaned_df.select(
        "name", "amount", "order_date", "is_valid_record", "error_reason"
    )
    assert_same_rows(
        actual_df,
        [
            ("ann", 10.0, datetime(2024, 1, 1), True, ""),
            ("bob", 15.0, datetime(2024, 1, 2), True, "Imputed amount"),
            ("bob", -5.0, None, False, ALL_VALIDATION_ERRORS),
            ("", 20.0, datetime(2024, 10, 1), False, "Invalid phone format"),
            ("ann", 40.0, datetime(2024, 2, 1), True, ""),
        ],
    )
    metadata_df = cleaned_df.select(
        "status", "layer", "_source_system", "_ingestion_timestamp"
    ).distinct()
    assert_same_rows(metadata_df, [("validated", "silver", "", "")])
    expected_summary = [
        (5, 3, 2, 60.0, [ALL_VALIDATION_ERRORS, "Invalid phone format"])
    ]
    assert_same_rows(silver.summarize_quality(cleaned_df), expected_summary)


def test_rejected_rows_keep_original_values(dirty):
    classified_df = silver.classify_rows(dirty)
    assert_same_rows(silver.select_accepted(classified_df), silver.clean(dirty))
    rejected_df = silver.select_rejected(classified_df)
    assert_same_rows(
        rejected_df.select(dirty.columns), dirty.filter("_row_order IN (4, 5, 7)")
    )
    assert_same_rows(
        rejected_df.select("_row_order", "error_reason", "kept_row_order"),
        [
            (4, "NULL in primary key 'id'", None),
            (5, "Duplicate record", 1),
            (7, "Negative amount; Duplicate record", 2),
        ],
    )


def test_quarantined_rows_can_be_reprocessed(dirty):
    reprocessed_df = silver.classify_rows(
        silver.select_rejected(silver.classify_rows(dirty))
    )
    assert_same_rows(
        silver.select_accepted(reprocessed_df).select("error_reason"),
        [("",), ("Negative amount",)],
    )
    assert silver.select_rejected(reprocessed_df).columns == [
        *dirty.columns,
        "kept_row_order",
        "error_reason",
    ]


def test_numeric_strings_are_parsed_but_not_imputed(spark):
    schema = "id int, Name string, amount string"
    df = spark.createDataFrame([(1, " Ann ", "10"), (2, "bob", None)], schema)
    cleaned_df = silver.clean(df).select("Name", "amount", "error_reason")
    assert_same_rows(cleaned_df, [("ann", 10.0, ""), ("bob", None, "")])


def test_deduplicates_on_normalized_keys_within_each_batch(spark):
    rows = [
        (" Ann", "first", 1),
        ("ANN", "first", 2),
        ("ann", "second", 3),
        (None, "first", 4),
    ]
    df = spark.createDataFrame(rows, "name string, _ingestion_timestamp string, n int")
    assert_same_rows(silver.clean(df).select("n"), [(1.0,), (3.0,)])


def test_nan_counts_as_missing_and_decimals_stay_exact(spark):
    rows = [
        (1.0, Decimal("0.10")),
        (2.0, Decimal("0.30")),
        (3.0, None),
        (NAN, Decimal("9.00")),
    ]
    cleaned_df = silver.clean(
        spark.createDataFrame(rows, "id double, price decimal(9,2)")
    )
    assert_same_rows(
        cleaned_df.select("price"), [(Decimal(x),) for x in ("0.10", "0.30", "0.20")]
    )


def test_table_without_key_is_not_deduplicated(spark):
    df = spark.createDataFrame([(1.0, "open")] * 3, "cost double, status string")
    classified_df = silver.classify_rows(df)
    assert silver.select_rejected(classified_df).isEmpty()
    accepted_df = silver.select_accepted(classified_df).select("status_raw", "status")
    assert_same_rows(accepted_df, [("open", "validated")] * 3)


def test_date_validation_and_formats_are_opt_in(dirty):
    options = silver.CleaningOptions(date_layouts=[DAY_FIRST])
    cleaned_df = silver.clean(dirty, Roles(checked_dates=["order_date"]), options)
    assert_same_rows(
        cleaned_df.filter("id IN (3, 4)").select("order_date", "error_reason"),
        [
            (None, ALL_VALIDATION_ERRORS + "; Invalid date format"),
            (datetime(2024, 1, 10), "Invalid phone format"),
        ],
    )


def test_valid_percentage_rounds_half_to_even(spark):
    df = spark.range(32).selectExpr(
        "id = 0 AS is_valid_record", "'why' AS error_reason"
    )
    assert silver.summarize_quality(df).first().valid_percentage == 3.12
    assert_same_rows(silver.summarize_quality(df.limit(0)), [(0, 0, 0, 0.0, [])])


def test_write_silver_is_idempotent(spark, dirty, store):
    for _ in range(2):
        with store.commit() as commit:
            silver_job.write_silver(commit, dirty, file_format=CSV)
    expected_counts = {
        silver_job.MERGED: 5,
        silver_job.VALID: 3,
        silver_job.INVALID: 2,
        silver_job.REJECTED: 3,
        silver_job.QUALITY_SUMMARY: 1,
    }
    for name, expected_count in expected_counts.items():
        assert spark.read.parquet(*store.locations(name)).count() == expected_count
        assert store.read(f"{name}.csv").count() == expected_count
    assert silver_job.read_silver(store)[1].keys == ["id"]


def test_write_silver_skips_empty_split(dirty, store):
    with store.commit() as commit:
        silver_job.write_silver(commit, dirty.filter("id = 5"), file_format=CSV)
    assert (
        store.locations(silver_job.INVALID)
        == store.locations(f"{silver_job.INVALID}.csv")
        == []
    )
    assert (
        store.read(silver_job.INVALID).columns == store.read(silver_job.VALID).columns
    )


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_publish_silver_reports_written_outputs(dirty, store, file_format):
    valid_df, _ = silver.split_by_validity(silver.clean(dirty))
    report_df = silver_job.publish_silver(valid_df, store, file_format)
    assert_same_rows(
        report_df.select("output_name", "row_count", "status"),
        [
            ("silver_merged", 3, "success"),
            ("silver_valid_records", 3, "success"),
            ("silver_invalid_records", 0, "skipped"),
            ("silver_quality_summary", 1, "success"),
        ],
    )
    for output in report_df.collect():
        files = Path(output.path).glob("part-*") if output.path else []
        assert output.size_bytes == sum(file.stat().st_size for file in files)
