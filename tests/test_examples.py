"""Minimal examples for each layer, plus every dashboard report run on twelve sales."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cupel.columns import LINEAGE_COLUMNS
from cupel.layers import bronze, gold, silver
from cupel.plans import bronze_job
from cupel.reports import bi
from tests.comparing import assert_same_rows

NOW = datetime(2026, 1, 1)
TODAY = date(2026, 1, 1)
STAMP = "2026-01-01T00:00:00Z"


def create_silver_df(spark, rows):
    df = spark.createDataFrame(rows, "name string, amount bigint, source_file string")
    constants = {
        "_ingestion_timestamp": STAMP,
        "is_valid_record": True,
        "error_reason": "",
    }
    constants |= {"status": "validated", "layer": "silver"}
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def test_bronze_adds_lineage_columns(spark, store):
    customers_df = spark.createDataFrame(
        [(1, "Alice"), (2, "Bob")], "id bigint, name string"
    )
    with store.commit() as commit:
        merged_df = bronze_job.write_tables(
            commit, [("customers.csv", customers_df)], NOW
        )
    lineage = (STAMP, "uploaded_files", "customers.csv", "bronze")
    assert_same_rows(
        merged_df.select("id", *LINEAGE_COLUMNS), [(1, *lineage), (2, *lineage)]
    )
    assert_same_rows(store.read(bronze_job.BATCH_SUMMARY), [(1, 2, 6)])


def test_silver_normalizes_names_and_parses_amounts(spark):
    rows = [(1, " Alice ", "10"), (2, "bob", "20")]
    df = spark.createDataFrame(rows, "id bigint, Name string, amount string")
    cleaned_df = silver.clean(bronze.stamp(df, "customers.csv", NOW, "uploaded"))
    validation_fields = (True, "", "validated", "silver")
    assert_same_rows(
        cleaned_df.select(
            "Name", "amount", "is_valid_record", "error_reason", "status", "layer"
        ),
        [("alice", 10.0, *validation_fields), ("bob", 20.0, *validation_fields)],
    )


def test_gold_aggregates_sales_by_customer(spark):
    silver_df = create_silver_df(
        spark, [("Alice", amount, "customers.csv") for amount in (10, 20)]
    )
    summary_df = gold.stamp(gold.summarize_facts(gold.build_facts(silver_df)), NOW)
    assert_same_rows(
        summary_df, [("Alice", 30.0, 2, 15.0, TODAY, TODAY, 1.0, "gold", NOW)]
    )


@pytest.mark.parametrize(
    ("report", "leading_values"),
    [
        ("top_sales", [(1, "A", 900.0, 6), (2, "B", 450.0, 3), (3, "C", 225.0, 3)]),
        ("top_customers", [(1, "A", 900.0, 6), (2, "B", 450.0, 3), (3, "C", 225.0, 3)]),
        ("sales_by_period", [("2026-01", 1575.0, 3, 525.0)]),
        ("product_breakdown", [(1, "x.csv", 900.0, 6), (2, "y.csv", 675.0, 6)]),
    ],
)
def test_each_report_runs_from_silver(spark, report, leading_values):
    sales = [
        ("A", 100, "x.csv"),
        ("B", 150, "y.csv"),
        ("A", 200, "x.csv"),
        ("C", 75, "y.csv"),
    ] * 3
    rows = bi.run_report(report, create_silver_df(spark, sales)).collect()
    assert_same_rows([row[:4] for row in rows], leading_values)
