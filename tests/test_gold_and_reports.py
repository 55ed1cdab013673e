"""Tests for the gold layer, dashboard reports and semantic model against hand-computed values."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from cupel.layers import gold
from cupel.plans import bundle, gold_job
from cupel.reports import bi, requests
from cupel.reports.semantic import SemanticModel
from cupel.sources.feeds import SCHEMAS
from cupel.storage.formats import CSV
from tests.comparing import assert_same_rows

NOW = datetime(2026, 1, 1)
TODAY = date(2026, 1, 1)


@pytest.fixture(scope="module")
def sales(spark):
    """Create twelve undated sales with totals of 900 for A (6 rows), 450 for B and 225 for C (3 each)."""
    rows = [
        ("A", 100, "x.csv"),
        ("B", 150, "y.csv"),
        ("A", 200, "x.csv"),
        ("C", 75, "y.csv"),
    ] * 3
    return spark.createDataFrame(
        [
            (row_order, *row, "2026-01-01T00:00:00Z")
            for row_order, row in enumerate(rows)
        ],
        "_row_order int, name string, amount int, source_file string, _ingestion_timestamp string",
    )


def test_gold_job_writes_all_tables_and_column_roles(sales, store):
    with store.commit() as commit:
        summary_df = gold_job.write_gold(commit, sales, run_time=NOW, file_format=CSV)
    common_fields = (TODAY, TODAY, 1.0, "gold", NOW)
    totals = [("A", 900.0, 6, 150.0), ("B", 450.0, 3, 150.0), ("C", 225.0, 3, 75.0)]
    expected = [(*entity, *common_fields) for entity in totals]
    assert_same_rows(summary_df, expected)
    assert_same_rows(store.read(f"{gold.ENTITY_SUMMARY}.csv"), expected)
    assert_same_rows(
        store.read(gold.KPIS).drop("export_timestamp"), [(3, 1575.0, 125.0, 12, 1.0)]
    )
    assert_same_rows(
        store.read(gold.DAILY_METRICS), [(TODAY, 3, 1575.0, 12, 12, 131.25, 1575.0)]
    )
    costs_df = store.read(gold.LIFETIME_VALUE).select(
        "entity_id", "entity_acquisition_cost"
    )
    assert_same_rows(costs_df, [("A", 90.0), ("B", 45.0), ("C", 22.5)])
    assert (
        store.read(gold.FACTS).join(store.read(gold.DIMENSION), "entity_id").count()
        == 12
    )
    assert store.marks[gold_job.ROLES_MARK] == {
        "entity": "name",
        "date": "",
        "amount": "amount",
    }


def test_empty_input_is_logged_and_preserves_schemas(sales, store, caplog):
    with store.commit() as commit:
        summary_df = gold_job.write_gold(commit, sales.limit(0))
    assert "no rows" in caplog.text
    assert summary_df.isEmpty() and "total_revenue" in summary_df.columns
    assert store.locations(gold.KPIS) == []


def test_missing_columns_use_defaults(spark):
    facts_df = gold.build_facts(
        spark.sql("SELECT explode(array(7, NULL)) AS product_id")
    )
    assert facts_df.select("transaction_id").distinct().count() == 2
    assert_same_rows(
        facts_df.drop("_row_order", "transaction_id"),
        [(entity, None, 1.0, True, "", "", "unknown") for entity in ("7", "UNKNOWN")],
    )


def test_moving_average_spans_seven_rows_not_seven_calendar_days(spark):
    df = spark.range(1, 10).selectExpr(
        "'A' AS name", "id AS amount", "make_date(2024, id, 1) AS date"
    )
    moving_avg_df = gold.compute_daily_metrics(gold.build_facts(df)).select(
        "daily_revenue_7day_avg"
    )
    assert_same_rows(
        moving_avg_df,
        [(mean,) for mean in (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0)],
    )


def test_reports_run_by_name(sales):
    assert_same_rows(
        bi.run_report("top_sales", sales, top_n=1), [(1, "A", 900.0, 6, 150.0, 1.0)]
    )
    by_average_df = bi.run_report("top_customers", sales, metric="Average_Transaction")
    assert_same_rows(
        by_average_df.select("rank", "entity_id"), [(1, "A"), (2, "B"), (3, "C")]
    )
    for period, label in {
        "month": "2026-01",
        "quarter": "2026Q1",
        "day": "2026",
    }.items():
        cohorts_df = bi.run_report("sales_by_period", sales, period=period)
        assert_same_rows(cohorts_df, [(label, 1575.0, 3, 525.0)])
    assert_same_rows(
        bi.run_report("product_breakdown", sales, top_n=1),
        [(1, "x.csv", 900.0, 6, 150.0, 6), (2, "y.csv", 675.0, 6, 112.5, 6)],
    )


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("stock_levels", {}),
        ("top_customers", {"metric": "margin"}),
        ("top_customers", {"metric": "entity_id"}),
        ("top_sales", {"top_n": -1}),
    ],
)
def test_invalid_report_requests_raise_value_error(sales, name, parameters):
    with pytest.raises(ValueError):
        bi.run_report(name, sales, **parameters)


def test_rejected_requests_are_listed_with_reasons(spark):
    report_names = ["top_sales", "top_customers", "Top_Sales", None]
    rows = [
        (request_id, name, 0, "Margin", None, None, None)
        for request_id, name in enumerate(report_names)
    ]
    rejected_df = requests.find_rejected_requests(
        spark.createDataFrame(rows, SCHEMAS["report_requests"])
    )
    assert_same_rows(
        rejected_df.select("request_id", "refusal"),
        [(1, "unknown metric"), (2, "not a named report"), (3, "not a named report")],
    )


def test_date_bounds_are_optional(spark):
    dates_sql = "array('2024-01-01', '2024-01-31 23:59:59', '2024-02-01', NULL)"
    facts_df = gold.build_facts(spark.sql(f"SELECT explode({dates_sql}) AS date"))
    bounds = [(None, None), ("2024-01-31", None), (None, date(2024, 1, 31))]
    bounds.append(("2024-02-01", "2024-01-01"))
    assert [bi.filter_sales_by_date(facts_df, *pair).count() for pair in bounds] == [
        4,
        2,
        2,
        0,
    ]


def test_semantic_model_accepts_only_declared_names(spark, sales, store):
    with store.commit() as commit:
        gold_job.write_gold(commit, sales)
    model = SemanticModel.from_store(store)
    counts_df = model.measure(gold.FACTS, ["transaction_count"], by=["entity_id"])
    assert_same_rows(counts_df, [("A", 6), ("B", 3), ("C", 3)])
    assert_same_rows(model.measure(gold.DIMENSION), [(3,)])
    model.register_views()
    assert (
        spark.sql("SELECT sum(daily_revenue) FROM mtr_daily_metrics").first()[0] == 1575
    )
    for invalid_args in (
        ("sales",),
        (gold.FACTS, ["entity_count"]),
        (gold.FACTS, [], ["source_file"]),
    ):
        with pytest.raises(ValueError, match="unknown"):
            model.measure(*invalid_args)


def test_each_bundle_writes_separate_files_listed_in_its_summary(sales, store):
    previous_summary = bundle.export_bundle(sales.filter("name = 'C'"), store).first()
    bundle.export_bundle(sales, store, run_time=NOW)
    (file,) = Path(*store.locations(bundle.SUMMARY)).glob("*.json")
    summary = json.loads(file.read_text())
    assert (summary["export_date"], summary["fact_sales_rows"]) == (
        "2026-01-01 00:00:00",
        12,
    )
    formats = [
        next(Path(path).glob("part-*")).suffix for path in summary["exports"].values()
    ]
    assert formats == [".parquet"] * 4 + [".json", ".csv", ".csv", ".json"]
    assert not set(previous_summary.exports) & set(summary["exports"].values())
    assert store.spark.read.parquet(previous_summary.exports[gold.FACTS]).count() == 3
