"""Check physical plans for scalability: scans, shuffles, join strategies and pushdown."""

import re

import pytest

from cupel.operators.sizes import repartition_small_input
from cupel.queries.catalog import QUERIES


@pytest.fixture
def plan(spark, data_dir, capsys, as_if_large, configure):
    """Return a function that captures a query's physical plan under large-table settings."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(name: str) -> str:
        QUERIES[name].run(spark, f"{data_dir}/sf0.001").explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_keyless_totals", 0),
        ("silver_date_rule", 0),
        ("bi_sales_by_date_range", 0),
        ("bi_top_sales", 1),
        ("bi_source_breakdown", 1),
        ("gold_valid_only_summary", 1),
        ("semantic_fact_measures", 1),
        ("silver_coercion_losses", 1),
        ("bronze_column_profile", 2),
        ("store_calendar_moving_average", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(plan, name, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|InArrow|InPandas", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "bi_date_range_totals",
        "bi_named_reports",
        "entity_name_variants",
        "impute_price_by_product",
        "orders_with_customer_as_of",
        "orphan_reference_check",
        "sales_by_district_category",
    ],
)
def test_plan_uses_equi_joins_without_forced_broadcast(plan, name):
    plan_text = plan(name)
    assert "Join" in plan_text and not re.search("Cartesian|Broadcast", plan_text)


@pytest.mark.parametrize("name", ["silver_quality_summary", "source_file_preview"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan(name)
    )


def test_date_range_filter_is_pushed_down(plan):
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(sale_date,2024-01-01.*LessThan\(sale_date,"
    assert re.search(pushdown_pattern, plan("bi_sales_by_date_range"))


def test_report_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("bi_top_sales")
    assert (
        "ReadSchema: struct<customer_name:string,amount:double,is_valid_record:boolean>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text


def test_repartitions_small_input_but_not_tiny_or_large(spark):
    tiny_df = spark.range(10)
    large_df = spark.range(10**9)
    assert (
        repartition_small_input(tiny_df, "id") is tiny_df
        and repartition_small_input(large_df, "id") is large_df
    )
    small_df = spark.range(0, 150_000, 1, 1)
    cores = spark.sparkContext.defaultParallelism
    assert repartition_small_input(small_df, "id").rdd.getNumPartitions() == min(
        cores, 4
    )
