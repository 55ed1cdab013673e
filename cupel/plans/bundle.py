"""Export the BI dashboard bundle: four Gold tables, four reports and an export summary."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import timestamp_literal, utc_now
from cupel.layers import gold
from cupel.layers.gold import DAILY_METRICS, DIMENSION, FACTS, LIFETIME_VALUE
from cupel.reports import bi
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.formats import CSV, JSON
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import Commit, TableStore

EXPORTS = (FACTS, DIMENSION, DAILY_METRICS, LIFETIME_VALUE, *bi.REPORTS)
SUMMARY = "bi_export_summary"

_TOP_SALES_LENGTH, _TOP_CUSTOMERS_LENGTH = 20, 15

_ROW_COUNT_TABLES = {
    "gold_rows": LIFETIME_VALUE,
    "fact_sales_rows": FACTS,
    "customers": DIMENSION,
    "daily_metrics": DAILY_METRICS,
    "top_sales_count": bi.TOP_SALES,
    "top_customers_count": bi.TOP_CUSTOMERS,
}


def export_bundle(
    silver_df: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the bundle from a stored Silver table and return its single-row summary.

    Each run writes to new directories, listed in the summary. Earlier output is left unchanged.
    """
    run_time = run_time or utc_now()
    facts_df = gold.build_facts(silver_df, roles)
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace(FACTS, facts_df),
            lambda: commit.replace(DAILY_METRICS, gold.compute_daily_metrics(facts_df)),
            lambda: commit.replace(
                bi.SOURCE_BREAKDOWN, bi.source_breakdown(facts_df), JSON
            ),
            lambda: _export_entities(commit, facts_df, run_time),
        )
        return commit.replace(SUMMARY, _build_summary(commit, run_time), JSON)


def _export_entities(commit: Commit, facts_df: DataFrame, run_time: datetime) -> None:
    """Write the five exports derived from entity aggregates, shuffling the facts only once."""
    entities_df = materialize(gold.aggregate_by_entity(facts_df), "entities")
    summary_df = gold.stamp(gold.build_entity_summary(entities_df), run_time)
    top_customers_df = bi.top_by_metric(
        summary_df, "total_revenue", _TOP_CUSTOMERS_LENGTH
    )
    run_concurrently(
        facts_df.sparkSession,
        lambda: commit.replace(DIMENSION, gold.build_entity_dimension(entities_df)),
        lambda: commit.replace(
            LIFETIME_VALUE, gold.compute_lifetime_value(entities_df)
        ),
        lambda: commit.replace(
            bi.TOP_SALES, bi.top_sales(summary_df, _TOP_SALES_LENGTH), JSON
        ),
        lambda: commit.replace(bi.TOP_CUSTOMERS, top_customers_df, CSV),
        lambda: commit.replace(
            bi.SALES_BY_PERIOD, bi.period_summary(summary_df, "month"), CSV
        ),
    )


def _build_summary(commit: Commit, run_time: datetime) -> DataFrame:
    """Build the export summary, computing every metric from the written files."""
    null_exprs = ["double(NULL) AS revenue", "double(NULL) AS average"]
    metric_cols = {
        LIFETIME_VALUE: ["entity_lifetime_value", "average_transaction_value"]
    }
    export_dfs = [
        commit.read(name).selectExpr(f"'{name}'", *metric_cols.get(name, null_exprs))
        for name in _ROW_COUNT_TABLES.values()
    ]
    locations = [F.lit(commit.locations(name)[0]).alias(name) for name in EXPORTS]
    return (
        reduce(DataFrame.union, export_dfs)
        .toDF("export", "revenue", "average")
        .agg(
            timestamp_literal(run_time).alias("export_date"),
            *[
                F.expr(f"count_if(export = '{name}') AS {count_col}")
                for count_col, name in _ROW_COUNT_TABLES.items()
            ],
            F.expr("coalesce(sum(revenue), 0D) AS total_revenue"),
            F.expr("avg(average) AS avg_transaction"),
            F.lit(len(EXPORTS)).alias("files_exported"),
            F.lit(commit.store.root).alias("export_location"),
            F.struct(*locations).alias("exports"),
        )
    )
