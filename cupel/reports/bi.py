"""The standard dashboard reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cupel.columns import SOURCE_FILE
from cupel.functions.dates import REPORT_GRAINS, explode_periods
from cupel.layers import gold
from cupel.operators.ranking import rank_top_n
from cupel.roles import INFERRED_ROLES, Roles

TOP_SALES = "top_sales"
TOP_CUSTOMERS = "top_customers"
SALES_BY_PERIOD = "sales_by_period"
SOURCE_BREAKDOWN = "product_breakdown"
REPORTS = (TOP_SALES, TOP_CUSTOMERS, SALES_BY_PERIOD, SOURCE_BREAKDOWN)

ENTITY_METRICS = (
    "total_revenue",
    "transaction_count",
    "average_transaction",
    "quality_score",
)

DEFAULT_TOP_N = 10
DEFAULT_TOP_SOURCES = 100


def top_by_metric(
    summary: DataFrame, metric: str = "total_revenue", top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top N entities by any numeric column. The column name is case-insensitive."""
    metrics = [
        f.name.lower() for f in summary.schema if isinstance(f.dataType, NumericType)
    ]
    if metric.lower() not in metrics:
        raise ValueError(f"unknown metric {metric!r}; choose from {metrics}")
    return rank_top_n(summary, metric, "entity_id", top_n)


def top_sales(summary: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top N entities by revenue."""
    return top_by_metric(
        summary.select("entity_id", *ENTITY_METRICS), "total_revenue", top_n
    )


def cohort_summaries(
    summary: DataFrame, grains: tuple[str, ...] = REPORT_GRAINS
) -> DataFrame:
    """Aggregate entity counts and lifetime revenue by first-seen period.

    For the revenue earned within a period, use :func:`cupel.reports.sales.by_month` instead.
    """
    return (
        summary.filter("first_seen IS NOT NULL")
        .select(explode_periods(F.col("first_seen"), grains), "total_revenue")
        .groupBy("grain", "period")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.count("*").alias("customer_count"),
            F.avg("total_revenue").alias("avg_revenue_per_customer"),
        )
    )


def period_summary(summary: DataFrame, period: str = "month") -> DataFrame:
    """Summarize cohorts by ``month`` or ``quarter``; any other period falls back to year."""
    return cohort_summaries(
        summary, (period if period in REPORT_GRAINS else "year",)
    ).drop("grain")


def source_breakdown(facts: DataFrame, top_n: int = DEFAULT_TOP_SOURCES) -> DataFrame:
    """Rank the top N source files by sales. Dashboards label each file as a ``product``."""
    source_totals = (
        facts.filter(F.isnotnull(SOURCE_FILE))
        .groupBy(SOURCE_FILE)
        .agg(*gold.total_aggregates())
        .selectExpr(
            f"{SOURCE_FILE} AS product",
            "revenue AS total_sales",
            "transactions AS transaction_count",
            "revenue / transactions AS average_transaction",
            "valid AS valid_records",
        )
    )
    return rank_top_n(source_totals, "total_sales", "product", top_n)


def filter_sales_by_date(
    facts: DataFrame,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
) -> DataFrame:
    """Filter facts by optional, inclusive date bounds. Setting either bound drops null dates."""
    if start_date:
        facts = facts.filter(
            F.col("transaction_date") >= F.lit(start_date).cast("date")
        )
    if end_date:
        facts = facts.filter(F.col("transaction_date") <= F.lit(end_date).cast("date"))
    return facts


def run_report(
    name: str,
    silver: DataFrame,
    *,
    top_n: int = DEFAULT_TOP_N,
    metric: str = "total_revenue",
    period: str = "month",
    roles: Roles = INFERRED_ROLES,
) -> DataFrame:
    """Run one of ``REPORTS`` on Silver data, ignoring parameters that do not apply to it."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {REPORTS}")
    facts = gold.build_facts(silver, roles)
    if name == SOURCE_BREAKDOWN:
        return source_breakdown(facts)
    summary = gold.summarize_facts(facts)
    if name == SALES_BY_PERIOD:
        return period_summary(summary, period)
    return (
        top_sales(summary, top_n)
        if name == TOP_SALES
        else top_by_metric(summary, metric, top_n)
    )
