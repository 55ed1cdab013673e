"""Gold layer: the transaction fact table and its aggregate tables.

Every Silver row becomes a fact, including invalid rows, which count towards revenue and lower their
entity's quality score. All summaries use partial aggregation before the shuffle, so they tolerate
skew by entity or date. With ``group_cols``, a summary is computed separately for each combination
of values in those columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import (
    ERROR_REASON,
    INGESTED_AT,
    IS_VALID,
    LAYER,
    ROW_ORDER,
    SOURCE_FILE,
    column,
)
from cupel.functions.dates import as_timestamp, leading_day, timestamp_literal
from cupel.functions.numbers import as_number
from cupel.layers.silver import with_row_order
from cupel.roles import INFERRED_ROLES, Roles

# Table names used for storage, exports and SQL queries.
FACTS = "fct_sales_transactions"
DIMENSION = "dim_entities"
DAILY_METRICS = "mtr_daily_metrics"
LIFETIME_VALUE = "mtr_entity_lifetime_value"
ENTITY_SUMMARY = "gold_entity_summary"
KPIS = "gold_kpis"

UNKNOWN_ENTITY = "UNKNOWN"
ACQUISITION_COST_RATE = 0.1
TREND_ROWS = 7


def build_facts(
    silver_df: DataFrame, roles: Roles = INFERRED_ROLES, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one transaction per Silver row, passing through the Silver columns named in ``keep``.

    A null entity defaults to ``UNKNOWN`` and a null amount to 0. The transaction ID combines the
    row's batch and row order, so it is deterministic and unique.
    """
    roles = roles.resolve(silver_df.schema)
    silver_df = with_row_order(silver_df, roles)
    schema = silver_df.schema

    def get_column_or_default(name: str, default: bool | str | None) -> Column:
        return column(name) if name and name in schema.names else F.lit(default)

    ingested_at = get_column_or_default(INGESTED_AT, "")
    entity_id = F.coalesce(
        get_column_or_default(roles.entity, None).cast("string"), F.lit(UNKNOWN_ENTITY)
    )
    if roles.date:
        transaction_date = as_timestamp(
            column(roles.date), schema[roles.date].dataType
        ).cast("date")
    else:
        transaction_date = leading_day(ingested_at)
    if roles.amount:
        amount = as_number(column(roles.amount), schema[roles.amount].dataType)
    else:
        amount = F.lit(1.0)
    return silver_df.select(
        ROW_ORDER,
        F.concat_ws("_", F.lit("TXN"), ingested_at, ROW_ORDER).alias("transaction_id"),
        entity_id.alias("entity_id"),
        transaction_date.alias("transaction_date"),
        F.coalesce(amount, F.lit(0)).alias("transaction_amount"),
        get_column_or_default(IS_VALID, True).alias(IS_VALID),
        get_column_or_default(ERROR_REASON, "").alias("quality_flag"),
        ingested_at.alias("ingestion_timestamp"),
        get_column_or_default(SOURCE_FILE, "unknown").alias(SOURCE_FILE),
        *map(column, keep),
    )


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null transaction date."""
    return facts.filter("transaction_date IS NOT NULL")


def total_aggregates() -> list[Column]:
    """Return the additive aggregates ``revenue``, ``transactions`` and ``valid``."""
    return [
        F.expr("sum(transaction_amount) AS revenue"),
        F.expr("count(*) AS transactions"),
        F.expr(f"count_if({IS_VALID}) AS valid"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up :func:`total_aggregates` across groups."""
    return [
        F.expr(f"sum({name}) AS {name}")
        for name in ("revenue", "transactions", "valid")
    ]


def date_range_aggregates() -> list[Column]:
    """Return aggregates for the ``first_date`` and ``last_date`` of a group of facts."""
    return [
        F.expr("min(transaction_date) AS first_date"),
        F.expr("max(transaction_date) AS last_date"),
    ]


def aggregate_by_entity(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the per-entity totals shared by the dimension, lifetime value and summary tables."""
    return facts.groupBy(*group_cols, "entity_id").agg(
        *total_aggregates(),
        *date_range_aggregates(),
        F.expr(f"min_by(ingestion_timestamp, {ROW_ORDER}) AS acquired_in"),
        F.expr("min(ingestion_timestamp) AS first_batch"),
        F.expr("max(ingestion_timestamp) AS last_batch"),
    )


def build_entity_dimension(
    entity_totals: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive stable surrogate keys and ingestion times from :func:`aggregate_by_entity`."""
    return entity_totals.select(
        *keep,
        "entity_id",
        F.expr("'ENT_' || left(sha2(entity_id, 256), 32) AS entity_key"),
        F.expr("entity_id AS entity_name"),
        leading_day(F.col("acquired_in")).alias("entity_acquisition_date"),
        F.expr("transactions AS total_records"),
        F.expr("first_batch AS first_seen"),
        F.expr("last_batch AS last_seen"),
    )


def compute_lifetime_value(
    entity_totals: DataFrame,
    group_cols: Sequence[str] = (),
    cost_rate: float = ACQUISITION_COST_RATE,
) -> DataFrame:
    """Compute lifetime value and tenure from :func:`aggregate_by_entity`.

    Acquisition cost is lifetime value multiplied by ``cost_rate``.
    """
    return entity_totals.selectExpr(
        *group_cols,
        "entity_id",
        "transactions AS total_transactions",
        "revenue AS entity_lifetime_value",
        "revenue / transactions AS average_transaction_value",
        "first_date AS first_transaction_date",
        "last_date AS last_transaction_date",
        "coalesce(datediff(last_date, first_date), 0) AS entity_tenure_days",
        f"revenue * {float(cost_rate)}D AS entity_acquisition_cost",
    )


def build_entity_summary(
    entity_totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize revenue, date range and valid row ratio from :func:`aggregate_by_entity`."""
    return entity_totals.selectExpr(
        *group_cols,
        "entity_id",
        "revenue AS total_revenue",
        "transactions AS transaction_count",
        "revenue / transactions AS average_transaction",
        "first_date AS first_seen",
        "last_date AS last_seen",
        "valid / transactions AS quality_score",
    )


def summarize_facts(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the entity summary directly from the fact table."""
    return build_entity_summary(aggregate_by_entity(facts, group_cols), group_cols)


def stamp(summary: DataFrame, run_time: datetime) -> DataFrame:
    """Add the layer and run timestamp columns to a summary."""
    return summary.withColumns(
        {LAYER: F.lit("gold"), "timestamp": timestamp_literal(run_time)}
    )


def compute_kpis(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute KPIs from an entity summary, returning no rows if it is empty.

    Both averages weight entities equally, regardless of transaction count.
    """
    kpis = summary.groupBy(*group_cols).agg(
        F.expr("count(*) AS total_entities"),
        F.expr("sum(total_revenue) AS total_revenue"),
        F.expr("avg(average_transaction) AS average_transaction"),
        F.expr("sum(transaction_count) AS total_transactions"),
        F.expr("avg(quality_score) AS average_quality_score"),
    )
    return kpis.filter("total_entities > 0")


def aggregate_by_date(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact distinct entity count, revenue and row counts for each date with facts."""
    return (
        filter_dated_facts(facts)
        .groupBy(*group_cols, F.expr("transaction_date AS metric_date"))
        .agg(F.count_distinct("entity_id"), *total_aggregates())
        .toDF(
            *group_cols,
            "metric_date",
            "daily_active_entities",
            "daily_revenue",
            "transaction_count",
            "valid_records",
        )
    )


def with_trend(daily_totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the average transaction value and a seven-row moving average of daily revenue.

    Missing dates are not filled, so the frame may span more than seven calendar days. Each window
    partition holds only one row per day.
    """
    rolling_window = (
        Window.partitionBy(*group_cols)
        .orderBy("metric_date")
        .rowsBetween(1 - TREND_ROWS, 0)
    )
    return daily_totals.withColumns(
        {
            "average_transaction_value": F.expr("daily_revenue / transaction_count"),
            "daily_revenue_7day_avg": F.avg("daily_revenue").over(rolling_window),
        }
    )


def compute_daily_metrics(
    facts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute daily totals with their trend metrics."""
    return with_trend(aggregate_by_date(facts, group_cols), group_cols)
