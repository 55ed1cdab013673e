"""Gold metrics computed from a stream of Silver rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.columns import IS_VALID, SOURCE_SYSTEM
from cupel.incremental import daily
from cupel.layers import gold
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.store import Commit, TableStore
from cupel.streaming import sink

QUALITY_MONITOR = "mtr_quality_monitor"

WINDOW_WEEKS = 4
ALERT_THRESHOLD_PERCENT = 85


def keep_daily_metrics(
    silver: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Update daily metrics incrementally, restating past dates for late-arriving rows."""
    facts_df = gold.build_facts(silver, roles).select(
        "entity_id",
        "transaction_date",
        "transaction_amount",
        IS_VALID,
        "ingestion_timestamp",
    )
    return sink.start(facts_df, store, "keep_daily_metrics", daily.add_facts, interval)


def keep_lifetime_values(
    silver: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Update lifetime values incrementally. State is limited to a few aggregates per entity."""
    entity_totals_df = (
        gold.build_facts(silver, roles)
        .groupBy("entity_id")
        .agg(*gold.total_aggregates(), *gold.date_range_aggregates())
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(gold.LIFETIME_VALUE, batch_df, ["entity_id"])

    return sink.start(
        gold.compute_lifetime_value(entity_totals_df),
        store,
        "keep_lifetime_values",
        process_batch,
        interval,
    )


def monitor_quality(
    silver: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    interval: str | None = None,
    alert_below_percent: int = ALERT_THRESHOLD_PERCENT,
) -> StreamingQuery:
    """Track each source system's validity rate over four-week sliding windows starting on Mondays."""
    window_start_exprs = [
        f"trunc(transaction_date, 'week') - {7 * weeks}"
        for weeks in range(WINDOW_WEEKS)
    ]
    window_metrics_df = (
        gold.filter_dated_facts(gold.build_facts(silver, roles, keep=[SOURCE_SYSTEM]))
        .selectExpr(
            "*", f"explode(array({', '.join(window_start_exprs)})) AS window_start"
        )
        .groupBy(SOURCE_SYSTEM, "window_start")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(IS_VALID).alias("valid_records"),
        )
        .withColumns(
            {
                "valid_share": F.expr("valid_records / total_records"),
                "alert": F.col("valid_records") * 100
                < F.col("total_records") * alert_below_percent,
            }
        )
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(QUALITY_MONITOR, batch_df, [SOURCE_SYSTEM, "window_start"])

    return sink.start(
        window_metrics_df, store, "monitor_quality", process_batch, interval
    )
