"""Incrementally maintain exact daily metrics with late-arriving data.

Distinct entity counts are not additive across increments, so each (date, entity) pair is stored
when first seen and an increment counts only new pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT, IS_VALID
from cupel.incremental.batches import apply_new_batches
from cupel.layers import gold
from cupel.operators.dedup import keep_first
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.store import Commit, TableStore

ACTIVE_DAYS = "gold_active_days"
REVISIONS_TABLE = "mtr_daily_revisions"
CURRENT = "mtr_daily_current"

_TOTAL_COLUMNS = (
    "daily_active_entities",
    "daily_revenue",
    "transaction_count",
    "valid_records",
)


def add_facts(commit: Commit, facts: DataFrame) -> None:
    """Add previously unprocessed facts, in any order, to the stored daily metrics.

    Only changed rows are written, including dates whose trend depends on a changed date.
    """
    partials_df = _compute_deltas(commit, facts).drop(INGESTED_AT)
    if gold.DAILY_METRICS in commit.store:
        partials_df = partials_df.union(
            commit.read(gold.DAILY_METRICS).select(partials_df.columns)
        )
    totals_df = partials_df.groupBy("metric_date").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    daily_df = gold.with_trend(totals_df)
    if gold.DAILY_METRICS in commit.store:
        daily_df = daily_df.subtract(commit.read(gold.DAILY_METRICS))
    commit.upsert(gold.DAILY_METRICS, daily_df, ["metric_date"])


def rebuild_dates(commit: Commit, facts: DataFrame, dates_df: DataFrame) -> None:
    """Recompute each ``metric_date`` in ``dates_df``, removing dates that have no facts.

    The number of dates is bounded, so they are broadcast and the table is fully overwritten.
    """
    affected_facts_df = facts.join(
        F.broadcast(dates_df), F.expr("transaction_date = metric_date"), "left_semi"
    )
    rebuilt_df = gold.aggregate_by_date(affected_facts_df)
    unchanged_df = commit.read(gold.DAILY_METRICS).join(
        dates_df, "metric_date", "left_anti"
    )
    totals_df = rebuilt_df.union(unchanged_df.select(rebuilt_df.columns))
    commit.replace(gold.DAILY_METRICS, gold.with_trend(totals_df))


def restate(
    store: TableStore, increment_df: DataFrame, roles: Roles = INFERRED_ROLES
) -> None:
    """Apply complete Silver batches, oldest first, logging the revised daily totals per batch.

    The revisions table is append-only. The current table holds each date's latest revision.
    """

    def merge(commit: Commit, df: DataFrame) -> None:
        deltas_df = _compute_deltas(commit, gold.build_facts(df, roles))
        previous_df = store.read(CURRENT) if CURRENT in store else None
        revisions_df = commit.append(
            REVISIONS_TABLE, _build_revisions(deltas_df, previous_df)
        )
        latest_df = keep_first(revisions_df, ["metric_date"], [F.desc("revision")])
        commit.upsert(
            CURRENT,
            latest_df.select("metric_date", "revision", *_TOTAL_COLUMNS),
            ["metric_date"],
        )

    apply_new_batches(store, REVISIONS_TABLE, increment_df, merge, oldest_first=True)


def _compute_deltas(commit: Commit, facts: DataFrame) -> DataFrame:
    """Store new (date, entity) pairs and return additive metric deltas tagged by date and batch."""
    sales_df = gold.filter_dated_facts(facts).withColumnsRenamed(
        {"transaction_date": "metric_date", "ingestion_timestamp": INGESTED_AT}
    )
    activity_keys = ["metric_date", "entity_id"]
    activity_df = sales_df.groupBy(activity_keys).agg(
        F.min(INGESTED_AT).alias(INGESTED_AT)
    )
    if ACTIVE_DAYS in commit.store:
        existing_df = commit.store.read_span(
            ACTIVE_DAYS, sales_df.select("metric_date")
        )
        activity_df = activity_df.join(existing_df, activity_keys, "left_anti")
    new_activity_df = commit.append(ACTIVE_DAYS, activity_df)
    delta_keys = ["metric_date", INGESTED_AT]
    return (
        sales_df.selectExpr(
            *delta_keys, "0L", "double(transaction_amount)", "1L", f"bigint({IS_VALID})"
        )
        .union(new_activity_df.selectExpr(*delta_keys, "1L", "0D", "0L", "0L"))
        .toDF(*delta_keys, *_TOTAL_COLUMNS)
    )


def _build_revisions(deltas_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Compute running totals per date, one row per batch, starting from the previous totals."""
    batch_totals_df = deltas_df.groupBy("metric_date", INGESTED_AT).agg(
        F.lit(1).alias("revision"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
    )
    if previous_df is not None:
        batch_totals_df = batch_totals_df.unionByName(
            previous_df, allowMissingColumns=True
        )
    running_window = Window.partitionBy("metric_date").orderBy(
        F.asc_nulls_first(INGESTED_AT)
    )
    return batch_totals_df.select(
        "metric_date",
        INGESTED_AT,
        F.sum("revision").over(running_window).cast("int").alias("revision"),
        F.col("transaction_count").alias("added_transactions"),
        F.col("daily_revenue").alias("added_revenue"),
        *[F.sum(name).over(running_window).alias(name) for name in _TOTAL_COLUMNS],
    ).filter(F.isnotnull(INGESTED_AT))
