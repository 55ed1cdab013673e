"""Withdraw bad source files from published Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import ROW_ORDER, SOURCE_FILE, column
from cupel.functions.dates import utc_now
from cupel.incremental import daily
from cupel.layers import gold
from cupel.operators.joins import lookup_join
from cupel.plans import gold_job
from cupel.plans.exports import refresh_text_exports
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import Commit, TableStore

WITHDRAWN_FILES = "gold_withdrawn_files"
WITHDRAWN_DAYS = "gold_withdrawn_days"

_DELETED_ROWS = "_lost_rows"


def withdraw_files(store: TableStore, files: DataFrame) -> None:
    """Delete the facts for each ``source_file`` in ``files`` and rebuild the affected aggregates.

    The daily metrics, and the entity tables if present, will match a full rebuild without those
    files. These tables and the fact table are rewritten, so withdrawn rows are physically removed
    from their directories. Deleted row counts are recorded per file and per day.
    """
    store.refresh()
    facts = store.read(gold.FACTS)
    counts_by_file_and_day = facts.groupBy(SOURCE_FILE, "transaction_date").count()
    withdrawn_counts = materialize(
        counts_by_file_and_day.join(files, SOURCE_FILE, "left_semi"), "withdrawn"
    )
    if WITHDRAWN_FILES in store and withdrawn_counts.isEmpty():
        return
    row_count = F.sum("count").alias("row_count")
    daily_counts = (
        gold.filter_dated_facts(withdrawn_counts)
        .groupBy(F.expr("transaction_date AS metric_date"))
        .agg(row_count)
    )
    with store.commit() as commit:
        withdrawn_files, withdrawn_days = run_concurrently(
            store.spark,
            lambda: commit.append(
                WITHDRAWN_FILES, withdrawn_counts.groupBy(SOURCE_FILE).agg(row_count)
            ),
            lambda: commit.append(WITHDRAWN_DAYS, daily_counts),
        )
        flagged_facts = lookup_join(
            facts,
            withdrawn_files.toDF(SOURCE_FILE, _DELETED_ROWS),
            [SOURCE_FILE],
            ROW_ORDER,
        )
        remaining_facts = flagged_facts.filter(F.isnull(_DELETED_ROWS)).select(
            *map(column, facts.columns)
        )
        _rebuild_summaries(
            commit,
            commit.replace(gold.FACTS, remaining_facts),
            withdrawn_days.select("metric_date"),
        )
        refresh_text_exports(commit)


def build_withdrawal_report(store: TableStore) -> DataFrame:
    """Return withdrawn counts and current metrics for every date that has or had facts."""
    withdrawn_by_date = store.read(WITHDRAWN_DAYS).groupBy("metric_date")
    return (
        withdrawn_by_date.agg(F.sum("row_count").alias("withdrawn_transactions"))
        .join(store.read(gold.DAILY_METRICS), "metric_date", "full")
        .select(
            "metric_date",
            "withdrawn_transactions",
            "transaction_count",
            "daily_revenue",
            "daily_active_entities",
        )
        .fillna(0)
    )


def _rebuild_summaries(
    commit: Commit, remaining_facts: DataFrame, affected_dates: DataFrame
) -> None:
    if group_cols := commit.marks.get(gold_job.WITHIN_MARK):
        gold_job.write_summaries(commit, remaining_facts, utc_now(), group_cols)
        return
    daily.rebuild_dates(commit, remaining_facts, affected_dates)
    if gold.DIMENSION in commit:
        gold_job.write_entity_tables(commit, remaining_facts, utc_now())
