"""Audit log of completed upload runs, with their input files and output metrics."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import EXPORTED_AT
from cupel.functions.dates import timestamp_literal
from cupel.layers import gold
from cupel.plans import bronze_job, silver_job
from cupel.sources import uploads
from cupel.sources.decoding import INGESTED
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit

RUN_HISTORY, RUN_FILES = TABLES = ("run_history", "run_files")

_LAST_RUN_KEY = "last_run_no"


def record_run(commit: Commit, run_time: datetime) -> None:
    """Append a run to the history, with metrics computed from the stored layers.

    The row contains a 1-based ``run_no``, ``run_time``, counts of files added and removed since the
    previous run, Bronze and quarantine row counts, the quality summary and the KPIs. A modified
    file counts as both added and removed. The KPIs are null if there are no facts.
    """
    store = commit.store
    run_no = commit.marks[_LAST_RUN_KEY] = commit.marks.get(_LAST_RUN_KEY, 0) + 1
    current_files_df = uploads.files(store.read(bronze_job.BLOCKS)).select(
        F.lit(run_no).alias("run_no"),
        "upload_id",
        "file_name",
        "version",
        "status",
        "row_count",
    )
    previous_files_df = (
        store.read(RUN_FILES).filter(F.col("run_no") == run_no - 1)
        if run_no > 1
        else None
    )
    metric_dfs = [
        _count_file_changes(current_files_df, previous_files_df),
        current_files_df.selectExpr(
            f"count_if(status = '{INGESTED}') AS files_ingested",
            "coalesce(sum(row_count), 0) AS bronze_rows",
        ),
        store.read(silver_job.REJECTED).selectExpr("count(*) AS rejected_rows"),
        store.read(silver_job.QUALITY_SUMMARY).drop(EXPORTED_AT),
        store.read(gold.KPIS).drop(EXPORTED_AT),
    ]
    all_metrics_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    run_record_df = all_metrics_df.agg(
        F.lit(run_no).alias("run_no"),
        timestamp_literal(run_time).alias("run_time"),
        *[F.max(name).alias(name) for name in all_metrics_df.columns],
    )
    run_concurrently(
        store.spark,
        lambda: commit.append(RUN_HISTORY, run_record_df),
        lambda: commit.append(RUN_FILES, current_files_df),
    )


def _count_file_changes(
    current_df: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    if previous_df is None:
        return current_df.selectExpr("count(*) AS files_added", "0L AS files_removed")
    return (
        current_df.alias("now")
        .join(previous_df.alias("before"), "version", "full")
        .selectExpr(
            "count_if(before.run_no IS NULL) AS files_added",
            "count_if(now.run_no IS NULL) AS files_removed",
        )
    )
