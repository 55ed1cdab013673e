"""Write the Silver layer: merged rows, valid and invalid splits, quarantine and quality summary."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.columns import INGESTED_AT, IS_VALID
from cupel.functions.dates import utc_now
from cupel.layers import any_layout, silver
from cupel.plans.exports import deliver, with_export_timestamp, write_manifest
from cupel.plans.runs import SILVER, STALE, get_layer_status
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.formats import PARQUET
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore

MERGED = "silver_merged"
VALID = "silver_valid_records"
INVALID = "silver_invalid_records"
REJECTED = "silver_rejected_records"
QUALITY_SUMMARY = "silver_quality_summary"
COLUMN_ROLES = "silver_column_roles"
RUN_OUTCOMES = "silver_run_outcomes"

ROLES_MARK = "silver_roles"
_RUN_MARK = "silver_run_column"

_KEPT_SUBFOLDERS = {
    MERGED: "silver_kept=true",
    VALID: "silver_kept=true/silver_valid=true",
    INVALID: "silver_kept=true/silver_valid=false",
}


def write_silver(
    commit: Commit,
    bronze: DataFrame,
    roles: Roles = INFERRED_ROLES,
    options: silver.CleaningOptions = silver.DEFAULT_OPTIONS,
    file_format: str = PARQUET,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean a Bronze table, write the Silver tables and return the merged rows.

    The resolved column roles are recorded in the store's marks under ``silver_roles``.
    """
    roles = roles.resolve(bronze.schema)
    commit.marks |= {ROLES_MARK: asdict(roles), _RUN_MARK: None}
    classified = silver.classify_rows(bronze, roles, options)
    merged, dropped = _write_by_outcome(commit, classified, F.isnull(silver.DROPPED))
    run_concurrently(
        bronze.sparkSession,
        lambda: commit.replace(REJECTED, silver.select_rejected(dropped)),
        lambda: write_quality_summary(commit, run_time or utc_now()),
    )
    deliver(commit, [MERGED, VALID, INVALID, REJECTED, QUALITY_SUMMARY], file_format)
    return merged


def write_quality_summary(
    commit: Commit, run_time: datetime, runs: DataFrame | None = None
) -> None:
    """Write the Silver quality summary as of this commit, per run if ``runs`` is given."""
    summary = silver.summarize_quality(commit.read(MERGED), runs)
    commit.replace(QUALITY_SUMMARY, with_export_timestamp(summary, run_time))


def read_silver(
    store: TableStore, run: int | datetime | str | None = None
) -> tuple[DataFrame, Roles]:
    """Return the stored Silver rows and the column roles that reports should use.

    If uploads were processed separately, ``run`` selects one run by batch time or upload ID.
    By default all runs are read. Raises ``ValueError`` if the layer is stale.
    """
    if ROLES_MARK not in store.marks:
        raise KeyError(f"{store.root} holds no Silver layer")
    if get_layer_status(store)[SILVER] == STALE:
        raise ValueError(f"Silver in {store.root} is stale; refine again first")
    df = store.read(MERGED)
    run_column = store.marks.get(_RUN_MARK)
    if run is not None:
        if not run_column:
            raise ValueError(f"{store.root} holds one run only")
        run_value = F.lit(str(run)).cast(df.schema[run_column].dataType)
        df = df.filter(df[run_column] == run_value)
    return df, Roles(**store.marks[ROLES_MARK])


def append_silver(commit: Commit, bronze: DataFrame, roles: Roles) -> None:
    """Clean new rows from a feed and append them to the Silver and quarantine tables.

    New rows are deduplicated against stored rows. Only stored rows from the same ingestion batches
    are read for this check.
    """
    store = commit.store
    existing = (
        store.read_span(MERGED, bronze.select(INGESTED_AT)) if MERGED in store else None
    )
    _, rejected = append_triaged(
        commit, silver.classify_rows(bronze, roles, earlier=existing)
    )
    commit.append(REJECTED, rejected)


def append_triaged(
    commit: Commit, classified: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the retained rows to the Silver tables and return ``(retained, rejected)``."""
    retained, dropped = _write_by_outcome(
        commit, classified, F.isnull(silver.DROPPED), append=True
    )
    return retained, silver.select_rejected(dropped)


def write_silver_with_inferred_schema(
    commit: Commit,
    blocks: DataFrame,
    run_column: str,
    run_time: datetime,
    file_format: str = PARQUET,
) -> DataFrame:
    """Write Silver from stored blocks, inferring and recording column types and roles per run."""
    commit.marks |= {ROLES_MARK: asdict(any_layout.FACT_ROLES), _RUN_MARK: run_column}
    classified, column_roles = any_layout.classify_records(blocks, run_column)
    merged, dropped = _write_by_outcome(
        commit, classified, F.col("outcome") == any_layout.KEPT
    )
    run_concurrently(
        blocks.sparkSession,
        lambda: commit.replace(COLUMN_ROLES, column_roles),
        lambda: commit.replace(REJECTED, dropped),
        lambda: commit.replace(
            RUN_OUTCOMES,
            any_layout.summarize_run_outcomes(merged.union(dropped), run_column),
        ),
        lambda: write_quality_summary(
            commit, run_time, column_roles.select(run_column)
        ),
    )
    deliver(
        commit,
        [MERGED, REJECTED, COLUMN_ROLES, RUN_OUTCOMES, QUALITY_SUMMARY],
        file_format,
    )
    return merged


def publish_silver(
    df: DataFrame, store: TableStore, file_format: str = PARQUET
) -> DataFrame:
    """Publish a Silver table as four separate outputs and return their manifest.

    The outputs are all rows, valid rows, invalid rows and the quality summary. Empty splits are
    not written. The manifest is written last, so it also serves as a completion marker.
    """
    valid, invalid = silver.split_by_validity(df)
    summary = with_export_timestamp(silver.summarize_quality(df), utc_now())
    with store.commit() as commit:

        def write_split(name: str, split: DataFrame) -> None:
            if split.isEmpty():
                commit.leave_empty(name, split.schema)
            else:
                commit.replace(name, split, file_format)

        run_concurrently(
            store.spark,
            lambda: commit.replace(MERGED, df, file_format),
            lambda: write_split(VALID, valid),
            lambda: write_split(INVALID, invalid),
            lambda: commit.replace(QUALITY_SUMMARY, summary, file_format),
        )
    return write_manifest(store, [MERGED, VALID, INVALID, QUALITY_SUMMARY])


def _write_by_outcome(
    commit: Commit, classified: DataFrame, is_retained: Column, append: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write each row once, partitioned by outcome, and return ``(retained, dropped)``.

    The partitions of retained rows are registered as the merged, valid and invalid tables.
    """
    partition_columns = {
        "silver_kept": is_retained,
        "silver_valid": is_retained & F.col(IS_VALID),
    }
    path = commit.write_split("silver_rows", classified, partition_columns)
    silver_schema = StructType(
        [field for field in classified.schema if field.name != silver.DROPPED]
    )
    for name, subfolder in _KEPT_SUBFOLDERS.items():
        commit.attach(name, f"{path}/{subfolder}", silver_schema, append)
    retained = commit.read_folder(f"{path}/{_KEPT_SUBFOLDERS[MERGED]}", silver_schema)
    return retained, commit.read_folder(f"{path}/silver_kept=false", classified.schema)
