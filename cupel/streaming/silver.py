"""Silver tables built from a stream of Bronze rows.

Imputation is disabled because medians would depend on micro-batch boundaries.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.columns import ERROR_REASON, INGESTED_AT, IS_VALID, ROW_ORDER
from cupel.layers import silver
from cupel.operators.dedup import keep_first
from cupel.plans.silver_job import append_silver
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore
from cupel.streaming import sink

LATEST_VALID = "silver_latest_valid"
REJECTED_UPDATES = "silver_refused_updates"


def clean_rows(
    bronze: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows to Silver, and quarantine duplicates and rows with null keys.

    Deduplication keeps the first row to arrive. Later rows are checked against the stored table,
    reading only the relevant ingestion batches, which avoids unbounded streaming state.
    """
    roles = replace(roles, imputed=()).resolve(bronze.schema)

    return sink.start(
        bronze, store, "clean_rows", partial(append_silver, roles=roles), interval
    )


def keep_latest_valid(
    updates: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid record per key, keeping the first row within an ingestion batch.

    Updates may arrive out of order. Those that are invalid or have a null key are quarantined.
    """
    roles = replace(roles, imputed=()).resolve(updates.schema)
    if not roles.keys:
        raise ValueError("records cannot be kept current without a key")
    keys = list(roles.keys)

    def upsert_latest(commit: Commit, valid_df: DataFrame) -> None:
        candidates_df = valid_df.withColumn("_is_stored", F.lit(False))
        if LATEST_VALID in store:
            existing_df = store.lookup(LATEST_VALID, valid_df.select(keys))
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("_is_stored", F.lit(True))
            )
        latest_df = keep_first(candidates_df, keys, [F.desc(INGESTED_AT), ROW_ORDER])
        commit.upsert(
            LATEST_VALID, latest_df.filter("NOT _is_stored").drop("_is_stored"), keys
        )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        valid_df, rejected_df = silver.split_by_validity(batch_df)
        run_concurrently(
            store.spark,
            lambda: upsert_latest(commit, valid_df),
            lambda: commit.append(REJECTED_UPDATES, rejected_df),
        )

    return sink.start(
        _validate(updates, roles), store, "keep_latest_valid", process_batch, interval
    )


def _validate(updates: DataFrame, roles: Roles) -> DataFrame:
    """Clean and validate rows without deduplicating, also flagging null keys as invalid."""
    flagged_df = updates.withColumn(
        "_no_key", silver.null_key_reason(updates.schema, roles.keys)
    )
    validation_columns = {
        IS_VALID: F.col(IS_VALID) & F.isnull("_no_key"),
        ERROR_REASON: F.coalesce("_no_key", ERROR_REASON),
    }
    return (
        silver.clean(flagged_df, replace(roles, keys=()))
        .withColumns(validation_columns)
        .drop("_no_key")
    )
