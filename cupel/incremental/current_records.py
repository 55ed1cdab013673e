"""Silver table of each record's latest version (SCD type 1); corrections overwrite old values."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import ERROR_REASON, INGESTED_AT
from cupel.incremental.batches import apply_new_batches
from cupel.layers import silver
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore

CURRENT_TABLE = "silver_current"
QUARANTINE_TABLE = "silver_current_quarantine"


def merge_batches(
    store: TableStore, increment_df: DataFrame, roles: Roles = INFERRED_ROLES
) -> None:
    """Merge complete Bronze batches, in any order, into the current table.

    A record's current version is its first row in its latest batch, valid or not. Imputation is
    disabled so the result does not depend on how batches are grouped. ``first_ingested`` and
    ``batch_count`` track its first batch and number of batches. Null-key rows are quarantined.
    """
    roles = replace(roles, imputed=()).resolve(increment_df.schema)
    if not roles.keys:
        raise ValueError("records cannot be merged without a key")

    def upsert(commit: Commit, df: DataFrame) -> None:
        versions_df = silver.clean(df, roles).selectExpr(
            "*", f"{INGESTED_AT} AS first_ingested", "1L AS batch_count"
        )
        if CURRENT_TABLE in store:
            keys_df = df.withColumns(
                silver.standardize_columns(df.schema, roles)
            ).select(*roles.keys)
            versions_df = versions_df.unionByName(store.lookup(CURRENT_TABLE, keys_df))
        commit.upsert(
            CURRENT_TABLE, _get_latest_versions(versions_df, roles), roles.keys
        )

    def merge(commit: Commit, df: DataFrame) -> None:
        flagged_df = df.withColumn(
            ERROR_REASON, silver.null_key_reason(df.schema, roles.keys)
        )
        run_concurrently(
            store.spark,
            lambda: upsert(commit, df),
            lambda: commit.append(
                QUARANTINE_TABLE, flagged_df.filter(F.isnotnull(ERROR_REASON))
            ),
        )

    apply_new_batches(store, CURRENT_TABLE, increment_df, merge)


def _get_latest_versions(versions_df: DataFrame, roles: Roles) -> DataFrame:
    """Return the latest version per key. The input has at most one row per key and batch."""
    key_window = Window.partitionBy(*roles.keys).orderBy(F.desc(INGESTED_AT))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = versions_df.withColumns(
        {
            "first_ingested": F.min("first_ingested").over(unbounded_window),
            "batch_count": F.sum("batch_count").over(unbounded_window),
            "_place": F.row_number().over(key_window),
        }
    )
    return ranked_df.filter("_place = 1").drop("_place")
