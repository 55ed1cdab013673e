"""Slowly changing dimension (SCD type 2) that adds a version whenever a batch changes a record."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT
from cupel.incremental.batches import apply_new_batches
from cupel.layers import silver
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.store import Commit, TableStore

HISTORY_TABLE = "dim_history"


def merge_batches(
    store: TableStore,
    increment_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    roles: Roles = INFERRED_ROLES,
) -> None:
    """Merge complete Bronze batches, oldest first, into the history of each ``key``.

    A record's first row in a batch creates a version if any tracked column, after Silver cleaning,
    differs from the previous batch. The superseded version is closed in the same commit.
    """
    roles = replace(roles, keys=[key], imputed=())

    def merge(commit: Commit, df: DataFrame) -> None:
        snapshots_df = silver.clean(df, roles).select(
            key,
            F.expr("int(NULL) AS version_no"),
            *tracked_columns,
            F.col(INGESTED_AT).alias("valid_from")
        )
        if HISTORY_TABLE in store:
            current_df = store.lookup(HISTORY_TABLE, df.select(key)).filter(
                "is_current"
            )
            snapshots_df = snapshots_df.union(current_df.select(snapshots_df.columns))
        commit.upsert(
            HISTORY_TABLE,
            _build_changed_versions(snapshots_df, key, tracked_columns),
            [key, "version_no"],
        )

    apply_new_batches(store, HISTORY_TABLE, increment_df, merge, oldest_first=True)


def _build_changed_versions(
    snapshots_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build versions to upsert from each key's numbered current row and one row per new batch."""
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_columns)
    base_version = F.coalesce(F.first("version_no").over(key_window), F.lit(1))
    return (
        snapshots_df.withColumn(
            "_opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window))
        )
        .filter("_opens")
        .withColumns(
            {
                "_is_new": F.isnull("version_no"),
                "version_no": base_version + F.row_number().over(key_window) - 1,
                "valid_to": F.lead("valid_from").over(key_window),
            }
        )
        .filter("_is_new OR valid_to IS NOT NULL")
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("_opens", "_is_new")
    )
