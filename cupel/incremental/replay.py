"""Repair quarantined rows with null keys and replay them into Silver and Gold."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT, KEPT_ROW_ORDER, ROW_ORDER, column
from cupel.functions.dates import utc_now
from cupel.functions.text import normalize, anchor_padded_pattern
from cupel.functions.validation import EMAIL_PATTERN
from cupel.layers import gold, silver
from cupel.operators.joins import lookup_join
from cupel.plans import gold_job, silver_job
from cupel.plans.exports import refresh_text_exports
from cupel.roles import EMAIL_NAME, Roles
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import Commit, TableStore

REPLAYED_TABLE = "silver_replayed_records"
UNRESOLVED = "unresolved"
DUPLICATE = "duplicate"
READMITTED = "readmitted"

_ADDRESS = "_address"
_OWNER = "_owner"
_OLD_KEY = "_old_key"


def fill_from_email(rows: DataFrame, people: DataFrame, key: str) -> DataFrame:
    """Fill a null ``key`` when the row's email address matches exactly one id in ``people``.

    Only well-formed addresses are matched, ignoring case and surrounding whitespace.
    """
    email = F.col(EMAIL_NAME)
    normalized_email = F.when(
        email.rlike(anchor_padded_pattern(EMAIL_PATTERN)), normalize(email)
    )
    email_lookup_df = (
        people.select(normalized_email.alias(_ADDRESS), column(key).alias(_OWNER))
        .dropna()
        .groupBy(_ADDRESS)
        .agg(F.when(F.min(_OWNER) == F.max(_OWNER), F.min(_OWNER)).alias(_OWNER))
        .dropna()
    )
    normalized_df = rows.withColumn(_ADDRESS, normalized_email)
    joined_df = lookup_join(
        normalized_df, materialize(email_lookup_df, "owners"), [_ADDRESS], ROW_ORDER
    )
    return joined_df.withColumn(key, F.coalesce(column(key), _OWNER)).drop(
        _ADDRESS, _OWNER
    )


def replay_quarantine(
    store: TableStore,
    bronze_df: DataFrame,
    repair_fn: Callable[[DataFrame], DataFrame],
    options: silver.CleaningOptions = silver.DEFAULT_OPTIONS,
    run_time: datetime | None = None,
) -> None:
    """Fill null keys in quarantined rows with ``repair_fn`` and reprocess the repaired rows.

    ``bronze_df`` and ``options`` must match the published run, whose medians impute missing values.
    Rows with a complete key are added to Silver and Gold unless they duplicate a published or
    earlier repaired row. The rest stay quarantined with an updated reason. Published rows never
    change, all tables are updated in one commit, and a replay with no new repairs is a no-op.
    """
    store.refresh()
    _, roles = silver_job.read_silver(store)
    if not roles.keys:
        raise ValueError(f"Silver in {store.root} has no key columns to repair")
    repaired_df = materialize(_repair_null_keys(store, roles, repair_fn), "repaired")
    if REPLAYED_TABLE in store and repaired_df.isEmpty():
        return
    non_null_key_df = bronze_df.filter(
        silver.null_key_reason(bronze_df.schema, roles.keys).isNull()
    )
    classified_df = silver.classify_rows(
        repaired_df,
        roles,
        options,
        earlier=store.read_span(silver_job.MERGED, repaired_df.select(INGESTED_AT)),
        fills=silver.compute_medians(non_null_key_df, roles.imputed, options),
    )
    with store.commit() as commit:
        _publish(commit, classified_df, roles, run_time or utc_now())
        refresh_text_exports(commit)


def build_replay_report(store: TableStore) -> DataFrame:
    """Report current keys, ``outcome`` and ``kept_row_order`` for rows ingested with a null key.

    Readmitted rows also include their other Silver columns.
    """
    _, roles = silver_job.read_silver(store)
    outcome = F.lit(UNRESOLVED).alias("outcome")
    unresolved_df = _read_null_key_rows(store).select(ROW_ORDER, *roles.keys, outcome)
    return store.read(REPLAYED_TABLE).unionByName(
        unresolved_df, allowMissingColumns=True
    )


def _read_null_key_rows(store: TableStore) -> DataFrame:
    return store.read(silver_job.REJECTED).filter(F.isnull(KEPT_ROW_ORDER))


def _repair_null_keys(
    store: TableStore, roles: Roles, repair_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    key = F.struct(*map(column, roles.keys))
    quarantined_df = silver.drop_rejection_columns(
        _read_null_key_rows(store)
    ).withColumn(_OLD_KEY, key)
    return repair_fn(quarantined_df).filter(key != F.col(_OLD_KEY)).drop(_OLD_KEY)


def _publish(
    commit: Commit, classified_df: DataFrame, roles: Roles, run_time: datetime
) -> None:
    readmitted_df, rejected_df = silver_job.append_triaged(commit, classified_df)
    replayed_ids_df = readmitted_df.select(ROW_ORDER).union(
        rejected_df.select(ROW_ORDER)
    )
    unchanged_df = commit.read(silver_job.REJECTED).join(
        replayed_ids_df, ROW_ORDER, "left_anti"
    )
    duplicates_df = rejected_df.filter(F.isnotnull(KEPT_ROW_ORDER)).select(
        ROW_ORDER, *roles.keys, KEPT_ROW_ORDER, F.lit(DUPLICATE).alias("outcome")
    )
    outcomes_df = readmitted_df.withColumn("outcome", F.lit(READMITTED))

    def update_gold() -> None:
        if gold.FACTS in commit:
            commit.append(gold.FACTS, gold.build_facts(readmitted_df, roles))
        if gold.DIMENSION in commit:
            gold_job.write_summaries(commit, commit.read(gold.FACTS), run_time)

    run_concurrently(
        classified_df.sparkSession,
        update_gold,
        lambda: commit.replace(
            silver_job.REJECTED, rejected_df.unionByName(unchanged_df)
        ),
        lambda: commit.append(
            REPLAYED_TABLE,
            outcomes_df.unionByName(duplicates_df, allowMissingColumns=True),
        ),
        lambda: silver_job.write_quality_summary(commit, run_time),
    )
