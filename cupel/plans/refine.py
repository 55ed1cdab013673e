"""Pipeline entry points that process raw input through Bronze, Silver and Gold.

All three return a manifest of the stored tables and share the same run options. ``stop_after`` ends
the run after the given layer. Rerunning with the same store resumes after the last completed layer.
Changes to input or settings rebuild the affected layers, and ``rebuild`` forces a rebuild.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import LINEAGE_COLUMNS, ROW_ORDER, column
from cupel.functions.dates import utc_now
from cupel.functions.inference import parse_as
from cupel.layers import any_layout, bronze, bronze_uploads, gold, layouts, silver
from cupel.operators.column_types import infer_types
from cupel.plans import bronze_job, gold_job, run_history, silver_job
from cupel.plans.exports import MANIFEST, deliver
from cupel.plans.runs import BRONZE, GOLD, SILVER, run_layers, list_stale_tables
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.formats import PARQUET, validate_format
from cupel.storage.manifest import build_manifest
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore

# Identify a record's source. These columns are kept in Silver but excluded from role inference.
_RECORD_KEY_COLUMNS = ("upload_id", "row_no")


def refine_tables(
    sources: Sequence[bronze.Source],
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    *,
    options: silver.CleaningOptions = silver.DEFAULT_OPTIONS,
    batch_time: datetime | None = None,
    source_system: str = bronze.DEFAULT_SOURCE_SYSTEM,
    file_format: str = PARQUET,
    stop_after: str = GOLD,
    rebuild: str | None = None,
) -> DataFrame:
    """Process ``(name, table)`` pairs as one batch. Explicit roles override inferred ones."""
    validate_format(file_format)
    batch_time = batch_time or utc_now()
    with_lineage_dfs = [bronze.stamp(df, name, batch_time) for name, df in sources]
    roles = roles.resolve(bronze.union_sources(store.spark, with_lineage_dfs).schema)
    ordered_sources = bronze.assign_row_order(sources, roles.order)
    builders = {
        BRONZE: lambda commit: bronze_job.write_tables(
            commit, ordered_sources, batch_time, source_system, file_format
        ),
        SILVER: lambda commit: silver_job.write_silver(
            commit,
            store.read(bronze_job.MERGED),
            roles,
            options,
            file_format,
            batch_time,
        ),
        GOLD: lambda commit: gold_job.write_gold(
            commit, store.read(silver_job.MERGED), roles, batch_time, file_format
        ),
    }
    schemas = [(name, df.dtypes) for name, df in sources]
    settings = {
        BRONZE: (schemas, roles.order, source_system, file_format),
        SILVER: (roles, options),
    }
    has_input_changed = partial(bronze_job.tables_changed, store, sources)
    run_layers(store, builders, settings, has_input_changed, stop_after, rebuild)
    return _publish_manifest(store)


def refine_uploads(
    uploads: DataFrame,
    store: TableStore,
    roles: Roles = INFERRED_ROLES,
    *,
    column_types: Mapping[str, str] | None = None,
    required_column: str | None = None,
    options: silver.CleaningOptions = silver.DEFAULT_OPTIONS,
    run_time: datetime | None = None,
    file_format: str = PARQUET,
    stop_after: str = GOLD,
    rebuild: str | None = None,
) -> DataFrame:
    """Process uploaded files as one table, unioned by lowercase header name.

    Every upload is ingested into Bronze. If ``required_column`` is set, only uploads containing it
    reach Silver. ``column_types`` selects the columns to keep and declares each as ``bigint``,
    ``double``, ``boolean`` or ``string``. If omitted, all columns are kept and their types are
    inferred from the data. Every run that reaches Gold is appended to the store's run history.
    """
    run_time = run_time or utc_now()

    def build_silver(commit: Commit) -> None:
        typed_df = _read_typed_records(
            store.read(bronze_job.MERGED), column_types, required_column
        )
        resolved_roles = roles.resolve(typed_df.drop(*_RECORD_KEY_COLUMNS).schema)
        silver_job.write_silver(
            commit, typed_df, resolved_roles, options, file_format, run_time
        )

    def build_gold(commit: Commit) -> None:
        silver_df = store.read(silver_job.MERGED).drop(*_RECORD_KEY_COLUMNS)
        gold_job.write_gold(commit, silver_df, roles, run_time, file_format)

    builders = {SILVER: build_silver, GOLD: build_gold}
    settings = {SILVER: (roles, options, column_types, required_column)}
    _run_from_uploads(
        uploads, store, builders, settings, file_format, stop_after, rebuild
    )
    if stop_after != GOLD:
        return _publish_manifest(store)
    return _publish_manifest(store, partial(run_history.record_run, run_time=run_time))


def refine_separately(
    uploads: DataFrame,
    store: TableStore,
    run: str = layouts.PER_BATCH,
    *,
    summary_only: bool = False,
    run_time: datetime | None = None,
    file_format: str = PARQUET,
    stop_after: str = GOLD,
    rebuild: str | None = None,
) -> DataFrame:
    """Process each batch of uploads, or each file with ``PER_UPLOAD``, as an independent run.

    No configuration is needed: each run gets its own inferred types and roles, quality summary,
    Gold tables and KPIs, keyed by the column named by ``run``. A run without facts has no KPIs.
    With ``summary_only``, Gold contains only the entity summaries.
    """
    run_time = run_time or utc_now()

    def build_silver(commit: Commit) -> None:
        blocks_df = store.read(bronze_job.BLOCKS)
        silver_job.write_silver_with_inferred_schema(
            commit, blocks_df, run, run_time, file_format
        )

    def build_gold(commit: Commit) -> None:
        silver_df = store.read(silver_job.MERGED)
        if summary_only:
            facts_df = gold.build_facts(silver_df, any_layout.FACT_ROLES, keep=[run])
            commit.replace(gold.ENTITY_SUMMARY, gold.summarize_facts(facts_df, [run]))
            deliver(commit, [gold.ENTITY_SUMMARY], file_format)
        else:
            gold_job.write_gold(
                commit, silver_df, any_layout.FACT_ROLES, run_time, file_format, [run]
            )

    builders = {SILVER: build_silver, GOLD: build_gold}
    settings = {SILVER: run, GOLD: summary_only}
    _run_from_uploads(
        uploads, store, builders, settings, file_format, stop_after, rebuild
    )
    return _publish_manifest(store)


def _run_from_uploads(
    uploads: DataFrame,
    store: TableStore,
    builders: Mapping[str, Callable[[Commit], object]],
    settings: Mapping[str, object],
    file_format: str,
    stop_after: str,
    rebuild: str | None,
) -> None:
    validate_format(file_format)
    build_bronze = partial(
        bronze_job.write_uploads, uploads=uploads, file_format=file_format
    )
    has_input_changed = partial(bronze_job.uploads_changed, store, uploads)
    builders = {BRONZE: build_bronze, **builders}
    settings = {BRONZE: [file_format], **settings}
    run_layers(store, builders, settings, has_input_changed, stop_after, rebuild)


def _publish_manifest(
    store: TableStore, *extra_actions: Callable[[Commit], object]
) -> DataFrame:
    """Publish the manifest of all layer tables, flagging those that belong to a stale layer."""
    table_names = [
        name for name in store.names if name not in (MANIFEST, *run_history.TABLES)
    ]
    with store.commit() as commit:
        manifest_df, *_ = run_concurrently(
            store.spark,
            lambda: commit.replace(
                MANIFEST, build_manifest(store, table_names, list_stale_tables(store))
            ),
            *[partial(action, commit) for action in extra_actions],
        )
    return manifest_df


def _read_typed_records(
    merged_df: DataFrame,
    column_types: Mapping[str, str] | None,
    required_column: str | None,
) -> DataFrame:
    """Apply column types on read, so each Silver pass parses only the columns it needs."""
    data_cols = bronze_uploads.get_data_columns(merged_df)
    if required_column is not None:
        merged_df = bronze_uploads.filter_by_source_column(merged_df, required_column)
    if column_types is None:
        source_cols = (
            data_cols
            if required_column is None
            else bronze_uploads.collect_source_columns(merged_df)
        )
        column_types = infer_types(merged_df, source_cols)
    typed_cols = [
        parse_as(
            column(name) if name in data_cols else F.lit(None).cast("string"), dtype
        ).alias(name)
        for name, dtype in column_types.items()
    ]
    return merged_df.select(
        *_RECORD_KEY_COLUMNS, *typed_cols, *LINEAGE_COLUMNS, ROW_ORDER
    )
