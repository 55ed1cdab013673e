"""Write the Gold layer: the fact table, entity dimension, two metric tables, summary and KPIs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cupel.functions.dates import utc_now
from cupel.layers import gold
from cupel.plans.exports import deliver, with_export_timestamp
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.formats import PARQUET
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import Commit

ROLES_MARK = "gold_roles"
WITHIN_MARK = "gold_within"

_logger = logging.getLogger(__name__)


def write_gold(
    commit: Commit,
    silver_df: DataFrame,
    roles: Roles = INFERRED_ROLES,
    run_time: datetime | None = None,
    file_format: str = PARQUET,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build and write all Gold tables from a stored Silver table, and return the entity summary.

    The resolved entity, date and amount columns are recorded in the store's ``marks`` metadata
    under ``gold_roles``. Empty input produces empty tables with the usual schemas and logs a
    warning. If ``within`` is given, aggregates are also grouped by those columns.
    """
    roles = roles.resolve(silver_df.schema)
    commit.marks[ROLES_MARK] = {
        "entity": roles.entity,
        "date": roles.date,
        "amount": roles.amount,
    }
    commit.marks[WITHIN_MARK] = list(within)
    _logger.info("Gold reads these columns: %s", commit.marks[ROLES_MARK])
    facts_df = gold.build_facts(silver_df, roles, keep=within)
    run_concurrently(
        silver_df.sparkSession,
        lambda: commit.replace(gold.FACTS, facts_df),
        lambda: write_summaries(commit, facts_df, run_time or utc_now(), within),
    )
    deliver(commit, [gold.ENTITY_SUMMARY, gold.KPIS], file_format)
    return commit.read(gold.ENTITY_SUMMARY)


def write_summaries(
    commit: Commit, facts_df: DataFrame, run_time: datetime, within: Sequence[str] = ()
) -> None:
    """Write every Gold table derived from the fact table."""
    run_concurrently(
        facts_df.sparkSession,
        lambda: commit.replace(
            gold.DAILY_METRICS, gold.compute_daily_metrics(facts_df, within)
        ),
        lambda: write_entity_tables(commit, facts_df, run_time, within),
    )


def write_entity_tables(
    commit: Commit, facts_df: DataFrame, run_time: datetime, within: Sequence[str] = ()
) -> None:
    """Aggregate the facts by entity once, then write the three entity tables and the KPIs."""
    entities_df = materialize(gold.aggregate_by_entity(facts_df, within), "entities")
    summary_df = gold.build_entity_summary(entities_df, within)

    def write_kpis() -> None:
        kpis_df = with_export_timestamp(gold.compute_kpis(summary_df, within), run_time)
        if entities_df.isEmpty():
            _logger.warning("Gold in %s has no rows", commit.store.root)
            commit.leave_empty(gold.KPIS, kpis_df.schema)
        else:
            commit.replace(gold.KPIS, kpis_df)

    run_concurrently(
        facts_df.sparkSession,
        write_kpis,
        lambda: commit.replace(gold.ENTITY_SUMMARY, gold.stamp(summary_df, run_time)),
        lambda: commit.replace(
            gold.DIMENSION, gold.build_entity_dimension(entities_df, within)
        ),
        lambda: commit.replace(
            gold.LIFETIME_VALUE, gold.compute_lifetime_value(entities_df, within)
        ),
    )
