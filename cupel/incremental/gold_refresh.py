"""Incrementally refresh the fact table and entity summary when transactions are resent.

Min and max dates cannot be retracted by subtraction, so a ledger stored alongside the facts records
each increment's signed deltas per entity and date. Summaries for the affected entities are rebuilt
from that ledger, never from the facts. The ledger is compacted periodically so that it does not
grow with the number of increments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import IS_VALID, ROW_ORDER
from cupel.layers import gold
from cupel.operators.dedup import keep_first
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import Commit, TableStore

ENTITY_LEDGER = "gold_entity_ledger"

_LEDGER_KEY = ["entity_id", "transaction_date", "unit"]


def apply_increment(
    store: TableStore, increment_df: DataFrame, key: str, roles: Roles = INFERRED_ROLES
) -> None:
    """Apply Silver rows in any batching or order, keeping the highest row order per ``key``.

    A superseded version's contribution is retracted, even if it belonged to another entity. The key
    must be non-null, which Silver guarantees.
    """
    store.refresh()
    latest_df = keep_first(
        gold.build_facts(increment_df, roles, keep=[key]), [key], [F.desc(ROW_ORDER)]
    )
    changes_df = latest_df.withColumn("sign", F.lit(1))
    if gold.FACTS in store:
        existing_df = store.lookup(gold.FACTS, increment_df.select(key)).withColumn(
            "sign", F.lit(-1)
        )
        key_window = Window.partitionBy(key).orderBy(F.desc(ROW_ORDER), "sign")
        versions_df = changes_df.unionByName(existing_df).withColumn(
            "wins", F.first("sign").over(key_window)
        )
        changes_df = versions_df.filter("wins = 1").drop("wins")
    changes_df = materialize(changes_df, "changes")
    if gold.FACTS in store and changes_df.isEmpty():
        return
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                gold.FACTS, changes_df.filter("sign = 1").drop("sign"), [key]
            ),
            lambda: _update_summary(commit, changes_df),
        )


def _update_summary(commit: Commit, changes_df: DataFrame) -> None:
    entries = commit.append(ENTITY_LEDGER, _build_ledger_entries(changes_df))
    entity_totals_df = (
        commit.read(ENTITY_LEDGER)
        .join(entries.select("entity_id").distinct(), "entity_id", "left_semi")
        .transform(_compute_balances)
        .withColumn("revenue", F.expr("double(units) * unit"))
        .groupBy("entity_id")
        .agg(*gold.rollup_aggregates(), *gold.date_range_aggregates())
    )
    delete_candidates_df = entries.filter("transactions < 0").select("entity_id")
    commit.upsert(
        gold.ENTITY_SUMMARY,
        gold.build_entity_summary(entity_totals_df),
        ["entity_id"],
        delete_candidates_df,
    )
    if len(commit.locations(ENTITY_LEDGER)) > commit.MAX_CHANGES:
        commit.replace(ENTITY_LEDGER, _compute_balances(commit.read(ENTITY_LEDGER)))


def _build_ledger_entries(changes_df: DataFrame) -> DataFrame:
    """Aggregate signed changes into ledger entries, using decimals so retractions cancel exactly.

    The scale factor ``unit`` is 1, or a power of 10**12 for very large amounts to avoid overflow.
    For an infinite amount, ``unit`` is the amount itself.
    """
    amount = F.col("transaction_amount").cast("double")
    is_finite = F.abs(amount) < float("inf")
    exponent = F.floor(F.log10(F.greatest(F.abs(amount), F.lit(1.0))) / 12)
    unit = F.when(is_finite, F.pow(1e12, exponent)).otherwise(amount)
    scaled_amount = F.col("sign") * F.when(is_finite, amount / F.col("unit")).otherwise(
        1.0
    )
    return (
        changes_df.withColumn("unit", unit)
        .groupBy(_LEDGER_KEY)
        .agg(
            F.sum(scaled_amount.cast("decimal(38,12)")).alias("units"),
            F.expr("sum(sign) AS transactions"),
            F.expr(f"sum(if({IS_VALID}, sign, 0)) AS valid"),
        )
    )


def _compute_balances(entries: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "transactions", "valid")]
    return entries.groupBy(_LEDGER_KEY).agg(*sum_exprs).filter("transactions > 0")
