"""Reconcile row counts and amounts across layers to detect data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import ERROR_REASON, INGESTED_AT, IS_VALID, column
from cupel.functions.numbers import as_number
from cupel.layers import silver
from cupel.operators.stacking import union_by_name
from cupel.storage.store import Commit

RECONCILIATION = "layer_reconciliation"

# Floating-point sums depend on order, so allow this error relative to the sum of absolute amounts.
_TOLERANCE = 1e-9
_MAX_REPORTED_BATCHES = 10

_METRIC_COLUMNS = (
    "bronze_rows",
    "null_key_rows",
    "duplicate_rows",
    "valid_rows",
    "invalid_rows",
    "fact_rows",
    "bronze_amount",
    "rejected_amount",
    "gold_revenue",
)
_INVARIANTS = (
    "bronze_rows = null_key_rows + duplicate_rows + fact_rows",
    "fact_rows = valid_rows + invalid_rows",
    f"abs(bronze_amount - rejected_amount - gold_revenue) <= {_TOLERANCE} * turnover",
)


class ReconciliationError(Exception):
    """Raised when a batch's row counts or amounts do not match across layers."""


def reconcile(
    commit: Commit,
    bronze_df: DataFrame,
    rejected_df: DataFrame,
    cleaned_df: DataFrame,
    facts_df: DataFrame,
    amount_col: str,
) -> DataFrame:
    """Write and return each layer's row counts and amounts per batch.

    Each metric is computed from the layer it describes. Raises :class:`ReconciliationError`, listing
    the failed batches, if Bronze does not equal quarantine plus Gold, or Gold does not match Silver.
    """
    contributions_df = _build_row_contributions(
        bronze_df, rejected_df, cleaned_df, facts_df, amount_col
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*_METRIC_COLUMNS, "turnover")
    ]
    metrics_df = commit.replace(
        RECONCILIATION, contributions_df.groupBy(INGESTED_AT).agg(*sum_exprs)
    )
    violations_df = metrics_df.filter(f"NOT ({' AND '.join(_INVARIANTS)})").orderBy(
        INGESTED_AT
    )
    if failed_batches := violations_df.drop("turnover").take(_MAX_REPORTED_BATCHES):
        details = "\n".join(str(batch.asDict()) for batch in failed_batches)
        raise ReconciliationError(
            f"the layers do not add up; the first batches are:\n{details}"
        )
    return metrics_df.drop("turnover")


def _build_row_contributions(
    bronze_df: DataFrame,
    rejected_df: DataFrame,
    cleaned_df: DataFrame,
    facts_df: DataFrame,
    amount_col: str,
) -> DataFrame:
    """Union per-row metric contributions so that a single aggregation covers all four inputs."""

    def to_indicator(condition: Column, name: str) -> Column:
        return condition.cast("bigint").alias(name)

    numeric_amount = as_number(
        column(amount_col), bronze_df.schema[amount_col].dataType
    ).cast("double")
    reason = F.col(ERROR_REASON)
    return union_by_name(
        [
            bronze_df.select(
                INGESTED_AT, numeric_amount.alias("bronze_amount")
            ).selectExpr("*", "1L AS bronze_rows", "abs(bronze_amount) AS turnover"),
            rejected_df.select(
                INGESTED_AT,
                to_indicator(reason.startswith(silver.NULL_KEY), "null_key_rows"),
                to_indicator(reason.endswith(silver.DUPLICATE), "duplicate_rows"),
                numeric_amount.alias("rejected_amount"),
            ),
            cleaned_df.select(
                INGESTED_AT,
                to_indicator(F.col(IS_VALID), "valid_rows"),
                to_indicator(~F.col(IS_VALID), "invalid_rows"),
            ),
            facts_df.selectExpr(
                f"ingestion_timestamp AS {INGESTED_AT}",
                "1L AS fact_rows",
                "double(transaction_amount) AS gold_revenue",
            ),
        ]
    )
