"""Entity reports: revenue distribution, cohort retention and active entity counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import IS_VALID
from cupel.functions.dates import PERIOD_FORMATS, explode_periods, format_period
from cupel.layers import gold
from cupel.operators.ordered import with_running_totals
from cupel.reports.sales import monthly_entity_totals

# 2**14 registers: about 8 KB per daily sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def revenue_by_validity(facts: DataFrame) -> DataFrame:
    """Split each entity's Gold revenue into the amounts from valid and invalid rows."""
    valid = f"FILTER (WHERE {IS_VALID})"
    invalid = f"FILTER (WHERE NOT {IS_VALID})"
    return facts.groupBy("entity_id").agg(
        F.expr(f"count(*) {valid} AS valid_count"),
        F.expr(f"nvl(sum(transaction_amount) {valid}, 0) AS valid_revenue"),
        F.expr(f"avg(transaction_amount) {valid} AS average_valid_transaction"),
        F.expr(f"max(transaction_date) {valid} AS last_valid_date"),
        F.expr(f"count(*) {invalid} AS invalid_count"),
        F.expr(f"nvl(sum(transaction_amount) {invalid}, 0) AS invalid_revenue"),
    )


def revenue_ranking(facts: DataFrame) -> DataFrame:
    """Rank all entities by revenue, with a cumulative share to show revenue concentration.

    Totals are rounded to cents and summed as decimals to avoid floating-point drift.
    """
    total_sql = "cast(bround(cast(sum(transaction_amount) AS decimal(30,6)), 2) AS decimal(26,2))"
    entities = facts.groupBy("entity_id").agg(F.expr(f"{total_sql} AS revenue"))
    measures = {"rank": F.lit(1), "cumulative": F.col("revenue")}
    return with_running_totals(
        entities, [F.desc("revenue"), "entity_id"], measures
    ).selectExpr(
        "entity_id",
        "rank",
        "double(revenue) AS total_revenue",
        "double(cumulative) AS cumulative_revenue",
        "try_divide(double(cumulative), double(cumulative_overall)) AS cumulative_share",
    )


def retention(facts: DataFrame) -> DataFrame:
    """Compute retention and revenue for each monthly cohort by months since first purchase."""
    return (
        monthly_entity_totals(facts)
        .groupBy(
            format_period(F.col("first_month"), "month").alias("cohort"),
            F.expr("int(months_between(month, first_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_entities"), F.sum("revenue").alias("revenue"))
        .selectExpr(
            "*", "max(active_entities) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr(
            "cohort",
            "months_since",
            "cohort_size",
            "active_entities",
            "active_entities / cohort_size AS retention",
            "revenue",
        )
    )


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build one bounded-size row per day with a transaction count and HyperLogLog entity sketch."""
    # Hash first because the sketch ignores empty strings and would miss an empty entity name.
    sketch = F.hll_sketch_agg(F.xxhash64("entity_id"), _SKETCH_BITS)
    by_day = gold.filter_dated_facts(facts).groupBy(
        F.expr("transaction_date AS metric_date")
    )
    return by_day.agg(
        F.count("*").alias("transaction_count"), sketch.alias("entity_sketch")
    )


def estimate_active_entities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active entities per day, month, quarter and year from daily sketches."""
    approx = F.hll_sketch_estimate(F.hll_union_agg("entity_sketch"))
    return (
        sketches.select(
            "*", explode_periods(F.col("metric_date"), list(PERIOD_FORMATS))
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            approx.alias("active_entities"),
        )
    )
