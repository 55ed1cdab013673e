"""Sales reports by store, product and calendar period.

Each report aggregates the facts before any join or window function. Window partitions then hold at
most one row per day or month, even when sales are skewed toward one store or customer.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.dates import format_period
from cupel.functions.text import normalize
from cupel.layers import gold
from cupel.operators.dedup import keep_first
from cupel.operators.ranking import quantize_metric, rank_top_n_per_group

UNKNOWN_LABEL = "UNKNOWN"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_QUANTILE_ACCURACY = 2_000


def by_district_and_category(
    facts_df: DataFrame, stores_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate revenue by district, category and quarter.

    Stores and products are deduplicated by ID, keeping the first row. ``facts_df`` must include
    ``store_id`` and ``product_id``.
    """
    districts_df = keep_first(stores_df, ["store_id"]).select("store_id", "district")
    quarter = format_period(F.col("transaction_date"), "quarter").alias("period")
    return (
        facts_df.groupBy("store_id", "product_id", quarter)
        .agg(*gold.total_aggregates())
        .join(districts_df, "store_id", "left")
        .join(_build_product_lookup(products_df, "category"), "product_id", "left")
        .fillna(UNKNOWN_LABEL, ["district", "category"])
        .groupBy("district", "category", "period")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("transactions").alias("transaction_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def top_products(
    facts_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's top products by revenue. Unmatched products have a null name."""
    totals_df = facts_df.groupBy("store_id", "product_id").agg(*gold.total_aggregates())
    ranked_df = rank_top_n_per_group(
        totals_df,
        ["store_id"],
        [quantize_metric("revenue").desc(), "product_id"],
        top_n,
    )
    return ranked_df.join(
        _build_product_lookup(products_df, "product_name"), "product_id", "left"
    ).selectExpr(
        "store_id",
        "rank",
        "product_id",
        "product_name",
        "revenue AS total_revenue",
        "transactions AS transaction_count",
    )


def daily_store_totals(facts_df: DataFrame) -> DataFrame:
    """Aggregate totals by store and ``day``. Days without sales are omitted."""
    by_day = gold.filter_dated_facts(facts_df).groupBy(
        "store_id", F.expr("transaction_date AS day")
    )
    return by_day.agg(*gold.total_aggregates())


def store_calendar(facts_df: DataFrame) -> DataFrame:
    """Return daily totals per store with a seven-day moving average of revenue.

    Gaps between a store's first and last sale are zero-filled, so the average spans calendar days.
    """
    day_before_next_sale = (
        F.lead("day").over(Window.partitionBy("store_id").orderBy("day")) - 1
    )
    rolling_window = (
        Window.partitionBy("store_id").orderBy("metric_date").rowsBetween(-6, 0)
    )
    return (
        daily_store_totals(facts_df)
        .withColumn("quiet_until", F.coalesce(day_before_next_sale, F.col("day")))
        .selectExpr("*", "explode(sequence(0, datediff(quiet_until, day))) AS days_on")
        .selectExpr(
            "store_id",
            "date_add(day, days_on) AS metric_date",
            "if(days_on = 0, revenue, 0) AS daily_revenue",
            "if(days_on = 0, transactions, 0) AS transaction_count",
        )
        .withColumn("revenue_7day_avg", F.avg("daily_revenue").over(rolling_window))
    )


def monthly_entity_totals(facts_df: DataFrame) -> DataFrame:
    """Aggregate totals by entity and active ``month``, and add each entity's ``first_month``."""
    return (
        gold.filter_dated_facts(facts_df)
        .groupBy("entity_id", F.expr("trunc(transaction_date, 'month') AS month"))
        .agg(*gold.total_aggregates())
        .withColumn("first_month", F.min("month").over(Window.partitionBy("entity_id")))
    )


def by_month(facts_df: DataFrame) -> DataFrame:
    """Return monthly revenue, active and new entity counts, growth and year-to-date revenue."""
    monthly_df = (
        monthly_entity_totals(facts_df)
        .groupBy("month")
        .agg(
            *gold.rollup_aggregates(),
            F.expr("count(*) AS active_entities"),
            F.expr("count_if(month = first_month) AS new_entities"),
        )
    )
    previous_month = F.lag(F.struct("month", "revenue")).over(Window.orderBy("month"))
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    is_comparable = (
        "before.month = add_months(month, -1) AND round(before.revenue, 2) <> 0"
    )
    return monthly_df.withColumn("before", previous_month).select(
        format_period(F.col("month"), "month").alias("period"),
        F.expr("revenue AS total_revenue"),
        F.expr("transactions AS transaction_count"),
        "active_entities",
        "new_entities",
        F.expr(f"if({is_comparable}, revenue / before.revenue, NULL) AS growth_ratio"),
        F.sum("revenue").over(ytd_window).alias("revenue_year_to_date"),
    )


def amount_quantiles(
    receipts_df: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of non-null Silver receipt amounts per store and month.

    Each is an observed amount within 0.05% of the true rank. Sketches are merged across tasks.
    """
    month = format_period(F.col("sale_date").cast("date"), "month")
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        receipts_df.withColumn("period", month)
        .dropna(subset=["period", "amount"])
        .groupBy("store_id", "period")
        .agg(F.count("*").alias("amount_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def _build_product_lookup(products_df: DataFrame, attribute_col: str) -> DataFrame:
    deduped_df = keep_first(products_df, ["product_id"])
    return deduped_df.select(
        "product_id", normalize(F.col(attribute_col)).alias(attribute_col)
    )
