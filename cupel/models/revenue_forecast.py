"""Forecast each store's daily revenue as level x weekday factor x growth.

A single store's daily revenue is too noisy to estimate more than its level, an exponentially
weighted mean. Growth and weekly seasonality are pooled across stores, and a store's own seasonality
gains weight as its sales grow. Fitting uses only aggregations, so all stores are fitted at once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28

# Weights decay per whole week so that all weekdays are weighted equally.
_LEVEL_DECAY = 0.5 ** (1 / 17)
_GROWTH_DECAY = 0.5 ** (1 / 4)
# Number of recent transactions at which store and chain-wide seasonality get equal weight.
_STORE_PATTERN_SHRINKAGE = 2_000


def forecast_revenue(
    daily_totals: DataFrame, cutoff: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue after ``cutoff`` for each store with history, using sales up to then.

    ``daily_totals`` is the materialized output of :func:`cupel.reports.sales.daily_store_totals`.
    ``baseline_revenue`` is the store's revenue on the same weekday in the last week of history.
    """
    history = daily_totals.withColumn("ago", F.datediff(F.lit(cutoff), "day")).filter(
        "ago >= 0"
    )

    def sum_by_weekday(expression: str) -> str:
        sums = [f"sum(if(ago % 7 = {offset}, {expression}, 0D))" for offset in range(7)]
        return f"array({', '.join(sums)})"

    weight = f"pow({_LEVEL_DECAY}D, ago DIV 7)"
    store_stats = history.groupBy("store_id").agg(
        F.expr(f"{_weighted_weekly_mean_sql(_LEVEL_DECAY)} AS level"),
        F.expr(f"{_weighted_weekly_mean_sql(_GROWTH_DECAY)} AS recent_level"),
        F.expr(f"sum({weight} * transactions) AS evidence"),
        F.expr(f"{sum_by_weekday(f'{weight} * greatest(revenue, 0)')} AS weekdays"),
        F.expr(f"sum({weight} * greatest(revenue, 0)) AS all_weekdays"),
        F.expr(f"{sum_by_weekday('if(ago < 7, revenue, 0D)')} AS last_week"),
    )
    growth, *chain_shares = store_stats.selectExpr(
        "least(greatest(nvl(try_divide(sum(recent_level), sum(level)), 1D), 0.5D), 2D)",
        *[
            f"nvl(try_divide(sum(weekdays[{offset}]), sum(all_weekdays)), 1 / 7)"
            for offset in range(7)
        ],
    ).first()

    offset = F.expr("pmod(-ahead, 7)")
    chain_share = F.lit(chain_shares)[offset]
    store_share = F.coalesce(
        F.try_divide(F.col("weekdays")[offset], "all_weekdays"), chain_share
    )
    store_weight = F.expr(f"evidence / (evidence + {_STORE_PATTERN_SHRINKAGE})")
    forecast = (
        F.col("level")
        * growth
        * (chain_share + store_weight * (store_share - chain_share))
    )
    return store_stats.selectExpr(
        "*", f"explode(sequence(1, {int(days)})) AS ahead"
    ).select(
        "store_id",
        F.date_add(F.lit(cutoff), "ahead").alias("forecast_date"),
        F.col("last_week")[offset].alias("baseline_revenue"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
    )


def evaluate_forecast(forecasts: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return one row with the total squared error of the forecast and of the baseline."""
    actuals = daily_totals.selectExpr("store_id", "day AS forecast_date", "revenue")
    return forecasts.join(actuals, ["store_id", "forecast_date"], "left").selectExpr(
        "count(*) AS forecasts",
        "sum(pow(forecast_revenue - nvl(revenue, 0), 2)) AS squared_error",
        "sum(pow(baseline_revenue - nvl(revenue, 0), 2)) AS baseline_squared_error",
    )


def _weighted_weekly_mean_sql(decay: float) -> str:
    """Build SQL for the exponentially weighted mean weekly revenue since the store's first sale.

    Weeks without sales count as 0.
    """
    total_weight = f"(1 - pow({decay}D, max(ago) DIV 7 + 1)) / (1 - {decay}D)"
    return f"sum(pow({decay}D, ago DIV 7) * revenue) / ({total_weight})"
