"""Jobs that fit a model and save it with its predictions and evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame

from cupel.columns import ROW_ORDER
from cupel.layers import gold
from cupel.models import amounts, outlook, revenue_forecast, segments
from cupel.models.parameters import save_model
from cupel.reports.sales import daily_store_totals
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize
from cupel.storage.store import TableStore

SEGMENTS = "entity_segments"
OUTLOOK = "entity_outlook"
REVENUE_ERROR = "entity_revenue_error"
CHURN_QUALITY = "entity_churn_quality"
FORECASTS = "store_forecasts"
FORECAST_ERROR = "store_forecast_error"
AMOUNTS = "estimated_amounts"
AMOUNT_ERROR = "estimated_amount_error"


def segment_entities(facts_df: DataFrame, store: TableStore) -> DataFrame:
    """Write and return each entity's segment, and save the model for scoring new entities."""
    features_df = gold.compute_lifetime_value(
        gold.aggregate_by_entity(facts_df)
    ).select("entity_id", *segments.FEATURES)
    features_df = materialize(features_df, "lifetime-values")
    model = segments.fit_segments(features_df)
    with store.commit() as commit:
        save_model(commit, model)
        return commit.replace(SEGMENTS, model.assign(features_df))


def predict_next_quarter(
    facts_df: DataFrame, store: TableStore, cutoff: date
) -> DataFrame:
    """Write and return per-entity churn risk and expected revenue for the quarter after ``cutoff``.

    Any facts already available for that quarter are used only for the two evaluation reports.
    """
    model = outlook.fit_outlook(facts_df, cutoff)
    with store.commit() as commit:
        save_model(commit, model)
        scored_df = commit.replace(
            OUTLOOK, model.score(outlook.build_entity_features(facts_df, cutoff))
        )
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                REVENUE_ERROR, outlook.evaluate_revenue_predictions(scored_df)
            ),
            lambda: commit.replace(
                CHURN_QUALITY, outlook.evaluate_churn_predictions(scored_df)
            ),
        )
    return scored_df


def forecast_stores(facts_df: DataFrame, store: TableStore, cutoff: date) -> DataFrame:
    """Write and return a four-week daily revenue forecast per ``store_id``, a required column."""
    daily_totals_df = materialize(daily_store_totals(facts_df), "store-days")
    with store.commit() as commit:
        forecasts_df = commit.replace(
            FORECASTS, revenue_forecast.forecast_revenue(daily_totals_df, cutoff)
        )
        commit.replace(
            FORECAST_ERROR,
            revenue_forecast.evaluate_forecast(forecasts_df, daily_totals_df),
        )
    return forecasts_df


def estimate_amounts(
    receipts_df: DataFrame, store: TableStore, test_start: date
) -> DataFrame:
    """Write and return each receipt's estimated amount, training on sales before ``test_start``."""
    amounts.fit_amount_model(receipts_df, store, before=test_start)
    input_df = receipts_df.select(
        ROW_ORDER, "store_id", "product_id", "quantity", "sale_date", "amount"
    )
    with store.commit() as commit:
        imputed_df = commit.replace(AMOUNTS, amounts.impute_amounts(input_df, store))
        commit.replace(
            AMOUNT_ERROR,
            amounts.evaluate_amount_model(imputed_df, store, since=test_start),
        )
    return imputed_df
