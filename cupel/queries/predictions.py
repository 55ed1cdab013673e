"""Models trained on receipts. The last weeks of 2024 are held out for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.columns import ROW_ORDER
from cupel.plans import predictions
from cupel.queries.common import new_store, build_receipt_facts
from cupel.sources.feeds import read_feed

QUARTER_CUTOFF = date(2024, 9, 30)
FOUR_WEEK_CUTOFF = date(2024, 12, 3)


def entity_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by frequency, value and tenure (5 = highest value)."""
    return predictions.segment_entities(
        build_receipt_facts(spark, sf_dir), new_store(spark, "segments")
    )


def lifetime_value_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's revenue for the quarter after the cutoff."""
    return _predict_outlook(spark, sf_dir).select(
        "entity_id", "history_revenue", "predicted_revenue"
    )


def entity_churn_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's probability of making no purchase in the quarter after the cutoff."""
    return _predict_outlook(spark, sf_dir).select(
        "entity_id", "history_transactions", "recency_days", "churn_probability"
    )


def daily_revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each store's daily revenue for the four weeks after the cutoff."""
    facts = build_receipt_facts(spark, sf_dir, "store_id")
    return predictions.forecast_stores(
        facts, new_store(spark, "forecast"), FOUR_WEEK_CUTOFF
    )


def learned_amount_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each receipt's amount from product, store and quantity, and impute missing values."""
    receipts = read_feed(spark, sf_dir, "silver_receipts")
    test_start_date = QUARTER_CUTOFF + timedelta(days=1)
    imputed = predictions.estimate_amounts(
        receipts, new_store(spark, "amounts"), test_start_date
    )
    return imputed.select(ROW_ORDER, "is_imputed", "predicted_amount", "filled_amount")


def _predict_outlook(spark: SparkSession, folder: str) -> DataFrame:
    facts = build_receipt_facts(spark, folder)
    return predictions.predict_next_quarter(
        facts, new_store(spark, "outlook"), QUARTER_CUTOFF
    )
