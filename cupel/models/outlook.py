"""Predict each entity's churn probability and revenue for the next quarter.

The model is trained on the last quarter of history, with features as of that quarter's start. A
logistic regression predicts churn (no purchases). Expected revenue is retention probability x the
entity's purchase rate x its average spend, calibrated to match the training quarter's total.
"""

import math
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.storage.scratch import materialize

HORIZON_DAYS = 92

# Short histories are noisy, so smooth them with a prior of inactive days and average purchases.
_PRIOR_DAYS, _PRIOR_PURCHASES = 30, 20

# The last feature is the expected number of purchases since the latest one, at the entity's rate.
_FEATURES = (
    "ln(history_transactions)",
    "if(history_transactions = 1, 1D, 0D)",
    "log1p(recent_transactions)",
    "log1p(recency_days)",
    "log1p(age_days)",
    f"log1p(recency_days * history_transactions / (age_days - recency_days + {_PRIOR_DAYS}))",
)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class OutlookModel:
    """Logistic regression coefficients, average purchase amount and revenue calibration factor."""

    intercept: float
    weights: list[float]
    average_purchase: float
    correction: float = 1.0

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``predicted_revenue`` columns.

        ``features_df`` is the output of :func:`build_entity_features`.
        """
        terms = [
            f"({weight!r}D) * {feature}"
            for weight, feature in zip(self.weights, _FEATURES)
        ]
        log_odds = " + ".join([f"({self.intercept!r}D)", *terms])
        purchases = (
            f"{HORIZON_DAYS} * history_transactions / (age_days + {_PRIOR_DAYS})"
        )
        avg_spend = (
            f"(history_revenue + {_PRIOR_PURCHASES} * ({self.average_purchase!r}D))"
            f" / (history_transactions + {_PRIOR_PURCHASES})"
        )
        revenue = f"{self.correction!r}D * (1 - churn_probability) * {purchases} * {avg_spend}"
        with_churn = features_df.selectExpr(
            "*", f"1 / (1 + exp(-({log_odds}))) AS churn_probability"
        )
        return with_churn.selectExpr(
            "*", f"greatest({revenue}, 0D) AS predicted_revenue"
        )


def build_entity_features(facts: DataFrame, cutoff: date) -> DataFrame:
    """Build one row of point-in-time features per entity with facts on or before ``cutoff``.

    ``next_transactions`` and ``next_revenue`` cover the following quarter. They are targets for
    training and evaluation, and are never used in scoring.
    """
    history_filter = "FILTER (WHERE days_ago >= 0)"
    recent_filter = f"FILTER (WHERE days_ago BETWEEN 0 AND {HORIZON_DAYS - 1})"
    target_filter = "FILTER (WHERE days_ago < 0)"
    return (
        facts.filter(F.col("transaction_date") <= cutoff + timedelta(HORIZON_DAYS))
        .withColumn("days_ago", F.datediff(F.lit(cutoff), "transaction_date"))
        .groupBy("entity_id")
        .agg(
            F.expr(f"count(*) {history_filter} AS history_transactions"),
            F.expr(
                f"double(sum(transaction_amount) {history_filter}) AS history_revenue"
            ),
            F.expr(f"min(days_ago) {history_filter} AS recency_days"),
            F.expr("max(days_ago) AS age_days"),
            F.expr(f"count(*) {recent_filter} AS recent_transactions"),
            F.expr(
                f"nvl(sum(transaction_amount) {recent_filter}, 0D) AS recent_revenue"
            ),
            F.expr(f"count(*) {target_filter} AS next_transactions"),
            F.expr(f"nvl(sum(transaction_amount) {target_filter}, 0D) AS next_revenue"),
        )
        .filter("history_transactions > 0")
    )


def fit_outlook(facts: DataFrame, cutoff: date) -> OutlookModel:
    """Fit the model on facts dated on or before ``cutoff``, ignoring later and undated facts."""
    train_df = materialize(
        build_entity_features(facts, cutoff - timedelta(HORIZON_DAYS)), "training"
    )
    num_churned, num_retained, average_purchase = train_df.selectExpr(
        "count_if(next_transactions = 0)",
        "count_if(next_transactions > 0)",
        "nvl(sum(history_revenue) / sum(history_transactions), 0D)",
    ).first()
    if num_churned and num_retained:
        examples = train_df.select(
            array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
            F.expr("double(next_transactions = 0) AS label"),
        )
        lr_model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(examples)
        weights = lr_model.coefficients.toArray().tolist()
        model = OutlookModel(lr_model.intercept, weights, average_purchase)
    else:
        model = OutlookModel(
            math.log((num_churned + 1) / (num_retained + 1)), [], average_purchase
        )
    ratio = (
        "nvl(try_divide(greatest(sum(next_revenue), 0D), sum(predicted_revenue)), 1D)"
    )
    return replace(model, correction=model.score(train_df).selectExpr(ratio).first()[0])


def evaluate_revenue_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the absolute error of the model and of a previous-quarter baseline."""
    return predictions.selectExpr(
        "count(*) AS entities",
        "sum(abs(predicted_revenue - next_revenue)) AS absolute_error",
        "sum(abs(recent_revenue - next_revenue)) AS baseline_absolute_error",
        "sum(predicted_revenue) AS predicted_total",
        "sum(next_revenue) AS actual_total",
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the model's ROC AUC and MSE, and the best constant predictor's MSE.

    Scores are grouped into 10,000 bins before ranking to bound the window size.
    """
    bins = (
        predictions.selectExpr(
            "churn_probability AS score", "double(next_transactions = 0) AS churned"
        )
        .groupBy(F.expr(f"floor(score * {_SCORE_BINS}) AS bin"))
        .agg(
            F.expr("sum(churned) AS gone"),
            F.expr("sum(1 - churned) AS stayed"),
            F.expr("sum(pow(score - churned, 2)) AS squares"),
        )
        .selectExpr("*", "sum(stayed) OVER (ORDER BY bin) - stayed / 2 AS stayed_below")
    )
    return bins.selectExpr(
        "bigint(nvl(sum(gone + stayed), 0)) AS entities",
        "try_divide(sum(gone * stayed_below), sum(gone) * sum(stayed)) AS area_under_curve",
        "sum(squares) / sum(gone + stayed) AS mean_squared_error",
        "sum(gone) * sum(stayed) / pow(sum(gone + stayed), 2) AS constant_mean_squared_error",
    )
