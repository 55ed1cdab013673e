"""Estimate a receipt's amount as quantity x product unit price x store price level.

Prices are approximate medians, so they are robust to refunds, discounts and data entry errors.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import ROW_ORDER
from cupel.functions.numbers import nan_to_null
from cupel.models.parameters import load_model, save_model
from cupel.operators.joins import lookup_join
from cupel.operators.medians import approximate_medians
from cupel.storage.store import TableStore

UNIT_PRICES = "model_unit_prices"
PRICE_LEVELS = "model_store_price_levels"

# Number of sales at which the store and chain-wide price levels get equal weight.
_STORE_LEVEL_SHRINKAGE = 30
_PERCENTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class TypicalReceipt:
    """Training set medians, used as fallbacks for unseen products and missing quantities."""

    unit_price: float = 0.0
    quantity: float = 1.0
    amount: float = 0.0


def fit_amount_model(receipts: DataFrame, store: TableStore, before: date) -> None:
    """Fit the model on receipts with a known amount dated earlier than ``before``, and save it."""
    train_df = receipts.filter(F.col("sale_date").cast("date") < before).withColumns(
        {"amount": _finite_or_null("amount"), "quantity": _finite_or_null("quantity")}
    )
    train_df = train_df.dropna(subset="amount").withColumn(
        "paid", F.expr("if(amount > 0 AND quantity > 0, amount / quantity, NULL)")
    )
    source_cols = {"unit_price": "paid", "quantity": "quantity", "amount": "amount"}
    medians = approximate_medians(
        train_df, {name: F.col(source) for name, source in source_cols.items()}
    )
    sales = train_df.dropna(subset="paid")
    with store.commit() as commit:
        save_model(commit, TypicalReceipt(**medians))
        prices = sales.groupBy("product_id").agg(
            _approx_median("paid").alias("unit_price")
        )
        prices = commit.replace(UNIT_PRICES, prices)
        store_weight = F.count("*") / (F.count("*") + _STORE_LEVEL_SHRINKAGE)
        level = 1 + store_weight * (_approx_median("paid / unit_price") - 1)
        with_prices = lookup_join(sales, prices, ["product_id"], ROW_ORDER, "inner")
        commit.replace(
            PRICE_LEVELS,
            with_prices.groupBy("store_id").agg(level.alias("price_level")),
        )


def impute_amounts(receipts: DataFrame, store: TableStore) -> DataFrame:
    """Add ``is_imputed``, ``predicted_amount`` and ``filled_amount`` using the saved model."""
    defaults = load_model(store, TypicalReceipt)
    prices = store.read(UNIT_PRICES)
    levels = store.read(PRICE_LEVELS)
    with_prices = lookup_join(receipts, prices, ["product_id"], ROW_ORDER)
    with_levels = lookup_join(
        with_prices, levels, ["store_id"], ROW_ORDER, skew_like=receipts
    )
    observed = nan_to_null(F.col("amount"))
    predicted = (
        F.coalesce(_finite_or_null("quantity"), F.lit(defaults.quantity))
        * F.coalesce("unit_price", F.lit(defaults.unit_price))
        * F.coalesce("price_level", F.lit(1.0))
    )
    return with_levels.select(
        *receipts.columns,
        observed.isNull().alias("is_imputed"),
        predicted.alias("predicted_amount"),
        F.coalesce(observed, predicted).alias("filled_amount"),
    )


def evaluate_amount_model(
    imputed_df: DataFrame, store: TableStore, since: date
) -> DataFrame:
    """Return one row with the MAE of the model and of a training-median baseline.

    Only receipts with a known amount dated on or after ``since`` are evaluated.
    """
    median = load_model(store, TypicalReceipt).amount
    test_df = imputed_df.filter("NOT is_imputed").filter(
        F.col("sale_date").cast("date") >= since
    )
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.expr("avg(abs(predicted_amount - amount)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("amount") - median)).alias("median_mean_absolute_error"),
    )


def _finite_or_null(col_name: str) -> Column:
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def _approx_median(expression: str) -> Column:
    return F.percentile_approx(F.expr(expression), 0.5, _PERCENTILE_ACCURACY)
