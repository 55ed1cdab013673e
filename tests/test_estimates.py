"""Tests comparing sketches and samples with exact results, and predictions with holdout data."""

from dataclasses import asdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cupel import TableStore
from cupel.layers import gold
from cupel.models import amounts, outlook, revenue_forecast, segments
from cupel.models.parameters import load_model
from cupel.plans import predictions
from cupel.queries import analytics, cleaning
from cupel.queries.common import build_receipt_facts
from cupel.queries.predictions import FOUR_WEEK_CUTOFF, QUARTER_CUTOFF
from cupel.reports import quality, sales
from cupel.sources.feeds import read_feed
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def facts(spark, folder):
    return build_receipt_facts(spark, folder, "store_id")


@pytest.fixture(scope="module")
def receipts(folder):
    pdf = pd.read_parquet(f"{folder}/silver_receipts.parquet")
    entity = pdf.customer_name.fillna("UNKNOWN")
    day = pdf.sale_date.dt.floor("D")
    return pdf.assign(entity_id=entity, day=day, value=pdf.amount.fillna(0))


def test_approx_medians_are_within_rank_tolerance(spark, folder):
    orders_pdf = (
        pd.read_parquet(f"{folder}/bronze_orders.parquet")
        .set_index("_row_order")
        .sort_index()
    )
    orders_pdf = orders_pdf.dropna(
        subset=["order_id", "customer_id", "store_id", "product_id"]
    )
    result_pdf = (
        cleaning.approx_median_impute(spark, folder).toPandas().set_index("_row_order")
    )
    result_pdf = result_pdf.sort_index()
    for column in ("price", "quantity"):
        observed = orders_pdf[column].dropna()
        assert result_pdf[f"{column}_imputed"].equals(orders_pdf[column].isna())
        assert result_pdf[column][observed.index].equals(observed)
        (fill_value,) = result_pdf[column].drop(observed.index).unique()
        assert (observed < fill_value).mean() <= 0.501 and (
            observed > fill_value
        ).mean() <= 0.501


def test_approx_active_entities_are_within_five_percent(spark, folder, receipts):
    result_pdf = analytics.approx_active_entities(spark, folder).toPandas()
    dated_pdf = receipts.dropna(subset="day")
    for grain, freq in {"day": "D", "month": "M", "quarter": "Q", "year": "Y"}.items():
        exact = dated_pdf.groupby(
            dated_pdf.day.dt.to_period(freq).astype(str)
        ).entity_id
        approx_pdf = (
            result_pdf[result_pdf.grain == grain].set_index("period").sort_index()
        )
        assert approx_pdf.transaction_count.to_dict() == exact.size().to_dict()
        tolerance = np.maximum(0.05 * exact.nunique(), 2)
        assert ((approx_pdf.active_entities - exact.nunique()).abs() <= tolerance).all()


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, folder, receipts
):
    non_null_pdf = receipts.dropna(subset=["day", "amount"])
    groups = dict(
        list(
            non_null_pdf.groupby(
                ["store_id", non_null_pdf.day.dt.strftime("%Y-%m")]
            ).amount
        )
    )
    result = analytics.approx_amount_quantiles(spark, folder).collect()
    assert len(result) == len(groups)
    for row in result:
        group_amounts = groups[row.store_id, row.period].to_numpy()
        assert row.amount_count == len(group_amounts)
        for column, probability in sales.QUANTILES.items():
            assert row[column] in group_amounts
            assert (group_amounts < row[column]).mean() <= probability + 0.005
            assert (group_amounts <= row[column]).mean() >= probability - 0.005


def test_sample_is_uniform_and_independent_of_partitioning(spark, folder, receipts):
    df = read_feed(spark, folder, "silver_receipts")
    group_columns = ["_source_system", "error_reason"]
    sample_pdf = quality.sample_invalid_rows(df).toPandas()
    invalid_groups = (
        receipts[~receipts.is_valid_record]
        .set_index("_row_order", drop=False)
        .groupby(group_columns)
    )
    assert (
        sample_pdf.groupby(group_columns)
        .size()
        .equals(invalid_groups.size().clip(upper=20))
    )
    assert (
        sample_pdf.groupby(group_columns).group_size.max().equals(invalid_groups.size())
    )
    percent_ranks = invalid_groups["_row_order"].rank(pct=True)[
        sample_pdf[sample_pdf.group_size > 40]["_row_order"]
    ]
    assert 0.4 < (percent_ranks <= 0.5).mean() < 0.6
    sampled_ids = set(sample_pdf["_row_order"])
    assert (
        set(quality.sample_invalid_rows(df.repartition(5)).toPandas()["_row_order"])
        == sampled_ids
    )
    assert (
        set(quality.sample_invalid_rows(df, seed=1).toPandas()["_row_order"])
        != sampled_ids
    )


def test_segments_are_compact_ordered_and_reproducible_from_saved_model(
    spark, store, facts
):
    result_df = predictions.segment_entities(facts, store)
    entities_pdf = result_df.toPandas()
    points = np.log1p(entities_pdf[list(segments.FEATURES)].clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(entities_pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        entities_pdf.groupby("segment")
        .entity_lifetime_value.mean()
        .is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == entities_pdf.segment).mean() >= 0.97
    assert (
        distances[entities_pdf.index, entities_pdf.segment - 1].sum()
        <= 0.25 * (points**2).sum().sum()
    )
    model = load_model(TableStore(spark, store.root), segments.SegmentModel)
    assert_same_rows(model.assign(result_df.drop("segment")), result_df)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_value(spark, distinct):
    features_df = spark.range(2_000).selectExpr(
        "1 AS total_transactions",
        f"double(least(id, {distinct - 1})) AS entity_lifetime_value",
        "0 AS entity_tenure_days",
    )
    assigned_df = segments.fit_segments(features_df).assign(features_df)
    actual_df = assigned_df.select("entity_lifetime_value", "segment").distinct()
    assert_same_rows(
        actual_df, [(float(value), value + 1) for value in range(distinct)]
    )


def test_outlook_beats_baselines_and_reports_metrics(store, facts, receipts):
    result_pdf = predictions.predict_next_quarter(
        facts, store, QUARTER_CUTOFF
    ).toPandas()
    result_pdf = result_pdf.set_index("entity_id")

    def sum_revenue(start: str, end: str) -> pd.Series:
        totals = (
            receipts[receipts.day.between(start, end)].groupby("entity_id").value.sum()
        )
        return totals.reindex(result_pdf.index)

    assert set(result_pdf.index) == set(
        receipts[receipts.day <= "2024-09-30"].entity_id
    )
    assert np.allclose(
        result_pdf.history_revenue, sum_revenue("2000-01-01", "2024-09-30")
    )
    actual = sum_revenue("2024-10-01", "2024-12-31")
    baseline = sum_revenue("2024-07-01", "2024-09-30")
    forecasts = result_pdf.predicted_revenue, baseline.fillna(0)
    errors = [(forecast - actual.fillna(0)).abs().sum() for forecast in forecasts]
    assert errors[0] < errors[1] and (result_pdf.predicted_revenue >= 0).all()
    assert result_pdf.predicted_revenue.sum() == pytest.approx(actual.sum(), rel=0.25)
    report = store.read(predictions.REVENUE_ERROR).first()
    assert [report.absolute_error, report.baseline_absolute_error] == pytest.approx(
        errors
    )

    churned = actual.isna()
    scores = result_pdf.churn_probability
    auc = (scores.rank()[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert auc >= 0.85 and ((scores - churned) ** 2).mean() < churned.var(ddof=0)
    report = store.read(predictions.CHURN_QUALITY).first()
    assert report.area_under_curve == pytest.approx(auc, 1e-3)


def test_future_and_undated_facts_do_not_leak_into_models(spark, data_dir):
    facts_df = build_receipt_facts(spark, f"{data_dir}/sf0.01", "store_id")
    history_df = facts_df.where(F.col("transaction_date") <= QUARTER_CUTOFF)
    models = [outlook.fit_outlook(df, QUARTER_CUTOFF) for df in (facts_df, history_df)]
    assert np.allclose(*[np.hstack(list(asdict(model).values())) for model in models])
    feature_dfs = [
        outlook.build_entity_features(df, QUARTER_CUTOFF)
        for df in (facts_df, history_df)
    ]
    scored_dfs = map(models[0].score, feature_dfs)
    assert_same_rows(
        *[df.drop("next_transactions", "next_revenue") for df in scored_dfs]
    )
    daily_dfs = [sales.daily_store_totals(df) for df in (facts_df, history_df)]
    assert_same_rows(
        *[revenue_forecast.forecast_revenue(df, QUARTER_CUTOFF) for df in daily_dfs]
    )


def test_forecast_beats_seasonal_naive_baseline(store, facts, receipts):
    result_pdf = predictions.forecast_stores(facts, store, FOUR_WEEK_CUTOFF).toPandas()
    daily_revenue = receipts.groupby(["store_id", "day"]).value.sum()
    forecast_dates = pd.to_datetime(result_pdf.forecast_date)
    weeks_ahead = ((forecast_dates - pd.Timestamp(FOUR_WEEK_CUTOFF)).dt.days + 6) // 7
    actual, baseline = (
        daily_revenue.reindex(
            pd.MultiIndex.from_arrays([result_pdf.store_id, dates]), fill_value=0
        ).to_numpy()
        for dates in (
            forecast_dates,
            forecast_dates - pd.to_timedelta(7 * weeks_ahead, "D"),
        )
    )
    assert (
        len(result_pdf)
        == 28 * receipts[receipts.day <= "2024-12-03"].store_id.nunique()
    )
    assert (
        np.allclose(result_pdf.baseline_revenue, baseline)
        and (result_pdf.forecast_revenue >= 0).all()
    )
    errors = [
        ((forecast - actual) ** 2).sum()
        for forecast in (result_pdf.forecast_revenue, baseline)
    ]
    assert errors[0] < 0.7 * errors[1]
    assert store.read(predictions.FORECAST_ERROR).first()[1:] == pytest.approx(errors)


def test_forecast_reproduces_constant_weekly_pattern(spark):
    df = spark.range(70).selectExpr(
        "1 AS store_id",
        "date_add(DATE'2024-01-01', int(id)) AS date",
        "10 * (id % 7) AS amount",
    )
    daily_df = sales.daily_store_totals(gold.build_facts(df, keep=["store_id"]))
    forecast_df = revenue_forecast.forecast_revenue(daily_df, date(2024, 3, 10), days=7)
    expected = [(1, date(2024, 3, 11 + n), 10.0 * n, 10.0 * n) for n in range(7)]
    assert_same_rows(forecast_df, expected)


def test_amount_model_beats_median_without_target_leakage(
    spark, store, folder, receipts
):
    df = read_feed(spark, folder, "silver_receipts")
    result_df = predictions.estimate_amounts(df, store, date(2024, 10, 1))
    result_pdf = result_df.toPandas()
    assert len(result_pdf) == len(receipts) and result_pdf.is_imputed.equals(
        result_pdf.amount.isna()
    )
    assert result_pdf.filled_amount.equals(
        result_pdf.amount.fillna(result_pdf.predicted_amount)
    )
    holdout_pdf = result_pdf[result_pdf.sale_date >= "2024-10-01"].dropna(
        subset="amount"
    )
    median = receipts[receipts.day < "2024-10-01"].amount.median()
    mae = (holdout_pdf.predicted_amount - holdout_pdf.amount).abs().mean()
    assert mae <= 0.3 * (median - holdout_pdf.amount).abs().mean()
    assert store.read(
        predictions.AMOUNT_ERROR
    ).first().mean_absolute_error == pytest.approx(mae)

    masked_df = df.withColumn(
        "amount", F.expr("if(sale_date < '2024-10-01', amount, 1e6)")
    )
    masked_result_df = predictions.estimate_amounts(masked_df, store, date(2024, 10, 1))
    assert_same_rows(
        *[
            scored_df.select("_row_order", "predicted_amount")
            for scored_df in (masked_result_df, result_df)
        ]
    )
    unseen_features = {"product_id": F.expr("-1L"), "quantity": F.expr("double(NULL)")}
    unseen_df = df.limit(1).withColumns(unseen_features)
    assert (
        amounts.impute_amounts(unseen_df, TableStore(spark, store.root))
        .first()
        .predicted_amount
        > 0
    )
