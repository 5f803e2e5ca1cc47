"""Tests that the models beat simple baselines on held-out data without post-cutoff leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastleg.functions.times import timestamp_literal
from lastleg.models import jobs
from lastleg.models.churn import predict_churn_risk
from lastleg.models.forecast import forecast_demand
from lastleg.models.orders import predict_delivery_minutes, predict_outcomes
from lastleg.models.recommendations import recommend_partners
from lastleg.sources.inputs import read_events, read_pin_areas
from lastleg.specs import load_specification
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_event,
    make_df,
    to_sorted_rows,
    get_sample_data_dir,
)

ADVERSARIAL_CUTOFF = datetime(2024, 4, 1)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def to_records(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(zip(*(pdf[column].tolist() for column in columns)))


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = connect_duckdb(data_dir)
    connection.sql(f"CREATE TABLE orders AS {load_specification('opened_orders')}")
    connection.sql(f"CREATE VIEW dated AS {load_specification('dated_events')}")
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture
def two_futures(spark, hostile_data):
    """Return the event log, a copy with many post-cutoff events perturbed, and the PIN areas."""
    events_df = read_events(spark, hostile_data)
    is_future_or_undated = (
        F.col("event_time") >= timestamp_literal(ADVERSARIAL_CUTOFF)
    ).eqNullSafe(True)
    status = F.when(
        is_future_or_undated & (F.col("status") == "PickedUp"), "Cancelled"
    ).otherwise(F.col("status"))
    perturbed_df = events_df.where(
        ~is_future_or_undated | (F.xxhash64("order_id") % 2 == 0)
    ).withColumn("status", status)
    return events_df, perturbed_df, read_pin_areas(spark, hostile_data)


def test_delivery_time_model_beats_median_baseline(spark, data_dir, sql):
    result = jobs.delivery_time_model(spark, data_dir).toPandas()
    timed_orders_sql = "FROM orders WHERE deliver_minutes >= 0"
    assert_same_rows(
        to_records(result, "order_id", "actual_minutes"),
        sql(
            f"SELECT order_id, deliver_minutes {timed_orders_sql} AND pending_at >= '2024-04-01'"
        ),
    )
    [(median,)] = sql(
        f"SELECT median(deliver_minutes) {timed_orders_sql} AND delivered_at < '2024-04-01'"
    )
    median_abs_error = (result.actual_minutes - result.predicted_minutes).abs().median()
    assert median_abs_error <= 0.8 * (result.actual_minutes - median).abs().median()


def test_delivery_time_model_predicts_long_durations(spark, hostile_data):
    events = [
        make_event(status, 24 * 60 * day + minutes, order_id=str(day))
        for day in range(100)
        for status, minutes in (("PendingAssignment", 0), ("Delivered", 590 + day % 21))
    ]
    areas_df = read_pin_areas(spark, hostile_data)
    predictions = predict_delivery_minutes(
        make_df(spark, events), areas_df, ADVERSARIAL_CUTOFF
    ).collect()
    assert predictions and all(
        580 < order.predicted_minutes < 620 for order in predictions
    )


def test_outcome_risks_meet_auc_thresholds_and_are_calibrated(spark, data_dir, sql):
    result = jobs.order_outcome_model(spark, data_dir).toPandas()
    outcomes = sql("""
        SELECT order_id, bool_or(status = 'Cancelled'), bool_or(status = 'DeliveryFailed')
        FROM dated JOIN orders USING (order_id) WHERE pending_at >= '2024-04-01' GROUP BY 1
    """)
    assert_same_rows(
        to_records(result, "order_id", "was_cancelled", "has_failed"), outcomes
    )
    assert compute_roc_auc(result.was_cancelled, result.cancel_risk) >= 0.60
    assert compute_roc_auc(result.has_failed, result.failure_risk) >= 0.68
    assert result.cancel_risk.mean() == pytest.approx(
        result.was_cancelled.mean(), abs=0.02
    )
    assert result.failure_risk.mean() == pytest.approx(
        result.has_failed.mean(), abs=0.02
    )


def test_churn_risk_meets_auc_threshold(spark, data_dir, sql):
    result = jobs.requestor_churn_model(spark, data_dir).toPandas()
    requestors = sql("""
        SELECT requestor_id, count(DISTINCT order_id) FILTER (day BETWEEN -60 AND -1) AS recent,
            count(*) FILTER (day BETWEEN 0 AND 59) = 0
        FROM (SELECT *, event_time::DATE - DATE '2024-04-15' AS day FROM dated)
        WHERE requestor_id IS NOT NULL GROUP BY 1 HAVING recent >= 3
    """)
    assert_same_rows(
        to_records(result, "requestor_id", "recent_orders", "churned"), requestors
    )
    assert compute_roc_auc(result.churned, result.churn_risk) >= 0.70


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, size):
    result = jobs.requestor_segments(spark, get_sample_data_dir(size)).toPandas()
    profiles = connect_duckdb(get_sample_data_dir(size)).sql("""
        SELECT requestor_id, count(DISTINCT order_id) AS orders, count(DISTINCT pin_code),
            count(DISTINCT order_id) FILTER (status = 'Cancelled') / orders,
            count(DISTINCT order_id) FILTER (status = 'DeliveryFailed') / orders
        FROM delivery_events
        WHERE order_id IS NOT NULL AND requestor_id IS NOT NULL GROUP BY 1 HAVING orders >= 10
    """)
    assert_same_rows(to_records(result, *result.columns[:-1]), profiles.fetchall())
    log_counts = np.log(result[["order_count", "pin_count"]] + [0, 1])
    features = log_counts.join(result[["cancel_share", "failure_share"]])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment_no).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids.order_count.is_monotonic_increasing
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[result.index, result.segment_no - 1]
    assert assigned_sq_distances.sum() <= 0.55 * (scaled_features.to_numpy() ** 2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir, sql):
    pairs = sql("""
        SELECT requestor_id, partner_id,
            min(event_time) < '2024-04-01', max(event_time) >= '2024-04-01'
        FROM dated WHERE status = 'Delivered' AND requestor_id IS NOT NULL AND partner_id <> ''
        GROUP BY ALL
    """)
    train_pairs = {pair[:2] for pair in pairs if pair[2]}
    holdout_pairs = {pair[:2] for pair in pairs if pair[3]}
    popularity = pd.Series([partner for _, partner in train_pairs]).value_counts()
    ranked_partners = sorted(
        popularity.index, key=lambda partner: (-popularity[partner], partner)
    )
    baseline = {
        pair
        for requestor in {requestor for requestor, _ in train_pairs}
        for pair in [
            (requestor, p) for p in ranked_partners if (requestor, p) not in train_pairs
        ][:5]
    }
    result = (
        jobs.partner_recommendations(spark, data_dir).toPandas().sort_values("rank_no")
    )
    recommended = set(to_records(result, "requestor_id", "partner_id"))
    assert len(recommended) == len(baseline) and not recommended & train_pairs
    assert result.groupby("requestor_id").score.is_monotonic_decreasing.all()
    assert len(recommended & holdout_pairs) >= 4 * len(baseline & holdout_pairs)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, sql):
    daily_rows = sql("""
        SELECT district, pending_at::DATE - DATE '2024-05-06', count(*)
        FROM orders JOIN pin_areas USING (pin_code) WHERE pending_at IS NOT NULL GROUP BY ALL
    """)
    order_counts = {row[:2]: row[2] for row in daily_rows}
    forecast_rows = jobs.district_demand_forecast(spark, data_dir).collect()
    assert len(forecast_rows) == 28 * len(
        {district for district, day_offset in order_counts if day_offset < 0}
    )
    model_error = naive_error = 0
    for district, day, actual, forecast in forecast_rows:
        day_offset = (day - date(2024, 5, 6)).days
        assert actual == order_counts.get((district, day_offset), 0) and forecast >= 0
        model_error += abs(actual - forecast)
        naive_error += abs(actual - order_counts.get((district, day_offset % 7 - 7), 0))
    assert model_error <= 0.9 * naive_error


@pytest.mark.parametrize("predict", [predict_delivery_minutes, predict_outcomes])
def test_order_models_do_not_leak_future_data(two_futures, predict):
    *event_dfs, areas_df = two_futures
    label_columns = ["actual_minutes", "was_cancelled", "has_failed"]
    original_rows, perturbed_rows = (
        predict(df, areas_df, ADVERSARIAL_CUTOFF).drop(*label_columns).collect()
        for df in event_dfs
    )
    remaining_ids = {row.order_id for row in perturbed_rows}
    assert remaining_ids and all(
        value >= 0 for row in original_rows for value in row[1:]
    )
    assert_same_rows(
        perturbed_rows, [row for row in original_rows if row.order_id in remaining_ids]
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda df, _: predict_churn_risk(df, ADVERSARIAL_CUTOFF.date()).drop("churned"),
        lambda df, _: recommend_partners(df, ADVERSARIAL_CUTOFF),
        lambda df, areas_df: forecast_demand(
            df, areas_df, ADVERSARIAL_CUTOFF.date()
        ).drop("actual_orders"),
    ],
    ids=["churn", "recommendations", "forecast"],
)
def test_other_models_do_not_leak_future_data(two_futures, predict):
    events_df, perturbed_df, areas_df = two_futures
    original_rows = predict(events_df, areas_df).collect()
    assert original_rows
    assert_same_rows(predict(perturbed_df, areas_df), original_rows)


def test_outcome_model_returns_default_risk_without_training_data(two_futures):
    events_df, _, areas_df = two_futures
    risks_df = (
        predict_outcomes(events_df, areas_df, datetime(2000, 1, 1))
        .select("cancel_risk")
        .distinct()
    )
    assert to_sorted_rows(risks_df) == [(0.5,)]


def test_recommends_all_unseen_partners_when_few_remain(spark, split_early):
    partners_by_requestor = {"all": range(12), "most": range(10), "one": [11]}
    events = [
        make_event(
            "Delivered", requestor_id=requestor, partner_id=f"C{i:02}", pin_code=None
        )
        for requestor, partners in partners_by_requestor.items()
        for i in partners
    ]
    recommendations_df = recommend_partners(
        make_df(spark, events), ADVERSARIAL_CUTOFF
    ).drop("score")
    expected_unseen = [("most", 1, "C11"), ("most", 2, "C10")]
    assert to_sorted_rows(recommendations_df) == expected_unseen + [
        ("one", i + 1, f"C{i:02}") for i in range(5)
    ]
