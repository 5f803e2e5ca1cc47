"""Predict delivery times and order outcomes from features known at order placement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.times import timestamp_literal
from lastleg.models.learning import (
    TargetEncoder,
    fit_logistic_regression,
    fit_linear_regression,
)
from lastleg.plans.events import filter_not_null
from lastleg.plans.orders import order_facts

CATEGORICAL_FEATURES = (
    "requestor_id",
    "kind",
    "pin_code",
    "district",
    "area_class",
    "hour",
    "weekday",
)


def build_order_features(events: DataFrame, pin_areas: DataFrame) -> DataFrame:
    """Return orders that have a pending event, with `CATEGORICAL_FEATURES` from that event alone.

    The coarse features provide a cold-start fallback for requestors and PINs with no history. A
    requestor's `kind` is the part of its id before the first hyphen.
    """
    orders = filter_not_null(order_facts(events), "pending_at").join(
        pin_areas, "pin_code", "left"
    )
    return orders.withColumns(
        {
            "kind": F.substring_index("requestor_id", "-", 1),
            "area_class": F.round(2 * F.log("area_km2")),
            "hour": F.hour("pending_at"),
            "weekday": F.weekday("pending_at"),
        }
    )


def predict_delivery_minutes(
    events: DataFrame, pin_areas: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return actual and predicted minutes for delivered orders placed at or after the cutoff.

    The model is log-linear, so effects are multiplicative and it estimates the median rather than
    the mean, which rare, very slow deliveries would inflate.
    """
    minutes = F.col("deliver_minutes")
    train, test = (
        orders.where(minutes >= 0)
        for orders in _split_at_cutoff(events, pin_areas, cutoff)
    )
    labelled = train.withColumn("log_minutes", F.log1p(minutes))
    encoder = TargetEncoder(labelled, "order_id", CATEGORICAL_FEATURES, ["log_minutes"])
    features = encoder.features("log_minutes", prior_rows=10)
    log_prediction = fit_linear_regression(
        encoder.training_rows(), features, "log_minutes"
    )
    prediction = F.greatest(F.lit(0.0), F.expm1(log_prediction))
    return encoder.encode(test).select(
        "order_id",
        minutes.alias("actual_minutes"),
        prediction.alias("predicted_minutes"),
    )


def predict_outcomes(
    events: DataFrame, pin_areas: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict cancellation and failure risk for orders placed at or after the cutoff."""
    outcomes = {"was_cancelled": "cancel_risk", "has_failed": "failure_risk"}
    train, test = _split_at_cutoff(events, pin_areas, cutoff)
    labelled = train.withColumns({name: F.col(name).cast("int") for name in outcomes})
    encoder = TargetEncoder(labelled, "order_id", CATEGORICAL_FEATURES, list(outcomes))
    risks = []
    for label_col, risk_col in outcomes.items():
        log_rates = [
            F.log(rate + 1e-4) for rate in encoder.features(label_col, prior_rows=30)
        ]
        risks.append(
            fit_logistic_regression(
                encoder.training_rows(), log_rates, label_col
            ).alias(risk_col)
        )
    return encoder.encode(test).select("order_id", *outcomes, *risks)


def _split_at_cutoff(
    events: DataFrame, pin_areas: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return training orders as known at the cutoff, and test orders placed at or after it."""
    train = build_order_features(
        events.where(F.col("event_time") < timestamp_literal(cutoff)), pin_areas
    )
    return train, build_order_features(events, pin_areas).where(
        F.col("pending_at") >= timestamp_literal(cutoff)
    )
