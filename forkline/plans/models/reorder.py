"""Reorder propensity model: a finer measure of account activity than a fixed lookback window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import days_before, timestamp_literal
from forkline.operators.classifier import (
    evaluate_holdout,
    score_with_logistic_regression,
)
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import DEFAULT_AS_OF
from forkline.plans.models.reporting import log_model_metrics
from forkline.plans.orders.extract import read_typed_orders
from forkline.sources.tables import Source, load

HOLDOUT_MODULUS = 5
# Spline knots, in days since the last order, at which the slope of the recency effect may change.
RECENCY_KNOTS = (14, 45, 120, 300)
# Time constants, in days, for the exponential decay of past order counts.
DECAY_DAYS = (30, 180)


def reorder_propensity(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each account's probability of ordering at or after `as_of` from its prior history.

    The extract supplies only the label. One fifth of the accounts is held out of training, and
    the holdout metrics are logged.
    """
    scored = _score_accounts(spark, source, as_of)
    log_model_metrics("reorder propensity", evaluate_holdout(scored, "ordered"))
    return scored


def reorder_model_quality(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the reorder model's log loss and area under the ROC curve on held-out accounts."""
    return evaluate_holdout(_score_accounts(spark, source, as_of), "ordered")


def _score_accounts(spark: SparkSession, source: Source, as_of: datetime) -> DataFrame:
    orders = read_typed_orders(spark, source, "diner_id", "placed_at")
    returning_diners = (
        orders.filter(F.col("placed_at") >= timestamp_literal(as_of))
        .select("diner_id")
        .distinct()
    )
    users = load(spark, source, "login_user").withColumnRenamed(
        "login_user_id", "diner_id"
    )
    labelled = (
        lookup(users, _summarize_order_history(spark, source, as_of), "email", "left")
        .join(returning_diners.withColumn("ordered", F.lit(True)), "diner_id", "left")
        .fillna({"ordered": False})
        .withColumn("is_holdout", F.col("diner_id") % HOLDOUT_MODULUS == 0)
    )
    passthrough_columns = ["diner_id", "ordered", "is_holdout"]
    return score_with_logistic_regression(
        labelled,
        passthrough_columns,
        _build_features(as_of),
        "ordered",
        ~F.col("is_holdout"),
    )


def _summarize_order_history(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    """Aggregate order history per email. Dates after `as_of` are invalid and are ignored for recency."""
    days = days_before(F.col("last_order_date_ct"), as_of)
    recency_days = F.when(days >= 0, days)
    order_count = F.greatest("order_count", F.lit(1))
    return (
        load(spark, source, "diner_order_agg")
        .groupBy(F.col("diner_email").alias("email"))
        .agg(
            F.min(recency_days).alias("silent_days"),
            F.max(days_before(F.col("first_order_date_ct"), as_of)).alias("known_days"),
            F.count("*").alias("relationships"),
            F.sum(order_count).alias("orders"),
            *(
                F.sum(order_count * F.exp(-recency_days / n)).alias(f"orders_{n}")
                for n in DECAY_DAYS
            ),
        )
    )


def _build_features(as_of: datetime) -> dict[str, Column]:
    def log_hinge(column: str, knot: float) -> Column:
        return F.greatest(F.log(F.col(column) / knot), F.lit(0.0))

    return {
        "has_no_history": F.col("orders").isNull(),
        "has_no_last_order": F.col("silent_days").isNull(),
        "silence": F.log1p("silent_days"),
        **{
            f"silence_beyond_{days}": log_hinge("silent_days", days)
            for days in RECENCY_KNOTS
        },
        "tenure": F.log1p("known_days"),
        "account_age": F.log1p(days_before(F.col("created_at"), as_of)),
        "breadth": F.log("relationships"),
        "breadth_of_shared_email": log_hinge("relationships", 30),
        "frequency": F.log("orders"),
        "frequency_of_regulars": log_hinge("orders", 6),
        **{f"momentum_{days}": F.log1p(f"orders_{days}") for days in DECAY_DAYS},
    }
