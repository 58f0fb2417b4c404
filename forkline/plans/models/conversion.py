"""Predict the conversion probability of campaign recipients from the nested profile data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.functions.times import to_local_date
from forkline.operators.classifier import (
    evaluate_holdout,
    score_with_logistic_regression,
)
from forkline.operators.skew import lookup
from forkline.plans.models.reporting import log_model_metrics
from forkline.plans.profiles.campaigns import any_true, explode_campaigns
from forkline.plans.profiles.schema import CLICK_FLAGS, CONSENTING_STATES, OPEN_FLAGS
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source

FIRST_HOLDOUT_BUCKET = 8000
NUM_FOLDS = 5
# Smoothing prior for the campaign target encoding: a pseudo-count of recipients and their conversion rate.
PRIOR_RECIPIENTS, PRIOR_RATE = 50, 0.1


def campaign_conversion_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score each current profile's conversion probability for each campaign it received.

    Profiles in the top 20% of `random_bucket` are held out of training, and the holdout
    metrics are logged.
    """
    scored = _score_recipients(spark, source)
    log_model_metrics("campaign conversion", evaluate_holdout(scored, "converted"))
    return scored


def conversion_model_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Report the conversion model's log loss and area under the ROC curve on held-out profiles."""
    return evaluate_holdout(_score_recipients(spark, source), "converted")


def _score_recipients(spark: SparkSession, source: Source) -> DataFrame:
    profile_features = _build_profile_features()
    fields = (
        "campaigns_received random_bucket total_revenue email_subscribe purchases apps"
    )
    profiles = get_current_profiles(
        spark, source, *fields.split(), "custom_attributes"
    ).withColumns(
        {
            "is_holdout": F.expr(f"(random_bucket >= {FIRST_HOLDOUT_BUCKET}) IS TRUE"),
            **profile_features,
        }
    )
    recipients = materialize(
        explode_campaigns(profiles, "is_holdout", *profile_features)
        .groupBy("system_id", "campaign_id", "is_holdout", *profile_features)
        .agg(
            any_true(["converted"]).alias("converted"),
            any_true(["in_control"]).alias("in_control"),
            any_true(f"engaged.{flag}" for flag in OPEN_FLAGS).alias("opened"),
            any_true(f"engaged.{flag}" for flag in CLICK_FLAGS).alias("clicked"),
        )
    )
    feature_names = [
        *profile_features,
        "in_control",
        "opened",
        "clicked",
        "campaign_log_odds",
    ]
    features = {name: F.col(name) for name in feature_names} | {
        "engaged": F.expr("opened OR clicked")
    }
    passthrough_columns = ["system_id", "campaign_id", "converted", "is_holdout"]
    encoded = _with_campaign_target_encoding(recipients)
    return score_with_logistic_regression(
        encoded, passthrough_columns, features, "converted", ~F.col("is_holdout")
    )


def _with_campaign_target_encoding(recipients: DataFrame) -> DataFrame:
    """Add the campaign's smoothed conversion log-odds, computed from out-of-fold training rows.

    Excluding a row's own fold prevents target leakage.
    """
    with_folds = recipients.withColumn(
        "fold", F.pmod(F.xxhash64("system_id"), F.lit(NUM_FOLDS))
    )
    fold_counts = with_folds.groupBy("campaign_id", "fold").agg(
        F.expr("count_if(converted AND NOT is_holdout)").alias("hits"),
        F.expr("count_if(NOT converted AND NOT is_holdout)").alias("misses"),
    )

    def count_out_of_fold(count_column: str, prior_rate: float) -> Column:
        total = F.sum(count_column).over(Window.partitionBy("campaign_id"))
        return total - F.col(count_column) + PRIOR_RECIPIENTS * prior_rate

    odds = count_out_of_fold("hits", PRIOR_RATE) / count_out_of_fold(
        "misses", 1 - PRIOR_RATE
    )
    encodings = fold_counts.select(
        "campaign_id", "fold", F.log(odds).alias("campaign_log_odds")
    )
    return lookup(with_folds, encodings, ["campaign_id", "fold"])


def _build_profile_features() -> dict[str, Column]:
    def sum_array(column: str) -> Column:
        return F.aggregate(F.array_compact(column), F.lit(0.0), lambda acc, x: acc + x)

    last_order_date = to_local_date(F.col("custom_attributes.last_order_date"))
    return {
        "revenue": F.log1p("total_revenue"),
        "has_no_revenue": F.col("total_revenue").isNull(),
        "purchase_count": F.log1p(sum_array("purchases.count")),
        "session_count": F.log1p(sum_array("apps.sessions")),
        "silence": F.log1p(F.datediff("export_date", last_order_date)),
        "has_no_last_order": last_order_date.isNull(),
        "takes_email": F.col("email_subscribe").isin(*CONSENTING_STATES),
    }
