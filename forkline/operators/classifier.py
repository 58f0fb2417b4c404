"""Logistic regression training, scoring and holdout evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.text import is_finite
from forkline.operators.ranking import with_running_total
from forkline.sources.scratch import materialize

_MAX_LOG_ODDS = 15.0


def score_with_logistic_regression(
    df: DataFrame,
    passthrough_cols: list[str],
    features: Mapping[str, Column],
    label_col: str,
    is_training: Column,
) -> DataFrame:
    """Fit a model on the training rows and return `passthrough_cols` and a `score` for every row.

    The score is the predicted probability that the boolean label is true, strictly between 0 and 1.
    Null and non-finite features are imputed as 0. The model is fit on all training rows, and
    scoring uses a native column expression.
    """
    raw_examples = df.select(
        *passthrough_cols,
        F.when(is_training, F.col(label_col).cast("double")).alias("_label"),
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    )
    imputed_features = {
        name: F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0)
        for name in features
    }
    examples = materialize(raw_examples.withColumns(imputed_features))
    training = examples.dropna(subset="_label")
    training_count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("_label") == 1)
    ).first()
    if positive_count in (0, training_count):
        return examples.select(
            *passthrough_cols,
            F.lit((positive_count + 1) / (training_count + 2)).alias("score"),
        )

    estimator = LogisticRegression(
        family="binomial", labelCol="_label", regParam=1 / training_count, tol=1e-5
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return examples.select(
        *passthrough_cols, (1 / (1 + F.exp(-clipped_log_odds))).alias("score")
    )


def evaluate_holdout(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of evaluation metrics for `score` on the rows where `is_holdout` is true.

    `baseline_log_loss` is the log loss of always predicting the training set's positive rate. `auc` is
    the exact area under the ROC curve.
    """
    label = F.col(label_col)
    is_holdout = F.col("is_holdout")
    score = F.col("score")
    stats_by_score = predictions.groupBy("score").agg(
        F.count_if(is_holdout & label).cast("double").alias("yes"),
        F.count_if(is_holdout & ~label).cast("double").alias("no"),
        F.sum(
            F.when(is_holdout, -F.log(F.when(label, score).otherwise(1 - score)))
        ).alias("loss"),
        F.count_if(~is_holdout).alias("trained"),
        F.count_if(~is_holdout & label).alias("trained_yes"),
    )
    cumulative_stats = with_running_total(
        stats_by_score, [], ["score"], "no", "no_so_far"
    )
    # Mann-Whitney U: for each positive, count the negatives with a lower score. Ties count as half.
    u_statistic = F.expr("sum(yes * (no_so_far - no / 2))")
    positives, negatives = F.sum("yes"), F.sum("no")
    base_rate = F.try_divide(F.sum("trained_yes"), F.sum("trained"))
    return cumulative_stats.agg(
        (positives + negatives).cast("bigint").alias("holdout_count"),
        positives.cast("bigint").alias("positive_count"),
        F.try_divide(F.sum("loss"), positives + negatives).alias("log_loss"),
        F.try_divide(
            -positives * F.log(base_rate) - negatives * F.log(1 - base_rate),
            positives + negatives,
        ).alias("baseline_log_loss"),
        F.try_divide(u_statistic, positives * negatives).alias("auc"),
    )
