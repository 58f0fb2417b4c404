"""Test that each model outperforms a simple baseline on holdout data."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forkline.operators.classifier import score_with_logistic_regression
from forkline.plans.coverage.sql import COVERAGE, LAST_ORDERS
from forkline.plans.models.conversion import (
    campaign_conversion_model,
    conversion_model_quality,
)
from forkline.plans.models.placement import propose_zones
from forkline.plans.models.recommendations import (
    deliverable_recommendations,
    recommendation_quality,
)
from forkline.plans.models.reorder import reorder_model_quality, reorder_propensity
from forkline.plans.profiles.sql import CURRENT_PROFILES_CTE, unnest_array_sql
from forkline.plans.zones.checks import order_zone_audit, zone_validation
from forkline.sources.tables import SCHEMAS, load
from tests.brute_force import box, contains, rings_of, wkt
from tests.comparison import database, collect_records, collect_sorted_tuples


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank(na_option="top")[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def log_loss(labels: pd.Series, scores: pd.Series) -> float:
    return -scores.where(labels, 1 - scores).map(math.log).mean()


def run_query(data_dir: str, sql: str) -> pd.DataFrame:
    with database(data_dir) as connection:
        return connection.sql(sql).df()


def load_with_overrides(spark, data_dir: str, **overrides) -> dict:
    return {name: load(spark, data_dir, name) for name in SCHEMAS} | overrides


def assert_beats_baseline(
    scored_df, metrics_df, label_col: str, baseline: pd.DataFrame
) -> None:
    predictions = scored_df.toPandas().merge(baseline, validate="1:1")
    holdout = predictions[predictions.is_holdout]
    base_rate = (
        holdout.score * 0 + predictions[~predictions.is_holdout][label_col].mean()
    )
    assert (
        len(predictions) == len(baseline)
        and predictions.score.between(0, 1, inclusive="neither").all()
    )
    assert log_loss(holdout[label_col], holdout.score) < log_loss(
        holdout[label_col], base_rate
    )
    assert auc(holdout[label_col], holdout.score) > auc(
        holdout[label_col], holdout.rule
    )
    expected_metrics = [
        log_loss(holdout[label_col], holdout.score),
        log_loss(holdout[label_col], base_rate),
        auc(holdout[label_col], holdout.score),
    ]
    [actual_metrics] = collect_sorted_tuples(metrics_df)
    assert actual_metrics == pytest.approx(
        [len(holdout), holdout[label_col].sum(), *expected_metrics], rel=1e-6
    )


def test_reorder_model_beats_recency_baseline(spark, data_dir):
    sql = f"""SELECT login_user_id AS diner_id, last_order_date AS rule
        FROM login_user LEFT JOIN ({LAST_ORDERS}) USING (email)"""
    scored_df = reorder_propensity(spark, data_dir)
    metrics_df = reorder_model_quality(spark, data_dir)
    assert_beats_baseline(scored_df, metrics_df, "ordered", run_query(data_dir, sql))


def test_holdout_orders_do_not_leak_into_reorder_scores(spark, data_dir):
    train_orders_df = load(spark, data_dir, "order_extract").where("diner_id % 5 <> 0")
    before, after = (
        dict(
            collect_sorted_tuples(
                reorder_propensity(spark, source).select("diner_id", "score")
            )
        )
        for source in (
            data_dir,
            load_with_overrides(spark, data_dir, order_extract=train_orders_df),
        )
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_conversion_model_beats_engagement_baseline(spark, large_dir):
    sql = f"""WITH {CURRENT_PROFILES_CTE} SELECT system_id, e ->> 'api_campaign_id' AS campaign_id,
        bool_or(contains(coalesce(e ->> 'engaged', ''), 'true'))::INT AS rule
        FROM {unnest_array_sql("campaigns_received")} WHERE campaign_id IS NOT NULL GROUP BY ALL"""
    scored_df = campaign_conversion_model(spark, large_dir)
    metrics_df = conversion_model_quality(spark, large_dir)
    assert_beats_baseline(scored_df, metrics_df, "converted", run_query(large_dir, sql))


def test_holdout_labels_do_not_leak_into_conversion_scores(spark, data_dir):
    is_holdout = F.col("json_text").rlike(r'"random_bucket": ?[89]\d{3}\b')
    relabeled_json = F.when(
        is_holdout,
        F.regexp_replace("json_text", r'"converted": ?false', '"converted":true'),
    )
    lines_df = load(spark, data_dir, "profile_lines").withColumn(
        "json_text", F.coalesce(relabeled_json, "json_text")
    )
    before, after = (
        collect_sorted_tuples(campaign_conversion_model(spark, s))
        for s in (data_dir, {"profile_lines": lines_df})
    )
    assert [row[2] for row in after] != [row[2] for row in before]
    assert [row[4] for row in after] == pytest.approx(
        [row[4] for row in before], abs=1e-9
    )


@pytest.mark.parametrize("labels", [[], [True] * 4, [False, False, True, True]])
def test_scores_stay_strictly_between_0_and_1_on_degenerate_data(frame, labels):
    df = frame(
        "x double, y boolean", [*zip([0.0, None, 1e6, 2e6], labels), (math.nan, None)]
    )
    features = {"copy": F.col("x"), "again": F.col("x"), "constant": F.lit(1)}
    scores = collect_sorted_tuples(
        score_with_logistic_regression(df, [], features, "y", F.lit(True))
    )
    assert len(scores) == len(labels) + 1 and all(0 < score < 1 for (score,) in scores)


def test_recommendations_are_new_deliverable_and_beat_random_baseline(spark, large_dir):
    candidates = run_query(
        large_dir,
        f"""SELECT DISTINCT diner_id, restaurant_id,
               EXISTS (FROM order_extract o WHERE o.diner_id = c.diner_id AND cust_id = restaurant_id) AS hit
        FROM ({COVERAGE}) c JOIN login_user ON diner_id = login_user_id
        ANTI JOIN diner_order_agg ON diner_email = email AND cust_id = restaurant_id""",
    )
    hits_by_diner = candidates.groupby("diner_id").hit
    expected_random_hits = (
        hits_by_diner.mean() * hits_by_diner.size().clip(upper=3)
    ).sum()

    recommendations = (
        deliverable_recommendations(spark, large_dir)
        .toPandas()
        .merge(candidates, how="left", validate="1:1")
    )

    ranked = recommendations.sort_values(
        ["score", "restaurant_id"], ascending=[False, True]
    ).groupby("diner_id")
    assert (
        recommendations.hit.notna().all()
        and ranked.size().to_dict() == hits_by_diner.size().clip(upper=3).to_dict()
    )
    assert (ranked.cumcount().sort_index() + 1 == recommendations.pick_rank).all()
    assert recommendations.hit.sum() > 1.25 * expected_random_hits
    expected = [
        len(recommendations),
        recommendations.hit.sum(),
        expected_random_hits,
        recommendations.hit.sum() / expected_random_hits,
    ]
    assert collect_sorted_tuples(recommendation_quality(spark, large_dir))[
        0
    ] == pytest.approx(expected, rel=1e-3)


def test_proposal_covers_existing_zone_and_nearby_demand_but_not_outliers(
    spark, tables
):
    zone = box(9.99, 19.99, 10.01, 20.01)
    nearby_points = [(10.02, 20 + step / 1000) for step in range(10)]
    outliers = [(10.0, 19.9), (50.0, 20.0)]
    addresses = {
        1: nearby_points + outliers,
        2: nearby_points,
        3: [(10.0, 20.0), (10.001, 20.0)],
    }
    source = tables(
        restaurant=[
            (restaurant_id, "1", False, 2, "name", None, 20.0, 10.0)
            for restaurant_id in addresses
        ],
        postal_code_dim=[("1", "town")],
        geom=[(1, 1, wkt([zone])), (2, 2, "POLYGON EMPTY"), (3, 3, wkt([zone]))],
        order_extract=[
            (
                diner_id,
                "20240602_0000",
                diner_id,
                restaurant_id,
                *[None] * 10,
                str(lat),
                str(lon),
            )
            for restaurant_id, points in addresses.items()
            for diner_id, (lon, lat) in enumerate(points)
        ],
    )
    expanded_zone, new_zone = sorted(
        collect_records(propose_zones(spark, source)),
        key=lambda row: row["restaurant_id"],
    )
    assert [
        (row["proposal"], row["covered_before"], row["covered_after"])
        for row in (expanded_zone, new_zone)
    ] == [
        ("wider", 0, 10),
        ("new", 0, 10),
    ]
    assert all(
        contains(rings_of(expanded_zone["wkt"]), *point)
        for point in nearby_points + zone
    )
    assert not any(
        contains(rings_of(expanded_zone["wkt"]), *point) for point in outliers
    )


def test_proposals_are_valid_and_cover_most_missed_holdout_orders(spark, data_dir):
    orders_df = load(spark, data_dir, "order_extract")
    addresses_df = load(spark, data_dir, "diner_last_address")
    is_train = F.col("diner_id") % 4 != 0
    train_tables = load_with_overrides(
        spark,
        data_dir,
        order_extract=orders_df.where(is_train),
        diner_last_address=addresses_df.where(is_train),
    )
    proposals_df = propose_zones(spark, train_tables)
    proposed_geom_df = proposals_df.selectExpr(
        "restaurant_id AS geom_id", "restaurant_id AS cust_id", "wkt AS g"
    )
    assert set(
        collect_sorted_tuples(
            zone_validation(spark, train_tables | {"geom": proposed_geom_df}).select(
                "zone_status"
            )
        )
    ) == {("ok",)}

    polygons = {
        restaurant_id: rings_of(text)
        for _, restaurant_id, text in collect_sorted_tuples(proposed_geom_df)
    }
    holdout_tables = train_tables | {
        "order_extract": orders_df.where(~is_train),
        "geom_change": train_tables["geom_change"].limit(0),
    }
    uncovered_df = (
        order_zone_audit(spark, holdout_tables)
        .where("verdict IN ('outside', 'no_zone')")
        .select("cust_id", "lon", "lat")
    )
    coverage_counts = Counter(
        contains(polygons[restaurant_id], *point)
        for restaurant_id, *point in collect_sorted_tuples(uncovered_df)
        if restaurant_id in polygons
    )
    assert coverage_counts[True] > coverage_counts[False]
