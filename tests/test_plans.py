"""Regression tests for the physical plan properties that the main jobs rely on at scale."""

import re

import pytest

from forkline.plans.coverage import inputs, pairs
from forkline.plans.orders import extract
from forkline.plans.profiles import campaigns, staging
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("job", [extract.cast_to_table, staging.declared_profiles])
def test_projection_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    diners_plan = get_physical_plan(
        inputs.active_diners(spark, small_dir, inputs.HOME_METRO)
    )
    assert "struct<diner_email:string,last_order_date_ct:timestamp_ntz>" in diners_plan
    assert (
        "GreaterThanOrEqual(last_order_date_ct" in diners_plan
        and "EqualTo(cbsa_name" in diners_plan
    )
    zones_plan = get_physical_plan(inputs.get_eligible_zones(spark, small_dir))
    assert (
        "StringStartsWith(g,POLYGON)" in zones_plan
        and "In(package_state_type_id" in zones_plan
    )
    assert "EqualTo(run_id" in get_physical_plan(
        next(iter(extract.split_order_runs(spark, small_dir).values()))
    )


def test_polygon_join_uses_whole_stage_codegen(spark, small_dir, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    plan = get_physical_plan(pairs.coverage(spark, small_dir))
    assert "* SortMergeJoin" in plan and "- SortMergeJoin" not in plan


def test_polygons_and_profiles_are_parsed_once_and_unused_fields_are_pruned(
    spark, small_dir
):
    assert (
        get_physical_plan(pairs.coverage(spark, small_dir)).count("regexp_extract_all")
        == 1
    )
    engagement_plan = get_physical_plan(campaigns.campaign_engagement(spark, small_dir))
    branches = re.split(r"CASE WHEN NOT lambda \S+\.fits", engagement_plan)
    primary_parse_count, fallback_parse_count = (
        branch.count("StructField(campaigns_received") for branch in branches
    )
    assert (primary_parse_count, fallback_parse_count) == (
        1,
        1,
    ) and "devices" not in engagement_plan
    assert engagement_plan.count("hashpartitioning") == 2
