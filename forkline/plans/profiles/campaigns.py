"""Performance metrics for campaigns and multi-step journeys, from the nested arrays in current profiles.

All counts are of distinct profiles. Entries are first aggregated per profile and then summed. The
first aggregation needs no shuffle because current profiles are already partitioned by their id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import to_utc_time
from forkline.operators.skew import lookup
from forkline.plans.profiles.schema import CLICK_FLAGS, OPEN_FLAGS
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source


def explode_campaigns(profiles: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Give one row per entry of `campaigns_received` that has an id, as `campaign_id`."""
    entries = profiles.select(
        "system_id", *passthrough_columns, F.inline("campaigns_received")
    )
    return entries.withColumnRenamed("api_campaign_id", "campaign_id").dropna(
        subset="campaign_id"
    )


def any_true(flags: Iterable[str]) -> Column:
    """Return an aggregate that is true if any flag is true in any row. Null counts as false."""
    return F.bool_or(F.expr(" OR ".join(f"{flag} IS TRUE" for flag in flags)))


def campaign_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Count recipients, openers, clickers and converters per brand, campaign and variation."""
    entries = explode_campaigns(
        get_current_profiles(spark, source, "campaigns_received"), "brand"
    )
    group_keys = ["brand", "campaign_id", "variation_id"]
    return (
        entries.withColumnRenamed("variation_api_id", "variation_id")
        .groupBy("system_id", *group_keys)
        .agg(
            any_true(f"engaged.{flag}" for flag in OPEN_FLAGS).alias("opened"),
            any_true(f"engaged.{flag}" for flag in CLICK_FLAGS).alias("clicked"),
            any_true(["converted"]).alias("converted"),
            F.max(to_utc_time("last_received")).alias("last_received"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("recipients"),
            F.count_if("opened").alias("openers"),
            F.count_if("clicked").alias("clickers"),
            F.count_if("converted").alias("converters"),
            F.max("last_received").alias("last_received"),
        )
    )


def campaign_control_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each campaign's lift in conversion over its control group, with a pooled z-score.

    Both are null if either group is empty. The z-score is also null if the pooled conversion rate is 0 or 1.
    """
    is_control = F.col("is_control")
    converted = F.col("converted")
    counts = (
        explode_campaigns(get_current_profiles(spark, source, "campaigns_received"))
        .groupBy("system_id", "campaign_id")
        .agg(
            any_true(["in_control"]).alias("is_control"),
            any_true(["converted"]).alias("converted"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count_if(~is_control).alias("treated_count"),
            F.count_if(is_control).alias("control_count"),
            F.count_if(~is_control & converted).alias("treated_converted"),
            F.count_if(is_control & converted).alias("control_converted"),
        )
    )
    treated_count, control_count, treated_converted, control_converted = map(
        F.col, counts.columns[1:]
    )
    lift = F.try_divide(treated_converted, treated_count) - F.try_divide(
        control_converted, control_count
    )
    pooled_rate = (treated_converted + control_converted) / (
        treated_count + control_count
    )
    inverse_size_sum = F.try_divide(F.lit(1), treated_count) + F.try_divide(
        F.lit(1), control_count
    )
    z_score = F.try_divide(
        lift, F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum)
    )
    return counts.withColumns({"lift": lift, "z_score": z_score})


def canvas_step_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the profiles that entered each journey and those that received each of its steps.

    Journey entry is modelled as a step with a null id, so one aggregation yields both counts.
    """
    steps = F.filter(
        "steps_received", lambda step: step["api_canvas_step_id"].isNotNull()
    )
    counts = materialize(
        get_current_profiles(spark, source, "canvases_received")
        .select("system_id", F.inline("canvases_received"))
        .dropna(subset="api_canvas_id")
        .select(
            "system_id",
            "api_canvas_id",
            F.inline_outer(F.concat(steps, F.array(F.lit(None)))),
        )
        .withColumnsRenamed(
            {"api_canvas_id": "canvas_id", "api_canvas_step_id": "step_id"}
        )
        .groupBy("system_id", "canvas_id", "step_id")
        .agg(F.max(to_utc_time("last_received")).alias("last_received"))
        .groupBy("canvas_id", "step_id")
        .agg(
            F.count("*").alias("reached"), F.max("last_received").alias("last_received")
        )
    )
    entrants = counts.filter("step_id IS NULL").selectExpr(
        "canvas_id", "reached AS entrants"
    )
    return lookup(counts.dropna(subset="step_id"), entrants, "canvas_id").selectExpr(
        "canvas_id",
        "step_id",
        "entrants",
        "reached",
        "reached / entrants AS reach_share",
        "last_received",
    )
