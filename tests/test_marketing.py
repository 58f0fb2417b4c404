"""Test marketing jobs on inputs small enough to verify by hand. All profiles and tokens are synthetic."""

import json
import math
from datetime import date, datetime

from forkline.plans.coverage.winback import winback_audience
from forkline.plans.orders.sales import campaign_order_attribution
from forkline.plans.profiles.campaigns import (
    campaign_control_lift,
    campaign_engagement,
    canvas_step_reach,
)
from forkline.plans.profiles.people import push_audience
from forkline.plans.profiles.updates import export_profile_updates
from forkline.plans.profiles.versions import subscription_history
from tests.brute_force import box, wkt
from tests.comparison import assert_same_rows, collect_sorted_tuples

ONE_ZONE = {
    "restaurant": [(10, "1", False, 2, "name", None, None, None)],
    "geom": [(1, 10, wkt([box(0, 0, 0.02, 0.02)]))],
    "postal_code_dim": [("1", "town")],
}


def recipient(system_id: str, *campaigns: dict, **fields) -> dict:
    return {
        "system_id": system_id,
        "campaigns_received": [
            {"api_campaign_id": "c"} | campaign for campaign in campaigns
        ],
    } | fields


def test_engagement_counts_each_current_profile_once(spark, exports):
    opened = {
        "engaged": {"open_push": True},
        "last_received": "2024-05-01T01:00:00+02:00",
    }
    clicked = {
        "engaged": {"clicked_email": True},
        "converted": True,
        "last_received": "soon",
    }
    source = exports(
        [recipient("a", clicked)],
        [recipient("a", opened, opened), recipient("b", clicked, {})],
    )
    assert collect_sorted_tuples(campaign_engagement(spark, source)) == [
        ("type1", "c", None, 2, 1, 1, 1, datetime(2024, 4, 30, 23))
    ]


def test_lift_assigns_profiles_with_any_control_entry_to_control_group(spark, exports):
    treated = [recipient(f"t{n}", {"converted": n < 3}) for n in range(4)]
    control = [
        recipient(f"c{n}", {"in_control": True}, {"converted": n < 1}) for n in range(4)
    ]
    actual = collect_sorted_tuples(
        campaign_control_lift(spark, exports(treated + control))
    )
    assert_same_rows(actual, [("c", 4, 4, 3, 1, 0.5, math.sqrt(2))])


def test_step_reach_is_a_share_of_all_entrants(spark, exports):
    steps_by_profile = {
        "a": [{"api_canvas_step_id": "s"}] * 2,
        "b": [],
        "c": None,
        "d": [{}],
    }
    profiles = [
        {
            "system_id": system_id,
            "canvases_received": [{"api_canvas_id": "j", "steps_received": steps}],
        }
        for system_id, steps in steps_by_profile.items()
    ]
    assert collect_sorted_tuples(canvas_step_reach(spark, exports(profiles))) == [
        ("j", "s", 4, 1, 0.25, None)
    ]


def test_push_token_is_assigned_to_latest_profile_even_if_unsubscribed(spark, exports):
    def make_profile(system_id: str, status: str, *tokens: tuple[str, bool]) -> dict:
        push_tokens = [
            {"token": token, "notifications_enabled": enabled, "device_id": "d"}
            for token, enabled in tokens
        ]
        devices = [{"device_id": "d", "model": model} for model in ("first", "second")]
        return {
            "system_id": system_id,
            "push_subscribe": status,
            "push_tokens": push_tokens,
            "devices": devices,
        }

    older_profile = make_profile(
        "z",
        "opted_in",
        ("passed on", True),
        ("own", True),
        ("muted", False),
        ("muted", True),
        ("", True),
    )
    source = exports(
        [older_profile], [make_profile("a", "unsubscribed", ("passed on", True))]
    )
    assert collect_sorted_tuples(push_audience(spark, source)) == [
        ("own", "z", "type1", None, "first")
    ]


def test_subscription_periods_span_missing_days_and_restart_on_status_change(
    spark, exports
):
    def make_snapshot(status: str | None) -> list[dict]:
        return [{"system_id": "a", "email_subscribe": status}]

    source = exports(
        make_snapshot("subscribed"),
        [],
        make_snapshot("unsubscribed") + make_snapshot("subscribed"),
        make_snapshot(None),
        make_snapshot("subscribed"),
    )
    assert collect_sorted_tuples(
        subscription_history(spark, source).drop("system_id", "push_subscribe")
    ) == [
        (date(2024, 6, 1), date(2024, 6, 4), "subscribed", 2),
        (date(2024, 6, 4), date(2024, 6, 5), None, 1),
        (date(2024, 6, 5), None, "subscribed", 1),
    ]


def test_winback_audience_includes_only_lapsed_consenting_covered_diners(
    spark, exports
):
    emails = ["lapsed", "active", "objector", "outside"]
    profiles = [
        {"system_id": email, "email": email, "email_subscribe": "opted_in"}
        for email in emails
    ]
    profiles.append(
        {"system_id": "twin", "email": "objector", "email_subscribe": "unsubscribed"}
    )
    source = exports(
        profiles,
        login_user=[(n, email, None) for n, email in enumerate(emails)],
        diner_order_agg=[
            (email, datetime(2023, 5, 17 + (email == "active")), *[None] * 5)
            for email in emails
        ],
        diner_last_address=[
            (n, "0.01", lon, "1")
            for n, lon in enumerate(["0.01", "0.01", "0.01", "0.5"])
        ],
        **ONE_ZONE,
    )
    assert collect_sorted_tuples(winback_audience(spark, source)) == [
        ("lapsed", "lapsed", datetime(2023, 5, 17), 1)
    ]


def test_orders_are_attributed_to_last_touch_within_seven_days(spark, exports):
    received_times = {
        "early": "2024-05-31 23:59:59",
        "edge": "2024-06-01",
        "y": "2024-06-08",
        "x": "2024-06-08",
    }
    campaigns = [
        {"api_campaign_id": campaign_id, "last_received": received_at}
        for campaign_id, received_at in received_times.items()
    ]
    campaigns += [
        {"last_received": "2024-06-08", "in_control": True},
        {"last_received": "2024-06-08 00:00:01"},
    ]
    order_specs = [
        (1, 7, "2024-06-08", "delivered"),
        (2, 7, "2024-06-20", "delivered"),
        (3, 7, "2024-06-08", "refunded"),
    ]
    order_specs.append((4, None, "2024-06-08", "delivered"))
    orders = [
        (n, "20240621_0000", diner, 10, None, None, placed_at, status, *[None] * 8)
        for n, diner, placed_at, status in order_specs
    ]
    source = exports(
        *[[recipient("a", *campaigns, external_id="7")]] * 2, order_extract=orders
    )
    actual_df = campaign_order_attribution(spark, source).select(
        "order_id", "touch_count", "campaign_id"
    )
    assert collect_sorted_tuples(actual_df) == [(1, 3, "x"), (2, 0, None), (4, 0, None)]


def test_updates_include_only_newer_dates_and_are_written_as_json_lines(
    spark, exports, workspace
):
    last_order_dates = {1: "2024-05-02T01:00:00+01:00", 2: "2024-05-01", 3: None}
    profiles = [
        recipient(
            f"p{n}", external_id=n, custom_attributes={"last_order_date": order_date}
        )
        for n, order_date in last_order_dates.items()
    ]
    source = exports(
        profiles,
        login_user=[(1, "shared", None), (2, "shared", None)],
        diner_order_agg=[("shared", datetime(2024, 5, 2), *[None] * 5)],
        diner_last_address=[(1, "0.01", "0.01", "1")],
        **ONE_ZONE,
    )
    payloads = collect_sorted_tuples(
        export_profile_updates(spark, source, workspace=workspace).select("payload")
    )
    assert [json.loads(payload)["custom_attributes"] for (payload,) in payloads] == [
        {"deliverable_restaurants": [10]},
        {"deliverable_restaurants": [], "last_order_date": "2024-05-02T00:00:00Z"},
    ]
    assert (
        collect_sorted_tuples(
            spark.read.text(workspace.path("profile_updates"), recursiveFileLookup=True)
        )
        == payloads
    )
