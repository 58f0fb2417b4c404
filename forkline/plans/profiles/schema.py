"""The marketing profile schema and the rules for its export format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from forkline.functions.text import classify
from forkline.operators.flatten import Layout


def _record(field_names: str, **types: DataType) -> StructType:
    """Build a struct type from ordered, whitespace-separated field names. Types default to string."""
    return StructType(
        [StructField(n, types.get(n, StringType())) for n in field_names.split()]
    )


def _struct_array(field_names: str, **types: DataType) -> ArrayType:
    return ArrayType(_record(field_names, **types))


_FLAG, _COUNT = BooleanType(), LongType()

# Campaign engagement flags.
CLICK_FLAGS = ("clicked_email", "clicked_triggered_in_app_message")
OPEN_FLAGS = ("opened_email", "open_push")

# The fields of the export format, in order. All dates are exported as strings.
PROFILE_SCHEMA = _record(
    """apps system_id campaigns_received canvases_received country created_at custom_attributes
    custom_events devices email email_subscribe email_unsubscribed_at external_id first_name
    gender language last_name purchases push_opted_in_at push_subscribe push_tokens
    push_unsubscribed_at random_bucket time_zone total_revenue uninstalled_at user_aliases""",
    apps=_struct_array(
        "first_used last_used name platform sessions version", sessions=_COUNT
    ),
    campaigns_received=_struct_array(
        """api_campaign_id converted engaged in_control last_received name variation_api_id
        variation_name""",
        converted=_FLAG,
        engaged=StructType(
            [StructField(name, _FLAG) for name in CLICK_FLAGS + OPEN_FLAGS]
        ),
        in_control=_FLAG,
    ),
    canvases_received=_struct_array(
        """api_canvas_id in_control is_in_control last_entered last_entered_control_at
        last_exited last_received_message name steps_received variation_name""",
        is_in_control=_FLAG,
        steps_received=_struct_array("api_canvas_step_id last_received name"),
    ),
    custom_attributes=_record(
        """active_flag date_created email_deliverability_status email_permission_status
        is_corporate last_email_click_date last_email_delivered_date last_email_open_date
        last_order_date responsys_last_open_date source_first source_recent zip_code"""
    ),
    custom_events=_struct_array("count first last name", count=_COUNT),
    devices=_struct_array("ad_tracking_enabled career device_id idfa idfv model os"),
    purchases=_struct_array("count first last name", count=_COUNT),
    push_tokens=_struct_array(
        "app device_id notifications_enabled platform token",
        notifications_enabled=_FLAG,
    ),
    random_bucket=_COUNT,
    total_revenue=DoubleType(),
    user_aliases=_struct_array("alias_label alias_name"),
)

# (file path substring, brand) pairs. The first match wins.
BRAND_RULES = (("xxx", "type1"), ("yyy", "type2"), ("zzz", "type3"))

# Subscription states that permit messaging.
CONSENTING_STATES = ("subscribed", "opted_in")

# Sort key for the versions of a profile. The highest value is the latest version.
VERSION_ORDER = ("export_date", "file_path", "line_no")

PROFILE_LAYOUT = Layout(
    attributes="custom_attributes",
    overflow="data_json",
    overflow_arrays={"custom_events": ("name", "first", "last")},
    text_arrays={"user_aliases": ("alias_label", "alias_name")},
)


def prune_profile_schema(*field_names: str) -> StructType:
    """Prune the schema to `system_id` and the given fields. The parser skips all others cheaply."""
    return StructType(
        [PROFILE_SCHEMA[name] for name in dict.fromkeys(("system_id", *field_names))]
    )


def brand() -> Column:
    """Derive the brand from the column `file_path`; null where no rule matches."""
    return classify(F.col("file_path"), BRAND_RULES)
