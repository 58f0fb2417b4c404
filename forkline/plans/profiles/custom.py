"""Apply user-defined Python functions to raw export lines. The default functions serve as examples."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forkline.operators.user_functions import apply_scalar, map_records
from forkline.plans.profiles.schema import BRAND_RULES
from forkline.plans.profiles.staging import read_archived_lines
from forkline.sources.tables import Source, load

LINE_SUMMARY_SCHEMA = """file_path string, line_no bigint, system_id string, field_count int,
    attribute_count int, event_names string"""


def brand_of_path(path: str) -> str | None:
    """Return the brand of the first rule whose substring appears in the path."""
    return next((label for substring, label in BRAND_RULES if substring in path), None)


def summarize_line(line: dict) -> dict:
    """Count a line's non-null fields and attributes and list its event names; all null if malformed."""
    lineage = {"file_path": line["file_path"], "line_no": line["line_no"]}
    try:
        profile = json.loads(line["json_text"], parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        profile = None
    if not isinstance(profile, dict):
        return lineage | dict.fromkeys(
            ("system_id", "field_count", "attribute_count", "event_names")
        )

    system_id = profile.get("system_id")
    events = profile.get("custom_events")
    if not isinstance(system_id, str | None):
        system_id = json.dumps(system_id, separators=(",", ":"), ensure_ascii=False)
    entries = events if isinstance(events, list) else []
    event_names = [entry.get("name") for entry in entries if isinstance(entry, dict)]
    return lineage | {
        "system_id": system_id,
        "field_count": _count_non_null_fields(profile),
        "attribute_count": _count_non_null_fields(profile.get("custom_attributes")),
        "event_names": ",".join(name for name in event_names if isinstance(name, str)),
    }


def user_scalar_function(
    spark: SparkSession,
    source: Source,
    function: Callable = brand_of_path,
    result_type: str = "string",
    column: str = "file_path",
    output: str = "brand",
) -> DataFrame:
    """Apply a Python function to one column of every line. The default derives the brand from the path."""
    lines = apply_scalar(
        load(spark, source, "profile_lines"), column, function, result_type, output
    )
    return lines.select("file_path", "line_no", output)


def user_record_mapper(
    spark: SparkSession,
    source: Source,
    function: Callable[[dict], Mapping] = summarize_line,
    schema: str = LINE_SUMMARY_SCHEMA,
) -> DataFrame:
    """Map each line to one record of the given schema using a Python function."""
    return map_records(read_archived_lines(spark, source), function, schema)


def _count_non_null_fields(value: object) -> int:
    return (
        sum(field is not None for field in value.values())
        if isinstance(value, dict)
        else 0
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
