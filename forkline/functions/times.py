"""ISO 8601 timestamp helpers. Results are naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.columns import by_name

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400

_ISO_BASIC_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"
_ISO_EXTENDED_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal from a datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt)}'")


@by_name
def to_utc_time(text: Column) -> Column:
    """Parse a string into a `timestamp_ntz` normalized to UTC. Return null for invalid input.

    Accepted formats are `yyyy-MM-dd`; that date followed by `T` or a space, `HH:mm:ss`, optional fractional
    seconds and an optional `Z` or `+HH:mm`; and `yyyyMMddTHHmmssZ`. A missing offset means UTC.
    """
    has_offset = F.substring(text, -6, 1).isin("+", "-") & text.contains(":")
    offset = F.when(has_offset, F.substring(text, -6, 6))
    offset_interval = F.coalesce(
        offset.try_cast("interval hour to minute"), F.expr("INTERVAL 0 MINUTE")
    )
    return _parse_local_timestamp(text) - offset_interval


def as_instant(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp` representing the same instant."""
    return F.concat(utc_time.cast("string"), F.lit("Z")).try_cast("timestamp")


def truncate_to_hour(utc_time: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would convert via the session time zone."""
    midnight = utc_time.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(utc_time))


def days_before(utc_time: Column, as_of: datetime) -> Column:
    """Return the fractional number of days from `utc_time` to `as_of`."""
    return (timestamp_literal(as_of) - utc_time).cast("bigint") / SECONDS_PER_DAY


def to_local_date(text: Column) -> Column:
    """Parse the local date from a timestamp string, without applying its UTC offset."""
    return _parse_local_timestamp(text).cast("date")


def _parse_local_timestamp(text: Column) -> Column:
    expanded = F.regexp_replace(text, _ISO_BASIC_PATTERN, "$1-$2-$3 $4:$5:$6")
    normalized = F.when(text.rlike(_ISO_EXTENDED_PATTERN), text).when(
        text.rlike(_ISO_BASIC_PATTERN), expanded
    )
    return normalized.try_cast("timestamp_ntz")
