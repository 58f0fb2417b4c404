from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.functions.text import classify
from forkline.functions.times import days_before, truncate_to_hour
from forkline.operators.conform import (
    ColumnMismatchError,
    cast_columns,
    conform_to_schema,
    validate_columns,
)
from tests.comparison import collect_records, collect_sorted_tuples

# Synthetic test values, both valid and intentionally malformed.
CONVERSIONS = {
    "int": {
        " +3 ": 3,
        "-007": -7,
        "2.5": None,
        "2147483648": None,
        "": None,
        "1e2": None,
        "٣": None,
    },
    "bigint": {
        "2147483648": 2147483648,
        "9223372036854775808": None,
        "1,200": None,
        "5\n": None,
    },
    "double": {
        " 1.25e-1 ": 0.125,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "29,5", ".", "n/a"]
        ),
    },
    "float": {"0.25": 0.25, "15%": None, "1e39": None},
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1.5e1 ": Decimal("15.00"),
        **dict.fromkeys(["999.995", "$18.40", ""]),
    },
    "boolean": {
        " YES ": True,
        "t": True,
        "1": True,
        "No": False,
        "0": False,
        "2": None,
        "": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-06-01T23:30:00-05:00": date(2024, 6, 1),
        "20240601T233000Z": date(2024, 6, 1),
        **dict.fromkeys(
            ["2023-02-29", "0000-00-00", "2024", "2024-6-1", "2024-06-01 junk"]
        ),
    },
    "timestamp_ntz": {
        " 2024-06-01 ": datetime(2024, 6, 1),
        "2024-06-01T23:30:00-05:00": datetime(2024, 6, 2, 4, 30),
        "2024-06-01T00:10:00-00:30": datetime(2024, 6, 1, 0, 40),
        "2024-06-01 00:10:00+05:45": datetime(2024, 5, 31, 18, 25),
        "2024-06-01T01:02:03.9999999999Z": datetime(2024, 6, 1, 1, 2, 3, 999999),
        "20240601T010203Z": datetime(2024, 6, 1, 1, 2, 3),
        **dict.fromkeys(
            ["06/03/2024 7:15 PM", "2024-06-01T25:00:00", "now", "01:02:03", ""]
        ),
    },
    "timestamp": {"2024-06-01 12:00:00": datetime(2024, 6, 1, 12, tzinfo=timezone.utc)},
    "array<int>": {"[1, 2]": [1, 2], "junk": None},
    "string": {" kept ": " kept "},
}


@pytest.mark.parametrize("target", CONVERSIONS)
def test_strings_cast_to_target_type_or_null(frame, target):
    expected = CONVERSIONS[target] | {None: None}
    df = frame("text string, value string", [(text, text) for text in expected])
    schema = StructType.fromDDL(f"VALUE {target}")
    converted_df = cast_columns(df, schema)
    assert dict(collect_sorted_tuples(converted_df)) == expected
    assert dict(collect_sorted_tuples(cast_columns(converted_df, schema))) == expected


def test_conform_orders_fills_and_drops_columns(frame):
    df = frame("extra int, `B.c` string, a int", [(1, "2", 3)])
    schema = StructType.fromDDL("a string, missing date, `b.c` bigint")
    assert collect_records(conform_to_schema(df, schema)) == [
        {"a": "3", "missing": None, "b.c": 2}
    ]


def test_strict_cast_error_reports_invalid_value(frame):
    schema = StructType.fromDDL("n int")
    assert collect_sorted_tuples(
        conform_to_schema(frame("n string", [("1",), (None,)]), schema, strict=True)
    ) == [(1,), (None,)]
    with pytest.raises(Exception, match="n holds a value that is no int: two"):
        conform_to_schema(frame("n string", [("two",)]), schema, strict=True).collect()


def test_validation_reports_extra_and_missing_columns(frame):
    schema = StructType.fromDDL("a int, b int")
    validate_columns(frame("B int, a string", []), schema)
    with pytest.raises(ColumnMismatchError, match=r"missing \['b'\], extra \['c'\]"):
        validate_columns(frame("a int, c int", []), schema)


def test_classify_uses_first_case_sensitive_match(frame):
    paths_df = frame("path string", [("b/a",), ("b",), ("A",), (None,)])
    rules = [("a", "first"), ("b", "second")]
    labels_df = paths_df.select(
        "path", classify(F.col("path"), rules), classify(F.col("path"), rules, "other")
    )
    assert set(collect_sorted_tuples(labels_df)) == {
        ("b/a", "first", "first"),
        ("b", "second", "second"),
        ("A", None, "other"),
        (None, None, "other"),
    }


def test_timestamp_arithmetic_ignores_session_time_zone(frame):
    timestamp_col = F.col("moment")
    df = frame(
        "moment timestamp_ntz",
        [(datetime(2024, 5, 30, 12, 0, 0),), (datetime(2024, 6, 1, 0, 36),)],
    )
    actual = collect_sorted_tuples(
        df.select(
            truncate_to_hour(timestamp_col),
            days_before(timestamp_col, datetime(2024, 6, 1)),
        )
    )
    assert actual == [(datetime(2024, 5, 30, 12), 1.5), (datetime(2024, 6, 1), -0.025)]
