"""Column expressions for parsing and validating JSON Lines.

A line is blank if it contains only spaces and tabs, a record if it is exactly one well-formed JSON
object, and malformed otherwise. Spark's JSON functions stop after the first value, so they would
accept an object with trailing garbage. Each line is therefore parsed inside a JSON envelope, whose
end marker is reached only if the line is one complete value. The marker holds the line's hash, so
the line cannot spoof it.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from forkline.functions.columns import by_name, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Duplicate key detection can skip over values nested up to this depth.
_MAX_NESTING_DEPTH = 16


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


@by_name
def is_record(line: Column) -> Column:
    """Check whether a line is exactly one JSON object, without converting any of its values."""
    return F.coalesce(
        let(
            _parse_envelope(line, StructType()),
            lambda parsed: _is_single_object(parsed, line),
        ),
        F.lit(False),
    )


@by_name
def read_checked(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line with a schema into `struct<record, fits>`, or null if it is not a record.

    Unknown keys are dropped, and string fields accept any value as text. Any other type mismatch
    yields a null value and sets `fits` to false. Only those lines are parsed a second time.
    """

    def unpack_envelope(envelope: Column) -> Column:
        matches_schema = envelope["fault"].isNull()
        result = F.struct(
            F.get(envelope["values"], 0).alias("record"), matches_schema.alias("fits")
        )
        return F.when(
            _is_single_object(envelope, line) & (matches_schema | is_record(line)),
            result,
        )

    return let(_parse_envelope(line, schema), unpack_envelope)


@by_name
def read_record(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line with a schema, returning null if it is blank or malformed."""
    return read_checked(line, schema)["record"]


@by_name
def read_typed(line: Column, schema: StructType) -> Column:
    """Parse a line like `read_checked`, using only the last value of each duplicate key.

    The parser already does this when all values match the schema. Other lines are reparsed with keys deduplicated.
    """
    parsed = read_checked(line, schema)
    if all(isinstance(field.dataType, StringType) for field in schema):
        return parsed
    reparsed = let(
        _drop_duplicate_keys(line, schema), lambda text: read_checked(text, schema)
    )
    return let(
        parsed,
        lambda first_pass: F.when(~first_pass["fits"], reparsed).otherwise(first_pass),
    )


@by_name
def first_misfit(line: Column, schema: StructType) -> Column:
    """Return the name of a record's first top-level field with a type mismatch at any depth."""
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]

    def find_first_mismatch(text: Column) -> Column:
        mismatches = (
            F.when(
                _parse_envelope(text, StructType([field]))["fault"].isNotNull(),
                field.name,
            )
            for field in non_string_fields
        )
        return F.coalesce(*mismatches, F.lit(None).cast("string"))

    return let(_drop_duplicate_keys(line, schema), find_first_mismatch)


def _drop_duplicate_keys(record: Column, schema: StructType) -> Column:
    """Keep only the last occurrence of each schema-declared key within an object, at any depth."""
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    up_to_comma = rf'(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}},]++|{nested_pattern})++,'
    key_pattern = "|".join(
        re.escape(json.dumps(key, ensure_ascii=False))
        for key in sorted(_declared_keys(schema))
    )
    key_backref = r"\s*+\1\s*+:"
    duplicate_lookahead = f"(?=(?:(?!{key_backref}){up_to_comma})*+{key_backref})"
    return F.regexp_replace(
        record,
        rf"(?<=[{{,])\s*+({key_pattern})\s*+:{up_to_comma}{duplicate_lookahead}",
        "",
    )


def _declared_keys(data_type: DataType) -> set[str]:
    match data_type:
        case StructType():
            return set(data_type.names).union(
                *(_declared_keys(field.dataType) for field in data_type)
            )
        case ArrayType():
            return _declared_keys(data_type.elementType)
        case _:
            return set()


def _parse_envelope(line: Column, schema: StructType | MapType) -> Column:
    envelope_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add("end", "long")
        .add("fault", "string")
    )
    text = F.concat(
        F.lit('{"values":['),
        line,
        F.lit(',null],"end":'),
        F.xxhash64(line).cast("string"),
        F.lit("}"),
    )
    return F.from_json(text, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_object(envelope: Column, line: Column) -> Column:
    values = envelope["values"]
    return (
        (envelope["end"] == F.xxhash64(line))
        & (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
    )
