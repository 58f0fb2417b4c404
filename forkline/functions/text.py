"""Strict parsers for string columns. Invalid input yields null and never raises an error.

Spark's built-in casts are too permissive for dirty feeds: they accept `NaN`, `1d` and `0x1p3` as numbers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forkline.functions.columns import by_name, first_match

NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


@by_name
def to_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a finite double or float, ignoring leading and trailing spaces."""
    number = text.try_cast(data_type)
    return F.when(_is_full_match(text, NUMBER_PATTERN) & is_finite(number), number)


def to_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale. Return null on overflow."""
    return F.when(_is_full_match(text, NUMBER_PATTERN), text.try_cast(data_type))


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer within the type's range. Other input, such as `2.5`, yields null."""
    return F.when(_is_full_match(text, r"[+-]?\d++"), text.try_cast(data_type))


def to_boolean(text: Column) -> Column:
    """Parse a boolean from `TRUE_VALUES` or `FALSE_VALUES`, ignoring case."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def classify(
    text: Column, rules: Iterable[tuple[str, str]], default: str | None = None
) -> Column:
    """Label text using the first matching `(substring, label)` rule. Matching is case-sensitive."""
    cases = [(text.contains(substring), label) for substring, label in rules]
    return first_match(cases, default).cast("string")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")
