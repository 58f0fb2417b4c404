"""Cast a DataFrame's columns to the types of a target schema, matching by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from forkline.functions.columns import by_name, quote_name
from forkline.functions.text import to_boolean, to_decimal, to_integer, to_number
from forkline.functions.times import as_instant, to_utc_time, to_local_date


class ColumnMismatchError(ValueError):
    """Raised when a dataset's columns do not match the target schema."""


@by_name
def from_text(text: Column, target: DataType) -> Column:
    """Parse a string column as the target type, returning null for invalid values."""
    match target:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, target)
        case DecimalType():
            return to_decimal(text, target)
        case FloatType() | DoubleType():
            return to_number(text, target)
        case BooleanType():
            return to_boolean(text)
        case TimestampNTZType():
            return to_utc_time(F.trim(text))
        case TimestampType():
            return as_instant(to_utc_time(F.trim(text)))
        case DateType():
            return to_local_date(F.trim(text))
        case ArrayType() | MapType() | StructType():
            return F.from_json(text, target)
        case _:
            return text.try_cast(target)


def cast_column(field: StructField, target: DataType, strict: bool = False) -> Column:
    """Cast one column. Values that cannot be cast become null, or fail the job if `strict` is set."""
    column = F.col(quote_name(field.name))
    if field.dataType.simpleString() == target.simpleString():
        return column
    is_string = isinstance(field.dataType, StringType)
    converted = (
        from_text(quote_name(field.name), target)
        if is_string
        else column.try_cast(target)
    )
    if not strict:
        return converted
    message = F.lit(f"{field.name} holds a value that is no {target.simpleString()}: ")
    cast_error = F.raise_error(F.concat(message, column.cast("string")))
    return F.coalesce(converted, F.when(column.isNotNull(), cast_error))


def cast_columns(df: DataFrame, target: StructType, strict: bool = False) -> DataFrame:
    """Cast the columns found in the target (case-insensitive). No columns are added, dropped or reordered."""
    target_types = {field.name.lower(): field.dataType for field in target}
    return df.select(
        *(
            cast_column(
                field, target_types.get(field.name.lower(), field.dataType), strict
            ).alias(field.name)
            for field in df.schema
        )
    )


def conform_to_schema(
    df: DataFrame, target: StructType, strict: bool = False
) -> DataFrame:
    """Select, order and cast columns to match the target schema exactly. Missing columns are filled with null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target_field: StructField) -> Column:
        if target_field.name.lower() not in source_fields:
            return F.lit(None).cast(target_field.dataType)
        return cast_column(
            source_fields[target_field.name.lower()], target_field.dataType, strict
        )

    return df.select(*(conform_column(field).alias(field.name) for field in target))


def validate_columns(df: DataFrame, target: StructType) -> None:
    """Raise `ColumnMismatchError` on extra, duplicate or missing columns, ignoring order and case."""
    actual = Counter(name.lower() for name in df.columns)
    expected = Counter(name.lower() for name in target.names)
    if actual != expected:
        raise ColumnMismatchError(
            f"columns differ from the target: missing {sorted(expected - actual)},"
            f" extra {sorted(actual - expected)}"
        )


def validate_schema_widening(old_schema: StructType, new_schema: StructType) -> None:
    """Reject type changes other than widening, so that existing files can still be read without data loss."""
    old_types = {field.name.lower(): field.dataType for field in old_schema}
    common_fields = [field for field in new_schema if field.name.lower() in old_types]
    incompatible_cols = [
        field.name
        for field in common_fields
        if not _is_widening(old_types[field.name.lower()], field.dataType)
    ]
    if incompatible_cols:
        raise ColumnMismatchError(
            f"the types of {incompatible_cols} would change other than by widening"
        )


def count_cast_failures(
    df: DataFrame, target: StructType, by: Sequence[str]
) -> DataFrame:
    """Count the values that would become null when cast, per group and converted string column.

    All columns are checked in a single scan. Valid values are pre-aggregated into one group, so
    only the distinct invalid strings are shuffled.
    """
    target_types = {field.name.lower(): field.dataType for field in target}
    checks = []
    for field in df.schema:
        target_type = target_types.get(field.name.lower(), field.dataType)
        if isinstance(field.dataType, StringType) and target_type != field.dataType:
            text = F.col(quote_name(field.name))
            checks.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    text.isNull().alias("was_null"),
                    F.when(cast_column(field, target_type).isNull(), text).alias(
                        "failed"
                    ),
                )
            )
    counts = (
        df.select(*by, F.inline(F.array(*checks)))
        .groupBy(*by, "column_name", "was_null", "failed")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    has_failed = F.col("failed").isNotNull()
    return counts.groupBy(*by, "column_name").agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(F.col("was_null"), n).otherwise(0)).alias("null_count"),
        F.sum(F.when(has_failed, n).otherwise(0)).alias("failed_count"),
        F.min(F.when(has_failed, F.struct(-n, "failed")))["failed"].alias(
            "top_failed_value"
        ),
    )


def _is_widening(old_type: DataType, new_type: DataType) -> bool:
    integer_types = [ByteType(), ShortType(), IntegerType(), LongType()]
    match old_type, new_type:
        case IntegralType(), IntegralType():
            return integer_types.index(old_type) <= integer_types.index(new_type)
        case DecimalType(), DecimalType():
            return (
                0
                <= new_type.scale - old_type.scale
                <= new_type.precision - old_type.precision
            )
        case FloatType(), DoubleType():
            return True
        case _:
            return old_type.simpleString() == new_type.simpleString()
