"""Apply user-defined Python or JVM functions to a DataFrame.

The library's jobs use built-in expressions. These helpers are for logic with no built-in equivalent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


class RecordMismatchError(ValueError):
    """Raised when a user-defined function's result does not match the declared schema."""


def apply_scalar(
    df: DataFrame,
    input_col: str,
    function: Callable,
    result_type: DataType | str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` by applying a Python UDF to `input_col`. Only the input column leaves the JVM."""
    return df.withColumn(
        output_col, F.udf(function, result_type, useArrow=True)(input_col)
    )


def map_records(
    df: DataFrame, function: Callable[[dict], Mapping], schema: StructType | str
) -> DataFrame:
    """Map each row, passed as a dict, to exactly one dict matching `schema`.

    Rows are processed in Arrow batches without a shuffle. A result with mismatched keys or a
    value of the wrong type fails the job with an error that names the field.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                [function(record) for record in batch.to_pylist()], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def load_jvm_function(
    spark: SparkSession, jar_path: str, class_name: str, result_type: DataType | str
) -> Callable[..., Column]:
    """Register a Java UDF from a JAR and return a column function that needs no Python worker.

    The class must implement one of Spark's Java UDF interfaces (`UDF1`, `UDF2`, etc.).
    """
    if '"' in jar_path or " " in jar_path:
        raise ValueError(
            f"Spark cannot load an archive whose path has spaces or quotes: {jar_path}"
        )
    spark.sql(f'ADD JAR "{jar_path}"')
    udf_name = f"user_function_{uuid.uuid4().hex}"
    spark.udf.registerJavaFunction(udf_name, class_name, result_type)
    return lambda *columns: F.call_function(udf_name, *columns)


def _to_record_batch(records: list, schema: pa.Schema) -> pa.RecordBatch:
    expected_fields = set(schema.names)
    for record in records:
        if not isinstance(record, Mapping) or record.keys() != expected_fields:
            actual = (
                list(record) if isinstance(record, Mapping) else type(record).__name__
            )
            raise RecordMismatchError(
                f"expected a record with {schema.names}, got {actual}"
            )
    columns = [
        _to_arrow_array([record[field.name] for record in records], field)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _to_arrow_array(values: list, field: pa.Field) -> pa.Array:
    error_prefix = f"field {field.name} must be {field.type}"
    if not field.nullable and None in values:
        raise RecordMismatchError(f"{error_prefix}, got None")
    # Arrow would silently truncate floats to integers.
    if pa.types.is_integer(field.type) and any(
        isinstance(value, float) for value in values
    ):
        raise RecordMismatchError(f"{error_prefix}, got a float")
    try:
        return pa.array(values, field.type)
    except (pa.ArrowException, OverflowError, TypeError) as error:
        raise RecordMismatchError(f"{error_prefix}: {error}") from None
