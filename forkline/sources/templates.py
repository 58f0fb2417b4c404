"""Parameterized SQL templates that bind table names and values instead of interpolating them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forkline.functions.times import timestamp_literal


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal, for catalog statements that do not support parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def run_template(
    spark: SparkSession,
    template: str,
    parameters: Mapping[str, object],
    view_name: str | None = None,
) -> DataFrame:
    """Run a statement with `:name` parameter markers, and register the result as `view_name` if given.

    Use `IDENTIFIER(:name)` for parameters that name a table or a column. Spark binds the
    parameters itself, which prevents SQL injection. Datetimes are bound as UTC wall-clock
    times, regardless of the session or system time zone.
    """
    bound_parameters = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    result_df = spark.sql(template, args=bound_parameters)
    if view_name is not None:
        result_df.createOrReplaceTempView(view_name)
    return result_df
