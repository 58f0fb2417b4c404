"""Helpers for reading corpus tables, building document keys and preserving passthrough columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import quote_name

DOC_KEY = ("doc", "version")
"""Internal key columns that identify and order documents. Neither is ever null."""

NULL_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(name, F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes to avoid decoding it in Python workers."""
    return text_or_empty().cast("binary")


def alias_passthrough_columns(df: DataFrame, *used_cols: str) -> DataFrame:
    """Alias all columns except `used_cols` to avoid name collisions with internal columns."""
    return df.toDF(
        *(
            name if name in used_cols else _passthrough_alias(i)
            for i, name in enumerate(df.columns)
        )
    )


def resolve_input_column(df: DataFrame, input_df: DataFrame, name: str) -> Column:
    """Resolve a column of `input_df` in a DataFrame derived from `alias_passthrough_columns(input_df)`."""
    return _resolve_input_columns(df, input_df)[input_df.columns.index(name)]


def restore_input_columns(
    df: DataFrame, input_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Select the input columns under their original names, then `result_cols`, which replace same-named inputs."""
    input_cols = zip(input_df.columns, _resolve_input_columns(df, input_df))
    return df.select(
        *(
            column.alias(name)
            for name, column in input_cols
            if name.lower() not in result_cols
        ),
        *result_cols,
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text`, and add the `DOC_KEY` columns."""
    return alias_passthrough_columns(docs, "doc_id", "text").withColumns(
        {"doc": _doc_id_or_sentinel(), "version": F.xxhash64(text_or_empty())}
    )


def join_on_doc_key(
    docs: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents from `with_doc_key` to a DataFrame with at most one row per `DOC_KEY`.

    Multiple such joins in one query need the same document columns, so they reuse one shuffle of the texts.
    """
    condition = (_doc_id_or_sentinel() == F.col("doc")) & (
        F.col("own_version") == F.col("version")
    )
    return (
        docs.drop("doc")
        .withColumnRenamed("version", "own_version")
        .join(right_df, condition, how)
        .drop("own_version")
    )


def replace_text(df: DataFrame, docs: DataFrame, new_text: Column) -> DataFrame:
    """Return exactly the columns of `docs`, updating `text` and `n_chars` where `new_text` is not null."""
    updated_df = df.withColumn("new_text", new_text)
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    columns = (
        (
            F.coalesce(updates[field.name].cast(field.dataType), column)
            if field.name in updates
            else column
        )
        for field, column in zip(docs.schema, _resolve_input_columns(df, docs))
    )
    return updated_df.select(*columns).toDF(*docs.columns)


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_DOC_ID))


def _passthrough_alias(index: int) -> str:
    return f"_input_{index}"


def _resolve_input_columns(df: DataFrame, input_df: DataFrame) -> list[Column]:
    available_cols = set(df.columns)
    names = (
        _passthrough_alias(i) if _passthrough_alias(i) in available_cols else name
        for i, name in enumerate(input_df.columns)
    )
    return [F.col(quote_name(name)) for name in names]
