"""Normalize the nested arrays of current profiles into flat tables that plain SQL can join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.concurrency import run_concurrently
from forkline.plans.profiles.schema import PROFILE_SCHEMA
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sinks.runs import run_id_after
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace, materialize, scratch_scope
from forkline.sources.tables import Source

# Maps each child table to the field used to label its rows.
CHILD_LABELS = {
    "apps": "name",
    "campaigns_received": "api_campaign_id",
    "canvases_received": "api_canvas_id",
    "steps_received": "api_canvas_step_id",
    "custom_events": "name",
    "devices": "device_id",
    "purchases": "name",
    "push_tokens": "token",
    "user_aliases": "alias_name",
}
PARENT_TABLE = "profiles"


def normalize_profiles(profiles: DataFrame) -> dict[str, DataFrame]:
    """Split profiles into a parent table and one child table per array, without a shuffle.

    A child row has `system_id`, `parent_position` (the canvas position for steps, otherwise 0),
    `item_position` and the element's fields. Nested structs become `<struct>_<field>` columns.
    """
    root_df = profiles.withColumn("item_position", F.lit(0))
    tables = {
        name: _explode_child_array(root_df, name)
        for name in CHILD_LABELS
        if name in profiles.columns
    }
    tables["steps_received"] = _explode_child_array(
        tables["canvases_received"], "steps_received"
    )
    tables[PARENT_TABLE] = profiles
    return {
        name: _flatten_structs(df.drop(*CHILD_LABELS)) for name, df in tables.items()
    }


def profile_child_tables(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the parent and child tables of the current profiles, and list every child row.

    The JSON is parsed once and materialized in columnar form, so each child reads only its own column.
    """
    workspace = workspace or Workspace.fresh(spark, "profiles")
    with scratch_scope():
        normalized = normalize_profiles(
            materialize(get_current_profiles(spark, source, *PROFILE_SCHEMA.names))
        )
        tables = {
            name: SnapshotTable.within(workspace, name, max_files=None)
            for name in normalized
        }
        run_id = run_id_after(
            [run for table in tables.values() for run in table.runs()]
        )
        run_concurrently(
            spark,
            lambda name: tables[name].publish(normalized[name], run_id),
            normalized,
        )

    def read_child_rows(name: str) -> DataFrame:
        label = F.col(CHILD_LABELS[name]).alias("item_label")
        key_columns = [
            F.lit(name).alias("child_table"),
            "parent_position",
            "item_position",
        ]
        return tables[name].read().select("system_id", *key_columns, label)

    return reduce(DataFrame.union, map(read_child_rows, CHILD_LABELS))


def _explode_child_array(parent_df: DataFrame, array_column: str) -> DataFrame:
    exploded = parent_df.select(
        "system_id",
        F.col("item_position").alias("parent_position"),
        F.posexplode(array_column).alias("index", "element"),
    )
    return exploded.selectExpr(
        "system_id", "parent_position", "index + 1 AS item_position", "element.*"
    )


def _flatten_structs(df: DataFrame) -> DataFrame:
    columns = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            columns += [
                f"{field.name}.{child} AS {field.name}_{child}"
                for child in field.dataType.names
            ]
        else:
            columns.append(field.name)
    return df.selectExpr(*columns)
