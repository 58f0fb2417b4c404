"""Read job input tables from a directory, a catalog or existing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkline.sinks.catalog import create_external_table
from forkline.sources.scratch import Workspace

Source = str | Mapping[str, str | DataFrame]
"""A directory containing `<name>.parquet`, or a mapping from each name to a catalog table or DataFrame."""

SCHEMAS = {
    "profile_lines": """file_path string, line_no bigint, export_date date,
        landed_at timestamp_ntz, json_text string""",
    "restaurant": """cust_id bigint, zip string, test_restaurant boolean,
        package_state_type_id int, restaurant_name string, cuisine string, lat double,
        lon double""",
    "geom": "geom_id bigint, cust_id bigint, g string",
    "postal_code_dim": "postal_code string, cbsa_name string",
    "login_user": "login_user_id bigint, email string, created_at timestamp_ntz",
    "diner_last_address": "diner_id bigint, lat string, lon string, zip string",
    "diner_order_agg": """diner_email string, last_order_date_ct timestamp_ntz,
        first_order_date_ct timestamp_ntz, cust_id bigint, brand string, order_count int,
        total_spend decimal(12,2)""",
    "order_extract": """order_id bigint, run_id string, diner_id bigint, cust_id bigint,
        brand string, dt string, placed_at string, order_status string, channel_code int,
        order_total string, item_count string, reward_points string, tip_rate string,
        is_pickup string, lat string, lon string""",
    "address_change": """change_id bigint, diner_id bigint, is_delete boolean, lat string,
        lon string, zip string, changed_at timestamp_ntz, received_at timestamp_ntz""",
    "geom_change": """change_id bigint, geom_id bigint, is_delete boolean, cust_id bigint,
        g string, changed_at timestamp_ntz, received_at timestamp_ntz""",
}


def load(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one input table. Explicit schemas avoid schema inference from the Parquet footers."""
    if isinstance(source, Mapping):
        table = source[name]
        return spark.table(table) if isinstance(table, str) else table
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def register_sources(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> dict[str, str]:
    """Return a SQL identifier for each input, registering files as external tables and DataFrames as temp views."""
    if isinstance(source, Mapping):
        return {name: _register_view(name, source[name]) for name in names}
    workspace = Workspace.fresh(spark, "inputs")
    tables = {name: workspace.table(name) for name in names}
    for name, table in tables.items():
        schema = StructType.fromDDL(SCHEMAS[name])
        create_external_table(spark, table, schema, f"{source}/{name}.parquet")
    return tables


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as run, directory or field metadata."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _register_view(name: str, table: str | DataFrame) -> str:
    if isinstance(table, str):
        return table
    view_name = f"{name}_{uuid.uuid4().hex}"
    table.createTempView(view_name)
    return view_name
