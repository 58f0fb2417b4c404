"""Detect schema drift between the profile exports and the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.functions.columns import evaluate_once
from forkline.functions.members import json_type, members_of, read_members
from forkline.operators.flatten import KnownKeys
from forkline.plans.profiles.schema import PROFILE_LAYOUT, PROFILE_SCHEMA
from forkline.plans.profiles.staging import read_archived_lines, read_exported_lines
from forkline.sources.json_lines import infer_fields, infer_schema, read_records
from forkline.sources.tables import Source


def infer_profile_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the nested schema of the export files, as one row per field or array element."""
    return infer_fields(read_exported_lines(spark, source))


def read_inferred_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export files with an inferred schema, including undeclared keys."""
    lines = read_exported_lines(spark, source).drop("file_path")
    return read_records(lines, infer_schema(lines))


def profile_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export's keys by JSON type, and flag those that are undeclared or new."""

    def extract_key_types(fields: Column, scope: str) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda entry: F.struct(
                F.lit(scope).alias("key_scope"),
                entry["key"].alias("key_name"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    top_level_fields = F.col("members")
    key = F.col("key_name")
    attributes = members_of(top_level_fields[PROFILE_LAYOUT.attributes])
    keys = F.concat(
        extract_key_types(top_level_fields, "top"),
        extract_key_types(attributes, "attribute"),
    )
    group_keys = ["key_scope", "key_name", "json_type"]
    counts = (
        read_archived_lines(spark, source)
        .select(
            "export_date", evaluate_once(read_members("json_text")).alias("members")
        )
        .select("export_date", F.inline(keys))
        .groupBy("export_date", *group_keys)
        .agg(F.count("*").alias("line_count"))
    )
    declared = KnownKeys.declared(PROFILE_SCHEMA, PROFILE_LAYOUT)
    is_declared = F.when(F.col("key_scope") == "top", key.isin(*declared.top))
    first_seen = F.min("export_date").over(Window.partitionBy(*group_keys))
    return counts.withColumns(
        {
            "is_declared": is_declared.otherwise(key.isin(*declared.attributes)),
            "is_new": F.col("export_date") == first_seen,
        }
    )
