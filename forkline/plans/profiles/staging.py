"""Load profile exports from JSON Lines files into typed tables, with per-line validation and lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import first_match, evaluate_once
from forkline.functions.documents import first_misfit, is_blank, read_record, read_typed
from forkline.operators.skew import lookup, ensure_min_partitions
from forkline.plans.profiles.schema import PROFILE_SCHEMA, brand, prune_profile_schema
from forkline.sinks.catalog import create_external_table
from forkline.sinks.runs import run_id_at
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.json_lines import land_lines, read_lines, read_records
from forkline.sources.scratch import (
    Workspace,
    materialize,
    scratch_folder,
    scratch_scope,
)
from forkline.sources.storage import Folder
from forkline.sources.tables import Source, load

STAGING_FILES = 200
STAGING_RETENTION_COUNT = 2

_DAY_PREFIX = "export_date="


def read_archived_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the table of raw export lines, with enough partitions to parse on all cores."""
    return ensure_min_partitions(load(spark, source, "profile_lines"))


def exclude_loaded_lines(lines: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Anti-join `lines` against `loaded_keys` on all its columns, which must include `file_path`.

    The keys are first filtered to the incoming files and materialized. The result is usually
    empty or small, which avoids shuffling the lines.
    """
    overlapping_keys = lookup(
        loaded_keys, lines.select("file_path").distinct(), "file_path", "semi"
    )
    return lookup(lines, materialize(overlapping_keys), loaded_keys.columns, "anti")


def restore_exports(spark: SparkSession, source: Source) -> Folder:
    """Write the archived lines to files in a new landing folder, partitioned by export date."""
    landing = scratch_folder(spark, "landing")
    land_lines(
        load(spark, source, "profile_lines"), landing.uri, folders=["export_date"]
    )
    return landing


def read_exported_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Restore the export files and read the lines of all days, each with its source file path."""
    landing = restore_exports(spark, source)
    return read_lines(spark, landing.uri, [folder.uri for folder in landing.folders()])


def parse_profiles_with_brand(lines: DataFrame) -> DataFrame:
    """Parse lines with the declared schema and add the brand derived from the file path."""
    return read_records(lines, PROFILE_SCHEMA).withColumn("brand", brand())


def open_staging_table(workspace: Workspace) -> SnapshotTable:
    """Open a workspace's staging table, which has the declared fields followed by `brand`."""
    table = SnapshotTable.within(
        workspace,
        "staged_profiles",
        keep=STAGING_RETENTION_COUNT,
        max_files=STAGING_FILES,
    )
    return table.create(PROFILE_SCHEMA[:].add("brand", "string"))


def read_staging_rows(
    spark: SparkSession,
    landing: str | Sequence[str],
    locations: Sequence[str] | None = None,
) -> DataFrame:
    """Read landing folder files as staging table rows, optionally limited to `locations`."""
    return parse_profiles_with_brand(read_lines(spark, landing, locations)).drop(
        "file_path"
    )


def list_export_days(landing: Folder) -> dict[str, str]:
    """Map the run id of each daily partition in a landing folder to its URI, oldest first."""
    partitions = [
        folder for folder in landing.folders() if folder.name.startswith(_DAY_PREFIX)
    ]
    return {
        run_id_at(
            datetime.fromisoformat(folder.name.removeprefix(_DAY_PREFIX))
        ): folder.uri
        for folder in partitions
    }


def stage_days(
    table: SnapshotTable, landing: str, partitions: Mapping[str, str]
) -> None:
    """Stage each pending daily partition as a separate run. Call again to resume after an interruption.

    A late-arriving partition does not replace a newer one as the current run.
    """
    for run_id, folder in table.pending(partitions).items():
        table.publish(
            read_staging_rows(table.spark, landing, [folder]),
            run_id,
            serve=not table.is_late(run_id),
        )


def stage_profiles(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Stage all exports as one run, with one row per non-blank line, and return the table.

    A malformed line still produces a row with its brand; all other fields are null.
    """
    table = open_staging_table(workspace or Workspace.fresh(spark, "profiles"))
    with scratch_scope():
        table.publish(read_staging_rows(spark, restore_exports(spark, source).uri))
    return table.read()


def stage_profiles_daily(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Stage each daily export as a separate run, and return the profiles in the retained runs."""
    table = open_staging_table(workspace or Workspace.fresh(spark, "profiles"))
    with scratch_scope():
        landing = restore_exports(spark, source)
        stage_days(table, landing.uri, list_export_days(landing))
    return list_retained_profiles(table)


def list_retained_profiles(table: SnapshotTable) -> DataFrame:
    """List the profiles in a staging table's retained runs, and flag those in the current run."""
    current_run = table.current_run()
    is_current = (
        F.col("run_id")
        .eqNullSafe(current_run and current_run.run_id)
        .alias("is_current")
    )
    return table.read_stored().select(
        "run_id",
        is_current,
        "system_id",
        "external_id",
        "email",
        "random_bucket",
        "brand",
    )


def declared_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export files with the declared schema, without persisting the result."""
    return read_records(
        read_exported_lines(spark, source).drop("file_path"), PROFILE_SCHEMA
    )


def list_profile_sources(spark: SparkSession, source: Source) -> DataFrame:
    """List the source file and the `system_id` of every non-blank line of the export files."""
    return read_records(read_exported_lines(spark, source), prune_profile_schema())


def get_line_brands(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the brand of each archived line from its file path."""
    return load(spark, source, "profile_lines").select(
        "file_path", "line_no", brand().alias("brand")
    )


def profile_file_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, malformed lines, missing ids and distinct profiles in each export file."""
    profile = F.col("profile")
    record = evaluate_once(read_record("json_text", prune_profile_schema())).alias(
        "profile"
    )
    return (
        read_exported_lines(spark, source)
        .select("file_path", record)
        .groupBy("file_path", brand().alias("brand"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(profile.isNull()).alias("broken_count"),
            F.count_if(profile.isNotNull() & profile["system_id"].isNull()).alias(
                "missing_id_count"
            ),
            F.count_distinct(profile["system_id"]).alias("profile_count"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into `profile`, adding `reason` and `bad_field` for invalid lines."""
    json_text = F.col("json_text")
    parsed = F.col("_checked")
    reason = first_match(
        [
            (parsed.isNull(), "broken"),
            (parsed["record"]["system_id"].isNull(), "missing_id"),
            (~parsed["fits"], "wrong_type"),
        ]
    )
    bad_field = F.when(
        F.col("reason") == "wrong_type", first_misfit("json_text", PROFILE_SCHEMA)
    )
    return (
        lines.filter(~is_blank(json_text))
        .withColumn("_checked", evaluate_once(read_typed("json_text", PROFILE_SCHEMA)))
        .withColumns({"reason": reason, "profile": parsed["record"]})
        .withColumn("bad_field", bad_field)
        .drop("_checked")
    )


def quarantine_profile_lines(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Append valid lines to `accepted_profiles` and invalid ones to `quarantined_lines`; return the latter.

    A line is rejected if it is malformed, has no id, or contains a value of the wrong type. Both
    tables are partitions of a single write, so the input is parsed once. Lines already in either
    table are skipped, so the job can be rerun after an interruption or when more files arrive.
    """
    workspace = workspace or Workspace.fresh(spark, "profiles")
    root = workspace.path("validated_lines")
    lines = read_archived_lines(spark, source)
    if Folder.at(spark, root).exists():
        loaded_keys = spark.read.schema("file_path string, line_no bigint").parquet(
            root
        )
        lines = exclude_loaded_lines(lines, loaded_keys.drop("target"))

    is_accepted = F.col("reason").isNull()
    lineage_columns = ["file_path", "line_no", "export_date", "brand"]
    error_columns = ["reason", "bad_field", "json_text"]
    routed_lines = (
        validate_lines(lines)
        .withColumns(
            {
                "brand": brand(),
                "profile": F.when(is_accepted, F.col("profile")),
                "json_text": F.when(~is_accepted, F.col("json_text")),
                "target": F.when(is_accepted, "accepted_profiles").otherwise(
                    "quarantined_lines"
                ),
            }
        )
        .select("target", *lineage_columns, *error_columns, "profile.*")
    )
    routed_lines.write.mode("append").partitionBy("target").parquet(root)
    for name, columns in (
        ("accepted_profiles", PROFILE_SCHEMA.names),
        ("quarantined_lines", error_columns),
    ):
        schema = routed_lines.select(*lineage_columns, *columns).schema
        create_external_table(
            spark, workspace.table(name), schema, f"{root}/target={name}"
        )
        spark.catalog.refreshTable(workspace.table(name))
    quarantined_lines = spark.table(workspace.table("quarantined_lines"))
    return quarantined_lines.select("file_path", "line_no", "reason", "bad_field")
