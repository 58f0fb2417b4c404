"""Derive each profile's latest version, change feed and consent history from the daily exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from forkline.operators.ranking import latest
from forkline.operators.skew import lookup, ensure_min_partitions
from forkline.plans.profiles.schema import (
    PROFILE_SCHEMA,
    VERSION_ORDER,
    brand,
    prune_profile_schema,
)
from forkline.plans.profiles.staging import read_archived_lines
from forkline.sinks.merged import MergedTable
from forkline.sources.batches import (
    batch_fingerprints,
    build_key_sequence,
    split_into_batches,
)
from forkline.sources.json_lines import read_records
from forkline.sources.scratch import Workspace, scratch_scope
from forkline.sources.tables import Source, load


def parse_profile_versions(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields, keeping the version ordering columns and dropping rows without a `system_id`."""
    records = read_records(
        lines.select(*VERSION_ORDER, "json_text"), prune_profile_schema(*fields)
    )
    return records.dropna(subset="system_id")


def get_current_profiles(
    spark: SparkSession, source: Source, *fields: str
) -> DataFrame:
    """Return the latest version of each profile with its brand.

    Only the requested fields are parsed and shuffled.
    """
    versions = parse_profile_versions(read_archived_lines(spark, source), *fields)
    return latest(versions, ["system_id"], VERSION_ORDER).withColumn("brand", brand())


def upsert_profiles(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the exports into a table of latest profile versions, one batch per landing date.

    The table has all declared fields. A late-arriving file never overwrites a newer export, and an
    interrupted job resumes from the first unmerged date. A date is merged again if its set of
    files has changed.
    """

    def get_latest_versions(df: DataFrame) -> DataFrame:
        first_seen = F.min("first_export_date")
        return latest(df, ["system_id"], VERSION_ORDER, first_export_date=first_seen)

    def parse_batch(batch: DataFrame) -> DataFrame:
        derived_columns = {"brand": brand(), "first_export_date": F.col("export_date")}
        return parse_profile_versions(batch, *PROFILE_SCHEMA.names).withColumns(
            derived_columns
        )

    workspace = workspace or Workspace.fresh(spark, "profiles")
    lines = load(spark, source, "profile_lines")
    table = MergedTable(
        spark,
        workspace.path("newest_profiles"),
        parse_batch(lines).schema,
        get_latest_versions,
    )
    landing_date = F.col("landed_at").cast("date")
    fingerprints = batch_fingerprints(lines, landing_date, "file_path")
    with scratch_scope():
        for batch_date, batch in split_into_batches(lines, landing_date).items():
            table.merge(
                f"{batch_date}: {fingerprints[batch_date]}",
                parse_batch(ensure_min_partitions(batch)),
            )
    return table.read().select(
        "system_id",
        *VERSION_ORDER,
        "brand",
        "external_id",
        "email",
        "email_subscribe",
        "total_revenue",
        "first_export_date",
    )


def profile_export_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Build a change feed of added, removed and changed profiles from the full daily exports.

    Each declared field is reduced to a 64-bit hash right after parsing, so the shuffle carries
    about a tenth of a profile's bytes.
    """
    export_dates = build_key_sequence(
        load(spark, source, "profile_lines"), "export_date"
    ).toDF("export_date", "day_before", "day_after")
    field_hashes = F.array(*map(_hash_field, PROFILE_SCHEMA)).alias("digests")
    records = parse_profile_versions(
        read_archived_lines(spark, source), *PROFILE_SCHEMA.names
    )
    versions = _deduplicate_per_export(
        records.select("system_id", *VERSION_ORDER, field_hashes)
    )

    history_window = Window.partitionBy("system_id").orderBy("export_date")
    with_adjacent_versions = versions.withColumns(
        {
            "seen_before": F.lag("export_date").over(history_window),
            "seen_after": F.lead("export_date").over(history_window),
            "old": F.lag("digests").over(history_window),
        }
    )
    changed_fields = F.filter(
        F.lit(PROFILE_SCHEMA.names),
        lambda _, index: F.col("digests")[index] != F.col("old")[index],
    )

    def build_change(
        condition: str, date_column: str, change_type: str, fields: Column | None = None
    ) -> Column:
        row = F.struct(
            F.col(date_column).alias("export_date"),
            "system_id",
            F.lit(change_type).alias("change_type"),
            F.lit(fields).cast("string").alias("changed_fields"),
        )
        return F.when(F.expr(condition), row)

    changes = F.array(
        build_change("seen_before IS DISTINCT FROM day_before", "export_date", "added"),
        build_change("seen_after IS DISTINCT FROM day_after", "day_after", "removed"),
        build_change(
            "seen_before = day_before AND digests <> old",
            "export_date",
            "changed",
            F.array_join(changed_fields, ","),
        ),
    )
    return lookup(with_adjacent_versions, export_dates, "export_date").select(
        F.inline(F.array_compact(changes))
    )


def subscription_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of email and push consent. Each profile's last period is open-ended."""
    consent_columns = ["email_subscribe", "push_subscribe"]
    versions = _deduplicate_per_export(
        parse_profile_versions(read_archived_lines(spark, source), *consent_columns)
    )
    history_window = Window.partitionBy("system_id").orderBy("export_date")
    consent = F.struct(*consent_columns)
    period_starts = versions.withColumns(
        {
            "is_start": ~consent.eqNullSafe(F.lag(consent).over(history_window)),
            "remaining": F.count("*").over(Window.partitionBy("system_id"))
            - F.row_number().over(history_window)
            + 1,
        }
    ).filter("is_start")
    return period_starts.select(
        "system_id",
        F.col("export_date").alias("valid_from"),
        F.lead("export_date").over(history_window).alias("valid_to"),
        *consent_columns,
        (
            F.col("remaining") - F.lead("remaining", default=0).over(history_window)
        ).alias("export_count"),
    )


def _deduplicate_per_export(versions: DataFrame) -> DataFrame:
    """Keep one row per profile and export, which bounds a profile's history by the number of export dates."""
    return latest(versions, ["system_id", "export_date"], ["file_path", "line_no"])


def _hash_field(field: StructField) -> Column:
    """Hash a field, converting nested values to JSON first because hashing them directly ignores nulls."""
    value = F.col(field.name)
    content = value if isinstance(field.dataType, AtomicType) else F.to_json(value)
    return F.xxhash64(value.isNull(), content)
