"""Retention policy that expires all but the latest runs of a published table.

Runs are ordered by ID and retained or expired as a whole. The current run is never expired. An
expired run is dropped from the catalog immediately and permanently. Its folder is deleted only if it
is directly under the table root and was created by this process. All other expired folders are reported
in `ExpiryResult.left_in_place`, for cleanup by a storage lifecycle rule or an operator.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from forkline.sinks import catalog
from forkline.sinks.journal import Journal
from forkline.sinks.runs import RUN_COLUMN, Run, list_stored_runs
from forkline.sources.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiryResult:
    """The expired run IDs and the folders that were deleted or left in place."""

    run_ids: tuple[str, ...] = ()
    deleted: tuple[str, ...] = ()
    left_in_place: tuple[str, ...] = ()


def expire_history(
    spark: SparkSession,
    table: str,
    history_table: str,
    keep: int,
    dry_run: bool = False,
) -> ExpiryResult:
    """Drop all partitions of the expired runs from a history table, then delete their folders."""
    catalog.require_external(spark, history_table)
    partitions_by_run = defaultdict(list)
    for partition in catalog.list_catalog_partitions(spark, history_table):
        partitions_by_run[dict(partition)[RUN_COLUMN]].append(partition)
    current_folder = catalog.location(spark, table)
    stored_runs = list_stored_runs(current_folder.parent)
    expired_ids = _expired_ids(partitions_by_run, stored_runs, current_folder, keep)

    expired_partitions = [
        partitions_by_run[run_id]
        for run_id in expired_ids
        if run_id in partitions_by_run
    ]
    catalog_folders = [
        _run_folder(spark, history_table, specs[0]) for specs in expired_partitions
    ]
    if not dry_run:
        Journal(current_folder.parent).note_expired(
            partitions_by_run.keys() & expired_ids
        )
        catalog.drop_partitions(
            spark,
            history_table,
            [spec for specs in expired_partitions for spec in specs],
        )
    return _delete_expired_folders(expired_ids, stored_runs, catalog_folders, dry_run)


def expire_run_folders(
    spark: SparkSession, table: str, keep: int, dry_run: bool = False
) -> ExpiryResult:
    """Delete expired run folders next to the current location of a table that has no history table."""
    current_folder = catalog.location(spark, table)
    current_run = Run.in_folder(current_folder)
    stored_runs = list_stored_runs(current_folder.parent) if current_run else []
    completed_ids = [
        run.run_id
        for run in stored_runs
        if run == current_run
        or run.is_published()
        or (run.run_id < current_run.run_id and run.is_written())
    ]
    expired_ids = _expired_ids(completed_ids, stored_runs, current_folder, keep)
    if not dry_run:
        Journal(current_folder.parent).note_expired(
            set(completed_ids).intersection(expired_ids)
        )
    return _delete_expired_folders(expired_ids, stored_runs, [], dry_run)


def validate_retention(keep: int) -> None:
    """Raise ValueError unless at least one run is retained."""
    if keep < 1:
        raise ValueError(f"at least one run must be kept, not {keep}")


def _expired_ids(
    completed_ids: Collection[str],
    stored_runs: list[Run],
    current_folder: Folder,
    keep: int,
) -> list[str]:
    """Return the IDs of runs already expired or older than the retention cutoff, including abandoned attempts."""
    validate_retention(keep)
    already_expired = Journal(current_folder.parent).expired_ids()
    active_ids = sorted(set(completed_ids) - already_expired)
    cutoff_id = active_ids[-keep] if len(active_ids) >= keep else ""
    current_run = Run.in_folder(current_folder)
    candidate_ids = {*completed_ids, *(run.run_id for run in stored_runs)} - {
        current_run and current_run.run_id
    }
    return sorted(
        run_id
        for run_id in candidate_ids
        if run_id < cutoff_id or run_id in already_expired
    )


def _run_folder(
    spark: SparkSession, history_table: str, partition: catalog.Partition
) -> Folder:
    folder = catalog.location(spark, history_table, partition)
    for _ in partition[1:]:
        folder = folder.parent
    return folder


def _delete_expired_folders(
    expired_ids: list[str],
    stored_runs: list[Run],
    catalog_folders: list[Folder],
    dry_run: bool,
) -> ExpiryResult:
    stored_folders = [run.folder for run in stored_runs if run.run_id in expired_ids]
    deleted_uris = (
        [] if dry_run else [folder.uri for folder in stored_folders if folder.discard()]
    )
    remaining_uris = sorted(
        {folder.uri for folder in stored_folders + catalog_folders}.difference(
            deleted_uris
        )
    )
    if remaining_uris and not dry_run:
        log.warning("expired run folders left in place: %s", ", ".join(remaining_uris))
    return ExpiryResult(tuple(expired_ids), tuple(deleted_uris), tuple(remaining_uris))
