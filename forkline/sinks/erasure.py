"""Erase the rows of given data subjects from every retained run of a published table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.skew import lookup
from forkline.sinks.runs import RUN_COLUMN
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Summary of an erasure.

    Attributes:
        removed: The number of deleted rows and distinct ids for each rewritten run.
        left_in_place: Expired, replaced or incomplete run folders from earlier processes. No table references
            them, but they may contain erased rows, so the erasure is complete only once they are deleted.
    """

    removed: dict[str, tuple[int, int]]
    left_in_place: tuple[str, ...]


def erase_ids(table: SnapshotTable, ids: DataFrame) -> ErasureResult:
    """Delete the rows matching `ids` by rewriting the runs that contain them.

    `ids` must have a single column, named after the table column to match on. Only that column
    is scanned to find the affected runs. The operation is idempotent.
    """
    (id_column,) = ids.columns
    ids_to_erase = materialize(ids.distinct())
    matched = lookup(table.read_stored(), ids_to_erase, id_column, "semi")
    counts = matched.groupBy(RUN_COLUMN).agg(F.count("*"), F.count_distinct(id_column))
    removed = {
        run_id: (row_count, id_count)
        for run_id, row_count, id_count in counts.collect()
    }
    affected_runs = [
        run for run_id, run in table.retained_runs().items() if run_id in removed
    ]
    table.rewrite(affected_runs, lambda df: lookup(df, ids_to_erase, id_column, "anti"))

    retained_runs = set(table.retained_runs().values())
    orphaned_uris = tuple(
        run.folder.uri for run in table.runs() if run not in retained_runs
    )
    if orphaned_uris:
        log.warning("erased rows may remain in: %s", ", ".join(orphaned_uris))
    return ErasureResult(removed, orphaned_uris)
