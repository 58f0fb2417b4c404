"""Append rows to a completed run exactly once, even if they are resent or the job is interrupted.

A delivery is first written to a staging folder inside the run that readers ignore. Its files are
moved into the run only once the write completes. The staging folder is kept as a commit marker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from forkline.sinks.runs import Run, list_stored_runs
from forkline.sources.storage import Folder

_STAGING_FOLDER = "_deliveries"
_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*"


def add(run: Run, name: str, write: Callable[[Run], None]) -> None:
    """Append the files that `write` produces to a run, unless a delivery with this name already completed."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"a delivery's name has only letters, digits, _ and -, unlike {name!r}"
        )
    delivery_folder = run.folder / _STAGING_FOLDER / name
    if _find_completed_attempt(delivery_folder) is None:
        attempt = Run.start(delivery_folder, run.run_id)
        write(attempt)
        attempt.mark_published()
    commit_pending_deliveries(run)


def commit_pending_deliveries(run: Run) -> list[str]:
    """Move any staged files of completed deliveries into the run, and return all completed delivery names."""
    names = []
    for delivery_folder in (run.folder / _STAGING_FOLDER).folders():
        if attempt := _find_completed_attempt(delivery_folder):
            _move_staged_files(attempt.folder, run.folder)
            names.append(delivery_folder.name)
    return names


def mark_deliveries_applied(run: Run, names: Iterable[str]) -> None:
    """Record that a rewritten run already contains the rows of these deliveries."""
    for name in names:
        Run.start(run.folder / _STAGING_FOLDER / name, run.run_id).mark_published()


def _find_completed_attempt(delivery_folder: Folder) -> Run | None:
    return next(
        (
            attempt
            for attempt in list_stored_runs(delivery_folder)
            if attempt.is_published()
        ),
        None,
    )


def _move_staged_files(staging: Folder, target: Folder) -> None:
    staging.move_files("*.parquet", target)
    for partition in staging.folders():
        if "=" in partition.name:
            _move_staged_files(partition, target / partition.name)
