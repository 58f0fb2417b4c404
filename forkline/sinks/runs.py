"""Run folders: `<root>/run_id=<id>`, each containing one full snapshot.

A run ID is usually a `yyyyMMdd_HHmm` timestamp, and runs are ordered lexicographically by ID. A folder with
any other ID is a run only if it contains a matching marker file, which excludes renamed copies.

Files in a run folder are never overwritten. If a run is rewritten after a crash or for
compaction and its folder still exists, the new files go to `run_id=<id>.v2` and so on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from forkline.functions.times import to_naive_utc
from forkline.sources.storage import Folder

RUN_COLUMN = "run_id"
RUN_ID_FORMAT = "%Y%m%d_%H%M"

_MINUTE = re.compile(r"[0-9]{8}_[0-9]{4}")
_FOLDER_NAME = re.compile(
    rf"{RUN_COLUMN}=([A-Za-z0-9][A-Za-z0-9._-]*?)(?:\.v([0-9]+))?"
)
_RUN_MARKER_PREFIX = "_RUN-"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Run:
    """A single stored version of a run."""

    run_id: str
    version: int
    folder: Folder

    @classmethod
    def in_folder(cls, folder: Folder) -> Run | None:
        """Parse a run from its folder name, or return None if it is not a run folder."""
        match = _FOLDER_NAME.fullmatch(folder.name)
        is_run = match and (
            _MINUTE.fullmatch(match[1]) or folder.has(_RUN_MARKER_PREFIX + match[1])
        )
        return cls(match[1], int(match[2] or 1), folder) if is_run else None

    @classmethod
    def start(cls, root: Folder, run_id: str) -> Run:
        """Create an empty folder for the next version of a run."""
        match = _FOLDER_NAME.fullmatch(f"{RUN_COLUMN}={run_id}")
        if not match or match[2]:
            raise ValueError(
                f"a run id has only letters, digits and ._- and no ending like .v2, unlike {run_id!r}"
            )
        version = (
            max((run.version for run in list_stored_runs(root, run_id)), default=0) + 1
        )
        suffix = f".v{version}" if version > 1 else ""
        folder = (root / f"{RUN_COLUMN}={run_id}{suffix}").create()
        if not _MINUTE.fullmatch(run_id):
            folder.write(_RUN_MARKER_PREFIX + run_id, b"")
        return cls(run_id, version, folder)

    def is_written(self) -> bool:
        """Return whether a write to the folder has been committed."""
        return self.folder.has("_SUCCESS")

    def is_published(self) -> bool:
        """Return whether all publishing steps have completed for this run."""
        return self.folder.has(_PUBLISHED)

    def mark_published(self) -> None:
        """Write the `_PUBLISHED` marker so that publishing the same run again is rejected."""
        if not self.is_published():
            self.folder.write(
                _PUBLISHED, datetime.now(timezone.utc).isoformat().encode()
            )


def run_id_at(timestamp: datetime | None = None) -> str:
    """Format a timestamp as a minute-precision UTC run ID. Defaults to the current time."""
    return to_naive_utc(timestamp or datetime.now(timezone.utc)).strftime(RUN_ID_FORMAT)


def run_id_after(runs: list[Run]) -> str:
    """Return a run ID for the current minute or the minute after the latest timestamped run, whichever is later."""
    run_times = (
        datetime.strptime(run.run_id, RUN_ID_FORMAT)
        for run in runs
        if _MINUTE.fullmatch(run.run_id)
    )
    return max(
        [
            run_id_at(),
            *(run_id_at(run_time + timedelta(minutes=1)) for run_time in run_times),
        ]
    )


def list_stored_runs(root: Folder, run_id: str | None = None) -> list[Run]:
    """List the run folders directly under a root, oldest first. Other folders are ignored."""
    runs = filter(None, map(Run.in_folder, root.folders()))
    matching_runs = [run for run in runs if run_id in (None, run.run_id)]
    return sorted(matching_runs, key=lambda run: (run.run_id, run.version))
