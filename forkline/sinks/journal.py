"""A durable log of a published table's run switches and expired runs, independent of any process or catalog.

Each entry is a separate small file in the table's root. Readers of the table ignore these files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.types import StructType

from forkline.sources.storage import Folder

_SWITCH = "_switch-"
_EXPIRED = "_expired-"
_ENDING = ".json"


@dataclass(frozen=True)
class RunSwitch:
    """A journal entry recording the run that became current and the table's resulting schema."""

    run_id: str
    schema: StructType


@dataclass(frozen=True)
class Journal:
    """Reads and writes the journal entries in a table's root folder."""

    root: Folder

    def switches(self) -> Iterator[RunSwitch]:
        """Yield the run switches, newest first."""
        for name in reversed(self._names(_SWITCH)):
            entry = json.loads(self.root.read(name))
            yield RunSwitch(entry["run_id"], StructType.fromJson(entry["schema"]))

    def note_switch(self, switch: RunSwitch) -> None:
        entry = {"run_id": switch.run_id, "schema": switch.schema.jsonValue()}
        sequence_number = self.root.count(f"{_SWITCH}*{_ENDING}") + 1
        self.root.write(
            f"{_SWITCH}{sequence_number:010}{_ENDING}", json.dumps(entry).encode()
        )

    def expired_ids(self) -> set[str]:
        return {
            name.removeprefix(_EXPIRED).removesuffix(_ENDING)
            for name in self._names(_EXPIRED)
        }

    def note_expired(self, run_ids: Iterable[str]) -> None:
        for run_id in run_ids:
            if not self.root.has(name := f"{_EXPIRED}{run_id}{_ENDING}"):
                self.root.write(name, b"{}")

    def _names(self, prefix: str) -> list[str]:
        return self.root.names(f"{prefix}*{_ENDING}")
