"""Run data quality checks on a snapshot before publishing, and quarantine it if they fail."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.conform import cast_column
from forkline.sinks.runs import Run, list_stored_runs
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.storage import Folder

PUBLISHED = "published"
BAD_VALUES = "bad_values"
TOO_SHORT = "too_short"


@dataclass(frozen=True)
class AuditResult:
    """The outcome of auditing one run, and the run that is current afterwards."""

    run_id: str
    row_count: int
    bad_count: int
    verdict: str
    current_run_id: str | None


@dataclass(frozen=True)
class QualityGate:
    """The checks that a run must pass to be published to an existing table.

    Attributes:
        table: The table that passing runs are published to.
        column: The column whose values must be castable to the table's type.
        max_bad_share: The maximum fraction of rows that may fail that cast.
        min_size_share: The minimum row count of a run, as a fraction of the current run's.
    """

    table: SnapshotTable
    column: str
    max_bad_share: Fraction | float = Fraction(5, 100)
    min_size_share: Fraction | float = Fraction(1, 2)

    @property
    def held_root(self) -> str:
        """The quarantine folder, where failed runs are kept for inspection without being cast or registered."""
        return f"{self.table.root}/held"

    def pending[Value](self, by_run_id: Mapping[str, Value]) -> dict[str, Value]:
        """Filter to the table's pending runs. A quarantined run can be retried until a newer one is published."""
        quarantined_runs = list_stored_runs(Folder.at(self.table.spark, self.held_root))
        superseded_ids = {
            run.run_id for run in quarantined_runs if self.table.is_late(run.run_id)
        }
        return {
            run_id: value
            for run_id, value in self.table.pending(by_run_id).items()
            if run_id not in superseded_ids
        }

    def offer(self, df: DataFrame, run_id: str) -> AuditResult:
        """Publish a run if it passes the checks, and quarantine it otherwise."""
        current_df = self.table.read()
        current_run = self.table.current_run()
        source_field, target_field = (
            frame.select(self.column).schema[0] for frame in (df, current_df)
        )
        cast_failed = (
            F.col(self.column).isNotNull()
            & cast_column(source_field, target_field.dataType).isNull()
        )
        row_count, bad_count = df.agg(F.count("*"), F.count_if(cast_failed)).first()

        if bad_count > self.max_bad_share * row_count:
            verdict = BAD_VALUES
        elif current_run and row_count < self.min_size_share * current_df.count():
            verdict = TOO_SHORT
        else:
            verdict = PUBLISHED

        if verdict == PUBLISHED:
            self.table.publish(df, run_id, serve=not self.table.is_late(run_id))
            current_run = self.table.current_run()
        else:
            quarantined_run = Run.start(
                Folder.at(self.table.spark, self.held_root), run_id
            )
            df.write.mode("append").parquet(quarantined_run.folder.uri)
        return AuditResult(
            run_id, row_count, bad_count, verdict, current_run and current_run.run_id
        )
