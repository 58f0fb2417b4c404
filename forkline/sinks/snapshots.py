"""Publish full snapshots as versioned Parquet runs, exposed through a current and a history table.

Publishing has four steps: write the run to its own folder, switch the current table to it,
register it in the history table, and expire old runs. Readers go through the catalog, so a run is
not visible until its files are complete. All state is persisted to storage, so a lost catalog can be
restored. After a failure at any step, retrying the publish completes it. Only one writer per table is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.concurrency import run_concurrently
from forkline.operators.conform import (
    conform_to_schema,
    validate_columns,
    validate_schema_widening,
)
from forkline.sinks import catalog, deliveries, retention
from forkline.sinks.journal import Journal, RunSwitch
from forkline.sinks.runs import RUN_COLUMN, Run, run_id_at, list_stored_runs
from forkline.sources.scratch import Workspace
from forkline.sources.storage import Folder


class RunExistsError(ValueError):
    """Raised when a published or expired run ID is reused outside append mode."""


class UnknownRunError(LookupError):
    """Raised when a run has expired, is incomplete or was never published."""


@dataclass(frozen=True)
class PublishedRun(Run):
    """A newly published run. The caller should delete the folders in `expiry.left_in_place`."""

    expiry: retention.ExpiryResult


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose contents are fully replaced by each run.

    Attributes:
        name: The current table, which serves the most recently published run.
        root: The parent folder of the run folders.
        history: A table that exposes all retained runs by `run_id`, backed by the same files.
        partition_by: The partition columns within each run.
        keep: The number of runs to retain, or None to retain all.
        max_files: The maximum number of files per write and partition, or None for no limit. A limit
            adds a shuffle so that it caps only write parallelism, not that of upstream stages.
        exact_files: Repartition every run into exactly `max_files` files, regardless of file size.
    """

    spark: SparkSession
    name: str
    root: str
    history: str | None = None
    partition_by: tuple[str, ...] = ()
    keep: int | None = 7
    max_files: int | None = 10
    exact_files: bool = False

    def __post_init__(self):
        if self.keep is not None:
            retention.validate_retention(self.keep)
        if self.exact_files and self.max_files is None:
            raise ValueError("exact_files needs max_files")

    @classmethod
    def within(
        cls, workspace: Workspace, name: str, with_history: bool = False, **options
    ) -> SnapshotTable:
        """Define a table in a workspace, optionally with a `<name>_history` table."""
        history_table = workspace.table(f"{name}_history") if with_history else None
        return cls(
            workspace.spark,
            workspace.table(name),
            workspace.path(name),
            history_table,
            **options,
        )

    def create(self, schema: StructType) -> SnapshotTable:
        """Create any missing databases and tables. An existing table keeps its schema.

        If published runs already exist in storage, e.g. after losing the catalog, a new current table
        points to the last served run and a new history table registers the retained runs.
        """
        self._add_table(self.name, schema, self._placeholder, self.partition_by)
        if self.current_run() is None and (last_served_run := self._last_served()):
            self.switch(last_served_run)
        if self.history:
            history_schema = self.read().schema[:].add(RUN_COLUMN, "string")
            if self._add_table(
                self.history,
                history_schema,
                self._root,
                (RUN_COLUMN, *self.partition_by),
            ):
                for run in self.retained_runs().values():
                    self.record(run)
        return self

    def create_by(self, statements: Iterable[str]) -> SnapshotTable:
        """Execute custom DDL, which must leave the current table as an external Parquet table.

        Its columns, types and properties are preserved, and a missing history table is derived from it.
        """
        for statement in statements:
            self.spark.sql(statement)
        return self.create(self.read().schema)

    def open(self) -> SnapshotTable:
        """Open a previously published table, restoring it from storage if it is missing from the catalog."""
        if self.spark.catalog.tableExists(self.name):
            return self.create(self.read().schema)
        if last_switch := next(self._journal.switches(), None):
            return self.create(last_switch.schema)
        raise UnknownRunError(
            f"there is no table {self.name}, and nothing was published in {self.root}"
        )

    def change_columns(self, schema: StructType) -> None:
        """Evolve the schema by adding, widening or dropping columns without rewriting data. Idempotent.

        Columns missing from older runs are read as null. The tables keep their names and
        properties, but are dropped and recreated, so they may be briefly unavailable to readers.
        """
        validate_schema_widening(self.read().schema, schema)
        if not set(self.partition_by) <= set(schema.names):
            raise ValueError(f"the partition columns {self.partition_by} must stay")
        target_dtypes = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        outdated_tables = {
            table: catalog.get_table_properties(self.spark, table)
            for table in filter(None, (self.name, self.history))
            if sorted(self.spark.table(table).drop(RUN_COLUMN).dtypes)
            != sorted(target_dtypes)
        }
        for table in outdated_tables:
            catalog.drop_external_table(self.spark, table)
        self.create(schema)
        for table, properties in outdated_tables.items():
            catalog.set_table_properties(self.spark, table, properties)

    def add_columns(self, columns: StructType) -> None:
        """Add any of the given columns that are missing from the tables. They are null for existing runs."""
        for table in filter(None, (self.name, self.history)):
            catalog.add_columns(self.spark, table, columns)

    def read(self) -> DataFrame:
        """Read the current table."""
        return self.spark.table(self.name)

    def read_history(self) -> DataFrame:
        """Read the history table."""
        return self.spark.table(self.history)

    def read_run(self, run: Run) -> DataFrame:
        """Read a run directly from its folder."""
        return self.spark.read.schema(self.read().schema).parquet(run.folder.uri)

    def read_stored(self) -> DataFrame:
        """Read the retained runs directly from storage, with a `run_id` column. No history table is required."""
        run_dfs = [
            self.read_run(run).withColumn(RUN_COLUMN, F.lit(run_id))
            for run_id, run in self.retained_runs().items()
        ]
        empty_df = self.read().limit(0).withColumn(RUN_COLUMN, F.lit(""))
        return reduce(DataFrame.unionByName, run_dfs, empty_df)

    def current_run(self) -> Run | None:
        """Return the run that the current table points to, if any."""
        return Run.in_folder(catalog.location(self.spark, self.name))

    def runs(self, run_id: str | None = None) -> list[Run]:
        """List the runs in storage, including incomplete ones, oldest first."""
        return list_stored_runs(self._root, run_id)

    def retained_runs(self) -> dict[str, Run]:
        """Return the latest version of each published run within retention, keyed by run ID, oldest first."""
        published = self._unexpired()
        current = self.current_run()
        latest_ids = list(published)[-self.keep :] if self.keep else published
        return {
            key: run
            for key, run in published.items()
            if key in latest_ids or key == (current and current.run_id)
        }

    def pending[Value](self, by_run_id: Mapping[str, Value]) -> dict[str, Value]:
        """Return the entries still to be processed: those whose runs are neither published nor expired."""
        processed_ids = self._journal.expired_ids().union(self._unexpired())
        return {
            run_id: value
            for run_id, value in by_run_id.items()
            if run_id not in processed_ids
        }

    def is_late(self, run_id: str) -> bool:
        """Return whether a newer run has already been published."""
        return run_id < max(self._unexpired(), default="")

    def publish(
        self,
        df: DataFrame,
        run_id: str | None = None,
        append: bool = False,
        serve: bool = True,
    ) -> PublishedRun:
        """Cast a DataFrame to the table schema and publish it as a run, making it current if `serve` is set.

        The run ID defaults to the current minute. An already published ID is rejected unless
        `append` is set, which adds the rows to that run. An expired ID is always rejected.
        """
        run_id = run_id or run_id_at()
        if append and self.runs(run_id):
            return self.append(df, run_id, serve=serve)
        self.create(df.schema)
        return self._release([self.write(df, run_id)], serve)[0]

    def append(
        self,
        df: DataFrame,
        run_id: str,
        delivery: str | None = None,
        serve: bool = True,
    ) -> PublishedRun:
        """Append rows to a published, unexpired run, making it current if `serve` is set.

        `delivery` is an idempotency key: each delivery is applied only once, so the call is safe
        to retry after a failure. Without it, every call appends its rows.
        """
        run = self._unexpired().get(run_id)
        if run is None:
            raise UnknownRunError(
                f"run {run_id} of {self.name} is unfinished or expired, and takes no more rows"
            )
        self.create(df.schema)
        deliveries.add(
            run,
            delivery or uuid.uuid4().hex,
            partial(self._write_files, self._converted(df)),
        )
        return self._release([run], serve or run == self.current_run())[0]

    def publish_all(
        self, snapshots: Mapping[str, DataFrame], serve: bool = True
    ) -> list[PublishedRun]:
        """Write multiple runs concurrently, then publish them in the given order."""
        if not snapshots:
            return []
        self.create(next(iter(snapshots.values())).schema)
        return self._release(self.write_all(snapshots), serve)

    def catch_up(self, snapshots: Mapping[str, DataFrame]) -> list[PublishedRun]:
        """Publish the pending runs, oldest first. Late-arriving runs are backfilled without becoming current."""
        pending_ids = sorted(self.pending(snapshots))
        latest_id = max(self._unexpired(), default="")
        late_runs = self.publish_all(
            {key: snapshots[key] for key in pending_ids if key < latest_id}, serve=False
        )
        return late_runs + self.publish_all(
            {key: snapshots[key] for key in pending_ids if key > latest_id}
        )

    def write_all(self, snapshots: Mapping[str, DataFrame]) -> list[Run]:
        """Write multiple runs concurrently without making them visible to readers."""
        return run_concurrently(
            self.spark, lambda run_id: self.write(snapshots[run_id], run_id), snapshots
        )

    def write(self, df: DataFrame, run_id: str) -> Run:
        """Write a run without making it visible to readers.

        An interrupted attempt is abandoned and rewritten, unless a table already points to it.
        In that case its files are complete and are reused.
        """
        conformed_df = self._converted(df)
        attempts = self.runs(run_id)
        if run_id in self._journal.expired_ids():
            raise RunExistsError(
                f"run {run_id} of {self.name} has expired and cannot come back"
            )
        if any(attempt.is_published() for attempt in attempts):
            raise RunExistsError(
                f"{self.name} already has run {run_id}; append to add rows to it"
            )
        if attempts and self._is_served(attempts[-1]):
            return attempts[-1]
        for attempt in attempts:
            attempt.folder.discard()
        run = Run.start(self._root, run_id)
        self._write_files(conformed_df, run)
        return run

    def switch(self, run: Run) -> None:
        """Point the current table to the given run.

        For an unpartitioned table this is a single atomic catalog update. Partitions are switched one at
        a time, so readers that need a consistent snapshot should filter the history table by run ID.
        """
        self._point_at(run)
        Journal(run.folder.parent).note_switch(
            RunSwitch(run.run_id, self.read().schema)
        )

    def record(self, run: Run) -> None:
        """Register a run's partitions in the history table, if there is one. Idempotent."""
        if self.history:
            prefix = ((RUN_COLUMN, run.run_id),)
            stored_partitions = catalog.discover_partitions(
                run.folder, len(self.partition_by)
            )
            partitions = {
                prefix + partition: folder
                for partition, folder in stored_partitions.items()
            }
            catalog.sync_partitions(self.spark, self.history, partitions, within=prefix)

    def expire(self, dry_run: bool = False) -> retention.ExpiryResult:
        """Apply the retention policy; see `forkline.sinks.retention` for what gets deleted."""
        if self.keep is None:
            return retention.ExpiryResult()
        if self.history:
            return retention.expire_history(
                self.spark, self.name, self.history, self.keep, dry_run
            )
        return retention.expire_run_folders(self.spark, self.name, self.keep, dry_run)

    def roll_back(self, run_id: str) -> Run:
        """Roll the current table back to a retained run. No data is copied and the history table is unchanged."""
        run = self.retained_runs().get(run_id)
        if run is None:
            raise UnknownRunError(f"{self.name} retains no run {run_id}")
        self.switch(run)
        return run

    def compact(self) -> list[Run]:
        """Rewrite each retained run that has more than `max_files` files in any partition."""
        return self.rewrite(
            [run for run in self.retained_runs().values() if self._is_fragmented(run)]
        )

    def rewrite(
        self,
        runs: Sequence[Run],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[Run]:
        """Rewrite published runs as new versions with the same IDs. Tables switch to each once it is complete."""

        def write_version(old_run: Run) -> Run:
            new_run = Run.start(old_run.folder.parent, old_run.run_id)
            deliveries.mark_deliveries_applied(
                new_run, deliveries.commit_pending_deliveries(old_run)
            )
            self._write_files(transform(self.read_run(old_run)), new_run)
            return new_run

        current = self.current_run()
        rewritten_runs = run_concurrently(self.spark, write_version, runs)
        for old_run, new_run in zip(runs, rewritten_runs):
            if current and current.run_id == new_run.run_id:
                self.switch(new_run)
            self.record(new_run)
            new_run.mark_published()
            old_run.folder.discard()
        return rewritten_runs

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame for writing. Each task writes one file per table partition."""
        if self.exact_files:
            return df.repartition(self.max_files)
        if self.max_files is None:
            # Rebalancing coalesces small partitions and splits skewed ones across tasks.
            return df.hint("rebalance", *self.partition_by) if self.partition_by else df
        if self.partition_by:
            return df.repartition(
                *self.partition_by, F.spark_partition_id() % self.max_files
            )
        return df.hint("rebalance").coalesce(self.max_files)

    @cached_property
    def _root(self) -> Folder:
        return Folder.at(self.spark, self.root)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self._root)

    @cached_property
    def _placeholder(self) -> Folder:
        """The empty folder that the current table points to until its first run."""
        return self._root / "unpublished"

    def _add_table(
        self,
        table: str,
        schema: StructType,
        folder: Folder,
        partition_by: tuple[str, ...],
    ) -> bool:
        """Create a table or validate the existing one. Return True if it was created."""
        if self.spark.catalog.tableExists(table):
            catalog.require_external(self.spark, table, partition_by)
            return False
        if not folder.exists():
            folder.create()
        catalog.create_external_table(
            self.spark, table, schema, folder.uri, partition_by
        )
        return True

    def _point_at(self, run: Run) -> None:
        catalog.set_location(self.spark, self.name, run.folder)
        self._placeholder.discard()
        if self.partition_by:
            partitions = catalog.discover_partitions(run.folder, len(self.partition_by))
            catalog.sync_partitions(self.spark, self.name, partitions)

    def _release(self, runs: list[Run], serve: bool) -> list[PublishedRun]:
        for run in runs:
            if serve and run is runs[-1]:
                self.switch(run)
            elif serve:
                self._point_at(run)
            self.record(run)
            if run is runs[-1]:
                expiry = self.expire()
            # A late-arriving run may have expired immediately.
            if run.folder.exists():
                run.mark_published()
        return [
            PublishedRun(run.run_id, run.version, run.folder, expiry) for run in runs
        ]

    def _unexpired(self) -> dict[str, Run]:
        """Return the latest version of each published run not yet marked expired, keyed by run ID, oldest first."""
        expired_ids = self._journal.expired_ids()
        return {
            run.run_id: run
            for run in self.runs()
            if run.run_id not in expired_ids and run.is_published()
        }

    def _last_served(self) -> Run | None:
        published = self._unexpired()
        served_ids = (
            switch.run_id
            for switch in self._journal.switches()
            if switch.run_id in published
        )
        return published[next(served_ids, max(published))] if published else None

    def _is_served(self, run: Run) -> bool:
        if run == self.current_run():
            return True
        prefix = ((RUN_COLUMN, run.run_id),)
        return bool(
            self.history
            and catalog.list_catalog_partitions(self.spark, self.history, prefix)
        )

    def _is_fragmented(self, run: Run) -> bool:
        folders = catalog.discover_partitions(
            run.folder, len(self.partition_by)
        ).values()
        limit = self.max_files
        return limit is not None and any(
            folder.count("*.parquet") > limit for folder in folders
        )

    def _converted(self, df: DataFrame) -> DataFrame:
        schema = self.read().schema
        validate_columns(df, schema)
        return conform_to_schema(df, schema)

    def _write_files(self, df: DataFrame, run: Run) -> None:
        writer = self.lay_out(df).write.mode("append").partitionBy(*self.partition_by)
        writer.parquet(run.folder.uri, compression="snappy")
