"""Run Forkline's jobs, and maintain the tables that they publish."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forkline import plans, streaming
from forkline.operators.flatten import flatten
from forkline.plans.coverage.inputs import LOOKBACK_DAYS, Scope
from forkline.plans.coverage.pairs import publish_delivery_coverage
from forkline.plans.coverage.refresh import refresh_coverage
from forkline.plans.profiles.flattening import FLAT_SCHEMA
from forkline.plans.profiles.schema import PROFILE_LAYOUT
from forkline.plans.profiles.staging import STAGING_RETENTION_COUNT, read_staging_rows
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.json_lines import read_lines
from forkline.sources.scratch import Workspace, scratch_scope
from forkline.sources.tables import Source

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Scratch space that it used is removed when it ends."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forkline").setLevel(logging.INFO)
    if arguments.action is list_jobs:
        list_jobs()
        return
    spark = SparkSession.builder.appName(f"forkline {arguments.command}").getOrCreate()
    with scratch_scope():
        arguments.action(spark, arguments)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find every job: the public functions that take a session and a source."""
    packages = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = [
        importlib.import_module(module.name) for module in chain.from_iterable(packages)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def list_jobs() -> None:
    """List the jobs that `run` accepts."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Run any job, and write its result as Parquet or show its first rows."""
    job = discover_jobs()[arguments.job]
    offered = {"scope": _scope_from_args(arguments), "as_of": arguments.as_of}
    if arguments.workspace:
        offered["workspace"] = Workspace(spark, *arguments.workspace)
    accepted = inspect.signature(job).parameters
    result = job(
        spark,
        _source_from_args(arguments),
        **{k: v for k, v in offered.items() if k in accepted},
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def stage_profiles(spark: SparkSession, arguments: Arguments) -> None:
    """Load JSON Lines profile exports, branded by their paths, as a new run of a staging table."""
    _table_from_args(spark, arguments).publish(
        read_staging_rows(spark, arguments.landing, arguments.only), arguments.run_id
    )


def flatten_profiles(spark: SparkSession, arguments: Arguments) -> None:
    """Reshape JSON Lines profile exports to a table's columns, and publish them as a new run."""
    table = _table_from_args(spark, arguments).create(
        StructType.fromDDL(arguments.schema)
    )
    lines = read_lines(spark, arguments.landing, arguments.only)
    table.publish(flatten(lines, table.read().schema, PROFILE_LAYOUT), arguments.run_id)


def publish_coverage(spark: SparkSession, arguments: Arguments) -> None:
    """Publish which restaurants deliver to which active diners."""
    table = _table_from_args(spark, arguments)
    source = _source_from_args(arguments)
    scope = _scope_from_args(arguments)
    if arguments.from_changes:
        refresh_coverage(table.open(), source, scope)
    else:
        publish_delivery_coverage(spark, source, scope, table)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish Parquet files as a new run of a table, converted to the table's types."""
    table = _table_from_args(spark, arguments)
    if arguments.create:
        table.create_by(arguments.create)
    if arguments.schema:
        table.create(StructType.fromDDL(arguments.schema))
    table.publish(
        spark.read.parquet(*arguments.files), arguments.run_id, arguments.append
    )


def append(spark: SparkSession, arguments: Arguments) -> None:
    """Add Parquet files to a finished run as a named delivery. Sending it again changes nothing."""
    _open_existing_table(spark, arguments).append(
        spark.read.parquet(*arguments.files), arguments.run_id, arguments.delivery
    )


def show(spark: SparkSession, arguments: Arguments) -> None:
    """Show a table's retained runs and first rows, restoring it from storage if the catalog lacks it."""
    table = _open_existing_table(spark, arguments)
    for run_id, run in table.retained_runs().items():
        print(f"{run_id} (current)" if run == table.current_run() else run_id)
    table.read().show()


def roll_back(spark: SparkSession, arguments: Arguments) -> None:
    """Make a table serve one of its retained runs again."""
    _open_existing_table(spark, arguments).roll_back(arguments.run_id)


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the retained runs that have more than --max-files files."""
    _open_existing_table(spark, arguments).compact()


def expire(spark: SparkSession, arguments: Arguments) -> None:
    """Unregister all but the newest runs, and print the folders that are now safe to delete."""
    for folder in (
        _open_existing_table(spark, arguments).expire(arguments.dry_run).left_in_place
    ):
        print(folder)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forkline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for add_group in option_groups:
            add_group(options)
        return options

    command(list_jobs)
    options = command(run, _source_options)
    options.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from list-jobs"
    )
    options.add_argument("--output", help="a new folder for the result")
    options.add_argument(
        "--workspace",
        nargs=2,
        metavar=("ROOT", "DATABASE"),
        help="where the job keeps its own tables",
    )
    command(stage_profiles, _landing_options, _table_options).set_defaults(
        keep=STAGING_RETENTION_COUNT
    )
    options = command(flatten_profiles, _landing_options, _table_options)
    options.add_argument(
        "--schema", default=FLAT_SCHEMA, help="the columns, if the table is new"
    )
    options = command(publish_coverage, _source_options, _table_options)
    options.add_argument(
        "--from-changes", action="store_true", help="update the table from the feeds"
    )
    options = command(publish, _table_options)
    options.add_argument("files", nargs="+", help="Parquet files or folders")
    options.add_argument(
        "--schema",
        help="the columns, if the table is new; by default those of the files",
    )
    options.add_argument(
        "--run-id", help="by default the present minute, as yyyyMMdd_HHmm"
    )
    options.add_argument(
        "--create",
        action="append",
        metavar="SQL",
        help="a statement that defines the table",
    )
    options.add_argument(
        "--append", action="store_true", help="add the rows to an existing run"
    )
    options = command(append, _table_options)
    options.add_argument("files", nargs="+", help="Parquet files or folders")
    options.add_argument("--run-id", required=True, help="the run to add the rows to")
    options.add_argument(
        "--delivery", required=True, help="a name by which a repeat is recognized"
    )
    command(show, _table_options)
    command(roll_back, _table_options).add_argument("run_id")
    command(compact, _table_options).set_defaults(max_files=10)
    command(expire, _table_options).add_argument(
        "--dry-run", action="store_true", help="change nothing"
    )
    return parser


def _source_options(options: argparse.ArgumentParser) -> None:
    inputs = options.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--source", help="a folder that holds the inputs as <name>.parquet"
    )
    inputs.add_argument(
        "--input",
        nargs=2,
        action="append",
        metavar=("NAME", "TABLE"),
        help="an input's catalog table",
    )
    now = datetime.now(timezone.utc)
    options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; by default now",
    )
    options.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    options.add_argument(
        "--metro", action="append", help="a metro area to cover; by default all"
    )


def _landing_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("landing", nargs="+", help="the folders in which exports land")
    options.add_argument(
        "--only", nargs="+", help="the files or folders to read; by default all"
    )
    options.add_argument(
        "--run-id", help="by default the present minute, as yyyyMMdd_HHmm"
    )


def _table_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, help="the current table's qualified name"
    )
    options.add_argument(
        "--root", required=True, help="the folder that holds the table's runs"
    )
    options.add_argument("--history", help="the history table's qualified name")
    options.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    options.add_argument(
        "--keep", type=int, default=7, help="the number of runs to retain"
    )
    options.add_argument(
        "--max-files", type=int, help="the most files per run and partition"
    )


def _source_from_args(arguments: Arguments) -> Source:
    return arguments.source or dict(arguments.input)


def _scope_from_args(arguments: Arguments) -> Scope:
    return Scope(
        arguments.as_of,
        arguments.lookback_days,
        arguments.metro and tuple(arguments.metro),
    )


def _table_from_args(spark: SparkSession, arguments: Arguments) -> SnapshotTable:
    return SnapshotTable(
        spark,
        arguments.table,
        arguments.root,
        arguments.history,
        tuple(arguments.partition_by),
        arguments.keep,
        arguments.max_files,
    )


def _open_existing_table(spark: SparkSession, arguments: Arguments) -> SnapshotTable:
    """Open a table that was published before, checking the options against it."""
    return _table_from_args(spark, arguments).open()
