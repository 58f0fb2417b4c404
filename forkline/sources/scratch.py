"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared folder configured in `spark.checkpoint.dir`. If none is
configured, only local sessions fall back to a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forkline.concurrency import run_concurrently
from forkline.sources.storage import Folder
from forkline.sources.templates import quote_literal

_scope: ContextVar[ExitStack | None] = ContextVar(
    "the innermost scratch scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the root path for intermediate results, shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{checkpoint_dir} works only if every machine mounts the same folder there",
                stacklevel=1,
            )
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forkline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str, lasting: bool = False) -> Folder:
    """Create a unique folder under the shared root. Set `lasting` to exclude it from `scratch_scope` cleanup."""
    name = f"forkline_{purpose}_{uuid.uuid4().hex[:16]}"
    folder = Folder.at(spark, f"{shared_root(spark)}/{name}").create()
    if not lasting:
        _register_cleanup(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders and workspaces that this thread created inside the block.

    DataFrames are lazily evaluated, so write or collect results before exiting the block.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual table size instead of an estimate when deciding whether to broadcast.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark, "step").uri
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


@dataclass(frozen=True)
class Workspace:
    """The root folder and database for the tables that a job publishes.

    Reuse a workspace to resume from the state stored by an earlier call.
    """

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Workspace:
        """Create an empty workspace in scratch storage."""
        folder = scratch_folder(spark, purpose)
        spark.sql(f"CREATE DATABASE {folder.name} LOCATION {quote_literal(folder.uri)}")
        _register_cleanup(lambda: spark.sql(f"DROP DATABASE {folder.name} CASCADE"))
        return cls(spark, folder.uri, folder.name)

    def path(self, name: str) -> str:
        """Return the path of a folder in the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Qualify a table name with the workspace's database."""
        return f"{self.database}.{name}"


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    if (exit_stack := _scope.get()) is not None:
        exit_stack.callback(cleanup)
