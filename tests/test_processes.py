"""Test that a process with an empty catalog recovers another process's tables from storage and resumes publishing."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forkline.plans.profiles import staging
from forkline.plans.profiles.sql import RETAINED_DAYS
from forkline.sinks.snapshots import SnapshotTable, UnknownRunError
from forkline.sources.scratch import Workspace, scratch_scope
from tests.comparison import assert_matches_sql, collect_sorted_tuples

DATABASE = "handed_over"


def numbers(spark: SparkSession, root: str, table_name: str) -> SnapshotTable:
    return SnapshotTable.within(
        Workspace(spark, root, DATABASE), table_name, with_history=True, keep=3
    )


def runs(spark: SparkSession, *days: int) -> dict:
    return {f"2024010{day}_0000": spark.range(day, day + 1) for day in days}


def run_first_process(root: str, source: str) -> None:
    """Publish two tables, roll one back, and stop daily staging after the last day is written but not yet published."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.warehouse.dir": root,
    }
    spark = SparkSession.builder.master("local[2]").config(map=spark_conf).getOrCreate()
    for table_name in ("rolled_back", "continued"):
        numbers(spark, root, table_name).catch_up(runs(spark, 1, 2, 3, 5))
    numbers(spark, root, "rolled_back").roll_back("20240103_0000")

    with scratch_scope():
        table = staging.open_staging_table(Workspace(spark, root, DATABASE))
        landing = staging.restore_exports(spark, source)
        *earlier_days, (last_run_id, last_dir) = staging.list_export_days(
            landing
        ).items()
        staging.stage_days(table, landing.uri, dict(earlier_days))
        table.write(
            staging.read_staging_rows(spark, landing.uri, [last_dir]), last_run_id
        )


@pytest.fixture(scope="module")
def root(tmp_path_factory, small_dir) -> str:
    root_dir = str(tmp_path_factory.mktemp("handed_over"))
    command = [sys.executable, "-m", __name__, root_dir, small_dir]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    return root_dir


def test_interrupted_staging_resumes_without_data_loss_or_duplicates(
    spark, small_dir, root
):
    resumed_df = staging.stage_profiles_daily(
        spark, small_dir, Workspace(spark, root, DATABASE)
    )
    assert_matches_sql(resumed_df, RETAINED_DAYS, small_dir)


def test_rollback_persists_across_processes(spark, root):
    table = numbers(spark, root, "rolled_back").open()
    assert table.catch_up(runs(spark, 1, 2, 3, 5)) == []
    assert collect_sorted_tuples(table.read()) == [(3,)] and collect_sorted_tuples(
        table.read_history().select("id")
    ) == [(2,), (3,), (5,)]


def test_late_run_is_retained_and_expired_run_is_reported_but_not_deleted(spark, root):
    table = numbers(spark, root, "continued").open()
    Path(table.root, "run_id=20240102_0000_copy").mkdir()
    paths_before = set(Path(table.root).iterdir())
    (late_result,) = table.catch_up(runs(spark, 1, 2, 3, 4, 5))
    assert collect_sorted_tuples(table.read()) == [(5,)] and collect_sorted_tuples(
        table.read_history().select("id")
    ) == [(3,), (4,), (5,)]
    assert late_result.expiry.left_in_place == (
        f"file:{table.root}/run_id=20240102_0000",
    )
    assert paths_before <= set(Path(table.root).iterdir())
    with pytest.raises(UnknownRunError, match="expired"):
        table.append(spark.range(1), "20240102_0000")


if __name__ == "__main__":
    run_first_process(*sys.argv[1:])
