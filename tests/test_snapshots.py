import re
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.operators.conform import ColumnMismatchError
from forkline.sinks import catalog
from forkline.sinks.erasure import erase_ids
from forkline.sinks.quality_gate import QualityGate
from forkline.sinks.snapshots import RunExistsError, SnapshotTable, UnknownRunError
from forkline.sources import storage
from tests.comparison import get_physical_plan, collect_sorted_tuples

SCHEMA = "id bigint, brand string, dt date"
LAYOUTS = pytest.mark.parametrize(
    "partition_by", [(), ("brand", "dt")], ids=["plain", "partitioned"]
)


def day(number: int) -> str:
    return f"202401{number:02d}_0000"


def ids(df) -> list[int]:
    return sorted(value for (value,) in collect_sorted_tuples(df.select("id")))


def folders(table: SnapshotTable) -> list[str]:
    return sorted(
        path.name.removeprefix("run_id=")
        for path in Path(table.root).iterdir()
        if path.is_dir()
    )


@pytest.fixture
def new_table(spark, workspace, tmp_path):
    def create_table(**options) -> SnapshotTable:
        options.setdefault("history", workspace.table("history"))
        table = SnapshotTable(
            spark, workspace.table("current"), str(tmp_path / "it's 100%"), **options
        )
        return table.create(StructType.fromDDL(SCHEMA))

    return create_table


@pytest.fixture
def rows(frame):
    def create_df(*values: int, brand: str | None = "a", dt: str | None = "2024-01-01"):
        return frame(
            "DT string, id string, brand string",
            [(dt, str(value), brand) for value in values],
        )

    return create_df


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a process restart by resetting the registry of created folders."""
    return lambda: monkeypatch.setattr(storage, "_created_by_this_process", set())


@LAYOUTS
def test_current_table_reads_latest_run_and_shares_files_with_history(
    new_table, rows, partition_by
):
    table = new_table(keep=2, partition_by=partition_by)
    assert table.read().isEmpty() and table.current_run() is None
    for number in (1, 2, 3):
        table.publish(
            rows(number, number).union(rows(-number, brand=f"only{number}")),
            day(number),
        )
        assert ids(table.read()) == [-number, number, number]
    assert ids(table.read_history()) == [-3, -2, 2, 2, 3, 3]
    assert folders(table) == [day(2), day(3)]
    assert set(table.read().inputFiles()) < set(table.read_history().inputFiles())
    assert re.search(
        r"PartitionFilters: .*run_id",
        get_physical_plan(table.read_history().filter(f"run_id = '{day(3)}'")),
    )


@LAYOUTS
def test_publishing_empty_run_empties_current_table(new_table, rows, partition_by):
    table = new_table(partition_by=partition_by)
    table.publish_all({day(1): rows(1), day(2): rows()})
    assert (
        ids(table.read()),
        ids(table.read_history()),
        table.current_run().run_id,
    ) == ([], [1], day(2))


def test_special_partition_values_round_trip(new_table, frame):
    brands = [
        "a/b:c",
        "o'k",
        " x ",
        "100%",
        "%41",
        "back\\slash",
        "${env:HOME}",
        "null",
        "a=b",
        "A",
        "a",
        None,
    ]
    table = new_table(partition_by=("brand", "dt"), keep=1)
    for number in (1, 2):
        expected = [
            (number, brand, dt) for brand in brands for dt in (date(2024, 1, 1), None)
        ]
        table.publish(frame(SCHEMA, [*expected, (0, "", None)]), day(number))
        assert set(collect_sorted_tuples(table.read())) == {*expected, (0, None, None)}
    assert collect_sorted_tuples(
        table.read_history().drop("run_id")
    ) == collect_sorted_tuples(table.read())


def test_publish_creates_missing_databases_and_tables_from_input_schema(
    spark, workspace, frame
):
    database = f"{workspace.database}_new"
    table = SnapshotTable(
        spark, f"{database}.t", workspace.path("t"), f"{database}_too.t"
    )
    run = table.publish(
        frame("total decimal(12,2), tags array<string>", [(None, ["a"])])
    )
    assert re.fullmatch(r"\d{8}_\d{4}", run.run_id)
    assert table.read_history().dtypes == [*table.read().dtypes, ("run_id", "string")]
    assert all(name.endswith(".snappy.parquet") for name in table.read().inputFiles())


def test_invalid_requests_are_rejected_before_writing(new_table, rows):
    table = new_table()
    table.publish(rows(1), day(1))
    with pytest.raises(ColumnMismatchError):
        table.publish(rows(2).drop("brand"), day(2))
    for run_id in ("../escape", "load.v2"):
        with pytest.raises(ValueError, match="a run id has only"):
            table.publish(rows(2), run_id)
    with pytest.raises(RunExistsError):
        table.publish(rows(2), day(1))
    with pytest.raises(ValueError, match="is partitioned by"):
        replace(table, partition_by=("brand",)).publish(rows(2), day(2))
    with pytest.raises(ValueError, match="at least one run"):
        replace(table, keep=0)
    assert (ids(table.read()), folders(table)) == ([1], [day(1)])


def test_managed_table_is_rejected(spark, workspace, new_table):
    spark.sql(f"CREATE TABLE {workspace.table('current')} ({SCHEMA}) USING parquet")
    with pytest.raises(ValueError, match="external"):
        new_table()


@LAYOUTS
def test_appended_rows_appear_in_current_and_history_tables(
    new_table, rows, partition_by
):
    table = new_table(partition_by=partition_by)
    table.publish(rows(1), day(1))
    assert ids(table.read()) == ids(table.read_history()) == [1]
    table.publish(rows(2).union(rows(3, brand="b")), day(1), append=True)
    assert ids(table.read()) == ids(table.read_history()) == [1, 2, 3]


@LAYOUTS
def test_named_append_is_idempotent_across_failures_and_retries(
    new_table, rows, restart, monkeypatch, partition_by
):
    table = new_table(partition_by=partition_by)
    table.publish(rows(1), day(1))
    late_df = rows(2, 2).union(rows(3, brand="b/c: d"))
    with pytest.raises(Exception, match="disk full"):
        table.append(
            late_df.filter(F.assert_true(F.col("id") != "3", "disk full").isNull()),
            day(1),
            "late",
        )
    assert ids(table.read()) == [1]

    original_move_files = storage.Folder.move_files

    def fail_after_first_file(folder, pattern, target):
        for file in Path(folder.uri.removeprefix("file:")).glob(f"part{pattern}"):
            original_move_files(folder, file.name, target)
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage.Folder, "move_files", fail_after_first_file)
        table.append(late_df, day(1), "late")
    for _ in range(2):
        restart()
        table.append(late_df, day(1), "late")
        assert ids(table.read()) == ids(table.read_history()) == [1, 2, 2, 3]


def test_named_append_is_idempotent_after_compaction(new_table, rows):
    table = new_table(max_files=1)
    table.publish(rows(1), day(1))
    table.append(rows(2), day(1), "late")
    assert len(table.compact()) == 1
    table.append(rows(2), day(1), "late")
    table.append(rows(3), day(1), "later")
    assert ids(table.read()) == ids(table.read_history()) == [1, 2, 3]
    with pytest.raises(ValueError, match="delivery's name"):
        table.append(rows(4), day(1), "../escape")


@LAYOUTS
def test_failed_write_is_not_visible_and_expires_no_runs(new_table, rows, partition_by):
    table = new_table(keep=1, partition_by=partition_by)
    table.publish(rows(1), day(1))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            rows(2, 3).filter(F.assert_true(F.col("id") != "3", "disk full").isNull()),
            day(2),
        )
    assert ids(table.read()) == ids(table.read_history()) == [1]
    assert table.expire().run_ids == ()
    table.publish(rows(2, 3), day(2))
    assert ids(table.read()) == ids(table.read_history()) == [2, 3] and folders(
        table
    ) == [day(2)]


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_interrupted_publish_resumes_from_any_step_after_restart(
    new_table, rows, restart, steps_done
):
    table = new_table(keep=1)
    table.publish(rows(1), day(1))
    run = table.write(rows(2, 2), day(2))
    for step in [table.switch, table.record][: steps_done - 1]:
        step(run)
    restart()
    table.publish(rows(2, 2), day(2))
    assert ids(table.read()) == ids(table.read_history()) == [2, 2]
    with pytest.raises(RunExistsError):
        table.publish(rows(2, 2), day(2))


@LAYOUTS
def test_dropped_tables_are_recovered_from_storage(
    spark, new_table, rows, restart, partition_by
):
    table = new_table(partition_by=partition_by)
    table.publish_all({day(number): rows(number) for number in (1, 2, 3)})
    table.write(rows(4), day(4))
    for name in (table.name, table.history):
        spark.sql(f"DROP TABLE {name}")
    restart()
    table = new_table(partition_by=partition_by, keep=2)
    assert (ids(table.read()), ids(table.read_history())) == ([3], [2, 3])


def test_append_to_unfinished_run_is_rejected(new_table, rows):
    table = new_table()
    table.switch(table.write(rows(1), day(1)))
    with pytest.raises(UnknownRunError, match="unfinished"):
        table.publish(rows(2), day(1), append=True)


def test_resuming_older_run_registered_in_history_preserves_files(new_table, rows):
    table = new_table()
    table.record(table.write(rows(1), day(1)))
    table.publish(rows(2), day(2))
    files = set(table.read_history().inputFiles())
    table.publish(rows(1), day(1))
    assert set(table.read_history().inputFiles()) == files


@pytest.mark.parametrize(
    "options", [{}, {"history": None}], ids=["with history", "without"]
)
def test_retention_preserves_current_run_and_unrelated_folders(
    new_table, rows, options
):
    table = new_table(keep=2, **options)
    table.publish_all({day(number): rows(number) for number in (3, 4, 5)})
    for name in ("notes", f"run_id={day(2)}_copy"):
        Path(table.root, name).mkdir()
    table.publish(rows(1), day(1))
    assert ids(table.read()) == [1]
    assert folders(table) == [day(1), f"{day(2)}_copy", day(4), day(5), "notes"]

    keep_one_table = replace(table, keep=1)
    assert keep_one_table.expire(dry_run=True).run_ids == (day(4),) and day(
        4
    ) in folders(table)
    assert (
        len(keep_one_table.expire().deleted) == 1
        and keep_one_table.expire().run_ids == ()
    )


def test_folders_from_earlier_process_are_unregistered_and_reported_but_not_deleted(
    new_table, rows, restart
):
    table = new_table(keep=1)
    old_run = table.publish(rows(1), day(1))
    restart()
    new_run = table.publish(rows(2), day(2))
    assert ids(table.read_history()) == [2] and folders(table) == [day(1), day(2)]
    assert (
        new_run.expiry.left_in_place
        == table.expire().left_in_place
        == (old_run.folder.uri,)
    )
    with pytest.raises(UnknownRunError):
        table.roll_back(day(1))


@pytest.mark.parametrize(
    "options", [{}, {"history": None}], ids=["with history", "without"]
)
def test_expired_run_cannot_be_restored(new_table, rows, restart, options):
    table = new_table(keep=1, **options)
    table.publish_all({day(1): rows(1), day(2): rows(2)})
    restart()
    table.publish(rows(3), day(3))
    table = replace(table, keep=5)
    assert table.pending(dict.fromkeys(map(day, range(1, 5)))) == {day(4): None}
    for run_id in (day(1), day(2)):
        with pytest.raises(UnknownRunError, match="expired"):
            table.append(rows(9), run_id)
        with pytest.raises(RunExistsError, match="expired"):
            table.publish(rows(9), run_id)
    assert ids(table.read()) == ids(table.read_stored()) == [3]


def test_late_run_outside_retention_expires_immediately(new_table, rows):
    table = new_table(keep=1)
    for number in (2, 1, 1):
        table.catch_up({day(number): rows(number)})
    assert ids(table.read()) == ids(table.read_history()) == [2] and folders(table) == [
        day(2)
    ]


@LAYOUTS
def test_rollback_restores_retained_run_and_rejects_others(
    new_table, rows, partition_by
):
    table = new_table(keep=2, partition_by=partition_by)
    table.publish_all(
        {day(number): rows(number, brand=str(number)) for number in (1, 2, 3)}
    )
    table.write(rows(4), day(4))
    for _ in range(2):
        table.roll_back(day(2))
        assert (ids(table.read()), ids(table.read_history())) == ([2], [2, 3])
    for run_id in (day(1), day(4), day(9)):
        with pytest.raises(UnknownRunError):
            table.roll_back(run_id)


@LAYOUTS
def test_compaction_reduces_file_count_and_preserves_rows(
    new_table, rows, partition_by
):
    fragmented_table = new_table(
        partition_by=partition_by, max_files=12, exact_files=True
    )
    fragmented_table.publish_all({day(2): rows(*range(40)), day(1): rows(*[7] * 40)})
    original_rows = collect_sorted_tuples(fragmented_table.read_history())
    assert len(fragmented_table.read_history().inputFiles()) > 12
    table = replace(fragmented_table, max_files=2, exact_files=False)

    assert len(table.compact()) == 2 and table.compact() == []

    assert (
        collect_sorted_tuples(table.read_history()) == original_rows
        and ids(table.read()) == [7] * 40
    )
    assert len(table.read_history().inputFiles()) <= 4
    assert folders(table) == [f"{day(1)}.v2", f"{day(2)}.v2"]


def test_quality_gate_quarantines_runs_with_invalid_values_or_low_row_counts(
    spark, new_table, rows
):
    def create_batch(valid_count: int, invalid_count: int):
        return rows(*range(valid_count)).union(rows(*range(invalid_count), dt=""))

    gate = QualityGate(new_table(), "dt")
    batches = [
        create_batch(18, 1),
        create_batch(19, 1),
        create_batch(9, 0),
        create_batch(5, 0),
        create_batch(10, 0),
    ]
    audits = [
        gate.offer(batch_df, day(number))
        for number, batch_df in enumerate(batches, start=1)
    ]
    assert [(audit.verdict, audit.current_run_id) for audit in audits] == [
        ("bad_values", None),
        ("published", day(2)),
        ("too_short", day(2)),
        ("too_short", day(2)),
        ("published", day(5)),
    ]
    assert (
        gate.table.read_history().count(),
        spark.read.parquet(gate.held_root).count(),
    ) == (30, 33)


def test_user_defined_table_preserves_properties_with_custom_run_ids(
    spark, workspace, rows, tmp_path
):
    table = SnapshotTable(
        spark, workspace.table("own"), str(tmp_path), workspace.table("past"), keep=2
    )
    definition = f"(brand string, id int, dt date) USING parquet LOCATION '{tmp_path}' TBLPROPERTIES (team = 'growth')"
    table.create_by([f"CREATE TABLE {table.name} {definition}"]).publish(
        rows(1), "load-1"
    )
    shutil.copytree(tmp_path / "run_id=load-1", tmp_path / "run_id=load-0_copy")
    table.publish_all({"load-2": rows(2), "load-2.fix": rows(3)})
    assert collect_sorted_tuples(table.read_history().select("id", "run_id")) == [
        (2, "load-2"),
        (3, "load-2.fix"),
    ]
    assert folders(table) == ["load-0_copy", "load-2", "load-2.fix"]
    assert (
        table.read().dtypes[1] == ("id", "int")
        and catalog.get_table_properties(spark, table.name)["team"] == "growth"
    )


@LAYOUTS
def test_schema_evolution_preserves_data_files_and_rollback_state(
    spark, workspace, frame, partition_by
):
    old_ddl = "n int, gone int, brand string, dt date"
    new_ddl = "n bigint, tip float, brand string, dt date"
    table = SnapshotTable.within(
        workspace, "t", with_history=True, partition_by=partition_by
    )
    table.publish_all(
        {day(number): frame(old_ddl, [(number, 0, "a", None)]) for number in (1, 2)}
    )
    table.roll_back(day(1))
    catalog.set_table_properties(spark, table.name, {"team": "growth"})
    files = set(table.read_history().inputFiles())
    for _ in range(2):
        table.change_columns(StructType.fromDDL(new_ddl))
        assert (
            collect_sorted_tuples(table.read()) == [(1, None, "a", None)]
            and set(table.read_history().inputFiles()) == files
        )
    table.publish(frame(new_ddl, [(2**40, 0.5, "a", None)]), day(3))
    assert sorted(collect_sorted_tuples(table.read_history().select("n", "tip"))) == [
        (1, None),
        (2, None),
        (2**40, 0.5),
    ]
    assert catalog.get_table_properties(spark, table.name)["team"] == "growth"
    with pytest.raises(ColumnMismatchError, match="widening"):
        table.change_columns(StructType.fromDDL(old_ddl))


@LAYOUTS
def test_erasure_rewrites_only_affected_runs_and_reports_stale_folders(
    new_table, rows, frame, restart, partition_by
):
    table = new_table(partition_by=partition_by)
    ids_df = frame("id bigint", [(7,), (7,), (8,), (None,)])
    old_run = table.publish(rows(1, 7, 7, 8), day(1))
    restart()
    table.publish_all({day(2): rows(2), day(3): rows(7)})
    erasure = erase_ids(table, ids_df)
    assert erasure.removed == {
        day(1): (3, 2),
        day(3): (1, 1),
    } and erasure.left_in_place == (old_run.folder.uri,)
    assert (ids(table.read()), ids(table.read_history())) == ([], [1, 2]) and erase_ids(
        table, ids_df
    ).removed == {}
    assert folders(table) == [day(1), f"{day(1)}.v2", day(2), f"{day(3)}.v2"]


@LAYOUTS
@pytest.mark.parametrize("max_files", [2, 10_000])
def test_max_files_uses_shuffle_and_applies_per_partition(
    spark, new_table, configured, partition_by, max_files
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = new_table(partition_by=partition_by, max_files=max_files)
    df = spark.range(0, 600, numPartitions=12).selectExpr(
        "id", "string(id % 6) AS brand", "date(NULL) AS dt"
    )
    assert "Exchange" in get_physical_plan(table.lay_out(df))
    table.publish(df, day(1))
    files = list(map(Path, table.read().inputFiles()))
    assert max(Counter(file.parent for file in files).values()) <= max_files
    assert not partition_by or len({file.name[:10] for file in files}) > 2
