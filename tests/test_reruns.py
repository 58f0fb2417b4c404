"""Test that rerunning a job in the same workspace gives the same result as a single run over the full input."""

from datetime import date, datetime

import pytest

from forkline.plans.orders import publishing, sales
from forkline.plans.orders import sql as orders_sql
from forkline.plans.profiles import staging, versions
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.tables import load
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_tuples


@pytest.fixture
def some_files(spark, small_dir) -> dict:
    """Return about half of the export files to simulate partially landed daily exports."""
    return {
        "profile_lines": load(spark, small_dir, "profile_lines").filter(
            "crc32(file_path) % 2 = 0"
        )
    }


def test_no_line_is_accepted_or_quarantined_twice(
    spark, small_dir, some_files, workspace
):
    for source in (some_files, small_dir, small_dir):
        rejected_df = staging.quarantine_profile_lines(spark, source, workspace)
    accepted_df = spark.table(workspace.table("accepted_profiles"))
    line_keys_df = accepted_df.select("file_path", "line_no").union(
        rejected_df.select("file_path", "line_no")
    )
    expected = [
        (line["file_path"], line["line_no"])
        for line in brute_force.profile_lines(small_dir)
    ]
    assert_same_rows(collect_sorted_tuples(line_keys_df), expected)


@pytest.mark.parametrize(
    "job, expected",
    [
        (publishing.publish_backfill, orders_sql.HISTORY_AFTER_BACKFILL),
        (publishing.snapshot_rollback, orders_sql.PREVIOUS_RUN),
    ],
    ids=["backfill", "rollback"],
)
def test_publishing_is_idempotent(spark, small_dir, workspace, job, expected):
    job(spark, small_dir, workspace)
    assert_matches_sql(job(spark, small_dir, workspace), expected, small_dir)


def test_retry_after_failure_between_batches_appends_second_batch_once(
    spark, tables, workspace, monkeypatch
):
    orders = [
        (channel, "20240601_0000", *[None] * 6, channel, *[None] * 7)
        for channel in (1, 2, None)
    ]
    source = tables(order_extract=orders)

    def fail(*_, **__):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SnapshotTable, "append", fail)
        publishing.publish_in_two_deliveries(spark, source, workspace)
    for _ in range(2):
        assert collect_sorted_tuples(
            publishing.publish_in_two_deliveries(spark, source, workspace).select(
                "row_count"
            )
        ) == [(3,)]


def test_quality_gate_checks_only_new_runs_against_last_published_row_count(
    spark, tables, workspace
):
    def run_quality_gate(*row_counts: int) -> list[tuple]:
        run_ids = [
            f"2024060{day}_0000"
            for day, row_count in enumerate(row_counts, start=1)
            for _ in range(row_count)
        ]
        source = tables(order_extract=[(1, run_id, *[None] * 14) for run_id in run_ids])
        return collect_sorted_tuples(
            publishing.publish_quality_gate(spark, source, workspace).select(
                "run_id", "verdict"
            )
        )

    assert run_quality_gate(5) == [("20240601_0000", "published")]
    assert run_quality_gate(5, 2, 3) == [
        ("20240602_0000", "too_short"),
        ("20240603_0000", "published"),
    ]


def test_upsert_merges_same_day_files_of_equal_length(spark, tables, workspace):
    for name in "ab":
        line = (
            f"{name}.json",
            1,
            date(2024, 6, 1),
            datetime(2024, 6, 1),
            f'{{"system_id":"{name}"}}',
        )
        merged_df = versions.upsert_profiles(
            spark, tables(profile_lines=[line]), workspace
        )
    assert collect_sorted_tuples(merged_df.select("system_id")) == [("a",), ("b",)]


@pytest.mark.parametrize(
    "job",
    [
        publishing.publish_snapshot_history,
        publishing.publish_in_two_deliveries,
        publishing.publish_quality_gate,
    ],
)
def test_late_run_is_added_to_history_without_replacing_current_snapshot(
    spark, tables, workspace, job
):
    for days in ((1, 3), (1, 2, 3)):
        job(
            spark,
            tables(
                order_extract=[
                    (day, f"2024060{day}_0000", *[None] * 14) for day in days
                ]
            ),
            workspace,
        )
    current_df, history_df = (
        spark.table(workspace.table(name)).select("order_id")
        for name in ("orders", "orders_history")
    )
    assert (collect_sorted_tuples(current_df), collect_sorted_tuples(history_df)) == (
        [(3,)],
        [(1,), (2,), (3,)],
    )


def test_order_summary_excludes_refunded_orders_regardless_of_arrival_order(
    spark, tables, workspace
):
    def make_order(order_id: int, day: int, status: str, placed_at: str) -> tuple:
        return (
            order_id,
            f"2024060{day}_0000",
            7,
            9,
            None,
            None,
            placed_at,
            status,
            1,
            "10.50",
            *[None] * 6,
        )

    block_size = sales.ORDERS_PER_BLOCK
    first_run = [
        make_order(1, 1, "delivered", "2024-05-01"),
        make_order(block_size, 1, "delivered", "2024-05-02"),
    ]
    first_run += [make_order(2 * block_size, 1, "delivered", "2024-05-03")] * 2
    second_run = [make_order(1, 2, "refunded", "2024-05-01")]
    third_run = [make_order(2 * block_size, 3, "refunded", "2024-05-03")]
    for extract in (second_run, first_run + second_run + third_run):
        summary_df = sales.refresh_order_summary(
            spark, tables(order_extract=extract), workspace
        )
    assert collect_sorted_tuples(summary_df) == [
        (None, 9, None, 1, 10.5, datetime(2024, 5, 2), datetime(2024, 5, 2))
    ]
