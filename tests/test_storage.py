from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from forkline.plans.orders.changes import merge_order_runs
from forkline.plans.orders.publishing import compact_history, publish_snapshot_history
from forkline.plans.orders.sql import MERGED_ORDERS, RETAINED_RUNS, RUN_TOTALS
from forkline.sources.batches import split_into_batches
from forkline.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from forkline.sources.storage import Folder
from forkline.sources.tables import load
from forkline.sources.templates import run_template
from tests.comparison import assert_matches_sql, collect_sorted_tuples

VERSION_SCHEMA = "key bigint, version bigint"


def test_preexisting_folder_is_never_deleted(spark, tmp_path):
    existing = Folder.at(spark, tmp_path)
    with pytest.raises(FileExistsError):
        existing.create()
    created = (existing / "made").create()
    assert not existing.discard() and created.discard()
    assert tmp_path.exists() and not created.exists()


def test_scratch_folder_uses_configured_root_and_is_deleted_on_scope_exit(spark):
    root = Folder.at(spark, shared_root(spark))
    outer = scratch_folder(spark, "outer")
    with scratch_scope():
        inner = Folder.at(spark, materialize(spark.range(3)).inputFiles()[0]).parent
        assert inner.parent == root
    assert outer.exists() and not inner.exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("offset", "is_mixed"), [("id div 100", False), ("id % 10", True)]
)
def test_batches_are_materialized_only_when_interleaved(spark, offset, is_mixed):
    df = spark.range(0, 1000, numPartitions=4 * spark.sparkContext.defaultParallelism)
    batch_date = F.expr(f"date_add(DATE '2024-06-01', int({offset}))")
    batches = split_into_batches(df, batch_date)
    assert list(batches) == [date(2024, 6, day) for day in range(1, 11)]
    for key, batch_df in batches.items():
        assert (
            collect_sorted_tuples(batch_df)
            == collect_sorted_tuples(df.filter(batch_date == key))
            and bool(batch_df.inputFiles()) == is_mixed
        )


def test_template_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x'; DROP TABLE numbers; --"
    run_template(
        spark,
        "SELECT :text AS text, :at AS at",
        {"text": payload, "at": datetime(2024, 6, 1)},
        "echo",
    )
    assert collect_sorted_tuples(
        run_template(spark, "FROM IDENTIFIER(:t)", {"t": "echo"})
    ) == [(payload, datetime(2024, 6, 1))]
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        run_template(spark, "FROM IDENTIFIER(:t)", {"t": "echo UNION FROM echo"})


def test_merge_order_runs_handles_out_of_order_runs(spark, small_dir, workspace):
    extract_df = load(spark, small_dir, "order_extract")
    for run_filter in ("run_id > '20240609'", "run_id < '20240611'"):
        merged_df = merge_order_runs(
            spark, {"order_extract": extract_df.filter(run_filter)}, workspace
        )
    assert_matches_sql(merged_df, MERGED_ORDERS, small_dir)


def test_republishing_orders_adds_only_new_runs(spark, small_dir, workspace):
    early_runs_df = load(spark, small_dir, "order_extract").filter(
        "run_id < '20240612'"
    )
    for source in ({"order_extract": early_runs_df}, small_dir, small_dir):
        history_df = publish_snapshot_history(spark, source, workspace)
    assert_matches_sql(history_df, RETAINED_RUNS, small_dir)


def test_order_history_compaction_preserves_totals(spark, small_dir):
    result_df = compact_history(spark, small_dir)
    totals_sql = f"SELECT run_id, row_count, order_count, total_sum FROM ({RUN_TOTALS})"
    assert_matches_sql(result_df.drop("file_count"), totals_sql, small_dir)
    assert result_df.filter("file_count NOT BETWEEN 1 AND 10").isEmpty()
