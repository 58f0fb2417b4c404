import json

from forkline.cli import main
from forkline.plans.coverage.inputs import DELIVERY_TABLES
from forkline.plans.coverage.sql import ACTIVE_DINERS, COVERAGE
from forkline.sources.tables import register_sources
from tests.comparison import assert_matches_sql, collect_sorted_tuples


def target(workspace, name: str) -> list[str]:
    return ["--table", workspace.table(name), "--root", workspace.path(name)]


def test_list_jobs_prints_names_and_descriptions(capsys):
    main(["list-jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["push_audience"].startswith("List the push tokens")
        and "stream_zone_reach" in descriptions
    )


def test_run_writes_job_output(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "active_diners",
            "--source",
            small_dir,
            "--as-of",
            "2024-06-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), ACTIVE_DINERS, small_dir)


def test_coverage_is_published_from_catalog_tables(spark, small_dir, workspace):
    input_args = [
        arg
        for pair in register_sources(spark, small_dir, DELIVERY_TABLES).items()
        for arg in ("--input", *pair)
    ]
    main(
        [
            "publish-coverage",
            *input_args,
            "--as-of",
            "2024-06-01T02:00+02:00",
            *target(workspace, "coverage"),
        ]
    )
    published_df = spark.table(workspace.table("coverage"))
    assert_matches_sql(published_df, COVERAGE, small_dir)
    assert "run_id=20240601_0000" in published_df.inputFiles()[0]


def test_export_files_are_staged_and_flattened(spark, workspace, tmp_path):
    landing_dir = tmp_path / "zzz"
    for folder in ("app_yyy", "other", "skipped"):
        (landing_dir / folder).mkdir(parents=True)
        (landing_dir / folder / "users.json").write_text(
            json.dumps({"system_id": folder, "phone": 1})
        )
    source_args = [
        str(landing_dir),
        "--only",
        f"{landing_dir}/app_yyy",
        f"{landing_dir}/other",
    ]

    main(["stage-profiles", *source_args, *target(workspace, "staged")])
    main(
        [
            "flatten-profiles",
            *source_args,
            *target(workspace, "flat"),
            "--schema",
            "system_id string, phone int",
        ]
    )

    staged_df = spark.table(workspace.table("staged")).select("system_id", "brand")
    assert collect_sorted_tuples(staged_df) == [("app_yyy", "type2"), ("other", None)]
    assert collect_sorted_tuples(spark.table(workspace.table("flat"))) == [
        ("app_yyy", 1),
        ("other", 1),
    ]


def test_append_is_idempotent_per_delivery(spark, workspace, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/rows")
    common_args = [
        f"{tmp_path}/rows",
        *target(workspace, "numbers"),
        "--run-id",
        "20240101_0000",
    ]
    main(["publish", *common_args])
    for _ in range(2):
        main(["append", *common_args, "--delivery", "late"])
    assert spark.table(workspace.table("numbers")).count() == 4


def test_table_publish_rollback_and_expire(spark, workspace, tmp_path, capsys):
    table_args = target(workspace, "numbers")
    for run_number in (1, 2, 3):
        spark.range(run_number).write.parquet(f"{tmp_path}/{run_number}")
        main(
            [
                "publish",
                f"{tmp_path}/{run_number}",
                *table_args,
                "--run-id",
                f"2024010{run_number}_0000",
            ]
        )
    main(["roll-back", "20240102_0000", *table_args])
    spark.sql(f"DROP TABLE {workspace.table('numbers')}")
    main(["show", *table_args])
    assert "20240102_0000 (current)" in capsys.readouterr().out
    main(["compact", *table_args])
    main(["expire", *table_args, "--keep", "1", "--dry-run"])
    assert spark.table(workspace.table("numbers")).count() == 2
    assert capsys.readouterr().out.split() == [
        workspace.path("numbers/run_id=20240101_0000")
    ]
