"""Test profile jobs that have no SQL equivalent against plain Python reference implementations."""

import json
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from forkline.plans.profiles import children, drift, people, sketches, staging, versions
from forkline.plans.profiles.schema import PROFILE_SCHEMA
from forkline.sources.json_lines import field_paths
from forkline.sources.tables import load
from tests import brute_force
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples

TOP_COLUMNS = ["system_id", "external_id", "email", "country"]


@pytest.fixture(scope="module")
def lines(data_dir) -> list[dict]:
    return brute_force.profile_lines(data_dir)


def canonicalize_rows(rows: list[dict]) -> list[str]:
    """Serialize rows to canonical JSON so that equivalent values, such as 1 and 1.0, compare equal."""
    json_rows = (json.dumps(row, default=str) for row in rows)
    return sorted(
        json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        for text in json_rows
    )


def parse_json_columns(df) -> list[dict]:
    json_columns = [
        name for name in ("user_aliases", "data_json") if name in df.columns
    ]
    return [
        row | {name: json.loads(row[name] or "null") for name in json_columns}
        for row in collect_records(df)
    ]


def test_staging_preserves_all_declared_fields(spark, data_dir, lines):
    staged_df = staging.stage_profiles(spark, data_dir)
    assert (
        staged_df.columns == [*PROFILE_SCHEMA.names, "brand"]
        and len(staged_df.columns) == 28
    )
    assert_same_rows(
        collect_records(staged_df),
        [line["profile"] | {"brand": line["brand"]} for line in lines],
    )
    assert_same_rows(
        collect_records(staging.declared_profiles(spark, data_dir)),
        [line["profile"] for line in lines],
    )


def test_schema_inference_matches_spark_json_reader_and_preserves_values(
    spark, data_dir, lines, tmp_path
):
    (tmp_path / "lines.json").write_text(
        "\n".join(json.dumps(line["raw"] or {}) for line in lines)
    )
    schema = spark.read.json(str(tmp_path)).schema
    assert_same_rows(
        collect_sorted_tuples(drift.infer_profile_schema(spark, data_dir)),
        field_paths(schema),
    )
    expected = [brute_force.typed(line["raw"] or {}, schema) for line in lines]
    assert_same_rows(
        collect_records(drift.read_inferred_profiles(spark, data_dir)), expected
    )


def test_dynamic_keys_are_reported_without_collecting_to_driver(
    spark, exports, monkeypatch
):
    source = exports([{"visits": {f"visit_{n}": n}} for n in range(2_000)])
    df_class = type(source["profile_lines"])
    collected = []
    original_collect = df_class.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        report_df = drift.infer_profile_schema(spark, source)
    assert repr(collected).count("visit_") == 0
    assert_same_rows(
        collect_sorted_tuples(report_df),
        [
            ("/visits", "struct"),
            *((f"/visits/visit_{n}", "bigint") for n in range(2_000)),
        ],
    )


def test_every_line_is_either_accepted_or_quarantined(
    spark, data_dir, lines, workspace
):
    accepted, rejected = [], []
    for line in lines:
        raw = line["raw"] or {}
        invalid_fields = [
            f.name
            for f in PROFILE_SCHEMA
            if not brute_force.fits(raw.get(f.name), f.dataType)
        ]
        line_key = (line["file_path"], line["line_no"])
        if raw.get("system_id") is None:
            rejected.append(
                (
                    *line_key,
                    "broken" if line["raw"] is None else "missing_id",
                    None,
                    line["json_text"],
                )
            )
        elif invalid_fields:
            rejected.append(
                (*line_key, "wrong_type", invalid_fields[0], line["json_text"])
            )
        else:
            accepted.append(line["profile"])

    result_df = staging.quarantine_profile_lines(spark, data_dir, workspace)

    quarantine_df = spark.table(workspace.table("quarantined_lines"))
    assert {row[2] for row in rejected} == {"broken", "missing_id", "wrong_type"}
    assert_same_rows(collect_sorted_tuples(result_df), [row[:4] for row in rejected])
    assert_same_rows(
        collect_sorted_tuples(quarantine_df.select(*result_df.columns, "json_text")),
        rejected,
    )
    assert_same_rows(
        collect_records(
            spark.table(workspace.table("accepted_profiles"))[PROFILE_SCHEMA.names]
        ),
        accepted,
    )


def test_schema_drift_counts_every_key_by_type(spark, data_dir, lines):
    json_types = {
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    declared_fields = {
        "top": PROFILE_SCHEMA.names,
        "attribute": PROFILE_SCHEMA["custom_attributes"].dataType.names,
    }
    counts = Counter(
        (line["export_date"], scope, key, json_types.get(type(value), "null"))
        for line in lines
        if line["raw"]
        for scope, fields in (
            ("top", line["raw"]),
            ("attribute", line["raw"].get("custom_attributes") or {}),
        )
        for key, value in fields.items()
    )
    dates_seen = brute_force.group_by_key((key[1:], key[0]) for key in counts)
    expected = [
        (*key, n, key[2] in declared_fields[key[1]], key[0] == min(dates_seen[key[1:]]))
        for key, n in counts.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(drift.profile_schema_drift(spark, data_dir)), expected
    )


def test_export_diff_lists_all_changed_fields(spark, data_dir, lines):
    expected = []
    for dates in pairwise(sorted({line["export_date"] for line in lines})):
        old, new = (
            brute_force.get_latest_lines([x for x in lines if x["export_date"] == day])
            for day in dates
        )
        expected += [(dates[1], key, "added", None) for key in new.keys() - old.keys()]
        expected += [
            (dates[1], key, "removed", None) for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            changed_fields = [
                name
                for name, value in new[key]["profile"].items()
                if value != old[key]["profile"][name]
            ]
            expected += [(dates[1], key, "changed", ",".join(changed_fields))] * bool(
                changed_fields
            )
    assert_same_rows(
        collect_sorted_tuples(versions.profile_export_diff(spark, data_dir)), expected
    )


def test_export_diff_distinguishes_null_from_empty(spark, exports):
    source = exports(
        [
            {
                "system_id": "a",
                "apps": [],
                "devices": [{"os": "x"}],
                "total_revenue": 1,
            },
            {"system_id": "b"},
        ],
        [
            {
                "system_id": "a",
                "apps": [None],
                "devices": [{"model": "x"}],
                "custom_attributes": {},
                "email": "",
            }
        ],
        [{"system_id": "b", "undeclared": 1}],
    )
    assert set(collect_sorted_tuples(versions.profile_export_diff(spark, source))) == {
        (
            date(2024, 6, 2),
            "a",
            "changed",
            "apps,custom_attributes,devices,email,total_revenue",
        ),
        (date(2024, 6, 2), "b", "removed", None),
        (date(2024, 6, 3), "a", "removed", None),
        (date(2024, 6, 3), "b", "added", None),
    }


def test_upsert_resumes_from_first_unmerged_day(spark, small_dir, workspace):
    lines_df = load(spark, small_dir, "profile_lines")
    in_first_batch = F.col("landed_at").cast("date") < date(2024, 6, 3)
    versions.upsert_profiles(
        spark, {"profile_lines": lines_df.filter(in_first_batch)}, workspace
    )
    masked_df = lines_df.withColumn(
        "json_text", F.when(in_first_batch, "").otherwise(F.col("json_text"))
    )
    resumed_df = versions.upsert_profiles(
        spark, {"profile_lines": masked_df}, workspace
    )
    assert collect_sorted_tuples(resumed_df) == collect_sorted_tuples(
        versions.upsert_profiles(spark, small_dir)
    )


def test_child_tables_are_flat_and_preserve_all_array_elements(
    spark, exports, workspace
):
    canvases = [
        None,
        {"api_canvas_id": "c", "steps_received": [{"name": "welcome"}, None]},
    ]
    campaigns = [{"api_campaign_id": "k", "engaged": {"open_push": True}}]
    source = exports(
        [
            {
                "system_id": "a",
                "canvases_received": canvases,
                "campaigns_received": campaigns,
            }
        ]
    )
    children.profile_child_tables(spark, source, workspace)

    output_tables = {
        name: spark.table(workspace.table(name))
        for name in [*children.CHILD_LABELS, "profiles"]
    }
    assert not [
        dtype for df in output_tables.values() for _, dtype in df.dtypes if "<" in dtype
    ]
    assert collect_sorted_tuples(output_tables["steps_received"]) == [
        ("a", 2, 1, None, None, "welcome"),
        ("a", 2, 2, None, None, None),
    ]
    assert collect_sorted_tuples(
        output_tables["campaigns_received"].select(
            "api_campaign_id", "engaged_open_push"
        )
    ) == [("k", True)]
    assert collect_sorted_tuples(
        output_tables["profiles"].select("system_id", "brand")
    ) == [("a", "type1")]


def test_identity_clusters_link_shared_identifiers_transitively(spark, data_dir, lines):
    latest_lines, identifier_pairs = brute_force.get_latest_lines(lines), []
    for key, line in latest_lines.items():
        profile = line["profile"]
        email = (profile["email"] or "").strip(" ").encode().lower().decode()
        identifiers = [("email", email), ("account", profile["external_id"])]
        identifiers += [
            ("device", device["device_id"]) for device in profile["devices"] or []
        ]
        identifiers += [
            ("alias", *alias.values()) for alias in profile["user_aliases"] or []
        ]
        placeholders = {None, "", "guest@checkout.example", "00000000-0000-0000"}
        identifier_pairs += [
            (identifier, key)
            for identifier in identifiers
            if placeholders.isdisjoint(identifier)
        ]
    edges = [
        edge
        for profile_ids in brute_force.group_by_key(identifier_pairs).values()
        for edge in pairwise(profile_ids)
    ]
    expected = [
        (key, min(component), len(component))
        for key, component in brute_force.connected_components(
            latest_lines, edges
        ).items()
    ]
    assert_same_rows(
        collect_sorted_tuples(people.profile_identity_clusters(spark, data_dir)),
        expected,
    )


def test_campaign_reach_accumulates_across_incremental_runs(
    spark, data_dir, lines, workspace
):
    reached_profiles = brute_force.group_by_key(
        ((campaign["api_campaign_id"], period), line["profile"]["system_id"])
        for line in lines
        for campaign in line["profile"]["campaigns_received"] or []
        for period in (str(line["export_date"]), "all")
        if None not in (campaign["api_campaign_id"], line["profile"]["system_id"])
    )
    lines_df = load(spark, data_dir, "profile_lines")
    for date_filter in ("export_date <= '2024-06-02'", "export_date >= '2024-06-02'"):
        result_df = sketches.approx_campaign_reach(
            spark, {"profile_lines": lines_df.filter(date_filter)}, workspace
        )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(*key, len(profiles)) for key, profiles in reached_profiles.items()],
    )


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    json_expr = """'{"system_id":"' || id || '","campaigns_received":[{"api_campaign_id":"k"}]}' AS json_text"""
    metadata_exprs = [
        "'f' AS file_path",
        "id AS line_no",
        "DATE '2024-06-01' AS export_date",
    ]
    lines_df = spark.range(100_000).selectExpr(*metadata_exprs, json_expr)
    baseline, with_duplicates = (
        collect_sorted_tuples(
            sketches.approx_campaign_reach(spark, {"profile_lines": input_df})
        )
        for input_df in (lines_df, lines_df.union(lines_df).repartition(5))
    )
    assert baseline == with_duplicates and [
        estimate for *_, estimate in baseline
    ] == pytest.approx([100_000] * 2, rel=0.04)


def test_revenue_percentiles_are_within_rank_error_bound(spark, data_dir, lines):
    revenues = {}
    for line in brute_force.get_latest_lines(lines).values():
        if line["profile"]["total_revenue"] is not None:
            revenues.setdefault(line["brand"], []).append(
                line["profile"]["total_revenue"]
            )
    actual = collect_sorted_tuples(sketches.approx_revenue_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (brand, pct) for brand in revenues for pct in (25, 50, 75, 90, 99)
    }
    for brand, pct, count, revenue in actual:
        ranks = [
            rank
            for rank, value in enumerate(sorted(revenues[brand]), start=1)
            if value == revenue
        ]
        assert count == len(revenues[brand])
        assert any(abs(rank - count * pct / 100) <= 0.001 * count + 1 for rank in ranks)
