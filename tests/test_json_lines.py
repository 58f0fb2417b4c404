import json

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.functions.documents import first_misfit, read_typed
from forkline.sources.json_lines import (
    field_paths,
    infer_fields,
    infer_schema,
    land_lines,
    read_lines,
    read_records,
)
from tests.comparison import collect_records, collect_sorted_tuples

# Synthetic lines that are intentionally not valid JSON objects.
MALFORMED_LINES = [
    '{"id":1',
    '{"id":1,"items":[{"n":1},',
    '{"id":1,"items":[x],"s":"a"}',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1},"s":2',
    '{"id":1}]',
    '{"id":1},null],"end":true} junk',
    '{"id":1},null],"end":0} junk',
    '{"id":1}}',
    '{"id":1,}',
    '{"id":01}',
    '{"id":NaN}',
    "{'id':1}",
    '{"s":"a\tb"}',
    '[{"id":1}]',
    '"text"',
    "null",
    "7",
    "",
]
DDL = "id bigint, s string, items array<struct<n: bigint, label: string>>, ratio double, flag boolean"


@pytest.fixture
def lines(frame):
    return lambda *texts: frame("json_text string", [(text,) for text in texts])


def test_type_mismatch_nulls_only_the_affected_field(lines):
    text = '{"id":"7","s":{"a":[1]},"items":[{"n":1.5,"label":true},null,{"n":2}],"ratio":3,"other":1}'
    assert collect_records(read_records(lines(text), StructType.fromDDL(DDL))) == [
        {
            "id": None,
            "s": '{"a":[1]}',
            "items": [{"n": None, "label": "true"}, None, {"n": 2, "label": None}],
            "ratio": 3.0,
            "flag": None,
        }
    ]


def test_reports_first_type_mismatch_in_schema_order(lines):
    expected = {
        '{"flag":"true","ratio":"1.5"}': "ratio",
        '{"ratio":"NaN"}': "ratio",
        '{"id":1.0}': "id",
        '{"id":9223372036854775808}': "id",
        '{"items":[{"n":"many"}]}': "items",
        '{"items":[1]}': "items",
        '{"items":{}}': "items",
        '{"items":""}': "items",
        '{"flag":1}': "flag",
        '{"id":null,"s":[1],"items":[null],"ratio":1}': None,
    }
    actual_df = lines(*expected).select(
        "json_text", first_misfit(F.col("json_text"), StructType.fromDDL(DDL))
    )
    assert dict(collect_sorted_tuples(actual_df)) == expected


def test_duplicate_keys_use_last_value(lines):
    # Synthetic lines with intentional duplicate keys and type mismatches.
    expected = {
        '{"id":"bad","id":5}': (None, 5, None, None),
        '{"id":5,"id":"bad","s":"7"}': ("id", None, "7", None),
        '{"items":7,"items":[{"n":"x","n":1,"label":"t"},null]}': (
            None,
            None,
            None,
            [{"n": 1, "label": "t"}, None],
        ),
        '{"items":[{"n":1,"n":"2"}],"s":{"a":"1"}}': (
            "items",
            None,
            '{"a":"1"}',
            [{"n": None, "label": None}],
        ),
        '{"s":"a,", "id" : [{"id":2}],"x":{"id":"}\\""}, "id":"b","id":3}': (
            None,
            3,
            "a,",
            None,
        ),
        '{"id":"bad","x":{"id":1}}': ("id", None, None, None),
        '{"id":true,"id":1,"items":["{}"]}': ("items", 1, None, None),
    }
    schema = StructType.fromDDL(DDL)
    parsed_df = lines(*expected).select(
        "json_text",
        first_misfit("json_text", schema).alias("field"),
        read_typed("json_text", schema).alias("r"),
    )
    assert parsed_df.filter("r.fits <> (field IS NULL)").isEmpty()
    actual_df = parsed_df.select(
        "json_text", "field", "r.record.id", "r.record.s", "r.record.items"
    )
    assert {row[0]: row[1:] for row in collect_sorted_tuples(actual_df)} == expected


TRICKY_TEXT = st.text('~:"\\,[]{}-1tfn é\n', max_size=4)
JSON_VALUES = st.recursive(
    TRICKY_TEXT
    | st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TRICKY_TEXT, inner, max_size=3),
    max_leaves=6,
)


def test_inference_widens_numbers_and_falls_back_to_string_for_mixed_types(lines):
    df = lines(
        '{"n":1,"x":1,"mixed":{"a":1},"blank":"","never":null,"a/b~":[],"OBJECT<`":[[{"k":true}]]}',
        '{"n":"replaced","n":2,"x":1.0,"mixed":[1],"blank":1}',
        *MALFORMED_LINES,
    )
    assert dict(field_paths(infer_schema(df))) == {
        "/n": "bigint",
        "/x": "double",
        "/mixed": "string",
        "/blank": "string",
        "/never": "string",
        "/a~1b~0": "array",
        "/a~1b~0/[]": "string",
        "/OBJECT<`": "array",
        "/OBJECT<`/[]": "array",
        "/OBJECT<`/[]/[]": "struct",
        "/OBJECT<`/[]/[]/k": "boolean",
    }
    assert infer_schema(lines(*MALFORMED_LINES)) == StructType()


def test_inferred_fields_match_inferred_schema(lines):
    df = lines(
        '{"n":1,"x":1,"mixed":{"a":{"b":1},"[]":1},"never":null,"a/b~":[],"OBJECT<`":[[{"k":true}]],"empty":{}}',
        '{"n":{"replaced":1},"n":2,"x":1.0,"mixed":[1],"N":1e3,"list":[1,{"a":1},null],"late":null,"flag":1}',
        '{"long":9223372036854775807,"longer":9223372036854775808,"late":{"é":[null,1,2.5]},"flag":true}',
        *MALFORMED_LINES,
    )
    assert sorted(collect_sorted_tuples(infer_fields(df))) == sorted(
        field_paths(infer_schema(df))
    )
    assert infer_fields(lines(*MALFORMED_LINES)).isEmpty()


def test_read_lines_returns_source_path_for_single_and_multipart_files(
    spark, frame, tmp_path
):
    paths = [
        "a b/c+d.json",
        "100%/x=1/[2].json",
        "top.json",
        "d/" * 110 + "x.json",
        "more60=-/%" * 9 + "é.json",
    ]
    expected = sorted((path, text) for path in paths for text in ("{}", "junk"))
    single_file_dir = tmp_path / "whole files"
    multipart_dir = tmp_path / "in parts"
    for path in paths:
        (single_file_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (single_file_dir / path).write_text("{}\n \t\n\njunk")
    land_lines(
        frame("file_path string, json_text string", [*expected, (paths[0], " ")]),
        str(multipart_dir),
    )

    assert collect_sorted_tuples(read_lines(spark, str(single_file_dir))) == expected
    assert collect_sorted_tuples(read_lines(spark, str(multipart_dir))) == expected
    assert {
        path
        for path, _ in collect_sorted_tuples(
            read_lines(spark, str(single_file_dir), [str(single_file_dir / "a b")])
        )
    } == {paths[0]}


def test_paths_are_relative_under_roots_and_absolute_otherwise(spark, tmp_path):
    for path in ("landing/app_xxx/a.json", "landing_2/deeper/app_yyy/b.json"):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text("{}")
    roots = [f"{tmp_path}/landing", f"{tmp_path}/landing_2/deeper"]
    assert dict(collect_sorted_tuples(read_lines(spark, roots))).keys() == {
        "app_xxx/a.json",
        "app_yyy/b.json",
    }
    assert dict(collect_sorted_tuples(read_lines(spark, roots[0], roots))).keys() == {
        "app_xxx/a.json",
        f"{roots[1]}/app_yyy/b.json",
    }
